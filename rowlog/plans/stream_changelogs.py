"""Streaming jobs that incrementally update changelogs and tables, one micro-batch per input batch.

Jobs that accept ``through`` stop after that batch. They resume from there when called again with
the same ``output_dir``, in the same process or a new one.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rowlog.functions.kinds import SEQ
from rowlog.operators.upserts import changelog_to_upserts
from rowlog.options import SinkOptions
from rowlog.plans.inputs import (
    ARTICLE_KEY,
    replay_by_batch,
    read_shelf_snapshot_as_upserts,
    shelf_upserts,
    read_stock_changelog,
    read_stock_rows,
)
from rowlog.sink.write import LogSink
from rowlog.sources.log_folder import read_row_messages
from rowlog.sources.replay import Replay
from rowlog.storage import (
    resolve_output_folder,
    resolve_resumable_folders,
    create_scratch_folder,
)
from rowlog.streaming.aggregates import add_up, union_join_sides, latest_sides
from rowlog.streaming.changelogs import (
    ExpandUpserts,
    MergeUpserts,
    RetractingAggregate,
    read_live_rows,
)
from rowlog.streaming.tables import AppendTable

_SHELF_FIELDS = ("batch_no", "id", "name", "qty")
_SHELF_CHANGES = "id bigint, _seq bigint, _row_kind string, name string, qty int"
_JOIN_CHANGES = "id bigint, _row_kind string, shelf_qty int, stock_qty int"


def changelog_expand_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_after: int = 4,
    through: float = math.inf,
) -> DataFrame:
    """Expand the shelf upserts into a changelog table, ignoring stale rows, and return the table.

    The query is stopped once partway through, then restarted from its checkpoint and state.
    """
    table_dir, work_dir = resolve_resumable_folders(spark, output_dir)
    changelog = AppendTable(spark, table_dir, _SHELF_CHANGES)
    replay, upserts = replay_by_batch(
        shelf_upserts(spark, data_dir, *_SHELF_FIELDS), work_dir
    )
    for last_batch in (min(stop_after, through), through):
        expand = ExpandUpserts(ARTICLE_KEY, f"{work_dir}/state", changelog.append)
        replay.run(upserts, expand, through=last_batch)
    return changelog.read().drop("batch_id")


def changelog_expand_expiry_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    idle_batches: int = 3,
) -> DataFrame:
    """Expand the shelf upserts into a changelog table, expiring idle keys, and return the table.

    Expiry keeps the state bounded, but an id that reappears after ``idle_batches`` batches of
    inactivity is emitted as an insert.
    """
    changelog = AppendTable(
        spark, resolve_output_folder(spark, output_dir), _SHELF_CHANGES
    )
    replay, upserts = replay_by_batch(shelf_upserts(spark, data_dir, *_SHELF_FIELDS))
    state_dir = create_scratch_folder(spark, "state")
    replay.run(
        upserts, ExpandUpserts(ARTICLE_KEY, state_dir, changelog.append, idle_batches)
    )
    return _read_with_batch_no(changelog)


def log_upsert_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_after: int = 4,
    through: float = math.inf,
) -> DataFrame:
    """Log the shelf upserts as inserts, updates and deletes over two runs and return the messages.

    The second run resumes from the first run's checkpoint and state, so the log matches that of an
    uninterrupted run. Stale rows are ignored.
    """
    log_dir, work_dir = resolve_resumable_folders(spark, output_dir)
    replay, upserts = replay_by_batch(
        shelf_upserts(spark, data_dir, *_SHELF_FIELDS), work_dir
    )
    for last_batch in (min(stop_after, through), through):
        sink = LogSink(_SHELF_CHANGES, SinkOptions("shelf", log_dir=log_dir))
        replay.run(
            upserts,
            ExpandUpserts(ARTICLE_KEY, f"{work_dir}/state", sink.write),
            through=last_batch,
        )
    return read_row_messages(spark, log_dir).select("message")


def log_aggregate_changelog_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log each article's running change count, retracting old counts, and return the messages.

    A consumer that adds ``+I`` and ``+U`` and subtracts ``-U`` always has the correct total.
    """
    log_dir = resolve_output_folder(spark, output_dir)
    replay, stream = replay_by_batch(read_stock_rows(spark, data_dir, "batch_no", "id"))
    options = SinkOptions("counts", all_changelog_mode=True, log_dir=log_dir)
    sink = LogSink("id bigint, _row_kind string, n bigint", options, keys=ARTICLE_KEY)
    counts = RetractingAggregate(
        ARTICLE_KEY, add_up, create_scratch_folder(spark, "state"), sink.write
    )
    replay.run(stream.withColumn("n", lit(1).cast("long")), counts)
    return read_row_messages(spark, log_dir).select("message")


def join_changelog_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the changelog of each shelf article's shelf and stock quantities.

    This is a continuous left join: a change on either side updates the joined row, and an article
    without stock has a null ``stock_qty``.
    """
    changelog = AppendTable(
        spark, resolve_output_folder(spark, output_dir), _JOIN_CHANGES
    )
    replay = Replay(
        col("batch_no"),
        shelf=shelf_upserts(spark, data_dir, "batch_no", "id", "qty"),
        stock=read_stock_changelog(spark, data_dir, "batch_no", "id", "qty"),
    )
    shelf = (
        replay.stream("shelf").drop("batch_no").withColumnRenamed("qty", "shelf_qty")
    )
    stock = (
        replay.stream("stock").drop("batch_no").withColumnRenamed("qty", "stock_qty")
    )
    unioned, joined = union_join_sides(
        shelf, changelog_to_upserts(stock, ARTICLE_KEY), ARTICLE_KEY
    )
    state_dir = create_scratch_folder(spark, "state")
    replay.run(
        unioned,
        RetractingAggregate(
            ARTICLE_KEY, latest_sides, state_dir, changelog.append, joined
        ),
    )
    return _read_with_batch_no(changelog)


def upsert_merge_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_after: int = 4,
    through: float = math.inf,
) -> DataFrame:
    """Bootstrap the shelf table from its latest snapshot, merge the upserts and return the table.

    The query is stopped once partway through, then restarted from its checkpoint on the same table.
    """
    table_dir, work_dir = resolve_resumable_folders(spark, output_dir)
    replay, upserts = replay_by_batch(
        shelf_upserts(spark, data_dir, *_SHELF_FIELDS, "depot"), work_dir
    )
    MergeUpserts(upserts, ARTICLE_KEY, table_dir).load(
        read_shelf_snapshot_as_upserts(spark, data_dir, like=upserts)
    )
    for last_batch in (min(stop_after, through), through):
        replay.run(
            upserts, MergeUpserts(upserts, ARTICLE_KEY, table_dir), through=last_batch
        )
    return read_live_rows(spark, table_dir).withColumnRenamed(SEQ, "last_seq")


def _read_with_batch_no(changelog: AppendTable) -> DataFrame:
    return changelog.read().selectExpr(
        "int(batch_id) AS batch_no", "* EXCEPT (batch_id)"
    )
