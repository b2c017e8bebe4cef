"""Jobs that derive, transform and validate changelogs of the stock and shelf tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowlog.functions.kinds import SEQ
from rowlog.operators.audit import audit_changelog, reconcile_changelog
from rowlog.operators.changelog import (
    compact_changelog,
    drop_before_images,
    split_key_changes,
)
from rowlog.operators.history import build_version_history
from rowlog.operators.lineage import find_key_lineages
from rowlog.operators.snapshots import diff_snapshots
from rowlog.operators.upserts import expand_upserts, replay_changelog
from rowlog.operators.views import (
    filter_changelog,
    compute_running_totals,
    compute_top_n_changelog,
)
from rowlog.plans.inputs import (
    ARTICLE_KEY,
    read_shelf_snapshot_as_upserts,
    shelf_upserts,
    read_stock_changelog,
)
from rowlog.sources.tables import read_table
from rowlog.storage import resolve_output_folder


def changelog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop before-images from the stock changelog, as the sink does in default mode.

    Rows are not paired or repaired, so an update that changes the id loses the retraction of the
    old id. Use :func:`changelog_split_key_changes` to preserve it.
    """
    return drop_before_images(read_table(spark, data_dir, "stock_changelog"))


def changelog_split_key_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split stock id changes into a delete and an insert, and drop the other before-images.

    This lets a consumer that upserts by id reconstruct the table correctly.
    """
    return split_key_changes(
        read_stock_changelog(spark, data_dir, "id", "name", "qty"), ARTICLE_KEY
    )


def changelog_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the stock changelog to the net change per article in each batch.

    Logging only net changes reduces log volume for frequently updated articles.
    """
    changes = read_stock_changelog(spark, data_dir, "batch_no", "id", "name", "qty")
    return compact_changelog(changes, ARTICLE_KEY, within=["batch_no"])


def changelog_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the stock changelog, then write and return the resulting table.

    Changes are ordered only by ``_seq``, so late and duplicate rows do not affect the result.
    """
    table_dir = resolve_output_folder(spark, output_dir)
    changes = read_stock_changelog(spark, data_dir, "id", "name", "qty", "depot")
    stock_df = replay_changelog(changes, ARTICLE_KEY).withColumnRenamed(SEQ, "last_seq")
    return _stored(stock_df, table_dir)


def changelog_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return every version of each stock article with its validity range (SCD Type 2).

    This supports point-in-time queries, whereas the replayed table holds only the final state.
    """
    table_dir = resolve_output_folder(spark, output_dir)
    changes = read_stock_changelog(
        spark, data_dir, "id", "name", "qty", "depot", "changed_at"
    )
    return _stored(build_version_history(changes, ARTICLE_KEY, "changed_at"), table_dir)


def _stored(df: DataFrame, table_dir: str) -> DataFrame:
    df.write.mode("append").parquet(table_dir)
    return df.sparkSession.read.schema(df.schema).parquet(table_dir)


def changelog_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the shelf upserts into a full changelog (+I/-U/+U/-D), starting from an empty table.

    The source sends only new values. This adds the before-images that consumers need to maintain
    correct aggregates.
    """
    return expand_upserts(
        shelf_upserts(spark, data_dir, "id", "name", "qty"), ARTICLE_KEY
    )


def changelog_expand_from_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the shelf upserts into a full changelog, starting from the latest snapshot.

    For an article in the snapshot, the first change is an update or delete with the correct
    before-image rather than an insert.
    """
    upserts = shelf_upserts(spark, data_dir, "id", "name", "qty")
    return expand_upserts(
        upserts,
        ARTICLE_KEY,
        applied=read_shelf_snapshot_as_upserts(spark, data_dir, like=upserts),
    )


def snapshot_diff_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes between consecutive nightly snapshots of the shelf table.

    This derives a changelog for a source without native change data capture.
    """
    return diff_snapshots(
        read_table(spark, data_dir, "shelf_snapshots"), ARTICLE_KEY, "taken_on"
    )


def changelog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock changes that fail changelog validation, with their violations.

    Use this to find missing changes, duplicates and incorrect before-images.
    """
    return audit_changelog(
        read_stock_changelog(spark, data_dir, "id", "name", "qty", "depot"), ARTICLE_KEY
    )


def changelog_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each depot's net row count and quantity against the replayed table.

    Net values are signed sums of the changes. A mismatch means that aggregates maintained from
    this changelog have drifted.
    """
    changes = read_stock_changelog(spark, data_dir, "id", "qty", "depot")
    return reconcile_changelog(changes, ARTICLE_KEY, ["depot"], "qty")


def filtered_view_changelog(
    spark: SparkSession, data_dir: str, below: int = 10
) -> DataFrame:
    """Return the changelog of the low-stock view as articles enter and leave it.

    These are the changes a restocking alert on quantities under ``below`` would receive.
    """
    changes = read_stock_changelog(spark, data_dir, "id", "name", "qty")
    return filter_changelog(changes, col("qty") < below)


def running_total_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of each depot's running article count and total quantity.

    This shows what a continuous grouped aggregation emits: up to two rows per input row.
    """
    return compute_running_totals(
        read_stock_changelog(spark, data_dir, "depot", "qty"), ["depot"], "qty"
    )


def top_ranks_changelog(spark: SparkSession, data_dir: str, size: int = 3) -> DataFrame:
    """Return the per-batch changelog of each depot's top ``size`` shelf articles by quantity.

    As in a streaming top-N query, only ranks whose article or quantity changed are emitted.
    """
    upserts = shelf_upserts(spark, data_dir, "id", "depot", "qty", "batch_no")
    return compute_top_n_changelog(
        upserts, ARTICLE_KEY, group="depot", score="qty", step="batch_no", size=size
    )


def key_change_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of article ids linked by key changes.

    Search a log for every id in a group to trace the full history of a row whose id changed.
    """
    return find_key_lineages(read_stock_changelog(spark, data_dir, "id"), "id")
