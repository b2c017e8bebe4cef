"""Batch jobs that write tables and changelogs to the sink and return the logged output."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    create_map,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
)

from rowlog.functions.kinds import (
    COUNTER_NAMES,
    COUNTERS,
    INSERT,
    ROW_KIND,
    TAG,
    UPDATE_BEFORE,
    is_kind,
)
from rowlog.functions.log_text import is_row_message
from rowlog.operators.formatting import count_kinds_by_mode
from rowlog.operators.sizing import in_key_sample
from rowlog.operators.upserts import to_upserts, expand_upserts
from rowlog.options import SinkOptions
from rowlog.plans.inputs import (
    ARTICLE_KEY,
    read_stock_changelog,
    read_stock_rows,
    stock_sink_table,
)
from rowlog.session import session_settings, create_local_dataframe
from rowlog.sink import worker_log
from rowlog.sink.catalog import insert_into
from rowlog.sink.datasource import register
from rowlog.sink.fanout import Route, fanout_log_dir, write_fanout
from rowlog.sink.records import WriteReport
from rowlog.sink.write import write_log
from rowlog.sources.json_feed import DECODED_COLUMN, decode_json
from rowlog.sources.log_folder import (
    measure_row_messages,
    read_row_messages,
    read_worker_logs,
    read_writer_counters,
)
from rowlog.sources.tables import ensure_min_parallelism, read_table
from rowlog.storage import FileSystem, cached, materialize, resolve_output_folder


def log_purchases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log every purchase event and return the messages with the write's insert counter.

    A minimal end-to-end use of the sink: inspect the rows that pass a filter and count them
    without a second pass.
    """
    log_dir = resolve_output_folder(spark, output_dir)
    events = read_table(spark, data_dir, "events").select(
        "event_id", "user_id", "event_type"
    )
    purchases = events.filter(col("event_type") == "purchase")
    report = write_log(purchases, SinkOptions("purchases", log_dir=log_dir))
    return read_row_messages(spark, log_dir).select("message", _insert_count(report))


def log_sink_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log every shelf snapshot row with default options and return the levels and messages.

    Snapshots have no row kind, so every row is logged as an insert. Rows are not deduplicated.
    """
    log_dir = resolve_output_folder(spark, output_dir)
    snapshots = read_table(spark, data_dir, "shelf_snapshots")
    write_log(ensure_min_parallelism(snapshots), SinkOptions(log_dir=log_dir))
    return read_row_messages(spark, log_dir).select("level", "message")


def log_sink_sql(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Declare a sink table in SQL, insert each order with its buyer and return the messages.

    Shows how to inspect a query using only SQL. An order with no matching customer is logged with
    a null buyer.
    """
    log_dir = resolve_output_folder(spark, output_dir)
    register(spark)
    spark.sql(
        """
        CREATE OR REPLACE TEMPORARY VIEW order_log (
            order_key BIGINT, buyer STRING, status STRING, order_day DATE
        ) USING logger
        OPTIONS ('connector' = 'logger', 'print-identifier' = 'orders', 'log-dir' = {log_dir})
        """,
        log_dir=log_dir,
    )
    spark.sql(
        """
        INSERT INTO order_log
        SELECT o_orderkey, c_name, o_orderstatus, CAST(o_orderdate AS DATE)
        FROM {orders} LEFT JOIN {customer} ON o_custkey = c_custkey
        """,
        orders=read_table(spark, data_dir, "orders"),
        customer=read_table(spark, data_dir, "customer"),
    )
    return read_row_messages(spark, log_dir).select("message")


def log_sink_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the stock changes into four catalog sinks and return their messages and row counts.

    Callers specify only the table name, and its stored options apply to every insert. The ``typo``
    sink misspells ``mute-output``, so the insert is rejected (``refused``) instead of leaking rows
    into the log. A sink that logged nothing returns one row with a null message.
    """
    base_dir = resolve_output_folder(spark, output_dir)
    options_by_sink = {
        "audit": {"print-identifier": "Audit", "all-changelog-mode": "true"},
        "plain": {},
        "quiet": {"mute-output": "true"},
        "typo": {"mute_output": "true"},
    }
    changes = read_stock_rows(
        spark, data_dir, "batch_no", ROW_KIND, "id", "name", "qty"
    )
    splits = [
        changes.filter(cond).drop("batch_no")
        for cond in ("batch_no <= 4", "batch_no > 4")
    ]
    results = []
    for name, options in options_by_sink.items():
        log_dir = resolve_output_folder(spark, f"{base_dir}/{name}")
        outcome = {"sink_table": name, "refused": False, "counted_rows": 0}
        with stock_sink_table(spark, name, {**options, "log-dir": log_dir}) as table:
            try:
                for split_df in splits:
                    outcome["counted_rows"] += sum(
                        insert_into(table, split_df).counters.values()
                    )
            except ValueError:
                outcome["refused"] = True
        log_df = _rows_or_null_row(read_row_messages(spark, log_dir).select("message"))
        results.append(
            log_df.withColumns({key: lit(value) for key, value in outcome.items()})
        )
    return reduce(DataFrame.union, results).select(
        "sink_table", "refused", "message", col("counted_rows").cast("long")
    )


def log_level_routing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, writers: int = 4
) -> DataFrame:
    """Log the documents via the worker logger at INFO and WARN thresholds and return both results.

    The threshold suppresses messages but not counters, so WARN returns one row with a null
    message. Workers append to plain files, so the output directory must be mounted on every worker.
    """
    base_dir = resolve_output_folder(spark, output_dir)
    if not FileSystem(spark, base_dir).is_local:
        raise ValueError(
            "give an output_dir that is mounted on every worker, as file:/path"
        )
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    results = []
    for threshold in ("INFO", "WARN"):
        log_dir = resolve_output_folder(spark, f"{base_dir}/{threshold}")
        settings = {
            worker_log.LEVEL_SETTING: threshold,
            worker_log.FOLDER_SETTING: log_dir.removeprefix("file:"),
            # Without cleanup, the first write's shuffle files stay on disk during the second write.
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        }
        with session_settings(spark, settings):
            report = write_log(documents, SinkOptions("worker"), writers=writers)
        log_df = read_worker_logs(spark, log_dir).filter(is_row_message(col("message")))
        log_df = log_df.select("level", "message")
        log_df = log_df if threshold == "INFO" else _rows_or_null_row(log_df)
        results.append(
            log_df.select(lit(threshold).alias("threshold"), "*", _insert_count(report))
        )
    return reduce(DataFrame.union, results)


def _rows_or_null_row(rows: DataFrame) -> DataFrame:
    """Return ``rows``, or a single all-null row if it is empty."""
    return (
        create_local_dataframe(rows.sparkSession, [{}], rows.schema)
        if rows.isEmpty()
        else rows
    )


def _insert_count(report: WriteReport) -> Column:
    return lit(report.counters[COUNTERS[INSERT]]).cast("long").alias(COUNTERS[INSERT])


def log_multiline_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log each document as a single, possibly multiline, message and return the messages.

    The identifier looks like a format string but is printed literally, like all other text.
    """
    log_dir = resolve_output_folder(spark, output_dir)
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "text"
    )
    write_log(documents, SinkOptions("{} %s", log_dir=log_dir))
    return read_row_messages(spark, log_dir).select("message")


def log_changelog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log the stock changes without before-images and return the messages and row count.

    Rows with a null or unknown row kind are logged but not counted, so a mismatch between the
    message count and ``counted_rows`` indicates invalid source data.
    """
    log_dir = resolve_output_folder(spark, output_dir)
    changes = read_stock_rows(spark, data_dir, ROW_KIND, "id", "name", "qty", "depot")
    report = write_log(changes, SinkOptions("stock", log_dir=log_dir))
    row_count = lit(sum(report.counters.values())).cast("long").alias("counted_rows")
    return read_row_messages(spark, log_dir).select("message", row_count)


def changelog_all(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log all stock changes, ordered per article, and return the messages with their positions.

    Sorting one ``writer_no`` by ascending ``record_no`` gives the full history of each of its
    articles, with every before-image preceding its after-image.
    """
    log_dir = resolve_output_folder(spark, output_dir)
    changes = read_stock_changelog(spark, data_dir, "id", "name", "qty")
    write_log(
        changes,
        SinkOptions("stock", all_changelog_mode=True, log_dir=log_dir),
        keys=ARTICLE_KEY,
    )
    return read_row_messages(spark, log_dir).select("message", "writer_no", "record_no")


def log_event_changelog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log the changelog of each user's latest event and return the messages.

    Each event upserts its user's event type and value in cents, and an ``error`` event deletes the
    user. Events are deduplicated by ``user_id`` and ``event_id``, keeping the greatest by event
    type and then by cents.
    """
    log_dir = resolve_output_folder(spark, output_dir)
    cents = expr("if(abs(value) <= 1e15, CAST(round(value * 100) AS BIGINT), NULL)")
    events = read_table(spark, data_dir, "events").dropna(subset=["user_id"])
    upserts = to_upserts(
        events.withColumn("cents", cents),
        fields=["user_id", "event_type", "cents"],
        seq="event_id",
        deleted=col("event_type") == "error",
        priority=struct("event_type", "cents"),
    )
    options = SinkOptions("users", all_changelog_mode=True, log_dir=log_dir)
    write_log(expand_upserts(upserts, ["user_id"]), options, keys=["user_id"])
    return read_row_messages(spark, log_dir).select("message")


def log_key_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    share: float = 0.05,
) -> DataFrame:
    """Log all changes for a sample of articles and return input and logged row counts per article.

    Sampling by key keeps the log of a large stream readable, whereas sampling by row would leave
    gaps in each article's history.
    """
    log_dir = resolve_output_folder(spark, output_dir)
    changes = read_stock_changelog(
        spark, data_dir, "id", "name", "qty", "depot"
    ).dropna(subset=ARTICLE_KEY)
    is_sampled = in_key_sample(ARTICLE_KEY, share)
    options = SinkOptions("sample", all_changelog_mode=True, log_dir=log_dir)
    write_log(
        changes.filter(is_sampled).withColumn(TAG, col("id")), options, keys=ARTICLE_KEY
    )

    log_df = read_row_messages(spark, log_dir).selectExpr(
        "bigint(tag) AS id", "true AS is_logged"
    )
    return (
        log_df.union(changes.selectExpr("id", "false"))
        .groupBy("id")
        .agg(
            count_if(~col("is_logged")).alias("input_rows"),
            is_sampled.alias("chosen"),
            count_if("is_logged").alias("logged_rows"),
        )
    )


def log_json_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the JSON feed, quarantine invalid messages, log the rest and return each outcome.

    The outcome is ``logged``, ``quarantined`` or ``dropped`` (a valid before-image, which the sink
    skips in default mode). The first two are read back from the log and quarantine directories.
    """
    base_dir = resolve_output_folder(spark, output_dir)
    log_dir = f"{base_dir}/log"
    quarantine_dir = f"{base_dir}/quarantine"
    messages = read_table(spark, data_dir, "feed_messages")
    schema = "_row_kind string, id bigint, name string, qty int"
    with cached(
        decode_json(ensure_min_parallelism(messages), "payload", schema)
    ) as decoded_df:
        decoded_df.filter(isnull(DECODED_COLUMN)).drop(DECODED_COLUMN).write.parquet(
            quarantine_dir
        )
        valid_df = decoded_df.filter(isnotnull(DECODED_COLUMN)).select(
            "msg_id", f"{DECODED_COLUMN}.*"
        )
        write_log(
            valid_df.withColumn(TAG, col("msg_id")),
            SinkOptions("feed", log_dir=log_dir),
        )
        dropped_df = materialize(
            valid_df.filter(is_kind(UPDATE_BEFORE)).select("msg_id")
        )

    quarantined_df = spark.read.schema(messages.schema).parquet(quarantine_dir)
    return (
        read_row_messages(spark, log_dir)
        .selectExpr("bigint(tag) AS msg_id", "'logged' AS outcome", "message")
        .union(quarantined_df.selectExpr("msg_id", "'quarantined'", "NULL"))
        .union(dropped_df.selectExpr("msg_id", "'dropped'", "NULL"))
    )


def rate_limited_write(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rate: int = 10_000,
    writers: int = 8,
) -> DataFrame:
    """Log the shelf snapshots with a per-writer rate limit and return the messages and timings.

    The limit protects the log collector, which receives at most ``writers * rate`` rows per second.
    Writers block rather than drop rows. ``elapsed_seconds`` is measured from each writer's start.
    """
    log_dir = resolve_output_folder(spark, output_dir)
    snapshots = read_table(spark, data_dir, "shelf_snapshots").select(
        "id", "qty", "taken_on"
    )
    options = SinkOptions("paced", records_per_second=rate, log_dir=log_dir)
    write_log(snapshots, options, writers=writers)
    return read_row_messages(spark, log_dir).select(
        "message", "writer_no", "elapsed_seconds"
    )


def muted_write(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write two full tables to the muted sink and return the counters for each write.

    Every column of every row is read, so this measures source throughput without logging overhead.
    """
    base_dir = resolve_output_folder(spark, output_dir)
    summaries = []
    for table in ("stock_changelog", "lineitem"):
        log_dir = f"{base_dir}/{table}"
        options = SinkOptions(
            all_changelog_mode=True, mute_output=True, log_dir=log_dir
        )
        report = write_log(read_table(spark, data_dir, table), options)
        summary = _summarize_write(spark, report, log_dir).drop("message_bytes")
        summaries.append(summary.select(lit(table).alias("source_table"), "*"))
    return reduce(DataFrame.union, summaries)


def log_sink_fanout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fan out the stock changes to three sinks in one pass and return their counters and log sizes.

    ``full`` logs every change, ``negative`` logs only changes with a negative quantity, and
    ``meter`` counts rows without logging them.
    """
    base_dir = resolve_output_folder(spark, output_dir)
    routes = {
        "full": Route(SinkOptions("full", all_changelog_mode=True)),
        "negative": Route(where=col("qty") < 0),
        "meter": Route(SinkOptions(mute_output=True)),
    }
    changes = read_stock_rows(spark, data_dir, ROW_KIND, "id", "name", "qty")
    summaries = [
        _summarize_write(spark, report, fanout_log_dir(base_dir, name)).select(
            lit(name).alias("sink"), "*"
        )
        for name, report in write_fanout(changes, routes, base_dir).items()
    ]
    return reduce(DataFrame.union, summaries)


def _summarize_write(
    spark: SparkSession, report: WriteReport, log_dir: str
) -> DataFrame:
    """Return one row with a write's counters and the count and size of its logged messages."""
    counters = [
        lit(count).cast("long").alias(name) for name, count in report.counters.items()
    ]
    return measure_row_messages(spark, log_dir).select(*counters, "*")


def row_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counters the stock changes would produce in each changelog mode.

    The counters track messages rather than net rows, so they show how much log volume each mode
    saves.
    """
    return count_kinds_by_mode(read_stock_rows(spark, data_dir, ROW_KIND))


def row_kind_counts_per_writer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, writers: int = 8
) -> DataFrame:
    """Write the stock changes to the muted sink and return per-writer and total counters.

    Rows are partitioned by article, so the counters show the skew a keyed write would have.
    """
    log_dir = resolve_output_folder(spark, output_dir)
    options = SinkOptions(all_changelog_mode=True, mute_output=True, log_dir=log_dir)
    changes = read_stock_rows(spark, data_dir, ROW_KIND, "id")
    report = write_log(
        changes, options, keys=ARTICLE_KEY, writers=writers, per_writer=True
    )

    totals = create_map(
        *[lit(part) for entry in report.counters.items() for part in entry]
    )
    # List every writer explicitly, since Spark starts none for an empty table.
    all_writers = spark.range(writers, numPartitions=1).selectExpr(
        "int(id) AS writer_no"
    )
    return (
        all_writers.join(read_writer_counters(spark, log_dir), "writer_no", "left")
        .unpivot("writer_no", list(COUNTER_NAMES), "counter_name", "writer_count")
        .fillna({"writer_count": 0})
        .withColumn("total_count", totals[col("counter_name")].cast("long"))
    )
