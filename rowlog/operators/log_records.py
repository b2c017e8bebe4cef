"""Parse writer log lines into multi-line records and rebuild table rows from those records.

Input lines have the columns ``run_id`` and ``writer_no`` (which identify the file), ``line_no`` and
``line``. Rows with the same file and ``line_no`` are treated as duplicates.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    max_by,
    nullif,
    octet_length,
    sort_array,
    struct,
    substr,
    substring_index,
    when,
)

from rowlog.functions import log_text
from rowlog.functions.clock import micros_since
from rowlog.functions.kinds import DELETE, INSERT, ROW_KIND, SEQ, UPDATE_AFTER
from rowlog.operators.timeline import Timeline, running_max
from rowlog.operators.upserts import replay_changelog
from rowlog.storage import FileSystem, materialize
from rowlog.wording import FIELD_SEPARATOR, INFO, NULL_TEXT

WRITER_KEY = ["run_id", "writer_no"]
LINE_KEY = [*WRITER_KEY, "line_no"]

_ARCHIVE_SCHEMA = """
    run_id bigint, writer_no int, line_no bigint, logged_at timestamp_ntz, level string,
    message string, print_identifier string, row_kind string, day date"""
_COMPLETED = "_completed"
_INTEGER_PATTERN = r"-?\d{1,18}"


def assemble_records(lines: DataFrame) -> DataFrame:
    """Group log lines into one row per record, keyed by the ``line_no`` of its first line.

    A line with a valid leading timestamp starts a record; other lines continue the previous one.
    ``level`` and ``message`` are null unless a known log level follows the timestamp.
    ``print_identifier`` and ``row_kind`` are set for the sink's row messages. Large files are split
    across tasks; only the lines of a single record need to be colocated for concatenation.
    """
    lines = lines.select(*LINE_KEY, "line").dropna(subset=["line"])
    start_line_no = when(_is_record_start(), col("line_no"))
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))["line"]
    text, level = col("text"), col("level")
    info_message = when(level == INFO, col("message"))
    return (
        Timeline(lines, WRITER_KEY, "line_no")
        .walk(lines, opened_at=running_max(start_line_no))
        .dropna(subset=["opened_at"])
        .groupBy(*WRITER_KEY, "opened_at")
        .agg(array_join(sorted_lines, "\n").alias("text"))
        .withColumnRenamed("opened_at", "line_no")
        .withColumns(
            {
                "logged_at": log_text.extract_timestamp(text),
                "level": log_text.extract_level(text),
            }
        )
        .withColumn("message", log_text.extract_message(text, level))
        .withColumn("print_identifier", log_text.extract_identifier(info_message))
        .withColumn("row_kind", log_text.extract_row_kind(info_message))
        .drop("text")
    )


def find_orphan_lines(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Return distinct lines not in any record: null lines and those before a file's first record."""
    # Materialize so Spark can broadcast this side if small, or replicate it for a skew join.
    first_record_starts = materialize(
        records.groupBy(*WRITER_KEY).agg(F.min("line_no").alias("start"))
    )
    return (
        lines.filter(~_is_record_start())
        .select(*LINE_KEY, "line")
        .distinct()
        .join(first_record_starts, WRITER_KEY, "left")
        .filter("line IS NULL OR start IS NULL OR line_no < start")
        .drop("start")
    )


def _is_record_start() -> Column:
    return log_text.extract_timestamp(col("line")).isNotNull()


def archive_records(
    lines: DataFrame, archive_dir: str, quarantine_dir: str
) -> DataFrame:
    """Append the records in ``lines`` to an archive partitioned by day and return the full archive.

    Pass each file from its first line. The write is idempotent, so it can be rerun as files grow,
    and it scans only the archive partitions that have incoming records. An archived record that has
    gained lines is superseded by its longer version. Orphan lines go to ``quarantine_dir``.
    """
    spark = lines.sparkSession
    records = materialize(
        assemble_records(lines).withColumn("day", col("logged_at").cast("date"))
    )
    days = [
        day for (day,) in records.select(col("day").cast("string")).distinct().collect()
    ]
    archived_lengths = read_archive(spark, archive_dir, days).select(
        *LINE_KEY, _message_length().alias("stored")
    )
    joined = records.join(archived_lengths, LINE_KEY, "left")
    new_or_updated = materialize(
        joined.filter(isnull("stored") | (_message_length() > col("stored")))
    )
    for output_dir, is_update in (
        (archive_dir, False),
        (f"{archive_dir}/{_COMPLETED}", True),
    ):
        to_append = new_or_updated.filter(isnotnull("stored") == is_update).drop(
            "stored"
        )
        to_append.hint("rebalance", "day").write.mode("append").partitionBy(
            "day"
        ).parquet(output_dir)

    orphan_lines = find_orphan_lines(lines, records)
    if FileSystem(spark, quarantine_dir).names_in(quarantine_dir):
        quarantined_lines = spark.read.schema(orphan_lines.schema).parquet(
            quarantine_dir
        )
        orphan_lines = orphan_lines.join(quarantined_lines, LINE_KEY, "left_anti")
    orphan_lines.write.mode("append").parquet(quarantine_dir)
    return read_archive(spark, archive_dir)


def read_archive(
    spark: SparkSession, archive_dir: str, days: Sequence[str] | None = None
) -> DataFrame:
    """Read archived records, optionally limited to the given ``days`` (``yyyy-MM-dd``).

    The archive is append-only. The few records that were completed after being archived are stored
    in a hidden side table and replace their truncated versions on read.
    """
    fs = FileSystem(spark, archive_dir)

    def list_partition_paths(table_dir: str) -> list[str]:
        existing_days = {
            name[4:] for name in fs.names_in(table_dir) if name.startswith("day=")
        }
        return [
            f"{table_dir}/day={day}"
            for day in (existing_days if days is None else existing_days & set(days))
        ]

    def read_table(table_dir: str) -> DataFrame:
        reader = spark.read.schema(_ARCHIVE_SCHEMA)
        paths = list_partition_paths(table_dir)
        return (
            reader.option("basePath", table_dir).parquet(*paths)
            if paths
            else reader.parquet()
        )

    if not list_partition_paths(f"{archive_dir}/{_COMPLETED}"):
        return read_table(archive_dir)
    completed = read_table(f"{archive_dir}/{_COMPLETED}")
    longest_versions = completed.groupBy(*LINE_KEY).agg(
        max_by(struct("*"), _message_length()).alias("record")
    )
    return (
        read_table(archive_dir)
        .join(completed, LINE_KEY, "left_anti")
        .union(longest_versions.select("record.*"))
    )


def _message_length() -> Column:
    return coalesce(octet_length("message"), lit(0))


def find_failures(records: DataFrame) -> DataFrame:
    """Return each ERROR record with the preceding ``last_row_message`` and the writer's ``down_ms``.

    A row message is reported only if the writer has not reopened since logging it. Downtime is
    measured until the writer next opens, and is null if it never does.
    """
    message = col("message")
    is_error = col("level") == "ERROR"
    first_line = substring_index(message, "\n", 1)
    is_open_event = (col("level") == INFO) & log_text.is_open_notice(first_line)
    is_row_event = (col("level") == INFO) & log_text.is_row_message(message)
    events = records.filter(is_error | is_open_event | is_row_event)
    events = materialize(events.select(*LINE_KEY, "logged_at", "level", "message"))

    non_error_event = when(
        ~is_error, struct("line_no", when(is_row_event, message).alias("row"))
    )
    with_last_event = Timeline(events, WRITER_KEY, "line_no").walk(
        events, last=running_max(non_error_event)
    )
    reverse_order = (-col("line_no")).alias("age")
    lifecycle_events = materialize(
        with_last_event.filter(is_error | is_open_event).select(
            *events.columns, "last", reverse_order
        )
    )
    logged_at_micros = micros_since(col("logged_at"))
    open_event = when(is_open_event, struct("age", logged_at_micros.alias("micros")))
    return (
        Timeline(lifecycle_events, WRITER_KEY, "age")
        .walk(lifecycle_events, next=running_max(open_event))
        .filter(is_error)
        .select(
            *LINE_KEY,
            col("logged_at").alias("failed_at"),
            message.alias("error_message"),
            col("last.row").alias("last_row_message"),
            call_function(
                "div", col("next.micros") - logged_at_micros, lit(1000)
            ).alias("down_ms"),
        )
    )


def rebuild_table(
    records: DataFrame, key_col: str, text_col: str, amount_col: str
) -> DataFrame:
    """Rebuild the latest state of a ``key_col, text_col, amount_col`` table from each writer's log.

    The sink does not quote values, so parsing relies on there being a single text field: everything
    between the two numeric fields. Truncated records, non-change records and before-images are
    skipped. ``line_no`` is the line that last inserted or updated the row.
    """
    kinds_pattern = "|".join(map(re.escape, (INSERT, UPDATE_AFTER, DELETE)))
    fields_pattern = FIELD_SEPARATOR.join(
        [_INTEGER_PATTERN, "(?s:.*)", f"(?:{_INTEGER_PATTERN}|{NULL_TEXT})"]
    )
    row = col("row")
    first_token = col("first")
    last_token = col("last")
    text_value = substr(
        row,
        length(first_token) + len(FIELD_SEPARATOR) + 1,
        length(row)
        - length(first_token)
        - length(last_token)
        - 2 * len(FIELD_SEPARATOR),
    )
    row_text = log_text.extract_row_text(when(col("level") == INFO, col("message")))
    changes = (
        # explode() blocks predicate pushdown, so the text is extracted once, not per use in the filter.
        records.select(*LINE_KEY, explode(array(row_text)).alias("row"))
        .filter(
            row.rlike(
                log_text.anchor_pattern(rf"(?:{kinds_pattern})\[{fields_pattern}\]")
            )
        )
        .withColumn("first", substring_index(row, FIELD_SEPARATOR, 1))
        .withColumn("last", substring_index(row, FIELD_SEPARATOR, -1))
        .select(
            *WRITER_KEY,
            substring_index(first_token, "[", -1).try_cast("long").alias(key_col),
            nullif(text_value, lit(NULL_TEXT)).alias(text_col),
            substring_index(last_token, "]", 1).try_cast("long").alias(amount_col),
            substring_index(first_token, "[", 1).alias(ROW_KIND),
            col("line_no").alias(SEQ),
        )
    )
    return replay_changelog(changes, [*WRITER_KEY, key_col]).withColumnRenamed(
        SEQ, "line_no"
    )
