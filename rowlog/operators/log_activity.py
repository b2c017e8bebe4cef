"""Writer activity derived from individual log lines: replays, peak rates and startup notices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    lit,
    min_by,
    octet_length,
    pmod,
    struct,
    when,
    zeroifnull,
)

from rowlog.functions import log_text
from rowlog.functions.clock import MICROS_PER_SECOND, hour_start, micros_since
from rowlog.operators.log_records import LINE_KEY, WRITER_KEY
from rowlog.operators.timeline import Timeline, running_max

VOLUME_KEY = ["print_identifier", "hour_start"]

_MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


def row_lines(lines: DataFrame) -> DataFrame:
    """Keep lines that start a row message, adding ``logged_at`` and ``message``. Supports streaming."""
    line = col("line")
    parsed = {
        "logged_at": log_text.extract_timestamp(line),
        "message": log_text.extract_info_message(line),
    }
    # The first filter is cheap and is pushed down to the scan.
    return (
        lines.filter(log_text.is_row_message(line))
        .withColumns(parsed)
        .dropna(subset=["message"])
    )


def count_replays(lines: DataFrame) -> DataFrame:
    """Count each writer's ``openings``, ``row_lines`` and ``replayed_lines``.

    Each open notice starts a new writer session. A row line is a replay if its message was logged
    in an earlier session, so only lines from the first session with that message are originals.
    """
    message = log_text.extract_info_message(col("line"))
    events = lines.withColumn("message", message).select(
        *LINE_KEY,
        when(log_text.is_open_notice(col("message")), col("line_no")).alias("opening"),
        when(log_text.is_row_message(col("message")), col("message")).alias(
            "row_message"
        ),
    )
    return (
        Timeline(lines, WRITER_KEY, "line_no")
        .walk(events, life=running_max(col("opening")))
        .groupBy(*WRITER_KEY, "row_message", "life")
        .agg(
            count("opening").alias("openings"), count("row_message").alias("row_lines")
        )
        .groupBy(*WRITER_KEY, "row_message")
        .agg(
            F.sum("openings").alias("openings"),
            F.sum("row_lines").alias("row_lines"),
            min_by("row_lines", struct("life")).alias("originals"),
        )
        .groupBy(*WRITER_KEY)
        .agg(
            F.sum("openings").alias("openings"),
            F.sum("row_lines").alias("row_lines"),
            F.sum(col("row_lines") - col("originals")).alias("replayed_lines"),
        )
    )


def compute_peak_rates(lines: DataFrame) -> DataFrame:
    """Compute each writer's total ``row_lines`` and peak count in a one-second sliding window.

    Lines are pre-aggregated by millisecond and partitioned by minute, with a one-second overlap
    from the previous minute. This limits each window partition to 61,000 rows.
    """
    micros = col("at")
    counts = (
        row_lines(lines)
        .select(*LINE_KEY, micros_since(col("logged_at")).alias("at"))
        .groupBy(*WRITER_KEY, "at")
        .agg(count_distinct("line_no").alias("lines"))
    )
    buckets = [
        ts - pmod(ts, _MICROS_PER_MINUTE) for ts in (micros, micros + MICROS_PER_SECOND)
    ]
    minute_window = Window.partitionBy(*WRITER_KEY, "minute").orderBy("at")
    # Two cumulative sums take one pass, whereas a sliding frame is recomputed for every row.
    running_total, expired_total = (
        F.sum("lines").over(
            minute_window.rangeBetween(Window.unboundedPreceding, frame_end)
        )
        for frame_end in (Window.currentRow, -MICROS_PER_SECOND)
    )
    return (
        counts.withColumn("minute", explode(array_distinct(array(*buckets))))
        .withColumn("in_last_second", running_total - zeroifnull(expired_total))
        .filter(micros >= col("minute"))
        .groupBy(*WRITER_KEY)
        .agg(
            F.sum("lines").alias("row_lines"),
            F.max("in_last_second").alias("peak_per_second"),
        )
    )


def extract_logged_options(lines: DataFrame) -> DataFrame:
    """Extract ``announced_cap`` and ``announced_muted`` for each run with startup notices."""
    message = col("message")
    return (
        lines.filter(log_text.may_be_notice(col("line")))
        .withColumn("message", log_text.extract_info_message(col("line")))
        .groupBy("run_id")
        .agg(
            F.max(log_text.extract_rate_limit(message)).alias("announced_cap"),
            bool_or(log_text.is_mute_notice(message)).alias("announced_muted"),
        )
    )


def extract_logged_kinds(lines: DataFrame) -> DataFrame:
    """Extract the ``row_kind`` and mute notice flag (``muted``) from each distinct log line."""
    message = col("message")
    return (
        lines.withColumn("message", log_text.extract_info_message(col("line")))
        .select(
            *LINE_KEY,
            log_text.extract_row_kind(message).alias("row_kind"),
            log_text.is_mute_notice(message).alias("muted"),
        )
        .distinct()
    )


def compute_line_volumes(lines: DataFrame) -> DataFrame:
    """Return each row line's identifier, hour and volume metrics. Supports streaming."""
    line_bytes = octet_length("line").cast("long")
    return row_lines(lines).select(
        *LINE_KEY,
        log_text.extract_identifier(col("message")).alias("print_identifier"),
        hour_start(col("logged_at")).alias("hour_start"),
        lit(1).cast("long").alias("row_lines"),
        line_bytes.alias("line_bytes"),
        line_bytes.alias("longest_bytes"),
    )


def add_volumes(volumes: DataFrame) -> DataFrame:
    """Aggregate per-line or previously aggregated volumes by identifier and hour."""
    return volumes.groupBy(*VOLUME_KEY).agg(
        F.sum("row_lines").alias("row_lines"),
        F.sum("line_bytes").alias("line_bytes"),
        F.max("longest_bytes").alias("longest_bytes"),
    )
