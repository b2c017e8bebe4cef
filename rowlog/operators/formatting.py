"""Operators for previewing the sink's log messages and counters without writing any output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from rowlog.functions.columns import deduplicate_names
from rowlog.functions.kinds import COUNTERS, INSERT, UPDATE_BEFORE, get_row_kind
from rowlog.functions.render import row_message


def format_rows(
    df: DataFrame, identifier: str = "", keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns and formatted log ``message`` of each row. Supports streaming."""
    renamed = df.toDF(*deduplicate_names(df.columns))
    return renamed.select(
        *keep, row_message(renamed.schema, identifier).alias("message")
    )


def count_kinds(df: DataFrame) -> DataFrame:
    """Return one row with the total ``rows`` and a count per row kind. Supports streaming."""
    row_kind = get_row_kind(df.columns)
    counters = [
        count_if(row_kind == kind).alias(name) for kind, name in COUNTERS.items()
    ]
    return df.agg(count("*").alias("rows"), *counters)


def count_kinds_by_mode(df: DataFrame) -> DataFrame:
    """Compute the four row kind counters for each sink mode in a single pass over ``df``.

    ``sink_mode`` is ``all`` (every row kind is accepted), ``upsert`` (before-images are dropped) or
    ``insert_only`` (the row kind column is dropped).
    """
    zero = lit(0).cast("long")
    kind_counts = {kind: col(name) for kind, name in COUNTERS.items()}
    counts_by_mode = {
        "all": kind_counts,
        "upsert": {**kind_counts, UPDATE_BEFORE: zero},
        "insert_only": {**dict.fromkeys(COUNTERS, zero), INSERT: col("rows")},
    }
    mode_structs = [
        struct(
            lit(mode).alias("sink_mode"),
            *[counts[kind].alias(name) for kind, name in COUNTERS.items()],
        )
        for mode, counts in counts_by_mode.items()
    ]
    return count_kinds(df).select(inline(array(*mode_structs)))
