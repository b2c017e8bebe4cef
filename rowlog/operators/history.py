"""Conversion of a changelog to a slowly changing dimension (SCD Type 2) history table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, stack, struct, when

from rowlog.functions.columns import columns_except
from rowlog.functions.kinds import ROW_KIND, SEQ, is_addition, kind_rank
from rowlog.operators.changelog import filter_applicable_changes
from rowlog.operators.timeline import Timeline, overall_max, previous_row, running_sum


def build_version_history(
    changelog: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Return one row per version: ``keys``, 1-based ``version_no``, values and validity interval.

    Each addition opens a version, and the key's next change of any kind closes it. The interval is
    ``from_seq`` to ``to_seq``, with those changes' ``time_col`` as ``valid_from`` and ``valid_to``.
    Open versions are flagged ``is_current``. Duplicate changes count once.
    """
    value_cols = columns_except(changelog, SEQ, ROW_KIND, time_col, *keys)
    changes = filter_applicable_changes(changelog, keys).withColumn(
        "_rank", kind_rank()
    )
    sort_key = struct(SEQ, "_rank")
    boundary = struct(SEQ, col(time_col).alias("time"))
    opened = when(
        is_addition(), struct(struct(*value_cols).alias("row"), boundary.alias("start"))
    )
    windowed = Timeline(changes, keys, SEQ, ties=["_rank"]).walk(
        changes,
        _before=previous_row(opened.alias("version")),
        _versions=running_sum(is_addition().cast("long")),
        _last=overall_max(sort_key),
    )
    closed = (
        col("_before.version"),
        col("_versions") - is_addition().cast("long"),
        boundary,
    )
    current = when(sort_key == col("_last"), opened), col("_versions"), lit(None)
    return (
        windowed.select(
            *keys, stack(lit(2), *closed, *current).alias("_own", "version_no", "_end")
        )
        .filter(isnotnull("_own"))
        .select(
            *keys,
            "version_no",
            "_own.row.*",
            col("_own.start")[SEQ].alias("from_seq"),
            col("_end")[SEQ].alias("to_seq"),
            col("_own.start.time").alias("valid_from"),
            col("_end.time").alias("valid_to"),
            isnull("_end").alias("is_current"),
        )
    )
