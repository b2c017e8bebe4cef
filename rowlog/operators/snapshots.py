"""Operators for tables that store full snapshots of a keyed table, identified by a version column."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    broadcast,
    col,
    isnotnull,
    lit,
    stack,
    struct,
    when,
)
from pyspark.sql.types import StructType

from rowlog.functions.columns import columns_except
from rowlog.operators.changelog import NEW, OLD, to_changes_skip_unchanged
from rowlog.session import create_local_dataframe

_MAX_VERSIONS = 1_000_000


def list_versions(df: DataFrame, version_col: str) -> list:
    """Return the distinct non-null snapshot or batch versions in ascending order.

    The result grows with elapsed time rather than row count. More than ``_MAX_VERSIONS`` values
    suggests that the wrong column was passed, and raises ``ValueError``.
    """
    distinct_versions = (
        df.select(version_col).dropna().distinct().limit(_MAX_VERSIONS + 1).toArrow()
    )
    if len(distinct_versions) > _MAX_VERSIONS:
        raise ValueError(f"{version_col} has more than {_MAX_VERSIONS} values")
    return sorted(distinct_versions.column(0).to_pylist())


def get_latest_snapshot(snapshots: DataFrame, version_col: str) -> DataFrame:
    """Return the latest snapshot, using a filter that can be pushed down to the scan."""
    latest_version = snapshots.agg(F.max(version_col)).first()[0]
    return snapshots.filter(col(version_col) == latest_version).drop(version_col)


def diff_snapshots(
    snapshots: DataFrame,
    keys: Sequence[str],
    version_col: str,
    versions: Sequence | None = None,
) -> DataFrame:
    """Compute the changelog between consecutive snapshots.

    The output has ``version_col``, ``keys``, ``_row_kind`` and the value columns. Each row is
    emitted as an after-image for its own version and a before-image for the next, and a single
    aggregation pairs them. The first snapshot is compared with an empty table.

    Args:
        snapshots: Snapshot rows. Rows with the same key and version are treated as duplicates.
        keys: Key columns.
        version_col: Numeric or date column that orders the snapshots.
        versions: All versions in ascending order. Required if some snapshots may be empty.
    """
    if versions is None:
        versions = list_versions(snapshots, version_col)
    version_type = snapshots.schema[version_col].dataType
    next_version_lookup = create_local_dataframe(
        snapshots.sparkSession,
        [
            {version_col: version, "_next": next_version}
            for version, next_version in pairwise(versions)
        ],
        StructType().add(version_col, version_type).add("_next", version_type),
    )

    value_struct = struct(*columns_except(snapshots, *keys, version_col))
    stacked_versions = stack(lit(2), version_col, lit(True), "_next", lit(False))
    transitions = (
        snapshots.join(broadcast(next_version_lookup), version_col, "left")
        .select(
            *keys,
            value_struct.alias("_row"),
            stacked_versions.alias(version_col, "_is_new"),
        )
        .filter(isnotnull(version_col))
        .groupBy(*keys, version_col)
        .agg(
            any_value(when(~col("_is_new"), col("_row")), True).alias(OLD),
            any_value(when(col("_is_new"), col("_row")), True).alias(NEW),
        )
    )
    return to_changes_skip_unchanged(transitions, [version_col, *keys])
