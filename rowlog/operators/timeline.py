"""Skew-aware window functions over each key's ordered rows.

A standard window sorts all rows of a key in one task. This module range-partitions hot keys into
slices that are processed in parallel. Each slice is also aggregated into one summary row, and the
summaries carry state across slice boundaries. All other keys use only a standard window.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from rowlog.functions.columns import columns_except
from rowlog.storage import cached, materialize

HOT_KEY_ROWS_SETTING = "spark.rowlog.minHotKeyRows"

# A key is hot if it has this many rows and would also fill half of an average shuffle partition.
_MIN_HOT_KEY_ROWS = 50_000
_SLICES_PER_PARTITION = 8
_MIN_SLICES_PER_KEY = 4
_SAMPLES_PER_SLICE = 8
# Caps the size of the sample, boundary list and broadcast summaries regardless of input size.
_MAX_SLICES = 2**15

_SLICE = "_slice"
_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


class SlicedWindowFunction(NamedTuple):
    """A window function that can be computed per slice and then merged.

    Attributes:
        within: Computes the partial result over the rows of one slice.
        summary: Aggregates a slice into a single value, given the sort key.
        across: Computes the state carried in from other slices, as a window over the summaries.
        combine: Merges the ``within`` and ``across`` results into the final value.
        counts_copies: Whether duplicates affect the summary. If not, the deduplication shuffle is
            skipped when computing it.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    counts_copies: bool = False


def previous_row(*fields: Column | str) -> SlicedWindowFunction:
    """Return ``fields`` from the key's previous row as a struct, or null for its first row."""
    row = struct(*fields)
    return SlicedWindowFunction(
        within=lambda rows: lag(row).over(rows),
        summary=lambda sort_key: max_by(row, sort_key),
        across=lambda summary, slice_window: lag(summary).over(slice_window),
        combine=coalesce,
    )


def running_sum(value: Column) -> SlicedWindowFunction:
    """Return the running sum per key, including the current row. ``value`` must not be null."""
    return SlicedWindowFunction(
        within=lambda rows: F.sum(value).over(
            rows.rowsBetween(_START, Window.currentRow)
        ),
        summary=lambda sort_key: F.sum(value),
        across=lambda summary, slice_window: F.sum(summary).over(
            slice_window.rowsBetween(_START, -1)
        ),
        combine=lambda partial_sum, offset: coalesce(partial_sum + offset, partial_sum),
        counts_copies=True,
    )


def running_max(value: Column) -> SlicedWindowFunction:
    """Return the running maximum per key, including the current row."""
    return SlicedWindowFunction(
        within=lambda rows: F.max(value).over(
            rows.rowsBetween(_START, Window.currentRow)
        ),
        summary=lambda sort_key: F.max(value),
        across=lambda summary, slice_window: F.max(summary).over(
            slice_window.rowsBetween(_START, -1)
        ),
        combine=greatest,
    )


def overall_max(value: Column) -> SlicedWindowFunction:
    """Return the maximum over all rows of the key, both preceding and following."""
    return SlicedWindowFunction(
        within=lambda rows: F.max(value).over(rows.rowsBetween(_START, _END)),
        summary=lambda sort_key: F.max(value),
        across=lambda summary, slice_window: F.max(summary).over(
            slice_window.rowsBetween(_START, _END)
        ),
        combine=greatest,
    )


class Timeline:
    """A per-key row ordering, with slice boundaries for splitting hot keys::

        Timeline(samples, ["writer"], "tick").walk(samples, before=previous_row("reading"))

    Rows are deduplicated on ``keys``, ``position`` and ``ties`` before window functions are applied.

    Args:
        rows: DataFrame to sample for slice boundaries. Boundaries affect only load balancing, never
            results, so this can be a cheaper DataFrame upstream of the one passed to :meth:`walk`.
        keys: Columns to partition by. Null is treated as a regular key value.
        position: Integer column that orders each key's rows. Nulls sort first.
        ties: Tiebreaker columns that order rows with the same position.
        prefer: Columns that choose between conflicting duplicates; the highest value is kept.
        longest: Upper bound on rows per key, if known. Sampling is skipped if this does not exceed
            the hot key threshold.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        position: str,
        ties: Sequence[str] = (),
        prefer: Sequence[str] = (),
        longest: float = math.inf,
    ):
        self._keys = list(keys)
        self._step = [position, *ties]
        self._order = [position, *ties, *prefer]
        self._point = struct(
            xxhash64(*keys).alias("key"),
            coalesce(position, lit(-(2**63))).alias("position"),
        )
        self._cuts = self._find_cuts(rows, longest)
        self._group = [*keys, _SLICE] if self._cuts else self._keys

    def walk(self, rows: DataFrame, **window_funcs: SlicedWindowFunction) -> DataFrame:
        """Deduplicate ``rows`` and add one column per window function.

        If any key was split, a ``_slice`` column is also added so a second call needs no shuffle.
        """
        deduplicated = self._steps(rows)
        window = Window.partitionBy(*self._group).orderBy(*self._order)
        windowed = deduplicated.withColumns(
            {name: func.within(window) for name, func in window_funcs.items()}
        )
        if not self._cuts:
            return windowed

        # Also join on the keys, because keys with colliding hashes share the same slices.
        join_condition = [
            col(_SLICE) == col("_for_slice"),
            struct(*self._keys) == col("_for_key"),
        ]
        combined_cols = {
            name: func.combine(col(name), col("_carried")[name])
            for name, func in window_funcs.items()
        }
        return (
            windowed.join(
                broadcast(self._carried(rows, window_funcs)), join_condition, "left"
            )
            .withColumns(combined_cols)
            .drop("_for_slice", "_for_key", "_carried")
        )

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize an expensive input if hot keys would make :meth:`walk` read it twice."""
        return materialize(rows) if self._cuts else rows

    def _steps(self, rows: DataFrame) -> DataFrame:
        if len(set(self._cuts)) < len(self._cuts):
            # A repeated boundary means that duplicates of one row fill an entire slice, so
            # pre-aggregate them before the shuffle.
            preferred_row = max_by(
                struct(*columns_except(rows)), struct(*self._order)
            ).alias("_row")
            rows = (
                rows.groupBy(*self._keys, *self._step)
                .agg(preferred_row)
                .select("_row.*")
            )
        dedup_key = struct(*self._step)
        window = Window.partitionBy(*self._group).orderBy(*self._order)
        is_preferred = ~lead(dedup_key).over(window).eqNullSafe(dedup_key)
        return (
            self._sliced(rows)
            .withColumn("_is_best", is_preferred)
            .filter("_is_best")
            .drop("_is_best")
        )

    def _carried(
        self, rows: DataFrame, window_funcs: Mapping[str, SlicedWindowFunction]
    ) -> DataFrame:
        """Compute the state that each slice of a hot key needs from the key's other slices."""
        hot_rows = rows.filter(self._is_hot())
        needs_dedup = any(func.counts_copies for func in window_funcs.values())
        sort_key = struct(*self._order)
        slice_window = Window.partitionBy(*self._keys).orderBy(_SLICE)
        state_cols = [
            func.across(name, slice_window).alias(name)
            for name, func in window_funcs.items()
        ]
        return (
            (self._steps(hot_rows) if needs_dedup else self._sliced(hot_rows))
            .groupBy(*self._group)
            .agg(
                *[
                    func.summary(sort_key).alias(name)
                    for name, func in window_funcs.items()
                ]
            )
            .select(
                col(_SLICE).alias("_for_slice"),
                struct(*self._keys).alias("_for_key"),
                struct(*state_cols).alias("_carried"),
            )
        )

    def _find_cuts(self, rows: DataFrame, longest: float) -> list[tuple[int, int]]:
        """Return boundaries that split each hot key into evenly sized slices, in ascending order.

        A single pass samples at the highest rate that could be needed. The sample is used to
        estimate the row count, then downsampled to a bounded size before it is collected.
        """
        spark = rows.sparkSession
        hot_key_threshold = int(
            spark.conf.get(HOT_KEY_ROWS_SETTING, str(_MIN_HOT_KEY_ROWS))
        )
        if longest <= hot_key_threshold:
            return []
        num_partitions = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            spark.sparkContext.defaultParallelism,
        )
        num_slices = min(_SLICES_PER_PARTITION * num_partitions, _MAX_SLICES)
        min_slice_rows = max(hot_key_threshold // _MIN_SLICES_PER_KEY, 1)
        fraction = min(_SAMPLES_PER_SLICE / min_slice_rows, 1.0)
        with cached(
            rows.sample(fraction, seed=0).select(self._point.alias("point"))
        ) as points:
            rows_per_slice = max(
                min_slice_rows, round(points.count() / fraction) // num_slices
            )
            stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
            downsampled = points.sample(
                min(stride / rows_per_slice / fraction, 1.0), seed=1
            )
            sample = sorted(map(tuple, downsampled.select("point.*").collect()))

        boundaries = []
        for _, key_group in groupby(sample, key=lambda point: point[0]):
            key_points = list(key_group)
            if len(key_points) >= _MIN_SLICES_PER_KEY * stride:
                boundaries += key_points[stride::stride]
        return boundaries

    def _is_hot(self) -> Column:
        return self._point["key"].isin(*{key_hash for key_hash, _ in self._cuts})

    def _sliced(self, rows: DataFrame) -> DataFrame:
        """Assign a slice ID to each row of a hot key by binary search over the boundaries."""
        if not self._cuts or _SLICE in rows.columns:
            return rows
        boundaries_json = json.dumps(
            [
                {"key": key_hash, "position": position}
                for key_hash, position in self._cuts
            ]
        )
        boundaries_sql = f"from_json('{boundaries_json}', 'array<struct<key: bigint, position: bigint>>')"
        strides = ", ".join(
            str(2**bit) for bit in reversed(range(len(self._cuts).bit_length()))
        )
        search_sql = f"""
            aggregate(array({strides}), 0, (passed, stride) ->
                if(get({boundaries_sql}, passed + stride - 1) <= _point, passed + stride, passed))
        """
        slice_id = when(self._is_hot(), expr(search_sql))
        return (
            rows.withColumn("_point", self._point)
            .withColumn(_SLICE, slice_id)
            .drop("_point")
        )
