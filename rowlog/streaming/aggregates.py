"""Streaming aggregations. Each pre-aggregates before the shuffle to limit skew from hot keys."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

from rowlog.functions.clock import micros_since, add_micros
from rowlog.functions.columns import quote_identifier
from rowlog.functions.kinds import ROW_KIND, UPDATE_AFTER
from rowlog.operators.upserts import DELETED, upsert_order, value_columns
from rowlog.tasks import chunk_batches

# The initial watermark is 1970 and drops older rows, so event times use this date as their epoch.
_MIN_DATE = "0001-01-01"


def as_updates(stream: DataFrame) -> DataFrame:
    """Mark all rows of an update-mode stream as ``+U``, since Spark does not flag new keys."""
    return stream.withColumn(ROW_KIND, lit(UPDATE_AFTER))


def count_hourly_windows(
    stream: DataFrame, time_col: str, group_cols: Sequence[str], watermark_delay: str
) -> DataFrame:
    """Count rows (``n``) per group and ``hour``, for use in append mode.

    A window is emitted, and its state evicted, once the maximum event time is ``watermark_delay``
    past its end. ``time_col`` must be a ``TIMESTAMP_NTZ``; rows where it is null are dropped.
    """
    event_time = timestamp_micros(micros_since(col(time_col), _MIN_DATE))
    hour = add_micros(unix_micros("window.start"), _MIN_DATE)
    return (
        stream.dropna(subset=[time_col])
        .select(*group_cols, event_time.alias("_time"))
        .withWatermark("_time", watermark_delay)
        .groupBy(window("_time", "1 hour"), *group_cols)
        .agg(count("*").alias("n"))
        .select(hour.alias("hour"), *group_cols, "n")
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate rows of primitive values, emitting each in the first micro-batch containing it.

    ``dropDuplicates`` alone would shuffle all duplicates of a row to one task, so each task
    deduplicates locally first.
    """

    def deduplicate_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            distinct = chunk.group_by(chunk.column_names, use_threads=False).aggregate(
                []
            )
            yield from distinct.to_batches()

    return stream.mapInArrow(deduplicate_chunks, stream.schema).dropDuplicates()


def add_up(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum every non-key column."""
    value_cols = [name for name in rows.columns if name not in keys]
    return rows.groupBy(*keys).agg(
        *[F.sum(quote_identifier(name)).alias(name) for name in value_cols]
    )


def union_join_sides(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return the union of two upsert streams and a struct of their left join's values.

    Both streams must have the join key ``keys``. Aggregate the union with :func:`latest_sides`.
    The struct is null while the left side has no row.
    """

    def pack_side(upserts: DataFrame, name: str) -> DataFrame:
        value_struct = when(~col(DELETED), struct(*value_columns(upserts, keys)))
        return upserts.select(
            *keys, value_struct.alias(name), upsert_order().alias(f"{name}_order")
        )

    union_df = pack_side(left, "_left").unionByName(
        pack_side(right, "_right"), allowMissingColumns=True
    )
    value_cols = [f"_left.{name}" for name in value_columns(left, keys)]
    value_cols += [f"_right.{name}" for name in value_columns(right, keys)]
    return union_df, when(isnotnull("_left"), struct(*value_cols))


def latest_sides(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row per key for each side of :func:`union_join_sides`."""
    agg_exprs = []
    for side in ("_left", "_right"):
        order_col = f"{side}_order"
        agg_exprs += [
            max_by(side, order_col).alias(side),
            F.max(order_col).alias(order_col),
        ]
    return rows.groupBy(*keys).agg(*agg_exprs)
