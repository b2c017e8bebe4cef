"""Estimates for sink capacity planning. Tasks emit fixed-size sketches instead of shuffling rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    octet_length,
    percentile_approx,
    pmod,
    when,
    xxhash64,
)

from rowlog.functions.kinds import ROW_KIND, is_known_kind
from rowlog.functions.render import row_message

# 2^14 HyperLogLog registers give a standard error of 0.8% on distinct key counts.
_KEY_SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000
_PERCENTILES = (50, 90, 99)
_SAMPLE_BUCKETS = 1_000_000


def estimate_distinct_keys(
    df: DataFrame, keys: Sequence[str], step_col: str
) -> DataFrame:
    """Return ``row_count`` and estimated distinct ``batch_keys`` and ``keys_so_far`` per step."""
    sketch = hll_sketch_agg(xxhash64(*keys), _KEY_SKETCH_BITS)
    step_sketches = df.groupBy(step_col).agg(
        count("*").alias("row_count"), sketch.alias("sketch")
    )
    # An unpartitioned window is safe here: its input is one sketch per step.
    cumulative_window = Window.orderBy(step_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return step_sketches.select(
        step_col,
        "row_count",
        hll_sketch_estimate("sketch").alias("batch_keys"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "keys_so_far"
        ),
    )


def find_hot_keys(df: DataFrame, key_col: str, min_fraction: float) -> DataFrame:
    """Return keys whose ``rows`` count is at least ``min_fraction`` of ``total_rows``.

    Null keys are excluded from both counts. A frequent-items sketch yields at most
    ``1 / min_fraction`` candidates with no false negatives. A second pass counts the candidates
    exactly, so the long tail of other keys is never shuffled.
    """
    non_null_keys = df.select(key_col).dropna()
    candidates = non_null_keys.freqItems([key_col], min_fraction).first()[0]
    return (
        non_null_keys.groupBy(
            when(col(key_col).isin(candidates), col(key_col)).alias(key_col)
        )
        .agg(count("*").alias("rows"))
        # An unpartitioned window is safe here: one row per candidate plus one for all other keys.
        .withColumn("total_rows", F.sum("rows").over(Window.partitionBy()))
        .filter(isnotnull(key_col) & (col("rows") / col("total_rows") >= min_fraction))
    )


def estimate_message_sizes(changelog: DataFrame, identifier: str = "") -> DataFrame:
    """Return the message count and total, max and percentile UTF-8 sizes per known row kind."""
    size_bytes = octet_length(row_message(changelog.schema, identifier)).cast("long")
    quantiles = [percentile / 100 for percentile in _PERCENTILES]
    return (
        changelog.filter(is_known_kind())
        .select(ROW_KIND, size_bytes.alias("size"))
        .groupBy(ROW_KIND)
        .agg(
            count("*").alias("messages"),
            F.sum("size").alias("total_bytes"),
            F.max("size").alias("max_bytes"),
            percentile_approx("size", quantiles, _QUANTILE_ACCURACY).alias("sizes"),
        )
        .withColumns(
            {f"p{p}_bytes": col("sizes")[i] for i, p in enumerate(_PERCENTILES)}
        )
        .drop("sizes")
    )


def in_key_sample(keys: Sequence[str], fraction: float) -> Column:
    """Return a predicate that samples approximately ``fraction`` of all keys by hash.

    Sampling depends only on the key, so either all or none of a key's rows are selected,
    consistently across runs and tables. A larger fraction selects a superset of a smaller one.
    """
    return pmod(xxhash64(*keys), _SAMPLE_BUCKETS) < fraction * _SAMPLE_BUCKETS
