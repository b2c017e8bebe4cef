"""Three strategies for routing rows to writers by key, all with the same writer numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, pmod, spark_partition_id

from rowlog.functions.kinds import ROW_KIND, SEQ, get_row_kind, kind_rank
from rowlog.sink.planned import build_digest_aggregate


def assign_writer(keys: Sequence[str], num_writers: int) -> Column:
    return pmod(F.hash(*keys), num_writers)


def partition_by_segment(
    df: DataFrame, keys: Sequence[str], num_writers: int
) -> DataFrame:
    """Range-partition the writers' ordered logs into evenly sized segments, one per task.

    This spreads a writer with a hot key across many tasks. ``record_no`` increases with the
    partition ID, so it still reflects the order of each writer's log.
    """
    sort_cols = _get_sort_columns(df, keys)
    # Use the input partition ID as the final tiebreaker, so large runs of duplicates can be split.
    df = df.withColumn("_origin", spark_partition_id())
    partitioned_df = df.repartitionByRange(
        assign_writer(keys, num_writers), *sort_cols, "_origin"
    )
    return partitioned_df.sortWithinPartitions(*sort_cols)


def count_by_writer_and_kind(
    df: DataFrame, keys: Sequence[str], num_writers: int
) -> DataFrame:
    """Count rows by writer and ``kind``, aggregating before the shuffle, and partition by writer.

    A muted writer without a rate limit needs only these counts, so hot keys cause no skew.
    """
    return (
        df.groupBy(
            assign_writer(keys, num_writers).alias("writer"),
            get_row_kind(df.columns).alias("kind"),
        )
        .agg(
            count("*").alias("rows"), build_digest_aggregate(df.schema).alias("digest")
        )
        .repartitionById(num_writers, "writer")
    )


def partition_by_writer(
    df: DataFrame, keys: Sequence[str], num_writers: int | None
) -> DataFrame:
    """Put each writer's rows in one sorted partition, as rate limits and executor logs require."""
    partitioned_df = (
        df.repartition(*keys)
        if num_writers is None
        else df.repartition(num_writers, *keys)
    )
    return partitioned_df.sortWithinPartitions(*_get_sort_columns(df, keys))


def _get_sort_columns(df: DataFrame, keys: Sequence[str]) -> list[Column | str]:
    sort_cols = [SEQ] if SEQ in df.columns else list(keys)
    return [*sort_cols, kind_rank()] if ROW_KIND in df.columns else sort_cols
