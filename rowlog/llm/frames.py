"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema

from rowlog.functions.columns import parse_schema, quote_identifier
from rowlog.llm.batches import iter_slices, steps
from rowlog.storage import materialize

_ROWS_PER_BATCH = 128
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def column(name: str) -> Column:
    """Return a column reference, quoting the name so that it can contain dots or spaces."""
    return col(quote_identifier(name))


def select_id_and_text(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return documents.select(
        column(id_column).cast("long").alias("doc_id"),
        column(text_column).cast("string").alias("text"),
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per join key, tolerating skewed keys.

    ``lookup_df`` is materialized first, so Spark knows its size and broadcasts it only if it is
    small. Otherwise both sides are plain shuffles, the only plan shape in which AQE can split a
    skewed key across tasks; it cannot do so when the join is adjacent to an aggregate.
    """
    return df.join(
        materialize(lookup_df), keys if isinstance(keys, str) else list(keys), how
    )


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MiB, unless the session already sets a limit.

    The JVM and Python each keep several off-heap copies of a batch, which is up to 64 MiB by
    default.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "2m")


def range_partition_and_sort(df: DataFrame, *columns: str) -> DataFrame:
    """Range-partition by ``columns`` and sort within each partition.

    The input is materialized first so that range sampling does not compute it twice. The partition
    count is fixed because Spark would otherwise coalesce partitions by byte size, even though a
    small row can trigger a large read.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        materialize(df)
        .repartitionByRange(n_partitions, *columns)
        .sortWithinPartitions(*columns)
    )


def map_partitions(
    df: DataFrame, partition_fn: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition through ``partition_fn``, for record-at-a-time reads and writes."""
    arrow_schema = to_arrow_schema(parse_schema(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[span]
            for batch in batches
            for span in steps(len(batch), _ROWS_PER_BATCH)
        )
        results = partition_fn(row for chunk in chunks for row in chunk.to_pylist())
        while records := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def make_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``batch_fn`` to small batches of complete texts."""
    configure_arrow_batch_size(SparkSession.active())

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_slices(texts):
                yield batch_fn(texts[chunk])

    # Mark as nondeterministic so the optimizer cannot copy the UDF into a filter and run it twice.
    return arrow_udf(process_batches, return_type).asNondeterministic()


def iter_row_blocks(
    df: DataFrame, block_size: int, size_fn: Callable[[Row], int] = lambda row: 1
) -> Iterator[list[Row]]:
    """Yield all rows in blocks, emitting each block once its total size reaches ``block_size``.

    This allows a query set of any size to be broadcast one block at a time, with one pass each.
    """
    block, total_size = [], 0
    for row in materialize(df.hint("rebalance")).toLocalIterator():
        block.append(row)
        total_size += size_fn(row)
        if total_size >= block_size:
            yield block
            block, total_size = [], 0
    if block:
        yield block
