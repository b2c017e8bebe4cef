"""Parquet tables with exactly-once writes from ``foreachBatch``.

Each micro-batch is written to a hidden staging folder and committed with a single rename. Writes
are idempotent: a replayed micro-batch is skipped if its folder is already committed. Like Spark's
checkpoints, this requires a file system with atomic renames.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.types import StructType

from rowlog.functions.columns import parse_schema
from rowlog.session import create_local_dataframe
from rowlog.storage import FileSystem, cached, write_atomically

BatchHandler = Callable[[DataFrame, int], object]
MergeFunction = Callable[[DataFrame], DataFrame]

BUCKET_COLUMN = "_bucket"
_BATCH_ID_COLUMN = "batch_id"
_MIN_BATCH_ID = -(2**63)


class AppendTable:
    """An append-only Parquet table with one ``batch_id`` partition per micro-batch."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self._spark = spark
        self._folder = folder
        self._schema = StructType(list(parse_schema(schema))).add(
            _BATCH_ID_COLUMN, "long"
        )
        self._files = FileSystem(spark, folder)
        self._files.make_folder(folder)

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_new_batch(
            batch_id, self._files.numbers_in(self._folder, _BATCH_ID_COLUMN)
        ):
            write_atomically(
                batch_df.write,
                self._files,
                f"{self._folder}/{_BATCH_ID_COLUMN}={batch_id}",
            )
        else:
            _consume(batch_df)

    def read(self) -> DataFrame:
        """Read all rows, including the ``batch_id`` partition column."""
        return self._spark.read.schema(self._schema).parquet(self._folder)


class MergedTable:
    """A bucketed table with one row per key. Each micro-batch rewrites only the affected buckets.

    New buckets are committed atomically, so :func:`read_merged_table` always sees a consistent
    snapshot as of a complete micro-batch. A run deletes only the buckets it wrote, one micro-batch
    after they are superseded.

    Args:
        like: A batch or streaming DataFrame with the table's schema.
        folder: The table location.
        keys: The key columns.
        merge_fn: An associative aggregation that returns one row per key.
        buckets: The bucket count, fixed at table creation. Defaults to the shuffle partition count.
    """

    def __init__(
        self,
        like: DataFrame,
        folder: str,
        keys: Sequence[str],
        merge_fn: MergeFunction,
        buckets: int | None = None,
    ):
        self._spark = like.sparkSession
        self._folder = folder
        self._merge = merge_fn
        self._schema = like.schema
        self._files = FileSystem(self._spark, folder)
        self._written: set[str] = set()
        if not self._files.numbers_in(folder, "buckets"):
            buckets = buckets or self._spark.conf.get("spark.sql.shuffle.partitions")
            empty_df = create_local_dataframe(self._spark, [], self._schema)
            write_atomically(empty_df.write, self._files, f"{folder}/buckets={buckets}")
        self._bucket = pmod(
            xxhash64(*keys), self._files.numbers_in(folder, "buckets")[0]
        )

    def load(self, df: DataFrame) -> None:
        """Write the initial rows, unless a previous run already populated the table."""
        if not self._files.numbers_in(self._folder, _BATCH_ID_COLUMN):
            self._store(df, _MIN_BATCH_ID)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        if not is_new_batch(
            batch_id, self._files.numbers_in(self._folder, _BATCH_ID_COLUMN)
        ):
            return _consume(batch_df)
        current_paths = _get_current_bucket_paths(self._files, self._folder)
        self._remove(self._written - set(current_paths.values()))
        with cached(batch_df) as cached_df:
            affected_buckets = {
                bucket
                for (bucket,) in cached_df.select(self._bucket).distinct().collect()
            }
            paths = [
                path
                for bucket, path in current_paths.items()
                if bucket in affected_buckets
            ]
            existing_df = self._spark.read.schema(self._schema).parquet(*paths)
            self._store(existing_df.unionByName(cached_df), batch_id)

    def _store(self, df: DataFrame, batch_id: int) -> None:
        version_dir = f"{self._folder}/{_BATCH_ID_COLUMN}={batch_id}"
        merged_df = (
            self._merge(df)
            .withColumn(BUCKET_COLUMN, self._bucket)
            .hint("rebalance", BUCKET_COLUMN)
        )
        write_atomically(
            merged_df.write.partitionBy(BUCKET_COLUMN), self._files, version_dir
        )
        self._written |= {
            f"{version_dir}/{BUCKET_COLUMN}={n}"
            for n in self._files.numbers_in(version_dir, BUCKET_COLUMN)
        }

    def _remove(self, bucket_paths: set[str]) -> None:
        self._written -= bucket_paths
        for path in bucket_paths:
            self._files.remove(path)
        for version_dir in {path.rpartition("/")[0] for path in bucket_paths}:
            if not self._files.numbers_in(version_dir, BUCKET_COLUMN):
                self._files.remove(version_dir)


def read_merged_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the :class:`MergedTable` in ``folder``. This is a plain scan with no shuffle."""
    fs = FileSystem(spark, folder)
    (num_buckets,) = fs.numbers_in(folder, "buckets")
    schema = spark.read.parquet(f"{folder}/buckets={num_buckets}").schema
    return spark.read.schema(schema).parquet(
        *_get_current_bucket_paths(fs, folder).values()
    )


def _get_current_bucket_paths(fs: FileSystem, folder: str) -> dict[int, str]:
    version_dirs = [
        f"{folder}/{_BATCH_ID_COLUMN}={batch_id}"
        for batch_id in fs.numbers_in(folder, _BATCH_ID_COLUMN)
    ]
    return {
        bucket: f"{version_dir}/{BUCKET_COLUMN}={bucket}"
        for version_dir in version_dirs
        for bucket in fs.numbers_in(version_dir, BUCKET_COLUMN)
    }


def is_new_batch(batch_id: int, committed_ids: Sequence[int]) -> bool:
    """Return False for a replayed micro-batch. Spark replays only the latest, so older ids raise."""
    if batch_id < max(committed_ids, default=batch_id):
        raise ValueError(
            "the table is ahead of this stream, and belongs to another checkpoint"
        )
    return batch_id not in committed_ids


def _consume(df: DataFrame) -> None:
    # Stateful operators commit their state only when their output is consumed.
    df.write.format("noop").mode("append").save()
