"""Utilities for folders and intermediate tables on the cluster's shared file system."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count_if, lit

# Nothing depends on the _SUCCESS marker of an intermediate table.
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def is_local(self) -> bool:
        return self._fs.getUri().getScheme() == "file"

    def qualified(self, path: str) -> str:
        """Return ``path`` with its scheme and host, so it resolves identically in every process."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        if not self.exists(folder):
            return []
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        ]

    def numbers_in(self, folder: str, column: str) -> list[int]:
        """Return the sorted integer partition values of the ``<column>=<value>`` subfolders."""
        partitions = [name.partition("=") for name in self.names_in(folder)]
        return sorted(int(value) for name, _, value in partitions if name == column)

    def bytes_in(self, folder: str) -> int:
        return self._fs.getContentSummary(self._path(folder)).getLength()

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def rename(self, source: str, target: str) -> None:
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def remove(self, path: str) -> None:
        self._fs.delete(self._path(path), True)

    def remove_at_exit(self, path: str) -> None:
        self._fs.deleteOnExit(self._path(path))


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Make a folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    root = _get_checkpoint_root(spark)
    fs = FileSystem(spark, root)
    folder = fs.qualified(f"{root}/rowlog-{label}-{uuid.uuid4().hex}")
    fs.make_folder(folder)
    fs.remove_at_exit(folder)
    return folder


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return the output folder for a job run: ``output_dir`` if given, else a scratch folder."""
    if output_dir is None:
        return create_scratch_folder(spark, "output")
    fs = FileSystem(spark, output_dir)
    if fs.names_in(output_dir):
        raise FileExistsError(
            f"{output_dir} is not empty; give each run a folder of its own"
        )
    fs.make_folder(output_dir)
    return fs.qualified(output_dir)


def resolve_resumable_folders(
    spark: SparkSession, output_dir: str | None
) -> tuple[str, str]:
    """Like :func:`resolve_output_folder`, but also return a work subfolder that readers ignore.

    A folder that already has a work subfolder is reused, so a job can resume in a new process.
    """
    if output_dir is not None and (fs := FileSystem(spark, output_dir)).exists(
        f"{output_dir}/_work"
    ):
        folder = fs.qualified(output_dir)
    else:
        folder = resolve_output_folder(spark, output_dir)
        FileSystem(spark, folder).make_folder(f"{folder}/_work")
    return folder, f"{folder}/_work"


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowlog-"))
    return sc.getCheckpointDir()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    This truncates the lineage in a way that survives executor loss, and gives Spark accurate size
    statistics for choosing between a broadcast join and a shuffle join.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "table")
    df.write.mode("append").options(**_NO_SUCCESS_MARKER_OPTIONS).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_and_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also count rows (matching ``condition``) during the write."""
    observation = Observation()
    row_count = count_if(lit(True) if condition is None else condition).alias("rows")
    materialized_df = materialize(df.observe(observation, row_count))
    return materialized_df, observation.get["rows"]


def write_atomically(writer: DataFrameWriter, fs: FileSystem, folder: str) -> None:
    """Write Parquet to a hidden staging folder, then atomically rename it to ``folder``."""
    staging_dir = f"{folder.rpartition('/')[0]}/_attempt-{uuid.uuid4().hex}"
    writer.options(**_NO_SUCCESS_MARKER_OPTIONS).parquet(staging_dir)
    fs.rename(staging_dir, folder)
