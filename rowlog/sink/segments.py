"""Split the work of a few writers across many tasks, so task size does not grow with the input.

A writer without keys or a rate limit needs no ordering or throttling, so its rows can be written
to the worker logs in segments, one per task. Each writer still logs a single opening record and a
single closing record with its combined counters.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from rowlog.options import SinkOptions
from rowlog.sink.records import RECORD_SCHEMA, WriteReport
from rowlog.sink.worker_log import write_to_worker_log
from rowlog.sink.writer import Writer
from rowlog.storage import FileSystem

SEGMENT_BYTES_SETTING = "spark.rowlog.segmentBytes"

_DEFAULT_SEGMENT_BYTES = 32 * 2**20


def segments_per_writer(df: DataFrame, num_writers: int) -> int:
    """Compute segments per writer from input file size, falling back to shuffle partition count."""
    spark = df.sparkSession
    paths = [unquote(uri) for uri in df.inputFiles()]
    if paths:
        input_bytes = sum(FileSystem(spark, path).bytes_in(path) for path in paths)
        num_tasks = input_bytes / int(
            spark.conf.get(SEGMENT_BYTES_SETTING, str(_DEFAULT_SEGMENT_BYTES))
        )
    else:
        num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(1, math.ceil(num_tasks / num_writers))


def log_segments(df: DataFrame, options: SinkOptions, num_writers: int) -> None:
    """Write ``df`` to the worker logs, assigning its partitions to writers round-robin."""

    def write_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = Writer(options, TaskContext.get().partitionId() % num_writers)
        write_to_worker_log(writer.messages(batches))
        yield from writer.closing()

    writers = [Writer(options, writer_no) for writer_no in range(num_writers)]
    _log_notices(df.sparkSession, writers, Writer.opening)
    # Safe to collect: each task returns only one row of counters.
    segment_counters = (
        df.mapInArrow(write_segment, RECORD_SCHEMA)
        .select("writer_no", "counters")
        .collect()
    )
    for writer_no, counters in segment_counters:
        writers[writer_no].report += WriteReport.from_dict(counters.asDict())
    _log_notices(df.sparkSession, writers, Writer.closing)


def _log_notices(
    spark: SparkSession,
    writers: list[Writer],
    get_notices: Callable[[Writer], Iterator[pa.RecordBatch]],
) -> None:
    """Log each writer's notices on a worker, where the logging configuration applies."""

    def log_writer_notices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        write_to_worker_log(get_notices(writers[TaskContext.get().partitionId()]))
        yield from batches

    tasks_df = spark.range(len(writers), numPartitions=len(writers))
    tasks_df.mapInArrow(log_writer_notices, tasks_df.schema).write.format("noop").mode(
        "append"
    ).save()
