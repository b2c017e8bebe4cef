"""Write DataFrames and micro-batches to the sink.

Changelog filtering, counting and message formatting are part of the query plan. When writing to a
log directory without a rate limit, no row leaves the JVM. Rows pass through a Python writer only
for rate limiting, per-writer counters or output to the worker's logger.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import bit_xor, col, lit, spark_partition_id
from pyspark.sql.types import StructField, StructType

from rowlog.functions.columns import parse_schema, deduplicate_names
from rowlog.functions.kinds import SEQ, get_row_kind
from rowlog.functions.render import row_message
from rowlog.options import SinkOptions
from rowlog.sink import planned
from rowlog.sink.distribution import (
    count_by_writer_and_kind,
    partition_by_segment,
    partition_by_writer,
    assign_writer,
)
from rowlog.sink.records import (
    PARQUET_OPTIONS,
    RECORD_SCHEMA,
    WriteReport,
    partition_folder,
)
from rowlog.sink.segments import log_segments, segments_per_writer
from rowlog.sink.worker_log import write_to_worker_log
from rowlog.sink.writer import Writer


def write_log(
    df: DataFrame,
    options: SinkOptions = SinkOptions(),
    *,
    keys: Sequence[str] = (),
    writers: int | None = None,
    per_writer: bool = False,
) -> WriteReport:
    """Log the rows of ``df`` and return the counters for this write. See :class:`LogSink`."""
    return LogSink(
        df.schema, options, keys=keys, writers=writers, per_writer=per_writer
    ).write(df)


class LogSink:
    """A single sink run with a fixed schema, for both batch and micro-batch writes::

        sink = LogSink(stream.schema, options)
        writer = observe_counters(stream, options).writeStream.foreachBatch(sink.write)
        writer.option("checkpointLocation", checkpoint_dir).start()

    Delivery is at-least-once: a micro-batch that is replayed after a failure is logged again.

    Args:
        schema: Any schema. ``_row_kind``, ``_seq`` and ``_tag`` are optional and not printed.
        options: The sink's options.
        keys: Partition key columns. All rows for a key go to one writer, in ``_seq`` order with
            retractions first. This costs a shuffle and a sort. Without keys, rows stay in their
            input partitions unless ``writers`` is set.
        writers: The number of parallel writers. Defaults to one per partition. Without keys, a
            rate limit or a log directory, large inputs are split into multiple tasks per writer.
        per_writer: Whether each writer logs an opening record and a closing record with its own
            counters and elapsed time. Always on when rate-limited or writing to the executor log.
        run_id: The ID of this run in the log directory. Defaults to a random ID.

    Attributes:
        totals: Cumulative counters for all writes in this run. Safe to read from any thread.
    """

    def __init__(
        self,
        schema: StructType | str,
        options: SinkOptions = SinkOptions(),
        *,
        keys: Sequence[str] = (),
        writers: int | None = None,
        per_writer: bool = False,
        run_id: str | None = None,
    ):
        schema = parse_schema(schema)
        self.run_id = run_id or uuid.uuid4().hex
        if not re.fullmatch(r"[\w.-]+", self.run_id):
            raise ValueError(f"run_id {run_id!r} cannot be part of a folder's name")
        self.totals = WriteReport()
        self._next_batch_id = 0
        self._declared = schema.simpleString()
        self._options = options
        self._keys = list(keys)
        self._writers = writers
        self._is_tallied = (
            bool(keys) and options.mute_output and not options.rate_limited
        )
        self._uses_python = (
            per_writer
            or self._is_tallied
            or options.rate_limited
            or options.log_dir is None
        )
        self._is_divisible = (
            bool(writers)
            and not keys
            and not options.rate_limited
            and options.log_dir is None
        )

        # Build the expressions once, since that takes longer than logging a small micro-batch.
        self._names = deduplicate_names(schema.names)
        schema = StructType(
            [StructField(n, f.dataType) for n, f in zip(self._names, schema)]
        )
        self._accepts = planned.matches_changelog_mode(schema, options)
        self._figures = self._observed_figures(schema)
        self._content = self._writer_input(schema)

    def write(self, df: DataFrame, batch_id: int | None = None) -> WriteReport:
        """Log the rows of ``df`` and return the counters for this write, summed across writers.

        If ``batch_id`` is omitted, the writes in a run are numbered sequentially from 0.
        """
        if df.schema.simpleString() != self._declared:
            raise ValueError(
                f"the sink takes {self._declared}, not {df.schema.simpleString()}"
            )
        batch_id = self._next_batch_id if batch_id is None else batch_id
        self._next_batch_id = batch_id + 1

        num_segments = (
            segments_per_writer(df, self._writers) if self._is_divisible else 1
        )
        partitioned_df, writer_no = self._distributed(
            df.toDF(*self._names).filter(self._accepts), num_segments
        )
        # Observe in the final stage so that rerunning earlier stages does not double-count rows.
        observation = Observation()
        partitioned_df = partitioned_df.observe(observation, *self._figures)
        if num_segments > 1:
            log_segments(
                partitioned_df.select(self._content), self._options, self._writers
            )
        else:
            self._log(partitioned_df, writer_no, batch_id)
        report = WriteReport.from_dict(observation.get)
        self.totals += report
        return report

    def _log(self, df: DataFrame, writer_no: Column, batch_id: int) -> None:
        if self._uses_python:
            records_df = _run_writers(df.select(self._content), self._options)
        elif self._options.mute_output:
            records_df = planned.with_mute_notices(
                planned.to_log_records(planned.suppress_messages(df))
            )
        else:
            records_df = planned.to_log_records(
                df.select(writer_no.alias("writer_no"), *self._content)
            )

        if self._options.log_dir is None:
            records_df.write.format("noop").mode("append").save()
        else:
            output_dir = partition_folder(self._options.log_dir, self.run_id, batch_id)
            records_df.write.mode("append").options(**PARQUET_OPTIONS).parquet(
                output_dir
            )

    def _distributed(
        self, df: DataFrame, num_segments: int
    ) -> tuple[DataFrame, Column]:
        """Partition and sort ``df`` as needed, and return it with the writer number expression."""
        keys = self._keys
        partition_id = spark_partition_id()
        if not keys:
            return (
                df.repartition(self._writers * num_segments) if self._writers else df
            ), partition_id
        num_writers = self._writers or int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        if self._is_tallied:
            return count_by_writer_and_kind(df, keys, num_writers), partition_id
        if SEQ in self._names and not self._uses_python:
            return partition_by_segment(df, keys, num_writers), assign_writer(
                keys, num_writers
            )
        return partition_by_writer(df, keys, self._writers), partition_id

    def _observed_figures(self, schema: StructType) -> list[Column]:
        if self._is_tallied:
            return [
                *planned.build_counter_aggregates(col("kind"), col("rows")),
                bit_xor("digest"),
            ]
        metrics = planned.build_counter_aggregates(get_row_kind(schema.names), lit(1))
        return (
            [*metrics, planned.build_digest_aggregate(schema)]
            if self._options.mute_output
            else metrics
        )

    def _writer_input(self, schema: StructType) -> list[Column]:
        if self._is_tallied:
            return [col("kind"), col("rows")]
        kind_cols = (
            [get_row_kind(schema.names).alias("kind")] if self._uses_python else []
        )
        if self._options.mute_output:
            return kind_cols
        message = row_message(schema, self._options.print_identifier)
        return [
            *kind_cols,
            message.alias("message"),
            planned.get_tag_column(schema).alias("tag"),
        ]


def _run_writers(df: DataFrame, options: SinkOptions) -> DataFrame:
    """Apply a :class:`Writer` to each partition and return the log records.

    Without a log directory, the records go to the worker log and the result is empty.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = Writer(options, TaskContext.get().partitionId())
        if options.log_dir is None:
            write_to_worker_log(writer.records(batches))
        else:
            yield from writer.records(batches)

    return df.mapInArrow(write_partition, RECORD_SCHEMA)
