"""The ``logger`` data source, which exposes the sink to SQL, ``write`` and ``writeStream``."""

from __future__ import annotations

import posixpath
import re
import sys
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceStreamArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from rowlog.functions.kinds import (
    INSERT,
    METADATA_COLUMNS,
    ROW_KIND,
    TAG,
    UPDATE_BEFORE,
)
from rowlog.options import CONNECTOR, CONNECTOR_KEY, SinkOptions
from rowlog.sink.arrow_render import get_renderer, row_messages
from rowlog.sink.outputs import (
    discard_staged_files,
    commit_staged_files,
    write_staged_file,
)
from rowlog.sink.planned import observe_counters
from rowlog.sink.records import WriteReport, partition_folder
from rowlog.sink.worker_log import write_to_worker_log
from rowlog.sink.writer import Writer
from rowlog.storage import FileSystem

# Option keys that Spark adds to streaming writes.
_STREAMING_OPTION_KEYS = ("checkpointlocation", "queryname")
_SCHEME_AND_HOST = r"\w+:(?=/)(?://[^/]*)?"


def register(spark: SparkSession) -> None:
    """Register the data source for ``USING logger`` and ``format("logger")`` in this session.

    The option ``'connector' = 'logger'`` is always required. Spark does not forward
    ``CREATE TABLE`` options, so requiring it makes such writes fail instead of silently using
    defaults. :mod:`rowlog.sink.catalog` supplies the stored options.
    """
    working_dir = FileSystem(spark, ".").qualified(".")

    class LoggerDataSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return CONNECTOR

        def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
            return _BatchWriter(schema, parse_write_options(self.options, working_dir))

        def streamWriter(
            self, schema: StructType, overwrite: bool
        ) -> DataSourceStreamArrowWriter:
            raw_options = {
                key: value
                for key, value in self.options.items()
                if key not in _STREAMING_OPTION_KEYS
            }
            return _StreamWriter(schema, parse_write_options(raw_options, working_dir))

    spark.dataSource.register(LoggerDataSource)


def log_stream(
    stream_df: DataFrame, options: SinkOptions = SinkOptions()
) -> DataStreamWriter:
    """Return a ``DataStreamWriter`` that is configured for the sink and ready to start.

    Each micro-batch reports its counters in the query progress as ``observedMetrics["logger"]``.
    """
    register(stream_df.sparkSession)
    writer = observe_counters(stream_df, options).writeStream
    return writer.format(CONNECTOR).options(**options.declared())


def parse_write_options(
    raw_options: Mapping[str, str], working_dir: str
) -> SinkOptions:
    """Parse write options, resolving a ``log-dir`` without a scheme the way Spark would."""
    if CONNECTOR_KEY not in raw_options:
        raise ValueError(
            f"the option '{CONNECTOR_KEY}' = '{CONNECTOR}' is missing. Spark drops the options of "
            "a catalog table; supply them with rowlog.bind_table or rowlog.insert_into"
        )
    options = SinkOptions.parse(raw_options)
    if options.log_dir is None or re.match(_SCHEME_AND_HOST, options.log_dir):
        return options
    root = re.match(_SCHEME_AND_HOST, working_dir)[0]
    path = posixpath.join(working_dir.removeprefix(root), options.log_dir)
    return replace(options, log_dir=root + path)


@dataclass
class _CommitMessage(WriterCommitMessage):
    figures: dict[str, int]
    folder: str | None = None
    hidden_name: str | None = None


class _BaseWriter:
    """Shared write logic. Built during planning, so bad options fail before any row is written."""

    def __init__(self, schema: StructType, options: SinkOptions):
        self._options = options
        self._run_id = uuid.uuid4().hex
        self._renderers = {
            index: get_renderer(field.dataType)
            for index, field in enumerate(schema)
            if field.name not in METADATA_COLUMNS and not self._options.mute_output
        }

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _CommitMessage:
        context = TaskContext.get()
        writer = Writer(self._options, context.partitionId())
        records = writer.records(map(self._accepted, iterator))
        if self._options.log_dir is None:
            write_to_worker_log(records)
            return _CommitMessage(writer.report.as_dict())
        output_dir = self._folder(context)
        staged_name = write_staged_file(records, output_dir)
        return _CommitMessage(writer.report.as_dict(), output_dir, staged_name)

    def _folder(self, context: TaskContext) -> str:
        batch_id = context.getLocalProperty("streaming.sql.batchId")
        if batch_id is None:
            return partition_folder(self._options.log_dir, self._run_id, 0)
        # Spark replans each micro-batch, so take the stable run ID from the job group they share.
        run_id = context.getLocalProperty("spark.jobGroup.id")
        return partition_folder(self._options.log_dir, run_id, int(batch_id))

    def _accepted(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Filter ``batch`` by changelog mode and convert it to the :class:`Writer` input format."""
        kinds = _get_string_column(batch, ROW_KIND, INSERT)
        if not self._options.all_changelog_mode:
            mask = pc.not_equal(kinds, UPDATE_BEFORE).fill_null(True)
            batch, kinds = batch.filter(mask), kinds.filter(mask)
        if self._options.mute_output:
            return pa.record_batch({"kind": kinds})
        fields = [
            render(batch.column(index)) for index, render in self._renderers.items()
        ]
        messages = row_messages(self._options.print_identifier, kinds, fields)
        tags = _get_string_column(batch, TAG, None)
        return pa.record_batch({"kind": kinds, "message": messages, "tag": tags})

    def _finish(self, messages: list[_CommitMessage], label: str) -> None:
        """Commit the staged files, discard any leftovers and print the counters to stderr.

        Spark passes one commit message per task, so task retries do not duplicate log files.
        """
        for output_dir in _get_output_folders(messages):
            commit_staged_files(
                output_dir, [message.hidden_name for message in messages]
            )
            discard_staged_files(output_dir)
        reports = [WriteReport.from_dict(message.figures) for message in messages]
        identifier = self._options.print_identifier
        print(
            f"{CONNECTOR} {identifier!r} {label}: {sum(reports, WriteReport())}",
            file=sys.stderr,
        )


class _BatchWriter(_BaseWriter, DataSourceArrowWriter):
    def commit(self, messages: list[_CommitMessage]) -> None:
        self._finish(messages, "write")

    def abort(self, messages: list[_CommitMessage | None]) -> None:
        if self._options.log_dir is not None:
            discard_staged_files(
                partition_folder(self._options.log_dir, self._run_id, 0)
            )


class _StreamWriter(_BaseWriter, DataSourceStreamArrowWriter):
    def commit(self, messages: list[_CommitMessage], batchId: int) -> None:
        self._finish(messages, f"micro-batch {batchId}")

    def abort(self, messages: list[_CommitMessage | None], batchId: int) -> None:
        for output_dir in _get_output_folders(messages):
            discard_staged_files(output_dir)


def _get_output_folders(messages: list[_CommitMessage | None]) -> set[str]:
    """Return the tasks' shared output directory as a set, empty if no task wrote a file."""
    return {message.folder for message in messages if message and message.folder}


def _get_string_column(
    batch: pa.RecordBatch, name: str, default: str | None
) -> pa.Array:
    if name in batch.schema.names:
        return batch[name].cast(pa.string())
    return pa.repeat(pa.scalar(default, pa.string()), batch.num_rows)
