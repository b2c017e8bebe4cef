"""Replay stored tables as file streams for backfills, load tests and recovery tests."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, raise_error
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rowlog.session import session_settings
from rowlog.storage import FileSystem, create_scratch_folder, write_atomically
from rowlog.streaming.tables import BatchHandler

_BATCH_PREFIX = "delivery_"
_INPUT_BYTES_PER_PARTITION = 16 * 2**20

_NO_DATA_BATCHES_SETTING = "spark.sql.streaming.noDataMicroBatches.enabled"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a local file system, the default manager spawns several processes for every file rename.
_LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


class Replay:
    """Replays tables by publishing numbered batches to an inbox folder in ascending order.

    The tables are partitioned in one parallel pass, so a batch can have any number of files. Each
    batch becomes exactly one micro-batch, and multiple tables advance in sync.

    Args:
        batch_number: The integer batch number of each row. Must not be null.
        work_dir: Stores the batches and checkpoint, so that a replay can resume in a new process.
            Defaults to a scratch folder.
        tables: The tables to replay, keyed by the name to pass to :meth:`stream`.
    """

    def __init__(
        self, batch_number: Column, work_dir: str | None = None, **tables: DataFrame
    ):
        self._spark = next(iter(tables.values())).sparkSession
        self._folder = work_dir or create_scratch_folder(self._spark, "replay")
        self._files = FileSystem(self._spark, self._folder)
        self._schemas = {name: table.schema for name, table in tables.items()}

        batch_col = coalesce(
            batch_number.cast("long"), raise_error("a row belongs to no delivery")
        )
        self._waiting: dict[int, list[str]] = {}
        published_batches = []
        for name, table in tables.items():
            if not self._files.exists(self._staged(name)):
                writer = table.withColumn(_BATCH_PREFIX, batch_col).write.partitionBy(
                    _BATCH_PREFIX
                )
                write_atomically(writer, self._files, self._staged(name))
            self._files.make_folder(self._inbox(name))
            published_batches += map(int, self._files.names_in(self._inbox(name)))
            for pending_batch in self._files.numbers_in(
                self._staged(name), _BATCH_PREFIX
            ):
                self._waiting.setdefault(pending_batch, []).append(name)

        self._newest = max(published_batches, default=None)
        # A crash may have left the latest batch published for only some of the tables.
        self._release(self._newest)
        markers = [
            name.split("=") for name in self._files.names_in(f"{self._folder}/batches")
        ]
        self._numbers = {
            int(spark_batch_id): int(number) for spark_batch_id, number in markers
        }
        self._settings = self._stream_settings()

    def stream(self, name: str) -> DataFrame:
        reader = self._spark.readStream.schema(self._schemas[name])
        return reader.option("recursiveFileLookup", True).parquet(self._inbox(name))

    def run(
        self,
        stream: DataFrame,
        handler: BatchHandler,
        output_mode: str = "append",
        through: float = math.inf,
    ) -> None:
        """Run ``stream`` until all batches up to and including ``through`` are processed.

        ``handler`` is called as in ``foreachBatch``, with the batch number as the batch id. If the
        replay's final batch advances a watermark, one extra call with the next batch number emits
        the finalized results. Progress is checkpointed, so the next run resumes after this one.
        """

        def process_batch(batch_df: DataFrame, spark_batch_id: int) -> None:
            handler(batch_df, self._number_of(spark_batch_id))
            # Spark lists the inbox only between micro-batches, so it never sees a partial batch.
            self._release_next(through)

        includes_final_batch = all(number <= through for number in self._waiting)
        self._release_next(through)
        writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        with self._running(writer, includes_final_batch) as query:
            query.processAllAvailable()

    def feed(self, writer: DataStreamWriter) -> Iterator[tuple[int, dict]]:
        """Run a single-table stream into its own sink, yielding each batch's number and progress.

        The query stays active between yields.
        """
        if len(self._schemas) > 1:
            raise ValueError(
                "a running stream could see one table's delivery before the other's"
            )
        self._release_next(math.inf)
        with self._running(writer, closes_windows=False) as query:
            while not self._is_taken():
                query.processAllAvailable()
                progress = [
                    update for update in query.recentProgress if update["numInputRows"]
                ][-1]
                yield self._number_of(progress["batchId"]), progress
                self._release_next(math.inf)

    @contextmanager
    def _running(
        self, writer: DataStreamWriter, closes_windows: bool
    ) -> Iterator[StreamingQuery]:
        settings = {
            **self._settings,
            _NO_DATA_BATCHES_SETTING: str(closes_windows).lower(),
        }
        with session_settings(self._spark, settings):
            query = writer.option(
                "checkpointLocation", f"{self._folder}/progress"
            ).start()
            try:
                yield query
            finally:
                query.stop()

    def _staged(self, name: str) -> str:
        return f"{self._folder}/staged/{name}"

    def _inbox(self, name: str) -> str:
        return f"{self._folder}/inbox/{name}"

    def _is_taken(self) -> bool:
        """Return whether the latest batch is assigned to a micro-batch, even one that failed."""
        return self._newest is None or self._newest in self._numbers.values()

    def _number_of(self, spark_batch_id: int) -> int:
        if spark_batch_id not in self._numbers:
            self._numbers[spark_batch_id] = self._newest + int(self._is_taken())
            self._files.make_folder(
                f"{self._folder}/batches/{spark_batch_id}={self._numbers[spark_batch_id]}"
            )
        return self._numbers[spark_batch_id]

    def _release_next(self, through: float) -> None:
        if self._is_taken() and self._waiting and min(self._waiting) <= through:
            self._newest = min(self._waiting)
            self._release(self._newest)

    def _release(self, batch_number: int | None) -> None:
        for name in self._waiting.pop(batch_number, []):
            staged_path = f"{self._staged(name)}/{_BATCH_PREFIX}={batch_number}"
            self._files.rename(staged_path, f"{self._inbox(name)}/{batch_number}")

    def _stream_settings(self) -> dict[str, str]:
        # The state partition count is fixed once a query starts, and each partition writes a file
        # per micro-batch, so scale the count with the input size.
        input_bytes = self._files.bytes_in(f"{self._folder}/staged")
        num_partitions = max(
            math.ceil(input_bytes / _INPUT_BYTES_PER_PARTITION),
            self._spark.sparkContext.defaultParallelism,
        )
        max_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        defaults = {
            **_ROCKSDB_STATE_CONF,
            **(_LOCAL_CHECKPOINT_CONF if self._files.is_local else {}),
        }
        return {
            "spark.sql.shuffle.partitions": str(min(num_partitions, max_partitions)),
            **{
                key: self._spark.conf.get(key, default)
                for key, default in defaults.items()
            },
        }


class InPlaceReplay:
    """Runs a file stream directly on its source files. Use it like a single-table :class:`Replay`.

    No data is copied, but micro-batch boundaries depend on the files rather than on row values.
    """

    def __init__(self, **streams: DataFrame):
        self._streams = streams

    def stream(self, name: str) -> DataFrame:
        return self._streams[name]

    def run(self, stream: DataFrame, handler: BatchHandler) -> None:
        spark = stream.sparkSession
        settings = {
            key: spark.conf.get(key, default)
            for key, default in _ROCKSDB_STATE_CONF.items()
        }
        writer = stream.writeStream.foreachBatch(handler).trigger(availableNow=True)
        with session_settings(spark, settings):
            writer.start(
                checkpointLocation=create_scratch_folder(spark, "progress")
            ).awaitTermination()
