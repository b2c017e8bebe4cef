"""The sink's default output: the ``rowlog.sink`` logger in Spark's Python workers.

Its records are handled according to the workers' logging configuration, not the sink's options.
Either configure :mod:`logging` in the workers, or use these session settings:

- ``spark.rowlog.logger.level``: the log level. Any level above ``INFO`` silences the sink.
- ``spark.rowlog.logger.dir``: a directory mounted on the workers. Each host appends to its own
  JSON Lines file there. By default, records go to the executor's stderr.
"""

from __future__ import annotations

import fcntl
import json
import logging
import os
import socket
import time
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager, suppress
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext

LOGGER_NAME = "rowlog.sink"
LEVEL_SETTING = "spark.rowlog.logger.level"
FOLDER_SETTING = "spark.rowlog.logger.dir"
FILE_SCHEMA = "logged_at double, level string, logger string, message string"

_STDERR_FD = 2
_BUFFER_BYTES = 2**20


def write_to_worker_log(records: Iterable[pa.RecordBatch]) -> None:
    """Log each record's message. The records are consumed even if the logger is silenced."""
    with _configured_logger() as logger:
        for batch in records:
            if logger.isEnabledFor(logging.INFO):
                for message in batch["message"].to_pylist():
                    logger.info(message)
                for handler in logger.handlers:
                    handler.flush()


class SharedLogHandler(logging.Handler):
    """Buffered handler that writes whole records to a pipe or file shared with other processes.

    Pipe writes are atomic only up to 4,096 bytes, so each write holds an inter-process lock.
    """

    def __init__(self, stream: BinaryIO, formatter: logging.Formatter):
        super().__init__()
        self.setFormatter(formatter)
        self._log, self._held = stream, bytearray()

    def emit(self, record: logging.LogRecord) -> None:
        self._held += f"{self.format(record)}\n".encode()
        if len(self._held) >= _BUFFER_BYTES:
            self.flush()

    def flush(self) -> None:
        if not self._held:
            return
        with ExitStack() as stack:
            # Some platforms cannot lock pipes. Write without the lock rather than lose records.
            with suppress(OSError):
                fcntl.lockf(self._log, fcntl.LOCK_EX)
                stack.callback(fcntl.lockf, self._log, fcntl.LOCK_UN)
            self._log.write(self._held)
            self._log.flush()
        self._held.clear()


class _TextFormatter(logging.Formatter):
    def format(self, record: logging.LogRecord) -> str:
        timestamp = time.strftime("%Y-%m-%d %H:%M:%S", time.gmtime(record.created))
        return f"{timestamp}.{int(record.msecs):03} {record.levelname} {record.getMessage()}"


class _JsonFormatter(logging.Formatter):
    def format(self, record: logging.LogRecord) -> str:
        metadata = {
            "logged_at": record.created,
            "level": record.levelname,
            "logger": record.name,
        }
        return json.dumps(metadata | {"message": record.getMessage()})


@contextmanager
def _configured_logger() -> Iterator[logging.Logger]:
    """Yield the logger configured for this task. Restore it on exit, since workers are reused."""
    logger = logging.getLogger(LOGGER_NAME)
    context = TaskContext.get()
    level = context.getLocalProperty(LEVEL_SETTING)
    log_dir = context.getLocalProperty(FOLDER_SETTING)
    with ExitStack() as stack:

        def add_handler(stream: BinaryIO, formatter: logging.Formatter) -> None:
            handler = SharedLogHandler(stack.enter_context(stream), formatter)
            logger.addHandler(handler)
            stack.callback(logger.removeHandler, handler)

        stack.callback(logger.setLevel, logger.level)
        logger.setLevel(level.upper() if level else logger.level or logging.INFO)
        if log_dir:
            os.makedirs(log_dir, exist_ok=True)
            add_handler(
                open(f"{log_dir}/{socket.gethostname()}.jsonl", "ab"), _JsonFormatter()
            )
        elif not logger.hasHandlers():
            add_handler(open(_STDERR_FD, "wb", closefd=False), _TextFormatter())
        yield logger
