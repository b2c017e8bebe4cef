"""One parallel writer, for the work that has no SQL form: waiting, and acting at a task's end.

It runs inside a task and handles Arrow batches, never single rows.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_schema

from rowlog.functions.kinds import COUNTERS
from rowlog.options import SinkOptions
from rowlog.sink.records import (
    CLOSE_RECORD,
    NOTICE_RECORD,
    OPEN_RECORD,
    RECORD_SCHEMA,
    ROW_RECORD,
    WriteReport,
)
from rowlog.wording import CLOSE_NOTICE, INFO, MUTE_NOTICE, OPEN_NOTICE, RATE_NOTICE

_RELEASES_PER_SECOND = 50


def paced(
    batches: Iterable[pa.RecordBatch],
    rate: int,
    clock: Callable[[], float] = time.monotonic,
    sleep: Callable[[float], None] = time.sleep,
) -> Iterator[pa.RecordBatch]:
    """Pass ``batches`` on in small pieces, at ``rate`` rows a second.

    Each piece waits for its own rows, counted from the release of the piece before. So ``n`` rows
    take at least ``n / rate`` seconds however short the task is, and idle time earns no burst.
    """
    piece_rows = max(1, rate // _RELEASES_PER_SECOND)
    released_at = clock()
    for batch in batches:
        for offset in range(0, batch.num_rows, piece_rows):
            piece = batch.slice(offset, piece_rows)
            due = released_at + piece.num_rows / rate
            while (released_at := clock()) < due:
                sleep(due - released_at)
            yield piece


class Writer:
    """Turns the rows of one task into log records: paces, then counts, then logs."""

    def __init__(self, options: SinkOptions, writer_no: int):
        self.report = WriteReport()
        self._options = options
        self._writer_no = writer_no
        self._schema = to_arrow_schema(RECORD_SCHEMA)
        self._started_at = time.monotonic()
        self._next_record_no = 1

    def records(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The log for batches with ``kind`` and, unless muted, ``message`` and ``tag``.

        A muted writer without a cap also takes tallies, whose column ``rows`` says how many.
        """
        yield from self.opening()
        yield from self.messages(batches)
        yield from self.closing()

    def opening(self) -> Iterator[pa.RecordBatch]:
        rate = self._options.records_per_second
        yield self._stamped(
            OPEN_RECORD, pa.array([OPEN_NOTICE.format(self._writer_no)])
        )
        if self._options.rate_limited:
            yield self._stamped(NOTICE_RECORD, pa.array([RATE_NOTICE.format(rate)]))
        if self._options.mute_output:
            yield self._stamped(NOTICE_RECORD, pa.array([MUTE_NOTICE]))

    def messages(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if self._options.rate_limited:
            batches = paced(batches, self._options.records_per_second)
        for batch in batches:
            self.report += _count_batch(batch)
            if not self._options.mute_output:
                yield self._stamped(ROW_RECORD, batch["message"], tag=batch["tag"])

    def closing(self) -> Iterator[pa.RecordBatch]:
        closing = pa.array([CLOSE_NOTICE.format(self._writer_no, self.report)])
        yield self._stamped(CLOSE_RECORD, closing, counters=self.report.as_dict())

    def _stamped(
        self, record_type: str, messages: pa.Array, **more: object
    ) -> pa.RecordBatch:
        size, first = len(messages), self._next_record_no
        self._next_record_no += size
        values = {
            "writer_no": self._writer_no,
            "record_no": pc.cumulative_sum(pa.repeat(1, size), start=first - 1),
            "logged_at": datetime.now(timezone.utc),
            "elapsed_seconds": time.monotonic() - self._started_at,
            "level": INFO,
            "record_type": record_type,
            "message": messages,
            **more,
        }
        columns = [
            _constant_array(values.get(field.name), field.type, size)
            for field in self._schema
        ]
        return pa.RecordBatch.from_arrays(columns, schema=self._schema)


def _constant_array(value: object, data_type: pa.DataType, size: int) -> pa.Array:
    if isinstance(value, pa.Array):
        return value.cast(data_type)
    return pa.repeat(pa.scalar(value, data_type), size)


def _count_batch(batch: pa.RecordBatch) -> WriteReport:
    rows = (
        batch["rows"] if "rows" in batch.schema.names else pa.repeat(1, batch.num_rows)
    )

    def total(counted: pa.Array) -> int:
        return pc.sum(counted, min_count=0).as_py()

    by_kind = {
        name: rows.filter(pc.equal(batch["kind"], kind))
        for kind, name in COUNTERS.items()
    }
    return WriteReport(total(rows), {name: total(own) for name, own in by_kind.items()})
