"""Arithmetic on UTC wall-clock times (``TIMESTAMP_NTZ``), independent of the session time zone.

``date_trunc`` and casts between the two timestamp types use the session time zone, which shifts
any timestamp that falls in a daylight-saving gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    hour,
    lit,
    timestamp_add,
    unix_micros,
)

UNIX_EPOCH = "1970-01-01"
MICROS_PER_SECOND = 1_000_000


def micros_since(timestamp: Column, origin: str = UNIX_EPOCH) -> Column:
    elapsed = timestamp - lit(origin).cast("timestamp_ntz")
    return call_function("div", elapsed, expr("INTERVAL 1 MICROSECOND"))


def add_micros(micros: Column, origin: str = UNIX_EPOCH) -> Column:
    """Add ``micros`` microseconds to ``origin``. Inverse of :func:`micros_since`."""
    return timestamp_add("MICROSECOND", micros, lit(origin).cast("timestamp_ntz"))


def to_utc(timestamp: Column) -> Column:
    """Convert a ``TIMESTAMP`` to a ``TIMESTAMP_NTZ`` in UTC."""
    return add_micros(unix_micros(timestamp))


def hour_start(timestamp: Column) -> Column:
    return timestamp_add(
        "HOUR", hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )
