"""The log record schema and the counter report returned by a write.

A log directory is a Parquet table partitioned by ``run_id`` and ``batch_id``, so multiple jobs can
share one log and readers can select a single run through partition pruning.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from rowlog.functions.kinds import COUNTER_NAMES

# ``record_type`` values, in the order a writer emits them: the opening record, notices about its
# options, row messages, and the closing record with its counters.
OPEN_RECORD = "opening"
NOTICE_RECORD = "notice"
ROW_RECORD = "row"
CLOSE_RECORD = "closing"

PARTITION_SCHEMA = StructType().add("run_id", StringType()).add("batch_id", LongType())
RECORD_SCHEMA = (
    StructType()
    .add("writer_no", IntegerType())
    .add("record_no", LongType())
    .add("logged_at", TimestampType())
    .add("elapsed_seconds", DoubleType())
    .add("level", StringType())
    .add("record_type", StringType())
    .add("message", StringType())
    .add("tag", StringType())
    .add(
        "counters",
        StructType(
            [StructField(name, LongType()) for name in ("rows", *COUNTER_NAMES)]
        ),
    )
)
# Messages and record numbers have high cardinality, so dictionary encoding does not help.
# Consecutive values are similar, though, which suits the delta encodings in Parquet v2.
PARQUET_OPTIONS = {
    "parquet.enable.dictionary#message": "false",
    "parquet.enable.dictionary#record_no": "false",
    "parquet.writer.version": "v2",
    "parquet.column.statistics.enabled#message": "false",
}


def partition_folder(log_dir: str, run_id: str, batch_id: int) -> str:
    return f"{log_dir}/run_id={run_id}/batch_id={batch_id}"


@dataclass(frozen=True)
class WriteReport:
    """A sink's row counts: the total, and one per known row kind, keyed by counter name."""

    rows: int = 0
    counters: Mapping[str, int] = field(
        default_factory=lambda: dict.fromkeys(COUNTER_NAMES, 0)
    )

    @classmethod
    def from_dict(cls, metrics: Mapping[str, int]) -> WriteReport:
        return cls(metrics["rows"], {name: metrics[name] for name in COUNTER_NAMES})

    def as_dict(self) -> dict[str, int]:
        return {"rows": self.rows, **self.counters}

    def __add__(self, other: WriteReport) -> WriteReport:
        counters = {
            name: self.counters[name] + other.counters[name] for name in COUNTER_NAMES
        }
        return WriteReport(self.rows + other.rows, counters)

    def __str__(self) -> str:
        return " ".join(f"{name}={count}" for name, count in self.as_dict().items())
