"""Column expressions for filtering and counting the sink's rows and building log records."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, StructField, StructType, VariantType
from pyspark.sql.pandas.types import to_arrow_schema

from rowlog.functions.columns import quote_identifier
from rowlog.functions.kinds import COUNTERS, TAG, UPDATE_BEFORE, get_row_kind
from rowlog.options import CONNECTOR, SinkOptions
from rowlog.sink.records import NOTICE_RECORD, ROW_RECORD
from rowlog.wording import INFO, MUTE_NOTICE


def matches_changelog_mode(schema: StructType, options: SinkOptions) -> Column:
    """Return a predicate for the rows that the sink's changelog mode accepts."""
    if options.all_changelog_mode:
        return lit(True)
    return ~get_row_kind(schema.names).eqNullSafe(UPDATE_BEFORE)


def build_counter_aggregates(kind_col: Column, row_count: Column) -> list[Column]:
    """Build aggregates that sum ``row_count`` in total and for each of the four row kinds."""
    count_exprs = {
        "rows": row_count,
        **{name: when(kind_col == kind, row_count) for kind, name in COUNTERS.items()},
    }
    return [
        coalesce(F.sum(expr), lit(0)).alias(name) for name, expr in count_exprs.items()
    ]


def observe_counters(
    df: DataFrame,
    options: SinkOptions = SinkOptions(),
    observation: Observation | str = CONNECTOR,
) -> DataFrame:
    """Attach the counters of a sink configured with ``options`` to ``df`` as observed metrics.

    The rows are unchanged. Streaming queries report the metrics in each micro-batch's progress
    under ``observation``.
    """
    row_count = when(matches_changelog_mode(df.schema, options), 1)
    return df.observe(
        observation, *build_counter_aggregates(get_row_kind(df.columns), row_count)
    )


def build_digest_aggregate(schema: StructType) -> Column:
    """Build a checksum aggregate over all columns to prevent column pruning in a muted write."""

    def to_hashable(field: StructField) -> Column:
        column = col(quote_identifier(field.name))
        data_type = field.dataType
        is_primitive = isinstance(data_type, AtomicType) and not isinstance(
            data_type, VariantType
        )
        return column if is_primitive else column.cast("string")

    return bit_xor(xxhash64(lit(0), *map(to_hashable, schema)))


def get_tag_column(schema: StructType) -> Column:
    return (col(TAG) if TAG in schema.names else lit(None)).cast("string")


def to_log_records(messages_df: DataFrame) -> DataFrame:
    """Build log records from rows with ``writer_no``, ``message`` and ``tag`` columns."""
    return messages_df.selectExpr(
        "*",
        f"'{ROW_RECORD}' AS record_type",
        "monotonically_increasing_id() AS record_no",
        # current_timestamp would give every record the query's start time.
        "timestamp_millis(bigint(reflect('java.lang.System', 'currentTimeMillis'))) AS logged_at",
        f"'{INFO}' AS level",
    )


def suppress_messages(df: DataFrame) -> DataFrame:
    """Drop all rows with a filter that the optimizer cannot fold, so ``df`` is still evaluated."""
    empty_df = df.where(monotonically_increasing_id() < 0)
    return empty_df.selectExpr("0 AS writer_no", "'' AS message")


def with_mute_notices(
    records_df: DataFrame, muted_sinks: Sequence[Mapping] = ({},)
) -> DataFrame:
    """Prepend one notice per muted sink to each partition.

    Each entry of ``muted_sinks`` holds the extra column values that identify a sink. This uses
    ``mapInArrow`` because column expressions cannot emit a record for an empty partition.
    """
    schema = to_arrow_schema(records_df.schema)

    def prepend_notices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        notice = {
            "writer_no": TaskContext.get().partitionId(),
            "record_no": 0,
            "logged_at": datetime.now(timezone.utc),
            "level": INFO,
            "record_type": NOTICE_RECORD,
            "message": MUTE_NOTICE,
        }
        yield pa.RecordBatch.from_pylist(
            [notice | sink for sink in muted_sinks], schema
        )
        yield from (batch.cast(schema) for batch in batches)

    return records_df.mapInArrow(prepend_notices, records_df.schema)
