"""Render values and rows as text: ``<identifier>-toString: <kind>[field, field]``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    map_entries,
    map_from_entries,
    reflect,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
    TimestampType,
)

from rowlog.functions.clock import to_utc
from rowlog.functions.columns import quote_identifier
from rowlog.functions.kinds import METADATA_COLUMNS, get_row_kind
from rowlog.wording import ENTRY_SEPARATOR, FIELD_SEPARATOR, NULL_TEXT, ROW_MARKER

# Before Java 19 a cast prints some numbers with extra digits (2e23 as 1.9999999999999998E23). This
# class, which ships with Spark, prints the shortest representation on every Java version.
_NUMBER_FORMATTER_CLASS = "com.fasterxml.jackson.core.io.NumberOutput"


def row_message(schema: StructType, identifier: str = "") -> Column:
    """Build the log message for a row with the given schema."""
    fields = [
        render(col(quote_identifier(field.name)), field.dataType)
        for field in schema
        if field.name not in METADATA_COLUMNS
    ]
    return concat(
        lit(identifier + ROW_MARKER),
        coalesce(get_row_kind(schema.names), lit(NULL_TEXT)),
        _enclose("[", concat_ws(FIELD_SEPARATOR, *fields), "]"),
    )


def render(value: Column, data_type: DataType) -> Column:
    """Render a value of any type as a non-null string, independent of session settings."""
    return coalesce(_render_or_null(value, data_type), lit(NULL_TEXT))


def _render_or_null(value: Column, data_type: DataType) -> Column:
    match data_type:
        case BinaryType():
            return F.hex(value)
        case TimestampType():
            return to_utc(value).cast("string")
        case FloatType() | DoubleType():
            digits = reflect(
                lit(_NUMBER_FORMATTER_CLASS), lit("toString"), value, lit(True)
            )
            return when(value.isNotNull(), digits)
        case DecimalType():
            # A plain cast uses scientific notation for small values when ANSI mode is off.
            return value.try_cast("string")
        case ArrayType(elementType=element_type):
            items = transform(value, lambda item: render(item, element_type))
            return _enclose("[", array_join(items, FIELD_SEPARATOR), "]")
        case MapType():
            entries = transform(
                map_entries(value), lambda entry: _render_map_entry(entry, data_type)
            )
            return _enclose("{", array_join(entries, FIELD_SEPARATOR), "}")
        case StructType():
            fields = [render(value[field.name], field.dataType) for field in data_type]
            text = _enclose("{", concat_ws(FIELD_SEPARATOR, *fields), "}")
            return when(value.isNotNull(), text)
        case _:
            return value.cast("string")


def _render_map_entry(entry: Column, map_type: MapType) -> Column:
    key = render(entry["key"], map_type.keyType)
    return concat(key, lit(ENTRY_SEPARATOR), render(entry["value"], map_type.valueType))


def _enclose(opening: str, text: Column, closing: str) -> Column:
    return concat(lit(opening), text, lit(closing))


def format_day_interval(days: Column) -> Column:
    """Format a day count as an ``INTERVAL DAY`` literal, even if it would overflow that type."""
    return _enclose("INTERVAL '", days.cast("string"), "' DAY")


def to_multiset(elements: Column) -> Column:
    """Convert an array to a map from each distinct non-null element to its count, sorted by key."""
    # The one-element array binds the sorted array to a lambda variable, so it is sorted only once.
    return transform(array(sort_array(array_compact(elements))), _run_length_encode)[0]


def _run_length_encode(ordered: Column) -> Column:
    def find_run_boundaries(step: int) -> Column:
        return array_compact(
            transform(
                ordered,
                lambda item, i: when(~item.eqNullSafe(get(ordered, i + step)), i),
            )
        )

    run_starts = find_run_boundaries(-1)
    run_ends = find_run_boundaries(1)
    return map_from_entries(
        zip_with(
            run_starts,
            run_ends,
            lambda start, end: struct(ordered[start], end - start + 1),
        )
    )
