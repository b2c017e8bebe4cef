"""Render rows that reach the sink as Arrow batches, through SQL or ``format("logger")``.

Spark passes raw rows to a data source, so they cannot be rendered in the query plan. The output
matches that of :mod:`rowlog.functions.render`.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DayTimeIntervalType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    NullType,
    StringType,
    StructType,
    TimeType,
    TimestampNTZType,
    TimestampType,
)

from rowlog.wording import ENTRY_SEPARATOR, FIELD_SEPARATOR, NULL_TEXT, ROW_MARKER

Renderer = Callable[[pa.Array], pa.Array]

_HEX_PAIRS = np.frombuffer(bytes(range(256)).hex().upper().encode(), np.uint16)
_NUMBER_PATTERN = r"(?P<whole>\d+)\.?(?P<fraction>\d*)e?\+?(?P<power>.*)"
# Interval fields as (name, leading separator, minimum width, microseconds per unit).
_INTERVAL_UNITS = [
    ("DAY", "", 1, 86_400 * 10**6),
    ("HOUR", " ", 2, 3_600 * 10**6),
    ("MINUTE", ":", 2, 60 * 10**6),
    ("SECOND", ":", 2, 10**6),
]


def row_messages(identifier: str, kinds: pa.Array, fields: list[pa.Array]) -> pa.Array:
    """Build row messages from change kinds and fields already rendered as strings."""
    return _concat(
        identifier + ROW_MARKER,
        kinds.fill_null(NULL_TEXT),
        "[",
        _join_fields(fields),
        "]",
    )


def get_renderer(data_type: DataType) -> Renderer:
    """Return a string renderer for ``data_type``. Raise TypeError if the type is unsupported."""
    render_nullable = _get_nullable_renderer(data_type)
    return lambda values: render_nullable(values).fill_null(NULL_TEXT)


def _get_nullable_renderer(data_type: DataType) -> Renderer:
    match data_type:
        case StringType() | BooleanType() | IntegralType() | DateType() | NullType():
            return _cast_to_string
        case FloatType() | DoubleType():
            return _render_floats
        case DecimalType():
            return _render_decimals
        case BinaryType():
            return lambda values: _render_hex(values.cast(pa.binary()))
        case TimestampType() | TimestampNTZType():
            return lambda values: _render_times(values.cast(pa.timestamp("us")))
        case TimeType():
            return _render_times
        case DayTimeIntervalType():
            return partial(_render_intervals, data_type)
        case ArrayType():
            return partial(_render_lists, get_renderer(data_type.elementType), "[", "]")
        case MapType():
            return partial(
                _render_maps,
                get_renderer(data_type.keyType),
                get_renderer(data_type.valueType),
            )
        case StructType():
            return partial(
                _render_structs, [get_renderer(field.dataType) for field in data_type]
            )
    raise TypeError(
        f"cast {data_type.simpleString()} columns to string, or log them by write_log"
    )


def _cast_to_string(values: pa.Array) -> pa.Array:
    return values.cast(pa.string())


def _concat(*parts: pa.Array | str) -> pa.Array:
    return pc.binary_join_element_wise(*parts, "")


def _join_fields(fields: list[pa.Array]) -> pa.Array | str:
    return pc.binary_join_element_wise(*fields, FIELD_SEPARATOR) if fields else ""


def _render_hex(values: pa.Array) -> pa.Array:
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    )
    digits = _HEX_PAIRS[np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]]
    hex_offsets = pa.array(2 * (offsets - np.int64(offsets[0])), pa.int32()).buffers()[
        1
    ]
    strings = pa.StringArray.from_buffers(
        len(values), hex_offsets, pa.py_buffer(digits)
    )
    return pc.if_else(values.is_valid(), strings, None)


def _render_floats(values: pa.Array) -> pa.Array:
    digits = _cast_to_string(values)
    strings = pc.if_else(pc.match_substring(digits, "."), digits, _concat(digits, ".0"))
    numbers = values.fill_null(0).to_numpy()
    magnitude = np.abs(numbers)
    is_plain = (magnitude == 0) | ((magnitude >= 1e-3) & (magnitude < 1e7))
    if is_plain.all():
        return strings
    return pc.replace_with_mask(
        strings, pa.array(~is_plain), _render_scientific(numbers[~is_plain])
    )


def _render_scientific(numbers: np.ndarray) -> pa.Array:
    """Convert Arrow's shortest float representation to normalized scientific notation."""
    magnitude = np.abs(numbers)
    shortest_repr = _cast_to_string(
        pa.array(np.where(np.isfinite(magnitude), magnitude, 1))
    )
    integer_part, fraction, raw_exponent = pc.extract_regex(
        shortest_repr, _NUMBER_PATTERN
    ).flatten()
    digits = pc.ascii_ltrim(_concat(integer_part, fraction), "0")
    exponent_shift = pc.subtract(
        pc.binary_length(digits), pc.add(pc.binary_length(fraction), 1)
    )
    exponent = pc.add(
        pc.ascii_lpad(raw_exponent, 1, "0").cast(pa.int64()), exponent_shift
    )
    digits = pc.ascii_rpad(pc.ascii_rtrim(digits, "0"), 2, "0")
    strings = _concat(
        pc.binary_replace_slice(digits, 1, 1, "."), "E", _cast_to_string(exponent)
    )

    # The smallest subnormals have so little precision that zero-padding gives a wrong second digit.
    subnormals = (
        np.arange(100, dtype=magnitude.dtype)
        * np.finfo(magnitude.dtype).smallest_subnormal
    )
    if (is_tiny := magnitude <= subnormals[-1]).any():
        lookup = pa.array(
            [np.format_float_scientific(x, min_digits=1).upper() for x in subnormals]
        )
        strings = pc.if_else(
            is_tiny, lookup.take(subnormals[:-1].searchsorted(magnitude)), strings
        )
    strings = pc.if_else(
        np.isnan(magnitude), "NaN", pc.if_else(np.isinf(magnitude), "Infinity", strings)
    )
    return _concat(pc.if_else(numbers < 0, "-", ""), strings)


def _render_decimals(values: pa.Array) -> pa.Array:
    """Render decimals in plain notation, expanding the exponents Arrow uses for small values."""
    strings = _cast_to_string(values)
    has_exponent = pc.match_substring(strings, "E").fill_null(False)
    scientific = strings.filter(has_exponent)
    fraction = pc.ascii_lpad(
        pc.replace_substring_regex(scientific, r"E.*|\D", ""), values.type.scale, "0"
    )
    plain = _concat(pc.if_else(pc.starts_with(scientific, "-"), "-0.", "0."), fraction)
    return pc.replace_with_mask(strings, has_exponent, plain)


def _render_times(values: pa.Array) -> pa.Array:
    return _strip_trailing_zeros(_cast_to_string(values))


def _strip_trailing_zeros(strings: pa.Array) -> pa.Array:
    return pc.ascii_rtrim(pc.ascii_rtrim(strings, "0"), ".")


def _render_intervals(data_type: DayTimeIntervalType, values: pa.Array) -> pa.Array:
    def zero_pad(numbers: np.ndarray, width: int) -> pa.Array:
        return pc.ascii_lpad(_cast_to_string(pa.array(numbers)), width, "0")

    units = _INTERVAL_UNITS[data_type.startField : data_type.endField + 1]
    micros = values.cast(pa.duration("us")).cast(pa.int64())
    remainder = np.abs(micros.fill_null(0).to_numpy()).view(np.uint64)
    parts = []
    for _, separator, width, micros_per_unit in units:
        count, remainder = np.divmod(remainder, np.uint64(micros_per_unit))
        parts += [separator if parts else "", zero_pad(count, width)]
    fraction = _strip_trailing_zeros(_concat(".", zero_pad(remainder, 6)))
    qualifier = " TO ".join(dict.fromkeys([units[0][0], units[-1][0]]))
    sign = pc.if_else(pc.less(micros, 0), "-", "")
    return _concat("INTERVAL '", sign, *parts, fraction, f"' {qualifier}")


def _render_lists(
    render_item: Renderer, opening: str, closing: str, lists: pa.Array
) -> pa.Array:
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
    items = pa.ListArray.from_arrays(
        offsets, render_item(lists.flatten()), mask=lists.is_null()
    )
    return _concat(opening, pc.binary_join(items, FIELD_SEPARATOR), closing)


def _render_maps(
    render_key: Renderer, render_value: Renderer, maps: pa.Array
) -> pa.Array:
    def render_entries(entries: pa.Array) -> pa.Array:
        keys, values = entries.flatten()
        return _concat(render_key(keys), ENTRY_SEPARATOR, render_value(values))

    entry_lists = maps.cast(
        pa.list_(pa.struct([maps.type.key_field, maps.type.item_field]))
    )
    return _render_lists(render_entries, "{", "}", entry_lists)


def _render_structs(renderers: list[Renderer], structs: pa.Array) -> pa.Array:
    fields = [render(values) for render, values in zip(renderers, structs.flatten())]
    return pc.if_else(
        structs.is_valid(), _concat("{", _join_fields(fields), "}"), NULL_TEXT
    )
