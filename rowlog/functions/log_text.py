"""Parse log text of the form ``yyyy-MM-dd HH:mm:ss.SSS LEVEL message``.

Each extraction function returns null if the requested part is missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    instr,
    length,
    lit,
    regexp_extract,
    substr,
    substring,
    substring_index,
    when,
)

from rowlog.functions.kinds import KINDS
from rowlog.wording import (
    INFO,
    LOG_LEVELS,
    MUTE_NOTICE,
    OPEN_NOTICE,
    RATE_NOTICE,
    ROW_MARKER,
)

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}"
_TIMESTAMP_WIDTH = len("yyyy-MM-dd HH:mm:ss.SSS")


def anchor_pattern(pattern: str) -> str:
    """Anchor a pattern to the entire text. ``$`` would also match before a trailing newline."""
    return rf"\A(?:{pattern})\z"


def extract_timestamp(text: Column) -> Column:
    """Parse the leading timestamp of ``text``, or return null if it is invalid."""
    prefix = substring(text, 1, _TIMESTAMP_WIDTH)
    return when(
        prefix.rlike(anchor_pattern(_TIMESTAMP_PATTERN)),
        prefix.try_cast("timestamp_ntz"),
    )


def extract_level(record: Column) -> Column:
    """Extract the log level from a record that is known to start with a timestamp."""
    return coalesce(*[when(_has_level(record, level), level) for level in LOG_LEVELS])


def extract_message(record: Column, level: Column) -> Column:
    """Extract the text after the timestamp and log level."""
    return substr(record, length(level) + _TIMESTAMP_WIDTH + 3)


def extract_info_message(line: Column) -> Column:
    """Extract the message from an INFO line that starts with a valid timestamp."""
    is_info = _has_level(line, INFO) & extract_timestamp(line).isNotNull()
    return when(is_info, extract_message(line, lit(INFO)))


def _has_level(text: Column, level: str) -> Column:
    return substring(text, _TIMESTAMP_WIDTH + 1, len(level) + 2) == f" {level} "


def is_row_message(message: Column) -> Column:
    return message.contains(ROW_MARKER)


def extract_identifier(message: Column) -> Column:
    """Extract the text before a row message's first marker."""
    return when(is_row_message(message), substring_index(message, ROW_MARKER, 1))


def extract_row_text(message: Column) -> Column:
    """Extract the text after a row message's first marker: the change kind and the fields."""
    marker_pos = instr(message, ROW_MARKER)
    return when(marker_pos > 0, substr(message, marker_pos + len(ROW_MARKER)))


def extract_row_kind(message: Column) -> Column:
    """Extract a row message's change kind, if it is valid and followed by the field list."""
    prefix = substring(extract_row_text(message), 1, 3)
    return when(prefix.isin(*[f"{kind}[" for kind in KINDS]), substring(prefix, 1, 2))


def is_open_notice(message: Column) -> Column:
    return message.rlike(anchor_pattern(OPEN_NOTICE.format(r"\d+")))


def may_be_notice(line: Column) -> Column:
    """Cheaply prefilter for rate and mute notices, with no false negatives."""
    return line.endswith(RATE_NOTICE.partition("{}")[2]) | line.endswith(MUTE_NOTICE)


def is_mute_notice(message: Column) -> Column:
    return message == MUTE_NOTICE


def extract_rate_limit(message: Column) -> Column:
    """Extract the rows-per-second limit from a rate notice."""
    return regexp_extract(
        message, anchor_pattern(RATE_NOTICE.format(r"(\d{1,10})")), 1
    ).try_cast("long")
