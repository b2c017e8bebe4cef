"""Sink configuration options: keys, accepted values and defaults."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

CONNECTOR_KEY = "connector"
CONNECTOR = "logger"
LOG_DIR_KEY = "log-dir"

_INT_RANGE = range(-(2**31), 2**31)


class Option(NamedTuple):
    """A sink option definition. ``pattern`` matches identically in Python and Spark SQL."""

    key: str
    sql_type: str
    pattern: str
    default: str | bool | int

    @property
    def name(self) -> str:
        """The key in snake_case, for use as a Python argument or column name."""
        return self.key.replace("-", "_")

    def parse(self, raw_value: str) -> str | bool | int | None:
        """Parse ``raw_value`` into the option's type, or return None if it is invalid."""
        if not re.fullmatch(self.pattern, raw_value, re.ASCII):
            return None
        if self.sql_type == "boolean":
            return raw_value.lower() == "true"
        if self.sql_type == "int":
            return int(raw_value) if int(raw_value) in _INT_RANGE else None
        return raw_value


# Supported sink options. All are optional.
PRINT_IDENTIFIER = Option("print-identifier", "string", "(?s:.*)", "")
ALL_CHANGELOG_MODE = Option("all-changelog-mode", "boolean", "(?i:true|false)", False)
RECORDS_PER_SECOND = Option("records-per-second", "int", "[+-]?[0-9]+", -1)
MUTE_OUTPUT = Option("mute-output", "boolean", "(?i:true|false)", False)
OPTIONS = (PRINT_IDENTIFIER, ALL_CHANGELOG_MODE, RECORDS_PER_SECOND, MUTE_OUTPUT)


@dataclass(frozen=True)
class SinkOptions:
    """Configuration for a logger sink.

    Attributes:
        print_identifier: Prefix for each row message, printed verbatim.
        all_changelog_mode: Include before-images (``-U``). By default they are dropped before
            rate limiting and counting.
        records_per_second: Maximum rows per second for each parallel writer. Zero or a negative
            value disables rate limiting.
        mute_output: Rate-limit and count rows without logging them.
        log_dir: Directory on shared storage where the log is written as a table of records. If
            unset, each writer uses its worker's logger (see :mod:`rowlog.sink.worker_log`).
    """

    print_identifier: str = PRINT_IDENTIFIER.default
    all_changelog_mode: bool = ALL_CHANGELOG_MODE.default
    records_per_second: int = RECORDS_PER_SECOND.default
    mute_output: bool = MUTE_OUTPUT.default
    log_dir: str | None = None

    def __post_init__(self) -> None:
        for option in OPTIONS:
            value = getattr(self, option.name)
            expected_type = type(option.default)
            if type(value) is not expected_type:
                raise TypeError(
                    f"{option.name} takes a {expected_type.__name__}, not {value!r}"
                )

    @property
    def rate_limited(self) -> bool:
        return self.records_per_second > 0

    def declared(self) -> dict[str, str]:
        """Serialize the options to string key-value pairs for SQL or ``format("logger")``."""
        values = {option.key: str(getattr(self, option.name)) for option in OPTIONS}
        log_dir_option = {} if self.log_dir is None else {LOG_DIR_KEY: self.log_dir}
        return {CONNECTOR_KEY: CONNECTOR, **values, **log_dir_option}

    @classmethod
    def parse(cls, raw_options: Mapping[str, str]) -> SinkOptions:
        """Parse SQL-style string options, raising a ValueError that lists every invalid option."""
        options_by_key = {option.key: option for option in OPTIONS}
        values, errors = {}, []
        for key, raw_value in raw_options.items():
            if key == LOG_DIR_KEY and raw_value:
                values["log_dir"] = raw_value
            elif (
                key in options_by_key
                and (value := options_by_key[key].parse(raw_value)) is not None
            ):
                values[options_by_key[key].name] = value
            elif key not in (*options_by_key, LOG_DIR_KEY, CONNECTOR_KEY):
                errors.append(f"unknown option {key!r}")
            elif (key, raw_value) != (CONNECTOR_KEY, CONNECTOR):
                errors.append(f"option {key!r} does not take the value {raw_value!r}")
        if errors:
            raise ValueError("; ".join(errors))
        return cls(**values)
