"""Helpers for user-supplied schemas and column names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def parse_schema(schema: StructType | str) -> StructType:
    """Parse a DDL string into a schema, or return a ``StructType`` unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def quote_identifier(name: str) -> str:
    """Quote ``name`` so Spark parses it as one identifier, even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def columns_except(df: DataFrame, *excluded: str) -> list[str]:
    """Return the quoted names of all columns in ``df`` except ``excluded``."""
    return [quote_identifier(name) for name in df.columns if name not in excluded]


def deduplicate_names(names: Sequence[str]) -> list[str]:
    """Add an index suffix to repeated column names (case-insensitive), e.g. after a join."""
    unique, seen = [], set()
    for index, name in enumerate(names):
        unique.append(f"{name}#{index}" if name.lower() in seen else name)
        seen.add(name.lower())
    return unique
