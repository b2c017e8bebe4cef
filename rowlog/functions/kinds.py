"""Changelog metadata columns, change kinds and related column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, when

# Row metadata columns: the change kind, the source sequence number, and a free-form tag that the
# sink stores alongside the row's message.
ROW_KIND = "_row_kind"
SEQ = "_seq"
TAG = "_tag"
METADATA_COLUMNS = (ROW_KIND, SEQ, TAG)

# The four change kinds, and the name of the sink's counter for each.
INSERT = "+I"
UPDATE_BEFORE = "-U"
UPDATE_AFTER = "+U"
DELETE = "-D"
COUNTERS = {
    INSERT: "numberOfInsertRecords",
    UPDATE_BEFORE: "numberOfUpdateBeforeRecords",
    UPDATE_AFTER: "numberOfUpdateAfterRecords",
    DELETE: "numberOfDeleteRecords",
}
KINDS = tuple(COUNTERS)
COUNTER_NAMES = tuple(COUNTERS.values())


def get_row_kind(columns: Sequence[str]) -> Column:
    """Return the change kind column, defaulting to insert if it is not in ``columns``."""
    return col(ROW_KIND).cast("string") if ROW_KIND in columns else lit(INSERT)


def is_kind(kind: str) -> Column:
    """Check whether the row's kind equals ``kind``. Null-safe: a null kind returns false."""
    return col(ROW_KIND).eqNullSafe(kind)


def is_known_kind() -> Column:
    return col(ROW_KIND).isin(*KINDS)


def is_addition() -> Column:
    return col(ROW_KIND).isin(INSERT, UPDATE_AFTER)


def is_retraction() -> Column:
    return col(ROW_KIND).isin(UPDATE_BEFORE, DELETE)


def is_update() -> Column:
    return col(ROW_KIND).isin(UPDATE_BEFORE, UPDATE_AFTER)


def change_sign() -> Column:
    """Return 1 for an addition and -1 for a retraction."""
    return when(is_addition(), 1).when(is_retraction(), -1).cast("long")


def kind_rank() -> Column:
    """Return the tiebreaker for changes with the same ``_seq``: retractions before additions."""
    return expr(
        f"decode({ROW_KIND}, '{UPDATE_BEFORE}', 0, '{DELETE}', 1, '{INSERT}', 2, 3)"
    )
