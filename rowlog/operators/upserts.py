"""Compact keyed upserts and deletes into a table, or expand them into a changelog.

Upserts have three metadata columns in addition to their keys and values. ``_seq`` orders each key's
rows, ``_deleted`` marks a delete, and ``_priority`` breaks ties between rows with the same key and
``_seq`` (highest wins). Rows that tie on all of these are treated as duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, max_by, struct, when

from rowlog.functions.columns import columns_except
from rowlog.functions.kinds import ROW_KIND, SEQ, is_retraction, kind_rank
from rowlog.operators.changelog import NEW, OLD, filter_applicable_changes, to_changes
from rowlog.operators.timeline import Timeline, overall_max, previous_row

DELETED = "_deleted"
PRIORITY = "_priority"


def to_upserts(
    df: DataFrame,
    fields: Sequence[str],
    seq: str,
    deleted: Column | None = None,
    priority: Column | None = None,
) -> DataFrame:
    """Convert a batch or streaming DataFrame to the upsert schema.

    Args:
        df: Input DataFrame.
        fields: Key and value columns to keep.
        seq: Non-null integer column that orders each key's rows.
        deleted: True for a delete; false or null for an upsert.
        priority: Tiebreaker for rows with the same key and ``seq``; the highest value wins.
    """
    return df.select(
        *fields,
        col(seq).cast("long").alias(SEQ),
        (lit(False) if deleted is None else deleted.eqNullSafe(True)).alias(DELETED),
        (lit(0) if priority is None else priority).alias(PRIORITY),
    )


def changelog_to_upserts(changelog: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert a changelog's additions to upserts and its retractions to deletes."""
    fields = columns_except(changelog, SEQ, ROW_KIND)
    changes = filter_applicable_changes(changelog, keys)
    return to_upserts(changes, fields, SEQ, is_retraction(), kind_rank())


def table_to_upserts(table: DataFrame, like: DataFrame) -> DataFrame:
    """Convert a keyed table to upserts whose null ``_seq`` sorts before every row of ``like``."""
    null_order_cols = {
        name: lit(None).cast(like.schema[name].dataType) for name in (SEQ, PRIORITY)
    }
    return table.withColumns({**null_order_cols, DELETED: lit(False)}).select(
        *columns_except(like)
    )


def value_columns(upserts: DataFrame, keys: Sequence[str]) -> list[str]:
    return columns_except(upserts, *keys, SEQ, DELETED, PRIORITY)


def upsert_order() -> Column:
    """Return the sort key for upserts; a key's latest upsert has the highest value."""
    return struct(SEQ, PRIORITY)


def latest_upserts(upserts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest upsert per key, keeping tombstones so late stale rows cannot undo deletes."""
    latest_row = max_by(struct(*columns_except(upserts, *keys)), upsert_order())
    return upserts.groupBy(*keys).agg(latest_row.alias("_row")).select(*keys, "_row.*")


def live_rows(compacted_upserts: DataFrame) -> DataFrame:
    """Drop tombstones from the output of :func:`latest_upserts`, keeping each row's ``_seq``."""
    return compacted_upserts.filter(~col(DELETED)).drop(DELETED, PRIORITY)


def replay_changelog(changelog: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the table state after applying all changes in order."""
    return live_rows(latest_upserts(changelog_to_upserts(changelog, keys), keys))


def expand_upserts(
    upserts: DataFrame,
    keys: Sequence[str],
    applied: DataFrame | None = None,
    longest: float = math.inf,
) -> DataFrame:
    """Expand upserts into a full changelog of ``keys``, ``_seq``, ``_row_kind`` and value columns.

    An upsert emits ``+I`` if its key is absent, and otherwise ``-U`` with the old values and ``+U``
    with the new, even if they are equal. A delete emits ``-D`` with the old values, or nothing if
    its key is absent.

    Args:
        upserts: Upserts to expand.
        keys: Key columns.
        applied: Previously applied upserts. They supply the initial before-images and emit no
            changes. Incoming rows at or below their key's highest applied ``_seq`` are ignored as
            stale.
        longest: Upper bound on upserts per key, if known.
    """
    after_image = when(~col(DELETED), struct(*value_columns(upserts, keys)))
    before_image = previous_row(after_image.alias("row"))
    if applied is None:
        timeline = Timeline(upserts, keys, SEQ, prefer=[PRIORITY], longest=longest)
        with_before_image = timeline.walk(upserts, _before=before_image)
    else:
        all_upserts = upserts.withColumn("_applied", lit(False))
        all_upserts = all_upserts.unionByName(applied.withColumn("_applied", lit(True)))
        with_before_image = (
            Timeline(
                all_upserts, keys, SEQ, prefer=["_applied", PRIORITY], longest=longest
            )
            .walk(
                all_upserts,
                _before=before_image,
                _floor=overall_max(expr(f"if(_applied, {SEQ}, NULL)")),
            )
            .filter(f"NOT _applied AND coalesce({SEQ} > _floor, true)")
        )
    return to_changes(
        with_before_image.withColumns({OLD: col("_before.row"), NEW: after_image}),
        [*keys, SEQ],
    )
