"""Operators for generating changelogs, pairing updates and compacting changes.

A changelog has ``_row_kind`` and ``_seq`` columns in addition to its data columns. The ``-U`` and
``+U`` of one update share a ``_seq``. Rows with the same ``_row_kind`` and ``_seq`` are duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    any_value,
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    max_by,
    min_by,
    stack,
    struct,
    when,
)

from rowlog.functions.columns import columns_except, quote_identifier
from rowlog.functions.kinds import (
    DELETE,
    INSERT,
    ROW_KIND,
    SEQ,
    UPDATE_AFTER,
    UPDATE_BEFORE,
    is_addition,
    is_kind,
    is_known_kind,
    is_retraction,
    get_row_kind,
    kind_rank,
)

OLD = "_old"
NEW = "_new"
COPIES = "_copies"
PARTNER = "_partner"

_TRANSITION_SQL = f"""
    stack(2,
        if({NEW} IS NULL, '{DELETE}', '{UPDATE_BEFORE}'), {OLD},
        if({OLD} IS NULL, '{INSERT}', '{UPDATE_AFTER}'), {NEW}
    ) AS ({ROW_KIND}, _row)
"""


def to_changes(transitions: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Convert ``_old`` and ``_new`` struct pairs to changelog rows. A null struct means no row.

    Each pair emits ``+I``, ``-D``, ``-U`` followed by ``+U``, or nothing. The result contains
    ``passthrough_cols``, the row kind and the struct fields.
    """
    changes = transitions.select(*passthrough_cols, expr(_TRANSITION_SQL))
    return changes.filter("_row IS NOT NULL").select(
        *passthrough_cols, ROW_KIND, "_row.*"
    )


def to_changes_skip_unchanged(
    transitions: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Like :func:`to_changes`, but skip unchanged rows using a null-safe comparison."""
    return to_changes(
        transitions.filter(f"{OLD} IS DISTINCT FROM {NEW}"), passthrough_cols
    )


def drop_before_images(changelog: DataFrame) -> DataFrame:
    """Convert a changelog to upsert form by dropping ``-U`` rows. Supports streaming."""
    return changelog.filter(~get_row_kind(changelog.columns).eqNullSafe(UPDATE_BEFORE))


def filter_applicable_changes(changelog: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows that can be applied to a keyed table: those with a known kind and no null keys."""
    return changelog.filter(is_known_kind()).dropna(subset=list(keys))


def pair_updates(changelog: DataFrame) -> DataFrame:
    """Deduplicate changes and pair the before-image and after-image of each update.

    ``_copies`` is the number of occurrences of the change. ``_partner`` holds the fields of the
    matching image, or null if it is missing or the row is not an update. A single aggregation does
    both steps, mostly map-side, since the two images of an update are usually adjacent.
    """
    data_cols = [name for name in changelog.columns if name not in (SEQ, ROW_KIND)]

    def aggregate_image(condition: Column) -> Column:
        row_count = count_if(condition)
        fields = [
            any_value(when(condition, col(quote_identifier(c))), True).alias(c)
            for c in data_cols
        ]
        return when(row_count > 0, struct(*fields, row_count.alias(COPIES)))

    is_before = is_kind(UPDATE_BEFORE)
    grouping_kind = when(is_before, UPDATE_AFTER).otherwise(col(ROW_KIND))
    stacked_images = stack(lit(2), lit(UPDATE_BEFORE), OLD, NEW, "_kind", NEW, OLD)
    return (
        changelog.groupBy(SEQ, grouping_kind.alias("_kind"))
        .agg(
            aggregate_image(is_before).alias(OLD),
            aggregate_image(~is_before).alias(NEW),
        )
        .select(SEQ, stacked_images.alias(ROW_KIND, "_row", PARTNER))
        .filter("_row IS NOT NULL")
        .select(SEQ, ROW_KIND, "_row.*", PARTNER)
    )


def unpaired_row_kind() -> Column:
    """Return the row kind of a standalone change: ``-D`` for retractions, ``+I`` for additions."""
    return when(is_retraction(), DELETE).when(is_addition(), INSERT)


def split_key_changes(changelog: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert a changelog to upsert form, splitting each key change into a delete and an insert.

    When an update changes the key, only its ``-U`` records the removal of the old key. Such an
    update becomes a ``-D`` and a ``+I``, both flagged as ``rewritten``. Duplicates count once.
    """
    row_key = struct(*keys)
    partner_key = struct(*[col(PARTNER)[key].alias(key) for key in keys])
    kind = when(col("rewritten"), unpaired_row_kind()).otherwise(col(ROW_KIND))
    return drop_before_images(
        pair_updates(changelog)
        .withColumn("rewritten", isnotnull(PARTNER) & (row_key != partner_key))
        .withColumn(ROW_KIND, kind)
        .drop(COPIES, PARTNER)
    )


def compact_changelog(
    changelog: DataFrame, keys: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Compute the net change per key in each group defined by the ``within`` columns.

    A key existed before if its first change is a retraction, and exists afterwards if its last
    change is an addition. Partial aggregation means only those two rows per key are shuffled.
    """
    group_cols = [*within, *keys]
    row = struct(*columns_except(changelog, *group_cols, ROW_KIND))
    sort_key = struct(SEQ, kind_rank())
    transitions = (
        filter_applicable_changes(changelog, keys)
        .groupBy(*group_cols)
        .agg(
            min_by(when(is_retraction(), row), sort_key).alias(OLD),
            max_by(when(is_addition(), row), sort_key).alias(NEW),
        )
    )
    return to_changes(transitions, group_cols)
