"""Compute changelogs for filtered, aggregated and top-N views over a changing table.

Spark treats ``-U`` and ``-D`` as ordinary rows, so applying a built-in filter, aggregate or window
to a changelog does not produce the view's changelog. These operators handle retractions correctly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    isnull,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from rowlog.functions.columns import columns_except
from rowlog.functions.kinds import ROW_KIND, SEQ, is_known_kind, kind_rank, change_sign
from rowlog.operators.changelog import (
    NEW,
    OLD,
    PARTNER,
    unpaired_row_kind,
    pair_updates,
    to_changes,
)
from rowlog.operators.snapshots import diff_snapshots, list_versions
from rowlog.operators.timeline import Timeline, running_sum
from rowlog.operators.upserts import DELETED, latest_upserts

SOURCE_KIND = "source_kind"
RANK = "rank_no"


def filter_changelog(changelog: DataFrame, condition: Column) -> DataFrame:
    """Return the changelog of rows matching ``condition``; ``source_kind`` is the input row kind.

    An update that moves a row into the view becomes an insert, and one that moves it out becomes a
    delete. The filter is pushed down to the scan, so only matching rows are shuffled.
    """
    matching_changes = pair_updates(changelog.filter(is_known_kind() & condition))
    output_kind = when(isnull(PARTNER), unpaired_row_kind()).otherwise(col(ROW_KIND))
    return matching_changes.select(
        SEQ,
        col(ROW_KIND).alias(SOURCE_KIND),
        output_kind.alias(ROW_KIND),
        *columns_except(changelog, SEQ, ROW_KIND),
    )


def compute_running_totals(
    changelog: DataFrame, group_cols: Sequence[str], amount_col: str
) -> DataFrame:
    """Return the changelog of each group's row count ``n`` and ``total``, updated per input change.

    Additions add and retractions subtract; null amounts count as 0. A group is in the view while
    its count is positive. ``_seq`` and ``source_kind`` identify the input row behind each change.
    """
    changes = changelog.filter(is_known_kind()).select(
        *group_cols, SEQ, ROW_KIND, amount_col
    )
    count_delta = change_sign()
    amount_delta = change_sign() * coalesce(amount_col, lit(0))
    changes = changes.withColumn("_rank", kind_rank())
    timeline = Timeline(changes, group_cols, SEQ, ties=["_rank"])
    totals = timeline.walk(
        changes, _n=running_sum(count_delta), _total=running_sum(amount_delta)
    )

    def build_view_row(row_count: Column, total: Column) -> Column:
        return when(
            row_count > 0,
            struct(*group_cols, row_count.alias("n"), total.alias("total")),
        )

    transitions = totals.select(
        SEQ,
        col(ROW_KIND).alias(SOURCE_KIND),
        build_view_row(col("_n") - count_delta, col("_total") - amount_delta).alias(
            OLD
        ),
        build_view_row(col("_n"), col("_total")).alias(NEW),
    )
    return to_changes(transitions, [SEQ, SOURCE_KIND])


def compute_top_n_changelog(
    upserts: DataFrame,
    keys: Sequence[str],
    group: str,
    score: str,
    step: str,
    size: int,
) -> DataFrame:
    """Return the changelog of the top ``size`` rows per group, evaluated after each ``step``.

    Rows are ranked by descending score, then by key; rows with a null group or score are excluded.
    The output has ``step``, ``group``, ``rank_no``, ``_row_kind``, ``keys`` and ``score``.

    This avoids building a full snapshot per step. Among row versions with the same validity
    interval, only the top ``size`` can ever rank, so only those are exploded across their steps.
    """

    def select_top_n(df: DataFrame, *partition_cols: str) -> DataFrame:
        # Spark also applies this limit map-side, so large groups are not shuffled in full.
        rank_window = Window.partitionBy(group, *partition_cols).orderBy(
            desc(score), *keys
        )
        return df.withColumn(RANK, row_number().over(rank_window)).filter(
            col(RANK) <= size
        )

    steps = list_versions(upserts, step)
    row_versions = _build_row_versions(upserts, keys, step).filter(~col(DELETED))
    candidates = select_top_n(
        row_versions.dropna(subset=[group, score]), step, "_until"
    )
    active_steps = F.filter(
        lit(steps).cast(f"array<{upserts.schema[step].dataType.simpleString()}>"),
        lambda step_value: (step_value >= col(step))
        & coalesce(step_value < col("_until"), lit(True)),
    )
    candidates_by_step = candidates.select(
        group, *keys, score, explode(active_steps).alias(step)
    )
    return diff_snapshots(
        select_top_n(candidates_by_step, step), [group, RANK], step, steps
    )


def _build_row_versions(
    upserts: DataFrame, keys: Sequence[str], step: str
) -> DataFrame:
    """Build each key's row versions, valid from ``step`` (inclusive) to ``_until`` (exclusive)."""
    # The input is reduced to one row per key and step before this window is applied.
    key_window = Window.partitionBy(*keys).orderBy(step)
    previous_max_seq = F.max(SEQ).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        latest_upserts(upserts, [*keys, step])
        .withColumn("_is_newer", coalesce(col(SEQ) > previous_max_seq, lit(True)))
        .filter("_is_newer")
        .withColumn("_until", lead(step).over(key_window))
    )
