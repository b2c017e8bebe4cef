"""Data quality checks for changelogs: row-level validation and aggregate reconciliation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from rowlog.functions.columns import columns_except
from rowlog.functions.kinds import (
    ROW_KIND,
    SEQ,
    UPDATE_BEFORE,
    is_addition,
    is_kind,
    is_known_kind,
    is_retraction,
    is_update,
    kind_rank,
    change_sign,
)
from rowlog.operators.changelog import (
    COPIES,
    PARTNER,
    filter_applicable_changes,
    pair_updates,
)
from rowlog.operators.timeline import Timeline, previous_row
from rowlog.operators.upserts import replay_changelog


def audit_changelog(changelog: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Validate a changelog and return one row per distinct change and ``problem`` found.

    ====================== ===============================================================
    ``repeated``           The change was delivered more than once.
    ``unknown_kind``       The row kind is not ``+I``, ``-U``, ``+U`` or ``-D``.
    ``no_<key>``           The named key column is null.
    ``unpaired``           The update is missing its matching ``-U`` or ``+U``.
    ``not_live``           The change retracts a row that does not exist.
    ``already_live``       The change adds a row that already exists.
    ``wrong_before_image`` The ``-U`` values do not match the existing row.
    ====================== ===============================================================
    """
    # Rebalance the small result so its aggregation runs in a separate stage and can use all cores.
    delivery_problems = _find_delivery_problems(changelog, keys).hint("rebalance")
    return delivery_problems.unionByName(_find_history_problems(changelog, keys))


def _find_delivery_problems(changelog: DataFrame, keys: Sequence[str]) -> DataFrame:
    checks = {
        "repeated": col(COPIES) > 1,
        "unknown_kind": ~is_known_kind().eqNullSafe(True),
        **{f"no_{key}": isnull(key) for key in keys},
        "unpaired": is_update() & isnull(PARTNER),
    }
    return _run_checks(
        pair_updates(changelog.select(SEQ, ROW_KIND, *keys)), keys, checks
    )


def _find_history_problems(changelog: DataFrame, keys: Sequence[str]) -> DataFrame:
    changes = filter_applicable_changes(changelog, keys).withColumn(
        "_rank", kind_rank()
    )
    values = struct(*columns_except(changelog, SEQ, ROW_KIND, *keys))
    timeline = Timeline(changes, keys, SEQ, ties=["_rank"])
    history = timeline.walk(
        changes, _before=previous_row(when(is_addition(), values).alias("row"))
    )
    existing_row = col("_before.row")
    checks = {
        "not_live": is_retraction() & existing_row.isNull(),
        "already_live": is_addition() & existing_row.isNotNull(),
        "wrong_before_image": is_kind(UPDATE_BEFORE) & (existing_row != values),
    }
    return _run_checks(history, keys, checks)


def _run_checks(
    changes: DataFrame, keys: Sequence[str], checks: Mapping[str, Column]
) -> DataFrame:
    problems = array(
        *[when(condition, problem) for problem, condition in checks.items()]
    )
    findings = changes.select(SEQ, ROW_KIND, explode(problems).alias("problem"), *keys)
    return findings.filter(isnotnull("problem"))


def reconcile_changelog(
    changelog: DataFrame,
    keys: Sequence[str],
    group_cols: Sequence[str],
    amount_col: str,
) -> DataFrame:
    """Compare each group's signed totals with the totals of the replayed table.

    ``net_rows`` and ``net_<amount_col>`` are additions minus retractions. ``live_rows`` and
    ``live_<amount_col>`` come from the final table state. A group that is not ``balanced`` has a
    missing change or an incorrect before-image. Duplicates count once, and null amounts count as 0.
    """
    changes = filter_applicable_changes(changelog, keys).select(
        SEQ, ROW_KIND, *keys, *group_cols, amount_col
    )
    amount = coalesce(amount_col, lit(0)).alias("_value")
    net = changes.distinct().select(
        *group_cols, amount, change_sign().alias("_net"), lit(0).alias("_live")
    )
    live = replay_changelog(changes, keys).select(
        *group_cols, amount, lit(0).alias("_net"), lit(1).alias("_live")
    )
    totals = (
        net.unionByName(live)
        .groupBy(*group_cols)
        .agg(
            F.sum("_net").alias("net_rows"),
            F.sum(col("_net") * col("_value")).alias(f"net_{amount_col}"),
            F.sum("_live").alias("live_rows"),
            F.sum(col("_live") * col("_value")).alias(f"live_{amount_col}"),
        )
    )
    row_counts_match = col("net_rows") == col("live_rows")
    amounts_match = col(f"net_{amount_col}") == col(f"live_{amount_col}")
    return totals.withColumn("balanced", row_counts_match & amounts_match)
