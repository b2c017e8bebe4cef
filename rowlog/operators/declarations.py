"""Operators for validating declared sink options and auditing writers against them.

Declarations have one row per option: ``sink_id``, ``opt_key`` and ``opt_value``. They are parsed
with the same rules that apply to sink options at write time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    lit,
    size,
    sort_array,
    when,
)

from rowlog.functions.log_text import anchor_pattern
from rowlog.operators.log_activity import extract_logged_options, compute_peak_rates
from rowlog.options import (
    CONNECTOR,
    CONNECTOR_KEY,
    MUTE_OUTPUT,
    OPTIONS,
    RECORDS_PER_SECOND,
    Option,
)


def validate_options(declarations: DataFrame) -> DataFrame:
    """Return one row per sink with its ``bad_keys`` or, if valid, its options including defaults."""
    key = col("opt_key")
    is_connector = key == CONNECTOR_KEY
    is_valid_option = is_connector & (col("opt_value") == CONNECTOR)
    for option in OPTIONS:
        is_valid_option |= _parse_option(option).isNotNull()
    missing_keys = when(bool_or(is_connector), array()).otherwise(lit([CONNECTOR_KEY]))
    bad_keys = sort_array(
        concat(collect_set(when(~is_valid_option, key)), missing_keys)
    )
    values = [
        coalesce(F.max(_parse_option(o)), lit(o.default)).alias(o.name) for o in OPTIONS
    ]

    is_valid = size("bad_keys") == 0
    return (
        declarations.groupBy("sink_id")
        .agg(bad_keys.alias("bad_keys"), *values)
        .select(
            "sink_id",
            is_valid.alias("is_valid"),
            when(~is_valid, array_join("bad_keys", ",")).alias("bad_keys"),
            *[
                when(is_valid, col(option.name)).alias(option.name)
                for option in OPTIONS
            ],
            when(is_valid, col(RECORDS_PER_SECOND.name) > 0).alias("rate_limited"),
        )
    )


def _parse_option(option: Option) -> Column:
    """Parse the value of ``option``, returning null for other keys and for invalid values."""
    raw_value = col("opt_value")
    is_parseable = (col("opt_key") == option.key) & raw_value.rlike(
        anchor_pattern(option.pattern)
    )
    return when(is_parseable, raw_value.try_cast(option.sql_type))


def join_declared_options(runs: DataFrame, declarations: DataFrame) -> DataFrame:
    """Join each run to its sink's ``declared_cap`` (null if uncapped) and ``declared_muted``."""
    rate_limit = F.max(_parse_option(RECORDS_PER_SECOND))
    sink_options = declarations.groupBy("sink_id").agg(
        when(rate_limit > 0, rate_limit).cast("long").alias("declared_cap"),
        F.max(_parse_option(MUTE_OUTPUT)).alias("declared_muted"),
    )
    joined = (
        runs.select("run_id", "sink_id")
        .join(sink_options, "sink_id", "left")
        .drop("sink_id")
    )
    return joined.fillna({"declared_muted": False})


def audit_notices(
    lines: DataFrame, runs: DataFrame, declarations: DataFrame
) -> DataFrame:
    """Check whether each run's logged startup options match its declared options (``agrees``)."""
    return (
        join_declared_options(runs, declarations)
        .join(extract_logged_options(lines), "run_id", "left")
        .fillna({"announced_muted": False})
        .selectExpr(
            "run_id",
            "declared_cap",
            "announced_cap",
            "declared_muted",
            "announced_muted",
            "declared_cap <=> announced_cap AND declared_muted = announced_muted AS agrees",
        )
    )


def check_rate_caps(
    lines: DataFrame, runs: DataFrame, declarations: DataFrame
) -> DataFrame:
    """Return each writer's peak rate and ``declared_cap``, flagging violations as ``over_cap``."""
    caps = join_declared_options(runs, declarations).drop("declared_muted")
    over_cap = expr("coalesce(peak_per_second > declared_cap, false)")
    return (
        compute_peak_rates(lines)
        .join(caps, "run_id", "left")
        .withColumn("over_cap", over_cap)
    )
