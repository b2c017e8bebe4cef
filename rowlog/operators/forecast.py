"""Hourly row count forecasts for each group in a change stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    try_divide,
    zeroifnull,
)

from rowlog.storage import materialize

HOUR = "hour_of_day"

_HOURS = range(24)


def count_rows_by_hour(df: DataFrame, group_col: str, time_col: str) -> DataFrame:
    """Count ``rows`` by group, ``day`` and ``hour_of_day``, and materialize the result."""
    return materialize(
        df.dropna(subset=[group_col, time_col])
        .groupBy(
            group_col,
            col(time_col).cast("date").alias("day"),
            F.hour(time_col).alias(HOUR),
        )
        .agg(count("*").alias("rows"))
    )


def forecast_day(counts: DataFrame, group_col: str) -> DataFrame:
    """Forecast each group's row count for every hour of a day from historical hourly counts.

    ``baseline_rows`` is the group's mean for the hour, which is noisy for small groups.
    ``predicted_rows`` shrinks that mean towards the pooled hourly profile of all groups, by the
    fraction of the difference explained by day-to-day noise (James-Stein shrinkage).
    """
    hourly_sums = array(
        *[expr(f"sum(if({HOUR} = {hour}, rows, 0))") for hour in _HOURS]
    )
    num_days, pooled_totals = counts.agg(count_distinct("day"), hourly_sums).first()
    hourly_profile = [
        total / sum(pooled_totals) if num_days else 0.0 for total in pooled_totals
    ]

    # Sum integers exactly and floats in a fixed order to keep the result deterministic.
    sum_of_squares = F.sum(col("rows").cast("decimal(19,0)") * col("rows")).cast(
        "double"
    )
    day_window = (
        Window.partitionBy(group_col)
        .orderBy(HOUR)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    baseline = col("baseline_rows")
    pooled = col("pooled")
    shrinkage = col("shrinkage")
    noise = (
        col("squares") / num_days - F.sum(baseline * baseline).over(day_window)
    ) / max(num_days - 1, 1)
    noise_ratio = try_divide(noise, F.sum((baseline - pooled) ** 2).over(day_window))
    return (
        counts.groupBy(group_col)
        .agg(hourly_sums.alias("totals"), sum_of_squares.alias("squares"))
        .select(group_col, "squares", posexplode("totals").alias(HOUR, "total"))
        .withColumn("baseline_rows", col("total") / num_days)
        .withColumn(
            "pooled", F.sum(baseline).over(day_window) * lit(hourly_profile)[col(HOUR)]
        )
        .withColumn("shrinkage", least(greatest(noise_ratio, lit(0)), lit(1)))
        .withColumn("predicted_rows", (1 - shrinkage) * baseline + shrinkage * pooled)
        .select(group_col, HOUR, "baseline_rows", "predicted_rows")
    )


def backtest_latest_day(counts: DataFrame, group_col: str) -> DataFrame:
    """Forecast the latest day from the days before it, and add its ``actual_rows``."""
    latest_day = counts.agg(F.max("day")).first()[0]
    return (
        forecast_day(counts.filter(col("day") < latest_day), group_col)
        .join(counts.filter(col("day") == latest_day), [group_col, HOUR], "left")
        .withColumn("actual_rows", zeroifnull("rows"))
        .select(group_col, HOUR, "actual_rows", "baseline_rows", "predicted_rows")
    )
