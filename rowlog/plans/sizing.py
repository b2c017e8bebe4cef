"""Capacity planning jobs for a sink's state size, parallelism, storage and rate cap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowlog.operators.forecast import backtest_latest_day, count_rows_by_hour
from rowlog.operators.sizing import (
    estimate_distinct_keys,
    estimate_message_sizes,
    find_hot_keys,
)
from rowlog.plans.inputs import ARTICLE_KEY, read_stock_changelog, read_stock_rows
from rowlog.sources.tables import read_table


def approx_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct shelf articles changed, per batch and cumulatively.

    Expanding an upsert stream stores one row per key, so ``keys_so_far`` is its state size.
    """
    return estimate_distinct_keys(
        read_table(spark, data_dir, "shelf_upserts"), ARTICLE_KEY, "batch_no"
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find articles with enough stock changes to overload their assigned writer.

    An article is a hot key if it accounts for at least ``share`` of the changes with a non-null id.
    """
    hot_keys = find_hot_keys(read_stock_rows(spark, data_dir, "id"), "id", share)
    return hot_keys.withColumnRenamed("rows", "approx_rows")


def approx_message_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message size statistics for the stock changelog by change kind.

    Use this to plan log storage before unmuting a sink. Only the percentiles are approximate.
    """
    changes = read_stock_changelog(spark, data_dir, "id", "name", "qty", "depot")
    return estimate_message_sizes(changes, "stock")


def change_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each depot's hourly stock change volume for the latest day from earlier days.

    Daily seasonality indicates the rate cap and number of writers needed at peak hours.
    """
    changes = read_stock_rows(spark, data_dir, "depot", "changed_at")
    return backtest_latest_day(
        count_rows_by_hour(changes, "depot", "changed_at"), "depot"
    )
