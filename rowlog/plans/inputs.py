"""Shared input helpers for jobs that use the stock and shelf tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowlog.functions.kinds import COUNTER_NAMES, ROW_KIND, SEQ
from rowlog.operators.snapshots import get_latest_snapshot
from rowlog.operators.upserts import to_upserts, table_to_upserts
from rowlog.sink.datasource import register
from rowlog.sources.replay import Replay
from rowlog.sources.tables import read_table
from rowlog.storage import create_scratch_folder

ARTICLE_KEY = ["id"]
COUNTER_COLUMNS = ", ".join(f"{name} bigint" for name in COUNTER_NAMES)


def read_stock_rows(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_changelog").select(*columns)


def read_stock_changelog(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read the sequence number, row kind and given fields from the stock changelog."""
    return read_stock_rows(spark, data_dir, SEQ, ROW_KIND, *fields)


def shelf_upserts(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read the given fields of the shelf upserts, preferring the earliest batch for duplicates."""
    df = read_table(spark, data_dir, "shelf_upserts")
    return to_upserts(df, fields, "seq", col("deleted"), -col("batch_no").cast("long"))


def read_shelf_snapshot_as_upserts(
    spark: SparkSession, data_dir: str, like: DataFrame
) -> DataFrame:
    """Read the latest shelf snapshot as upserts ordered before those in ``like``."""
    snapshot = get_latest_snapshot(
        read_table(spark, data_dir, "shelf_snapshots"), "taken_on"
    )
    return table_to_upserts(snapshot, like)


def replay_by_batch(
    df: DataFrame, work_dir: str | None = None
) -> tuple[Replay, DataFrame]:
    """Return a replay of ``df`` and its stream, with one micro-batch per ``batch_no``."""
    replay = Replay(col("batch_no"), work_dir, rows=df)
    return replay, replay.stream("rows").drop("batch_no")


@contextmanager
def stock_sink_table(
    spark: SparkSession, name: str, options: Mapping[str, str]
) -> Iterator[str]:
    """Create a catalog sink table for stock changes and yield its qualified name.

    The table is created in a temporary database that is dropped on exit.
    """
    register(spark)
    database = f"rowlog_{uuid.uuid4().hex}"
    table_options = {"connector": "logger", **options}
    options_sql = ", ".join(f"'{key}' = {{{key}}}" for key in table_options)
    spark.sql(
        f"CREATE DATABASE {database} LOCATION {{home}}",
        home=create_scratch_folder(spark, "sinks"),
    )
    try:
        spark.sql(
            f"""
            CREATE TABLE {database}.{name} (_row_kind STRING, id BIGINT, name STRING, qty INT)
            USING logger OPTIONS ({options_sql})
            """,
            **table_options,
        )
        yield f"{database}.{name}"
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")
