"""Jobs that demonstrate how scalar and nested data types are formatted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowlog.functions.render import format_day_interval, to_multiset
from rowlog.operators.formatting import format_rows
from rowlog.sink.datasource import register
from rowlog.sources.log_folder import read_row_messages
from rowlog.sources.tables import read_table
from rowlog.storage import resolve_output_folder

_SCALARS = (
    "flag",
    "grade",
    "units",
    "serial_no",
    "ratio",
    "weight",
    "amount",
    "note",
    "digest",
    "due_on",
    "local_at",
    "instant_at",
    "wait_days",
)
_NESTED = ("readings", "tags", "place", "boxes")


def format_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each typed row's scalar columns as a log message, with ``wait_days`` as an interval.

    The text matches the sink's output but nothing is written, so this is a cheap log preview.
    """
    df = read_table(spark, data_dir, "typed_rows").select("row_id", *_SCALARS)
    df = df.withColumn("wait_days", format_day_interval(col("wait_days")))
    return format_rows(df, "types", keep=["row_id"])


def format_nested_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each typed row's arrays and structs as a log message, with ``tags`` as a multiset.

    Nulls are preserved at every nesting level, so a null struct is distinct from a struct of nulls.
    """
    df = read_table(spark, data_dir, "typed_rows").select("row_id", *_NESTED)
    return format_rows(df.withColumn("tags", to_multiset(col("tags"))), keep=["row_id"])


def log_types_sql(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the typed rows into a sink table that covers every data type and return the messages.

    Rows inserted via SQL are formatted by the data source rather than in the query plan. The text
    is identical, except that a day count that overflows ``INTERVAL DAY`` is inserted as null.
    """
    log_dir = resolve_output_folder(spark, output_dir)
    register(spark)
    spark.sql(
        """
        CREATE OR REPLACE TEMPORARY VIEW type_log (
            row_id BIGINT, flag BOOLEAN, grade TINYINT, units SMALLINT, serial_no BIGINT,
            ratio FLOAT, weight DOUBLE, amount DECIMAL(12, 2), note STRING, digest BINARY,
            due_on DATE, local_at TIMESTAMP_NTZ, instant_at TIMESTAMP_LTZ, wait INTERVAL DAY,
            readings ARRAY<INT>, tags MAP<STRING, INT>, place STRUCT<site: STRING, slot: INT>,
            boxes ARRAY<STRUCT<tag: STRING, sizes: ARRAY<INT>>>, _tag BIGINT
        ) USING logger
        OPTIONS ('connector' = 'logger', 'print-identifier' = 'types', 'log-dir' = {log_dir})
        """,
        log_dir=log_dir,
    )
    df = (
        read_table(spark, data_dir, "typed_rows")
        .select("row_id", *_SCALARS, *_NESTED)
        .withColumn("wait_days", col("wait_days").try_cast("interval day"))
        .withColumn("tags", to_multiset(col("tags")))
    )
    spark.sql("INSERT INTO type_log SELECT *, row_id FROM {rows}", rows=df)
    return read_row_messages(spark, log_dir).selectExpr(
        "bigint(tag) AS row_id", "message"
    )
