"""Readers for the logs written by the sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    octet_length,
    timestamp_seconds,
    zeroifnull,
)
from pyspark.sql.types import StructType

from rowlog.sink import worker_log
from rowlog.sink.records import (
    CLOSE_RECORD,
    PARTITION_SCHEMA,
    RECORD_SCHEMA,
    ROW_RECORD,
)


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read all records written to ``log_dir``: notices, row messages and final counters.

    ``run_id``, ``batch_id`` and ``writer_no`` identify a writer; ``record_no`` orders its records.
    """
    return spark.read.schema(StructType([*RECORD_SCHEMA, *PARTITION_SCHEMA])).parquet(
        log_dir
    )


def read_row_messages(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read only the row message records."""
    return read_log(spark, log_dir).filter(col("record_type") == ROW_RECORD)


def read_writer_counters(spark: SparkSession, log_dir: str) -> DataFrame:
    """Return one row of counters and elapsed time for each writer that closed its log."""
    close_records = read_log(spark, log_dir).filter(col("record_type") == CLOSE_RECORD)
    return close_records.select(
        "run_id", "batch_id", "writer_no", "elapsed_seconds", "counters.*"
    )


def read_worker_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records that the sink's named logger wrote to ``spark.rowlog.logger.dir``."""
    records = spark.read.schema(worker_log.FILE_SCHEMA).json(folder, mode="FAILFAST")
    return records.withColumn("logged_at", timestamp_seconds("logged_at"))


def measure_row_messages(spark: SparkSession, log_dir: str) -> DataFrame:
    """Return one row with the count (``row_messages``) and total UTF-8 size (``message_bytes``)."""
    return read_row_messages(spark, log_dir).agg(
        count("*").alias("row_messages"),
        zeroifnull(F.sum(octet_length("message"))).alias("message_bytes"),
    )
