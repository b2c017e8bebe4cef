"""Input tables for the jobs, each a Parquet file or folder at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "stock_changelog": """
        _seq bigint, _row_kind string, id bigint, name string, qty int, depot string,
        changed_at timestamp_ntz, batch_no int""",
    "shelf_upserts": """
        seq bigint, id bigint, name string, qty int, deleted boolean, depot string,
        changed_at timestamp_ntz, batch_no int""",
    "shelf_snapshots": "id bigint, name string, qty int, depot string, taken_on date",
    "feed_messages": "msg_id bigint, received_at timestamp_ntz, payload string",
    "typed_rows": """
        row_id bigint, flag boolean, grade tinyint, units smallint, serial_no bigint, ratio float,
        weight double, amount decimal(12,2), note string, digest binary, due_on date,
        local_at timestamp_ntz, instant_at timestamp_ltz, wait_days int, readings array<int>,
        tags array<string>, place struct<site: string, slot: int>,
        boxes array<struct<tag: string, sizes: array<int>>>""",
    "sink_options": "sink_id bigint, opt_key string, opt_value string",
    "sink_runs": """
        run_id bigint, sink_id bigint, resumed_from bigint, parallelism int,
        started_at timestamp_ntz""",
    "worker_logs": "run_id bigint, writer_no int, line_no bigint, line string",
    "counter_samples": """
        run_id bigint, writer_no int, counter_name string, sampled_at timestamp_ntz,
        reading bigint""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int
) -> DataFrame:
    """Stream a table's files in place, in micro-batches of one file or up to ``batch_bytes``."""
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # The file source requires a folder or a glob, and this glob also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has fewer partitions than that."""
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )
