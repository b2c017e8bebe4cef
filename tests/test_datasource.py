"""Tests for writing to the ``logger`` data source from SQL and ``writeStream``."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from rowlog import (
    SinkOptions,
    bind_table,
    insert_into,
    log_stream,
    read_log,
    read_writer_counters,
    register,
)
from rowlog.sink.datasource import parse_write_options
from tests.helpers import (
    CHANGE_SCHEMA,
    CHANGES,
    bag,
    counts,
    fail_first_attempt,
    create_df,
    logged,
    read_logs_by_writer,
)


@pytest.fixture
def declare(spark, log_dir):
    """Create the ``changes`` view and return a function that creates ``sink`` with extra options."""
    register(spark)
    create_df(spark, CHANGES, CHANGE_SCHEMA).coalesce(1).createOrReplaceTempView(
        "changes"
    )

    def create_sink_view(options=None):
        sink_options = {"connector": "logger", "log-dir": log_dir, **(options or {})}
        options_sql = ", ".join(
            f"'{key}' = '{value}'" for key, value in sink_options.items()
        )
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW sink ({CHANGE_SCHEMA}) "
            f"USING logger OPTIONS ({options_sql})"
        )

    return create_sink_view


def counters(spark, log_dir):
    writer_counters = read_writer_counters(spark, log_dir)
    return tuple(writer_counters.groupBy().sum(*writer_counters.columns[-4:]).first())


def test_sink_options_apply_to_every_insert(spark, declare, log_dir):
    declare({"print-identifier": "t"})
    spark.sql("INSERT INTO sink SELECT * FROM changes WHERE id = 1")
    spark.sql("INSERT INTO sink VALUES ('??', 9, 3, 'fig', NULL)")
    assert logged(spark, log_dir) == [
        "t-toString: +I[1, apple, 10]",
        "t-toString: +U[1, apple, 15]",
        "t-toString: ??[3, fig, null]",
    ]
    assert counters(spark, log_dir) == (1, 0, 1, 0)
    assert read_log(spark, log_dir).select("run_id").distinct().count() == 2


def test_muted_sink_is_rate_limited_and_updates_counters(spark, declare, log_dir):
    declare(
        {
            "all-changelog-mode": "true",
            "mute-output": "true",
            "records-per-second": "20",
        }
    )
    spark.sql("INSERT INTO sink SELECT * FROM changes")
    (log,) = read_logs_by_writer(spark, log_dir)
    assert [record["message"] for record in log[1:-1]] == [
        "rate cap 20/s",
        "output muted",
    ]
    assert log[-1]["elapsed_seconds"] >= 6 / 20
    assert counters(spark, log_dir) == (3, 1, 1, 1)


@pytest.mark.parametrize(
    "key", ["print-identifer", "records-per-second", "mute-output"]
)
def test_invalid_option_is_rejected_before_writing(spark, declare, log_dir, key):
    with pytest.raises(AnalysisException, match=key):
        declare({key: "1.5"})
        spark.sql("INSERT INTO sink SELECT * FROM changes")
    assert read_log(spark, log_dir).isEmpty()


@pytest.mark.parametrize(
    "row", ["'+I', 1, 1", "'+I', 1, 1, 'a', 1, 1", "'+I', 1, 'one', 'a', 1"]
)
def test_insert_with_schema_mismatch_is_rejected(spark, declare, log_dir, row):
    declare()
    with pytest.raises(AnalysisException):
        spark.sql(f"INSERT INTO sink SELECT {row}")
    assert read_log(spark, log_dir).isEmpty()


def test_failed_insert_leaves_no_files(spark, declare, log_dir):
    declare()
    query = "SELECT '+I', id, id, if(id = 7, raise_error('planned'), ''), 0 FROM range(0, 8, 1, 8)"
    with pytest.raises(Exception, match="planned"):
        spark.sql(f"INSERT INTO sink {query}")
    assert not list(Path(log_dir).rglob("*.parquet"))


def test_retried_task_output_is_committed_once(spark, log_dir):
    register(spark)
    df = fail_first_attempt(spark.range(30_000, numPartitions=2))
    options = SinkOptions(log_dir=log_dir).declared()
    df.write.format("logger").options(**options).mode("append").save()
    assert len(list(Path(log_dir).rglob("*.parquet"))) == 2
    assert len(logged(spark, log_dir)) == 30_000
    assert counters(spark, log_dir) == (30_000, 0, 0, 0)


def test_stream_logs_each_micro_batch_and_resumes_from_checkpoint(
    spark, log_dir, tmp_path
):
    register(spark)
    input_dir = str(tmp_path / "inbox")

    def append_and_run_stream(*row_ids):
        for row_id in row_ids:
            spark.range(row_id, row_id + 1, numPartitions=1).write.mode(
                "append"
            ).parquet(input_dir)
        stream = (
            spark.readStream.schema("id bigint")
            .option("maxFilesPerTrigger", 1)
            .parquet(input_dir)
        )
        writer = log_stream(stream, SinkOptions(log_dir=log_dir)).queryName("ids")
        writer.trigger(availableNow=True).option(
            "checkpointLocation", str(tmp_path / "progress")
        )
        query = writer.start()
        query.awaitTermination()
        metrics = [
            progress["observedMetrics"]["logger"] for progress in query.recentProgress
        ]
        assert [batch["numberOfInsertRecords"] for batch in metrics] == [1] * len(
            row_ids
        )
        return str(query.runId)

    first_run_id = append_and_run_stream(1, 2)
    second_run_id = append_and_run_stream(3)
    assert logged(spark, log_dir) == [
        f"-toString: +I[{row_id}]" for row_id in (1, 2, 3)
    ]
    writes = bag(
        read_writer_counters(spark, log_dir).select("run_id", "batch_id", "rows")
    )
    assert set(writes) == {
        (first_run_id, 0, 1),
        (first_run_id, 1, 1),
        (second_run_id, 2, 1),
    }


@pytest.fixture
def create_table(spark, log_dir, tmp_path):
    """Yield a function that creates the catalog table ``sinks.kept`` with extra options."""
    register(spark)
    spark.sql(f"CREATE DATABASE sinks LOCATION '{tmp_path}/sinks'")
    yield lambda options_sql: spark.sql(
        f"CREATE TABLE sinks.kept ({CHANGE_SCHEMA}) "
        f"USING logger OPTIONS ('connector' = 'logger', 'log-dir' = '{log_dir}', {options_sql})"
    )
    spark.catalog.dropTempView("kept")
    spark.sql("DROP DATABASE sinks CASCADE")


def test_catalog_table_preserves_options_and_rejects_unbound_insert(
    spark, create_table, log_dir
):
    create_table("'print-identifier' = 'token {}', 'all-changelog-mode' = 'true'")
    with pytest.raises(AnalysisException, match="bind_table"):
        spark.sql("INSERT INTO sinks.kept VALUES ('+I', 1, 1, 'lost', 1)")
    report = insert_into(
        "sinks.kept", create_df(spark, CHANGES[2:3], CHANGE_SCHEMA).toDF(*"abcde")
    )
    bind_table(spark, "sinks.kept")
    spark.sql("INSERT INTO kept VALUES ('-U', 9, 3, 'fig', NULL)")
    assert counts(report) == (0, 1, 0, 0)
    assert logged(spark, log_dir) == [
        "token {}-toString: -U[1, apple, 10]",
        "token {}-toString: -U[3, fig, null]",
    ]


def test_catalog_table_with_invalid_option_rejects_insert(spark, create_table, log_dir):
    create_table("'mute_output' = 'true'")
    with pytest.raises(ValueError, match="mute_output"):
        insert_into("sinks.kept", create_df(spark, CHANGES, CHANGE_SCHEMA))
    assert read_log(spark, log_dir).isEmpty()


@pytest.mark.parametrize(
    ("log_dir", "working_folder", "meant"),
    [
        ("/logs", "hdfs://node:8020/user/me", "hdfs://node:8020/logs"),
        ("logs", "hdfs://node:8020/user/me", "hdfs://node:8020/user/me/logs"),
        ("file:/logs", "hdfs://node:8020/user/me", "file:/logs"),
        ("/logs", "file:/home/me", "file:/logs"),
    ],
)
def test_path_without_scheme_resolves_to_default_filesystem(
    log_dir, working_folder, meant
):
    assert (
        parse_write_options(
            SinkOptions(log_dir=log_dir).declared(), working_folder
        ).log_dir
        == meant
    )
