"""Tests for writing DataFrames with ``write_log``, ``LogSink`` and ``write_fanout``."""

from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, explode, lit

from rowlog import (
    LogSink,
    Route,
    SinkOptions,
    read_row_messages,
    read_writer_counters,
    write_fanout,
    write_log,
)
from rowlog.session import session_settings
from rowlog.sink import worker_log
from rowlog.sink.fanout import fanout_log_dir
from rowlog.sources.log_folder import read_worker_logs
from tests.helpers import (
    CHANGE_SCHEMA,
    CHANGES,
    counts,
    collect_dicts,
    fail_first_attempt,
    create_df,
    logged,
    message,
    read_logs_by_writer,
)

parametrize_writers = pytest.mark.parametrize(
    "per_writer", [False, True], ids=["planned", "python"]
)


@pytest.fixture
def changes(spark):
    return create_df(spark, CHANGES, CHANGE_SCHEMA)


def expected_messages(identifier, rows=CHANGES, without=None):
    return sorted(
        message(identifier, row[0], *row[2:]) for row in rows if row[0] != without
    )


@parametrize_writers
def test_default_mode_neither_logs_nor_counts_before_images(
    spark, changes, log_dir, per_writer
):
    report = write_log(
        changes, SinkOptions("t", log_dir=log_dir), per_writer=per_writer
    )
    assert (report.rows, counts(report)) == (5, (3, 0, 1, 1))
    assert logged(spark, log_dir) == expected_messages("t", without="-U")


@parametrize_writers
def test_all_changelog_mode_logs_all_row_kinds(spark, changes, log_dir, per_writer):
    options = SinkOptions(all_changelog_mode=True, log_dir=log_dir)
    assert counts(write_log(changes, options, per_writer=per_writer)) == (3, 1, 1, 1)
    assert logged(spark, log_dir) == expected_messages("")


@parametrize_writers
def test_unknown_row_kinds_are_logged_but_not_counted(spark, log_dir, per_writer):
    rows = [
        ("??", 1, 1, "a", 1),
        (None, 2, 1, "a", 1),
        ("-u", 3, 1, "a", 1),
        ("+I", 4, 1, "a", 1),
    ]
    options = SinkOptions(log_dir=log_dir)
    report = write_log(
        create_df(spark, rows, CHANGE_SCHEMA), options, per_writer=per_writer
    )
    assert (report.rows, counts(report)) == (4, (1, 0, 0, 0))
    assert logged(spark, log_dir) == expected_messages("", rows, without="-U")


def test_missing_row_kind_column_defaults_to_insert(changes, log_dir):
    report = write_log(changes.drop("_row_kind"), SinkOptions(log_dir=log_dir))
    assert counts(report) == (6, 0, 0, 0)


@parametrize_writers
def test_task_retry_does_not_duplicate_logs_or_counts(spark, log_dir, per_writer):
    df = fail_first_attempt(spark.range(30_000, numPartitions=2))
    assert (
        write_log(df, SinkOptions(log_dir=log_dir), per_writer=per_writer).rows
        == 30_000
    )
    assert read_row_messages(spark, log_dir).count() == 30_000


@parametrize_writers
@pytest.mark.parametrize("keys", [[], ["id"]])
@pytest.mark.parametrize("nothing", ["false", "id < 0"])
def test_empty_input_reports_zero_counts(spark, log_dir, per_writer, keys, nothing):
    empty_df = spark.range(5).withColumn("_seq", col("id")).filter(nothing)
    report = write_log(
        empty_df, SinkOptions(log_dir=log_dir), keys=keys, per_writer=per_writer
    )
    assert (report.rows, counts(report)) == (0, (0, 0, 0, 0))
    assert logged(spark, log_dir) == []


@parametrize_writers
def test_muted_writer_skips_rows_and_logs_notice_even_if_idle(
    spark, log_dir, per_writer
):
    options = SinkOptions(mute_output=True, log_dir=log_dir)
    report = write_log(
        spark.range(0, 60, 1, 3).filter("id < 30"), options, per_writer=per_writer
    )
    assert counts(report) == (30, 0, 0, 0)
    assert logged(spark, log_dir) == []
    logs = read_logs_by_writer(spark, log_dir)
    notices = [
        [r["message"] for r in log if r["record_type"] == "notice"] for log in logs
    ]
    assert notices == [["output muted"]] * 3


@pytest.mark.parametrize("how", [{}, {"per_writer": True}, {"keys": ["id"]}])
def test_muted_write_evaluates_all_columns(spark, log_dir, how):
    df = spark.range(5).selectExpr(
        "id", "map(id, if(id = 3, raise_error('computed'), id))"
    )
    with pytest.raises(SparkRuntimeException, match="computed"):
        write_log(df, SinkOptions(mute_output=True, log_dir=log_dir), **how)


@pytest.mark.parametrize("muted", [False, True])
def test_rate_limit_is_logged_and_enforced_per_writer(spark, log_dir, muted):
    options = SinkOptions(records_per_second=50, mute_output=muted, log_dir=log_dir)
    assert write_log(spark.range(100, numPartitions=4), options).rows == 100
    assert len(logged(spark, log_dir)) == (0 if muted else 100)
    logs = read_logs_by_writer(spark, log_dir)
    assert [log[1]["message"] for log in logs] == ["rate cap 50/s"] * 4
    assert all(log[-1]["elapsed_seconds"] >= 0.5 for log in logs)


@pytest.mark.parametrize("rate", [0, -5])
def test_non_positive_rate_logs_no_notice(spark, log_dir, rate):
    options = SinkOptions(records_per_second=rate, log_dir=log_dir)
    write_log(spark.range(8), options, per_writer=True)
    types = {
        record["record_type"]
        for log in read_logs_by_writer(spark, log_dir)
        for record in log
    }
    assert types == {"opening", "row", "closing"}


@pytest.mark.parametrize("muted", [False, True])
def test_counters_are_tracked_per_writer(spark, changes, log_dir, muted):
    options = SinkOptions(all_changelog_mode=True, mute_output=muted, log_dir=log_dir)
    report = write_log(changes, options, keys=["id"], writers=5, per_writer=True)
    assert (report.rows, counts(report)) == (6, (3, 1, 1, 1))
    writers = collect_dicts(read_writer_counters(spark, log_dir))
    assert sorted(writer["writer_no"] for writer in writers) == list(range(5))
    inserts_and_rows = sorted((w["numberOfInsertRecords"], w["rows"]) for w in writers)
    assert inserts_and_rows == [(0, 0), (0, 0), (0, 0), (1, 3), (2, 3)]


@pytest.fixture
def hot_updates(spark):
    """Return unordered updates with over half on key 0. Column ``at`` is a copy of ``_seq``."""
    ids_df = spark.range(2000)
    updates_df = ids_df.selectExpr(
        "id AS _seq", "if(id % 2 = 0, 0, id % 7) AS key", "id AS at"
    )
    return updates_df.withColumn("_row_kind", explode(lit(["+U", "-U"]))).repartition(5)


@parametrize_writers
def test_each_key_is_logged_in_order_by_one_writer(
    spark, hot_updates, log_dir, per_writer
):
    options = SinkOptions(all_changelog_mode=True, log_dir=log_dir)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_log(hot_updates, options, keys=["key"], writers=3, per_writer=per_writer)

    writers_per_key = Counter()
    for log in read_logs_by_writer(spark, log_dir):
        histories = {}
        for text in [
            record["message"] for record in log if record["record_type"] == "row"
        ]:
            key, seq = text[len("-toString: +U[") : -1].split(", ")
            histories.setdefault(key, []).append((int(seq), "+U" in text))
        assert all(history == sorted(history) for history in histories.values())
        writers_per_key.update(histories.keys())
    assert writers_per_key == {str(key): 1 for key in range(7)}


def test_hot_key_is_split_across_tasks(spark, hot_updates, log_dir):
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "10",
    }
    with session_settings(spark, settings):
        report = write_log(hot_updates, SinkOptions(log_dir=log_dir), keys=["key"])
    rows_per_file_df = (
        read_row_messages(spark, log_dir).groupBy("_metadata.file_path").count()
    )
    assert report.rows == 2000
    assert max(row["count"] for row in rows_per_file_df.collect()) < 400


@pytest.fixture
def worker_messages(spark, log_dir):
    """Send worker logs to ``log_dir`` in small segments and yield a time-ordered message reader."""
    settings = {
        worker_log.FOLDER_SETTING: log_dir,
        "spark.rowlog.segmentBytes": "500",
        "spark.sql.shuffle.partitions": "12",
    }
    with session_settings(spark, settings):
        yield lambda: [
            record["message"]
            for record in collect_dicts(
                read_worker_logs(spark, log_dir).orderBy("logged_at")
            )
        ]


def max_tasks_per_stage(spark, action):
    """Run ``action`` and return the highest task count among its stages."""
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    action()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    return max(stage.numTasks for stage in stages if stage)


def test_task_count_scales_with_input_for_fixed_writer_count(
    spark, tmp_path, worker_messages
):
    def count_tasks(num_rows, options):
        path = str(tmp_path / f"{num_rows} rows, 100%")
        spark.range(num_rows, numPartitions=1).write.parquet(path)
        return max_tasks_per_stage(
            spark, lambda: write_log(spark.read.parquet(path), options, writers=4)
        )

    assert count_tasks(8, SinkOptions()) == 4
    assert count_tasks(2000, SinkOptions()) >= 16
    assert count_tasks(2001, SinkOptions(records_per_second=10_000)) == 4


@pytest.mark.parametrize("muted", [False, True])
@pytest.mark.parametrize("each", [0, 30])
def test_multi_task_writer_opens_and_closes_once(spark, worker_messages, each, muted):
    df = spark.range(500, numPartitions=1).filter(f"id < {4 * each}")
    report = write_log(df, SinkOptions(mute_output=muted), writers=4)
    assert (report.rows, counts(report)) == (4 * each, (4 * each, 0, 0, 0))

    log = worker_messages()
    notices = ["output muted"] * 4 * muted + [f"writer {n} is open" for n in range(4)]
    messages = [] if muted else [message("", "+I", n) for n in range(4 * each)]
    assert sorted(log[: len(notices)]) == notices
    assert sorted(log[len(notices) : -4]) == sorted(messages)
    assert sorted(log[-4:]) == [
        f"writer {n} is closed: rows={each} numberOfInsertRecords={each} "
        "numberOfUpdateBeforeRecords=0 numberOfUpdateAfterRecords=0 numberOfDeleteRecords=0"
        for n in range(4)
    ]


@parametrize_writers
def test_records_include_level_timestamp_and_tag(spark, log_dir, per_writer):
    start = datetime.now(timezone.utc) - timedelta(milliseconds=1)
    df = spark.range(1).withColumn("_tag", lit(42))
    write_log(df, SinkOptions(log_dir=log_dir), per_writer=per_writer)
    (record,) = collect_dicts(read_row_messages(spark, log_dir))
    assert (record["level"], record["message"], record["tag"]) == (
        "INFO",
        "-toString: +I[0]",
        "42",
    )
    assert start <= record["logged_at"] <= datetime.now(timezone.utc)


def test_totals_accumulate_within_run_and_reset_for_new_run(spark, changes, log_dir):
    sink_a, sink_b = (
        LogSink(CHANGE_SCHEMA, SinkOptions(log_dir=log_dir), run_id=n) for n in "ab"
    )
    for sink in (sink_a, sink_a, sink_b):
        sink.write(changes)
    assert (counts(sink_a.totals), counts(sink_b.totals)) == (
        (6, 0, 2, 2),
        (3, 0, 1, 1),
    )
    rows_per_batch = Counter(
        (r["run_id"], r["batch_id"])
        for r in collect_dicts(read_row_messages(spark, log_dir))
    )
    assert rows_per_batch == {("a", 0): 5, ("a", 1): 5, ("b", 0): 5}


def test_rejects_schema_mismatch(changes, log_dir):
    with pytest.raises(ValueError, match="the sink takes"):
        LogSink(CHANGE_SCHEMA, SinkOptions(log_dir=log_dir)).write(changes.drop("qty"))


def test_rejects_path_traversal_in_run_id(changes):
    with pytest.raises(ValueError, match="run_id"):
        LogSink(changes.schema, run_id="../elsewhere")


def test_fanout_sinks_are_independent(spark, changes, log_dir):
    routes = {
        "full": Route(SinkOptions("full", all_changelog_mode=True)),
        "apples": Route(where=col("name") == "apple"),
        "none": Route(where=col("qty") > 99),
        "meter": Route(SinkOptions(mute_output=True)),
        "slow": Route(SinkOptions("slow", records_per_second=100), col("qty") < 10),
    }
    reports = write_fanout(changes.repartition(3, lit(0)), routes, log_dir)
    assert {name: counts(report) for name, report in reports.items()} == {
        "full": (3, 1, 1, 1),
        "apples": (1, 0, 1, 0),
        "none": (0, 0, 0, 0),
        "meter": (3, 0, 1, 1),
        "slow": (1, 0, 0, 0),
    }
    assert {name: logged(spark, fanout_log_dir(log_dir, name)) for name in routes} == {
        "full": expected_messages("full"),
        "apples": expected_messages("", [CHANGES[0], CHANGES[3]]),
        "none": [],
        "meter": [],
        "slow": expected_messages("slow", [CHANGES[5]]),
    }
    muted_logs = read_logs_by_writer(spark, fanout_log_dir(log_dir, "meter"))
    assert [[record["message"] for record in log] for log in muted_logs] == [
        ["output muted"]
    ] * 3
