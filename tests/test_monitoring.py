"""Example-based tests for the log and counter operators. All log lines are synthetic."""

from datetime import datetime, timedelta

from rowlog.functions.kinds import COUNTER_NAMES
from rowlog.operators.counter_samples import compute_counter_deltas, find_stalls
from rowlog.operators.log_activity import count_replays, compute_peak_rates
from rowlog.operators.log_records import (
    archive_records,
    assemble_records,
    find_failures,
    rebuild_table,
)
from rowlog.sources.tables import SCHEMAS
from tests.helpers import bag, create_df

START = datetime(2024, 3, 4, 23, 59, 59)


def info(text, offset_ms=0):
    timestamp = START + timedelta(milliseconds=offset_ms)
    return f"{timestamp.isoformat(' ', 'milliseconds')} INFO {text}"


def make_worker_logs(spark, *lines):
    rows = [(1, 0, line_no, line) for line_no, line in enumerate(lines, 1)]
    return create_df(spark, rows, SCHEMAS["worker_logs"])


def make_counter_samples(spark, *readings):
    """Build one sample per minute, using the same reading for all four counters."""
    rows = [
        (1, 0, name, START + timedelta(minutes=minute), reading)
        for minute, reading in enumerate(readings)
        for name in COUNTER_NAMES
    ]
    return create_df(spark, rows, SCHEMAS["counter_samples"])


def test_archive_completes_partial_records_and_is_idempotent(spark, tmp_path):
    lines = [
        "no start",
        info("t-toString: +I[1, two"),
        None,
        "",
        "lines, 3]",
        info("later", 1000),
    ]
    output_dirs = str(tmp_path / "records"), str(tmp_path / "quarantine")
    for num_lines in (2, 4):
        assert (
            archive_records(
                make_worker_logs(spark, *lines[:num_lines]), *output_dirs
            ).count()
            == 1
        )
    for _ in range(2):
        archive_df = archive_records(make_worker_logs(spark, *lines), *output_dirs)
        assert bag(
            archive_df.select("line_no", "message", "print_identifier", "row_kind")
        ) == {
            (2, "t-toString: +I[1, two\n\nlines, 3]", "t", "+I"): 1,
            (6, "later", None, None): 1,
        }
        quarantine_df = spark.read.parquet(output_dirs[1]).select("line_no", "line")
        assert bag(quarantine_df) == {(1, "no start"): 1, (3, None): 1}
    partitions = sorted(path.name for path in (tmp_path / "records").glob("day=*"))
    assert partitions == ["day=2024-03-04", "day=2024-03-05"]


def test_archive_reads_only_affected_partitions(spark, tmp_path):
    old_partition = tmp_path / "records" / "day=2020-01-01"
    old_partition.mkdir(parents=True)
    (old_partition / "part.parquet").write_text(
        "corrupted on purpose, so that reading it would fail"
    )
    output_dirs = str(tmp_path / "records"), str(tmp_path / "quarantine")
    archive_df = archive_records(make_worker_logs(spark, info("new")), *output_dirs)
    assert bag(archive_df.filter("day = '2024-03-04'").select("message")) == {
        ("new",): 1
    }


def test_find_failures_reports_last_row_since_writer_opened(spark):
    def error(text, offset_ms):
        return info(text, offset_ms).replace(" INFO ", " ERROR ")

    logs_df = make_worker_logs(
        spark,
        info("t-toString: +I[1]"),
        info("other news"),
        error("first", 100),
        "\tat its trace",
        info("writer 0 is open", 350),
        error("second", 400),
    )
    failures_df = find_failures(assemble_records(logs_df))
    assert bag(failures_df.select("error_message", "last_row_message", "down_ms")) == {
        ("first\n\tat its trace", "t-toString: +I[1]", 250): 1,
        ("second", None, None): 1,
    }


def test_rebuild_table_ignores_truncated_changes(spark):
    logs_df = make_worker_logs(
        spark,
        info("t-toString: +I[1, first, 1]"),
        info("t-toString: +U[1, a, 2], b"),
        "c, null]",
        info("t-toString: -U[1, ignored, 3]"),
        info("t-toString: +U[1, cut o"),
        info("t-toString: +I[2, null, -4]"),
        info("t-toString: +I[3, gone, 1]"),
        info("t-toString: -D[3, gone, 1]"),
    )
    rebuilt_df = rebuild_table(assemble_records(logs_df), "id", "name", "qty")
    expected = {(1, "a, 2], b\nc", None, 2), (2, None, -4, 6)}
    assert set(bag(rebuilt_df.drop("run_id", "writer_no"))) == expected


def test_duplicate_counts_as_replay_only_if_seen_before_writer_opened(spark):
    a = info("-toString: +I[a]")
    b = info("-toString: +I[b]")
    open_line = info("writer 0 is open")
    logs_df = make_worker_logs(spark, a, a, open_line, a, b, b, open_line, a, b)
    assert list(bag(count_replays(logs_df))) == [(1, 0, 2, 7, 3)]


def test_peak_rate_window_crosses_minute_boundary_and_is_end_exclusive(spark):
    offsets_ms = [0, 400, 900, 1000, 1000, 1399, 1400, 5000]
    logs_df = make_worker_logs(
        spark, *[info("-toString: +I[]", offset) for offset in offsets_ms]
    )
    assert list(bag(compute_peak_rates(logs_df))) == [(1, 0, 8, 5)]


def test_delta_equals_reading_after_counter_reset(spark):
    deltas_df = compute_counter_deltas(make_counter_samples(spark, 5, 8, None, 8, 2, 3))
    counter_df = deltas_df.filter(deltas_df.counter_name == COUNTER_NAMES[0]).orderBy(
        "sampled_at"
    )
    assert [row.gain for row in counter_df.collect()] == [5, 3, 0, 2, 1]


def test_stall_spans_missing_samples_and_ends_on_counter_change(spark):
    stalls_df = find_stalls(
        make_counter_samples(spark, 1, None, 1, 0, 0, 1, 1, 1), least_seconds=120
    )
    ts = [START + timedelta(minutes=minute) for minute in range(8)]
    assert set(bag(stalls_df)) == {
        (1, 0, ts[0], ts[2], 2, True),
        (1, 0, ts[5], ts[7], 3, False),
    }
