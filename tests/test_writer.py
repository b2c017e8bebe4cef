"""Tests for the Python writer's rate limiting (using a fake clock) and log output."""

import logging
import re
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark import TaskContext

import rowlog
from rowlog import SinkOptions
from rowlog.sink.worker_log import write_to_worker_log
from rowlog.sink.writer import Writer, paced

ROW_RECORD_PATTERN = re.compile(
    r"^[\d-]{10} [\d:]{8}\.\d{3} INFO (\w+)-toString: \+I\[(\d+), ([^]]*)]$", re.M
)


class FakeClock:
    def __init__(self):
        self.now = 0.0

    def __call__(self):
        return self.now

    def sleep(self, seconds):
        self.now += max(seconds, 1e-12)


def batch(rows):
    return pa.record_batch({"n": pa.array(range(rows), pa.int64())})


@pytest.mark.parametrize(
    ("rate", "sizes"), [(1, [1]), (50, [100]), (1000, [7, 0, 300, 1])]
)
def test_rate_limiter_emits_rows_at_configured_rate(rate, sizes):
    clock, emitted = FakeClock(), []
    for chunk in paced(map(batch, sizes), rate, clock, clock.sleep):
        emitted += chunk["n"].to_pylist()
        assert clock.now == pytest.approx(len(emitted) / rate)
        assert chunk.num_rows <= max(1, rate / 50)
    assert emitted == [n for size in sizes for n in range(size)]


def test_rate_limiter_does_not_burst_after_idle_period():
    clock = FakeClock()

    def slow_source():
        clock.sleep(60)
        yield batch(11)

    emit_times = [clock.now for _ in paced(slow_source(), 10, clock, clock.sleep)]
    assert emit_times == pytest.approx([60 + n / 10 for n in range(11)])


def test_writes_long_messages_intact_to_executor_log_without_log_dir(tmp_path):
    """Run from a temporary directory, where Spark's Python workers cannot import the package."""
    script = f"""
import sys
sys.path.insert(0, {str(Path(rowlog.__file__).parents[1])!r})
import rowlog
from rowlog.session import local_session

spark = local_session(4)
spark.sparkContext.setLogLevel("OFF")
rows = spark.range(0, 400, 1, 4).selectExpr("id", "repeat(format_string('%03dé\\n', id), 4000)")
rowlog.write_log(rows, rowlog.SinkOptions("python"))
rowlog.register(spark)
for name, muted in (("sql", "false"), ("quiet", "true")):
    options = f"connector 'logger', 'print-identifier' '{{name}}', 'mute-output' '{{muted}}'"
    spark.sql(f"CREATE TABLE {{name}} (id BIGINT, text STRING) USING logger OPTIONS ({{options}})")
    rowlog.insert_into(name, rows)
spark.conf.set("spark.rowlog.logger.level", "WARN")
assert rowlog.write_log(rows, rowlog.SinkOptions("silenced")).rows == 400
"""
    command = [sys.executable, "-c", script]
    result = subprocess.run(
        command, cwd=tmp_path, capture_output=True, text=True, timeout=300
    )
    assert result.returncode == 0, result.stderr[-3000:]
    assert result.stderr.count("-toString: ") == 800
    assert sorted(ROW_RECORD_PATTERN.findall(result.stderr)) == sorted(
        (identifier, str(n), f"{n:03}é\n" * 4000)
        for identifier in ("python", "sql")
        for n in range(400)
    )
    assert (
        result.stderr.count(
            " INFO writer 3 is closed: rows=100 numberOfInsertRecords=100 "
        )
        == 3
    )


def test_records_propagate_to_worker_logging_handlers(monkeypatch, caplog):
    monkeypatch.setattr(
        TaskContext, "get", lambda: SimpleNamespace(getLocalProperty={}.get)
    )
    record_batch = pa.record_batch(
        {"kind": ["+I"], "message": ["100%s {}"], "tag": [None]}
    )
    write_to_worker_log(Writer(SinkOptions(), writer_no=3).records([record_batch]))
    open_record, row_record, _ = caplog.record_tuples
    assert open_record == ("rowlog.sink", logging.INFO, "writer 3 is open")
    assert row_record == ("rowlog.sink", logging.INFO, "100%s {}")
