"""Tests for stream replay ordering, failure recovery and state cleanup."""

import os
from collections import Counter
from datetime import datetime
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from rowlog import LogSink, SinkOptions, observe_counters
from rowlog.operators.changelog import drop_before_images
from rowlog.operators.formatting import count_kinds
from rowlog.operators.upserts import to_upserts, expand_upserts
from rowlog.plans.inputs import replay_by_batch
from rowlog.sources.replay import Replay
from rowlog.streaming.aggregates import add_up, count_hourly_windows, deduplicate_stream
from rowlog.streaming.changelogs import (
    ExpandUpserts,
    MergeUpserts,
    read_live_rows,
)
from rowlog.streaming.state import KeyedState
from rowlog.streaming.tables import AppendTable, MergedTable, read_merged_table
from tests.helpers import bag, create_df, logged


class BatchCollector(dict):
    """A batch handler that collects each micro-batch's rows, keyed by batch ID."""

    def __call__(self, batch_df, batch_id):
        self[batch_id] = self.get(batch_id, Counter()) + bag(batch_df)


def make_upserts(spark, *rows):
    df = create_df(spark, rows, "batch_no int, seq int, id int, qty int")
    return to_upserts(df, ["batch_no", "id", "qty"], "seq", deleted=isnull("qty"))


def list_state_parts(state_dir):
    """Return a sorted list of (last batch ID, compaction level), one per state part."""
    return sorted(
        tuple(map(int, name.split("_")[1:3])) for name in os.listdir(state_dir)
    )


def test_replay_advances_all_tables_one_batch_at_a_time(spark):
    left_df = spark.range(12, numPartitions=3).selectExpr(
        "id % 3 * 10 - 10 AS day", "'left' AS side"
    )
    right_df = spark.range(2).selectExpr("id * 5 AS day", "'right' AS side")
    replay = Replay(col("day"), left=left_df, right=right_df)
    batches = BatchCollector()
    union_df = replay.stream("left").union(replay.stream("right"))
    replay.run(union_df, batches, through=4)
    assert batches == {-10: {(-10, "left"): 4}, 0: {(0, "left"): 4, (0, "right"): 1}}
    batches.clear()
    replay.run(union_df, batches)
    assert list(batches.items()) == [(5, {(5, "right"): 1}), (10, {(10, "left"): 4})]


def test_count_kinds_supports_streaming_input(spark):
    rows = [(1, "+I"), (1, None), (2, "-U"), (2, "+U"), (2, "-D")]
    replay, stream_df = replay_by_batch(
        create_df(spark, rows, "batch_no int, _row_kind string")
    )
    batches = BatchCollector()
    replay.run(count_kinds(drop_before_images(stream_df)), batches, "complete")
    assert batches == {1: {(2, 1, 0, 0, 0): 1}, 2: {(4, 1, 0, 1, 1): 1}}


def test_counters_are_readable_while_query_is_active(spark, log_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    stream_df = spark.readStream.schema("id bigint").parquet(str(input_dir))
    sink = LogSink(stream_df.schema, SinkOptions(log_dir=log_dir))
    writer = observe_counters(stream_df).writeStream.foreachBatch(sink.write)
    query = writer.start(checkpointLocation=f"{tmp_path}/progress")
    try:
        for total in (3, 6):
            # Write a single file: multiple files appear one at a time and could span micro-batches.
            spark.range(3, numPartitions=1).write.mode("append").parquet(str(input_dir))
            query.processAllAvailable()
            assert (
                query.isActive
                and sink.totals.counters["numberOfInsertRecords"] == total
            )
            progress = [
                update for update in query.recentProgress if update["numInputRows"]
            ][-1]
            assert progress["observedMetrics"]["logger"]["numberOfInsertRecords"] == 3
    finally:
        query.stop()
    assert len(logged(spark, log_dir)) == 6


def test_ordered_stream_expansion_matches_batch_expansion(spark, tmp_path):
    keys = [None, 1, 1, 2, 3, 4, 5]
    df = make_upserts(
        spark, *[(n // 3, n, keys[n % 7], n % 5 or None) for n in range(39)]
    )
    replay, stream_df = replay_by_batch(df)
    batches = BatchCollector()
    replay.run(stream_df, ExpandUpserts(["id"], str(tmp_path), batches))
    assert sum(batches.values(), Counter()) == bag(
        expand_upserts(df.drop("batch_no"), ["id"])
    )
    assert list_state_parts(tmp_path) == [(9, 1), (10, 0), (11, 0), (12, 0)]


def test_replayed_micro_batch_produces_same_expansion(spark, tmp_path):
    first_df, second_df = (
        make_upserts(spark, (0, seq, 1, seq)).drop("batch_no") for seq in (1, 2)
    )
    batches = BatchCollector()
    expand = ExpandUpserts(["id"], str(tmp_path), batches)
    for batch_df, batch_id in [(first_df, 0), (second_df, 1), (second_df, 1)]:
        expand(batch_df, batch_id)
    assert batches[1] == {(1, 2, "-U", 1): 2, (1, 2, "+U", 2): 2}


def test_idle_key_expires_and_is_evicted_from_state(spark, tmp_path):
    # A stale row refreshes the TTL of key 1; key 2 expires after three idle batches.
    rows = [(1, 5, 1, 10), (1, 5, 2, 20), (3, 1, 1, 99), (4, 2, 2, 21), (5, 6, 1, 11)]
    replay, stream_df = replay_by_batch(make_upserts(spark, *rows))
    batches = BatchCollector()
    replay.run(stream_df, ExpandUpserts(["id"], str(tmp_path), batches, idle_batches=3))
    assert (batches[3], batches[4]) == ({}, {(2, 2, "+I", 21): 1})
    assert batches[5] == {(1, 6, "-U", 10): 1, (1, 6, "+U", 11): 1}
    assert list_state_parts(tmp_path) == [(3, 0), (4, 0), (5, 0)]


def test_merged_table_is_up_to_date_after_each_micro_batch(spark, tmp_path):
    steps = [
        ([(0, 5, 1, 10), (0, 5, 2, 20)], {(1, 10, 5), (2, 20, 5)}),
        ([(1, 5, 1, 99), (1, 6, 2, None)], {(1, 10, 5)}),
        ([(2, 7, 1, 11), (2, 4, 2, 99)], {(1, 11, 7)}),
    ]
    for batch_id, (rows, expected) in enumerate(steps):
        batch_df = make_upserts(spark, *rows).drop("batch_no")
        merge = MergeUpserts(batch_df, ["id"], str(tmp_path))
        for _ in range(2):
            merge(batch_df, batch_id)
            assert bag(read_live_rows(spark, str(tmp_path))) == Counter(expected)


def test_merge_rewrites_only_affected_buckets(spark, tmp_path):
    df = spark.range(1000).selectExpr("id AS key", "1L AS n")
    table = MergedTable(
        df, str(tmp_path), ["key"], partial(add_up, keys=["key"]), buckets=16
    )
    assert read_merged_table(spark, str(tmp_path)).isEmpty()
    table.load(df)
    initial_files = set(read_merged_table(spark, str(tmp_path)).inputFiles())
    for batch_id in (0, 1, 1, 2):
        table.merge(df.filter("key = 7"), batch_id)
    merged_df = read_merged_table(spark, str(tmp_path))
    assert bag(merged_df) == Counter((key, 4 if key == 7 else 1) for key in range(1000))
    assert (len(initial_files), len(initial_files & set(merged_df.inputFiles()))) == (
        16,
        15,
    )
    assert len(list(tmp_path.glob("batch_id=*/*/*.parquet"))) == 17


def test_state_compacts_and_deletes_only_its_own_parts(spark, tmp_path):
    def create_state():
        return KeyedState(
            str(tmp_path), ["key"], partial(add_up, keys=["key"]), fan_in=2
        )

    state = create_state()
    for batch_id in range(8):
        batch_df = create_df(spark, [(None, 1), (batch_id, 1)], "key int, n bigint")
        with (state if batch_id else create_state()).visit(
            batch_df, batch_id
        ) as batch_state:
            assert bag(add_up(batch_state.earlier, ["key"])) == Counter(
                [(None, batch_id)] * bool(batch_id)
            )
    assert list_state_parts(tmp_path) == [(0, 0), (3, 2), (5, 1), (6, 0), (7, 0)]


def test_state_lookup_reads_only_matching_buckets(spark, tmp_path):
    df = spark.range(60_000).selectExpr("id AS key", "id AS n")
    state = KeyedState(
        str(tmp_path), ["key"], partial(add_up, keys=["key"]), rows_per_bucket=1000
    )
    with state.visit(df, 0):
        pass
    assert len(list(tmp_path.glob("*/*/*.parquet"))) == 64
    with state.visit(df.filter("key IN (5, 50000)"), 1) as batch_state:
        assert bag(batch_state.earlier) == {(5, 5): 1, (50_000, 50_000): 1}
        assert len(batch_state.earlier.inputFiles()) == 2


def test_append_table_rejects_batch_id_reset(spark, tmp_path):
    df = spark.range(1)
    table = AppendTable(spark, str(tmp_path), df.schema)
    for batch_id in (0, 1, 1):
        table.append(df, batch_id)
    with pytest.raises(ValueError, match="another checkpoint"):
        table.append(df, 0)
    assert bag(table.read()) == {(0, 0): 1, (0, 1): 1}


def test_deduplicates_within_and_across_micro_batches(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, None),
        (2, "a"),
        (2, "b"),
        (3, None),
        (3, "b"),
        (3, "c"),
    ]
    replay, stream_df = replay_by_batch(
        create_df(spark, rows, "batch_no int, line string")
    )
    batches = BatchCollector()
    replay.run(deduplicate_stream(stream_df), batches)
    assert batches == {1: {("a",): 1, (None,): 1}, 2: {("b",): 1}, 3: {("c",): 1}}


def test_hourly_window_is_emitted_once_after_watermark_passes(spark):
    times = [(1, 0, 30), (2, 2, 59), (3, 0, 45), (4, 3, 0), (5, 2, 0), (6, 0, 50)]
    rows = [
        (batch_no, datetime(1969, 1, 1, hour, minute))
        for batch_no, hour, minute in times
    ]
    replay, stream_df = replay_by_batch(
        create_df(spark, rows, "batch_no int, at timestamp_ntz")
    )
    batches = BatchCollector()
    replay.run(count_hourly_windows(stream_df, "at", [], "2 hours"), batches)
    assert {batch_no: output for batch_no, output in batches.items() if output} == {
        5: {(datetime(1969, 1, 1), 2): 1}
    }


def test_windows_closed_by_last_batch_of_run_are_emitted(spark, tmp_path):
    rows = [(batch_no, datetime(2024, 3, 4, batch_no)) for batch_no in (1, 2, 3)]
    replay, stream_df = replay_by_batch(
        create_df(spark, rows, "batch_no int, at timestamp_ntz")
    )
    hourly_df = count_hourly_windows(stream_df, "at", [], "0 seconds")
    table = AppendTable(spark, str(tmp_path), hourly_df.schema)
    replay.run(hourly_df, table.append, through=2)
    replay.run(hourly_df, table.append)
    assert bag(table.read().select(F.hour("hour"), "n", "batch_id")) == {
        (1, 1, 3): 1,
        (2, 1, 4): 1,
    }
