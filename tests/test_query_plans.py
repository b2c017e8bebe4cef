"""Tests for the physical plan properties needed to scale to large inputs."""

import io
import re
from contextlib import redirect_stdout

import pytest

from rowlog.plans import changelogs, formats, monitoring, sizing
from rowlog.session import session_settings


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (formats.format_log_lines, 0),
        (formats.format_nested_lines, 0),
        (changelogs.changelog_upsert, 0),
        (changelogs.changelog_expand, 1),
        (changelogs.changelog_expand_from_snapshot, 1),
        (changelogs.changelog_compact, 1),
        (changelogs.changelog_split_key_changes, 1),
        (changelogs.filtered_view_changelog, 1),
        (changelogs.running_total_changelog, 1),
        (changelogs.snapshot_diff_changelog, 1),
        (monitoring.log_replay_duplicates, 1),
        (monitoring.log_table_rebuild, 1),
        (monitoring.sink_options_validate, 1),
        (sizing.approx_message_sizes, 1),
    ],
)
def test_job_shuffles_at_most_once_without_hot_keys(spark, sample_dir, job, shuffles):
    nodes = get_plan_operators(get_query_plan(job(spark, sample_dir)))
    assert nodes.count("Exchange") == shuffles
    assert not [
        name for name in nodes if re.search("Python|Arrow|Pandas|Cartesian|Loop", name)
    ]


@pytest.mark.parametrize(
    "job",
    [
        changelogs.changelog_expand,
        changelogs.running_total_changelog,
        monitoring.writer_stalls,
    ],
)
def test_hot_keys_add_one_scan_and_bounded_shuffles(
    spark, sample_dir, small_slices, job
):
    nodes = get_plan_operators(get_query_plan(job(spark, sample_dir)))
    assert (nodes.count("Scan"), nodes.count("BroadcastExchange")) == (2, 1)
    assert nodes.count("Exchange") <= 4


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_query_plan(changelogs.filtered_view_changelog(spark, sample_dir))
    assert "LessThan(qty,10)" in plan
    assert (
        "ReadSchema: struct<_seq:bigint,_row_kind:string,id:bigint,name:string,qty:int>"
        in plan
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, sample_dir):
    plan = get_query_plan(changelogs.top_ranks_changelog(spark, sample_dir))
    assert plan.count("row_number(), 3, Partial") == 2


@pytest.mark.parametrize(
    "job",
    [
        monitoring.counter_throughput,
        monitoring.rate_cap_compliance,
        monitoring.writer_skew,
    ],
)
def test_job_does_not_force_broadcast_of_unbounded_tables(spark, sample_dir, job):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "BroadcastExchange" not in get_plan_operators(
            get_query_plan(job(spark, sample_dir))
        )
