"""Tests that splitting hot keys into slices reduces skew without changing results."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rowlog.operators.timeline import (
    Timeline,
    overall_max,
    previous_row,
    running_max,
    running_sum,
)
from tests.helpers import bag, create_df

SCHEMA = "a int, b int, at bigint, tie int, merit int, value bigint"


def random_rows(seed, copies):
    rng, values = random.Random(seed), {}
    # The last two keys have the same hash, because hashing skips nulls.
    keys = [(1, 1), (1, 1), (1, 1), (2, 2), (None, None), (None, 3), (3, None)]
    for _ in range(400):
        key = rng.choice([*keys, (rng.randrange(10, 60), 0)])
        position = rng.choice([None, -(2**63), 2**63 - 1, *range(-20, 20)])
        values[(*key, position, rng.randrange(2), rng.randrange(3))] = rng.randrange(
            -50, 50
        )
    rows = [(*row_key, value) for row_key, value in values.items()]
    return rows + [rows[0]] * copies


def reference_timeline(rows):
    histories = defaultdict(dict)
    for a, b, position, tiebreaker, _, value in sorted(rows, key=lambda row: row[4]):
        histories[a, b][position, tiebreaker] = value
    expected = Counter()
    for key, history in histories.items():
        values = []
        for position, tiebreaker in sorted(
            history, key=lambda x: (x[0] is not None, x)
        ):
            previous_value = values[-1] if values else None
            values.append(history[position, tiebreaker])
            expected[(*key, position, tiebreaker, previous_value, sum(values))] += 1
    return expected


@pytest.mark.parametrize("copies", [0, 200])
@pytest.mark.parametrize("is_cut", [False, True])
def test_walk_deduplicates_by_priority_and_processes_in_order(
    spark, request, is_cut, copies
):
    if is_cut:
        request.getfixturevalue("small_slices")
    rows = random_rows(seed=copies, copies=copies)
    df = create_df(spark, rows, SCHEMA)
    timeline = Timeline(df, ["a", "b"], "at", ties=["tie"], prefer=["merit"])
    for aggregates in [{}, {"total": running_sum(col("value"))}]:
        result_df = timeline.walk(df, before=previous_row("value"), **aggregates)
        assert ("_slice" in result_df.columns) == is_cut
        expected = Counter(
            row[: 5 + len(aggregates)] for row in reference_timeline(rows)
        )
        assert (
            bag(result_df.select("a", "b", "at", "tie", "before.value", *aggregates))
            == expected
        )


def test_max_propagates_across_all_null_slices(spark, small_slices):
    values = {10: 5, 11: 3, 300: 4, 700: 9, 900: 1}
    df = create_df(
        spark, [(0, i, values.get(i)) for i in range(1000)], "key int, at int, mark int"
    )
    result_df = Timeline(df, ["key"], "at").walk(
        df, so_far=running_max(col("mark")), ever=overall_max(col("mark"))
    )
    expected = [(i, None if i < 10 else 5 if i < 700 else 9, 9) for i in range(1000)]
    assert bag(result_df.select("at", "so_far", "ever")) == Counter(expected)


@pytest.mark.parametrize("position", ["id", "id * id * id", "if(id = 0, -9e18, id)"])
def test_hot_key_is_split_evenly_for_any_position_distribution(
    spark, small_slices, position
):
    ids_df = spark.range(96_000)
    df = ids_df.selectExpr("if(id % 3 = 0, 0, id) AS key", f"bigint({position}) AS at")
    result_df = Timeline(df, ["key"], "at").walk(df, before=previous_row("at"))
    slice_sizes_df = result_df.groupBy("key", "_slice").count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 32_000 / 4
    assert slice_sizes_df.filter("key != 0 AND _slice IS NOT NULL").isEmpty()
