"""Tests that sharding stays balanced for any link graph and leaves few cross-shard links."""

import random
from collections import Counter

from rowlog.llm.sharding import assign_shards, link_exact_duplicates
from rowlog.session import session_settings
from tests.helpers import bag, create_df
from tests.llm.corpus import table

LINK_SCHEMA = "source bigint, target bigint"
WEIGHTED_DOC_SCHEMA = "doc_id bigint, weight int"


def collect_shard_assignments(spark, rows, links, n_shards, **options):
    """Return (doc_id, shard, slot) for each row, asserting that slots are contiguous per shard."""
    result = assign_shards(
        table(spark, rows, WEIGHTED_DOC_SCHEMA),
        create_df(spark, links, LINK_SCHEMA),
        n_shards,
        **options
    )
    assignments = list(
        bag(result.select("document.doc_id", "shard", "slot")).elements()
    )
    assert Counter(doc_id for doc_id, *_ in assignments) == Counter(
        doc_id for doc_id, _ in rows
    )
    counts = Counter(shard for _, shard, _ in assignments)
    assert {row[1:] for row in assignments} == {
        (shard, slot) for shard in range(n_shards) for slot in range(counts[shard])
    }
    return assignments


def test_colocates_communities_in_balanced_shards(spark):
    rng = random.Random(0)
    links = [
        (n, n // 10 * 10 + rng.randrange(10)) for n in range(200) for _ in range(4)
    ]
    assignments = collect_shard_assignments(
        spark, [(n, 1) for n in range(303)], links, 4, max_sweeps=6
    )
    assert sorted(Counter(shard for _, shard, _ in assignments).values()) == [
        75,
        76,
        76,
        76,
    ]
    shard_by_id = {doc_id: shard for doc_id, shard, _ in assignments}
    # Random assignment would cut two thirds of the links.
    assert (
        sum(shard_by_id[source] != shard_by_id[target] for source, target in links)
        < len(links) / 8
    )


def test_splits_oversized_group_independently_of_partitioning(spark):
    rows = [(n, 1 + n % 9) for n in range(300)]
    star_links = [(n, 0) for n in range(1, 150)]
    assignments = collect_shard_assignments(
        spark, rows, star_links, 8, size_column="weight", max_sweeps=1
    )
    shard_sizes = Counter()
    for doc_id, shard, _ in assignments:
        shard_sizes[shard] += rows[doc_id][1]
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 8) <= 9 for shard in range(8)
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rerun = collect_shard_assignments(
            spark, rows[::-1], star_links, 8, size_column="weight", max_sweeps=1
        )
    assert sorted(rerun) == sorted(assignments)


def test_small_groups_stay_colocated_despite_oversized_group(spark):
    star_links = [(n, 0) for n in range(1, 400)]
    pair_links = [(n, n + 1) for n in range(400, 600, 2)]
    assignments = collect_shard_assignments(
        spark, [(n, 1) for n in range(1000)], star_links + pair_links, 4, slack=0
    )
    shard_by_id = {doc_id: shard for doc_id, shard, _ in assignments}
    assert set(Counter(shard_by_id.values()).values()) == {250}
    assert all(
        shard_by_id[source] == shard_by_id[target] for source, target in pair_links
    )


def test_assigns_slots_with_edge_case_rows_and_links(spark):
    rows = [(None, 5), (None, 5), (1, None), (1, None), (2, -3), (3, 0), (4, 10)]
    links = [(1, 2), (2, 1), (1, 2), (3, 3), (4, None), (4, 99), (None, None)]
    assignments = collect_shard_assignments(spark, rows, links, 3, size_column="weight")
    assert len({shard for doc_id, shard, _ in assignments if doc_id in (1, 2)}) == 1


def test_links_exact_duplicates_to_lowest_doc_id(spark):
    rows = [
        (3, "a"),
        (1, "a"),
        (2, "a"),
        (4, "b"),
        (5, None),
        (6, None),
        (None, "a"),
        (7, ""),
        (8, ""),
    ]
    assert bag(link_exact_duplicates(table(spark, rows))) == {
        (2, 1): 1,
        (3, 1): 1,
        (8, 7): 1,
    }
