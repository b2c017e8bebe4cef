import random
from collections import Counter
from itertools import pairwise

import pytest

from rowlog.operators.lineage import connected_components, find_roots
from rowlog.session import session_settings
from tests.helpers import bag, create_df


def reference_connected_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for source, target in edges:
        if components[source] is not components[target]:
            merged = components[source] | components[target]
            components.update(dict.fromkeys(merged, merged))
    return {frozenset(component) for component in components.values()}


@pytest.mark.parametrize("partitions", [1, 12])
def test_connected_components_match_reference_across_topologies(spark, partitions):
    rng = random.Random(3)
    chain = list(pairwise([-(2**63), *rng.sample(range(1000), 600), 2**63 - 1]))
    star = [(1000, leaf) for leaf in range(1001, 1400)]
    cycle = list(pairwise([*range(2000, 2050), 2000]))
    random_edges = [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(200)
    ]
    edges = [*chain, *star, *cycle, *random_edges, *star[:5], (5000, 5000)]
    rng.shuffle(edges)

    df = create_df(spark, edges, "source bigint, target bigint").repartition(partitions)
    # Without AQE the contracted graph's partitions are not coalesced, so several passes are needed.
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        labels = list(bag(connected_components(df)).elements())
    components = {}
    for node, component in labels:
        components.setdefault(component, set()).add(node)
    assert len(labels) == len(dict(labels))
    assert set(map(frozenset, components.values())) == reference_connected_components(
        edges
    )


def test_find_roots_resolves_paths_and_returns_null_for_cycles(spark):
    rng = random.Random(4)
    parents = {0: None, **{node: node - 1 for node in range(1, 300)}}
    parents |= {node: rng.randrange(300, 420) for node in range(300, 400)}
    parents |= {
        500: 500,
        501: 502,
        502: 501,
        **{node: node - 1 for node in range(503, 540)},
    }
    weights = {node: 2**62 if node >= 500 else rng.randrange(100) for node in parents}

    expected = []
    for node in parents:
        path = [node]
        while parents[path[-1]] in parents and len(path) <= len(parents):
            path.append(parents[path[-1]])
        root_info = (path[-1], len(path) - 1, sum(weights[step] for step in path))
        has_cycle = len(path) > len(parents)
        expected.append(
            (node, weights[node], *([None] * 3 if has_cycle else root_info))
        )

    rows = [(node, parent, weights[node]) for node, parent in parents.items()]
    nodes_df = create_df(spark, rows, "run int, resumed int, written bigint")
    assert bag(find_roots(nodes_df, "run", "resumed", "written")) == Counter(expected)
