"""Tests for histogram-based top-k selection against a full sort of the scores."""

import math
import random
from collections import Counter

import pytest

from rowlog.llm.top_k import quantize, top_k
from tests.helpers import bag
from tests.llm.corpus import table

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k):
    top_matches = Counter()
    for query_id, query in queries:
        scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            top_matches[query_id, rank, vec_id, -score] += 1
    return top_matches


@pytest.mark.parametrize(
    ("largest", "k", "options"),
    [
        (2, 7, {"bins": 4}),
        (200, 5, {"query_block": 7}),
        (2**29, 3, {"bins": 2**16}),
        (9, 500, {}),
    ],
    ids=["ties", "blocks", "beyond doubles", "fewer than k"],
)
def test_top_k_matches_brute_force(spark, largest, k, options):
    rng = random.Random(k)
    rows = [
        (n, [rng.randint(-largest, largest) for _ in range(4)]) for n in range(-20, 100)
    ]
    rows += [(n, rows[0][1]) for n in range(100, 160)] + [rows[5], (160, [0] * 4)]
    queries = [row for row in rows if row[0] % 20 == 0]
    result = top_k(
        table(spark, queries, VECTOR_SCHEMA),
        table(spark, rows, VECTOR_SCHEMA),
        k,
        **options
    )
    assert bag(result) == brute_force_top_k(queries, rows, k)


@pytest.mark.parametrize("largest", [3, 2**30])
def test_top_k_is_exact_with_many_candidates_per_task(spark, largest):
    rng = random.Random(largest)
    rows = [
        (n, [rng.randint(-largest, largest) for _ in range(2)]) for n in range(1500)
    ]
    result = top_k(
        table(spark, rows[::2], VECTOR_SCHEMA), table(spark, rows, VECTOR_SCHEMA), 5
    )
    assert bag(result) == brute_force_top_k(rows[::2], rows, 5)


def test_skips_invalid_vectors_and_pads_short_vectors(spark):
    valid_rows = [
        (0, [0.5, -0.001]),
        (1, [1.0]),
        (2, []),
        (3, [0.25, 1.0, 9.0]),
        (4, [2.0**30, 1.0]),
    ]
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [math.inf, 1.0], [1e30, 1.0]]
    rows = [*valid_rows, *enumerate(invalid_vectors, 5), (None, [1.0, 1.0])]
    vectors = quantize(table(spark, rows, "vec_id bigint, embedding array<float>"), 256)
    quantized_rows = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    assert bag(top_k(vectors.union(vectors), vectors, 5)) == brute_force_top_k(
        quantized_rows, quantized_rows, 5
    )


def test_exclude_self_controls_self_matches(spark):
    single_vector = table(spark, [(1, [3])], VECTOR_SCHEMA)
    assert bag(top_k(single_vector, single_vector, 2)) == {}
    assert bag(top_k(single_vector, single_vector, 2, exclude_self=False)) == {
        (1, 1, 1, 9): 1
    }
