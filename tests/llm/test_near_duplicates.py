"""Tests for SetSketch, and for near-duplicate grouping against an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from rowlog.llm import set_sketch
from rowlog.llm.batches import counts_to_offsets
from rowlog.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from rowlog.llm.words import mix64
from tests.helpers import bag
from tests.llm.corpus import edited, generate_words, table


def build_sketches(*sets):
    hashes = mix64(
        np.array([element for elements in sets for element in elements], np.uint64)
    )
    return set_sketch.sketch(
        hashes, counts_to_offsets([len(elements) for elements in sets]), 252
    )


def brute_force_near_duplicates(rows, width):
    shingles = {}
    for doc_id, text in rows:
        words = text.encode().lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
    group_ids = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if 5 * len(shingles[left] & shingles[right]) >= 4 * len(
            shingles[left] | shingles[right]
        ):
            low, high = sorted([group_ids[left], group_ids[right]])
            group_ids = {
                doc_id: low if group == high else group
                for doc_id, group in group_ids.items()
            }
    return Counter(
        (doc_id, len(shingles[doc_id]), group, group == doc_id)
        for doc_id, group in group_ids.items()
    )


def test_merged_sketches_equal_sketch_of_union():
    (small,), (large, union, empty) = build_sketches(range(3)), build_sketches(
        range(2, 9000), range(9000), []
    )
    assert (set_sketch.merge(small, large) == union).all()
    assert not empty.any()


@pytest.mark.parametrize(
    ("one", "other", "shared"), [(90, 90, 80), (80, 100, 80), (300, 100, 80)]
)
def test_joint_likelihood_estimates_jaccard_similarity(one, other, shared):
    starts = range(0, 10**6, 2000)
    left = build_sketches(*[range(start, start + one) for start in starts])
    right = build_sketches(
        *[range(start + one - shared, start + one - shared + other) for start in starts]
    )
    likelihood = set_sketch.JointLikelihood(
        left, right, np.full(500, one), np.full(500, other)
    )
    similarity = shared / (one + other - shared)
    assert likelihood.estimate().mean() == pytest.approx(similarity, abs=0.005)
    assert likelihood.estimate().std() <= 1.02 * (left == right).mean(axis=1).std()
    assert likelihood.may_reach(similarity).all()
    assert likelihood.may_reach(similarity + 0.18).mean() < 0.05


@pytest.mark.parametrize(("width", "block_shingles"), [(2, 250_000), (5, 6000)])
def test_groups_match_brute_force(spark, width, block_shingles):
    rng = random.Random(1)
    base = generate_words(1, 150)
    passage = generate_words(2, 60)
    texts = [
        edited(base, rng.sample(range(150), rng.randint(0, 14)), n) for n in range(120)
    ]
    texts += [passage + generate_words(100 + n, rng.randint(3, 40)) for n in range(40)]
    chain = generate_words(3, 500)
    texts += [chain[start : start + 100] for start in range(0, 400, 10)]
    ids = rng.sample(range(-500, 500), len(texts))
    rows = [(doc_id, " ".join(words)) for doc_id, words in zip(ids, texts)]
    result = find_near_duplicates(
        table(spark, rows), shingle_words=width, block_shingles=block_shingles
    )
    assert bag(result) == brute_force_near_duplicates(rows, width)


def test_applies_exact_threshold_and_handles_edge_case_rows(spark):
    long_doc_words = generate_words(1, 200_000)
    words = generate_words(2, 101)
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:81])),
        (3, " ".join(words[21:])),
        (4, " ".join(long_doc_words)),
        (5, " ".join(edited(long_doc_words, {7}))),
        (6, "Word"),
        (7, " word\n"),
        (7, " word\n"),
        (None, "word"),
        (8, None),
        (9, ""),
        (10, " \t"),
    ]
    assert bag(find_near_duplicates(table(spark, rows), shingle_words=2)) == Counter(
        [(1, 100, 1, True), (2, 80, 1, False), (3, 79, 3, True)]
        + [(4, 199_999, 4, True), (5, 199_999, 4, False)]
        + [(6, 1, 6, True), (7, 1, 6, False), (7, 1, 6, False), (None, 1, None, True)]
        + [(doc_id, 0, doc_id, True) for doc_id in (8, 9, 10)]
    )


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "A"),
        (3, "b"),
        (3, "c"),
        (4, "b"),
        (None, "a"),
        (5, None),
    ]
    documents = table(spark, rows)
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.dtypes == documents.dtypes
    assert bag(deduplicated.select("doc_id", "text")) == Counter(
        [(1, "a"), (3, "c"), (None, "a"), (5, None)]
    )
