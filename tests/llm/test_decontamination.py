"""Tests for sliding-window SimHash, the Hamming index and contamination match verification."""

from collections import Counter

import numpy as np
import pytest

from rowlog.llm.decontamination import (
    MatchSettings,
    drop_contaminated,
    find_contamination,
)
from rowlog.llm.simhash import HammingIndex, compute_fingerprints
from tests.helpers import bag, collect_dicts
from tests.llm.corpus import edited, generate_words, table

ITEM_SCHEMA = "item_id bigint, text string"


def test_sliding_fingerprints_match_per_window_simhash():
    rng = np.random.default_rng(0)
    hashes = rng.integers(2**64, size=60, dtype=np.uint64)
    weights = rng.integers(1, 17, size=60)
    starts = np.array([0, 1, 2, 7, 30, 50])
    for start, fingerprint in zip(
        starts, compute_fingerprints(hashes, weights, starts, starts + 10)
    ):
        window = list(zip(hashes.tolist(), weights.tolist()))[start : start + 10]
        votes = [sum(w if h >> bit & 1 else -w for h, w in window) for bit in range(64)]
        assert fingerprint == sum(1 << bit for bit in range(64) if votes[bit] > 0)


@pytest.mark.parametrize(("radius", "blocks"), [(0, 2), (3, 4), (17, 6), (20, 21)])
def test_hamming_index_finds_all_fingerprints_within_radius(radius, blocks):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(2**64, size=400, dtype=np.uint64)
    classes = np.arange(400) % 2
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: radius + n % 3 // 2])
        for n in range(400)
    ]
    queries = indexed ^ np.array(flip_masks, np.uint64)
    is_match = (np.bitwise_count(queries[:, None] ^ indexed) <= radius) & (
        classes[:, None] == classes
    )
    matches = HammingIndex(indexed, classes, radius, blocks).search(queries, classes)
    assert np.array_equal(matches[:2], np.nonzero(is_match))


def test_max_radius_matches_brute_force_search(spark):
    items = [generate_words(n, 12 + 7 * n) for n in range(5)]
    texts = [
        generate_words(50 + n, n % 4 * 9)
        + edited(items[n % 5], range(n % 7, 99, 9 + n))[n % 3 :]
        + generate_words(n + 99, n % 5)
        for n in range(40)
    ]

    def count_shingles(words):
        return Counter(zip(words, words[1:], words[2:]))

    expected = {}
    for doc_id, words in enumerate(texts):
        for item_id, item in enumerate(items):
            starts = range(max(len(words) - len(item) + 1, 1))
            windows = [
                count_shingles(words[start : start + len(item)]) for start in starts
            ]
            scores = [
                (window & count_shingles(item)).total()
                / (window | count_shingles(item)).total()
                for window in windows
            ]
            if max(scores) >= 0.7:
                expected[doc_id, item_id, max(scores), scores.index(max(scores))] = 1
    matches = find_contamination(
        table(spark, enumerate(map(" ".join, texts))),
        table(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA),
        MatchSettings(radius=64, index_blocks=32, block_shingles=300),
    )
    assert 10 < len(expected) < 40
    assert (
        bag(matches.select("doc_id", "item_id", "similarity", "first_word")) == expected
    )


def test_finds_edited_items_beyond_hamming_radius(spark):
    items = [generate_words(n, 37) for n in range(300)]
    texts = [
        generate_words("lead", n % 4) + edited(item, {10, 25})
        for n, item in enumerate(items)
    ]
    matches = find_contamination(
        table(spark, enumerate(map(" ".join, texts))),
        table(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA),
    )
    assert matches.count() == 300
    assert bag(
        matches.select("doc_id", "item_id", "similarity", "first_word")
    ) == Counter((n, n, 29 / 41, n % 4) for n in range(300))
    assert (
        max(row["distance"] for row in collect_dicts(matches)) > MatchSettings().radius
    )


def test_downweights_phrases_shared_by_all_items(spark):
    preamble = generate_words(0, 30)
    items = [(n, " ".join(preamble + generate_words(n, 8))) for n in range(1, 40)]
    rows = [(1, " ".join(preamble)), (2, items[0][1])]
    matches = find_contamination(table(spark, rows), table(spark, items, ITEM_SCHEMA))
    assert bag(matches.select("doc_id", "item_id")) == {(2, 1): 1}


def test_finds_reformatted_and_edited_items_among_edge_case_rows(spark):
    item = generate_words(1, 40)
    long_prefix = generate_words(2, 150_000)
    items = table(
        spark,
        [(7, " ".join(item))] * 2 + [(8, None), (9, ""), (10, "too short")],
        ITEM_SCHEMA,
    )
    contaminated_rows = [
        (1, " ".join(long_prefix + item)),
        (2, "!! ".join(item).upper()),
        (None, " ".join(edited(item, {20}))),
    ]
    clean_rows = [
        (3, " ".join(item[:15])),
        (4, None),
        (5, ""),
        (6, "too short"),
        (None, "other words"),
    ]
    documents = table(spark, contaminated_rows + contaminated_rows[1:2] + clean_rows)

    matches = collect_dicts(find_contamination(documents, items))
    assert Counter(row["doc_id"] for row in matches) == {1: 1, 2: 2, None: 1}
    assert (1, 7, 1.0, 0, 150_000, 40) in [tuple(row.values()) for row in matches]
    decontaminated = drop_contaminated(documents, items)
    assert decontaminated.dtypes == documents.dtypes
    assert bag(decontaminated.select("doc_id", "text")) == Counter(clean_rows)


def test_excerpt_matching_ignores_common_phrases(spark):
    preamble = generate_words(0, 15)
    item_body = generate_words(3, 44)
    items = [(n, " ".join(preamble + generate_words(n, 44))) for n in range(1, 10)] + [
        (10, None),
        (11, ""),
    ]
    texts = [
        preamble,
        item_body[5:17],
        generate_words(99, 4) + item_body[5:18],
        preamble + item_body,
    ]
    documents = table(spark, [*enumerate(map(" ".join, texts)), (4, None)])
    settings = MatchSettings(excerpt_words=13)
    matches = find_contamination(documents, table(spark, items, ITEM_SCHEMA), settings)
    assert bag(matches.select("doc_id", "item_id", "first_word", "n_words")) == {
        (2, 3, 4, 13): 1,
        (3, 3, 0, 59): 1,
    }
