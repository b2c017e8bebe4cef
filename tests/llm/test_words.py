"""Tests that token and shingle hashes are equal exactly when their source strings are."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rowlog.llm import batches, words

texts = st.lists(st.none() | st.text("aAbÉé \n\x00\x0b.\xa0𝄞", max_size=60), max_size=8)


@settings(deadline=None, database=None)
@given(texts, st.integers(1, 5))
def test_shingle_hashes_map_one_to_one_to_ngrams(documents, width):
    tokenized = words.split_on_whitespace(
        pa.array(["skipped", *documents], pa.string())[1:]
    )
    hashes, bounds = words.shingles(tokenized, width)
    expected = []
    for text in documents:
        tokens = (text or "").encode().lower().split()
        count = max(len(tokens) - width + 1, bool(tokens))
        expected.append([tuple(tokens[i : i + width]) for i in range(count)])
    assert np.diff(bounds).tolist() == list(map(len, expected))
    ngrams = sum(expected, [])
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


@settings(deadline=None, database=None)
@given(texts)
def test_split_on_punctuation_uses_only_ascii_delimiters(documents):
    counts = np.diff(
        words.split_on_punctuation(pa.array(documents, pa.string())).bounds
    )
    assert counts.tolist() == [
        len(re.findall(r"[^ \n\x00\x0b.]+", text or "")) for text in documents
    ]


def test_normalization_ignores_case_and_unicode_punctuation():
    tokenized = words.normalize_and_split(
        pa.array(["«L’ÉTÉ»—STRASSE…\xa0Жук", "l'été, straße жук"])
    )
    assert tokenized.hashes()[:4].tolist() == tokenized.hashes()[4:].tolist()


def test_long_token_hash_depends_on_every_byte():
    variants = ["x" * 40, *["x" * i + "y" + "x" * (39 - i) for i in range(40)]]
    assert len(set(words.split_on_whitespace(pa.array(variants)).hashes())) == 41


def test_hash_index_handles_slot_collisions():
    keys = np.arange(50, dtype=np.uint64) << np.uint64(40)
    index = words.HashIndex(keys[:30])
    assert index.find(keys).tolist() == [*range(30), *[index.missing] * 20]


def test_groups_span_batch_boundaries():
    record_batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [], [2], [2, 3])
    ]
    actual = [
        group["key"].to_pylist() for group in batches.groups(record_batches, "key")
    ]
    assert actual == [[1], [2] * 3, [3]]
