"""Detect licence notices using rare anchor words and a positional inverted index.

The first pass computes the document frequency of each template word. The second looks up a text's
highest-IDF licence words, each of which gives a candidate start position for a template. The
postings of the template's other words are then intersected at their relative positions, and its key
phrases are verified. Only the word counts are shuffled, and their number is bounded by the template
vocabulary.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from rowlog.llm.batches import to_list_array, to_struct_array, concat_ranges, steps
from rowlog.llm.frames import select_id_and_text, make_text_udf
from rowlog.llm.licence_templates import MENTION_TEMPLATES, NOTICE_TEMPLATES, Template
from rowlog.llm.words import HashIndex, split_on_punctuation

_RESULT_SCHEMA = """n_words bigint,
    matches array<struct<template: bigint, label: string, first_word: bigint, score: double>>"""
_FLOAT_TOLERANCE = 1e-9


def scan_licences(
    documents: DataFrame,
    templates: Sequence[Template] = MENTION_TEMPLATES + NOTICE_TEMPLATES,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the licence ``matches`` for each input row.

    Matches are ordered by position and template. Each has the ``template`` index, the ``label``,
    the ``first_word`` of its first key phrase (zero-based) and a ``score`` from 0 to 1. Words are
    sequences of ASCII alphanumerics and non-ASCII characters; A-Z are lowercased.

    A null or empty text has no words and no matches. Null and duplicate IDs pass through, and other
    columns are ignored.
    """
    texts_df = select_id_and_text(documents, id_column, text_column)
    vocabulary = HashIndex(
        np.unique(_hash_words(" ".join(template.text for template in templates)))
    )
    idf = _compute_idf(texts_df, vocabulary)
    patterns = [_CompiledTemplate(template, vocabulary, idf) for template in templates]
    labels = pa.array([template.label for template in templates], pa.string())

    def scan_batch(batch: pa.Array) -> pa.Array:
        postings = _Postings(batch, vocabulary)
        results = [pattern.matches(postings) for pattern in patterns]
        template_ids = np.repeat(
            np.arange(len(results)), [len(positions) for positions, _ in results]
        )
        positions, scores = map(np.concatenate, zip(*results))
        order = np.argsort(positions, kind="stable")
        text_indices, first_words = np.divmod(positions[order], _Postings.TEXT)
        matches = to_struct_array(
            template=template_ids[order],
            label=labels.take(template_ids[order]),
            first_word=first_words,
            score=scores[order],
        )
        offsets = np.searchsorted(text_indices, np.arange(len(batch) + 1))
        return to_struct_array(
            n_words=postings.word_counts, matches=to_list_array(matches, offsets)
        )

    scanned_df = texts_df.withColumn(
        "result", make_text_udf(scan_batch, _RESULT_SCHEMA)("text")
    )
    return scanned_df.select("doc_id", "result.*")


def _compute_idf(texts_df: DataFrame, vocabulary: HashIndex) -> np.ndarray:
    """Compute the smoothed IDF of each vocabulary word across all documents."""
    vocab_size = vocabulary.missing

    def get_distinct_word_ids(batch: pa.Array) -> pa.Array:
        word_ids, text_indices = _Postings(batch, vocabulary).words_and_texts()
        has_word = np.zeros((len(batch), vocab_size + 1), bool)
        # Add a sentinel word to every text; its frequency is the total document count.
        has_word[text_indices, word_ids] = has_word[:, vocab_size] = True
        return to_list_array(
            np.nonzero(has_word)[1], np.append(0, has_word.sum(axis=1).cumsum())
        )

    words_df = texts_df.select(
        explode(make_text_udf(get_distinct_word_ids, "array<bigint>")("text")).alias(
            "word"
        )
    )
    doc_frequencies = np.zeros(vocab_size + 1)
    for word_id, count in words_df.groupBy("word").count().collect():
        doc_frequencies[word_id] = count
    return 1 + np.log(
        (doc_frequencies[vocab_size] + 1) / (doc_frequencies[:vocab_size] + 1)
    )


def _hash_words(text: str) -> np.ndarray:
    return split_on_punctuation(pa.array([text])).hashes()


class _Postings:
    """Positional index of a batch's licence words: sorted, packed (word, text, position) keys."""

    # This packing supports 8,192 texts, four times the maximum in one batch slice.
    TEXT, WORD = 2**31, 2**44

    def __init__(self, texts: pa.Array, vocabulary: HashIndex):
        words = split_on_punctuation(texts)
        word_ids = vocabulary.find(words.hashes())
        hits = np.flatnonzero(word_ids != vocabulary.missing)
        text_indices = np.searchsorted(words.bounds, hits, "right") - 1
        entries = (
            word_ids[hits] * np.int64(self.WORD)
            + text_indices * self.TEXT
            + hits
            - words.bounds[text_indices]
        )
        self._entries = np.append(np.sort(entries), np.iinfo(np.int64).max)
        self.word_counts = np.diff(words.bounds)

    def words_and_texts(self) -> tuple[np.ndarray, np.ndarray]:
        word_ids, positions = np.divmod(self._entries[:-1], self.WORD)
        return word_ids, positions // self.TEXT

    def starts(self, word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the distinct start positions where any of ``word_ids`` occurs at its offset."""
        left, right = np.searchsorted(
            self._entries, [word_ids * self.WORD, (word_ids + 1) * self.WORD]
        )
        positions = self._entries[concat_ranges(left, right - left)] % self.WORD
        return np.unique(positions - np.repeat(offsets, right - left))

    def has(
        self, word_ids: np.ndarray, starts: np.ndarray, slack: int = 0
    ) -> np.ndarray:
        """For each start, check if each word is within ``slack`` of its position in sequence."""
        expected = word_ids * self.WORD + starts[..., None] + np.arange(len(word_ids))
        return (
            self._entries[np.searchsorted(self._entries, expected - slack)]
            <= expected + slack
        )


class _CompiledTemplate:
    """A template encoded as word IDs, with the anchor words used to find candidate matches."""

    def __init__(self, template: Template, vocabulary: HashIndex, idf: np.ndarray):
        self._template = template
        self._words = vocabulary.find(_hash_words(template.text)).astype(np.int64)
        self._shares = idf[self._words] / idf[self._words].sum()
        self._phrases = [
            self._locate(vocabulary.find(_hash_words(phrase)))
            for phrase in template.key_phrases
        ]
        if not self._phrases:
            raise ValueError(f"the template of {template.label} needs a key phrase")
        # Take the rarest words until their weight exceeds 1 - min_coverage, so every match has one.
        rarest_first = np.argsort(-self._shares, kind="stable")
        preceding_weight = (
            np.cumsum(self._shares[rarest_first]) - self._shares[rarest_first]
        )
        self._anchors = rarest_first[
            preceding_weight <= 1 - template.min_coverage + _FLOAT_TOLERANCE
        ]

    def matches(self, postings: _Postings) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's first key phrase position and the best score at that position."""
        starts = postings.starts(self._words[self._anchors], self._anchors)
        if not len(starts):
            return starts, np.zeros(0)
        results = [
            self._verified(postings, starts[chunk])
            for chunk in steps(len(starts), 4096)
        ]
        positions, coverages = map(np.concatenate, zip(*results))
        order = np.argsort(-coverages)
        positions, best_indices = np.unique(positions[order], return_index=True)
        return (
            positions,
            coverages[order][best_indices].round(9) * self._template.confidence,
        )

    def _verified(
        self, postings: _Postings, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        slack = self._template.slack
        coverages = postings.has(self._words, starts, slack) @ self._shares
        is_match = coverages >= self._template.min_coverage - _FLOAT_TOLERANCE
        shifted_starts = starts[:, None] + sorted(range(-slack, slack + 1), key=abs)
        phrase_hits = [
            postings.has(self._words[span], shifted_starts + span.start).all(2)
            for span in self._phrases
        ]
        is_match &= np.any(phrase_hits, axis=2).all(axis=0)
        positions = (
            shifted_starts[np.arange(len(starts)), phrase_hits[0].argmax(axis=1)]
            + self._phrases[0].start
        )
        return positions[is_match], coverages[is_match]

    def _locate(self, phrase: np.ndarray) -> slice:
        for start in range(len(self._words) if len(phrase) else 0):
            if np.array_equal(self._words[start : start + len(phrase)], phrase):
                return slice(start, start + len(phrase))
        raise ValueError(f"a key phrase of {self._template.label} is not in its text")
