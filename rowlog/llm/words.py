"""Tokenize text batches into 64-bit word and shingle hashes, with no Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowlog.llm.batches import (
    counts_to_offsets,
    concat_ranges,
    to_ragged_bytes,
    offsets_to_row_indices,
)

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def _make_translation_table(separators: bytes) -> bytes:
    return bytes.maketrans(
        string.ascii_uppercase.encode() + separators,
        string.ascii_lowercase.encode() + b" " * len(separators),
    )


_WHITESPACE_TABLE = _make_translation_table(b" \t\n\v\f\r")
_PUNCTUATION_TABLE = _make_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


@dataclass(frozen=True)
class Words:
    """Word spans in the normalized bytes of a text batch; ``bounds`` groups them by text."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or its first ``prefix_bytes``. Words are read eight bytes at a time."""
        sizes = (
            self.sizes if prefix_bytes is None else np.minimum(self.sizes, prefix_bytes)
        )
        hashes = mix64(
            self._load(self.starts, sizes) + sizes.view(np.uint64) * GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(sizes > 8)
        if len(long_words):
            loads = (sizes[long_words] - 1) // 8
            word_idx = np.repeat(long_words, loads)
            offsets = 8 * concat_ranges(np.ones_like(loads), loads)
            chunks = self._load(
                self.starts[word_idx] + offsets, sizes[word_idx] - offsets
            )
            chunks = mix64(chunks ^ mix64(offsets.view(np.uint64)))
            hashes[long_words] += np.add.reduceat(chunks, counts_to_offsets(loads)[:-1])
        return hashes

    def _load(self, offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        unaligned_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return unaligned_view[offsets] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, lowercasing A-Z."""
    return _split_words(*_normalize_bytes(texts, _WHITESPACE_TABLE))


def split_on_punctuation(texts: pa.Array) -> Words:
    """Split texts into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return _split_words(*_normalize_bytes(texts, _PUNCTUATION_TABLE))


def normalize_and_split(texts: pa.Array) -> Words:
    """Split like :func:`split_on_punctuation`, also normalizing Unicode case and punctuation."""
    data, offsets = _normalize_bytes(pc.utf8_lower(texts), _PUNCTUATION_TABLE)
    lead_idx = np.flatnonzero(data >= 0xC2)
    first, second = data[lead_idx], data[lead_idx + 1]
    sharp_s = lead_idx[(first == 0xC3) & (second == 0x9F)]
    latin1_symbols = lead_idx[first == 0xC2]
    general_and_cjk_punctuation = lead_idx[
        ((first == 0xE2) | (first == 0xE3)) & (second == 0x80)
    ]
    data[sharp_s[:, None] + np.arange(2)] = ord("s")
    data[latin1_symbols[:, None] + np.arange(2)] = _SPACE
    data[general_and_cjk_punctuation[:, None] + np.arange(3)] = _SPACE
    return _split_words(data, offsets)


def _normalize_bytes(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    data, offsets = to_ragged_bytes(pc.binary_join_element_wise(empty, texts, space))
    return (
        np.frombuffer(
            bytearray(data).translate(translation_table) + b" " * 8, np.uint8
        ),
        offsets,
    )


def _split_words(data: np.ndarray, text_offsets: np.ndarray) -> Words:
    in_word = data != _SPACE
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = edges[0::2] + 1
    return Words(
        data, starts, edges[1::2] - edges[0::2], np.searchsorted(starts, text_offsets)
    )


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's shingles of ``width`` words, in order.

    A text with fewer words produces one shingle, and a text with no words produces none.
    """
    word_counts = np.diff(words.bounds)
    counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    # Trailing zero padding completes a short text's shingle and keeps it from spanning two texts.
    offsets = counts_to_offsets(word_counts + width - 1)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], word_counts)] = words.hashes()
    hashes = padded[:-width]
    for i in range(1, width):
        hashes = hashes * GOLDEN_GAMMA + padded[i : i - width]
    return mix64(hashes[concat_ranges(offsets[:-1], counts)]), counts_to_offsets(counts)


def distinct(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each row of a ragged array."""
    values = values.copy()
    rows = offsets_to_row_indices(offsets)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_new = np.ones(len(values), bool)
    is_new[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    return values[is_new], counts_to_offsets(is_new)[offsets]


class HashIndex:
    """An open-addressing hash table that maps a fixed set of hashes to their indices."""

    def __init__(self, keys: np.ndarray):
        self.missing = len(keys)
        self._keys = np.append(keys, np.uint64(0))
        self._slots = np.full(
            2 ** max(14, (4 * len(keys)).bit_length()), self.missing, np.int32
        )
        pending = np.arange(len(keys))
        slots = self._first_slots(keys)
        while len(pending):
            is_free = self._slots[slots] == self.missing
            self._slots[slots[is_free]] = pending[is_free]
            collided = self._slots[slots] != pending
            pending = pending[collided]
            slots = (slots[collided] + 1) % len(self._slots)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's index in the keys, or ``missing`` (the number of keys) if absent."""
        slots = self._first_slots(hashes)
        indices = self._slots[slots]
        pending = np.flatnonzero(indices != self.missing)
        while len(pending := pending[self._keys[indices[pending]] != hashes[pending]]):
            slots[pending] = (slots[pending] + 1) % len(self._slots)
            indices[pending] = self._slots[slots[pending]]
            pending = pending[indices[pending] != self.missing]
        return indices

    def _first_slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._slots) - 1)
