"""Byte-level BPE: encode with ``tokenizers`` and decode with the inverse byte mapping."""

from __future__ import annotations

import base64
import codecs
import json
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models, pre_tokenizers

from rowlog.llm.batches import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    concat_ranges,
    to_ragged_bytes,
    offsets_to_row_indices,
    iter_slices,
    steps,
)
from rowlog.llm.frames import column, select_id_and_text, configure_arrow_batch_size

OUTPUTS = {
    "token_ids": "array<int>",
    "packed_ids": "binary",
    "offsets": "array<struct<start: int, end: int>>",
    "decoded": "binary",
}

# Bytes of text per chunk. Each chunk's distinct words are looked up in one batch.
_SLICE_BYTES = 3 * 2**20

# Printable bytes map to themselves in a byte-level vocabulary. The rest map to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_BYTE_TO_CHARACTER = {
    byte: 0x100 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_CHARACTER_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHARACTER.items()}

# The UTF-8 leading bytes of all Unicode whitespace characters.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


@dataclass(frozen=True)
class Vocabulary:
    """Token ids and ordered merges, with each byte represented by one printable character."""

    ids: dict[str, int]
    merges: list[tuple[str, str]]

    @classmethod
    def load(cls, path: str | os.PathLike) -> Vocabulary:
        """Load a ``.tiktoken`` rank file or a byte-level tokenizer's JSON file."""
        path = Path(path)
        if path.suffix == ".json":
            model = json.loads(path.read_bytes())["model"]
            merges = [
                pair.split(" ") if isinstance(pair, str) else pair
                for pair in model["merges"]
            ]
            return cls(model["vocab"], list(map(tuple, merges)))
        ranks = {
            base64.b64decode(token)
            .decode("latin-1")
            .translate(_BYTE_TO_CHARACTER): int(rank)
            for token, rank in map(bytes.split, path.read_bytes().splitlines())
        }
        last_merges = (
            _find_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get)
        )
        return cls(ranks, [pair for pair in last_merges if len(pair) == 2])


def _find_last_merge(token: str, ranks: dict[str, int]) -> tuple[str, ...]:
    """Find the final pair that BPE merges to form ``token``. The pair is context-independent."""
    parts = list(token)
    while len(parts) > 2:
        merged = [left + right for left, right in zip(parts, parts[1:])]
        candidates = [
            (ranks[part], index) for index, part in enumerate(merged) if part in ranks
        ]
        if not candidates:
            break
        _, index = min(candidates)
        parts[index : index + 2] = [merged[index]]
    return tuple(parts)


def encode_texts(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    outputs: Sequence[str] = ("token_ids", "offsets"),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode full texts using GPT-2 pre-tokenization and no special tokens.

    Each input row produces ``doc_id``, ``n_tokens`` and the requested ``outputs``:

    - ``token_ids``, or ``packed_ids`` as the little-endian 32-bit integers that trainers read;
    - ``offsets``, the code point span of each token. Tokens that split a character each span
      the whole character;
    - ``decoded``, the bytes that the ids decode to, for validating a vocabulary in the same pass.

    Null text is treated as empty and has no tokens. Null and duplicate document ids pass through,
    and other columns are ignored.
    """
    schema = ", ".join(f"{name} {OUTPUTS[name]}" for name in outputs)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for chunk in iter_slices(batch["text"], _SLICE_BYTES):
                ids, row_offsets = encoder.encode(batch["text"][chunk])
                columns = {
                    "doc_id": batch["doc_id"][chunk],
                    "n_tokens": np.diff(row_offsets),
                }
                columns |= {
                    name: encoder.output(name, ids, row_offsets) for name in outputs
                }
                yield pa.record_batch(columns)

    configure_arrow_batch_size(documents.sparkSession)
    texts = select_id_and_text(documents, id_column, text_column)
    return texts.mapInArrow(
        encode, f"doc_id bigint, n_tokens bigint, {schema}".rstrip(", ")
    )


def decode_ids(
    df: DataFrame,
    vocabulary: Vocabulary,
    *,
    id_column: str = "doc_id",
    ids_column: str = "token_ids",
) -> DataFrame:
    """Decode lists of token ids, which may begin or end in the middle of a character.

    Each input row produces ``doc_id``, the raw bytes as ``decoded``, and ``text``. An incomplete
    trailing UTF-8 sequence is omitted from ``text`` and returned as ``unfinished``, to be
    prepended to the next list's bytes. Other invalid bytes become U+FFFD, as do null and unknown
    ids. A null list is treated as empty.
    """
    decoder = Decoder(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in steps(len(batch), 256):
                id_lists = batch["ids"][chunk]
                row_offsets = counts_to_offsets(
                    id_lists.value_lengths().fill_null(0).to_numpy()
                )
                decoded = decoder.decode(
                    id_lists.flatten().fill_null(-1).to_numpy(), row_offsets
                )
                texts, unfinished = zip(*map(_decode_partial_utf8, decoded.to_pylist()))
                columns = [
                    batch["doc_id"][chunk],
                    decoded,
                    pa.array(texts),
                    pa.array(unfinished),
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "decoded", "text", "unfinished"]
                )

    ids_df = df.select(
        column(id_column).cast("long").alias("doc_id"),
        column(ids_column).cast("array<bigint>").alias("ids"),
    )
    return ids_df.mapInArrow(
        decode, "doc_id bigint, decoded binary, text string, unfinished binary"
    )


def _decode_partial_utf8(data: bytes) -> tuple[str, bytes]:
    text, consumed = codecs.utf_8_decode(data, "replace", False)
    return text, data[consumed:]


class Decoder:
    """Decodes token ids to bytes."""

    def __init__(self, vocabulary: Vocabulary):
        self._unknown = max(vocabulary.ids.values()) + 1
        tokens = ["�".encode()] * (self._unknown + 1)
        for token, token_id in vocabulary.ids.items():
            tokens[token_id] = token.translate(_CHARACTER_TO_BYTE).encode("latin-1")
        self._tokens = pa.array(tokens)
        self.sizes = np.array(list(map(len, tokens)), np.int32)

    def decode(self, ids: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
        lookup_ids = np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        data, token_offsets = to_ragged_bytes(self._tokens.take(lookup_ids))
        return to_binary_array(data, token_offsets[row_offsets])


class Encoder:
    """Encodes Arrow string arrays as ragged arrays of token ids.

    Token ids are cached per word, and the cache is cleared once it exceeds
    ``max_cache_bytes``.
    """

    def __init__(self, vocabulary: Vocabulary, max_cache_bytes: int = 16 * 2**20):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        model = models.BPE(
            vocabulary.ids, vocabulary.merges, cache_capacity=0, ignore_merges=True
        )
        self._tokenizer = Tokenizer(model)
        self._tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self._decoder = Decoder(vocabulary)
        self._memory_bytes = max_cache_bytes
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Split the texts into words, encode uncached words, and assemble each text's token ids.

        The pre-tokenizer pattern always starts a match at a space followed by a non-whitespace
        character, so splitting there does not change the tokenization.
        """
        data, text_offsets = to_ragged_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & ~_MAY_START_SPACE[data[1:]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()

        cache_indices = self._remember(words.dictionary.cast(pa.string()))[
            words.indices.to_numpy()
        ]
        counts = np.diff(self._bounds)[cache_indices]
        row_offsets = counts_to_offsets(counts)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return (
            self._ids[concat_ranges(self._bounds[cache_indices], counts)],
            row_offsets,
        )

    def output(self, name: str, ids: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
        """Build the output column ``name``, one of :data:`OUTPUTS`."""
        if name == "token_ids":
            return to_list_array(ids, row_offsets)
        if name == "packed_ids":
            return to_binary_array(ids.astype("<u4"), row_offsets)
        if name == "offsets":
            return self._offsets(ids, row_offsets)
        return self._decoder.decode(ids, row_offsets)

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids, self._bounds = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return cache indices for the distinct ``words``, encoding and caching any misses."""
        if self._words.nbytes + self._ids.nbytes > self._memory_bytes:
            self._forget()
        # Arrow builds a hash table of its second argument per call, so pass the small array there.
        match_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )

        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        ids, word_offsets = self._encode_words(uncached_words)
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._bounds = np.append(self._bounds, len(self._ids) + word_offsets[1:])
        self._ids = np.append(self._ids, ids)
        return cache_indices

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_chunks = [np.zeros(0, np.int32)]
        for chunk in steps(len(words), 512):
            (encoding,) = self._tokenizer.encode_batch_fast(
                [words[chunk].to_numpy(zero_copy_only=False).tolist()],
                is_pretokenized=True,
            )
            id_chunks.append(np.array(encoding.ids, np.int32))
        ids = np.concatenate(id_chunks)
        return ids, np.searchsorted(
            counts_to_offsets(self._decoder.sizes[ids]), to_ragged_bytes(words)[1]
        )

    def _offsets(self, ids: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
        data, text_offsets = to_ragged_bytes(self._decoder.decode(ids, row_offsets))
        char_offsets = counts_to_offsets(data & 0xC0 != 0x80)
        token_offsets = counts_to_offsets(self._decoder.sizes[ids])
        text_starts = char_offsets[text_offsets][offsets_to_row_indices(row_offsets)]
        spans = to_struct_array(
            start=(char_offsets[token_offsets[:-1] + 1] - 1 - text_starts).astype(
                np.int32
            ),
            end=(char_offsets[token_offsets[1:]] - text_starts).astype(np.int32),
        )
        return to_list_array(spans, row_offsets)
