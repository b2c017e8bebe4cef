"""Detect benchmark contamination in training documents, including lightly edited copies.

For each distinct item size, a window of that many shingles slides over every document. Its SimHash
is looked up in a multi-index of the item fingerprints, and each candidate within the Hamming radius
is verified with weighted Jaccard similarity. Shingles are IDF-weighted across the items, so a
phrase common to all questions contributes little. The fingerprint of an edited item can fall
outside any radius, so a window is also verified against each item whose rarest shingles it contains
(prefix filtering). This guarantees that no window meeting the threshold is missed.

A partial copy is too dissimilar to the full item to be detected this way. Optionally, word n-grams
of each item (excerpts) are also looked up by hash.

Items are broadcast in blocks of bounded size, so documents are never shuffled.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    ceil,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_distinct,
    element_at,
    explode,
    inline,
    lit,
    log1p,
    monotonically_increasing_id,
    split,
    when,
    xxhash64,
)

from rowlog.llm.batches import (
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    steps,
)
from rowlog.llm.frames import (
    join_lookup,
    column,
    select_id_and_text,
    iter_row_blocks,
    make_text_udf,
)
from rowlog.llm.simhash import HammingIndex, compute_fingerprints
from rowlog.llm.words import HashIndex, Words, shingles, normalize_and_split
from rowlog.session import create_local_dataframe
from rowlog.storage import materialize, materialize_and_count

_MATCH_SCHEMA = (
    "item_id bigint, similarity double, distance int, first_word bigint, n_words bigint"
)
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "similarity": pa.float64(),
            "distance": pa.int32(),
            "first_word": pa.int64(),
            "n_words": pa.int64(),
        }
    )
)

# Weight of a shingle that occurs in at most one item. Integer weights keep all sums exact.
_FULL_WEIGHT = 16


@dataclass(frozen=True)
class MatchSettings:
    """Matching criteria. ``block_shingles`` limits the size of each broadcast block of items.

    A verbatim copy has distance 0. A window that meets the threshold matches at any distance.

    If ``excerpt_words`` is set, that many consecutive words of an item also count as a match.
    Excerpts are also taken from the item's first and last lines concatenated, to catch copies with
    the inner lines removed. N-grams shared by more than about the square root of the item count
    are treated as boilerplate and excluded.
    """

    shingle_words: int = 3
    threshold: float = 0.7
    radius: int = 17
    index_blocks: int = 6
    block_shingles: int = 1_000_000
    excerpt_words: int | None = None

    def __post_init__(self):
        if self.excerpt_words is not None and self.excerpt_words < self.shingle_words:
            raise ValueError("excerpt_words must be at least shingle_words")


def find_contamination(
    documents: DataFrame,
    items: DataFrame,
    settings: MatchSettings = MatchSettings(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document and matching item in ``items`` (``item_id``, ``text``).

    Each row has ``doc_id``, ``item_id`` and the best window's ``similarity``, fingerprint Hamming
    ``distance``, ``first_word`` (zero-based) and ``n_words``. Ties go to the earliest window. Case
    and punctuation are ignored, and a text shorter than an item is treated as a single window.
    If only excerpts match, the first one is reported and scored against the full item.

    Null and empty texts never match, nor do items shorter than one shingle. Items are
    deduplicated, but duplicate documents are reported once per occurrence. IDs may be null, and
    other columns are ignored.
    """
    texts_df = select_id_and_text(documents, id_column, text_column)
    # Materialize each block's matches so that its items can be released.
    match_dfs = [
        materialize(texts_df.select("doc_id", inline(match_udf("text"))))
        for match_udf in _iter_match_udfs(items, settings)
    ]
    empty_df = create_local_dataframe(
        documents.sparkSession, [], f"doc_id bigint, {_MATCH_SCHEMA}"
    )
    return reduce(DataFrame.union, match_dfs, empty_df)


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    settings: MatchSettings = MatchSettings(),
    *,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows with no :func:`find_contamination` match, preserving all columns."""
    for block_idx, match_udf in enumerate(_iter_match_udfs(items, settings)):
        # Materialize between blocks, or a single task would hold all of them in memory at once.
        documents = materialize(documents) if block_idx else documents
        documents = documents.filter(
            F.size(match_udf(column(text_column).cast("string"))) == 0
        )
    return documents


def _iter_match_udfs(
    items: DataFrame, settings: MatchSettings
) -> Iterator[Callable[[Column], Column]]:
    """Yield one UDF per block of items, which returns a text's matches in that block."""

    def make_match_udf(rows: list[Row]) -> Callable[[Column], Column]:
        return make_text_udf(
            _ItemBlockMatcher(rows, settings).matches, f"array<struct<{_MATCH_SCHEMA}>>"
        )

    # An item's entries in the multi-index take about as much memory as 100 shingles.
    def estimate_size(row: Row) -> int:
        return len(row.bag) + len(row.excerpts or ()) + 100

    return map(
        make_match_udf,
        iter_row_blocks(
            _build_weighted_items(items, settings),
            settings.block_shingles,
            estimate_size,
        ),
    )


def _hash_full_shingles(text: Column | str, width: int) -> Column:
    def hash_batch(texts: pa.Array) -> pa.Array:
        words = normalize_and_split(texts)
        hashes, offsets = shingles(words, width)
        counts = np.diff(offsets) * (np.diff(words.bounds) >= width)
        return to_list_array(
            hashes[concat_ranges(offsets[:-1], counts)].view(np.int64),
            counts_to_offsets(counts),
        )

    return make_text_udf(hash_batch, "array<bigint>")(text)


def _build_weighted_items(items: DataFrame, settings: MatchSettings) -> DataFrame:
    """Return each distinct item's ``excerpts`` and ``bag`` of IDF-weighted shingles."""
    shingled_df, n_items = materialize_and_count(
        select_id_and_text(items, "item_id", "text")
        .distinct()
        .select(
            monotonically_increasing_id().alias("item"),
            col("doc_id").alias("item_id"),
            "text",
            _hash_full_shingles("text", settings.shingle_words).alias("shingles"),
        )
    )
    occurrences_df = shingled_df.select(
        "item", "item_id", explode("shingles").alias("shingle")
    )
    idf = log1p(n_items / count_distinct("item")) / log1p(lit(n_items))
    weights_df = occurrences_df.groupBy("shingle").agg(
        ceil(_FULL_WEIGHT * idf).alias("weight")
    )
    bags_df = (
        join_lookup(occurrences_df, weights_df, "shingle")
        .groupBy("item", "item_id")
        .agg(collect_list(array("shingle", "weight")).alias("bag"))
    )
    if settings.excerpt_words is None:
        return bags_df.withColumn("excerpts", lit(None).cast("array<bigint>"))
    return bags_df.join(
        _excerpts(shingled_df, n_items, settings.excerpt_words), "item", "left"
    )


def _excerpts(items: DataFrame, n_items: int, width: int) -> DataFrame:
    """Return the hashes of each ``item``'s n-grams of ``width`` words, excluding boilerplate."""
    lines = split(btrim("text", lit(" \t\r\n")), "\n")
    outer_lines = when(
        F.size(lines) > 2, concat_ws("\n", lines[0], element_at(lines, -1))
    )
    versions_df = items.select(
        "item", "text", explode(array("text", outer_lines)).alias("version")
    )
    ngrams_df = materialize(
        versions_df.withColumn("runs", _hash_full_shingles("version", width)).select(
            "item", xxhash64("text").alias("wording"), explode("runs").alias("run")
        )
    )
    counts_df = ngrams_df.groupBy("run").agg(count_distinct("wording").alias("holders"))
    rare_df = join_lookup(
        ngrams_df,
        counts_df.filter(col("holders") <= n_items**0.5 + 1),
        "run",
        "left_semi",
    )
    return rare_df.groupBy("item").agg(collect_set("run").alias("excerpts"))


class _ItemBlockMatcher:
    """Indexes one block of benchmark items and matches batches of texts against it."""

    def __init__(self, rows: list[Row], settings: MatchSettings):
        self._settings = settings
        self._ids = [row.item_id for row in rows]
        sizes = np.array([len(row.bag) for row in rows])
        hashes, weights = np.concatenate([row.bag for row in rows]).T.copy()
        hashes = hashes.view(np.uint64)
        self._bounds = counts_to_offsets(sizes)

        unique_hashes, first_indices, self._numbers = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        self._known = HashIndex(unique_hashes)
        self._weights = np.append(weights[first_indices], _FULL_WEIGHT)
        self._totals = np.diff(counts_to_offsets(weights)[self._bounds])
        self._lightest = {
            size: self._totals[sizes == size].min() for size in set(sizes.tolist())
        }
        fingerprints = compute_fingerprints(
            hashes, weights, self._bounds[:-1], self._bounds[1:]
        )
        self._index = HammingIndex(
            fingerprints, sizes, settings.radius, settings.index_blocks
        )
        self._telltales = {size: self._rarest(sizes == size) for size in self._lightest}

        self._prints = fingerprints
        items_by_excerpt = defaultdict(list)
        for item, row in enumerate(rows):
            for excerpt in row.excerpts or ():
                items_by_excerpt[excerpt].append(item)
        self._excerpts = HashIndex(
            np.array(list(items_by_excerpt), np.int64).view(np.uint64)
        )
        self._holders = np.array(
            [item for items in items_by_excerpt.values() for item in items], np.int32
        )
        self._holder_bounds = counts_to_offsets(
            [len(items) for items in items_by_excerpt.values()]
        )

    def _rarest(self, item_mask: np.ndarray) -> np.ndarray:
        """Build the prefix filter: sorted IDs of the rarest shingles, paired with their items.

        A window with none of an item's rarest shingles shares too little weight to match it.
        """
        pairs = []
        for item in np.flatnonzero(item_mask):
            bag = self._numbers[self._bounds[item] : self._bounds[item + 1]]
            bag = bag[np.argsort(self._weights[bag])]
            coverages = np.cumsum(self._weights[bag]) / self._totals[item]
            pairs += [
                (shingle_id, item)
                for shingle_id in bag[coverages >= self._settings.threshold]
            ]
        return np.array(sorted(pairs), np.int64).reshape(-1, 2).T.copy()

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return the best window for every matching item in each text."""
        width = self._settings.shingle_words
        words = normalize_and_split(texts)
        hashes, offsets = shingles(words, width)
        shingle_ids = self._known.find(hashes)
        text_indices = offsets_to_row_indices(offsets)
        best_matches = [{} for _ in range(len(texts))]
        for start, end, item, distance in self._candidates(
            hashes, shingle_ids, offsets
        ):
            similarity = self._similarity(shingle_ids[start:end], item)
            text_idx = text_indices[start]
            item_id = self._ids[item]
            _, best_similarity, *_ = best_matches[text_idx].get(item_id, (item_id, 0))
            if similarity >= self._settings.threshold and similarity > best_similarity:
                window = start - offsets[text_idx], end - start + width - 1
                best_matches[text_idx][item_id] = (
                    item_id,
                    similarity,
                    distance,
                    *window,
                )
        for text_idx, first_word, item in self._quotations(words):
            if (item_id := self._ids[item]) not in best_matches[text_idx]:
                start = offsets[text_idx] + first_word
                n_words = self._settings.excerpt_words
                span = slice(start, start + n_words - width + 1)
                similarity = self._similarity(shingle_ids[span], item)
                distance = self._distance(hashes[span], shingle_ids[span], item)
                best_matches[text_idx][item_id] = (
                    item_id,
                    similarity,
                    distance,
                    first_word,
                    n_words,
                )
        return pa.array(
            [list(by_item.values()) for by_item in best_matches], _MATCHES_ARROW_TYPE
        )

    def _quotations(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, first word, item index) for each excerpt match, in word order."""
        if self._settings.excerpt_words is None:
            return
        ngram_hashes, offsets = shingles(words, self._settings.excerpt_words)
        excerpt_ids = self._excerpts.find(ngram_hashes)
        positions = np.flatnonzero(excerpt_ids != self._excerpts.missing)
        for position, text_idx in zip(
            positions, np.searchsorted(offsets, positions, "right") - 1
        ):
            start, end = self._holder_bounds[
                excerpt_ids[position] : excerpt_ids[position] + 2
            ]
            for item in self._holders[start:end]:
                yield text_idx, position - offsets[text_idx], item

    def _candidates(
        self, hashes: np.ndarray, shingle_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield [window start, window end, item index, Hamming distance] for each candidate."""
        weights = self._weights[shingle_ids]
        for size, starts, ends in self._windows(
            weights * (shingle_ids != self._known.missing), offsets
        ):
            fingerprints = compute_fingerprints(hashes, weights, starts, ends)
            neighbors = self._index.search(
                fingerprints, np.full(len(fingerprints), size)
            )[:2]
            windows, items = np.hstack(
                [neighbors, self._told(size, shingle_ids, starts, ends)]
            )
            windows, items = np.divmod(
                np.unique(windows * len(self._ids) + items), len(self._ids)
            )
            distances = np.bitwise_count(fingerprints[windows] ^ self._prints[items])
            yield from np.column_stack(
                [starts[windows], ends[windows], items, distances]
            ).tolist()

    def _told(
        self, size: int, shingle_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the window and item indices of pairs that pass the prefix filter for ``size``."""
        rare_shingles, items = self._telltales[size]
        new_counts = ends - np.maximum(starts, np.append(0, ends[:-1]))
        positions = concat_ranges(ends - new_counts, new_counts)
        first_indices = np.searchsorted(rare_shingles, shingle_ids[positions])
        counts = (
            np.searchsorted(rare_shingles, shingle_ids[positions], "right")
            - first_indices
        )
        positions = np.repeat(positions, counts)
        items = items[concat_ranges(first_indices, counts)]
        first_windows = np.searchsorted(ends, positions, "right")
        window_counts = np.searchsorted(starts, positions, "right") - first_windows
        return concat_ranges(first_windows, window_counts), np.repeat(
            items, window_counts
        )

    def _windows(
        self, known_weights: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield sliding windows for each item size, pruning those that cannot meet the threshold.

        A window's overlap with all items combined is an upper bound on its overlap with any one.
        """
        prefix_sums = counts_to_offsets(known_weights)
        threshold = self._settings.threshold
        counts = np.diff(offsets)
        overlap_by_text = np.diff(prefix_sums[offsets])
        for size, min_weight in self._lightest.items():
            text_indices = np.flatnonzero(overlap_by_text / min_weight >= threshold)
            window_counts = np.maximum(counts[text_indices] - size + 1, 1)
            starts = concat_ranges(offsets[text_indices], window_counts)
            ends = np.minimum(
                starts + size, np.repeat(offsets[text_indices + 1], window_counts)
            )
            candidates = np.flatnonzero(
                (prefix_sums[ends] - prefix_sums[starts]) / min_weight >= threshold
            )
            for chunk in steps(len(candidates), 1024):
                yield size, starts[candidates[chunk]], ends[candidates[chunk]]

    def _distance(self, hashes: np.ndarray, shingle_ids: np.ndarray, item: int) -> int:
        fingerprints = compute_fingerprints(
            hashes, self._weights[shingle_ids], np.array([0]), np.array([len(hashes)])
        )
        return int(fingerprints[0] ^ self._prints[item]).bit_count()

    def _similarity(self, window: np.ndarray, item: int) -> float:
        bag = self._numbers[self._bounds[item] : self._bounds[item + 1]]
        intersection = Counter(window.tolist()) & Counter(bag.tolist())
        overlap = self._weights[list(intersection.elements())].sum()
        return overlap / (self._weights[window].sum() + self._totals[item] - overlap)
