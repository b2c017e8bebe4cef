"""Exact top-k inner product search, using histogram-based selection instead of sorting scores.

Each pass scores all candidate partitions against one block of queries. Tasks build a histogram of
the scores in each query's current interval, Spark sums the histograms, and the interval narrows to
the bin that contains the k-th score. Once that score is known, a final pass keeps the candidates at
or above it. Only bin counts and selected candidates are shuffled, never vectors or the full scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    floor,
    get,
    lit,
    row_number,
    sqrt,
    transform,
    when,
)

from rowlog.llm.batches import concat_ranges, steps
from rowlog.llm.frames import column, iter_row_blocks
from rowlog.session import create_local_dataframe
from rowlog.storage import materialize

_TOP_K_SCHEMA = "query_id bigint, vec_id bigint, score bigint"

# Intervals stay within this bound, so that their widths fit in 64 bits too.
_MAX_SCORE_BOUND = 2.0**62 - 2**10
_SCORES_PER_BATCH = 2**17


def quantize(
    embeddings: DataFrame,
    scale: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``vec_id`` and ``vector``, with each component x quantized to ``floor(scale * x)``.

    Integer scores do not depend on summation order, so ties are exact. Components that are not
    finite, or that overflow a long, become null.
    """

    def quantize_component(component):
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    vector = transform(column(vector_column), quantize_component)
    return embeddings.select(column(id_column).alias("vec_id"), vector.alias("vector"))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    exclude_self: bool = True,
    bins: int = 512,
    query_block: int = 4096,
) -> DataFrame:
    """Return the top ``k`` candidates per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to the
    smaller id, and a query with fewer than ``k`` candidates gets all of them. With
    ``exclude_self``, a query never matches a row with its own id. At most ``query_block`` queries
    are broadcast at a time.

    Rows with a null id, vector or component are dropped. Scores are exact up to 2**62, so quantize
    with a scale that keeps them below that. Shorter vectors are zero-padded. Candidates are not
    deduplicated; queries are deduplicated by id, keeping the greatest vector.
    """
    if k < 1 or bins < 2:
        raise ValueError("k must be at least 1, and bins at least 2")
    # Materialize the candidates once, because every pass reads them.
    candidates = materialize(_select_valid_vectors(candidates))
    unique_queries = (
        _select_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    max_norm = candidates.agg(sqrt(F.max("squared_length"))).first()[0]
    candidates = candidates.drop("squared_length")

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    results = [
        create_local_dataframe(
            candidates.sparkSession, [], f"{_TOP_K_SCHEMA}, rank int"
        )
    ]
    for rows in (
        iter_row_blocks(unique_queries, query_block) if max_norm is not None else ()
    ):
        block = _QueryBlock.start(rows, k, max_norm, exclude_self)
        while (block.low < block.high).any():
            _narrow_score_intervals(block, candidates, bins)
        ranked = _select_top_candidates(block, candidates, k).withColumn(
            "rank", row_number().over(rank_window)
        )
        # Materialize each block's result so that its queries can be released.
        results.append(materialize(ranked.filter(col("rank") <= k)))
    return reduce(DataFrame.union, results).select(
        "query_id", "rank", "vec_id", "score"
    )


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    squared_length = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return vectors.select(
        col("vec_id").cast("long"),
        col("vector").cast("array<bigint>"),
        squared_length.alias("squared_length"),
    ).dropna()


@dataclass
class _QueryBlock:
    """A block of queries. Each query's k-th score is the ``wanted``-th highest in its interval."""

    ids: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    wanted: np.ndarray
    exclude_self: bool

    @classmethod
    def start(
        cls, rows: list[Row], k: int, max_norm: float, exclude_self: bool
    ) -> _QueryBlock:
        lists = pa.array([row.vector for row in rows], pa.list_(pa.int64()))
        int_vectors = _to_matrix(lists, max(len(row.vector) for row in rows), np.int64)
        bounds = np.ceil(np.linalg.norm(int_vectors, axis=1) * max_norm * (1 + 1e-9))
        bounds = bounds.clip(max=_MAX_SCORE_BOUND).astype(np.int64)
        # Doubles multiply much faster, and are exact as long as every sum stays below 2**53.
        vectors = (
            int_vectors.astype(np.float64) if bounds.max() < 2**53 else int_vectors
        )
        ids = np.array([row.vec_id for row in rows])
        return cls(ids, vectors, -bounds, bounds, np.full(len(rows), k), exclude_self)

    def bin_shifts(self, bins: int) -> np.ndarray:
        """Return log2 of each query's bin width, which is always a power of two."""
        return np.array(
            [(span // bins).bit_length() for span in (self.high - self.low).tolist()]
        )

    def scores_from(
        self, min_scores: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[np.ndarray]:
        """Yield stacked query indices, candidate ids and scores, for scores >= ``min_scores``.

        The caller may raise ``min_scores`` in place between chunks.
        """
        for batch in batches:
            for chunk in steps(
                len(batch), math.ceil(_SCORES_PER_BATCH / len(self.ids))
            ):
                ids = batch["vec_id"][chunk].to_numpy()
                vectors = _to_matrix(
                    batch["vector"][chunk], self.vectors.shape[1], self.vectors.dtype
                )
                scores = self.vectors @ vectors.T
                flat_idx = np.flatnonzero(
                    scores >= min_scores.astype(scores.dtype)[:, None]
                )
                query_idx, candidate_idx = np.divmod(flat_idx, len(ids))
                matches = np.stack(
                    [
                        query_idx,
                        ids[candidate_idx],
                        scores.take(flat_idx).astype(np.int64),
                    ]
                )
                yield (
                    matches[:, self.ids[query_idx] != matches[1]]
                    if self.exclude_self
                    else matches
                )


def _to_matrix(lists: pa.ListArray, width: int, dtype: np.dtype) -> np.ndarray:
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), max(width, lengths.max())), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix[:, :width]


def _narrow_score_intervals(
    block: _QueryBlock, candidates: DataFrame, bins: int
) -> None:
    """Narrow each query's interval to the global histogram bin that contains its k-th score."""

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shifts = block.bin_shifts(bins)
        counts = np.zeros((len(block.ids), bins), np.int64)
        min_scores = block.low.copy()
        lowest_bins = (block.high - block.low) >> shifts

        def count_needed_bins() -> np.ndarray:
            # The k-th score seen so far in this partition is a lower bound on the global one.
            return (counts.cumsum(axis=1) < block.wanted[:, None]).sum(axis=1) + 1

        for num_chunks, (query_idx, _, scores) in enumerate(
            block.scores_from(min_scores, batches), 1
        ):
            bin_idx = (block.high[query_idx] - scores) >> shifts[query_idx]
            np.add.at(counts.ravel(), (query_idx * bins + bin_idx)[bin_idx >= 0], 1)
            # The lower bounds level off over time, so update them only after 1, 2, 4, ... chunks.
            if num_chunks.bit_count() == 1:
                needed_bins = count_needed_bins()
                np.copyto(
                    min_scores,
                    block.high - (needed_bins << shifts) + 1,
                    where=needed_bins <= lowest_bins,
                )
        is_needed = (counts > 0) & (np.arange(bins) < count_needed_bins()[:, None])
        yield pa.record_batch(
            [*np.nonzero(is_needed), counts[is_needed]], ["query", "depth", "n"]
        )

    bin_window = Window.partitionBy("query").orderBy("depth")
    count_above = F.sum("n").over(bin_window) - col("n")
    target_rank = get(lit(block.wanted), col("query").cast("int"))
    selected_bins = (
        candidates.mapInArrow(build_histograms, "query bigint, depth bigint, n bigint")
        .groupBy("query", "depth")
        .agg(F.sum("n").alias("n"))
        .withColumn("above", count_above)
        .filter(col("above") < target_rank)
        .groupBy("query")
        .agg(F.max("depth"), F.max("above"))
        .toArrow()
    )

    query_idx, bin_idx, skipped_counts = (
        values.to_numpy() for values in selected_bins.columns
    )
    widths = 1 << block.bin_shifts(bins)
    block.high[query_idx] -= bin_idx * widths[query_idx]
    block.wanted[query_idx] -= skipped_counts
    block.low = np.maximum(block.low, block.high - widths + 1)


def _select_top_candidates(
    block: _QueryBlock, candidates: DataFrame, k: int
) -> DataFrame:
    """Select candidates at or above the k-th score: at most k per query and task, even on ties."""

    def partition_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = [np.zeros((3, 0), np.int64)]
        buffer_size = 0
        for matches in block.scores_from(block.low, batches):
            buffer.append(matches)
            buffer_size += matches.shape[1] + 1
            if buffer_size > _SCORES_PER_BATCH:
                buffer = [_take_top_k(np.hstack(buffer), k)]
                buffer_size = 0
        query_idx, ids, scores = _take_top_k(np.hstack(buffer), k)
        yield pa.record_batch(
            {"query_id": block.ids[query_idx], "vec_id": ids, "score": scores}
        )

    return candidates.mapInArrow(partition_top_k, _TOP_K_SCHEMA)


def _take_top_k(matches: np.ndarray, k: int) -> np.ndarray:
    query_idx, ids, scores = matches
    counts = np.bincount(query_idx)
    return matches[
        :, np.lexsort((ids, -scores, query_idx))[concat_ranges(0 * counts, counts) < k]
    ]
