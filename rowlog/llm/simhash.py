"""SimHash fingerprints of windows (Charikar, 2002), and multi-index Hamming distance search."""

from __future__ import annotations

from itertools import combinations

import numpy as np

from rowlog.llm.batches import concat_ranges


def compute_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the 64-bit SimHash of each window of weighted features.

    ``starts`` and ``ends`` must both be in ascending order. Each bit is the weighted majority of
    the features' bits. Overlapping windows share prefix sums.
    """
    new_counts = ends - np.maximum(starts, np.append(0, ends[:-1]))
    indices = concat_ranges(ends - new_counts, new_counts)
    bits = np.unpackbits(hashes[indices].view(np.uint8)).reshape(-1, 64).view(np.int8)
    sums = np.zeros((len(indices) + 1, 64), np.int32)
    np.cumsum(
        (2 * bits - 1) * weights[indices, None].astype(np.int32), axis=0, out=sums[1:]
    )
    end_offsets = np.cumsum(new_counts)
    return np.packbits(sums[end_offsets] > sums[end_offsets - (ends - starts)]).view(
        np.uint64
    )


class HammingIndex:
    """Finds every fingerprint of the same class within ``radius`` bits (Norouzi et al., 2012).

    The 64 bits are split into ``num_blocks`` blocks. Two fingerprints within the radius differ by
    at most ``radius // num_blocks`` bits in some block, so each fingerprint is indexed under all
    such variants of its blocks.
    """

    def __init__(
        self,
        fingerprints: np.ndarray,
        classes: np.ndarray,
        radius: int,
        num_blocks: int,
    ):
        if not 2 <= num_blocks <= 64:
            raise ValueError("blocks must lie between 2 and 64")
        self._prints, self._radius = fingerprints, radius
        self._edges = np.linspace(0, 64, num_blocks + 1).astype(np.uint64)
        variants = [
            keys[:, None] ^ _bit_flip_masks(int(width), radius // num_blocks)
            for keys, width in zip(
                self._block_keys(fingerprints, classes).T, np.diff(self._edges)
            )
        ]
        keys = np.hstack(variants)
        order = np.argsort(keys.ravel())
        self._keys = keys.ravel()[order]
        self._owners = (order // keys.shape[1]).astype(np.int32)

    def search(
        self, queries: np.ndarray, classes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the query index, stored fingerprint index and Hamming distance of each match."""
        keys = self._block_keys(queries, classes)
        starts = np.searchsorted(self._keys, keys.ravel())
        counts = np.searchsorted(self._keys, keys.ravel(), "right") - starts
        query_idx = np.repeat(np.arange(keys.size) // keys.shape[1], counts)
        match_idx = self._owners[concat_ranges(starts, counts)]
        in_radius = (
            np.bitwise_count(queries[query_idx] ^ self._prints[match_idx])
            <= self._radius
        )
        pairs = np.unique(
            query_idx[in_radius] * len(self._prints) + match_idx[in_radius]
        )
        query_idx, match_idx = np.divmod(pairs, max(len(self._prints), 1))
        return (
            query_idx,
            match_idx,
            np.bitwise_count(queries[query_idx] ^ self._prints[match_idx]),
        )

    def _block_keys(self, fingerprints: np.ndarray, classes: np.ndarray) -> np.ndarray:
        values = (fingerprints[:, None] >> self._edges[:-1]) & (
            (1 << np.diff(self._edges)) - 1
        )
        table_ids = classes[:, None] * 64 + np.arange(values.shape[1])
        return table_ids << 32 | values.view(np.int64)


def _bit_flip_masks(width: int, max_flips: int) -> np.ndarray:
    flips = (
        bits
        for count in range(max_flips + 1)
        for bits in combinations(range(width), count)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in flips])
