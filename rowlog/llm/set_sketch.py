"""SetSketch (Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog", 2021).

Each register stores the log-quantized minimum of one exponential random value per element. Sketches
are merged by element-wise maximum, and the fraction of equal registers in two sketches approximates
the Jaccard similarity of their sets.
"""

from __future__ import annotations

import numpy as np

from rowlog.llm.batches import offsets_to_row_indices
from rowlog.llm.words import GOLDEN_GAMMA, mix64

# Parameters from the paper for two-byte registers.
_BASE, _RATE, _HIGHEST = 1.001, 20, 2**16 - 1
_POINTS_PER_BATCH = 2**16


def sketch(hashes: np.ndarray, offsets: np.ndarray, n_registers: int) -> np.ndarray:
    """Compute one row of registers per set of hashes. An empty set produces all zeros.

    Each element generates ascending points with exponential spacings, each assigned to a random
    register. It is pruned once its latest point exceeds every register minimum of its set, so large
    sets cost about one point per element.
    """
    minima = np.full((len(offsets) - 1, n_registers), np.inf)
    row_indices = offsets_to_row_indices(offsets)
    last_points = np.zeros(len(hashes))
    n_drawn = 0
    while len(hashes):
        batch_size = max(1, min(n_drawn, _POINTS_PER_BATCH // len(hashes)))
        counters = np.arange(n_drawn + 1, n_drawn + batch_size + 1, dtype=np.uint64)
        random_bits = mix64(hashes + counters[:, None] * GOLDEN_GAMMA)
        spacings = -np.log(
            ((random_bits >> np.uint64(20)).view(np.int64) + 0.5) / 2**44
        )
        spacings[0] += last_points
        points = spacings.cumsum(axis=0) if batch_size > 1 else spacings
        register_indices = (
            random_bits.view(np.int64) & (2**20 - 1)
        ) * n_registers >> 20
        np.minimum.at(
            minima.ravel(),
            (row_indices * n_registers + register_indices).ravel(),
            points.ravel(),
        )
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[row_indices])
        hashes = hashes[active]
        row_indices = row_indices[active]
        last_points = points[-1][active]
        n_drawn += batch_size
    register_values = np.floor(
        1 - np.log(minima / (n_registers * _RATE)) / np.log(_BASE)
    )
    return register_values.clip(0, _HIGHEST).astype("<u2")


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


def compute_band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    """Hash each band of registers to an LSH key. The key modulo ``bands`` is the band index."""
    keys = np.full(bands, GOLDEN_GAMMA)
    for values in sketches.reshape(len(sketches), bands, -1).transpose(2, 0, 1):
        keys = mix64(keys + values)
    return (keys >> np.uint64(2)).view(np.int64) // bands * bands + np.arange(bands)


class JointLikelihood:
    """Jaccard similarity estimator for pairs of sketches with known set cardinalities.

    Uses the number of registers in which each side is greater, which is more informative than the
    number of equal registers alone. The base is close enough to 1 for the paper's limit formulas.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ):
        self._registers = left.shape[1]
        self._greater = (left > right).sum(axis=1, dtype=np.int32)
        self._less = (left < right).sum(axis=1, dtype=np.int32)
        self._share = left_size / (left_size + right_size)
        self._highest = np.minimum(left_size, right_size) / np.maximum(
            left_size, right_size
        )

    def estimate(self) -> np.ndarray:
        """Return the maximum likelihood estimate of the Jaccard similarity."""
        u, v = self._share, 1 - self._share
        left = u * u * (self._registers - self._greater)
        right = v * v * (self._registers - self._less)
        root = np.sqrt(
            (left - right) ** 2 + 4 * (u * v) ** 2 * self._greater * self._less
        )
        return (left + right - root) / (2 * self._registers * u * v)

    def may_reach(self, threshold: float, std_devs: float = 5) -> np.ndarray:
        """Return False only where set sizes or a likelihood-ratio test rule out ``threshold``."""
        estimate = self.estimate()
        test_statistic = 2 * (
            self._log_likelihood(estimate) - self._log_likelihood(threshold)
        )
        return (self._highest >= threshold) & (
            (estimate >= threshold) | (test_statistic <= std_devs**2)
        )

    def _log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        u, v = self._share, 1 - self._share
        counts = self._greater, self._less, self._registers - self._greater - self._less
        probabilities = u - v * similarity, v - u * similarity, similarity
        return sum(
            n * np.log(np.maximum(p, 1e-12)) for n, p in zip(counts, probabilities)
        )
