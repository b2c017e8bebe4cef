"""A small convolutional text classifier in NumPy (Kim, 2014).

A word's vector is the sum of two hashed embeddings, one for the word and one for its stem. Filters
of several widths are convolved over the whole text, max-pooled, and fed to a logistic output unit.
Max pooling lets a single sentence determine the score regardless of text length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rowlog.llm.batches import counts_to_offsets, concat_ranges, iter_slices, steps
from rowlog.llm.words import HashIndex, distinct, mix64, normalize_and_split

_STEM_BYTES = 4
_PLACES_AT_ONCE = 2**13


@dataclass(frozen=True)
class CnnSettings:
    """Architecture and training hyperparameters.

    ``features`` caps the size of the embedding table. ``label_noise`` is the expected fraction of
    incorrect labels, which keeps the model from overfitting to mislabelled texts.
    """

    features: int = 2**16
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    updates: int = 300
    batch_size: int = 48
    learning_rate: float = 0.04
    word_dropout: float = 0.15
    label_noise: float = 0.1
    seed: int = 0


class TextCnn:
    """Scores texts between 0 and 1. Out-of-vocabulary features map to the zero vector."""

    def __init__(
        self, features: np.ndarray, evidence: np.ndarray, settings: CnnSettings
    ):
        rng = np.random.default_rng(settings.seed)
        dimensions = settings.dimensions
        widths = np.repeat(settings.widths, settings.filters_per_width)
        self._index = HashIndex(features)
        self._reach = max(settings.widths)
        # Narrow filters are stored at the maximum width, with the extra taps masked to zero.
        self._taps = np.repeat(
            np.arange(self._reach) < widths[:, None], dimensions, axis=1
        )

        embeddings = rng.normal(0, 0.02, (len(features) + 1, dimensions))
        # Spread features across dimensions, so several predictive words activate more filters.
        embeddings[np.arange(len(features)), np.arange(len(features)) % dimensions] = (
            evidence
        )
        embeddings[-1] = 0
        filters = rng.normal(0, 0.1, self._taps.shape) * self._taps
        filters[np.arange(len(widths)), np.arange(len(widths)) % dimensions] = 1
        self.weights = {
            "embeddings": embeddings.astype(np.float32),
            "filters": filters.astype(np.float32),
            "filter_bias": np.zeros(len(widths), np.float32),
            "output": np.full(len(widths), 1.5 * dimensions / len(widths), np.float32),
            "output_bias": np.full(1, -2, np.float32),
        }

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray, settings: CnnSettings) -> TextCnn:
        """Train on texts with labels 0 and 1, using backpropagation with Adam."""
        model = cls(*_select_features(texts, labels, settings.features), settings)
        examples = [
            rows
            for chunk in iter_slices(texts)
            for rows in model._rows_by_text(texts[chunk])
        ]
        rng = np.random.default_rng(settings.seed)
        optimizer = _Adam(model.weights)
        for step in range(settings.updates if examples else 0):
            batch_idx = rng.permutation(len(examples))[: settings.batch_size]
            rows = np.concatenate([examples[i] for i in batch_idx])
            rows[rng.random(rows.shape) < settings.word_dropout] = model._index.missing
            offsets = counts_to_offsets([len(examples[i]) for i in batch_idx])
            learning_rate = settings.learning_rate * (1 - step / settings.updates)
            gradients = model.gradients(
                rows, offsets, labels[batch_idx], settings.label_noise
            )
            optimizer.step(gradients, learning_rate)
        return model

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text. A null text is treated as empty."""
        rows, offsets = self._padded(*self.embedding_rows(texts))
        max_activations = np.full((len(self._taps), len(texts)), -np.inf, np.float32)
        for chunk in steps(offsets[-1], _PLACES_AT_ONCE):
            activations = self.weights["filters"] @ self._windows(rows, chunk).T
            first_text = np.searchsorted(offsets, chunk.start, "right") - 1
            starts = (
                offsets[first_text : np.searchsorted(offsets[:-1], chunk.stop)]
                - chunk.start
            )
            maxima = max_activations[:, first_text : first_text + len(starts)]
            np.maximum(
                maxima,
                np.maximum.reduceat(activations, starts.clip(0), axis=1),
                out=maxima,
            )
        return self._decide(max_activations.T)[1]

    def embedding_rows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's two row indices in the embedding table, as a ragged array."""
        features, offsets = _extract_features(texts)
        return self._index.find(features.ravel()).reshape(-1, 2), offsets

    def gradients(
        self,
        rows: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        label_noise: float = 0,
    ) -> dict[str, np.ndarray]:
        """Compute the mean log loss gradients, which flow only through each filter's max window."""
        rows, offsets = self._padded(rows, offsets)
        filters = self.weights["filters"]
        windows = self._windows(rows, slice(0, offsets[-1]))
        activations = filters @ windows.T
        max_idx = np.array(
            [
                a + activations[:, a:b].argmax(axis=1)
                for a, b in zip(offsets, offsets[1:])
            ]
        )
        pooled, scores = self._decide(activations[np.arange(len(filters)), max_idx])

        prior = np.abs(labels - label_noise)
        soft_labels = (
            scores * prior / (scores * prior + (1 - scores) * (1 - prior) + 1e-12)
        )
        logit_grads = (scores - soft_labels) / len(labels)
        pooled_grads = logit_grads[:, None] * self.weights["output"] * (pooled > 0)
        taps = filters.reshape(len(filters), self._reach, 1, -1)
        window_grads = pooled_grads[:, :, None, None, None] * taps
        embedding_grads = np.zeros_like(self.weights["embeddings"])
        np.add.at(
            embedding_grads,
            rows[max_idx[:, :, None] + np.arange(self._reach)],
            window_grads,
        )
        embedding_grads[self._index.missing] = 0
        return {
            "embeddings": embedding_grads,
            "filters": np.einsum("tf,tfw->fw", pooled_grads, windows[max_idx])
            * self._taps,
            "filter_bias": pooled_grads.sum(axis=0),
            "output": logit_grads @ pooled,
            "output_bias": logit_grads.sum(keepdims=True),
        }

    def _rows_by_text(self, texts: pa.Array) -> list[np.ndarray]:
        rows, offsets = self.embedding_rows(texts)
        return np.split(rows, offsets[1:-1])

    def _padded(
        self, rows: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Left-pad each text, so that no window spans two texts and every text has a window."""
        counts = np.diff(offsets)
        offsets = counts_to_offsets(counts + self._reach)
        padded = np.full(
            (offsets[-1] + self._reach - 1, 2), self._index.missing, np.int32
        )
        padded[concat_ranges(offsets[:-1] + self._reach, counts)] = rows
        return padded, offsets

    def _windows(self, rows: np.ndarray, positions: slice) -> np.ndarray:
        words, stems = rows[positions.start : positions.stop + self._reach - 1].T
        embeddings = self.weights["embeddings"]
        vectors = embeddings.take(words, axis=0) + embeddings.take(stems, axis=0)
        num_windows = len(vectors) - self._reach + 1
        return np.hstack(
            [vectors[tap : tap + num_windows] for tap in range(self._reach)]
        )

    def _decide(self, max_activations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(max_activations + self.weights["filter_bias"], 0).astype(
            np.float64
        )
        logits = pooled @ self.weights["output"] + self.weights["output_bias"]
        return pooled, (1 + np.tanh(logits / 2)) / 2


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = normalize_and_split(texts)
    return (
        np.stack([words.hashes(), mix64(words.hashes(_STEM_BYTES))], axis=1),
        words.bounds,
    )


def _select_features(
    texts: pa.Array, labels: np.ndarray, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features to embed and each one's evidence for label 1, from 0 to 1.

    Max pooling passes a gradient to one window in hundreds, so a rare predictive word might never
    get one. One dimension of its embedding is therefore initialized to this evidence.
    """
    all_features = [np.zeros(0, np.uint64)]
    positive_features = [np.zeros(0, np.uint64)]
    for chunk in iter_slices(texts):
        features, offsets = _extract_features(texts[chunk])
        features, offsets = distinct(features.ravel(), 2 * offsets)
        all_features.append(features)
        positive_features.append(
            features[np.repeat(labels[chunk] == 1, np.diff(offsets))]
        )
    features, doc_freq = np.unique(np.concatenate(all_features), return_counts=True)
    positive_freq = np.bincount(
        features.searchsorted(np.sort(np.concatenate(positive_features))),
        None,
        len(doc_freq),
    )

    base_rate = (labels.sum() + 1) / (len(labels) + 2)
    rate = (positive_freq + base_rate) / (doc_freq + 1)
    log_odds = positive_freq * np.log(rate / base_rate) + (
        doc_freq - positive_freq
    ) * np.log((1 - rate) / (1 - base_rate))
    # Few features are predictive, so 50% confidence requires odds of about 150 to 1.
    confidence = (1 + np.tanh((log_odds - 5) / 2)) / 2
    evidence = confidence * np.maximum((rate - base_rate) / (1 - base_rate), 0) ** 2
    selected = np.lexsort((-doc_freq, -evidence.round(1)))[
        : min(max_features, np.count_nonzero(doc_freq > 1))
    ]
    return features[selected], evidence[selected]


class _Adam:
    """Adam with one second-moment estimate per array, to avoid overfitting to rare features."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._scales = dict.fromkeys(weights, 0.0)

    def step(self, gradients: dict[str, np.ndarray], rate: float) -> None:
        self._steps += 1
        rate *= np.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._scales[name] += 0.01 * (
                float(np.abs(gradient).max()) ** 2 - self._scales[name]
            )
            step_size = float(rate / (np.sqrt(self._scales[name]) + 1e-8))
            self._weights[name] -= step_size * self._means[name]
