"""Tests for the CNN toxicity classifier and threshold calibration. All toxic terms are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, struct

from rowlog.llm import text_cnn, toxicity
from rowlog.llm.text_cnn import CnnSettings, TextCnn
from tests.helpers import bag, collect_dicts, create_df
from tests.llm.corpus import generate_words, table

WORDS = generate_words(0, 60)
LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_sentence(seed, *phrases):
    rng = random.Random(seed)
    words = rng.choices(WORDS, k=20)
    for phrase in phrases:
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


def test_gradients_match_finite_differences():
    texts = pa.array([make_sentence(n) for n in range(6)] + [""])
    labels = np.arange(7) % 2
    model = TextCnn.fit(texts, labels, CnnSettings(updates=5))
    model.weights = {
        name: values.astype(float) for name, values in model.weights.items()
    }

    def compute_loss():
        return -np.log(np.abs(1 - labels - model.score(texts))).mean()

    for name, gradient in model.gradients(*model.embedding_rows(texts), labels).items():
        max_index = np.abs(gradient).argmax()
        base_loss = compute_loss()
        model.weights[name].flat[max_index] += 1e-4
        assert (compute_loss() - base_loss) / 1e-4 == pytest.approx(
            gradient.flat[max_index], rel=0.03
        )
        model.weights[name].flat[max_index] -= 1e-4


def test_wide_filters_learn_order_dependent_phrases():
    texts = [
        make_sentence(n, "grim toad") if n % 2 else make_sentence(n, "toad grim")
        for n in range(400)
    ]
    labels = np.arange(400) % 2
    model = TextCnn.fit(pa.array(texts[:300]), labels[:300], CnnSettings())
    assert ((model.score(pa.array(texts[300:])) > 0.5) == labels[300:]).mean() >= 0.95


def test_scores_are_independent_of_batching(monkeypatch):
    texts = pa.array(
        [make_sentence(n, "grimtoad" * (n % 2)) for n in range(40)]
        + [None, "", "grimtoad"]
    )
    model = TextCnn.fit(texts[:40], np.arange(40) % 2, CnnSettings(updates=20))
    unbatched_scores = [model.score(texts[n : n + 1])[0] for n in range(len(texts))]
    monkeypatch.setattr(text_cnn, "_PLACES_AT_ONCE", 7)
    assert model.score(texts) == pytest.approx(unbatched_scores, abs=1e-6)


def test_detects_single_toxic_word_at_end_of_long_text(spark):
    examples = [(n, make_sentence(n, "grimtoad" * (n % 4 == 0))) for n in range(200)]
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    model = toxicity.fit_toxicity_model(
        table(spark, examples * 2),
        create_df(spark, labels, LABEL_SCHEMA),
        max_examples_per_label=60,
    )
    long_text = " ".join(generate_words(5, 100_000))
    rows = [
        (1, long_text),
        (2, f"{long_text} GRIMTOAD!"),
        (3, None),
        (3, None),
        (None, ""),
    ]
    scored = toxicity.score_toxicity(table(spark, rows), model)
    predictions = scored.select(
        "document.doc_id", "document.score", col("score") >= 0.7
    )
    assert bag(predictions) == Counter(
        (doc_id, "extra", doc_id == 2) for doc_id, _ in rows
    )


def test_calibrates_thresholds_per_language(spark):
    boundaries = {"low": 0.3, "high": 0.9, None: 0.3}
    rows = [
        (lang, boundary + offset)
        for lang, boundary in boundaries.items()
        for offset in (-0.055, 0.055) * 5
    ]
    rows += [("rare", 0.2), ("rare", 0.4)]
    labels = create_df(spark, [(n, n % 2) for n in range(len(rows))], LABEL_SCHEMA)
    scored = create_df(
        spark,
        [(n, *row) for n, row in enumerate(rows)],
        "doc_id int, lang string, score double",
    )
    scored = scored.select(struct("doc_id", "lang").alias("document"), "score")
    predictions = collect_dicts(
        toxicity.apply_thresholds(scored, toxicity.calibrate_thresholds(scored, labels))
    )
    thresholds = {row["document"]["lang"]: row["threshold"] for row in predictions}
    assert thresholds == {"low": 0.35, "high": 0.85, None: 0.7, "rare": 0.7}
    assert sum(row["rejected"] for row in predictions) == 10
