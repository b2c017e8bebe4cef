"""Toxicity scoring with a convolutional classifier and per-language thresholds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    least,
    lit,
    octet_length,
    sequence,
    struct,
    transform,
    xxhash64,
)

from rowlog.llm.frames import join_lookup, column, select_id_and_text, make_text_udf
from rowlog.llm.text_cnn import CnnSettings, TextCnn
from rowlog.storage import materialize

DEFAULT_THRESHOLD = 0.7

_THRESHOLD_STEPS = 100


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples_per_label: int = 5000,
    max_example_bytes: int = 2**17,
    max_bytes_per_label: int = 16 * 2**20,
    settings: CnnSettings = CnnSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> TextCnn:
    """Fit the classifier on a bounded, deterministic sample of the labelled documents' full texts.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). For each label, the sample takes at most
    ``max_examples_per_label`` random texts of up to ``max_example_bytes``, dropping the longest if
    their total size exceeds ``max_bytes_per_label``. Identical texts are deduplicated and take
    their majority label. Null labels are ignored, and an id with both labels is treated as toxic.
    With no training examples, every text gets the same low score.
    """
    texts = select_id_and_text(documents, id_column, text_column).fillna("", "text")
    texts = texts.withColumn("draw", xxhash64("text"))
    sizes = texts.select("doc_id", "draw", octet_length("text").alias("size"))
    labelled = materialize(
        sizes.filter(col("size") <= max_example_bytes)
        .join(_deduplicate_labels(labels), "doc_id")
        .groupBy("draw", "size")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.round(avg("toxic")).cast("int").alias("toxic"),
        )
    )
    non_toxic, toxic = (
        labelled.filter(col("toxic") == label)
        .orderBy("draw")
        .limit(max_examples_per_label)
        for label in (0, 1)
    )
    size_window = Window.partitionBy("toxic").orderBy("size", "draw")
    sample = (
        non_toxic.union(toxic)
        .withColumn("total", F.sum("size").over(size_window))
        .filter(col("total") <= max_bytes_per_label)
    )
    examples = (
        texts.join(broadcast(sample), ["doc_id", "draw"])
        .select("draw", "text", "toxic")
        .distinct()
        .toArrow()
        .sort_by("draw")
    )
    return TextCnn.fit(
        examples["text"].combine_chunks(), np.array(examples["toxic"]), settings
    )


def score_toxicity(
    documents: DataFrame, model: TextCnn, text_column: str = "text"
) -> DataFrame:
    """Return each input row as a ``document`` struct, with its toxicity ``score`` from 0 to 1.

    The struct avoids column name collisions. The score depends only on the document's full text.
    A null text is treated as empty.
    """
    score_udf = make_text_udf(lambda texts: pa.array(model.score(texts)), "double")
    return documents.select(
        struct("*").alias("document"),
        score_udf(column(text_column).cast("string")).alias("score"),
    )


def calibrate_thresholds(
    scored: DataFrame,
    labels: DataFrame,
    *,
    min_examples: int = 5,
    id_column: str = "doc_id",
    language_column: str = "lang",
) -> DataFrame:
    """Return the ``threshold`` per ``language`` that misclassifies the fewest labelled documents.

    Ties go to the threshold closest to the default. Null languages and languages with fewer than
    ``min_examples`` of either label are omitted.
    """
    score_bin = least(floor(col("score") * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS - 1))
    histograms = (
        scored.select(
            _document_field(id_column).alias("doc_id"),
            _document_field(language_column).alias("language"),
            "score",
        )
        .dropna()
        .join(_deduplicate_labels(labels), "doc_id")
        .groupBy("language", "toxic", score_bin.alias("step"))
        .agg(count("*").alias("n"))
        .groupBy("language")
        .agg(
            collect_list(struct("toxic", "step", "n")).alias("cells"),
            F.sum(col("n") * col("toxic")).alias("toxic"),
            F.sum("n").alias("all"),
        )
        .filter(least("toxic", col("all") - col("toxic")) >= min_examples)
    )

    def evaluate_cutoff(cutoff: Column) -> Column:
        misclassified = F.filter(
            "cells", lambda cell: (cell.step >= cutoff) != (cell.toxic == 1)
        )
        errors = aggregate(
            misclassified, lit(0).cast("long"), lambda acc, cell: acc + cell.n
        )
        threshold = cutoff / _THRESHOLD_STEPS
        return struct(
            errors, F.abs(threshold - DEFAULT_THRESHOLD), threshold.alias("threshold")
        )

    best = array_min(
        transform(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)), evaluate_cutoff)
    )
    return histograms.select("language", best["threshold"].alias("threshold"))


def apply_thresholds(
    scored: DataFrame, thresholds: DataFrame, language_column: str = "lang"
) -> DataFrame:
    """Add each row's per-language ``threshold`` (or the default) and a ``rejected`` flag."""
    with_language = scored.withColumn("language", _document_field(language_column))
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    return join_lookup(with_language, thresholds, "language", "left").select(
        "document",
        "score",
        threshold.alias("threshold"),
        (col("score") >= threshold).alias("rejected"),
    )


def _document_field(name: str) -> Column:
    return col("document")[name]


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
