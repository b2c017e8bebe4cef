"""From raw documents to token ids: filter, clean, deduplicate, decontaminate and encode.

Each stage takes the session, the previous stage's output, and the input table directory. Its
result is materialized as Parquet, so a failure recomputes at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, when

from rowlog.llm import toxicity
from rowlog.llm.byte_bpe import encode_texts
from rowlog.llm.decontamination import MatchSettings, drop_contaminated
from rowlog.llm.inputs import load_multilingual_vocabulary, load_training_labels
from rowlog.llm.line_dedup import remove_boilerplate
from rowlog.llm.near_duplicates import drop_near_duplicates
from rowlog.sources.tables import read_table
from rowlog.storage import materialize

# Shared by both dedup stages, so line dedup only exempts texts that near dedup will deduplicate.
_SHINGLE_WORDS, _COPY_THRESHOLD = 5, 0.8


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    labels = load_training_labels(spark, sf_dir)
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, labels))
    flagged = toxicity.apply_thresholds(
        scored, toxicity.calibrate_thresholds(scored, labels)
    )
    return flagged.filter("NOT rejected").select("document.*")


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources, and drop boilerplate-only documents.

    Exact and near duplicates across many sources are left intact so the next stage can keep one.
    """
    cleaned = remove_boilerplate(
        docs, copy_threshold=_COPY_THRESHOLD, shingle_words=_SHINGLE_WORDS
    )
    cleaned = cleaned.filter((col("n_removed") == 0) | col("text").rlike(r"\S"))
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(
        col("document.n_chars")
    )
    document = (
        col("document").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return cleaned.select(document.alias("document")).select("document.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the first in each group of exact and near duplicates."""
    return drop_near_duplicates(
        docs, shingle_words=_SHINGLE_WORDS, threshold=_COPY_THRESHOLD
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, or 13 consecutive words of one.

    Excerpts are matched because line dedup removes the inner lines of a widely leaked item.
    """
    benchmark_items = read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark_items, MatchSettings(excerpt_words=13))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and the SHA-256 digest of the decoded bytes."""
    encoded = encode_texts(
        docs, load_multilingual_vocabulary(), outputs=("token_ids", "decoded")
    )
    return encoded.select(
        "doc_id", "n_tokens", "token_ids", sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_copy),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the remaining documents' token ids."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
