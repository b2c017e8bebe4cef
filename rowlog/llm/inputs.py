"""Auxiliary inputs for the corpus jobs and the pipeline: labels and tokenizer vocabularies."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from rowlog.llm.byte_bpe import Vocabulary
from rowlog.sources.tables import read_table


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the held-out evaluation split (one third of the data)."""
    return crc32(doc_id.cast("string")) % 3 == 1


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training split of the labels, for fitting models and calibrating thresholds."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out(col("doc_id")))


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the multilingual vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    vocabulary_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocabulary_dir:
        raise ValueError(
            "name the folder of the vocabularies, or set TOKENIZER_DIR to it"
        )
    return Vocabulary.load(Path(vocabulary_dir, "byte_bpe_multi_50k.tiktoken"))
