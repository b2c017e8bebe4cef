"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql.functions import lit

from tests.helpers import create_df

TEXT_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "row document score shard slot size node tile lines payload digest vector n_tokens a.b"


def generate_words(seed, count):
    """Generate a deterministic list of random words that differs for each seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghiklmnoprstuvéñ", k=rng.randint(3, 11)))
        for _ in range(count)
    ]


def edited(words, positions, prefix="changed"):
    return [
        f"{prefix}{index}" if index in positions else word
        for index, word in enumerate(words)
    ]


def table(spark, rows, schema=TEXT_SCHEMA):
    """Create a three-partition DataFrame with extra columns to expose name collisions."""
    df = create_df(spark, list(rows), schema)
    extra_columns = [
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS.split()
        if name not in df.columns
    ]
    return df.select("*", *extra_columns).repartition(3)
