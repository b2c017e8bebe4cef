"""Jobs that run the corpus operators on the stored tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from rowlog.llm import sharding, top_k, toxicity, warc
from rowlog.llm.byte_bpe import encode_texts
from rowlog.llm.decontamination import find_contamination
from rowlog.llm.inputs import (
    is_held_out,
    load_multilingual_vocabulary,
    load_training_labels,
)
from rowlog.llm.licence_scan import scan_licences
from rowlog.llm.licence_templates import MENTION_TEMPLATES, NOTICE_TEMPLATES
from rowlog.llm.line_dedup import remove_boilerplate
from rowlog.llm.near_duplicates import find_near_duplicates
from rowlog.llm.secret_scan import BASE_RULES, scan_secrets
from rowlog.sources.tables import read_table
from rowlog.storage import materialize


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read each one back through the index to verify it.

    Returns the size and digest of each page's retrieved payload, and its record type: either a
    response, or a revisit that refers to the page with the same payload and the largest ID.
    """
    pages = read_table(spark, data_dir, "pages")
    return warc.read_archive(pages, warc.write_archive(pages, output_dir)).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 2, threshold: float = 0.8
) -> DataFrame:
    """Cluster exact and near duplicates, and flag one document per cluster to keep."""
    documents = read_table(spark, data_dir, "documents")
    return find_near_duplicates(
        documents, shingle_words=shingle_words, threshold=threshold
    )


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    query_every: int = 50,
    scale: int = 256,
) -> DataFrame:
    """Find the exact top-k matches for sampled embeddings, as ground truth for ANN indexes.

    Rows whose ID is a multiple of ``query_every`` are queries; each is compared to all other rows.
    """
    vectors = top_k.quantize(read_table(spark, data_dir, "embeddings"), scale)
    return top_k.top_k(vectors.filter(col("vec_id") % query_every == 0), vectors, k)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity classifier on two thirds of the labels, and score every document.

    ``held_out`` flags the third excluded from training. ``predicted`` applies the default
    threshold to all languages, while ``rejected`` applies the ``threshold`` calibrated for the
    document's language.
    """
    documents = read_table(spark, data_dir, "documents")
    labels = load_training_labels(spark, data_dir)
    scored_df = toxicity.score_toxicity(
        documents, toxicity.fit_toxicity_model(documents, labels)
    )
    scored_df = materialize(
        scored_df.withColumn("document", struct("document.doc_id", "document.lang"))
    )
    return toxicity.apply_thresholds(
        scored_df, toxicity.calibrate_thresholds(scored_df, labels)
    ).select(
        "document.doc_id",
        is_held_out(col("document.doc_id")).alias("held_out"),
        "score",
        (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for credentials, and count those classified as live or example.

    Each document is treated as a repository, and its source as the owner. ``spans`` lists all
    findings as ``kind:start:end``; ``base_sha256`` is that list's digest for the three base rules.
    """
    documents = read_table(spark, data_dir, "documents")
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def count_findings(field: str, value: str) -> Column:
        return size(filter_findings(field, value)).cast("long").alias(f"n_{value}")

    def format_spans(findings: Column) -> Column:
        spans = transform(findings, lambda x: concat_ws(":", x.kind, x.start, x.end))
        return array_join(spans, ",")

    return scan_secrets(
        documents, repository_column="doc_id", owner_column="source"
    ).select(
        "doc_id",
        *[count_findings("kind", kind) for kind in base_kinds],
        sha2(format_spans(filter_findings("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
        count_findings("verdict", "live"),
        count_findings("verdict", "example"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List contaminated documents with the matching benchmark item and its position."""
    documents, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, items)


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licences that it mentions or grants.

    The base columns cover name-only mentions of the MIT, Apache and GNU licences; ``labels`` also
    includes detected licence notices, and ``score`` is the highest match score.
    """
    scanned_df = scan_licences(
        read_table(spark, data_dir, "documents"), MENTION_TEMPLATES + NOTICE_TEMPLATES
    )
    base_matches = F.filter(
        "matches", lambda match: match.template < len(MENTION_TEMPLATES)
    )

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches.label)), ",")

    return scanned_df.select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches.first_word).alias("first_word"),
        array_max(base_matches.first_word).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def boilerplate_removal(
    spark: SparkSession, data_dir: str, min_sites: int = 5
) -> DataFrame:
    """Remove boilerplate lines, defined as those that occur in at least ``min_sites`` sources."""
    cleaned_df = remove_boilerplate(
        read_table(spark, data_dir, "documents"), min_sites=min_sites
    )
    return cleaned_df.select("document.doc_id", "n_lines", "n_removed", "text")


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign documents to shards balanced by byte size, co-locating exact duplicates.

    A document's size is the byte length of its text plus one byte for a separator.
    """
    documents = read_table(spark, data_dir, "documents")
    text = coalesce("text", lit(""))
    sizes_df = documents.select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    duplicate_links = sharding.link_exact_duplicates(documents)
    return sharding.assign_shards(
        sizes_df, duplicate_links, shards, size_column="size"
    ).select(
        "document.*",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests for comparing results across runs."""
    documents = read_table(spark, data_dir, "documents")
    vocabulary = load_multilingual_vocabulary(tokenizer_dir)
    return encode_texts(
        documents, vocabulary, outputs=("packed_ids", "decoded")
    ).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
