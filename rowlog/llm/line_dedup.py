"""Remove boilerplate lines shared by many distinct sites, using only built-in Spark functions.

Counting distinct sites rather than occurrences preserves lines repeated heavily on a single site.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    crc32,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from rowlog.llm.frames import join_lookup, column
from rowlog.llm.reprints import find_cross_site_duplicates
from rowlog.storage import materialize

# Estimates within this many standard errors of the threshold fall back to an exact count.
_MARGIN_STD_DEVS = 6


def build_site_sketches(
    documents: DataFrame,
    *,
    precision: int = 12,
    text_column: str = "text",
    site_column: str = "source",
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of sites per ``line_hash``, with ``2**precision`` registers.

    Partial aggregation limits even a very common line to one bounded-size row per task. Sketches
    from multiple crawls can be merged with ``hll_union_agg``.
    """
    occurrences = _extract_line_occurrences(documents, text_column, site_column)
    return occurrences.groupBy("line_hash").agg(
        hll_sketch_agg("site", precision).alias("sketch")
    )


def find_boilerplate(
    documents: DataFrame,
    *,
    min_sites: int = 5,
    precision: int = 12,
    text_column: str = "text",
    site_column: str = "source",
) -> DataFrame:
    """Return ``line_hash``, ``n_sites`` and ``is_exact`` for lines on at least ``min_sites`` sites.

    Lines whose estimate is within the error margin of the threshold are counted exactly. Each has
    roughly ``min_sites`` sites, so the exact count is also bounded.
    """
    margin = math.ceil(_MARGIN_STD_DEVS * 1.04 / math.sqrt(2**precision) * min_sites)
    sketches = build_site_sketches(
        documents, precision=precision, text_column=text_column, site_column=site_column
    )
    estimates = sketches.select(
        "line_hash", hll_sketch_estimate("sketch").alias("n_sites")
    )
    candidates = materialize(estimates.filter(col("n_sites") >= min_sites - margin))
    above_margin = col("n_sites") > min_sites + margin
    line_sites = _extract_line_occurrences(
        documents, text_column, site_column
    ).distinct()
    # Aggregating directly after the join would prevent Spark from splitting skewed partitions.
    exact_counts = (
        materialize(
            line_sites.join(candidates.filter(~above_margin), "line_hash", "left_semi")
        )
        .groupBy("line_hash")
        .agg(count("*").alias("n_sites"), lit(True).alias("is_exact"))
        .filter(col("n_sites") >= min_sites)
    )
    return exact_counts.union(
        candidates.filter(above_margin).withColumn("is_exact", lit(False))
    )


def remove_boilerplate(
    documents: DataFrame,
    *,
    min_sites: int = 5,
    precision: int = 12,
    copy_threshold: float | None = None,
    shingle_words: int = 5,
    text_column: str = "text",
    site_column: str = "source",
) -> DataFrame:
    """Remove all occurrences of lines that appear on at least ``min_sites`` sites.

    Returns one row per input row with ``document`` (the original row, nested to avoid column name
    collisions), the cleaned ``text``, ``n_lines`` and ``n_removed``. Lines are split on line feeds
    and compared by a 64-bit hash, ignoring surrounding whitespace. Remaining lines keep their exact
    bytes and order.

    A widely syndicated article consists entirely of such lines and would be removed from the
    corpus. If ``copy_threshold`` is set, a text is left intact when it and its duplicates, among
    the texts that would lose lines, span at least ``min_sites`` sites. Near-duplicate removal with
    the same threshold and ``shingle_words`` then keeps one of them. Boilerplate is removed from all
    other texts regardless of length.

    Blank lines are always kept. Null text stays null, and both null and empty text have zero lines.
    Rows with a null site count as a single site. Duplicate rows are cleaned identically and do not
    increase the site count.
    """
    boilerplate = find_boilerplate(
        documents,
        min_sites=min_sites,
        precision=precision,
        text_column=text_column,
        site_column=site_column,
    )
    text = column(text_column)
    # Identical texts lose the same lines, so the join key is derived from content rather than ids.
    text_key = struct(
        xxhash64(text).alias("high"),
        crc32(text).alias("low"),
        length(text).alias("chars"),
    )
    keyed_docs = documents.select(
        text_key.alias("text_key"), struct("*").alias("document")
    )
    lines = split(col("document")[text_column], "\n")
    numbered_lines = keyed_docs.select(
        "text_key", posexplode(lines).alias("line_no", "line")
    )
    hashed_lines = numbered_lines.select("text_key", "line_no", _hash_line(col("line")))
    removals = (
        join_lookup(
            hashed_lines, boilerplate.select("line_hash"), "line_hash", "left_semi"
        )
        .groupBy("text_key")
        .agg(collect_set("line_no").alias("removed"))
    )
    if copy_threshold is not None:
        removals = materialize(removals)
        texts = documents.select(
            text_key.alias("text_key"), text.alias("text"), _hash_site(site_column)
        )
        cross_site_duplicates = find_cross_site_duplicates(
            texts.join(removals, "text_key", "left_semi"),
            min_sites=min_sites,
            shingle_words=shingle_words,
            threshold=copy_threshold,
        )
        removals = join_lookup(removals, cross_site_duplicates, "text_key", "left_anti")

    original_text = col("document")[text_column]
    removed_indices = col("removed")

    def rebuild_text(text_lines: Column) -> Column:
        kept_indices = array_except(
            sequence(lit(0), size(text_lines) - 1), removed_indices
        )
        return array_join(transform(kept_indices, lambda i: get(text_lines, i)), "\n")

    # Bind the lines to a lambda variable via a one-element array to avoid re-splitting per line.
    cleaned_text = transform(array(lines), rebuild_text)[0]
    return join_lookup(keyed_docs, removals, "text_key", "left").select(
        "document",
        when(removed_indices.isNull(), original_text)
        .otherwise(cleaned_text)
        .alias("text"),
        when(original_text != "", size(lines)).otherwise(0).alias("n_lines"),
        coalesce(array_size(removed_indices), lit(0)).alias("n_removed"),
    )


def _extract_line_occurrences(
    documents: DataFrame, text_column: str, site_column: str
) -> DataFrame:
    lines = documents.select(
        _hash_site(site_column),
        explode(split(column(text_column), "\n")).alias("line"),
    )
    return lines.filter(_trim_line(col("line")) != "").select(
        _hash_line(col("line")), "site"
    )


def _hash_site(site_column: str) -> Column:
    return xxhash64(column(site_column)).alias("site")


def _hash_line(line: Column) -> Column:
    return xxhash64(_trim_line(line)).alias("line_hash")


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(" \t\r"))
