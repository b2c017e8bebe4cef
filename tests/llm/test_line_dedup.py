"""Tests for removing boilerplate lines based on their distinct site count."""

from collections import Counter

from pyspark.sql.functions import col, hll_sketch_estimate, hll_union_agg, xxhash64

from rowlog.llm.line_dedup import (
    find_boilerplate,
    remove_boilerplate,
    build_site_sketches,
)
from tests.helpers import bag, collect_dicts
from tests.llm.corpus import edited, generate_words, table

SCHEMA = "doc_id bigint, text string, source string"


def make_repeated_lines(spark, max_sites):
    """Create a DataFrame in which line n appears on n distinct sites."""
    return spark.range(1, max_sites + 1).selectExpr(
        "string(id) AS text", "explode(sequence(id, 2 * id - 1)) AS source"
    )


def test_removes_only_lines_that_reach_min_sites(spark):
    long_text = "\n".join(f"line {n}" for n in range(50_000))
    cases = [
        ((1, "menu\nfirst\n\nmenu\nours\n", "a"), ("first\n\nours\n", 6, 2)),
        ((2, " menu\r\nours\n \npair", "a"), ("ours\n \npair", 4, 1)),
        ((2, "\nours\nours\nMenu", "a"), ("\nours\nours\nMenu", 4, 0)),
        ((None, "pair\n\nmenu", "b"), ("pair\n", 3, 1)),
        ((None, "pair\n\nmenu", "b"), ("pair\n", 3, 1)),
        ((3, "menu", None), ("", 1, 1)),
        ((4, f"{long_text}\n\nmenu", None), (f"{long_text}\n", 50_002, 1)),
        ((5, None, "c"), (None, 0, 0)),
        ((6, "", "d"), ("", 0, 0)),
    ]
    cleaned = remove_boilerplate(
        table(spark, [row for row, _ in cases], SCHEMA), min_sites=3
    )
    result = cleaned.select(
        "document.doc_id", "document.lines", "text", "n_lines", "n_removed"
    )
    assert bag(result) == Counter(
        (row[0], "extra", *expected) for row, expected in cases
    )
    assert cleaned.filter("text != ''").count() == 6


def test_copy_threshold_preserves_lines_of_near_duplicate_articles(spark):
    first_line, second_line, unique_line = (
        " ".join(generate_words(n, count)) for n, count in enumerate((20, 20, 40))
    )
    article = f"{first_line}\n{second_line}"
    cases = [
        ((1, article, "a"), (article, 0)),
        ((1, article, "a"), (article, 0)),
        ((1, article, "c"), (article, 0)),
        ((2, f"{article}\nedited", "b"), (f"{article}\nedited", 0)),
        ((3, f"{article}\n{unique_line}", None), (unique_line, 2)),
        ((4, f"{first_line}\nshort", "a"), ("short", 1)),
        ((5, first_line, "a"), ("", 1)),
        ((5, first_line, "a"), ("", 1)),
        ((6, None, "a"), (None, 0)),
    ]
    documents = table(spark, [row for row, _ in cases], SCHEMA)
    cleaned = remove_boilerplate(documents, min_sites=3, copy_threshold=0.8)
    result = cleaned.select("document.doc_id", "text", "n_removed")
    assert bag(result) == Counter((row[0], *expected) for row, expected in cases)


def test_near_duplicate_grouping_is_transitive(spark):
    words = generate_words("article", 100)
    versions = [edited(words, range(10, 10 + 12 * n, 6)) for n in range(5)]
    rows = [
        (n, "menu\n" + " ".join(version), f"site{n}")
        for n, version in enumerate(versions)
    ]
    rows.append((5, "menu\nsomething else", "site5"))
    cleaned = remove_boilerplate(table(spark, rows, SCHEMA), copy_threshold=0.8)
    assert bag(cleaned.filter("n_removed > 0").select("document.doc_id")) == {(5,): 1}


def test_low_precision_sketch_falls_back_to_exact_counts_near_threshold(spark):
    documents = make_repeated_lines(spark, 400)
    site_counts = dict(
        documents.select(xxhash64("text"), col("text").cast("int")).distinct().collect()
    )
    boilerplate = collect_dicts(find_boilerplate(documents, min_sites=150, precision=7))
    assert sorted(site_counts[line["line_hash"]] for line in boilerplate) == list(
        range(150, 401)
    )
    exact_correct_pairs = {
        (line["is_exact"], line["n_sites"] == site_counts[line["line_hash"]])
        for line in boilerplate
    }
    assert (True, False) not in exact_correct_pairs and {
        (True, True),
        (False, False),
    } <= exact_correct_pairs


def test_merges_site_sketches_from_overlapping_crawls(spark):
    documents = make_repeated_lines(spark, 20)
    sketches = build_site_sketches(documents.filter("source < 25")).union(
        build_site_sketches(documents.filter("source > 15"))
    )
    merged = sketches.groupBy("line_hash").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("n")
    )
    assert sorted(row.n for row in merged.collect()) == list(range(1, 21))
