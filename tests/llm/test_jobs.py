"""Tests for the jobs on sample tables against SQL or Python references, and on empty tables."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

from rowlog.cli import discover_jobs
from rowlog.llm import jobs, jobs_sql
from tests.helpers import bag, collect_dicts, run_sql, read_table_rows


def collect_by_id(df):
    rows = collect_dicts(df)
    rows_by_id = {row.pop("doc_id"): row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def read_document_texts(data_dir):
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }


@pytest.mark.parametrize("name", [name for name in vars(jobs_sql) if name.isupper()])
def test_job_matches_reference_sql(spark, larger_sample_dir, name):
    expected_dtypes, expected_rows = run_sql(larger_sample_dir, getattr(jobs_sql, name))
    result = getattr(jobs, name.lower())(spark, larger_sample_dir)
    assert result.dtypes == expected_dtypes
    assert bag(result) == expected_rows


@pytest.mark.parametrize("name", discover_jobs([jobs]))
def test_job_returns_no_rows_for_empty_tables(spark, empty_corpus_dir, name):
    assert collect_dicts(getattr(jobs, name)(spark, empty_corpus_dir)) == []


def test_toxicity_predictions_are_accurate_on_held_out_documents(
    spark, larger_sample_dir
):
    scores = collect_by_id(jobs.toxicity_scores(spark, larger_sample_dir))
    assert scores.keys() == read_document_texts(larger_sample_dir).keys()
    for doc_id, row in scores.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
    confusion_matrix = Counter(
        (label["toxic"], scores[label["doc_id"]]["predicted"])
        for label in read_table_rows(larger_sample_dir, "labels")
        if scores[label["doc_id"]]["held_out"]
    )
    assert confusion_matrix[1, 1] >= 4 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1]
    )


def test_base_secret_findings_match_reference_regexes(spark, larger_sample_dir):
    keywords = "password|passwd|secret|token|api_?key"
    assignment_pattern = rf"""(?i)({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    rows_by_id = collect_by_id(jobs.secret_findings(spark, larger_sample_dir))
    for doc_id, text in read_document_texts(larger_sample_dir).items():
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[group]) >= min_length
        )
        row, expected_spans = rows_by_id[doc_id], ",".join(span for *_, span in spans)
        assert row["base_sha256"] == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert row["spans"] == expected_spans
        assert all(row[f"n_{kind}"] == expected_spans.count(kind) for kind, *_ in rules)
    assert sum(row["n_live"] for row in rows_by_id.values()) > 0


def test_benchmark_leaks_match_normalized_substring_search(spark, larger_sample_dir):
    def normalize(text):
        return " ".join(["", *re.findall(r"\w+", text.casefold()), ""])

    items = {
        row["item_id"]: normalize(row["text"])
        for row in read_table_rows(larger_sample_dir, "benchmark")
    }
    texts = {
        doc_id: normalize(text)
        for doc_id, text in read_document_texts(larger_sample_dir).items()
    }
    expected = [
        (doc_id, item_id)
        for doc_id in texts
        for item_id in items
        if items[item_id] in texts[doc_id]
    ]
    leaks = jobs.benchmark_leaks(spark, larger_sample_dir)
    assert expected and bag(leaks.select("doc_id", "item_id")) == Counter(expected)


def test_base_licence_labels_match_licence_name_occurrences(spark, larger_sample_dir):
    labels_by_name = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
    }
    rows_by_id = collect_by_id(jobs.licence_labels(spark, larger_sample_dir))
    for doc_id, text in read_document_texts(larger_sample_dir).items():
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        labels_by_position = {
            start: label
            for name, label in labels_by_name.items()
            for start in range(len(words))
            if words[start : start + len(name.split())] == name.split()
        }
        row = rows_by_id[doc_id]
        assert (row["n_words"], row["n_base"]) == (len(words), len(labels_by_position))
        assert row["first_word"] == min(labels_by_position, default=None)
        assert row["last_word"] == max(labels_by_position, default=None)
        assert row["base_labels"] == ",".join(sorted(set(labels_by_position.values())))
        assert set(labels_by_position.values()) <= set(row["labels"].split(","))
        assert (row["score"] > 0) == bool(row["labels"])
        if "Licensed under CC BY-NC 4.0." in text:
            assert "cc-by-nc-4.0" in row["labels"] and row["score"] == 1


def test_shards_are_balanced_and_colocate_exact_duplicates(spark, larger_sample_dir):
    texts = read_document_texts(larger_sample_dir)
    rows_by_id = collect_by_id(jobs.document_shards(spark, larger_sample_dir))
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for doc_id, text in texts.items():
        row = rows_by_id[doc_id]
        assert (row["size"], row["text_crc32"]) == (
            len(text.encode()) + 1,
            zlib.crc32(text.encode()),
        )
        shard_sizes[row["shard"]] += row["size"]
        slots_by_shard[row["shard"]].append(row["slot"])
        shards_by_text[text].add(row["shard"])
    max_doc_size = max(row["size"] for row in rows_by_id.values())
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 8) <= max_doc_size
        for shard in range(8)
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def test_token_round_trip_is_lossless(spark, sample_dir):
    rows_by_id = collect_by_id(jobs.token_round_trip(spark, sample_dir))
    for doc_id, text in read_document_texts(sample_dir).items():
        assert (
            rows_by_id[doc_id]["decoded_sha256"]
            == hashlib.sha256(text.encode()).hexdigest()
        )
