"""Tests for detecting licence notices without false positives on similar wording."""

import pytest

from rowlog.llm.licence_scan import scan_licences
from rowlog.llm.licence_templates import MENTION_TEMPLATES, NOTICE_TEMPLATES, Template
from tests.helpers import collect_dicts
from tests.llm.corpus import generate_words, table


def matches(spark, rows, templates, *fields):
    result = collect_dicts(scan_licences(table(spark, rows), templates))
    assert len(result) == len(rows)
    return {
        row["doc_id"]: [tuple(map(match.get, fields)) for match in row["matches"]]
        for row in result
    }


def test_each_notice_matches_only_its_own_label(spark):
    rows = [
        (n, f"Intro.\n# {notice.text.upper()}.\nOutro.")
        for n, notice in enumerate(NOTICE_TEMPLATES)
    ]
    matches_by_id = matches(spark, rows, NOTICE_TEMPLATES, "label", "score")
    assert matches_by_id == {
        n: [(notice.label, notice.confidence)]
        for n, notice in enumerate(NOTICE_TEMPLATES)
    }


def test_fuzzy_matching_requires_exact_key_phrases(spark):
    mit_notice = next(
        notice.text
        for notice in NOTICE_TEMPLATES
        if notice.text.startswith("Permission is")
    )
    texts = [
        mit_notice.replace("any person", "each and every party"),
        mit_notice.replace("free of charge", "free of tax"),
        " ".join(sorted(mit_notice.split())),
        "Parking is free of charge and without restriction.",
    ]
    matches_by_id = matches(
        spark, list(enumerate(texts)), NOTICE_TEMPLATES, "label", "score"
    )
    ((label, score),) = matches_by_id.pop(0)
    assert label == "mit" and 0.75 <= score < 1
    assert matches_by_id == {1: [], 2: [], 3: []}


def test_mentions_report_word_offsets_and_do_not_span_documents(spark):
    long_text = " ".join(generate_words(1, 150_000))
    rows = [
        (
            0,
            "MIT-license; mit license, submit license, mit\xa0license, Apache\nLicense",
        ),
        (1, f"{long_text} general public license"),
        *[(2, "license mit")] * 6,
        (3, None),
        (None, ""),
    ]
    assert matches(spark, rows, MENTION_TEMPLATES, "label", "first_word") == {
        0: [("mit", 0), ("mit", 2), ("apache", 7)],
        1: [("gpl", 150_000)],
        2: [],
        3: [],
        None: [],
    }


@pytest.mark.parametrize("key_phrases", [(), ("other words",)])
def test_rejects_template_with_missing_key_phrases(spark, key_phrases):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licences(table(spark, []), [Template("own", "some words", key_phrases)])
