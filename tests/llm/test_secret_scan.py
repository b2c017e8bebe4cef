"""Tests for detecting secrets and classifying them by prevalence. All credentials here are fake."""

import hashlib

from rowlog.llm.secret_scan import scan_secrets
from tests.helpers import collect_dicts
from tests.llm.corpus import table

SCHEMA = "doc_id bigint, text string, repository string, owner string"
KEY = "AKIA" + "MADEUP0TEST0KEY7"


def findings(spark, rows, *fields):
    scanned = scan_secrets(
        table(spark, rows, SCHEMA), repository_column="repository", owner_column="owner"
    )
    result = collect_dicts(scanned)
    assert len(result) == len(rows)
    return {
        row["doc_id"]: [tuple(map(finding.get, fields)) for finding in row["findings"]]
        for row in result
    }


def test_spans_cover_full_matches_with_code_point_offsets(spark):
    texts = [
        f"𝄞é {KEY} and {KEY[:-1]}",
        f"API_KEY' = \"{'0a1b2c' * 4}\" {'f' * 23}",
        "token=short passwd:  longer",
        "secret=token: abcdefgh",
        None,
        "",
        "é" * 500_000 + f" {KEY}" * 3000,
    ]
    findings_by_id = findings(
        spark,
        [(n, text, "r", "o") for n, text in enumerate(texts)],
        "kind",
        "start",
        "end",
    )
    assert findings_by_id == {
        0: [("access", 3, 23)],
        1: [("assign", 0, 36), ("hex", 12, 36)],
        2: [("assign", 12, 27)],
        3: [],
        4: [],
        5: [],
        6: [("access", start, start + 20) for start in range(500_001, 563_000, 21)],
    }


def test_verdict_depends_on_distinct_owner_count(spark):
    rows = [(n, f"key {KEY}", f"repository{n}", f"owner{n % 3}") for n in range(6)]
    rows += [(n, "token=q7w8e9r0", f"repository{n}", "one") for n in (10, 11, 11, 12)]
    rows += [(n, "token=z1x2c3v4", "same", f"owner{n}") for n in (20, 21)]
    rows += [
        (30, "password=changeme password=aaaabbbb", "r", "o"),
        (None, "secret=m5n6b7", None, None),
    ]
    findings_by_id = findings(spark, rows, "n_repositories", "n_owners", "verdict")
    assert findings_by_id[0] == [(6, 3, "example")]
    assert findings_by_id[11] == [(3, 1, "live")]
    assert findings_by_id[20] == [(1, 2, "shared")]
    assert findings_by_id[30] == [(1, 1, "placeholder")] * 2
    assert findings_by_id[None] == [(0, 0, "live")]


def test_low_confidence_rules_report_only_likely_live_secrets(spark):
    shared_token = "ghp_" + "MadeUpForTheTests0001"
    unique_token = "ghp_" + "MadeUpForTheTests0002"
    rows = [(n, shared_token, "r", f"owner{n}") for n in range(3)]
    rows += [(3, f"{unique_token} db://user:p4ssm4deup@host", "r", "o")]
    findings_by_id = findings(spark, rows, "kind", "secret_sha256")
    secrets = {"vendor": unique_token, "url": "p4ssm4deup"}
    assert findings_by_id[0] == []
    assert findings_by_id[3] == [
        (kind, hashlib.sha256(text.encode()).hexdigest())
        for kind, text in secrets.items()
    ]
