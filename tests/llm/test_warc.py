"""Tests for WARC round trips, format validity and index lookups that avoid a full scan."""

import gzip
import json
import re
from collections import Counter

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from rowlog.llm.capture_index import search_index, to_surt_key, write_index
from rowlog.llm.warc import read_archive, write_archive
from rowlog.llm.warc_files import MemberWriter
from rowlog.session import session_settings
from tests.helpers import bag, fail_first_attempt, create_df
from tests.llm.corpus import table

PAGE_SCHEMA = "page_id bigint, url string, html string"


def test_surt_keys_canonicalize_urls(spark):
    expected_keys = {
        "https://User@WWW.Example.com:443/A?b=2&a=1#top": "com,example)/a?a=1&b=2",
        "blog.example.com:8080": "com,example,blog:8080)/",
        "http://example.com/a b\n": "com,example)/a%20b%20",
        None: ")/",
    }
    urls = create_df(spark, [(url,) for url in expected_keys], "url string")
    assert dict(urls.select("url", to_surt_key(col("url"))).collect()) == expected_keys


def test_edge_case_pages_round_trip_with_task_retries(spark, tmp_path):
    # The first payload is synthetic and mimics a WARC record.
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    large_html = "<p>日本語</p>" * 300_000
    cases = [
        ((1, "http://a.example/", warc_like_html), ("revisit", 3)),
        ((3, "http://b.example/\r\nWARC-Type: x", warc_like_html), ("response", None)),
        ((None, "http://a.example/", warc_like_html), ("revisit", 3)),
        ((4, None, None), ("response", None)),
        ((5, "", ""), ("response", None)),
        *[((6, "http://ü.example/", large_html), ("response", None))] * 2,
    ]
    pages = table(spark, [page for page, _ in cases], PAGE_SCHEMA)
    archive_dir = write_archive(
        fail_first_attempt(pages.drop("a.b")),
        f"{tmp_path}/an archive",
        min_revisit_bytes=1,
        file_bytes=900,
        block_lines=2,
    )
    fetched = read_archive(pages, archive_dir).drop("payload_digest")
    assert bag(fetched) == Counter(
        (page_id, url, *outcome, (html or "").encode())
        for (page_id, url, html), outcome in cases
    )
    urls = create_df(
        spark, [("HTTPS://www.A.example",), ("http://unknown.example",)], "url string"
    )
    assert bag(read_archive(urls, archive_dir).select("page_id")) == {
        (1,): 1,
        (None,): 1,
    }


def test_writes_valid_warc_with_deduplicated_payloads(spark, tmp_path):
    rows = [(n, f"http://example.com/{n}", f"<p>{n % 3}</p>") for n in range(30)]
    write_archive(table(spark, rows, PAGE_SCHEMA), str(tmp_path))
    type_counts, payload_counts = Counter(), Counter()
    for path in (tmp_path / "records").glob("*.warc.gz"):
        rest = gzip.decompress(path.read_bytes())
        while rest:
            header, rest = rest.split(b"\r\n\r\n", 1)
            length = int(re.search(rb"Content-Length: (\d+)", header)[1])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and rest[length : length + 4] == b"\r\n\r\n"
            )
            type_counts[re.search(rb"WARC-Type: (\w+)", header)[1]] += 1
            payload_counts.update(re.findall(rb"<p>\d</p>", rest[:length]))
            rest = rest[length + 4 :]
    assert (type_counts[b"response"], type_counts[b"revisit"]) == (3, 27)
    assert list(payload_counts.values()) == [1, 1, 1]


def test_index_search_reads_only_matching_blocks(spark, tmp_path):
    entries = spark.range(600).selectExpr(
        "if(id % 3 = 0, 'hot', format_string('k%03d', id)) AS key",
        "string(id) AS value",
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_index(entries, str(tmp_path), block_lines=16)
    block_indexes = [
        json.loads(gzip.decompress(path.read_bytes()))
        for path in tmp_path.glob("*.idx.gz")
    ]
    assert sum(block_index[0]["first"] == "hot" for block_index in block_indexes) > 1

    # Corrupt the blocks that cannot contain the target keys, so reading one fails.
    for block in sum(block_indexes, []):
        if not any(block["first"] <= key <= block["last"] for key in ("hot", "k301")):
            with open(tmp_path / block["file"], "r+b") as file:
                file.seek(block["offset"])
                file.write(bytes(block["length"]))
    keys = create_df(
        spark, [("hot",), ("k301",), ("k301",), ("a",), ("z",)], "key string"
    )
    assert bag(search_index(keys, str(tmp_path))) == bag(
        entries.filter("key IN ('hot', 'k301')")
    )
    with pytest.raises(PythonException):
        search_index(
            create_df(spark, [("k599",)], "key string"), str(tmp_path)
        ).collect()


def test_failed_writer_leaves_no_files(tmp_path):
    with pytest.raises(KeyError), MemberWriter(str(tmp_path), ".gz") as writer:
        writer.append(b"begun")
        raise KeyError
    assert not list(tmp_path.iterdir())
