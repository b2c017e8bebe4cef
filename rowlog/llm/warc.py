"""Archive pages as WARC files with deduplicated payloads, and fetch them by URL.

An archive is a folder with ``records`` (one gzip member per record) and a capture ``index``.
Tasks access it through PyArrow, so it must be on a shared file system that PyArrow can open.
"""

from __future__ import annotations

import base64
import string
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    from_json,
    inline,
    isnotnull,
    length,
    lit,
    sha1,
    some,
    struct,
    to_json,
    when,
)

from rowlog.llm.capture_index import search_index, to_surt_key, write_index
from rowlog.llm.frames import (
    join_lookup,
    column,
    map_partitions,
    range_partition_and_sort,
)
from rowlog.llm.warc_files import (
    MemberReader,
    MemberWriter,
    format_record,
    parse_record,
    payload_digest,
)
from rowlog.storage import FileSystem, materialize, resolve_output_folder

_LOCATION_SCHEMA = "struct<file: string, offset: bigint, length: bigint>"
_CAPTURE_SCHEMA = f"page_id bigint, url string, digest string, is_revisit boolean, record {_LOCATION_SCHEMA}"
_PAGE_SCHEMA = """page_id bigint, url string, record_type string, refers_to bigint, payload binary,
    payload_digest string"""
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def write_archive(
    pages: DataFrame,
    folder: str | None = None,
    *,
    min_revisit_bytes: int = 0,
    file_bytes: int = 10**9,
    block_lines: int = 3000,
    captured_at: datetime | None = None,
) -> str:
    """Write a record for each of the ``pages`` (``page_id``, ``url``, ``html``); return the folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id gets a response record and the others get revisit records. ``folder`` must be new or empty,
    and defaults to a scratch folder. Files roll over once they reach ``file_bytes``.

    A null ``html`` is an empty payload, and a null URL is indexed as the empty URL. A null id sorts
    lowest. Duplicate rows each get a record, and all rows that share the largest id are responses.
    Other columns are ignored.
    """
    folder = resolve_output_folder(pages.sparkSession, folder)
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    payload = coalesce(col("html").cast("binary"), lit(b""))
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        payload.alias("payload"),
        sha1(payload).alias("digest"),
    )
    originals = (
        hashed_pages.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    is_revisit = isnotnull("original") & ~col("page_id").eqNullSafe(
        col("original.page_id")
    )
    flagged_pages = join_lookup(hashed_pages, originals, "digest", "left").withColumn(
        "is_revisit", is_revisit
    )

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for first_page in rows:
            with MemberWriter(f"{folder}/records", ".warc.gz") as writer:
                writer.append(_format_warcinfo_record(writer.name, date))
                for page in chain([first_page], rows):
                    location = writer.append(_format_page_record(page, date))
                    yield page | {"record": location, "payload": None}
                    if writer.size >= file_bytes:
                        break

    captures = materialize(
        map_partitions(flagged_pages, write_partition, _CAPTURE_SCHEMA)
    )
    write_index(_build_index_entries(captures), f"{folder}/index", block_lines)
    return folder


def read_archive(urls: DataFrame, folder: str, url_column: str = "url") -> DataFrame:
    """Fetch every capture of the ``urls`` through the index, reading only their byte ranges.

    Each row has ``page_id``, ``url``, ``record_type``, ``refers_to`` (the page id of a revisit's
    response), and the full ``payload`` with its ``payload_digest``. A digest mismatch raises an
    error. URLs are deduplicated by SURT key, unknown URLs return no rows, and a null URL is looked
    up as the empty URL.
    """
    folder = FileSystem(urls.sparkSession, folder).qualified(folder)

    def read_records(captures: Iterator[dict]) -> Iterator[dict]:
        with MemberReader(f"{folder}/records") as reader, MemberReader(
            f"{folder}/records"
        ) as response_reader:
            for capture in captures:
                headers, block = parse_record(reader.read(**capture["record"]))
                response_headers = {}
                if headers["WARC-Type"] == "revisit":
                    response_headers, block = parse_record(
                        response_reader.read(**capture["response"])
                    )
                payload = block.partition(b"\r\n\r\n")[2]
                digest = payload_digest(payload)
                if headers["WARC-Payload-Digest"] != f"sha1:{digest}":
                    raise ValueError(
                        f"the payload of {headers['WARC-Record-ID']} is damaged"
                    )
                yield {
                    "page_id": _parse_page_id(headers),
                    "url": capture["url"],
                    "record_type": headers["WARC-Type"],
                    "refers_to": _parse_page_id(response_headers),
                    "payload": payload,
                    "payload_digest": digest,
                }

    entries = search_index(
        urls.select(to_surt_key(column(url_column)).alias("key")), f"{folder}/index"
    )
    parsed = from_json(
        "value", f"url string, record {_LOCATION_SCHEMA}, response {_LOCATION_SCHEMA}"
    )
    captures = entries.select(inline(array(parsed)))
    return map_partitions(
        range_partition_and_sort(captures, "record.file", "record.offset"),
        read_records,
        _PAGE_SCHEMA,
    )


def _build_index_entries(captures: DataFrame) -> DataFrame:
    """Build index entries. Revisits include their response's location to avoid a second lookup."""
    revisits = captures.filter("is_revisit")
    responses = captures.filter("NOT is_revisit")
    response = F.min(when(~col("is_revisit"), col("record"))).alias("response")
    payloads = captures.groupBy("digest").agg(
        response, some("is_revisit").alias("revisited")
    )
    locations = payloads.filter("revisited").drop("revisited")
    resolved = join_lookup(revisits, locations, "digest").unionByName(
        responses, allowMissingColumns=True
    )
    value = to_json(struct("page_id", "url", "digest", "record", "response"))
    return resolved.select(to_surt_key(col("url")).alias("key"), value.alias("value"))


def _format_warcinfo_record(filename: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return format_record(
        headers, b"software: rowlog\r\nformat: WARC File Format 1.1\r\n"
    )


def _format_page_record(page: dict, date: str) -> bytes:
    headers = {
        "WARC-Type": "revisit" if page["is_revisit"] else "response",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['digest'])).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(page["payload"])
    if not page["is_revisit"]:
        return format_record(headers, http_header + page["payload"])
    headers["WARC-Profile"] = _REVISIT_PROFILE_URI
    headers["WARC-Refers-To-Target-URI"] = _encode_target_uri(page["original"]["url"])
    headers["WARC-Refers-To-Date"] = date
    return format_record(headers, http_header)


def _encode_target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=string.punctuation)


def _parse_page_id(headers: dict[str, str]) -> int | None:
    return int(headers["WARC-Page-ID"]) if "WARC-Page-ID" in headers else None
