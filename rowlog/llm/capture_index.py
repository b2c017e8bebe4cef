"""A two-level index from URLs to captures, based on the ZipNum layout used by web archives.

Lines of ``key JSON`` are sorted by key and stored in gzip blocks, with one file per key range.
Each file has a sparse sidecar index with one entry per block. A lookup binary-searches that block
index and then reads only the blocks that may contain its key.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    trim,
    when,
)

from rowlog.llm.frames import map_partitions, range_partition_and_sort
from rowlog.llm.warc_files import MemberReader, MemberWriter

_LOCATION_SCHEMA = "file string, offset bigint, length bigint"
_KEY_RANGE_SCHEMA = f"first string, last string, {_LOCATION_SCHEMA}"

# Captures host, port, path and query. The scheme, userinfo and fragment are excluded from the key.
_URL_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)(:\d*)?([^?#]*)\??([^#]*)"


def to_surt_key(url: Column) -> Column:
    """Build a SURT key that sorts a site's pages together, e.g. ``com,example,blog)/post?a=1&b=2``.

    Case, ``www.``, ports 80 and 443 and query parameter order are ignored. Null is treated as
    empty.
    """
    normalized = regexp_replace(
        lower(trim(coalesce(url, lit("")))), r"[\x00-\x20]", "%20"
    )
    host, port, path, query = (
        regexp_extract(normalized, _URL_PATTERN, group) for group in range(1, 5)
    )
    labels = split(regexp_replace(host, r"^www\d*\.|\.$", ""), r"\.")
    sorted_query = array_join(sort_array(split(query, "&")), "&")
    return concat_ws(
        "",
        array_join(reverse(labels), ","),
        when(~port.isin(":", ":80", ":443"), port),
        lit(")"),
        when(path == "", "/").otherwise(path),
        when(query != "", concat(lit("?"), sorted_query)),
    )


def write_index(entries: DataFrame, index_dir: str, block_lines: int = 3000) -> None:
    """Index ``entries`` (``key``, and ``value`` without newlines) in a new directory ``index_dir``.

    Entries are sorted by both columns, so even a hot key is spread across files and blocks. Spark
    commits the file manifest, so files from failed tasks are never listed.
    """

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        block = list(islice(rows, block_lines))
        if not block:
            return
        block_index = []
        with MemberWriter(index_dir, ".cdxj.gz") as block_writer:
            while block:
                lines = "".join(f"{row['key']} {row['value']}\n" for row in block)
                key_range = {"first": block[0]["key"], "last": block[-1]["key"]}
                block_index.append(key_range | block_writer.append(lines.encode()))
                block = list(islice(rows, block_lines))
        with MemberWriter(index_dir, ".idx.gz") as index_writer:
            location = index_writer.append(json.dumps(block_index).encode())
        yield {
            "first": block_index[0]["first"],
            "last": block_index[-1]["last"],
        } | location

    sorted_entries = range_partition_and_sort(
        entries.select("key", "value"), "key", "value"
    )
    map_partitions(sorted_entries, write_partition, _KEY_RANGE_SCHEMA).write.parquet(
        f"{index_dir}/files"
    )


def search_index(keys: DataFrame, index_dir: str) -> DataFrame:
    """Return all index entries matching the distinct values of ``keys.key``.

    Keys are sorted first, so a task loads each block index once. Matching blocks are then
    repartitioned to spread a hot key's reads across tasks. Only the file manifest, with one row per
    shuffle partition of the write, is sent to every task.
    """
    manifest = (
        keys.sparkSession.read.schema(_KEY_RANGE_SCHEMA)
        .parquet(f"{index_dir}/files")
        .toArrow()
        .to_pylist()
    )
    files = sorted(manifest, key=itemgetter("first", "last"))

    def find_blocks(rows: Iterator[dict]) -> Iterator[dict]:
        with MemberReader(index_dir) as reader:
            cached_file = block_index = None
            for row in rows:
                for file in _find_covering_ranges(files, row["key"]):
                    if file is not cached_file:
                        cached_file, block_index = file, json.loads(
                            reader.read(*_get_location(file))
                        )
                    yield from (
                        block | row
                        for block in _find_covering_ranges(block_index, row["key"])
                    )

    def read_blocks(rows: Iterator[dict]) -> Iterator[dict]:
        with MemberReader(index_dir) as reader:
            cached_location = lines = None
            for row in rows:
                if _get_location(row) != cached_location:
                    cached_location, lines = (
                        _get_location(row),
                        reader.read(*_get_location(row)).decode().split("\n")[:-1],
                    )
                # Keys are terminated by a space, which sorts before every valid key character.
                start, end = (
                    bisect_left(lines, row["key"] + suffix) for suffix in " !"
                )
                for line in lines[start:end]:
                    yield {"key": row["key"], "value": line.partition(" ")[2]}

    lookup_keys = range_partition_and_sort(keys.select("key").distinct(), "key")
    blocks = map_partitions(lookup_keys, find_blocks, f"key string, {_LOCATION_SCHEMA}")
    return map_partitions(
        range_partition_and_sort(blocks, "file", "offset", "key"),
        read_blocks,
        "key string, value string",
    )


def _get_location(entry: dict) -> tuple[str, int, int]:
    return entry["file"], entry["offset"], entry["length"]


def _find_covering_ranges(ranges: Sequence[dict], key: str) -> Sequence[dict]:
    start = bisect_left(ranges, key, key=itemgetter("last"))
    return ranges[start : bisect_right(ranges, key, key=itemgetter("first"))]
