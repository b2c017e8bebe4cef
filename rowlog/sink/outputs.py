"""Stage, commit and discard the data source's log files, which stay hidden until commit.

Directories are fully qualified Hadoop paths, including the scheme.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem

from rowlog.tasks import chunk_batches

_HIDDEN_PREFIX = "_"
_PART_PREFIX = "part-"
_PARALLEL_RENAMES = 32


def write_staged_file(records: Iterable[pa.RecordBatch], output_dir: str) -> str:
    """Write ``records`` to a new hidden Parquet file in ``output_dir`` and return its name."""
    row_groups = chunk_batches(records)
    first_group = next(row_groups)
    fs, path = _resolve_filesystem(output_dir)
    fs.create_dir(path)
    name = f"{_HIDDEN_PREFIX}{_PART_PREFIX}{uuid.uuid4().hex}.parquet"
    with pq.ParquetWriter(
        f"{path}/{name}", first_group.schema, filesystem=fs
    ) as writer:
        for row_group in chain([first_group], row_groups):
            writer.write_table(row_group)
    return name


def commit_staged_files(output_dir: str, staged_names: Iterable[str]) -> None:
    """Rename files from :func:`write_staged_file` to make them visible to readers."""
    fs, path = _resolve_filesystem(output_dir)

    def commit_file(name: str) -> None:
        fs.move(f"{path}/{name}", f"{path}/{name.removeprefix(_HIDDEN_PREFIX)}")

    with ThreadPoolExecutor(_PARALLEL_RENAMES) as pool:
        list(pool.map(commit_file, staged_names))


def discard_staged_files(output_dir: str) -> None:
    """Delete uncommitted files in ``output_dir``, which must belong to a single write."""
    fs, path = _resolve_filesystem(output_dir)
    for file_info in fs.get_file_info(FileSelector(path, allow_not_found=True)):
        if file_info.base_name.startswith(_HIDDEN_PREFIX + _PART_PREFIX):
            fs.delete_file(file_info.path)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub(r"\As3a:", "s3:", path), safe=":/@"))
