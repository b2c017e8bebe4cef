"""Help for the little Python that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

_CHUNK_BYTES = 32 * 2**20


def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join batches into tables of bounded size, so that a task never holds its whole partition."""
    held, held_bytes = [], 0
    for batch in batches:
        held.append(batch)
        held_bytes += batch.nbytes
        if held_bytes >= _CHUNK_BYTES:
            yield pa.Table.from_batches(held)
            held, held_bytes = [], 0
    if held:
        yield pa.Table.from_batches(held)
