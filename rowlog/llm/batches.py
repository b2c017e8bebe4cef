"""Executor-side helpers for Arrow batches and ragged arrays.

A ragged array is a flat array of values plus ``offsets``: row ``i`` contains
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**19


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert per-row value counts to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array of each row's raw bytes."""
    offset_buf = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buf, pa.py_buffer(data)]
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_ragged_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary array to a ragged byte array. Nulls become empty rows."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buf, data = values.buffers()
    offsets = np.frombuffer(offset_buf, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of roughly ``target_bytes`` each, to keep intermediate arrays small."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 256
    starts = np.flatnonzero(
        np.diff(counts_to_offsets(sizes)[:-1] // target_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def steps(count: int, chunk_size: int) -> Iterator[slice]:
    """Return slices that split ``count`` values into chunks of at most ``chunk_size``."""
    return (slice(start, start + chunk_size) for start in range(0, count, chunk_size))


def groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per distinct ``key`` value. The input must be sorted by ``key``."""
    buffered, current_key = [], None
    for batch in batches:
        keys, starts, counts = np.unique(
            batch[key], return_index=True, return_counts=True
        )
        for value, start, count in zip(keys.tolist(), starts.tolist(), counts.tolist()):
            if buffered and value != current_key:
                yield pa.concat_batches(buffered)
                buffered = []
            buffered.append(batch.slice(start, count))
            current_key = value
    if buffered:
        yield pa.concat_batches(buffered)
