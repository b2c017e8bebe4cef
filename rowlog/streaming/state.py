"""Keyed state for ``foreachBatch`` handlers, stored as Parquet files bucketed by key."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftright, shiftrightunsigned, struct, xxhash64

from rowlog.storage import FileSystem, cached, write_atomically
from rowlog.streaming.tables import BUCKET_COLUMN, MergeFunction, is_new_batch

# Hash prefix length for a key's slot. Limits the counts collected to the driver per micro-batch.
_SLOT_BITS = 20


class StateLookup(NamedTuple):
    """A micro-batch's ``rows`` and the unmerged state rows (``earlier``) for its keys."""

    rows: DataFrame
    earlier: DataFrame
    most_rows_per_key: int


class _StatePart(NamedTuple):
    """State written by one micro-batch (level 0) or compacted from parts of the level below.

    Rows are bucketed by the leading ``bits`` bits of their hash slots.
    """

    batch_id: int
    level: int
    bits: int


class KeyedState:
    """A state store where each micro-batch reads only its keys' buckets and appends its own rows.

    Each micro-batch adds a part whose bucket count scales with its size. Once a level has
    ``fan_in`` parts, they are compacted into one part at the next level, so write amplification is
    logarithmic. A run deletes only the parts it wrote, once they are compacted or expired.

    Args:
        folder: The state folder. It belongs to one stream and its checkpoint.
        keys: The key columns. Null is a valid key.
        merge_fn: An associative aggregation that returns one row per key.
        ttl_batches: If set, a key expires after this many batch ids without a row.
        rows_per_bucket: The approximate number of rows scanned to look up one key in a part.
        fan_in: The number of parts merged per compaction.
    """

    def __init__(
        self,
        folder: str,
        keys: Sequence[str],
        merge_fn: MergeFunction,
        ttl_batches: int | None = None,
        rows_per_bucket: int = 250_000,
        fan_in: int = 10,
    ):
        self._folder = folder
        self._keys = list(keys)
        self._merge = merge_fn
        self._keep_batches = ttl_batches
        self._rows_per_bucket = rows_per_bucket
        self._fan_in = max(fan_in, 2)
        self._slot = shiftrightunsigned(xxhash64(*keys), 64 - _SLOT_BITS)
        self._written: set[_StatePart] = set()

    @contextmanager
    def visit(self, batch_df: DataFrame, batch_id: int) -> Iterator[StateLookup]:
        """Yield the state for the keys in ``batch_df`` while saving its rows in the background.

        A micro-batch sees only state from earlier batches, so a retry gets the same result.
        """
        spark = batch_df.sparkSession
        fs = FileSystem(spark, self._folder)
        part_names = [
            name for name in fs.names_in(self._folder) if name.startswith("part")
        ]
        stored_parts = sorted(
            _StatePart(*map(int, name.split("_")[1:])) for name in part_names
        )
        is_new = is_new_batch(batch_id, [part.batch_id for part in stored_parts])
        parts = self._in_force(stored_parts, batch_id)
        for part in [
            part for part in self._written - set(parts) if part.batch_id < batch_id
        ]:
            fs.remove(self._path(part))
            self._written.remove(part)

        with cached(batch_df) as cached_df, ThreadPoolExecutor(1) as pool:
            slots, counts = map(
                np.array, cached_df.groupBy(self._slot).count().toArrow().columns
            )
            keys_df = (
                cached_df.select(*self._keys)
                .distinct()
                .select(struct("*").alias("_key"))
            )
            state_df = self._scan(cached_df, parts, slots).join(
                keys_df, struct(*self._keys) == col("_key"), "left_semi"
            )

            def save_state() -> None:
                if self._keep_batches is None:
                    self._compact(cached_df, parts)
                # With a TTL, copy these keys' state into the new part so that it does not expire.
                part_df = (
                    cached_df
                    if self._keep_batches is None
                    else cached_df.unionByName(state_df)
                )
                self._store(part_df, batch_id, 0, counts.sum())

            save_future = is_new and pool.submit(
                inheritable_thread_target(spark)(save_state)
            )
            yield StateLookup(cached_df, state_df, int(counts.max(initial=0)))
            if save_future:
                save_future.result()

    def _in_force(
        self, stored_parts: list[_StatePart], batch_id: int
    ) -> list[_StatePart]:
        """Return the parts written before ``batch_id`` that have not expired or been compacted."""
        parts = []
        for part in stored_parts:
            if batch_id - (self._keep_batches or math.inf) < part.batch_id < batch_id:
                parts = [
                    *(previous for previous in parts if previous.level >= part.level),
                    part,
                ]
        return parts

    def _compact(self, template_df: DataFrame, parts: list[_StatePart]) -> None:
        while (
            len(level_parts := [p for p in parts if p.level == parts[-1].level])
            >= self._fan_in
        ):
            df = self._scan(template_df, level_parts)
            last_part = parts[-1]
            compacted_part = self._store(
                df, last_part.batch_id, last_part.level + 1, df.count()
            )
            parts = [*parts[: -len(level_parts)], compacted_part]

    def _scan(
        self,
        template_df: DataFrame,
        parts: list[_StatePart],
        slots: np.ndarray | None = None,
    ) -> DataFrame:
        fs = FileSystem(template_df.sparkSession, self._folder)
        paths = []
        for part in parts:
            buckets = fs.numbers_in(self._path(part), BUCKET_COLUMN)
            if slots is not None:
                buckets = set(buckets) & set(
                    (slots >> (_SLOT_BITS - part.bits)).tolist()
                )
            paths += [
                f"{self._path(part)}/{BUCKET_COLUMN}={bucket}" for bucket in buckets
            ]
        return template_df.sparkSession.read.schema(template_df.schema).parquet(*paths)

    def _store(
        self, df: DataFrame, batch_id: int, level: int, row_count: int
    ) -> _StatePart:
        bits = min(int(row_count // self._rows_per_bucket).bit_length(), _SLOT_BITS)
        part = _StatePart(batch_id, level, bits)
        bucket = shiftright(self._slot, _SLOT_BITS - bits)
        writer = (
            self._merge(df)
            .withColumn(BUCKET_COLUMN, bucket)
            .repartition(BUCKET_COLUMN)
            .write
        )
        fs = FileSystem(df.sparkSession, self._folder)
        write_atomically(writer.partitionBy(BUCKET_COLUMN), fs, self._path(part))
        self._written.add(part)
        return part

    def _path(self, part: _StatePart) -> str:
        return f"{self._folder}/part_{part.batch_id}_{part.level}_{part.bits}"
