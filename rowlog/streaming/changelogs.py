"""``foreachBatch`` handlers that convert streams into changelogs and current-state tables.

State is kept on shared storage, so it survives restarts, and each micro-batch runs as a batch
query. Unlike a stateful function, which receives all rows for a key in one Python call, that query
runs in the JVM and can split a hot key. Each folder belongs to one stream and its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, first, lit, struct, when

from rowlog.functions.columns import columns_except
from rowlog.operators.changelog import NEW, OLD, to_changes_skip_unchanged
from rowlog.operators.upserts import PRIORITY, expand_upserts, latest_upserts, live_rows
from rowlog.streaming.state import KeyedState
from rowlog.streaming.tables import BatchHandler, MergedTable, read_merged_table


class ExpandUpserts:
    """Emits the full changelog (``+I``, ``-U``, ``+U``, ``-D``) for each micro-batch of upserts.

    The stream must have the columns returned by :func:`~rowlog.operators.upserts.to_upserts`. A row
    is ignored if an earlier micro-batch had an equal or higher ``_seq`` for the same key.

    Args:
        keys: The key columns.
        state_dir: The folder that stores the latest row for each key.
        emit: Callback that receives the changes of each micro-batch.
        idle_batches: If set, a key expires after this many batch ids without a row, and its next
            row is treated as an insert. This limits the state to recently active keys.
    """

    def __init__(
        self,
        keys: Sequence[str],
        state_dir: str,
        emit: BatchHandler,
        idle_batches: int | None = None,
    ):
        self._keys = list(keys)
        self._emit = emit
        self._state = KeyedState(
            state_dir, keys, partial(latest_upserts, keys=keys), idle_batches
        )

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._state.visit(
            _break_ties_by_batch(batch_df, batch_id), batch_id
        ) as lookup:
            changes = expand_upserts(
                lookup.rows, self._keys, lookup.earlier, lookup.most_rows_per_key
            )
            self._emit(changes, batch_id)


class MergeUpserts:
    """Keeps a stored table up to date by merging each micro-batch of upserts into it.

    The row with the highest ``_seq`` is kept regardless of arrival order, and deletes are stored as
    tombstones. A late or duplicate row therefore never overwrites a newer one or restores a deleted
    key. Read the table with :func:`read_live_rows`.
    """

    def __init__(
        self,
        upserts: DataFrame,
        keys: Sequence[str],
        table_dir: str,
        buckets: int | None = None,
    ):
        merge_fn = partial(latest_upserts, keys=keys)
        self._table = MergedTable(
            _break_ties_by_batch(upserts, 0), table_dir, keys, merge_fn, buckets
        )

    def load(self, upserts: DataFrame) -> None:
        """Load the initial rows, as returned by :func:`~rowlog.operators.upserts.table_to_upserts`."""
        self._table.load(_break_ties_by_batch(upserts, 0))

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.merge(_break_ties_by_batch(batch_df, batch_id), batch_id)


def read_live_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read a :class:`MergeUpserts` table: one row per non-deleted key, with its latest ``_seq``."""
    return live_rows(read_merged_table(spark, table_dir))


def _break_ties_by_batch(upserts: DataFrame, batch_id: int) -> DataFrame:
    """Break ties on ``_seq`` in favor of the row from the earlier micro-batch."""
    return upserts.withColumn(
        PRIORITY, expr(f"struct({-batch_id}L AS earliness, {PRIORITY})")
    )


class RetractingAggregate:
    """Maintains a running aggregate and emits it as a changelog with retractions.

    Spark's update mode emits a key's new result but not its previous one. This handler derives both
    from one state store. It emits ``+I`` for the first result, ``-U`` and ``+U`` for each update,
    and nothing if the result is unchanged.

    Args:
        keys: The key columns.
        merge_fn: An associative aggregation that returns one row per key with the same schema.
            Built-in aggregations reduce hot keys before the shuffle.
        state_dir: The folder that stores the aggregate state.
        emit: Callback that receives each micro-batch's changes: keys, ``_row_kind`` and values.
        result_col: The struct of values to emit for a merged row. Defaults to all non-key columns.
            Null means the key has no result, so a change to null emits ``-D``.
    """

    def __init__(
        self,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
        state_dir: str,
        emit: BatchHandler,
        result_col: Column | None = None,
    ):
        self._keys = list(keys)
        self._merge = merge_fn
        self._emit = emit
        self._result = result_col
        self._state = KeyedState(state_dir, keys, lambda df: merge_fn(df, keys))

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        result_col = self._result
        if result_col is None:
            result_col = struct(*columns_except(batch_df, *self._keys))
        with self._state.visit(batch_df, batch_id) as lookup:
            # State rows contribute to both the old and new results; incoming rows only to the new.
            tagged_df = lookup.earlier.withColumn("_side", explode(lit([OLD, NEW])))
            tagged_df = tagged_df.unionByName(lookup.rows.withColumn("_side", lit(NEW)))
            agg_exprs = [
                first(when(col("_side") == s, result_col), True).alias(s)
                for s in (OLD, NEW)
            ]
            transitions = (
                self._merge(tagged_df, [*self._keys, "_side"])
                .groupBy(*self._keys)
                .agg(*agg_exprs)
            )
            self._emit(to_changes_skip_unchanged(transitions, self._keys), batch_id)
