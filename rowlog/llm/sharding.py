"""Build balanced shards that co-locate linked documents, using only built-in Spark functions.

Implements balanced label propagation (Ugander and Backstrom, 2013). Linked documents start in
random shards. Each sweep proposes moving them to the shard with most of their neighbours, subject
to a quota per shard pair. Unlinked documents then fill each shard to its target size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    get,
    greatest,
    isnull,
    lit,
    log2,
    md5,
    pmod,
    shiftright,
    struct,
    unhex,
    when,
    xxhash64,
)

from rowlog.llm.frames import join_lookup, column, select_id_and_text
from rowlog.session import create_local_dataframe
from rowlog.storage import materialize


def link_exact_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Link each duplicate to the smallest id with the same text (a star graph, not all pairs)."""
    texts = select_id_and_text(documents, id_column, text_column).dropna()
    digests = materialize(texts.select("doc_id", unhex(md5("text")).alias("digest")))
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("target"), F.max("doc_id").alias("last")
    )
    duplicates = join_lookup(digests, groups.filter("target != last"), "digest").filter(
        "doc_id != target"
    )
    return duplicates.select(col("doc_id").alias("source"), "target")


def assign_shards(
    documents: DataFrame,
    links: DataFrame,
    n_shards: int,
    *,
    size_column: str | None = None,
    slack: float = 0.05,
    max_sweeps: int = 10,
    id_column: str = "doc_id",
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, zero-based ``slot`` within it.

    ``links`` contains undirected edges between ``source`` and ``target`` ids. Each input row is
    nested under ``document`` to avoid column name collisions. Rows are shuffled, so pass only the
    required columns.

    Every shard ends up within one document of the mean size. Without ``size_column``, each row has
    size 1 and row counts differ by at most one. During the sweeps, a shard may exceed the mean by
    the fraction ``slack``. Any final excess is evicted, starting with the nodes that have the
    fewest in-shard edges, so groups larger than a shard are split. Iteration stops early when no
    node can move. The result is independent of input partitioning.

    Null or negative sizes count as 0. Rows with a null id are unlinked. Rows that share an id move
    as one document, but each gets its own slot. Duplicate links count once; self-loops and links to
    null or unknown ids are ignored.
    """
    size = lit(1) if size_column is None else greatest(column(size_column), lit(0))
    rows = materialize(
        documents.select(
            column(id_column).cast("long").alias("node"),
            size.cast("long").alias("size"),
            struct("*").alias("document"),
        )
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    target_sizes = [
        total // n_shards + (shard < total % n_shards) for shard in range(n_shards)
    ]

    endpoints = links.select(col("source").cast("long"), col("target").cast("long"))
    bidirectional = endpoints.union(endpoints.select("target", "source")).toDF(
        "node", "neighbour"
    )
    edges = materialize(bidirectional.filter("node != neighbour").distinct())
    labels = materialize(
        rows.join(edges.select("node").distinct(), "node", "left_semi")
        .groupBy("node")
        .agg(F.sum("size").alias("size"))
        .withColumn("shard", pmod(xxhash64("node"), lit(n_shards)).cast("int"))
    )
    capacities = [int(target_size * (1 + slack)) for target_size in target_sizes]
    for sweep in range(max_sweeps + 1):
        node_gains = materialize(_compute_move_gains(labels, edges))
        loads, demands = _collect_loads_and_demands(node_gains)
        quotas = _compute_move_quotas(loads, demands, capacities)
        if sweep == max_sweeps or not quotas:
            break
        final_quotas = []
        while quotas and not final_quotas:
            queued_moves = _queue_moves(node_gains, edges, quotas, sweep)
            # Deferred nodes free no capacity, so recompute the quotas without them.
            _, demands = _collect_loads_and_demands(queued_moves)
            final_quotas = _compute_move_quotas(loads, demands, capacities)
            # If no queue can move, retry without these shard pairs so they stop blocking others.
            quotas = [
                quota
                for quota in quotas
                if (quota["shard"], quota["wanted"]) not in demands
            ]
        if not final_quotas:
            break
        labels = materialize(_apply_moves(node_gains, queued_moves, final_quotas))

    if any(load > target_sizes[shard] for shard, load in loads.items()):
        node_gains = materialize(_trim_to_target_sizes(node_gains, target_sizes))
        loads, _ = _collect_loads_and_demands(node_gains)
    free_capacities = [
        target_size - loads[shard] for shard, target_size in enumerate(target_sizes)
    ]
    assigned = _assign_remaining_rows(
        rows.join(node_gains.select("node", "shard"), "node", "left"), free_capacities
    )
    indexed = _with_prefix_sum(assigned.withColumn("size", lit(1)), ["shard"])
    return indexed.select("document", "shard", col("before").alias("slot"))


def _compute_move_gains(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute each node's in-shard edge count (``ties``), best shard and ``gain`` from moving."""
    neighbours = labels.select(
        col("node").alias("neighbour"), col("shard").alias("wanted")
    )
    edge_counts = edges.join(neighbours, "neighbour").groupBy("node", "wanted").count()
    internal_degree = coalesce(
        F.max(when(col("wanted") == col("shard"), col("count"))), lit(0)
    )
    best_shard = F.max(struct("count", xxhash64("node", "wanted"), "wanted"))
    return (
        labels.join(edge_counts, "node", "left")
        .groupBy("node", "size", "shard")
        .agg(
            internal_degree.alias("ties"),
            best_shard["wanted"].alias("wanted"),
            (best_shard["count"] - internal_degree).alias("gain"),
            F.sum("count").alias("degree"),
        )
    )


def _collect_loads_and_demands(
    node_gains: DataFrame,
) -> tuple[Counter, dict[tuple[int, int], tuple]]:
    """Collect each shard's load and the total and minimum size of proposed moves per shard pair."""
    proposed_shard = when(col("gain") > 0, col("wanted"))
    summary = node_gains.groupBy("shard", proposed_shard).agg(
        F.sum("size"), F.min("size")
    )
    loads, demands = Counter(), {}
    for shard, target, size, min_size in summary.collect():
        loads[shard] += size
        if target is not None:
            demands[shard, target] = size, min_size
    return loads, demands


def _compute_move_quotas(
    loads: Counter, demands: dict, capacities: Sequence[int]
) -> list[dict]:
    """Compute each shard pair's quota: matched reverse demand plus a share of free capacity.

    Quotas too small for any proposed move are omitted.
    """
    swaps = {
        (shard, target): min(size, demands.get((target, shard), (0,))[0])
        for (shard, target), (size, _) in demands.items()
    }
    unmet_demand = Counter()
    for (shard, target), (size, _) in demands.items():
        unmet_demand[target] += size - swaps[shard, target]

    quotas = []
    for (shard, target), (size, min_size) in demands.items():
        free_capacity = capacities[target] - loads[target]
        swap = swaps[shard, target]
        quota = (
            swap + free_capacity * (size - swap) // max(unmet_demand[target], 1)
            if free_capacity >= 0
            else 0
        )
        if quota >= min_size:
            quotas.append({"shard": shard, "wanted": target, "quota": min(quota, size)})
    return quotas


def _queue_moves(
    node_gains: DataFrame, edges: DataFrame, quotas: list[dict], sweep: int
) -> DataFrame:
    """Queue eligible moves per shard pair, prioritizing higher gains.

    Two neighbours moving at once could simply swap shards, so the higher-degree node is deferred.
    Nodes that exceed their quota are filtered out first and do not block others.
    """
    move_order = struct("degree", xxhash64("node", lit(sweep)).alias("lot"))
    candidates = _join_quotas(node_gains, quotas).filter("gain > 0 AND size <= quota")
    candidates = candidates.drop("quota").withColumn("turn", move_order)
    neighbours = candidates.select(
        col("node").alias("neighbour"), struct("*").alias("other")
    )
    deferred = (
        edges.join(candidates, "node")
        .join(neighbours, "neighbour")
        .filter("other.turn < turn AND (other.shard = wanted OR other.wanted = shard)")
    )
    eligible = candidates.join(deferred.select("node").distinct(), "node", "left_anti")
    return _with_prefix_sum(eligible, ["shard", "wanted"], first=col("gain"))


def _apply_moves(
    node_gains: DataFrame, queued_moves: DataFrame, quotas: list[dict]
) -> DataFrame:
    """Apply queued moves in order, up to each quota, and return the updated labels."""
    within_quota = _join_quotas(queued_moves, quotas).filter("before + size <= quota")
    moves = within_quota.select("node", col("wanted").alias("moved_to"))
    return node_gains.join(moves, "node", "left").select(
        "node", "size", coalesce("moved_to", "shard").alias("shard")
    )


def _join_quotas(nodes: DataFrame, quotas: list[dict]) -> DataFrame:
    # Small enough to broadcast: there is at most one quota per ordered shard pair.
    quota_df = create_local_dataframe(
        nodes.sparkSession, quotas, "shard int, wanted int, quota bigint"
    )
    return nodes.join(broadcast(quota_df), ["shard", "wanted"])


def _trim_to_target_sizes(
    node_gains: DataFrame, target_sizes: Sequence[int]
) -> DataFrame:
    with_offsets = _with_prefix_sum(node_gains, ["shard"], first=col("ties"))
    return with_offsets.filter(
        col("before") + col("size") <= get(lit(target_sizes), "shard")
    )


def _assign_remaining_rows(
    rows: DataFrame, free_capacities: Sequence[int]
) -> DataFrame:
    """Range-partition unassigned rows by cumulative size to fill each shard's free capacity."""
    boundaries = lit(list(accumulate(free_capacities))[:-1]).cast("array<bigint>")
    midpoint = col("before") + shiftright("size", 1)
    fallback_shard = F.size(F.filter(boundaries, lambda boundary: boundary <= midpoint))
    with_offsets = _with_prefix_sum(
        rows.withColumn("is_free", isnull("shard")), ["is_free"]
    )
    return with_offsets.select(
        "node", "document", coalesce("shard", fallback_shard).alias("shard")
    )


def _with_prefix_sum(
    df: DataFrame, keys: list[str], first: Column | None = None
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``size`` over rows with the same ``keys``.

    Rows are ordered by the log2 magnitude of ``first``, descending, then by a hash of ``node``. To
    avoid sending an entire key to one task, the top hash bits split it into buckets (``lane``), and
    only the per-bucket totals are combined.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    node_hash = xxhash64(lit(keys[-1]), "node")
    bucket = shiftright(node_hash, 64 - max(10, n_partitions.bit_length()))
    rank = lit(0) if first is None else -floor(log2(first + 1))
    df = materialize(df.withColumns({"rank": rank, "lane": bucket}))

    bucket_keys = [*keys, "rank", "lane"]
    offset_window = Window.partitionBy(*keys).orderBy("rank", "lane")
    offsets = (
        df.groupBy(*bucket_keys)
        .agg(F.sum("size").alias("total"))
        .select(
            *bucket_keys,
            (F.sum("total").over(offset_window) - col("total")).alias("offset"),
        )
    )
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(node_hash, "size")
    running_sum = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.withColumn("before", running_sum - col("size"))
        .join(offsets, bucket_keys)
        .withColumn("before", col("before") + col("offset"))
        .drop("rank", "lane", "offset")
    )
