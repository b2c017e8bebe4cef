"""Iterative graph algorithms for tracing the lineage of changed keys and resumed runs.

The number of passes is logarithmic in the length of the longest chain. Each pass is materialized to
shared storage, so losing an executor recomputes at most one pass. Joins read materialized tables of
known size, which lets Spark broadcast small ones and split the skewed partitions of large ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from rowlog.functions.kinds import ROW_KIND, SEQ, UPDATE_BEFORE, is_kind, is_update
from rowlog.operators.changelog import PARTNER, pair_updates
from rowlog.storage import materialize, materialize_and_count
from rowlog.tasks import chunk_batches

_JUMPS_PER_PASS = 3


def find_key_lineages(changelog: DataFrame, key_col: str) -> DataFrame:
    """Group the values of an integer key that are connected by key-changing updates.

    Returns one row per such value: ``lineage_id`` is the group's smallest value, ``lineage_ids``
    is the number of values in the group, and ``key_changes`` is the number of updates linking them.
    """
    updates = (
        changelog.filter(is_update())
        .dropna(subset=[key_col])
        .select(SEQ, ROW_KIND, key_col)
    )
    edges = materialize(
        pair_updates(updates)
        .filter(is_kind(UPDATE_BEFORE) & (col(key_col) != col(PARTNER)[key_col]))
        .groupBy(
            col(key_col).cast("long").alias("source"),
            col(PARTNER)[key_col].cast("long").alias("target"),
        )
        .count()
    )
    change_counts = edges.groupBy(col("source").alias("node")).agg(
        F.sum("count").alias("changes")
    )
    members = materialize(
        connected_components(edges).join(change_counts, "node", "left")
    )
    lineages = members.groupBy("component").agg(
        F.min("node").alias("lineage_id"),
        count("*").alias("lineage_ids"),
        F.sum("changes").alias("key_changes"),
    )
    return members.join(materialize(lineages), "component").select(
        col("node").alias(key_col), "lineage_id", "lineage_ids", "key_changes"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, given a ``source``/``target`` edge list.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each node is merged into the lowest-hash node it is known to be connected to,
    which shrinks the graph by a constant factor per pass regardless of topology.
    """
    edges = edges.select("source", "target")
    mappings = []
    while True:
        mappings.append(materialize(_merge_neighbours(edges, seed=len(mappings))))
        edges, edge_count = materialize_and_count(_contract_edges(edges, mappings[-1]))
        if not edge_count:
            break

    components = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = components.toDF("component", "merged_into")
        components = mapping.join(final_labels, "component", "left").select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return components


def _merge_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    ranked = edges.withColumns(
        {"source_rank": hash_node("source"), "target_rank": hash_node("target")}
    )
    labels = ranked.mapInArrow(_local_components, "node bigint, component bigint")
    return labels.groupBy("node").agg(
        min_by("component", hash_node("component")).alias("component")
    )


def _local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node it is connected to within each chunk of edges."""
    for edges in chunk_batches(batches):
        endpoints = np.concatenate([edges["source"], edges["target"]])
        ranks = np.concatenate([edges["source_rank"], edges["target_rank"]])
        # The hash is a bijection on a single long, so ranks both order and uniquely identify nodes.
        _, first_indices, node_indices = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        edge_index = node_indices.reshape(2, -1)
        parents = np.arange(len(nodes))
        while (is_unmerged := edge_index[0] != edge_index[1]).any():
            edge_index = edge_index[:, is_unmerged]
            np.minimum.at(parents, edge_index.max(axis=0), edge_index.min(axis=0))
            while not np.array_equal(grandparents := parents[parents], parents):
                parents = grandparents
            edge_index = parents[edge_index]
        yield pa.record_batch({"node": nodes, "component": nodes[parents]})


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        edges.join(mapping.toDF("source", "one"), "source")
        .join(mapping.toDF("target", "other"), "target")
        .filter(col("one") != col("other"))
        .select(
            least("one", "other").alias("source"),
            greatest("one", "other").alias("target"),
        )
        .distinct()
    )


def find_roots(
    nodes: DataFrame, node_col: str, parent_col: str, weight_col: str
) -> DataFrame:
    """Trace each node to its ``root``: the first node whose parent is null or not in ``nodes``.

    Returns ``node_col``, ``weight_col``, ``root``, the number of ``steps``, and the ``path_weight``
    summed along the path, endpoints included. The last three are null if the path reaches a cycle.

    Uses pointer jumping: each node stores a path segment and appends the segments of the ancestors
    that follow it, so segment length quadruples in each pass.
    """
    initial_paths = nodes.select(
        col(node_col).alias("node"),
        col(weight_col).alias("weight"),
        col(node_col).alias("top"),
        col(parent_col).alias("above"),
        lit(0).cast("long").alias("steps"),
        # Use a decimal to avoid overflow: cyclic paths keep growing until the cycle is detected.
        col(weight_col).cast("decimal(38,0)").alias("total"),
    )
    is_unresolved = isnotnull("above")
    paths, unresolved_count = materialize_and_count(initial_paths, is_unresolved)
    while unresolved_count:
        extended = paths.filter(is_unresolved)
        for _ in range(_JUMPS_PER_PASS):
            extended = _extend_paths(extended, paths)
        paths, new_count = materialize_and_count(
            extended.union(paths.filter(~is_unresolved)), is_unresolved
        )
        if new_count == unresolved_count:
            # Each pass resolves the path nearest a root, so no progress means only cyclic paths remain.
            break
        unresolved_count = new_count

    return paths.select(
        col("node").alias(node_col),
        col("weight").alias(weight_col),
        when(~is_unresolved, col("top")).alias("root"),
        when(~is_unresolved, col("steps")).alias("steps"),
        when(~is_unresolved, col("total")).cast("long").alias("path_weight"),
    )


def _extend_paths(paths: DataFrame, segments: DataFrame) -> DataFrame:
    next_segments = segments.selectExpr(
        "node AS start", "struct(top, above, steps, total) AS onward"
    )
    # Resolved paths use their own node as the join key to avoid partition skew from null keys.
    join_condition = expr("coalesce(above, node) = start AND above IS NOT NULL")
    return paths.join(next_segments, join_condition, "left").selectExpr(
        "node",
        "weight",
        "coalesce(onward.top, top) AS top",
        "onward.above AS above",
        "steps + coalesce(onward.steps + 1, 0) AS steps",
        "total + coalesce(onward.total, 0) AS total",
    )
