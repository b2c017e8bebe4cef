"""Detect near duplicates with SetSketch LSH, a likelihood filter and exact Jaccard verification.

Candidate pairs are never materialized as rows. Documents are compared in bounded-size *tiles*, each
emitting at most one link per document. Three steps avoid quadratic cost on large clusters:

1. Documents with identical shingle sets are linked to the one with the smallest id, which
   represents them in later steps.
2. Each document is compared with the most central document in its buckets. This connects most of a
   near-duplicate cluster in linear time.
3. Documents outside a bucket's largest group are compared with the whole bucket, block by block.
   Every pair sharing a bucket is thus compared or already connected, with no cap on bucket size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    every,
    explode,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from rowlog.llm import set_sketch
from rowlog.llm.batches import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    groups,
    to_ragged_bytes,
    offsets_to_row_indices,
    iter_slices,
    steps,
)
from rowlog.llm.frames import join_lookup, column, select_id_and_text, make_text_udf
from rowlog.llm.words import distinct, mix64, shingles, split_on_whitespace
from rowlog.operators.lineage import connected_components
from rowlog.storage import materialize

_PROFILE_SCHEMA = (
    "n_shingles bigint, set_hash binary, registers binary, buckets array<bigint>"
)

# Fixed overhead added to each document's shingle count, which also bounds the documents per block.
_BASE_WEIGHT = 500


def find_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    bands: int = 42,
    band_registers: int = 6,
    block_shingles: int = 250_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster documents whose word shingle sets have Jaccard similarity of at least ``threshold``.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    in its connected component) and ``kept`` (whether the two ids match). Text is tokenized on ASCII
    whitespace and A-Z are lowercased. Every link is verified on the full sets of 64-bit shingle
    hashes. With the default bands, the false negative rate is three per million at a similarity of
    exactly 0.8, and far lower for more similar pairs. ``block_shingles`` bounds per-task memory.

    A text with fewer than ``shingle_words`` words forms a single shingle. Null or blank texts are
    never linked. Rows with a null id are also unlinked; they are kept and have a null component.
    Rows that share an id are treated as one document, linked through any of their texts. Other
    columns are ignored.
    """
    matcher = _NearDuplicateMatcher(
        shingle_words, Fraction(str(threshold)), bands, band_registers
    )
    texts = select_id_and_text(documents, id_column, text_column)
    profiles = materialize(_compute_profiles(texts, matcher).drop("text", "registers"))

    valid_profiles = profiles.filter(isnotnull("doc_id") & (col("n_shingles") > 0))
    representatives = materialize(
        valid_profiles.groupBy("set_hash").agg(
            F.min("doc_id").alias("original"),
            (first("n_shingles") + _BASE_WEIGHT).alias("weight"),
            first("buckets").alias("buckets"),
        )
    )
    exact_matches = valid_profiles.join(representatives, "set_hash").filter(
        "doc_id != original"
    )

    members = materialize(_filter_to_shared_buckets(representatives, bands))
    candidate_texts = join_lookup(
        texts, members.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    candidates = materialize(
        _compute_profiles(candidate_texts.distinct(), matcher).drop(
            "set_hash", "buckets"
        )
    )
    centre_links = materialize(
        _find_verified_links(
            _build_centre_tiles(members, block_shingles), candidates, matcher
        )
    )
    remaining_links = _find_verified_links(
        _build_remaining_tiles(members, centre_links, block_shingles),
        candidates,
        matcher,
    )

    links = centre_links.union(remaining_links).union(
        exact_matches.select("doc_id", "original")
    )
    component_id = coalesce("smallest", "doc_id")
    return join_lookup(
        profiles, _find_component_min_ids(links), "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options,
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns.

    If several rows share that id, the one whose text sorts last is kept. Rows with a null id and
    null or blank texts are never matched as near duplicates. ``options`` are passed to
    :func:`find_near_duplicates`.
    """
    clusters = find_near_duplicates(
        documents, id_column=id_column, text_column=text_column, **options
    )
    duplicate_ids = (
        clusters.groupBy("doc_id")
        .agg(every("kept").alias("kept"), F.count("*").alias("rows"))
        .filter("NOT kept OR rows > 1")
    )
    duplicate_ids = materialize(duplicate_ids.filter(isnotnull("doc_id")))
    rows = documents.select(
        column(id_column).cast("long").alias("doc_id"), struct("*").alias("row")
    )
    deduplicated = (
        join_lookup(rows, duplicate_ids.filter("kept"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_by("row", struct(col("row")[text_column])).alias("row"))
    )
    return (
        rows.join(duplicate_ids, "doc_id", "left_anti")
        .union(deduplicated)
        .select("row.*")
    )


def _compute_profiles(texts: DataFrame, matcher: _NearDuplicateMatcher) -> DataFrame:
    profile_udf = make_text_udf(matcher.profile, _PROFILE_SCHEMA)
    return texts.withColumn("profile", profile_udf("text")).select(
        "doc_id", "text", "profile.*"
    )


def _filter_to_shared_buckets(representatives: DataFrame, bands: int) -> DataFrame:
    """Drop singleton buckets. These are the majority, so only id and bucket are shuffled."""
    documents = representatives.withColumnRenamed("original", "doc_id")
    doc_buckets = documents.select("doc_id", explode("buckets").alias("bucket"))
    shared = (
        doc_buckets.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
    )
    return (
        join_lookup(doc_buckets, shared, "bucket")
        .join(
            documents.groupBy("doc_id").agg(F.sum("weight").alias("weight")), "doc_id"
        )
        .withColumn("band", col("bucket") % bands)
    )


def _build_centre_tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Build tiles that each contain a centre and one block of the documents assigned to it.

    A cluster's source text falls in the cluster's largest buckets, so the sum of a document's
    bucket sizes serves as its centrality score.
    """
    rank = struct(F.sum("members").alias("centrality"), "doc_id").alias("rank")
    ranked = join_lookup(members, members.groupBy("doc_id").agg(rank), "doc_id")
    bucket_leaders = ranked.groupBy("bucket").agg(F.max("rank").alias("leader"))
    assignments = materialize(
        join_lookup(members, bucket_leaders, "bucket")
        .groupBy("doc_id")
        .agg(F.max("leader")["doc_id"].alias("centre"), F.max("weight").alias("weight"))
        .filter("doc_id != centre")
    )
    centres = materialize(
        assignments.groupBy("centre").agg(
            ceil(F.sum("weight") / capacity).alias("blocks")
        )
    )
    member_rows = assignments.join(centres, "centre").select(
        "centre", "doc_id", _assign_block("blocks")
    )
    centre_rows = centres.select(
        "centre", "centre", explode(_index_range(col("blocks")))
    )
    return member_rows.union(centre_rows).select(
        xxhash64("centre", "block").alias("tile"),
        "doc_id",
        (col("doc_id") == col("centre")).cast("int").alias("side"),
        col("doc_id").alias("anchor"),
        lit(0).alias("band"),
    )


def _build_remaining_tiles(
    members: DataFrame, links: DataFrame, capacity: int
) -> DataFrame:
    """Build tiles covering all pairs in a bucket except those within its largest group.

    Documents with the same ``anchor`` are already connected; ``bulk`` identifies the largest such
    group by weight. In a two-block tile, only documents with different ``side`` are compared.
    """
    anchored = members.join(links.toDF("doc_id", "anchor"), "doc_id", "left")
    anchored = anchored.withColumn("anchor", coalesce("anchor", "doc_id"))
    largest_group = F.max(struct("weight", "anchor"))
    unresolved_buckets = (
        anchored.groupBy("bucket", "anchor")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            largest_group["anchor"].alias("bulk"),
            ceil(largest_group["weight"] / capacity).alias("bulk_blocks"),
            ceil((F.sum("weight") - largest_group["weight"]) / capacity).alias(
                "other_blocks"
            ),
        )
        .filter("other_blocks > 0")
    )
    in_bulk = col("anchor") == col("bulk")
    other_blocks = col("other_blocks")
    block = when(in_bulk, other_blocks + _assign_block("bulk_blocks")).otherwise(
        _assign_block("other_blocks")
    )
    n_paired_blocks = when(in_bulk, other_blocks).otherwise(
        other_blocks + col("bulk_blocks")
    )
    return (
        join_lookup(anchored, unresolved_buckets, "bucket")
        .select(
            "*", block.alias("own"), explode(_index_range(n_paired_blocks)).alias("met")
        )
        .select(
            xxhash64("bucket", least("own", "met"), greatest("own", "met")).alias(
                "tile"
            ),
            "doc_id",
            signum(col("own") - col("met")).cast("int").alias("side"),
            "anchor",
            "band",
        )
    )


def _assign_block(count_column: str) -> Column:
    return pmod(xxhash64("doc_id"), col(count_column)).alias("block")


def _index_range(count: Column) -> Column:
    return sequence(lit(0).cast("long"), count - 1)


def _find_verified_links(
    tiles: DataFrame, candidates: DataFrame, matcher: _NearDuplicateMatcher
) -> DataFrame:
    """Return verified links, shuffling text only to tiles where its sketch has a likely match."""

    def partition_by_tile(df: DataFrame) -> DataFrame:
        return df.repartition("tile").sortWithinPartitions(
            "tile", desc("side"), "doc_id"
        )

    sketches = partition_by_tile(tiles.join(candidates.drop("text"), "doc_id"))
    likely_matches = materialize(
        sketches.mapInArrow(matcher.sift, "tile bigint, doc_id bigint, side int")
    )
    texts = partition_by_tile(
        likely_matches.join(candidates.select("doc_id", "text"), "doc_id")
    )
    return texts.mapInArrow(matcher.confirm, "source bigint, target bigint")


def _find_component_min_ids(links: DataFrame) -> DataFrame:
    nodes = materialize(connected_components(materialize(links)))
    min_ids = nodes.groupBy("component").agg(F.min("node").alias("smallest"))
    return join_lookup(nodes, min_ids, "component").select(
        col("node").alias("doc_id"), "smallest"
    )


@dataclass(frozen=True)
class _NearDuplicateMatcher:
    """Sketching, candidate filtering and verification for individual Arrow batches and tiles."""

    shingle_words: int
    threshold: Fraction
    bands: int
    band_registers: int

    def profile(self, texts: pa.Array) -> pa.StructArray:
        hashes, offsets = self._sets(texts)
        sketches = set_sketch.sketch(hashes, offsets, self.bands * self.band_registers)
        prefix_sums = np.zeros((2, len(hashes) + 1), np.uint64)
        np.cumsum([hashes, mix64(hashes)], axis=1, out=prefix_sums[:, 1:])
        row_offsets = np.arange(len(texts) + 1)
        return to_struct_array(
            n_shingles=np.diff(offsets),
            set_hash=to_binary_array(
                np.diff(prefix_sums[:, offsets]).T.ravel(), 2 * row_offsets
            ),
            registers=to_binary_array(
                sketches.ravel(), sketches.shape[1] * row_offsets
            ),
            buckets=to_list_array(
                set_sketch.compute_band_keys(sketches, self.bands).ravel(),
                self.bands * row_offsets,
            ),
        )

    def sift(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Filter each tile to the documents that have a likely match within it."""
        for tile in groups(batches, "tile"):
            if (
                len(tile) > 1
                and (is_candidate := self._with_likely_partner(tile)).any()
            ):
                yield tile.select(["tile", "doc_id", "side"]).filter(is_candidate)

    def confirm(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Verify matches per tile and link each document to the first one in its component."""
        for tile in groups(batches, "tile"):
            overlaps, sizes = self._intersections(tile["text"])
            unions = sizes[:, None] + sizes - overlaps
            adjacency = (
                overlaps * self.threshold.denominator
                >= unions * self.threshold.numerator
            )
            np.fill_diagonal(adjacency, True)
            roots = np.arange(len(tile))
            while (
                roots
                != (min_roots := np.where(adjacency, roots, len(tile)).min(axis=1))
            ).any():
                roots = min_roots[min_roots]
            ids = tile["doc_id"].to_numpy()
            yield pa.record_batch({"source": ids, "target": ids[roots]}).filter(
                ids != ids[roots]
            )

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return distinct(*shingles(split_on_whitespace(texts), self.shingle_words))

    def _with_likely_partner(self, tile: pa.RecordBatch) -> np.ndarray:
        sizes, sides, anchors = (
            tile[name].to_numpy() for name in ("n_shingles", "side", "anchor")
        )
        sketches = (
            to_ragged_bytes(tile["registers"])[0].view("<u2").reshape(len(tile), -1)
        )
        earlier_bands = sketches.reshape(len(tile), self.bands, -1)[
            :, : np.min(tile["band"])
        ]
        size_mask = (
            sizes[:, None] * self.threshold.denominator
            >= sizes * self.threshold.numerator
        )
        should_compare = (anchors[:, None] != anchors) & (sides[:, None] * sides <= 0)
        pairs = np.argwhere(np.triu(size_mask & size_mask.T & should_compare))

        is_candidate = np.zeros(len(tile), bool)
        for chunk in steps(len(pairs), 2048):
            left, right = pairs[chunk][~is_candidate[pairs[chunk]].all(axis=1)].T
            likelihood = set_sketch.JointLikelihood(
                sketches[left], sketches[right], sizes[left], sizes[right]
            )
            passed = likelihood.may_reach(float(self.threshold))
            left, right = left[passed], right[passed]
            # Assign each pair to its first matching band so that it is verified only once.
            is_first_band = (
                ~(earlier_bands[left] == earlier_bands[right]).all(axis=2).any(axis=1)
            )
            is_candidate[left[is_first_band]] = is_candidate[right[is_first_band]] = (
                True
            )
        return is_candidate

    def _intersections(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return pairwise shingle intersection sizes (valid off the diagonal) and set sizes."""
        sets = [
            (chunk.start, *self._sets(texts[chunk])) for chunk in iter_slices(texts)
        ]
        hashes = np.concatenate([values for _, values, _ in sets])
        row_indices = np.concatenate(
            [start + offsets_to_row_indices(offsets) for start, _, offsets in sets]
        )
        _, inverse, doc_freqs = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        is_shared = (doc_freqs > 1)[inverse]
        rows = row_indices[is_shared]
        columns = (np.cumsum(doc_freqs > 1) - 1)[inverse[is_shared]]

        overlaps = np.zeros((len(texts), len(texts)), np.int64)
        for chunk in steps(np.count_nonzero(doc_freqs > 1), 2048):
            in_chunk = (columns >= chunk.start) & (columns < chunk.stop)
            incidence = np.zeros(
                (len(texts), columns[in_chunk].max() + 1 - chunk.start), np.float32
            )
            incidence[rows[in_chunk], columns[in_chunk] - chunk.start] = 1
            overlaps += (incidence @ incidence.T).astype(np.int64)
        return overlaps, np.bincount(row_indices, minlength=len(texts))
