"""Recognising texts that many sites reprint, verbatim or edited. Only built-in functions are used.

Near copies share most of their smallest shingle hashes. Each of those names a leader, the most
widely published text that has it, and a text is compared with its leaders on the full shingle sets.
So the comparisons grow with the number of texts, however large a group of copies is.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_remove,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    xxhash64,
)

from rowlog.llm.frames import join_lookup
from rowlog.storage import materialize, materialize_and_count

# How many of its smallest shingle hashes a text finds its leaders by.
_NUM_MINHASHES = 16


def find_cross_site_duplicates(
    texts: DataFrame, *, min_sites: int, shingle_words: int, threshold: float
) -> DataFrame:
    """The ``text_key`` of each text whose group of copies is on ``min_sites`` sites or more.

    ``texts`` has ``text``, ``site`` and a ``text_key`` that equal texts share; none may be null.
    Two texts are copies if their shingles reach a Jaccard similarity of ``threshold``, measured as
    in :func:`~rowlog.llm.near_duplicates.find_near_duplicates`. Copies of copies join the group.
    """
    shingles = _distinct_shingle_hashes(col("text"), shingle_words)
    texts = materialize(
        texts.withColumn("marks", F.slice(sort_array(shingles), 1, _NUM_MINHASHES))
    )
    pairs = materialize(_find_candidate_pairs(texts))
    paired = pairs.select(
        explode(array("text_key", "leader")).alias("text_key")
    ).distinct()
    needed = (
        join_lookup(texts, paired, "text_key", "left_semi")
        .select("text_key", "text")
        .distinct()
    )
    sets = materialize(needed.select("text_key", shingles.alias("own")))
    shared = size(array_intersect("own", "other"))
    links = materialize(
        materialize(pairs.join(sets, "text_key"))
        .join(sets.toDF("leader", "other"), "leader")
        .filter(shared / (size("own") + size("other") - shared) >= threshold)
        .select("text_key", "leader")
    )
    members = materialize(
        texts.select("text_key", "site")
        .distinct()
        .join(_assign_groups(links), "text_key", "left")
        .withColumn("group", coalesce("group", "text_key"))
    )
    groups = members.groupBy("group").agg(count_distinct("site").alias("n_sites"))
    reprinted = groups.filter(col("n_sites") >= min_sites)
    return (
        join_lookup(members, reprinted, "group", "left_semi")
        .select("text_key")
        .distinct()
    )


def _find_candidate_pairs(texts: DataFrame) -> DataFrame:
    """Each ``text_key`` with each other text that is the ``leader`` of one of its marks."""
    marked = materialize(
        texts.groupBy("text_key", "marks")
        .agg(count_distinct("site").alias("n_sites"))
        .select("text_key", "n_sites", explode("marks").alias("mark"))
    )
    # Ties fall differently for each mark, so that one stray copy cannot lead them all.
    rank = struct("n_sites", xxhash64("mark", "text_key"))
    leaders = marked.groupBy("mark").agg(
        max_by("text_key", rank).alias("leader"), count("*").alias("texts")
    )
    led = join_lookup(marked, leaders.filter("texts > 1"), "mark").filter(
        "text_key != leader"
    )
    return led.select("text_key", "leader").distinct()


def _assign_groups(links: DataFrame) -> DataFrame:
    """The ``group`` of each linked ``text_key``: the smallest key that links lead to."""
    edges = materialize(
        links.union(links.select("leader", "text_key")).toDF("text_key", "next")
    )
    groups, moved = materialize_and_count(
        edges.groupBy("text_key").agg(F.min(least("text_key", "next")).alias("group"))
    )
    while moved:
        offers = edges.join(groups, "text_key").select(
            col("next").alias("text_key"), "group"
        )
        groups, moved = materialize_and_count(
            offers.unionByName(
                groups.withColumn("was", col("group")), allowMissingColumns=True
            )
            .groupBy("text_key")
            .agg(F.min("group").alias("group"), F.min("was").alias("was")),
            col("group") != col("was"),
        )
    return groups.select("text_key", "group")


def _distinct_shingle_hashes(text: Column, width: int) -> Column:
    def hashes(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - width + 1, lit(1)))
        return transform(starts, lambda start: xxhash64(F.slice(words, start, width)))

    spaces = " " * len(string.whitespace)
    folded = translate(
        text,
        string.ascii_uppercase + string.whitespace,
        string.ascii_lowercase + spaces,
    )
    words = array_remove(split(folded, " "), "")
    # The one-element array binds the words to a name, so the text is split only once.
    return array_distinct(transform(array(words), hashes)[0])
