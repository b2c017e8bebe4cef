"""Example-based tests for the changelog operators and the invariants that hold across them."""

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, expr

from rowlog.operators.audit import audit_changelog, reconcile_changelog
from rowlog.operators.changelog import (
    compact_changelog,
    drop_before_images,
    split_key_changes,
)
from rowlog.operators.snapshots import diff_snapshots
from rowlog.operators.upserts import (
    to_upserts,
    expand_upserts,
    latest_upserts,
    live_rows,
    replay_changelog,
    table_to_upserts,
)
from rowlog.operators.views import (
    filter_changelog,
    compute_running_totals,
    compute_top_n_changelog,
)
from tests.helpers import CHANGE_SCHEMA, CHANGES, bag, create_df

COLUMNS = ["_row_kind", "_seq", "id", "name", "qty"]
KEYS = ["site", "id"]


def make_upserts(spark, rows):
    df = create_df(
        spark, rows, "seq bigint, id bigint, name string, qty int, deleted boolean"
    )
    return to_upserts(df, ["id", "name", "qty"], "seq", col("deleted"))


def test_upserts_expand_to_all_four_row_kinds(spark):
    rows = [
        (1, 1, "apple", 10, False),
        (2, 2, "pear", None, None),
        (3, 1, "apple", 15, False),
        (4, 2, None, None, True),
        (5, 2, "pear", 7, False),
        (6, 3, None, None, True),
    ]
    assert bag(
        expand_upserts(make_upserts(spark, rows), ["id"]).select(COLUMNS)
    ) == Counter(CHANGES)


def test_applied_upserts_provide_before_images_and_supersede_stale_rows(spark):
    applied = make_upserts(spark, [(5, 1, "old", 1, False), (5, 2, None, None, True)])
    rows = [
        (4, 1, "stale", 0, False),
        (5, 1, "again", 0, False),
        (6, 1, "new", 2, False),
    ]
    upserts = make_upserts(spark, [*rows, (3, 2, "revived", 0, False)])
    changes = expand_upserts(upserts, ["id"], applied).select(COLUMNS)
    assert set(bag(changes)) == {("-U", 6, 1, "old", 1), ("+U", 6, 1, "new", 2)}


def test_initial_table_precedes_minimum_seq(spark):
    upserts = make_upserts(spark, [(-(2**63), 1, None, None, True)])
    table = create_df(
        spark, [(1, "kept", 3), (2, "untouched", 4)], "id bigint, name string, qty int"
    )
    changes = expand_upserts(upserts, ["id"], table_to_upserts(table, like=upserts))
    assert list(bag(changes.select(COLUMNS))) == [("-D", -(2**63), 1, "kept", 3)]


def test_split_key_changes_deletes_old_key_without_before_images(spark):
    rows = [("+I", 1, 1, "a", 1), ("-U", 2, 1, "a", 1), ("+U", 2, 2, "a", 1)]
    changes = create_df(spark, rows, CHANGE_SCHEMA)
    split_changes = split_key_changes(changes, ["id"]).drop("rewritten")
    without_before_images = drop_before_images(changes)
    assert set(bag(replay_changelog(without_before_images, ["id"]).select("id"))) == {
        (1,),
        (2,),
    }
    assert set(bag(replay_changelog(split_changes, ["id"]).select("id"))) == {(2,)}


@pytest.mark.parametrize(
    ("first", "second"), list(combinations(["-U", "-D", "+I", "+U"], 2))
)
def test_seq_ties_are_broken_by_row_kind(spark, first, second):
    rows = [("+I", seq, seq, "a", 0) for seq in (1, 2, 3)]
    rows += [(second, 9, 1, "a", 10), (first, 9, 1, "a", 1)]
    totals = compute_running_totals(
        create_df(spark, rows, CHANGE_SCHEMA), ["name"], "qty"
    )
    first_retraction = totals.filter("_seq = 9 AND _row_kind = '-U' AND total = 0")
    assert bag(first_retraction.select("source_kind")) == {(first,): 1}


def test_audit_reports_each_violation(spark):
    rows = [
        ("+I", 1, 1, "a", 1),
        ("+I", 1, 1, "a", 1),
        ("+I", 2, 1, "a", None),
        ("-U", 3, 1, "a", 0),
        ("-D", 4, 1, None, None),
        ("+i", 5, None, "a", 1),
    ]
    violations = audit_changelog(create_df(spark, rows, CHANGE_SCHEMA), ["id"])
    assert sorted(bag(violations.select("_seq", "problem")).elements()) == [
        (1, "repeated"),
        (2, "already_live"),
        (3, "unpaired"),
        (3, "wrong_before_image"),
        (4, "not_live"),
        (5, "no_id"),
        (5, "unknown_kind"),
    ]


def test_running_totals_delete_group_when_last_row_is_retracted(spark):
    totals = compute_running_totals(
        create_df(spark, CHANGES, CHANGE_SCHEMA), ["name"], "qty"
    )
    assert set(bag(totals.filter("name = 'apple'").drop("name"))) == {
        (1, "+I", "+I", 1, 10),
        (3, "-U", "-D", 1, 10),
        (3, "+U", "+I", 1, 15),
    }


def test_empty_snapshot_deletes_all_rows(spark):
    snapshots = create_df(
        spark, [(1, 7, None), (3, 7, None), (4, 7, None)], "day int, id int, qty int"
    )
    changes = diff_snapshots(snapshots, ["id"], "day", versions=[1, 2, 3, 4])
    assert set(bag(changes)) == {
        (1, 7, "+I", None),
        (2, 7, "-D", None),
        (3, 7, "+I", None),
    }


def test_top_n_promotes_low_ranked_row_after_deletes(spark):
    rows = [(1, key, "d", key, False) for key in range(9)]
    rows += [(2, key, None, None, True) for key in range(1, 9)] + [
        (3, 0, None, None, True)
    ]
    df = create_df(
        spark, rows, "step int, id int, depot string, qty int, deleted boolean"
    )
    upserts = to_upserts(df, ["step", "id", "depot", "qty"], "step", col("deleted"))
    changes = compute_top_n_changelog(upserts, ["id"], "depot", "qty", "step", size=1)
    expected = {(1, "+I", 8), (2, "-U", 8), (2, "+U", 0), (3, "-D", 0)}
    assert set(bag(changes.select("step", "_row_kind", "id"))) == expected


@pytest.fixture(scope="module")
def upserts(spark):
    """Return pseudorandom upserts with a composite key, some nulls and a dotted column name."""
    df = spark.range(600).selectExpr(
        "id AS seq",
        "string(pmod(hash(id, 1), 2)) AS site",
        "pmod(hash(id, 2), 9) AS id",
        "nullif(pmod(hash(id, 3), 20), 0) AS qty",
        "array(pmod(hash(id, 4), 3)) AS `bins.used`",
        "pmod(hash(id, 5), 5) = 0 AS deleted",
    )
    return to_upserts(df, [*KEYS, "qty", "`bins.used`"], "seq", col("deleted"))


@pytest.fixture(scope="module")
def changelog(upserts):
    return expand_upserts(upserts, KEYS)


def test_replaying_expanded_upserts_returns_latest_live_rows(upserts, changelog):
    expected = bag(live_rows(latest_upserts(upserts, KEYS)))
    assert expected and bag(replay_changelog(changelog, KEYS)) == expected


def test_expanded_upserts_pass_audit_and_reconciliation(changelog):
    assert audit_changelog(changelog, KEYS).isEmpty()
    reconciliation = reconcile_changelog(changelog, KEYS, ["site"], "qty")
    assert bag(reconciliation.select("balanced")) == {(True,): 2}


def test_compaction_is_idempotent_and_preserves_final_state(changelog):
    compacted = compact_changelog(
        changelog.withColumn("day", expr("_seq div 100")), KEYS, ["day"]
    )
    assert bag(compact_changelog(compacted, KEYS, ["day"])) == bag(compacted)
    assert bag(replay_changelog(compacted.drop("day"), KEYS)) == bag(
        replay_changelog(changelog, KEYS)
    )


def test_filtered_changelog_passes_audit_and_replays_to_filtered_table(changelog):
    is_low_qty = col("qty") < 10
    view = filter_changelog(changelog, is_low_qty).drop("source_kind")
    assert audit_changelog(view, KEYS).isEmpty()
    assert bag(replay_changelog(view, KEYS)) == bag(
        replay_changelog(changelog, KEYS).filter(is_low_qty)
    )
