"""DuckDB SQL equivalents of the jobs in :mod:`rowlog.plans.changelogs`."""

from rowlog.plans.shared_sql import (
    DEDUPLICATED_UPSERTS,
    IS_ADDITION,
    KIND_RANK,
    IS_VALID_KIND,
    LATEST_SNAPSHOT,
    changes,
    expand_upserts_sql,
)

_APPLICABLE_CHANGES = (
    f"SELECT DISTINCT * FROM stock_changelog WHERE id IS NOT NULL AND {IS_VALID_KIND}"
)
_IS_UPDATE_PAIR = """
    own._seq = other._seq
    AND other._row_kind = CASE own._row_kind WHEN '-U' THEN '+U' WHEN '+U' THEN '-U' END
"""

CHANGELOG_UPSERT = "SELECT * FROM stock_changelog WHERE _row_kind IS DISTINCT FROM '-U'"

CHANGELOG_SPLIT_KEY_CHANGES = f"""
    WITH stock AS (SELECT DISTINCT * FROM stock_changelog),
    marked AS (
        SELECT own.*, other._seq IS NOT NULL AND own.id IS DISTINCT FROM other.id AS rewritten
        FROM stock own LEFT JOIN stock other ON {_IS_UPDATE_PAIR}
    )
    SELECT _seq, if(rewritten, if(_row_kind = '-U', '-D', '+I'), _row_kind) AS _row_kind,
           id, name, qty, rewritten
    FROM marked WHERE rewritten OR marked._row_kind IS DISTINCT FROM '-U'
"""

_BATCH_BOUNDARY_STATES = f"""
    SELECT DISTINCT batch_no, id,
           NOT first_value({IS_ADDITION}) OVER history AS was_live,
           last_value({IS_ADDITION}) OVER history AS live,
           first_value(_seq) OVER history AS old__seq, last_value(_seq) OVER history AS _seq,
           first_value(name) OVER history AS old_name, last_value(name) OVER history AS name,
           first_value(qty) OVER history AS old_qty, last_value(qty) OVER history AS qty
    FROM ({_APPLICABLE_CHANGES}) stock
    WINDOW history AS (
        PARTITION BY batch_no, id ORDER BY stock._seq, {KIND_RANK}
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
"""

CHANGELOG_COMPACT = changes(
    _BATCH_BOUNDARY_STATES, "batch_no, id", "_seq", "name", "qty"
)

CHANGELOG_REPLAY = f"""
    SELECT id, name, qty, depot, _seq AS last_seq FROM ({_APPLICABLE_CHANGES})
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _seq DESC, {KIND_RANK} DESC) = 1
        AND {IS_ADDITION}
"""

CHANGELOG_EXPAND = expand_upserts_sql(
    DEDUPLICATED_UPSERTS, "id", "id, _seq", "name", "qty"
)

_SNAPSHOT_WITH_UPSERTS = f"SELECT *, true AS live FROM ({LATEST_SNAPSHOT}) UNION ALL BY NAME ({DEDUPLICATED_UPSERTS})"

CHANGELOG_EXPAND_FROM_SNAPSHOT = expand_upserts_sql(
    _SNAPSHOT_WITH_UPSERTS, "id", "id, _seq", "name", "qty"
)

_SNAPSHOT_TRANSITIONS = """
    WITH dumps AS (SELECT DISTINCT * FROM shelf_snapshots),
    days AS (
        SELECT taken_on, lag(taken_on) OVER (ORDER BY taken_on) AS day_before
        FROM (SELECT DISTINCT taken_on FROM dumps)
    ),
    older AS (
        SELECT days.taken_on, id, name AS old_name, qty AS old_qty, depot AS old_depot
        FROM dumps JOIN days ON dumps.taken_on = days.day_before
    )
    SELECT *, older.id IS NOT NULL AS was_live, dumps.id IS NOT NULL AS live
    FROM dumps FULL JOIN older USING (taken_on, id)
    WHERE was_live <> live OR (name, qty, depot) IS DISTINCT FROM (old_name, old_qty, old_depot)
"""

SNAPSHOT_DIFF_CHANGELOG = changes(
    _SNAPSHOT_TRANSITIONS, "taken_on, id", "name", "qty", "depot"
)

CHANGELOG_AUDIT = f"""
    WITH stock AS (
        SELECT _seq, _row_kind, id, count(*) AS copies FROM stock_changelog GROUP BY ALL
    ),
    walked AS (
        SELECT *, lag({IS_ADDITION}, 1, false) OVER history AS was_live,
               lag((name, qty, depot)) OVER history AS old_values
        FROM ({_APPLICABLE_CHANGES}) WINDOW history AS (PARTITION BY id ORDER BY _seq, {KIND_RANK})
    )
    SELECT _seq, _row_kind, 'repeated' AS problem, id FROM stock WHERE copies > 1
    UNION ALL
    SELECT _seq, _row_kind, 'unknown_kind', id FROM stock WHERE ({IS_VALID_KIND}) IS NOT TRUE
    UNION ALL
    SELECT _seq, _row_kind, 'no_id', id FROM stock WHERE id IS NULL
    UNION ALL
    SELECT _seq, _row_kind, 'unpaired', id FROM stock own
    WHERE _row_kind IN ('-U', '+U') AND NOT EXISTS (FROM stock other WHERE {_IS_UPDATE_PAIR})
    UNION ALL
    SELECT _seq, _row_kind, 'not_live', id FROM walked WHERE NOT was_live AND NOT {IS_ADDITION}
    UNION ALL
    SELECT _seq, _row_kind, 'already_live', id FROM walked WHERE was_live AND {IS_ADDITION}
    UNION ALL
    SELECT _seq, _row_kind, 'wrong_before_image', id FROM walked
    WHERE was_live AND _row_kind = '-U' AND old_values IS DISTINCT FROM (name, qty, depot)
"""

CHANGELOG_BALANCE = f"""
    WITH signed AS (
        SELECT depot, coalesce(qty, 0)::BIGINT AS qty, if({IS_ADDITION}, 1, -1) AS sign,
               sign = 1 AND row_number() OVER (
                   PARTITION BY id ORDER BY _seq DESC, {KIND_RANK} DESC
               ) = 1 AS is_live
        FROM ({_APPLICABLE_CHANGES})
    )
    SELECT depot, sum(sign)::BIGINT AS net_rows, sum(sign * qty)::BIGINT AS net_qty,
           count(*) FILTER (is_live) AS live_rows, sum(if(is_live, qty, 0))::BIGINT AS live_qty,
           net_rows = live_rows AND net_qty = live_qty AS balanced
    FROM signed GROUP BY depot
"""

FILTERED_VIEW_CHANGELOG = f"""
    WITH inside AS (SELECT DISTINCT * FROM stock_changelog WHERE {IS_VALID_KIND} AND qty < 10)
    SELECT own._seq, own._row_kind AS source_kind,
           CASE WHEN other._seq IS NULL AND own._row_kind = '-U' THEN '-D'
                WHEN other._seq IS NULL AND own._row_kind = '+U' THEN '+I'
                ELSE own._row_kind END AS _row_kind,
           own.id, own.name, own.qty
    FROM inside own LEFT JOIN inside other ON {_IS_UPDATE_PAIR}
"""

_DEPOT_TOTALS = f"""
    SELECT _seq, _row_kind AS source_kind, depot,
           (sum(sign) OVER history)::BIGINT AS n, (sum(amount) OVER history)::BIGINT AS total,
           n - sign AS old_n, total - amount AS old_total, n > 0 AS live, old_n > 0 AS was_live
    FROM (
        SELECT DISTINCT *, if({IS_ADDITION}, 1, -1)::BIGINT AS sign,
               sign * coalesce(qty, 0) AS amount
        FROM stock_changelog WHERE {IS_VALID_KIND}
    )
    WINDOW history AS (PARTITION BY depot ORDER BY _seq, {KIND_RANK})
"""

RUNNING_TOTAL_CHANGELOG = f"""
    SELECT _seq, source_kind, _row_kind, depot, n, total
    FROM ({changes(_DEPOT_TOTALS, "_seq, source_kind, depot", "n", "total")})
"""

_RANK_TRANSITIONS = f"""
    WITH steps AS (
        SELECT batch_no, lead(batch_no) OVER (ORDER BY batch_no) AS next_no
        FROM (SELECT DISTINCT batch_no FROM shelf_upserts)
    ),
    states AS (
        SELECT steps.*, id, depot, qty, live
        FROM steps JOIN ({DEDUPLICATED_UPSERTS}) sent ON sent.batch_no <= steps.batch_no
        QUALIFY row_number() OVER (PARTITION BY steps.batch_no, id ORDER BY seq DESC) = 1
    ),
    ranks AS (
        SELECT batch_no, next_no, depot, id, qty,
               (row_number() OVER (PARTITION BY batch_no, depot ORDER BY qty DESC, id))::INT
               AS rank_no
        FROM states WHERE live AND depot IS NOT NULL AND qty IS NOT NULL QUALIFY rank_no <= 3
    ),
    older AS (
        SELECT next_no AS batch_no, depot, rank_no, id AS old_id, qty AS old_qty
        FROM ranks WHERE next_no IS NOT NULL
    )
    SELECT *, old_id IS NOT NULL AS was_live, id IS NOT NULL AS live
    FROM ranks FULL JOIN older USING (batch_no, depot, rank_no)
    WHERE (id, qty) IS DISTINCT FROM (old_id, old_qty)
"""

TOP_RANKS_CHANGELOG = changes(
    _RANK_TRANSITIONS, "batch_no, depot, rank_no", "id", "qty"
)

KEY_CHANGE_LINEAGE = f"""
    WITH RECURSIVE links AS (
        SELECT DISTINCT own._seq, own.id, other.id AS other_id
        FROM stock_changelog own JOIN stock_changelog other ON {_IS_UPDATE_PAIR}
        WHERE own.id <> other.id
    ),
    reach AS (
        SELECT id, id AS reached FROM links
        UNION
        SELECT reach.id, links.other_id FROM reach JOIN links ON links.id = reach.reached
    ),
    members AS (
        SELECT id, min(reached) AS lineage_id, count(*) AS lineage_ids FROM reach GROUP BY id
    ),
    counted AS (
        SELECT lineage_id, count(DISTINCT _seq) AS key_changes
        FROM links JOIN members USING (id) GROUP BY lineage_id
    )
    SELECT id, lineage_id, lineage_ids, key_changes FROM members JOIN counted USING (lineage_id)
"""

CHANGELOG_HISTORY = f"""
    SELECT id, count(*) FILTER ({IS_ADDITION}) OVER history AS version_no, name, qty, depot,
           _seq AS from_seq, lead(_seq) OVER history AS to_seq, changed_at AS valid_from,
           lead(changed_at) OVER history AS valid_to, to_seq IS NULL AS is_current
    FROM ({_APPLICABLE_CHANGES}) WINDOW history AS (PARTITION BY id ORDER BY _seq, {KIND_RANK})
    QUALIFY {IS_ADDITION}
"""
