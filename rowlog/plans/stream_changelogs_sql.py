"""DuckDB SQL equivalents of the jobs in :mod:`rowlog.plans.stream_changelogs`."""

from rowlog.plans.shared_sql import (
    DEDUPLICATED_UPSERTS,
    IS_ADDITION,
    KIND_RANK,
    IS_VALID_KIND,
    LATEST_SNAPSHOT,
    changes,
    expand_upserts_sql,
    message,
)


def _drop_stale_sql(upserts_sql: str, key_cols: str) -> str:
    return f"""
        SELECT * FROM ({upserts_sql})
        QUALIFY coalesce(seq > max(seq) OVER (
            PARTITION BY {key_cols} ORDER BY batch_no, seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), true)
    """


CHANGELOG_EXPAND_STREAM = expand_upserts_sql(
    _drop_stale_sql(DEDUPLICATED_UPSERTS, "id"), "id", "id, _seq", "name", "qty"
)

# An id starts a new generation (the `life` column) each time its state expires.
_KEY_GENERATIONS = """
    SELECT *, sum(forgotten::INT) OVER (PARTITION BY id ORDER BY batch_no, seq) AS life
    FROM (
        SELECT *, NOT coalesce(deleted, false) AS live,
               batch_no::BIGINT - lag(batch_no, 1, batch_no) OVER arrival >= 3 AS forgotten
        FROM (SELECT DISTINCT * FROM shelf_upserts)
        WINDOW arrival AS (PARTITION BY id ORDER BY batch_no, seq)
    )
"""

CHANGELOG_EXPAND_EXPIRY_STREAM = expand_upserts_sql(
    _drop_stale_sql(_KEY_GENERATIONS, "id, life"),
    "id, life",
    "batch_no, id, _seq",
    "name",
    "qty",
)

LOG_UPSERT_STREAM = f"""
    SELECT {message("shelf", "_row_kind", "id", "name", "qty")} AS message
    FROM ({CHANGELOG_EXPAND_STREAM}) WHERE _row_kind <> '-U'
"""

_RUNNING_COUNTS = """
    SELECT id, sum(count(*)) OVER (PARTITION BY id ORDER BY batch_no) AS n, n - count(*) AS old_n,
           true AS live, old_n > 0 AS was_live
    FROM stock_changelog GROUP BY id, batch_no
"""

LOG_AGGREGATE_CHANGELOG_STREAM = f"""
    SELECT {message("counts", "_row_kind", "id", "n")} AS message
    FROM ({changes(_RUNNING_COUNTS, "id", "n")})
"""

_JOIN_TRANSITIONS = f"""
    WITH steps AS (SELECT batch_no FROM shelf_upserts UNION SELECT batch_no FROM stock_changelog),
    shelf AS (
        SELECT steps.batch_no, id, live, qty AS shelf_qty
        FROM steps JOIN ({DEDUPLICATED_UPSERTS}) sent ON sent.batch_no <= steps.batch_no
        QUALIFY row_number() OVER (PARTITION BY steps.batch_no, id ORDER BY seq DESC) = 1
    ),
    stock AS (
        SELECT steps.batch_no, id, if({IS_ADDITION}, qty, NULL) AS stock_qty
        FROM steps JOIN stock_changelog sent ON sent.batch_no <= steps.batch_no
        WHERE {IS_VALID_KIND}
        QUALIFY row_number() OVER (
            PARTITION BY steps.batch_no, id ORDER BY _seq DESC, {KIND_RANK} DESC
        ) = 1
    )
    SELECT *, lag(live, 1, false) OVER history AS was_live,
           lag(shelf_qty) OVER history AS old_shelf_qty,
           lag(stock_qty) OVER history AS old_stock_qty
    FROM shelf LEFT JOIN stock USING (batch_no, id)
    WINDOW history AS (PARTITION BY id ORDER BY batch_no)
    QUALIFY live <> was_live
         OR (shelf_qty, stock_qty) IS DISTINCT FROM (old_shelf_qty, old_stock_qty)
"""

JOIN_CHANGELOG_STREAM = changes(
    _JOIN_TRANSITIONS, "batch_no, id", "shelf_qty", "stock_qty"
)

UPSERT_MERGE_STREAM = f"""
    SELECT id, name, qty, depot, seq AS last_seq FROM ({DEDUPLICATED_UPSERTS})
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1 AND live
    UNION ALL
    SELECT *, NULL FROM ({LATEST_SNAPSHOT}) WHERE id NOT IN (SELECT id FROM shelf_upserts)
"""
