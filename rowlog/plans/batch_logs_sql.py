"""DuckDB SQL equivalents of the jobs in :mod:`rowlog.plans.batch_logs`."""

from rowlog.plans.shared_sql import (
    KIND_COUNTS,
    IS_VALID_KIND,
    expand_upserts_sql,
    message,
)

LOG_PURCHASES = f"""
    SELECT {message("purchases", "'+I'", "event_id", "user_id", "event_type")} AS message,
           count(*) OVER () AS numberOfInsertRecords
    FROM events WHERE event_type = 'purchase'
"""

LOG_SINK_BATCH = f"""
    SELECT 'INFO' AS level,
           {message("", "'+I'", "id", "name", "qty", "depot", "taken_on")} AS message
    FROM shelf_snapshots
"""

LOG_SINK_SQL = f"""
    SELECT {message("orders", "'+I'", "o_orderkey", "c_name", "o_orderstatus", "o_orderdate::DATE")}
           AS message
    FROM orders LEFT JOIN customer ON o_custkey = c_custkey
"""

LOG_SINK_CATALOG = f"""
    SELECT 'audit' AS sink_table, false AS refused,
           if(_seq IS NULL, NULL, {message("Audit", "_row_kind", "id", "name", "qty")}) AS message,
           count(*) FILTER ({IS_VALID_KIND}) OVER () AS counted_rows
    FROM range(1) LEFT JOIN stock_changelog ON true
    UNION ALL
    SELECT 'plain', false, if(_seq IS NULL, NULL, {message("", "_row_kind", "id", "name", "qty")}),
           count(*) FILTER ({IS_VALID_KIND}) OVER ()
    FROM range(1) LEFT JOIN stock_changelog ON _row_kind IS DISTINCT FROM '-U'
    UNION ALL
    SELECT 'quiet', false, NULL, count(*) FROM stock_changelog WHERE _row_kind IN ('+I', '+U', '-D')
    UNION ALL
    SELECT 'typo', true, NULL, 0
"""

LOG_LEVEL_ROUTING = f"""
    SELECT 'INFO' AS threshold, 'INFO' AS level,
           {message("worker", "'+I'", "doc_id", "source", "text")} AS message,
           count(*) OVER () AS numberOfInsertRecords
    FROM documents
    UNION ALL
    SELECT 'WARN', NULL, NULL, count(*) FROM documents
"""

LOG_MULTILINE_VALUES = f"""
    SELECT {message("{} %s", "'+I'", "doc_id", "lang", "text")} AS message FROM documents
"""

LOG_CHANGELOG = f"""
    SELECT {message("stock", "_row_kind", "id", "name", "qty", "depot")} AS message,
           count(*) FILTER (_row_kind IN ('+I', '+U', '-D')) OVER () AS counted_rows
    FROM stock_changelog WHERE _row_kind IS DISTINCT FROM '-U'
"""

_USER_UPSERTS = """
    SELECT user_id, event_id AS seq, event_type, event_type IS DISTINCT FROM 'error' AS live,
           CASE WHEN abs(value) <= 1e15 THEN CAST(round(value * 100) AS BIGINT) END AS cents
    FROM events WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, event_id ORDER BY event_type DESC NULLS LAST, cents DESC NULLS LAST
    ) = 1
"""

LOG_EVENT_CHANGELOG = f"""
    SELECT {message("users", "_row_kind", "user_id", "event_type", "cents")} AS message
    FROM ({expand_upserts_sql(_USER_UPSERTS, "user_id", "user_id", "event_type", "cents")})
"""

MUTED_WRITE = f"""
    SELECT 'stock_changelog' AS source_table, {KIND_COUNTS}, 0::BIGINT AS row_messages
    FROM stock_changelog
    UNION ALL
    SELECT 'lineitem', count(*), 0, 0, 0, 0 FROM lineitem
"""

LOG_SINK_FANOUT = f"""
    WITH sized AS (
        SELECT *, strlen({message("", "_row_kind", "id", "name", "qty")}) AS size
        FROM stock_changelog
    )
    SELECT 'full' AS sink, {KIND_COUNTS}, count(*) AS row_messages,
           coalesce(sum(size + strlen('full')), 0)::BIGINT AS message_bytes
    FROM sized
    UNION ALL
    SELECT 'negative', {KIND_COUNTS}, count(*), coalesce(sum(size), 0)::BIGINT
    FROM sized WHERE qty < 0 AND _row_kind IS DISTINCT FROM '-U'
    UNION ALL
    SELECT 'meter', {KIND_COUNTS}, 0, 0 FROM sized WHERE _row_kind IS DISTINCT FROM '-U'
"""

ROW_KIND_COUNTS = f"""
    SELECT 'all' AS sink_mode, {KIND_COUNTS} FROM stock_changelog
    UNION ALL
    SELECT 'upsert', {KIND_COUNTS} FROM stock_changelog WHERE _row_kind IS DISTINCT FROM '-U'
    UNION ALL
    SELECT 'insert_only', count(*), 0, 0, 0 FROM stock_changelog
"""
