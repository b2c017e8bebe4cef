"""DuckDB SQL equivalents of the jobs in :mod:`rowlog.plans.stream_logs`."""

from rowlog.plans.shared_sql import KIND_COUNTS, message

LOG_SINK_STREAM = f"""
    SELECT {message("events", "'+I'", "event_id", "ts", "user_id", "event_type", "props")}
           AS message
    FROM events
"""

LOG_STREAM_CONNECTOR = f"""
    SELECT {message("stock", "_row_kind", "id", "name", "qty")} AS message FROM stock_changelog
"""

SINK_ENGINE_METRICS = f"""
    SELECT 'stream' AS route, batch_no, {KIND_COUNTS}, count(*) AS row_messages
    FROM stock_changelog GROUP BY batch_no
    UNION ALL
    SELECT 'batch', NULL, {KIND_COUNTS}, count(*) FROM stock_changelog
    UNION ALL
    SELECT 'sql', NULL, {KIND_COUNTS}, count(*)
    FROM stock_changelog WHERE _row_kind IS DISTINCT FROM '-U'
"""

LOG_STREAM_RESTART = f"""
    SELECT if(batch_no <= 4, 1, 2) AS run_no,
           {message("stock", "_row_kind", "id", "name", "qty")} AS message
    FROM stock_changelog WHERE _row_kind IS DISTINCT FROM '-U'
"""

LOG_STREAM_CRASH_REPLAY = f"""
    SELECT {message("stock", "_row_kind", "batch_no", "id", "qty")} AS message,
           count(*) AS input_rows,
           count(*) + count(*) FILTER (batch_no = 3) AS times_logged
    FROM stock_changelog GROUP BY message
"""

LOG_STREAM_UPDATE_MODE = f"""
    SELECT batch_no, {message("activity", "'+U'", "id", "n", "last_seq")} AS message
    FROM (
        SELECT batch_no, id, sum(count(*)) OVER so_far AS n, max(max(seq)) OVER so_far AS last_seq
        FROM shelf_upserts GROUP BY batch_no, id
        WINDOW so_far AS (PARTITION BY id ORDER BY batch_no)
    )
"""

_CUMULATIVE_STOCK = """
    SELECT steps.batch_no, stock._row_kind, stock.depot
    FROM (SELECT DISTINCT batch_no FROM stock_changelog) steps
    JOIN stock_changelog stock ON stock.batch_no <= steps.batch_no
"""

LOG_STREAM_COMPLETE_MODE = f"""
    SELECT batch_no, {message("depots", "'+I'", "depot", "n", "deletes")} AS message
    FROM (
        SELECT batch_no, depot, count(*) AS n, count(*) FILTER (_row_kind = '-D') AS deletes
        FROM ({_CUMULATIVE_STOCK}) GROUP BY batch_no, depot
    )
"""

# A window closed by batch N's watermark is emitted after batch N + 1, whose rows still count.
LOG_STREAM_CLOSED_WINDOWS = f"""
    WITH clock AS (
        SELECT batch_no,
               max(max(changed_at)) OVER (
                   ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING
               ) AS seen_before,
               max(max(changed_at)) OVER () AS seen_at_end
        FROM stock_changelog GROUP BY batch_no
    ),
    hours AS (
        SELECT date_trunc('hour', changed_at) AS hour, depot, count(*) AS n
        FROM stock_changelog JOIN clock USING (batch_no)
        WHERE hour + INTERVAL 73 HOURS <= seen_at_end
          AND coalesce(hour + INTERVAL 73 HOURS > seen_before, true)
        GROUP BY hour, depot
    )
    SELECT {message("hourly", "'+I'", "hour", "depot", "n")} AS message FROM hours
"""

ROW_KIND_COUNTS_STREAM = (
    f"SELECT batch_no, {KIND_COUNTS} FROM ({_CUMULATIVE_STOCK}) GROUP BY batch_no"
)
