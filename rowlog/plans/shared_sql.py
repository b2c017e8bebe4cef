"""DuckDB SQL fragments shared by the queries of several jobs."""

IS_VALID_KIND = "_row_kind IN ('+I', '-U', '+U', '-D')"
IS_ADDITION = "_row_kind IN ('+I', '+U')"
KIND_RANK = "list_position(['-U', '-D', '+I', '+U'], _row_kind)"

KIND_COUNTS = """
    count(*) FILTER (_row_kind = '+I') AS numberOfInsertRecords,
    count(*) FILTER (_row_kind = '-U') AS numberOfUpdateBeforeRecords,
    count(*) FILTER (_row_kind = '+U') AS numberOfUpdateAfterRecords,
    count(*) FILTER (_row_kind = '-D') AS numberOfDeleteRecords
"""

# Shelf upserts deduplicated by (id, seq), keeping the row from the earliest batch.
DEDUPLICATED_UPSERTS = """
    SELECT *, NOT coalesce(deleted, false) AS live FROM shelf_upserts
    QUALIFY row_number() OVER (PARTITION BY id, seq ORDER BY batch_no) = 1
"""

LATEST_SNAPSHOT = """
    SELECT DISTINCT id, name, qty, depot FROM shelf_snapshots
    WHERE taken_on = (SELECT max(taken_on) FROM shelf_snapshots)
"""


def message(identifier: str, kind: str, *fields: str) -> str:
    """Build SQL that formats a row message from the SQL expressions ``kind`` and ``fields``."""
    kind, *field_exprs = [
        f"coalesce(CAST({expr} AS VARCHAR), 'null')" for expr in (kind, *fields)
    ]
    fields_sql = " || ', ' || ".join(field_exprs)
    return f"'{identifier}-toString: ' || {kind} || '[' || {fields_sql} || ']'"


def changes(transitions_sql: str, passthrough_cols: str, *value_cols: str) -> str:
    """Build a changelog query from rows with ``was_live``, ``live``, ``<col>``, ``old_<col>``."""
    new_cols = ", ".join(value_cols)
    old_cols = ", ".join(f"old_{col}" for col in value_cols)
    return f"""
        WITH transitions AS ({transitions_sql})
        SELECT {passthrough_cols}, if(was_live, '+U', '+I') AS _row_kind, {new_cols} FROM transitions WHERE live
        UNION ALL
        SELECT {passthrough_cols}, if(live, '-U', '-D'), {old_cols} FROM transitions WHERE was_live
    """


def expand_upserts_sql(
    upserts_sql: str, key_cols: str, passthrough_cols: str, *value_cols: str
) -> str:
    """Build a changelog query from deduplicated upserts with ``seq``, ``live``, keys and values."""
    old_cols = ", ".join(f"lag({col}) OVER history AS old_{col}" for col in value_cols)
    transitions_sql = f"""
        SELECT *, seq AS _seq, lag(live, 1, false) OVER history AS was_live, {old_cols}
        FROM ({upserts_sql}) WINDOW history AS (PARTITION BY {key_cols} ORDER BY seq NULLS FIRST)
        QUALIFY seq IS NOT NULL
    """
    return changes(transitions_sql, passthrough_cols, *value_cols)
