"""Test helpers for collecting results and tables as Python values, plus a sample changelog."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark import TaskContext

from rowlog import read_log, read_row_messages
from rowlog.functions.columns import parse_schema
from rowlog.session import create_local_dataframe

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}

CHANGE_SCHEMA = "_row_kind string, _seq bigint, id bigint, name string, qty int"
CHANGES = [
    ("+I", 1, 1, "apple", 10),
    ("+I", 2, 2, "pear", None),
    ("-U", 3, 1, "apple", 10),
    ("+U", 3, 1, "apple", 15),
    ("-D", 4, 2, "pear", None),
    ("+I", 5, 2, "pear", 7),
]


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples without using Python workers."""
    struct_type = parse_schema(schema)
    return create_local_dataframe(
        spark,
        [dict(zip(struct_type.names, row, strict=True)) for row in rows],
        struct_type,
    )


def bag(df):
    """Collect the rows of a DataFrame as a multiset of tuples."""
    return Counter(
        zip(*[_to_hashable(column.to_pylist()) for column in df.toArrow().columns])
    )


def _to_hashable(value):
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value


def collect_dicts(df):
    return df.toArrow().to_pylist()


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, query):
    """Run ``query`` in DuckDB and return its (column, Spark type) pairs and a multiset of rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = conn.sql(query)
        types = [SPARK_TYPES[str(sql_type)] for sql_type in result.types]
        return list(zip(result.columns, types)), Counter(result.fetchall())


def message(identifier, kind, *fields):
    kind, *formatted_fields = [
        "null" if value is None else str(value) for value in (kind, *fields)
    ]
    return f"{identifier}-toString: {kind}[{', '.join(formatted_fields)}]"


def logged(spark, log_dir):
    """Return the sorted row messages in a log folder."""
    return sorted(
        record["message"] for record in collect_dicts(read_row_messages(spark, log_dir))
    )


def read_logs_by_writer(spark, log_dir):
    """Return the log records grouped by writer and ordered by ``record_no``."""
    logs = {}
    for record in sorted(
        collect_dicts(read_log(spark, log_dir)), key=lambda record: record["record_no"]
    ):
        writer_key = record["run_id"], record["batch_id"], record["writer_no"]
        logs.setdefault(writer_key, []).append(record)
    return list(logs.values())


def fail_first_attempt(df):
    """Wrap ``df`` so that each task's first attempt fails after emitting all of its rows."""

    def emit_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("planned")

    return df.mapInArrow(emit_then_fail, df.schema)


def counts(report):
    """Return a report's counters as (insert, update-before, update-after, delete)."""
    return tuple(report.counters.values())
