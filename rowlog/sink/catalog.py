"""Helpers for writing to sink tables registered in the catalog::

    CREATE TABLE audit (id BIGINT) USING logger
    OPTIONS ('connector' = 'logger', 'mute-output' = 'true')

Spark stores table options but does not pass them to a Python data source, so a plain insert into
such a table fails. These functions load the options from the catalog and validate them.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from rowlog.functions.columns import quote_identifier
from rowlog.options import CONNECTOR, SinkOptions
from rowlog.sink.planned import observe_counters
from rowlog.sink.records import WriteReport


def bind_table(spark: SparkSession, table: str) -> None:
    """Apply the table's stored options to plain ``INSERT INTO`` statements in this session.

    Creates a temporary view that shadows the table's unqualified name.
    """
    name, schema, options = _load_table_definition(spark, table)
    view_ddl = _escape_braces(f"{quote_identifier(name)} ({schema.toDDL()})")
    options_sql, option_values = _options_to_sql(options)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {view_ddl} USING {CONNECTOR} OPTIONS {options_sql}",
        **option_values,
    )


def insert_into(table: str, df: DataFrame) -> WriteReport:
    """Insert ``df`` by column position using the table's stored options; return the counters."""
    spark = df.sparkSession
    observation = Observation()
    _, schema, options = _load_table_definition(spark, table)
    options_sql, option_values = _options_to_sql(options)
    spark.sql(
        f"INSERT INTO {_escape_braces(table)} WITH {options_sql} SELECT * FROM {{rows}}",
        rows=observe_counters(df.toDF(*schema.names), options, observation),
        **option_values,
    )
    return WriteReport.from_dict(observation.get)


def _load_table_definition(
    spark: SparkSession, table: str
) -> tuple[str, StructType, SinkOptions]:
    # Query the catalog directly, because DESCRIBE redacts values that look like secrets.
    state = spark._jsparkSession.sessionState()
    metadata = state.catalog().getTableMetadata(
        state.sqlParser().parseTableIdentifier(table)
    )
    if metadata.provider().isEmpty() or metadata.provider().get().lower() != CONNECTOR:
        raise ValueError(f"{table} is not declared USING {CONNECTOR}")
    converters = getattr(spark._jvm, "scala.jdk.javaapi.CollectionConverters")
    properties = converters.asJava(metadata.storage().properties())
    options = SinkOptions.parse(
        {key.lower(): value for key, value in properties.items()}
    )
    schema = StructType.fromJson(json.loads(metadata.schema().json()))
    return metadata.identifier().table(), schema, options


def _options_to_sql(options: SinkOptions) -> tuple[str, dict[str, str]]:
    """Return a SQL option list with placeholders, and the values for ``spark.sql`` to quote."""
    option_values = options.declared()
    assignments = ", ".join(f"'{key}' = {{{key}}}" for key in option_values)
    return f"({assignments})", option_values


def _escape_braces(text: str) -> str:
    return text.replace("{", "{{").replace("}", "}}")
