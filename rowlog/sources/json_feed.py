"""Decode JSON change messages against a declared schema."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    is_variant_null,
    lit,
    schema_of_variant,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    StructType,
)

DECODED_COLUMN = "decoded"


def decode_json(messages_df: DataFrame, payload_col: str, schema: str) -> DataFrame:
    """Parse ``payload_col`` into a ``decoded`` struct column, which is null for invalid payloads.

    A valid payload is exactly one JSON object in which every field of ``schema`` is missing, null
    or of the declared type. Extra fields are ignored. Unlike ``from_json``, this does not coerce
    types: ``5`` is not a string, and neither ``"5"`` nor ``5.0`` is an integer. Supported field
    types are strings, booleans, integers and doubles.
    """
    fields = StructType.fromDDL(schema)
    document = col("_document")
    extracted_fields = struct(
        *[
            variant_get(document, f'$["{f.name}"]', "variant").alias(f.name)
            for f in fields
        ]
    )
    is_object = try_variant_get(document, "$", "map<string,variant>").isNotNull()

    values = [col("_found")[field.name] for field in fields]
    type_checks = [
        _matches_type(value, field.dataType) for value, field in zip(values, fields)
    ]
    decoded = struct(
        *[v.try_cast(f.dataType).alias(f.name) for v, f in zip(values, fields)]
    )
    return (
        messages_df.withColumn("_document", _parse_strict_json(col(payload_col)))
        .withColumn("_found", when(is_object, extracted_fields))
        .withColumn(
            DECODED_COLUMN,
            when(reduce(and_, type_checks, col("_found").isNotNull()), decoded),
        )
        .drop("_document", "_found")
    )


def _parse_strict_json(text: Column) -> Column:
    """Parse ``text`` as a variant, returning null unless it is exactly one JSON value.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array and followed by its own hash as a sentinel. The sentinel is the second
    element only if there is no trailing content.
    """
    sentinel = xxhash64(text)
    parsed_array = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    return transform(
        array(parsed_array),
        lambda pair: when(
            try_variant_get(pair, "$[1]", "bigint") == sentinel,
            variant_get(pair, "$[0]", "variant"),
        ),
    )[0]


def _matches_type(value: Column, data_type: DataType) -> Column:
    json_type = schema_of_variant(value)
    match data_type:
        case StringType():
            has_type = json_type == "STRING"
        case BooleanType():
            has_type = json_type == "BOOLEAN"
        case IntegralType():
            has_type = (json_type == "BIGINT") & value.try_cast(data_type).isNotNull()
        case DoubleType():
            has_type = json_type.rlike("^(BIGINT|DECIMAL|DOUBLE)")
        case _:
            raise TypeError(
                f"a JSON feed cannot declare a {data_type.simpleString()} field"
            )
    return value.isNull() | is_variant_null(value) | has_type
