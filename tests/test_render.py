"""Tests that ``format_rows`` and the ``logger`` data source render each data type identically."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit

from rowlog import SinkOptions, register
from rowlog.functions.render import to_multiset
from rowlog.operators.formatting import format_rows
from rowlog.session import session_settings
from tests.helpers import CHANGE_SCHEMA, CHANGES, create_df, logged

RENDERED_LITERALS = {
    "true": "true",
    "-128Y": "-128",
    "9007199254740993L": "9007199254740993",
    "100D": "100.0",
    "-0D": "-0.0",
    "0.001D": "0.001",
    "-0.00025D": "-2.5E-4",
    "9999999.5D": "9999999.5",
    "1e7": "1.0E7",
    "2e23": "2.0E23",
    "4.9e-324": "4.9E-324",
    "0.1F": "0.1",
    "1.0e10F": "1.0E10",
    "double('nan')": "NaN",
    "float('-inf')": "-Infinity",
    "cast(1.5 AS decimal(5, 2))": "1.50",
    "cast(0.000000001 AS decimal(20, 12))": "0.000000001000",
    "cast(-0.00000012 AS decimal(9, 8))": "-0.00000012",
    "cast(0 AS decimal(9, 8))": "0.00000000",
    "'a, b] {} %s 日志'": "a, b] {} %s 日志",
    "''": "",
    "x'00ab'": "00AB",
    "x''": "",
    "date'0001-01-01'": "0001-01-01",
    "timestamp_ntz'2024-03-10 02:30:00.120'": "2024-03-10 02:30:00.12",
    "timestamp_ntz'1969-12-31 23:59:50'": "1969-12-31 23:59:50",
    "timestamp'2024-01-01 08:00:00+08:00'": "2024-01-01 00:00:00",
    "INTERVAL '-3' DAY": "INTERVAL '-3' DAY",
    "INTERVAL '1 02:03:04.5' DAY TO SECOND": "INTERVAL '1 02:03:04.5' DAY TO SECOND",
    "INTERVAL '-30:05' HOUR TO MINUTE": "INTERVAL '-30:05' HOUR TO MINUTE",
    "array(1, NULL)": "[1, null]",
    "array_repeat(1, 0)": "[]",
    "map('a', 1, 'b', NULL)": "{a -> 1, b -> null}",
    "named_struct('a', 1, 'b', cast(NULL AS int))": "{1, null}",
    "array(named_struct('a.b', map(1e7, array(x'ff'))), NULL)": "[{{1.0E7 -> [FF]}}, null]",
}
EXPECTED = sorted(
    f"-toString: +I[{', '.join(fields)}]"
    for fields in (RENDERED_LITERALS.values(), ["null"] * len(RENDERED_LITERALS))
)


def messages(df, identifier=""):
    return sorted(row.message for row in format_rows(df, identifier).collect())


def log_via_data_source(df, log_dir):
    register(df.sparkSession)
    options = SinkOptions(log_dir=log_dir).declared()
    df.write.format("logger").options(**options).mode("append").save()
    return logged(df.sparkSession, log_dir)


@pytest.fixture
def all_types(spark):
    """Return a DataFrame covering each data type, with one populated row and one all-null row."""
    return spark.range(2).selectExpr(
        *[f"if(id = 0, {value}, NULL)" for value in RENDERED_LITERALS]
    )


def test_format_rows_renders_all_types(all_types):
    assert messages(all_types) == EXPECTED


def test_data_source_renders_all_types(all_types, log_dir):
    assert log_via_data_source(all_types, log_dir) == EXPECTED


def test_session_settings_do_not_affect_rendering(spark, all_types):
    settings = {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.legacy.castComplexTypesToString.enabled": "true",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    with session_settings(spark, settings):
        assert messages(all_types) == EXPECTED


def test_renders_time_type_when_enabled(spark, log_dir):
    with session_settings(spark, {"spark.sql.timeType.enabled": "true"}):
        df = spark.sql("SELECT TIME'10:00:00', TIME'00:00:00.120'")
        expected = ["-toString: +I[10:00:00, 00:00:00.12]"]
        assert messages(df) == log_via_data_source(df, log_dir) == expected


@pytest.mark.parametrize(
    ("value", "text"),
    [("parse_json('[1]')", "[1]"), ("INTERVAL 14 MONTH", "INTERVAL '14' MONTH")],
)
def test_data_source_rejects_types_supported_only_by_format_rows(
    spark, log_dir, value, text
):
    df = spark.sql(f"SELECT {value}")
    assert messages(df) == [f"-toString: +I[{text}]"]
    with pytest.raises(
        AnalysisException, match="cast (variant|interval month) columns to string"
    ):
        log_via_data_source(df, log_dir)


def test_data_source_matches_format_rows_on_random_floats(spark, log_dir):
    rng = np.random.default_rng(0)
    typical_values = rng.normal(size=20_000) * 10.0 ** rng.integers(-5, 10, 20_000)
    doubles = np.append(
        typical_values, np.frombuffer(rng.bytes(8 * 20_000), np.float64)
    )
    floats = np.append(
        np.float32(typical_values), np.frombuffer(rng.bytes(4 * 20_000), np.float32)
    )
    doubles = np.append(doubles, np.arange(300, dtype=np.int64).view(np.float64))
    floats = np.append(floats, np.arange(300, dtype=np.int32).view(np.float32))
    df = spark.createDataFrame(pa.table({"double": doubles, "float": floats}))
    assert log_via_data_source(df, log_dir) == messages(df)


def test_renders_row_kind_first_and_omits_metadata_columns(spark):
    changes_df = create_df(spark, [CHANGES[4], (None, 6, 3, "", 1)], CHANGE_SCHEMA)
    rendered = messages(changes_df.withColumn("_tag", lit("x")), "{} %s")
    assert rendered == [
        "{} %s-toString: -D[2, pear, null]",
        "{} %s-toString: null[3, , 1]",
    ]


def test_supports_duplicate_and_special_character_column_names(spark):
    assert messages(spark.sql("SELECT 1 AS a, 2 AS A, 3 AS `b.``c`")) == [
        "-toString: +I[1, 2, 3]"
    ]


def test_to_multiset_counts_non_null_elements(spark):
    df = create_df(
        spark, [(["b", None, "B", "b"],), ([None],), (None,)], "tags array<string>"
    )
    assert messages(df.select(to_multiset(col("tags")))) == [
        "-toString: +I[null]",
        "-toString: +I[{B -> 1, b -> 2}]",
        "-toString: +I[{}]",
    ]
