"""Tests for decoding field types that the stock feed does not use. All payloads are synthetic."""

import pytest

from rowlog.sources.json_feed import decode_json
from tests.helpers import collect_dicts, create_df


def test_boolean_double_and_tinyint_fields_are_validated(spark):
    expected = {
        '{"on": true, "unit price": 1.5, "n": -128}': {
            "on": True,
            "unit price": 1.5,
            "n": -128,
        },
        '{"unit price": 2}': {"on": None, "unit price": 2.0, "n": None},
        '{"unit price": 1e3}': {"on": None, "unit price": 1000.0, "n": None},
        '{"unit price": "1.5"}': None,
        '{"on": "true"}': None,
        '{"on": 1}': None,
        '{"n": 128}': None,
    }
    messages = create_df(spark, [(payload,) for payload in expected], "body string")
    decoded = decode_json(
        messages, "body", "on boolean, `unit price` double, n tinyint"
    )
    assert {row["body"]: row["decoded"] for row in collect_dicts(decoded)} == expected


def test_non_json_field_type_is_rejected(spark):
    with pytest.raises(TypeError, match="date"):
        decode_json(create_df(spark, [], "body string"), "body", "day date")
