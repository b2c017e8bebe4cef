import pytest

from rowlog import SinkOptions
from rowlog.operators.declarations import validate_options
from rowlog.options import OPTIONS
from tests.helpers import collect_dicts, create_df
from tests.odd_tables import OPTION_VALUES


def test_missing_options_use_defaults():
    assert SinkOptions.parse({}) == SinkOptions("", False, -1, False, None)


def test_declared_options_are_parsed():
    declared = {
        "connector": "logger",
        "print-identifier": "{} %s",
        "all-changelog-mode": "TRUE",
        "records-per-second": "+050",
        "mute-output": "False",
        "log-dir": "logs",
    }
    assert SinkOptions.parse(declared) == SinkOptions("{} %s", True, 50, False, "logs")


@pytest.mark.parametrize(
    ("rate", "limited"), [(1, True), (0, False), (-1, False), (-5, False)]
)
def test_only_positive_rate_enables_rate_limiting(rate, limited):
    assert SinkOptions(records_per_second=rate).rate_limited is limited


@pytest.mark.parametrize(
    ("key", "text"),
    [
        ("records-per-second", "abc"),
        ("records-per-second", "1.5"),
        ("records-per-second", "2147483648"),
        ("mute-output", "maybe"),
        ("print-identifer", "misspelt"),
        ("connector", "print"),
        ("log-dir", ""),
    ],
)
def test_invalid_option_error_includes_key(key, text):
    with pytest.raises(ValueError, match=key):
        SinkOptions.parse({key: text})


def test_all_invalid_options_are_reported_in_one_error():
    with pytest.raises(ValueError, match="'colour'.*'mute-output'"):
        SinkOptions.parse({"colour": "red", "mute-output": "1"})


def test_constructor_rejects_wrong_argument_type():
    with pytest.raises(TypeError, match="mute_output"):
        SinkOptions(mute_output="false")


def test_validate_options_matches_sink_options_parse(spark):
    cases = [(key, value) for key, values in OPTION_VALUES.items() for value in values]
    configs = [{"connector": "logger", key: value} for key, value in cases]
    rows = [
        (sink_id, *item)
        for sink_id, config in enumerate(configs)
        for item in config.items()
    ]
    options_df = create_df(
        spark, rows, "sink_id bigint, opt_key string, opt_value string"
    )
    for row in collect_dicts(validate_options(options_df)):
        if row["is_valid"]:
            resolved = SinkOptions(
                **{option.name: row[option.name] for option in OPTIONS}
            )
            assert SinkOptions.parse(configs[row["sink_id"]]) == resolved
        else:
            with pytest.raises(ValueError, match=row["bad_keys"]):
                SinkOptions.parse(configs[row["sink_id"]])
