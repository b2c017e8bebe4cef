"""Tests for jobs with no SQL equivalent, using Python reference implementations or invariants."""

import json
import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timezone
from statistics import fmean

import numpy as np
import pytest

from rowlog.functions.kinds import COUNTERS, KINDS
from rowlog.plans import batch_logs, formats, sizing, stream_changelogs
from tests.helpers import collect_dicts, message, read_table_rows, read_logs_by_writer
from tests.odd_tables import PAYLOADS

NESTED_COLUMNS = ["readings", "tags", "place", "boxes"]


def text_of(value):
    if value is None:
        return "null"
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, bytes):
        return value.hex().upper()
    if isinstance(value, (float, np.floating)):
        return format_number(value)
    if isinstance(value, datetime):
        utc_value = value.astimezone(timezone.utc) if value.tzinfo else value
        return utc_value.strftime("%Y-%m-%d %H:%M:%S.%f").rstrip("0").rstrip(".")
    if isinstance(value, Counter):
        return "{" + ", ".join(f"{key} -> {value[key]}" for key in sorted(value)) + "}"
    if isinstance(value, dict):
        return "{" + ", ".join(map(text_of, value.values())) + "}"
    if isinstance(value, list):
        return "[" + ", ".join(map(text_of, value)) + "]"
    return str(value)


def format_number(value):
    if not math.isfinite(value):
        return {"nan": "NaN", "inf": "Infinity", "-inf": "-Infinity"}[str(value)]
    if value == 0 or 1e-3 <= abs(float(value)) < 1e7:
        return np.format_float_positional(value, trim="0")
    mantissa, exponent = np.format_float_scientific(value, trim="0").split("e")
    return f"{mantissa}E{int(exponent)}"


def expected_typed_messages(data_dir, identifier, column_filter):
    converters = {
        "ratio": np.float32,
        "wait_days": "INTERVAL '{}' DAY".format,
        "tags": lambda tags: Counter(tag for tag in tags if tag is not None),
    }
    messages = []
    for row in read_table_rows(data_dir, "typed_rows"):
        row |= {
            name: converters[name](row[name])
            for name in converters
            if row[name] is not None
        }
        fields = [
            text_of(value)
            for name, value in row.items()
            if name == "row_id" or column_filter(name)
        ]
        messages.append((row["row_id"], message(identifier, "+I", *fields)))
    return sorted(messages)


@pytest.mark.parametrize(
    ("job", "identifier", "wanted"),
    [
        (formats.format_log_lines, "types", lambda name: name not in NESTED_COLUMNS),
        (formats.format_nested_lines, "", lambda name: name in NESTED_COLUMNS),
        (formats.log_types_sql, "types", lambda name: True),
    ],
)
def test_typed_rows_match_reference_formatting(
    spark, data_dir, job, identifier, wanted
):
    actual = sorted(map(tuple, job(spark, data_dir).collect()))
    assert actual == expected_typed_messages(data_dir, identifier, wanted)


def test_each_key_is_logged_in_order_by_one_writer(spark, data_dir):
    expected = defaultdict(lambda: defaultdict(list))
    for row in read_table_rows(data_dir, "stock_changelog"):
        text = message("stock", row["_row_kind"], row["id"], row["name"], row["qty"])
        expected[text_of(row["id"])][
            row["_seq"], row["_row_kind"] not in ("-U", "-D")
        ].append(text)

    records = sorted(
        collect_dicts(batch_logs.changelog_all(spark, data_dir)),
        key=lambda r: r["record_no"],
    )
    assert len({(r["writer_no"], r["record_no"]) for r in records}) == len(records)
    records_by_key = defaultdict(list)
    for record in records:
        records_by_key[record["message"].split("[")[1].split(",")[0]].append(record)

    assert records_by_key.keys() == expected.keys()
    for key, key_records in records_by_key.items():
        assert len({record["writer_no"] for record in key_records}) == 1
        messages = iter(record["message"] for record in key_records)
        for _, tied_messages in sorted(expected[key].items()):
            assert sorted(next(messages) for _ in tied_messages) == sorted(
                tied_messages
            )
        assert next(messages, None) is None


def test_key_sampling_logs_all_rows_of_sampled_keys(spark, data_dir):
    counts = Counter(
        r["id"]
        for r in read_table_rows(data_dir, "stock_changelog")
        if r["id"] is not None
    )
    result = collect_dicts(batch_logs.log_key_sample(spark, data_dir))
    assert sorted((row["id"], row["input_rows"]) for row in result) == sorted(
        counts.items()
    )
    assert all(
        row["logged_rows"] == row["input_rows"] * row["chosen"] for row in result
    )
    assert abs(
        sum(row["chosen"] for row in result) - 0.05 * len(counts)
    ) <= 1 + math.sqrt(len(counts))


def decode(payload):
    """Parse a JSON payload into (kind, id, name, qty), or return None if it is invalid."""
    try:
        document = json.loads(payload or "", parse_constant=int)
    except ValueError:
        return None
    if not isinstance(document, dict):
        return None
    kind, key, name, qty = values = tuple(
        map(document.get, ("_row_kind", "id", "name", "qty"))
    )
    strings_valid = all(text is None or type(text) is str for text in (kind, name))
    numbers_valid = all(
        number is None or (type(number) is int and -limit <= number < limit)
        for number, limit in ((key, 2**63), (qty, 2**31))
    )
    return values if strings_valid and numbers_valid else None


def test_reference_decoder_matches_expected_payload_values():
    assert {payload: decode(payload) for payload in PAYLOADS} == PAYLOADS


def test_feed_messages_are_logged_dropped_or_quarantined(spark, data_dir, tmp_path):
    messages = read_table_rows(data_dir, "feed_messages")
    expected = []
    for row in messages:
        decoded = decode(row["payload"])
        if decoded is None:
            expected.append((row["msg_id"], "quarantined", None))
        elif decoded[0] == "-U":
            expected.append((row["msg_id"], "dropped", None))
        else:
            text = message("feed", decoded[0], row["msg_id"], *decoded[1:])
            expected.append((row["msg_id"], "logged", text))

    result = batch_logs.log_json_feed(spark, data_dir, str(tmp_path))
    assert sorted(map(tuple, result.collect())) == sorted(expected)
    quarantined = collect_dicts(
        spark.read.parquet(f"{tmp_path}/quarantine").orderBy("msg_id")
    )
    invalid_rows = [row for row in messages if decode(row["payload"]) is None]
    assert quarantined == sorted(invalid_rows, key=lambda row: row["msg_id"])


@pytest.mark.parametrize(
    "job",
    [batch_logs.log_event_changelog, stream_changelogs.log_aggregate_changelog_stream],
)
def test_derived_changelog_can_be_replayed_in_log_order(spark, odd_dir, log_dir, job):
    job(spark, odd_dir, log_dir)
    state, pending_updates = {}, set()
    for log in sorted(
        read_logs_by_writer(spark, log_dir), key=lambda log: log[0]["batch_id"]
    ):
        for record in log:
            kind, key, values = re.search(
                r": (..)\[(.*?), (.*)", record["message"]
            ).groups()
            assert (key in pending_updates) == (kind == "+U")
            assert state.pop(key, None) == (values if kind in ("-U", "-D") else None)
            pending_updates ^= {key} if kind in ("-U", "+U") else set()
            if kind in ("+I", "+U"):
                state[key] = values
        assert not pending_updates
    assert state


def test_rate_limited_write_logs_all_rows_without_exceeding_limit(spark, data_dir):
    rate = 500
    snapshots = read_table_rows(data_dir, "shelf_snapshots")
    records = collect_dicts(batch_logs.rate_limited_write(spark, data_dir, rate=rate))
    expected = [
        message("paced", "+I", row["id"], row["qty"], row["taken_on"])
        for row in snapshots
    ]
    assert sorted(record["message"] for record in records) == sorted(expected)
    for writer in {record["writer_no"] for record in records}:
        times = sorted(
            r["elapsed_seconds"] for r in records if r["writer_no"] == writer
        )
        assert all(
            seconds >= row_count / rate for row_count, seconds in enumerate(times, 1)
        )


def test_writer_counters_sum_to_totals(spark, data_dir):
    changes = read_table_rows(data_dir, "stock_changelog")
    result = collect_dicts(batch_logs.row_kind_counts_per_writer(spark, data_dir))
    assert len(result) == 32
    for kind, name in COUNTERS.items():
        counts_by_key = Counter(
            row["id"] for row in changes if row["_row_kind"] == kind
        )
        writers = [row for row in result if row["counter_name"] == name]
        assert sorted(row["writer_no"] for row in writers) == list(range(8))
        assert {row["total_count"] for row in writers} == {counts_by_key.total()}
        assert sum(row["writer_count"] for row in writers) == counts_by_key.total()
        assert max(row["writer_count"] for row in writers) >= max(
            counts_by_key.values(), default=0
        )


def row_kinds_by_batch(data_dir):
    kind_counts = defaultdict(Counter)
    for row in read_table_rows(data_dir, "stock_changelog"):
        kind_counts[row["batch_no"]][row["_row_kind"]] += 1
    return dict(sorted(kind_counts.items()))


def assert_key_estimates_are_close(spark, data_dir):
    keys_by_batch = defaultdict(list)
    for row in read_table_rows(data_dir, "shelf_upserts"):
        keys_by_batch[row["batch_no"]].append(row["id"])
    result = collect_dicts(
        sizing.approx_changed_keys(spark, data_dir).orderBy("batch_no")
    )
    seen_keys = set()
    assert [row["batch_no"] for row in result] == sorted(keys_by_batch)
    for row in result:
        batch_keys = keys_by_batch[row["batch_no"]]
        seen_keys.update(batch_keys)
        assert row["row_count"] == len(batch_keys)
        assert row["batch_keys"] == pytest.approx(len(set(batch_keys)), rel=0.05, abs=2)
        assert row["keys_so_far"] == pytest.approx(len(seen_keys), rel=0.05, abs=2)


def test_distinct_key_estimates_are_within_tolerance(spark, data_dir):
    assert_key_estimates_are_close(spark, data_dir)


def test_distinct_key_estimates_are_within_tolerance_at_high_cardinality(
    spark, larger_sample_dir
):
    assert_key_estimates_are_close(spark, larger_sample_dir)


def test_hot_keys_are_detected_and_counted(spark, data_dir):
    counts = Counter(
        r["id"]
        for r in read_table_rows(data_dir, "stock_changelog")
        if r["id"] is not None
    )
    total = counts.total()
    hot_keys = [
        (key, count, total) for key, count in counts.items() if count * 200 >= total
    ]
    assert sorted(
        map(tuple, sizing.approx_hot_keys(spark, data_dir).collect())
    ) == sorted(hot_keys)


def test_message_size_totals_are_exact_and_quantiles_within_tolerance(spark, data_dir):
    sizes_by_kind = defaultdict(list)
    for row in read_table_rows(data_dir, "stock_changelog"):
        if row["_row_kind"] in KINDS:
            fields = [row[name] for name in ("_row_kind", "id", "name", "qty", "depot")]
            sizes_by_kind[row["_row_kind"]].append(
                len(message("stock", *fields).encode())
            )

    result = collect_dicts(sizing.approx_message_sizes(spark, data_dir))
    assert sorted(row["_row_kind"] for row in result) == sorted(sizes_by_kind)
    for row in result:
        sizes = sizes_by_kind[row["_row_kind"]]
        exact_stats = row["messages"], row["total_bytes"], row["max_bytes"]
        assert exact_stats == (len(sizes), sum(sizes), max(sizes))
        for percentile in (50, 90, 99):
            estimate = row[f"p{percentile}_bytes"]
            assert estimate in sizes
            assert fmean(size < estimate for size in sizes) <= percentile / 100 + 0.002
            assert fmean(size <= estimate for size in sizes) >= percentile / 100 - 0.002


def test_forecast_reports_correct_actuals_and_baselines(spark, data_dir):
    hourly_counts = Counter(
        (row["depot"], row["changed_at"].date(), row["changed_at"].hour)
        for row in read_table_rows(data_dir, "stock_changelog")
        if row["depot"] is not None and row["changed_at"] is not None
    )
    *train_days, holdout_day = sorted({day for _, day, _ in hourly_counts}) or [None]
    depots = {depot for depot, day, _ in hourly_counts if day in train_days}

    result = collect_dicts(sizing.change_volume_forecast(spark, data_dir))
    depot_hours = sorted((row["depot"], row["hour_of_day"]) for row in result)
    assert depot_hours == sorted(
        (depot, hour) for depot in depots for hour in range(24)
    )
    for row in result:
        depot, hour = row["depot"], row["hour_of_day"]
        assert row["actual_rows"] == hourly_counts[depot, holdout_day, hour]
        assert row["baseline_rows"] == fmean(
            hourly_counts[depot, day, hour] for day in train_days
        )
        assert 0 <= row["predicted_rows"] < math.inf


@pytest.mark.parametrize("tables", ["sample_dir", "larger_sample_dir"])
def test_forecast_outperforms_baseline_on_holdout_day(spark, request, tables):
    result = collect_dicts(
        sizing.change_volume_forecast(spark, request.getfixturevalue(tables))
    )

    def sum_squared_errors(column):
        return sum((row[column] - row["actual_rows"]) ** 2 for row in result)

    assert sum_squared_errors("predicted_rows") < sum_squared_errors("baseline_rows")
