"""Generate small edge-case tables that still satisfy the few invariants of the real tables.

All rows are synthetic test data, including the malformed log lines and JSON payloads.
"""

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from rowlog.functions.kinds import COUNTER_NAMES

BATCH_NUMBERS = [-1, 2, 3, 4, 7]
NAMES = [
    None,
    "",
    "null",
    " a ",
    "a, b]",
    "{} %s",
    "x-toString: +I[1]",
    "two\nlines",
    "日志😀",
    "b",
]
QUANTITIES = [None, 0, 3, 9, 10, -4, 2**31 - 1, -(2**31)]
DEPOTS = [None, "", "north", "North", "north ", "null"]
IDS = [1, 1, 1, 1, 1, 0, -5, 2**63 - 1, -(2**63), *range(2, 12)]
# The second entry falls in a daylight saving time gap in New York.
TIMES = [
    None,
    datetime(2024, 3, 10, 2, 30),
    datetime(1969, 12, 31, 23, 59, 59, 999_000),
    datetime(2024, 3, 7, 1, 59, 59, 999_999),
    datetime(2024, 3, 10, 3),
    datetime(2024, 3, 13, 3),
]

# Maps each payload to its expected (kind, id, name, qty), or to None if it is invalid.
PAYLOADS = {
    '{"_row_kind": "+I", "id": 1, "name": "a", "qty": 2}': ("+I", 1, "a", 2),
    ' {\n"qty":-0,\t"_row_kind" : "-D"} ': ("-D", None, None, 0),
    '{"_row_kind": "-U", "id": 1}': ("-U", 1, None, None),
    '{"_row_kind": "\\u002dU"}': ("-U", None, None, None),
    '{"_row_kind": "-u", "name": "\\"\\n\\ud83d\\ude00"}': ("-u", None, '"\n😀', None),
    '{"id": 9223372036854775807, "qty": -2147483648}': (
        None,
        2**63 - 1,
        None,
        -(2**31),
    ),
    '{"ID": "x", "more": [1e999, {"id": "y"}], "name": null}': (None, None, None, None),
    '{"\\u0069d": 4, "name": "5"}': (None, 4, "5", None),
    "{}": (None, None, None, None),
    **dict.fromkeys(
        [None, "", " ", "null", "5", '"a"', "[]", '[{"id": 1}]', "nonsense"]
    ),
    **dict.fromkeys(
        ['{"id": 1', '{"id": 1}}', '{"id": 1} x', "{} {}", "{},{}", "{}]", "{},"]
    ),
    **dict.fromkeys(
        ['{"id": "1"}', '{"id": 1.0}', '{"id": 1e2}', '{"id": true}', '{"id": 01}']
    ),
    **dict.fromkeys(
        ['{"id": 9223372036854775808}', '{"qty": 2147483648}', '{"qty": [1]}']
    ),
    **dict.fromkeys(
        ['{"name": 5}', '{"name": {}}', '{"_row_kind": false}', "{'id': 1}"]
    ),
    **dict.fromkeys(['{"id": 1,}', '{"other": NaN}', '{"name": "a\nb"}', '{"id": +1}']),
}

OPTION_VALUES = {
    "connector": ["logger", "logger", "logger", "logger", "Logger", "print"],
    "print-identifier": ["", "a\nb", "{}"],
    "all-changelog-mode": ["true", "FALSE", "tRuE", "true\n", "1"],
    "records-per-second": [
        "2",
        "+003",
        "0",
        "-1",
        "2147483647",
        "2147483648",
        " 5",
        "1.0",
        "٣",
    ],
    "mute-output": ["TRUE", "false", "yes", ""],
}

LOG_BODIES = [
    " INFO writer 0 is open",
    " INFO writer 0 is open ",
    " INFO rate cap 2/s",
    " INFO rate cap 0003/s",
    " INFO rate cap 12345678901/s",
    " INFO output muted",
    " WARN output muted",
    " INFO t-toString: +I[1, apple, 3]",
    " INFO t-toString: +I[1, apple, 3]",
    " INFO t-toString: +U[01, a, b], c, null]",
    " INFO T-toString: +U[2, null, -7]",
    " INFO -toString: -U[2, , 5]",
    " INFO -toString: +I[-3, , 5]",
    " INFO 日志-toString: -D[2, x-toString: +I[9, y, 1], 1]",
    " INFO t-toString: +I[4, first line",
    " INFO t-toString: +I[1234567890123456789, long, 1]",
    " INFO t-toString: +I[5, 6]",
    " INFO t-toString: ??[1, apple, 3]",
    " INFO t-toString: +I",
    " ERROR failed on t-toString: +I[7, quoted, 1]",
    " INFO ",
    " INFO",
    " TRACE x",
    "4 INFO t-toString: +I[8, x, 1]",
    "",
]
OTHER_LINES = [
    None,
    "",
    "last line, 8]",
    "\tat somewhere",
    "2024-02-30 10:00:00.000 INFO t-toString: +I[6, no such day, 1]",
    "2024-03-04 24:00:00.000 INFO output muted",
    "2024-03-04T10:00:00.000 INFO writer 1 is open",
    "2024-03-04 10:00:00.00",
]


def write_edge_case_tables(schema_dir, output_dir, seed):
    chance = random.Random(seed)
    for name, generate_rows in _TABLE_GENERATORS.items():
        rows = generate_rows(chance)
        chance.shuffle(rows)
        _write_table(rows, schema_dir, output_dir, name)
    return str(output_dir)


def write_empty_tables(schema_dir, output_dir):
    for name in _TABLE_GENERATORS:
        _write_table([], schema_dir, output_dir, name)
    return str(output_dir)


def _write_table(rows, schema_dir, output_dir, name):
    schema = pq.read_schema(f"{schema_dir}/{name}.parquet")
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, f"{output_dir}/{name}.parquet")


def _add_duplicates(chance, rows):
    """Duplicate 10% of the rows and add skew by repeating one to about a third of the table."""
    return rows + chance.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)


def _random_values(chance):
    return chance.choice(NAMES), chance.choice(QUANTITIES), chance.choice(DEPOTS)


def _generate_stock_changelog(chance):
    rows = [(-(2**63), "+I", 1, "b", 3, "north", TIMES[1], 2)]
    latest_values = {}
    kind_sequences = [
        ["+I"],
        ["-D"],
        ["-U"],
        ["+U"],
        *[["-U", "+U"]] * 4,
        ["-U", "-D", "+I", "+U"],
    ]
    for seq in [*range(-40, 200, 2), 2**63 - 1]:
        key = chance.choice([None, *IDS])
        batch_no = chance.choice(BATCH_NUMBERS)
        for kind in chance.choice([*kind_sequences, [None, "+i", " -U", ""]]):
            if chance.random() < 0.1:
                key = chance.choice([None, *IDS])
                batch_no = chance.choice(BATCH_NUMBERS)
            if kind != "-U" or key not in latest_values or chance.random() < 0.3:
                latest_values[key] = _random_values(chance)
            rows.append(
                (seq, kind, key, *latest_values[key], chance.choice(TIMES), batch_no)
            )
    return _add_duplicates(chance, rows)


def _generate_shelf_upserts(chance):
    rows = {}
    for _ in range(200):
        key = chance.choice([*IDS, *range(20, 40)])
        batch_no = chance.choice(BATCH_NUMBERS)
        seq = chance.choice([-(2**63), *range(batch_no - 6, batch_no + 6)])
        name, qty, depot = _random_values(chance)
        deleted = chance.choice([None, False, False, True])
        rows[seq, key, batch_no] = (seq, key, name, qty, deleted, depot, None, batch_no)
    return _add_duplicates(chance, list(rows.values()))


def _generate_shelf_snapshots(chance):
    rows, values = [], {}
    for day in (date(1969, 12, 31), date(2024, 3, 1), date(2024, 3, 5)):
        for key in chance.sample(range(-5, 30), 25):
            if key not in values or chance.random() < 0.5:
                values[key] = chance.choice(
                    [_random_values(chance), (None, None, None)]
                )
            rows.append((key, *values[key], day))
    return _add_duplicates(chance, rows)


def _generate_feed_messages(chance):
    return [
        (msg_id, TIMES[1], payload)
        for msg_id, payload in enumerate([*PAYLOADS] * 2, -3)
    ]


def _generate_typed_rows(chance):
    floats = [
        0.0,
        -0.0,
        1e-3,
        9.99e-4,
        0.1,
        100.0,
        1e7,
        2e23,
        float("nan"),
        float("-inf"),
    ]
    utc_timestamps = [ts.replace(tzinfo=timezone.utc) for ts in TIMES[1:]]
    columns = [
        [True, False],
        [-128, 127],
        [-32768, 0],
        IDS,
        floats,
        floats,
        [Decimal("0.00"), Decimal("-0.05"), Decimal("9999999999.90")],
        NAMES,
        [b"", b"\x00\xffab"],
        [date(1969, 12, 31), date(2099, 1, 1)],
        TIMES,
        utc_timestamps,
        [0, -3, 100_000],
        [[], [None], [1, None]],
        [[], [None], ["b", "B", None, "b", "", "😀", "￮"]],
        [{"site": None, "slot": None}, {"site": "", "slot": 1}],
        [[], [None, {"tag": "x", "sizes": [None, 2]}, {"tag": None, "sizes": None}]],
    ]
    rows = [
        (key, *[chance.choice([None, *values]) for values in columns])
        for key in range(80)
    ]
    return [*rows, (-1,)]


def _generate_sink_options(chance):
    rows = []
    for sink_id in range(60):
        for key, values in OPTION_VALUES.items():
            if chance.random() < (0.9 if key == "connector" else 0.5):
                rows.append((sink_id, key, chance.choice(values)))
        for key in ("Mute-Output", "log-dir", "", "é"):
            if chance.random() < 0.05:
                rows.append((sink_id, key, "true"))
    return rows


def _generate_sink_runs(chance):
    # Lineage cases: a branching chain, a missing parent, a self-loop, a cycle and a path into it.
    parents = {
        0: None,
        **{run: run - 1 for run in range(1, 21)},
        21: 2,
        22: 99,
        23: 22,
        24: 24,
    }
    parents |= {25: 26, 26: 27, 27: 25, 28: 27}
    return [
        (run, chance.randrange(65), parent, chance.choice([0, 1, 4]), TIMES[1])
        for run, parent in parents.items()
    ]


def _generate_worker_logs(chance):
    rows = []
    for run, writer, num_lines in [
        (0, 0, 150),
        (0, 1, 30),
        (1, 0, 30),
        (2, 0, 3),
        (99, 5, 30),
    ]:
        ts = chance.choice(
            [datetime(2024, 3, 10, 1, 59, 55), datetime(1969, 12, 31, 23, 59, 55)]
        )
        for line_no in sorted(chance.sample(range(1, 2 * num_lines), num_lines)):
            ts += timedelta(milliseconds=chance.choice([0, 0, 1, 250, 499, 1000, -500]))
            line = ts.isoformat(" ", "milliseconds") + chance.choice(LOG_BODIES)
            rows.append(
                (run, writer, line_no, chance.choice([*[line] * 20, *OTHER_LINES]))
            )
    return _add_duplicates(chance, [*rows, (3, 0, 1, None), (3, 1, 9, "no start")])


def _generate_counter_samples(chance):
    rows = []
    for run, writer, num_samples in [
        (0, 0, 80),
        (0, 1, 20),
        (2, 0, 20),
        (25, 0, 9),
        (99, 0, 20),
    ]:
        ts = datetime(2024, 3, 10, 1, 30)
        readings = dict.fromkeys([*COUNTER_NAMES, "other"], 0)
        for _ in range(num_samples):
            ts += timedelta(
                seconds=chance.choice([0.000001, 150, 150, 299.999999, 300])
            )
            if chance.random() < 0.4:
                readings[chance.choice(COUNTER_NAMES)] = chance.choice(
                    [0, 1, 2, 2**40, -1]
                )
            for name, reading in readings.items():
                if chance.random() < 0.97:
                    rows.append(
                        (run, writer, name, ts, chance.choice([None, *[reading] * 30]))
                    )
    unusable_rows = [
        (4, 0, "other", TIMES[1], 5),
        (4, 1, COUNTER_NAMES[0], TIMES[1], None),
    ]
    tied_rows = [(5, writer, COUNTER_NAMES[0], TIMES[1], 7) for writer in (3, 2)]
    return _add_duplicates(chance, rows + unusable_rows + tied_rows)


def _generate_events(chance):
    values = [None, 0.125, -0.125, 1.005, 1e15, 2e15, float("nan"), float("inf")]
    event_types = [
        None,
        "purchase",
        "purchase",
        "Purchase",
        "error",
        "error ",
        "😀",
        "￮",
    ]
    rows = [
        (
            chance.randrange(40),
            chance.choice(TIMES),
            chance.choice([None, 1, 1, 2, 3]),
            chance.choice(event_types),
            chance.choice(values),
            chance.choice(NAMES),
        )
        for _ in range(150)
    ]
    return _add_duplicates(chance, rows)


def _generate_documents(chance):
    texts = [*NAMES, "a\r\nb\t\\n\"'\x00  ", "long line\n" * 20_000]
    return [
        (key, text, chance.choice([None, "en"]), text) for key, text in enumerate(texts)
    ]


def _generate_orders(chance):
    customer_keys = [None, 99, *range(len(NAMES))]
    statuses = [None, "O"]
    return [
        (
            key,
            chance.choice(customer_keys),
            chance.choice(statuses),
            1.0,
            chance.choice(TIMES),
        )
        for key in range(40)
    ]


_TABLE_GENERATORS = {
    "stock_changelog": _generate_stock_changelog,
    "shelf_upserts": _generate_shelf_upserts,
    "shelf_snapshots": _generate_shelf_snapshots,
    "feed_messages": _generate_feed_messages,
    "typed_rows": _generate_typed_rows,
    "sink_options": _generate_sink_options,
    "sink_runs": _generate_sink_runs,
    "worker_logs": _generate_worker_logs,
    "counter_samples": _generate_counter_samples,
    "events": _generate_events,
    "documents": _generate_documents,
    "orders": _generate_orders,
    "customer": lambda chance: list(enumerate(NAMES)),
    "lineitem": lambda chance: [(1,), (1,), (2,)],
}
