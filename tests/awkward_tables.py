"""Small edge-case input tables with nulls, ties, duplicates, boundary values and hot keys.

All data is synthetic test data, including the deliberately malformed CSV text.
"""

import random
from datetime import timedelta

from cardsieve.schema import (
    COMPONENTS,
    CSV_NAMES,
    KEY_COMPONENTS,
    TABLE_SCHEMAS,
    VALUE_COLUMNS,
)
from tests.support import HEADER, LOADED_AT, ORIGIN, csv_line, message, transaction

EDGE_CASE_AMOUNTS = [
    0.0,
    -0.0,
    -5.25,
    1.0,
    1.005,
    9.99,
    10.0,
    100.0,
    200.0,
    200.01,
    500.0,
    500.01,
    1000.0,
]
INVALID_NUMBERS = 'inf|1e999|0x1F|4.5d|1_000|١٢|\t1|1 2|" 1"|.|e5|--1'.split("|")
HOT_SECOND = 7200.0


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all seven tables, keyed by table name."""
    rng = random.Random(seed)
    feed = _generate_feed(rng)
    return {
        "raw_transactions": _generate_transactions(rng, 900),
        "transaction_feed": feed,
        "label_reviews": _generate_reviews(rng, feed),
        "check_rules": _generate_check_rules(),
        "risk_rules": _make_rows(
            "risk_rules",
            (1, 10, 500.0, 5, 200.0),
            (2, 10, 500.0, 5, 200.0),
            (3, 0, -1.0, 300, 1000.0),
            (2**40, 2**40, 0.0, -1, 1e9),
        ),
        **_generate_landing_tables(rng),
    }


def _make_rows(table_name: str, *rows: tuple) -> list[dict]:
    return [dict(zip(TABLE_SCHEMAS[table_name].names, row)) for row in rows]


def _generate_transactions(rng: random.Random, count: int) -> list[dict]:
    """Generate skewed transactions: a third share one timestamp, half of them as duplicates."""

    def random_transaction(time_s: float) -> dict:
        label = rng.choices([0, 1, 2, -1, None], [80, 14, 2, 1, 3])[0]
        means = {
            name: -2.0 * (label == 1 and name in KEY_COMPONENTS) for name in COMPONENTS
        }
        components = {name: round(rng.gauss(means[name], 1), 1) for name in COMPONENTS}
        components |= {"v27": 0.1, "v26": rng.choice([0.0, -0.0, 0.0, 3.0])}
        amount = rng.choice(
            [rng.choice(EDGE_CASE_AMOUNTS), round(rng.expovariate(1 / 400), 2)]
        )
        row = transaction(time_s, amount, label, **components)
        for name in ("time_s", "amount", "v1", "v9", "v14", "ingested_at"):
            if rng.random() < 0.04:
                row[name] = None
        return row

    def random_time() -> float:
        hour = rng.choice([-2, -1, 0, 0, 1, 2, 3, 23, 24, 25, 49, 50, 75, 99])
        offset_s = rng.choice([0, 0.5, 60, 300, 600, 3599, 3599.5, rng.randrange(3600)])
        return 3600.0 * hour + offset_s

    rows = [random_transaction(random_time()) for _ in range(count * 2 // 3)]
    rows += [random_transaction(HOT_SECOND) for _ in range(count // 6)]
    rows += [transaction(HOT_SECOND, 750.0, v27=0.1)] * (count // 6)
    rows += [
        row | {"time_s": row["time_s"] + gap_s}
        for row in rows[:12]
        for gap_s in (60, 120, 180.5)
        if row["time_s"] is not None
    ]
    rows += [transaction(500.0, 3.0, v26=zero, v27=0.1) for zero in (0.0, -0.0)]
    rng.shuffle(rows)
    return rows


def _generate_feed(rng: random.Random) -> list[dict]:
    messages = []
    for i, row in enumerate(_generate_transactions(rng, 420)):
        sent_at = ORIGIN + timedelta(
            seconds=rng.choice([4200, 4200.000001, 86399.5, 93000])
        )
        messages.append(message(2**60 + i * (-1) ** i, **row, sent_at=sent_at))
    feed = messages + rng.sample(messages, 40) + [messages[0]] * 200
    rng.shuffle(feed)
    return feed


def _generate_reviews(rng: random.Random, feed: list[dict]) -> list[dict]:
    reviews = []
    for review_id in rng.sample(range(1000), 300):
        reviewed_message = rng.choice(feed)
        delay = rng.choice([-60, 0, 3600, 86400, 86400.000001, 3 * 86400, 15 * 86400])
        reviews += _make_rows(
            "label_reviews",
            (
                review_id,
                rng.choices([reviewed_message["message_id"], None, 7], [90, 5, 5])[0],
                reviewed_message["sent_at"] + timedelta(seconds=delay),
                rng.choice([0, 1, 0, 1, 2, None]),
                rng.choice([None, "", " dupliqué, 二重 ", "x" * 20_000]),
            ),
        )
    return reviews + reviews[:30]


def _generate_check_rules() -> list[dict]:
    rules = [
        ("row_count", None, 1.0, None, None),
        ("row_count", "nothing", 5.0, 10.0, None),
        ("row_count", None, None, None, None),
        ("not_null", "v9", None, None, None),
        ("not_null", "v2", None, None, None),
        ("not_null", "ingested_at", None, None, None),
        ("not_null", None, None, None, None),
        ("not_null ", "v9", None, None, None),
        ("it's {not} a \\check ${x}", "v9`", None, None, None),
        ("range", "amount", 0.0, 500.0, None),
        ("range", "amount", None, None, None),
        ("range", "Amount", 0.0, None, None),
        ("range", "class_label", 0.5, 0.25, None),
        ("accepted_values", "class_label", None, None, [0.0, None, 1.0, 1.0]),
        ("accepted_values", "class_label", None, None, None),
        ("accepted_values", "v26", None, None, [-0.0, *map(float, range(10, 25))]),
        ("unique", "time_s", None, None, None),
        ("unique", "v26", None, None, None),
    ]
    return _make_rows("check_rules", *((i - 3, *rule) for i, rule in enumerate(rules)))


def _generate_landing_tables(rng: random.Random) -> dict[str, list[dict]]:
    charges = [
        (float(rng.randrange(7300)), abs(rng.choice(EDGE_CASE_AMOUNTS)))
        for _ in range(70)
    ]

    def make_csv_lines(start: int, stop: int, fraud_index: int) -> list[str]:
        return [
            csv_line(*charges[n], int(n == fraud_index)) for n in range(start, stop)
        ]

    def reverse_fields_with_memo(line: str) -> str:
        memo = rng.choice(
            ["", "NA", '"a, ""b"", c"', 'x"y,z"', '"' + "ü, " * 7000 + '"']
        )
        fields = (
            rng.choice(["{}", ' "{}" ', " {} ", "+{}e0"]).format(f)
            for f in line.split(",")
        )
        return ",".join([memo, *reversed(list(fields)), "not the amount"])

    reversed_header = ", ".join(
        f'"{CSV_NAMES[name]}"' for name in reversed(VALUE_COLUMNS)
    )
    extracts = [
        (HEADER, [*make_csv_lines(0, 50, 3), *make_csv_lines(0, 5, 4), "", "   "]),
        (HEADER.replace("V7,", "").replace("Amount", "amount"), ["1,2", "x"]),
        (
            f"Memo,{reversed_header},Amount",
            list(map(reverse_fields_with_memo, make_csv_lines(2, 60, 5))),
        ),
        (
            HEADER,
            [csv_line(class_label=label) for label in (2, 0.5, -1, None, 40000, "1.0")],
        ),
        (HEADER, []),
        (HEADER, [*make_csv_lines(0, 19, -1), csv_line(class_label=1)]),
        (HEADER, make_csv_lines(0, 70, 3)),
        (
            HEADER,
            [
                csv_line(v3=null_marker)
                for null_marker in ("NA", "n/a", " NaN ", '"null"', "NONE", None)
            ],
        ),
        (HEADER, [*make_csv_lines(0, 9, 3), csv_line(-1, -0.01), csv_line(v3=None)]),
        (HEADER, [HEADER, "\t", csv_line() + ",", csv_line(v2='"1'), "5,1.,.5"]),
        (HEADER, [csv_line(v5=text) for text in INVALID_NUMBERS]),
        ("it's,a \\ ${header}", ["it's,a \\ ${header}", "1", "1,2,3"]),
        ("", ["1"]),
    ]
    # The first files have IDs in reverse chronological order; the last files share one run time.
    files = [
        (
            100 - n if n < 6 else n,
            "extract.csv",
            LOADED_AT + timedelta(min(n, 7)),
            header,
        )
        for n, (header, _) in enumerate(extracts)
    ]
    lines = [
        (file[0], text) for file, (_, texts) in zip(files, extracts) for text in texts
    ]
    lines += [(999, csv_line()), (999, "")]
    return {
        "landing_files": _make_rows("landing_files", *files),
        "landing_lines": _make_rows(
            "landing_lines", *((3 * n, *line) for n, line in enumerate(lines))
        ),
    }
