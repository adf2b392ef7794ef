"""Generate a small shop dataset dominated by edge cases: ties, nulls, duplicates, hot keys and boundary timestamps.

All rows are synthetic, including the corrupted messages and CSV lines.
"""

from __future__ import annotations

import csv
import io
import json
from collections import Counter
from datetime import datetime, timedelta, timezone
from random import Random

from tests.support import at, make_message
from tillhouse.datasets import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
    Dataset,
)

STATUSES = ["delivered"] * 8 + [
    "shipped",
    "created",
    "cancelled",
    "Delivered",
    "shipped ",
    "",
    None,
]
STATES = ["AA", "AA", "BB", "aa", "BB ", "", None]
CITIES = [
    "plain",
    'the "old" town',
    "a, b",
    " padded ",
    "são",
    "são",
    "back\\slash",
    "#hash",
    "",
    None,
]
CATEGORIES = [
    "toys",
    "toys",
    "tools",
    "tea",
    "Toys",
    "ｚ",
    "\U0001f381",
    "NULL",
    "null",
    "",
    None,
]
PAYMENT_TYPES = ["credit_card"] * 4 + [
    "voucher",
    "voucher",
    "Credit_Card",
    "not_defined",
    "",
    None,
]
AMOUNTS = [
    10.10,
    10.10,
    -10.10,
    0.0,
    0.01,
    0.1,
    0.2,
    0.3,
    19.99,
    20.0,
    100.0,
    200.0,
    1000.0,
    12345678.91,
    None,
]

# Purchases cluster around these timestamps, with offsets at or just either side of the thresholds used by reports.
BASE_TIMESTAMPS = [
    at("2024-01-31 23:59:59"),
    at("2024-03-09 12:00"),
    at("2024-09-30 00:00"),
    at("2024-11-02 12:00"),
]
TIME_OFFSETS = [
    timedelta(hours=hours, microseconds=micros)
    for hours in (0, 0, 1, 24, 48, 672, 720)
    for micros in (0, 0, 1, -1)
]

MALFORMED_MESSAGES = [
    None,
    "",
    "[]",
    "null",
    "7",
    "{}",
    "timeout",
    '{"order_id":"o1"} x',
    '[{"order_id":"o1"}]',
]
WRONG_TYPE_VALUES = [
    "7",
    7.0,
    "n/a",
    "0000-00-00 00:00:00",
    "2024-02-30T00:00:00Z",
    True,
    99999999999,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all eight tables of a data directory, keyed by table name."""
    rng = Random(seed)
    tables = {
        dataset.table: _with_duplicates(rng, rows)
        for dataset, rows in _records(rng).items()
    }
    versions = [_records(rng), _records(rng)]
    return {
        **tables,
        "topic_messages": _build_message_log(rng, versions),
        "export_lines": _build_export_lines(rng, _records(rng)),
    }


def _records(rng: Random) -> dict[Dataset, list[dict]]:
    choice = rng.choice

    def skewed_id(prefix: str, count: int) -> str | None:
        """Return a random id that is the hot key a third of the time and occasionally unmatched or null."""
        return choice(
            [f"{prefix}0"] * 5 + [f"{prefix}{rng.randrange(count + 1)}"] * 9 + [None]
        )

    def random_timestamp(base: datetime, *hour_offsets: float) -> datetime | None:
        return choice(
            [base + timedelta(hours=offset) for offset in hour_offsets * 2] + [None]
        )

    def make_order(number: int) -> tuple:
        purchased_at = choice(BASE_TIMESTAMPS) + choice(TIME_OFFSETS)
        due_at = random_timestamp(
            purchased_at.replace(hour=0, minute=0, second=0, microsecond=0),
            96,
            120,
            144,
        )
        milestones = [
            random_timestamp(purchased_at, 0, 0, 0, 0),
            random_timestamp(purchased_at, 0, -1, 2),
            random_timestamp(purchased_at, -3, 1, 24, 30.5),
        ]
        return (
            f"o{number}",
            skewed_id("c", 20),
            choice(STATUSES),
            *milestones,
            random_timestamp(purchased_at, -2, 96, 120, 143.9, 200),
            due_at,
        )

    def random_size() -> int | None:
        return choice([0, 1, 100, 1000, 1001, -1, None])

    rows_by_dataset = {
        CUSTOMERS: [
            (
                f"c{n}",
                choice([skewed_id("u", 12)] * 9 + [""]),
                1037,
                choice(CITIES),
                choice(STATES),
            )
            for n in range(20)
        ],
        SELLERS: [
            (f"s{n}", random_size(), choice(CITIES), choice(STATES)) for n in range(6)
        ],
        PRODUCTS: [
            (f"p{n}", choice(CATEGORIES), *(random_size() for _ in range(7)))
            for n in range(25)
        ]
        + [(None,) * 9],
        ORDERS: [make_order(n) for n in range(120)],
        ITEMS: [
            (
                f"o{n}",
                position,
                skewed_id("p", 25),
                skewed_id("s", 6),
                random_timestamp(choice(BASE_TIMESTAMPS), 24),
                choice(AMOUNTS),
                choice(AMOUNTS),
            )
            for n in range(125)
            for position in range(100 if n == 1 else rng.randrange(5))
        ],
        PAYMENTS: [
            (
                f"o{n}",
                rng.randrange(2),
                choice(PAYMENT_TYPES),
                choice([0, 1, 12, None]),
                choice(AMOUNTS),
            )
            for n in range(130)
            for _ in range(rng.randrange(4))
        ],
    }
    return {
        dataset: [dict(zip(dataset.columns, row)) for row in rows]
        for dataset, rows in rows_by_dataset.items()
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 5) + [rng.choice(rows)] * 5
    return rng.sample(all_rows, len(all_rows))


def _build_message_log(
    rng: Random, versions: list[dict[Dataset, list[dict]]]
) -> list[dict]:
    def format_timestamp(timestamp: datetime) -> str:
        return timestamp.astimezone(
            timezone(timedelta(hours=rng.choice([0, -3, 5.5])))
        ).isoformat()

    def encode_record(record: dict) -> str | None:
        fields = {
            name: value
            for name, value in record.items()
            if value is not None or rng.random() < 0.2
        }
        target_field = rng.choice(list(record))
        mutations = [
            {target_field: rng.choice(WRONG_TYPE_VALUES)},
            {target_field.title(): 1},
            {"source": {"tags": [1]}, "tags": []},
        ]
        payload = json.dumps(
            fields | rng.choice([{}] * 9 + mutations), default=format_timestamp
        )
        return rng.choice(
            [payload] * 20
            + [payload[: rng.randrange(len(payload))], rng.choice(MALFORMED_MESSAGES)]
        )

    messages, partition_offsets = [], Counter()
    for dataset in versions[0]:
        for record in _with_duplicates(
            rng, [record for version in versions for record in version[dataset]]
        ):
            partition = rng.choice([0, 0, 1, 2])
            partition_offsets[dataset, partition] += rng.choice([1, 1, 7])
            offset = 5_000_000_000 + partition_offsets[dataset, partition]
            timestamp = rng.choice(BASE_TIMESTAMPS) + rng.choice(TIME_OFFSETS)
            messages.append(
                make_message(
                    dataset,
                    offset,
                    timestamp.isoformat(),
                    encode_record(record),
                    partition,
                )
            )
    return messages


def _build_export_lines(rng: Random, records: dict[Dataset, list[dict]]) -> list[dict]:
    def to_csv_fields(record: dict) -> list:
        fields = [
            f"{value:%Y-%m-%d %H:%M:%S}" if isinstance(value, datetime) else value
            for value in record.values()
        ]
        corrupted_fields = [
            *fields[:-1],
            rng.choice(["n/a", "250.0", "0000-00-00 00:00:00", "007"]),
        ]
        return rng.choice(
            [fields] * 15
            + [fields[:2], [*fields, "extra"], corrupted_fields, list(record), []]
        )

    lines = []
    for dataset, rows in records.items():
        for quoting in (csv.QUOTE_ALL, csv.QUOTE_MINIMAL):
            buffer = io.StringIO()
            csv.writer(buffer, quoting=quoting).writerows(
                [dataset.columns, *map(to_csv_fields, rows)]
            )
            lines += [
                dict(
                    file_name=f"{dataset.name} {quoting}.csv",
                    line_no=line_no,
                    dataset=dataset.name,
                    line_text=text,
                )
                for line_no, text in enumerate(buffer.getvalue().splitlines(), start=1)
            ]
    return rng.sample(lines, len(lines))
