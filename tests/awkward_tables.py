"""Small synthetic tables with a high density of edge cases.

Values are drawn from short lists to produce skewed keys and tied timestamps. Timestamps fall on or
near query boundaries, IDs far exceed 32 bits, and each table is split across several files.
"""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from orderflow.functions.times import utc
from orderflow.plans.common import EXAMPLE_CUSTOMER
from orderflow.sources.tables import TABLE_SCHEMAS
from tests.support import create_arrow_table, make_message, payload

FILES_PER_TABLE = 3

CUSTOMERS = ["Guest"] * 4 + [
    EXAMPLE_CUSTOMER,
    f"  {EXAMPLE_CUSTOMER.upper()} ",
    f"\t{EXAMPLE_CUSTOMER}",
    "",
    'Zoë "Z" \\ 🍜\n\x1f',
    "Zoë",
]
RESTAURANTS = ["Deli"] * 4 + [
    "deli ",
    "Delhi",
    "Del  hi",
    "Grill",
    "Grill🔥",
    "",
    "ワオ",
]
ITEMS = ["Soup"] * 3 + ["soup", "Tea", "Éclair", "￿", "😀", ""]
AMOUNT_VALUES = ["10.00"] * 8 + [
    "2.00",
    "1.99",
    "50.00",
    "50.01",
    "0.00",
    "-3.50",
    "0.01",
    "99999999.99",
]
STATUS_VALUES = [
    "PLACED",
    "PLACED",
    "PREPARING",
    "DELIVERED",
    "CANCELLED",
    " delivered",
    "CANCELED",
    "",
]

ORDER_DAYS = [
    "1970-01-01",
    "2025-03-09 07:00",
    *(f"2025-03-{day}" for day in range(16, 26)),
    "2025-03-31",
    "2025-04-07",
    "2025-04-05 12:30",
    "2025-04-12 12:30",
    "2025-04-13 12:00",
]
PUBLISH_DAYS = ["2025-03-31", "2025-04-05", "2025-04-09 12:00", "2025-04-12 12:30"]
COMMIT_DAYS = ["2025-04-16", "2025-04-18", "2025-04-19", "2025-04-20"]
TIME_OFFSETS_SECONDS = [0, 0, 0, 5, 20, 60, 1200, 1800, 3600, 17 * 3600]

# Deliberately corrupt payloads.
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"{}",
    b"null",
    b"ping",
    b'[{"order_id":1,"amount":1}]',
    b'{"order_id":1,"amount":1,"item":"So',
    b'{"order_id":"2","amount":"7.5","created_at":"soon"}',
    b'{"order_id":2.0,"amount":"free","ORDER_ID":2}',
    b'{"order_id":9223372036854775808,"amount":99999999.995}',
    b'{"order_id":3,"amount":0.005,"item":12,"customer_name":"Zo\xeb \xe2\x82"}',
    b'{"order_id":3,"amount":0.004,"rider":{"order_id":9},"tags":[],"paid":true}',
]


def _random_timestamp(rng: random.Random, days: list[str]):
    offset = timedelta(
        seconds=rng.choice(TIME_OFFSETS_SECONDS), microseconds=rng.choice([0, 0, -1, 1])
    )
    return utc(rng.choice(days)) + offset


def _generate_order(
    rng: random.Random, order_id: int | None, days: list[str] = ORDER_DAYS
) -> dict:
    return {
        "order_id": order_id,
        "customer_name": rng.choice(CUSTOMERS),
        "restaurant_name": rng.choice(RESTAURANTS),
        "item": rng.choice(ITEMS),
        "amount": Decimal(rng.choice(AMOUNT_VALUES)),
        "order_status": rng.choice(STATUS_VALUES),
        "created_at": None if rng.random() < 0.05 else _random_timestamp(rng, days),
    }


def _inject_nulls(rng: random.Random, row: dict, null_rate: float = 0.05) -> dict:
    return {
        name: None if rng.random() < null_rate else value for name, value in row.items()
    }


def _generate_source_rows(rng: random.Random) -> list[dict]:
    order_ids = [*rng.sample(range(-70, 900), 800), 2**31, 2**40, 2**40 + 2, 2**62]
    rows = [_generate_order(rng, order_id) for order_id in order_ids]
    for prev_row, row in zip(rows, rows[1:]):
        if rng.random() < 0.5:
            row.update(
                {
                    k: prev_row[k]
                    for k in ("customer_name", "restaurant_name", "created_at")
                }
            )
    return rows


def _generate_inserts(rng: random.Random) -> list[dict]:
    edge_cases = [
        {"customer_name": "🍜" * 255},
        {"customer_name": "x" * 255 + " "},
        {"item": "x" * 256, "order_status": "y" * 51},
        {"amount": Decimal("99999999.9949")},
        {"amount": Decimal("-99999999.9950")},
        {"amount": Decimal("-0.0050")},
        {"order_id": 2**40},
        {"order_id": 2**62 + 9},
        {"order_id": 5000},
        {"order_id": 5000},
    ]
    rows = [_inject_nulls(rng, _generate_order(rng, None), 0.02) for _ in range(80)]
    rows += [_generate_order(rng, None) | overrides for overrides in edge_cases]
    statement_ids = [rng.randrange(1, 50) for _ in rows] + [0] * 50
    rows += [_generate_order(rng, None) | {"created_at": None} for _ in range(50)]
    line_ids = rng.sample(range(10_000), len(rows))
    return [
        {
            "line_id": line_id,
            "statement_id": statement_id,
            "submitted_at": _random_timestamp(rng, COMMIT_DAYS),
        }
        | row
        for line_id, statement_id, row in zip(line_ids, statement_ids, rows)
    ]


def _generate_messages(rng: random.Random, source: list[dict]) -> list[dict]:
    extras = [
        {},
        {},
        {"tip": "1.005"},
        {"tip": "none", "coupon_code": 7},
        {"coupon_code": "A "},
    ]
    rows = [
        make_message(-i, p, _random_timestamp(rng, PUBLISH_DAYS), 9)
        for i, p in enumerate(MALFORMED_PAYLOADS)
    ]
    for offset in range(400):
        days = [rng.choice(PUBLISH_DAYS)]
        order_id = rng.choice([source[0], rng.choice(source), rng.choice(source)])[
            "order_id"
        ]
        order = _inject_nulls(rng, _generate_order(rng, order_id, days)) | rng.choice(
            extras
        )
        rows.append(
            make_message(
                offset // 3, payload(order), _random_timestamp(rng, days), offset % 3
            )
        )
    return rows


def _generate_lake_rows(rng: random.Random, source: list[dict]) -> list[dict]:
    orders = [
        *source[:650],
        *source[:40],
        _generate_order(rng, 2**50),
        _generate_order(rng, 2**50 + 64),
    ]
    rows = []
    for row in (_inject_nulls(rng, original, 0.02) for original in orders):
        order_date = row["created_at"] and row["created_at"].date()
        partition_date = rng.choice([order_date] * 18 + [None, date(2025, 3, 1)])
        rows.append(
            row
            | {
                "folder_date": partition_date,
                "landed_at": _random_timestamp(rng, ORDER_DAYS[8:12]),
            }
        )
    return rows + [rows[1]] * 300


def _changes(rng: random.Random, source: list[dict]) -> list[dict]:
    rows = []
    for position in rng.sample(range(2**40), 500):
        order_id = rng.choice(
            [7, rng.choice(source[:60])["order_id"], rng.randrange(950, 999)]
        )
        days = [rng.choice(COMMIT_DAYS) if order_id == 7 else COMMIT_DAYS[order_id % 4]]
        change_type = rng.choice(["insert"] * 3 + ["update"] * 4 + ["delete", "DELETE"])
        order = (
            {}
            if change_type == "delete"
            else _inject_nulls(rng, _generate_order(rng, order_id, days))
        )
        change = {
            "log_position": position,
            "change_type": change_type,
            "committed_at": _random_timestamp(rng, days),
        }
        rows.append(order | change | {"order_id": order_id})
    return rows + rows[:50]


def _generate_commits(rng: random.Random) -> list[dict]:
    return [
        {
            "commit_id": commit_id,
            "consumer_group": rng.choice(["lake"] * 8 + ["Lake ", "audit"]),
            "topic_partition": rng.choice([0, 0, 1, 2, 9, 11]),
            "committed_offset": rng.choice(
                [-50, 0, rng.randrange(140), rng.randrange(140)]
            ),
            "committed_at": _random_timestamp(rng, PUBLISH_DAYS),
        }
        for commit_id in range(120)
    ]


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    source = _generate_source_rows(rng)
    tables = {
        "food_orders": source,
        "order_inserts": _generate_inserts(rng),
        "order_messages": _generate_messages(rng, source),
        "lake_orders": _generate_lake_rows(rng, source),
        "order_changes": _changes(rng, source),
        "consumer_offsets": _generate_commits(random.Random(seed)),
    }
    for name, rows in tables.items():
        shuffled = rng.sample(rows, len(rows))
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(FILES_PER_TABLE):
            table = create_arrow_table(
                shuffled[part::FILES_PER_TABLE], TABLE_SCHEMAS[name]
            )
            pq.write_table(
                table, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
