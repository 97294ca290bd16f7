"""Test query edge cases on small synthetic datasets against hand-computed results."""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from orderflow.functions.times import EPOCH, HOUR, MINUTE
from orderflow.plans.catalog import discover_queries
from orderflow.plans.common import SAVED_CURSOR
from orderflow.sources.tables import TABLE_SCHEMAS
from tests.support import (
    NOON,
    create_arrow_table,
    noon_plus,
    make_message,
    order,
    collect_records,
)

SUNDAY = date(2025, 3, 9)
MONDAY = date(2025, 3, 10)


@pytest.fixture
def result(spark, tmp_path):
    """Provide a query runner that returns a multiset of row tuples. Omitted tables are empty."""

    def run_query(query_name: str, *args, **tables) -> Counter:
        for table, schema in TABLE_SCHEMAS.items():
            records = create_arrow_table(tables.get(table, []), schema)
            pq.write_table(records, tmp_path / f"{table}.parquet")
        records = collect_records(
            discover_queries()[query_name](spark, str(tmp_path), *args)
        )
        return Counter(tuple(row.values()) for row in records)

    return run_query


def rows(*expected: tuple) -> Counter:
    return Counter(expected)


def landed(row: dict, landed_at=NOON, folder=SUNDAY) -> dict:
    return row | {"folder_date": folder, "landed_at": landed_at}


def topic(*payloads) -> list[dict]:
    return [
        make_message(offset, payload, noon_plus(seconds=offset))
        for offset, payload in enumerate(payloads)
    ]


def make_change_event(
    position: int, change_type: str, row: dict, seconds: float
) -> dict:
    return row | {
        "log_position": position,
        "change_type": change_type,
        "committed_at": noon_plus(seconds=seconds),
    }


def make_commits(*offsets_and_times, group="lake") -> list[dict]:
    columns = (
        "commit_id consumer_group topic_partition committed_offset committed_at".split()
    )
    return [
        dict(zip(columns, (i, group, 0, *pair)))
        for i, pair in enumerate(offsets_and_times)
    ]


def test_order_trace_reports_all_nine_statuses(result):
    source = [
        order(2),
        order(3, "-1"),
        order(4, "0"),
        order(5, "0"),
        order(6),
        order(7, 1, None),
    ]
    cursor_time = SAVED_CURSOR.time
    source += [
        order(8, 1, cursor_time.replace(microsecond=1)),
        order(9, 1, cursor_time),
    ]
    assert result(
        "order_trace",
        food_orders=source,
        order_messages=topic(
            order(4), order(4), order(5, "0"), order(6, None), order(None)
        ),
        lake_orders=[landed(order(order_id)) for order_id in (1, 1, 2, 2, 3, None)],
    ) == rows(
        (1, False, 0, 2, "not_in_source"),
        (2, True, 0, 2, "duplicated"),
        (3, True, 0, 1, "landed"),
        (4, True, 2, 0, "awaiting_ingest"),
        (5, True, 1, 0, "filtered"),
        (6, True, 1, 0, "bad_message"),
        (7, True, 0, 0, "no_time"),
        (8, True, 0, 0, "awaiting_capture"),
        (9, True, 0, 0, "missed"),
    )


def test_daily_reconciliation_matches_orders_one_to_one_within_each_date(result):
    source = [order(1), order(2), order(3, "0"), order(4, created_at=None)]
    lake = [
        order(1),
        order(1),
        order(None, None),
        order(2, 10, noon_plus(days=1)),
        source[3],
    ]
    actual = result(
        "daily_reconciliation", food_orders=source, lake_orders=[*map(landed, lake)]
    )
    assert actual == rows(
        (SUNDAY, 2, 20, 3, 20, 1, 2, False),
        (MONDAY, 0, 0, 1, 10, 0, 1, False),
        (None, 1, 10, 1, 10, 0, 0, True),
    )


def test_lake_field_drift_detects_case_and_null_changes_but_ignores_microseconds(
    result,
):
    lake = [
        order(1, item="soup"),
        order(1, None, item="Soup "),
        order(2, "1"),
        order(None),
    ]
    source = [order(1, created_at=noon_plus(microseconds=999))]
    matching_fields = ("customer_name", "restaurant_name", "order_status", "created_at")
    assert result(
        "lake_field_drift", food_orders=source, lake_orders=[*map(landed, lake)]
    ) == rows(
        (SUNDAY, "item", 2, 2, 1),
        (SUNDAY, "amount", 2, 1, 1),
        *((SUNDAY, field, 2, 0, 0) for field in matching_fields),
    )


def test_polling_misses_only_orders_skipped_by_cursor_and_lookback_is_exclusive(result):
    inserts = [
        (NOON, 4),
        (noon_plus(seconds=-9), 5),
        (None, 5),
        (NOON, 5.1),
        (noon_plus(minutes=-1), 10),
    ]
    changes = [
        make_change_event(i, "insert", order(i, 1, ts), seconds)
        for i, (ts, seconds) in enumerate(inserts)
    ]
    changes += [
        changes[3],
        make_change_event(9, "update", order(0, 1, noon_plus(days=-1)), 30),
    ]
    assert result("cursor_missed_orders", order_changes=changes) == rows(
        (2, 2, None, noon_plus(seconds=5), EPOCH, "null_time"),
        (3, 3, NOON, noon_plus(seconds=10), NOON, "tie"),
        (4, 4, noon_plus(minutes=-1), noon_plus(seconds=10), NOON, "behind"),
    )
    lookback_stats = result("lookback_sizing", [MINUTE, HOUR], order_changes=changes)
    assert lookback_stats == rows((60, 1, 2), (3600, 2, 1))


def test_audit_sample_selects_lowest_hashes(result):
    # The hashes of order IDs 1 to 5 start with 6b86, d473, 4e07, 4b22 and ef2d.
    source = [*map(order, range(1, 6)), order(6, created_at=None)]
    sample = result(
        "audit_sample", 2, food_orders=source, lake_orders=[landed(order(3))] * 2
    )
    assert {(row[0], *row[-3:]) for row in sample} == {
        (3, SUNDAY, 2, 2.5),
        (4, SUNDAY, 0, 2.5),
        (6, None, 0, 1.0),
    }


def test_order_status_history_ignores_non_status_updates_and_restarts_after_delete(
    result,
):
    events = [
        ("insert", "PLACED"),
        ("update", "PLACED"),
        ("update", "placed"),
        ("delete", None),
    ]
    events += [("insert", None), ("update", None)]
    changes = [
        make_change_event(i, op, order(1, order_status=status), i)
        for i, (op, status) in enumerate(events)
    ]
    assert result(
        "order_status_history", order_changes=changes[::-1] + changes
    ) == rows(
        (1, 1, "PLACED", NOON, noon_plus(seconds=2), 2_000_000, False),
        (1, 2, "placed", noon_plus(seconds=2), noon_plus(seconds=3), 1_000_000, False),
        (1, 3, None, noon_plus(seconds=4), None, None, True),
    )


def test_payload_audits_distinguish_field_failure_modes(result):
    # Intentionally invalid payloads.
    payloads = [
        b"[]",
        b'{"Order_id":{"item":1}}',
        b'{"order_id":null}',
        b'{"order_id":"1"}',
    ]
    messages = topic(*payloads, b'{"order_\\u0069d":1}', b'{"order_id":2}')
    audit = result("payload_schema_audit", order_messages=messages)
    outcomes = {
        outcome: count for _, field, outcome, count in audit if field == "order_id"
    }
    assert outcomes == {"no_object": 1, "missing": 1, "null": 1, "unusable": 1, "ok": 2}
    assert result("payload_field_census", order_messages=messages) == rows(
        ("Order_id", "object", 1, noon_plus(seconds=1), noon_plus(seconds=1), False),
        ("order_id", "null", 1, noon_plus(seconds=2), noon_plus(seconds=2), True),
        ("order_id", "string", 1, noon_plus(seconds=3), noon_plus(seconds=3), True),
        ("order_id", "number", 2, noon_plus(seconds=4), noon_plus(seconds=5), True),
    )


def test_duplicate_deliveries_distinguish_retries_from_modified_records(result):
    messages = topic(
        order(1), order(1, tip=2), order(2), order(2, "-1"), order(3), None, None
    )
    assert result("duplicate_deliveries", order_messages=messages) == rows(
        (1, 2, 1, NOON, noon_plus(seconds=1)),
        (2, 2, 2, noon_plus(seconds=2), noon_plus(seconds=3)),
    )


def test_topic_partition_health_counts_missing_offsets_and_rejected_messages(result):
    messages = [
        make_message(5, b'{"order_id":1,"amount":1}'),
        make_message(9, b"{}"),
        make_message(0, None, NOON, 1),
    ]
    assert result("topic_partition_health", order_messages=messages) == rows(
        (0, 5, 9, 2, 3, 1, 27, NOON), (1, 0, 0, 1, 0, 1, 0, NOON)
    )


def test_orders_to_republish_ignores_nested_order_ids(result):
    # Intentionally malformed payloads.
    malformed_messages = topic(
        b'{"rider":{"order_id":9},"order_id":"2","amount":5}',
        b'{"rider":{"order_id":9},"order_id":3,"amo',
        b'{"orderId":4,"amount":5}',
        b'{"rider":{"order_id":9,"na',
        b'{"order_id":1',
    )
    source = [*map(order, range(10))]
    actual = result(
        "orders_to_republish", order_messages=malformed_messages, food_orders=source
    )
    assert sorted(row[0] for row in actual) == [2, 3, 4]


def test_high_precision_amounts_are_rounded_exactly(result):
    cases = {"0.004" + "9" * 40: "0.00", "12345678.004" + "9" * 40: "12345678.00"}
    cases |= {
        "-0.005" + "0" * 40: "-0.01",
        "1.005": "1.01",
        "5E-3": "0.01",
        "1E9": None,
    }
    payloads = [
        f'{{"amount":{quote}{amount}{quote}}}'.encode()
        for amount in cases
        for quote in ("", '"')
    ]
    parsed = sorted(result("parse_order_messages", order_messages=topic(*payloads)))
    expected = [
        rounded and Decimal(rounded) for rounded in cases.values() for _ in range(2)
    ]
    assert [row[-3] for row in parsed] == expected


def test_insert_rate_assigns_boundary_timestamps_to_later_interval(result):
    timestamps = [
        NOON,
        NOON,
        noon_plus(seconds=5),
        noon_plus(seconds=60),
        noon_plus(hours=1),
        None,
    ]
    source = [order(i, "-1", ts) for i, ts in enumerate(timestamps)]
    assert result("insert_rate", food_orders=source) == rows(
        (NOON, 4, 3, 2, 717), (noon_plus(hours=1), 1, 1, 1, 719)
    )


def test_late_arrivals_use_utc_dates_and_allow_negative_delays(result):
    times = [
        noon_plus(days=-1),
        noon_plus(hours=12, microseconds=-1),
        noon_plus(hours=12),
        noon_plus(hours=13),
    ]
    lake = [
        *(landed(order(None), landed_at) for landed_at in times),
        landed(order(1), folder=None),
    ]
    assert result("late_arrivals", lake_orders=lake) == rows(
        (SUNDAY, -1, 1, times[0], 0.25),
        (SUNDAY, 0, 1, times[1], 0.5),
        (SUNDAY, 1, 2, times[3], 1),
    )


def test_volume_anomalies_require_full_week_of_history_and_use_exclusive_threshold(
    result,
):
    counts = {
        (day, hour): baseline for day in range(7) for hour, baseline in [(2, 5), (3, 6)]
    }
    counts |= {(7, 0): 5, (7, 1): 6}
    timestamps = [
        noon_plus(days=day, hours=hour)
        for (day, hour), n in counts.items()
        for _ in range(n)
    ]
    actual = result(
        "volume_anomalies",
        food_orders=[order(i, 1, ts) for i, ts in enumerate(timestamps)],
    )
    status_counts = Counter(row[-1] for row in actual)
    assert status_counts == {"unknown": 168, "normal": 22, "spike": 1, "drop": 1}
    assert actual > rows(
        (noon_plus(days=7, hours=1), 6, 0, "spike"),
        (noon_plus(days=7, hours=3), 0, 6, "drop"),
    )


def test_restaurant_daily_revenue_uses_rolling_window_of_seven_calendar_days(result):
    orders = [
        order(1, 1),
        order(1, 1),
        order(2, 2, noon_plus(days=6)),
        order(3, 4, noon_plus(days=7)),
    ]
    lake = [*map(landed, [*orders, order(None), order(4, 0), order(5, 1, None)])]
    assert result("restaurant_daily_revenue", lake_orders=lake) == rows(
        ("Corner Deli", SUNDAY, 1, 1, 1, 1),
        ("Corner Deli", date(2025, 3, 15), 1, 2, 3, 3),
        ("Corner Deli", date(2025, 3, 16), 1, 4, 6, 7),
    )


def test_top_items_break_ties_by_revenue_and_then_code_point(result):
    sales = [
        ("z", 1),
        ("z", 1),
        ("y", 9),
        ("a", 1),
        ("B", 1),
        ("b", 1),
        ("é", 1),
        ("c", 1),
    ]
    lake = [
        landed(order(i, amount, item=item)) for i, (item, amount) in enumerate(sales)
    ]
    top_items = [
        ("z", 2, 2, 0.25),
        ("y", 1, 9, 0.125),
        *((item, 1, 1, 0.125) for item in "Bab"),
    ]
    assert result("top_items_per_restaurant", lake_orders=lake + lake[-1:]) == rows(
        *(("Corner Deli", rank, *row) for rank, row in enumerate(top_items, start=1))
    )


def test_status_breakdown_normalizes_only_case_and_spaces(result):
    statuses = [" placed ", "delivered", "Cancelled", "CANCELED", "\tPLACED", ""]
    source = [order(i, order_status=status) for i, status in enumerate(statuses)]
    assert result(
        "status_breakdown", food_orders=[*source, order(9, restaurant_name="")]
    ) == rows(("Corner Deli", 6, 1, 0, 1, 1, 3, 0.5), ("", 1, 1, 0, 0, 0, 0, None))


def test_weekly_cohorts_begin_on_monday_at_midnight(result):
    purchases = [("Ana", 11), ("Ana", 12), ("Ana", 13), ("ana", 0), ("Bo", 12)]
    lake = [
        landed(order(1, 1, noon_plus(hours=hour), customer_name=name))
        for name, hour in purchases
    ]
    assert result("weekly_cohort_retention", lake_orders=lake) == rows(
        (date(2025, 3, 3), 0, 2, 2, 1),
        (date(2025, 3, 3), 1, 1, 2, 0.5),
        (MONDAY, 0, 1, 1, 1),
    )


def test_consumer_lag_uses_only_events_before_check_time_and_handles_offset_rewind(
    result,
):
    messages = [
        make_message(10 + i, None, noon_plus(minutes=minute))
        for i, minute in enumerate([0, 30, 60, 150])
    ]
    offsets = make_commits(
        (11, noon_plus(minutes=1)), (99, noon_plus(hours=1)), (4, noon_plus(hours=2))
    )
    assert result(
        "consumer_lag", order_messages=messages, consumer_offsets=offsets
    ) == rows(
        (noon_plus(hours=1), "lake", 0, 11, 12, 1, 1800, 0),
        (noon_plus(hours=2), "lake", 0, 99, 13, 0, 0, 0),
        (noon_plus(hours=3), "lake", 0, 4, 14, 4, 10800, 6),
    )


def test_consumer_incidents_merge_adjacent_intervals_and_stay_open_for_unconsumed_messages(
    result,
):
    seconds = [0, 100, 130, 200, 280, 300]
    messages = [
        make_message(i, None, noon_plus(seconds=second))
        for i, second in enumerate(seconds)
    ]
    commits = [(1, 20), (2, 150), (3, 160), (0, 170)]
    offsets = make_commits(
        *((offset, noon_plus(seconds=second)) for offset, second in commits)
    )
    assert result(
        "consumer_incidents", order_messages=messages, consumer_offsets=offsets
    ) == rows(
        ("lake", noon_plus(seconds=120), noon_plus(seconds=160), 2, 0, 1),
        ("lake", noon_plus(seconds=220), None, 1, 1, 1),
    )
