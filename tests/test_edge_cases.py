"""Edge cases that generated tables rarely cover, with hand-computed expected results."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from orderflow.operators.customers import compute_rfm_scores
from orderflow.operators.id_sets import find_id_gaps
from orderflow.operators.monitoring import count_orders_in_gaps, find_message_gaps
from orderflow.operators.quality import profile_columns
from orderflow.operators.sales import build_revenue_cube
from orderflow.operators.sketches import find_heavy_hitters
from orderflow.operators.suspects import find_price_outliers, find_duplicate_submissions
from tests.support import (
    NOON,
    noon_plus,
    create_df,
    collect_order_ids,
    make_message,
    create_messages_df,
    order,
    collect_records,
)


def test_duplicate_submission_references_min_id_at_previous_timestamp(spark):
    # Each run of seven orders shares a timestamp, one minute after the last. All are in one group.
    orders = [order(i, created_at=noon_plus(minutes=i // 7)) for i in range(700)]
    orders += [order(700, created_at=noon_plus(minutes=100, microseconds=1))]
    orders += [order(701, "10.01", noon_plus(seconds=1))]
    duplicates = find_duplicate_submissions(create_df(spark, orders)).collect()
    assert {row.order_id: row.previous_order_id for row in duplicates} == {
        i: (i // 7 - 1) * 7 for i in range(7, 700)
    }
    assert {row.gap_us for row in duplicates} == {60_000_000}


def test_price_exactly_at_threshold_is_not_an_outlier(spark):
    amounts = ["1.99", "2.00", "10.00", "12.00", "50.00", "50.01", "-9.00"]
    orders = [order(i, amount) for i, amount in enumerate(amounts)]
    small_group_orders = [
        order(10 + i, amount, item="Tea") for i, amount in enumerate([1, 1, 1, 99])
    ]
    outliers_df = find_price_outliers(create_df(spark, orders + small_group_orders))
    assert collect_order_ids(outliers_df) == [0, 5]
    assert {(row.usual_amount, row.group_orders) for row in outliers_df.collect()} == {
        (10, 6)
    }


def test_id_gaps_span_bitmap_words_and_zero_within_lake_id_range(spark):
    lake_rows = [order(i) for i in [-3, 2, *range(60, 130), 129, 2**50, None]]
    source_rows = [order(i) for i in [-9, -2, 0, 2, 3, 1000, 1001, 2**51]] + [
        order(1002, "0.00")
    ]
    gaps_df = find_id_gaps(
        create_df(spark, lake_rows), create_df(spark, source_rows)
    ).orderBy("gap_start")
    assert [tuple(row) for row in gaps_df.collect()] == [
        (-2, 1, 4, 2, 2),
        (3, 59, 57, 1, 1),
        (130, 2**50 - 1, 2**50 - 130, 3, 2),
    ]


def test_message_gap_excludes_endpoints_and_can_span_days(spark):
    start = noon_plus(minutes=20)
    end = noon_plus(days=3)
    messages_df = create_messages_df(
        spark, [make_message(0, None, timestamp) for timestamp in (NOON, start, end)]
    )
    timestamps = [start, noon_plus(days=1), end - timedelta(seconds=20), end, None]
    orders_df = create_df(
        spark,
        [order(i, created_at=timestamp) for i, timestamp in enumerate(timestamps)],
    )
    assert collect_records(
        count_orders_in_gaps(
            find_message_gaps(messages_df, timedelta(minutes=20)), orders_df
        )
    ) == [
        {
            "silence_start": start,
            "silence_end": end,
            "orders_created": 2,
            "orders_delayed": 1,
        }
    ]


def test_rfm_ties_share_the_lowest_score(spark):
    amounts = [1, 1, 1, 1, 1, 2, 3]
    orders = [
        order(i, amount, customer_name=str(i)) for i, amount in enumerate(amounts)
    ]
    scores = (
        compute_rfm_scores(create_df(spark, orders)).orderBy("customer_name").collect()
    )
    assert [row.spend_score for row in scores] == [1, 1, 1, 1, 1, 4, 5]
    assert {(row.recency_score, row.frequency_score) for row in scores} == {(1, 1)}


def test_finds_heavy_hitter_in_mostly_null_column(spark):
    item_expr = (
        "CASE WHEN id % 10000 = 0 THEN '' WHEN id % 100 = 0 THEN string(id) END AS item"
    )
    heavy_hitters_df = find_heavy_hitters(
        spark.range(100_000).selectExpr(item_expr), ["item"]
    )
    assert [tuple(row) for row in heavy_hitters_df.collect()] == [
        ("item", "", 10, 1000)
    ]


def test_reports_return_summary_rows_for_empty_input(spark):
    empty_df = create_df(spark, [])
    [total] = build_revenue_cube(empty_df).collect()
    assert tuple(total) == ("total", None, None, 0, 0, Decimal(0))
    profile = {row[0]: row[1:] for row in profile_columns(empty_df).collect()}
    assert profile == dict.fromkeys(empty_df.columns, (0, 0, 0, None))
