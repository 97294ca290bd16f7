"""Lake maintenance limits shuffles and scans, even when no table is small enough to broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql.types import DateType, TimestampType

from orderflow.functions.times import utc
from orderflow.jobs import compaction, repairs
from orderflow.jobs.daily_totals import DailyTotals
from orderflow.operators import id_screen
from orderflow.plans.repairs import LAKE_MAINTENANCE_SQL, lake_maintenance
from orderflow.schema import ORDER_SCHEMA, build_schema
from orderflow.sources.lake import Lake
from orderflow.sources.scratch import materialize
from orderflow.sources.tables import TABLE_SCHEMAS, write_table
from tests.support import (
    NOON,
    noon_plus,
    to_multiset,
    read_data_files,
    with_partition_date,
    create_partitioned_orders_df,
    create_df,
    collect_order_ids,
    make_message,
    order,
    run_sql,
    shuffled_bytes,
    stage_reads,
)

# Synthetic value, long enough to dominate the row size.
LONG_ITEM = "Soup " * 1000
ORDERS = [order(order_id, item=LONG_ITEM) for order_id in range(200)]
TOTAL_ITEM_BYTES = len(ORDERS) * len(LONG_ITEM)


def test_deduplication_shuffles_only_duplicates(
    spark, tmp_path, monkeypatch, no_broadcast
):
    lake = Lake(spark, tmp_path / "lake").create(
        create_partitioned_orders_df(spark, ORDERS + ORDERS[:3])
    )
    with shuffled_bytes(spark, monkeypatch) as shuffle_sizes:
        repairs.deduplicate(lake)
    assert 0 < sum(shuffle_sizes) / TOTAL_ITEM_BYTES < 0.1
    assert to_multiset(lake.read()) == to_multiset(
        [with_partition_date(row) for row in ORDERS]
    )


def test_deduplication_preserves_orders_on_bitmap_collision(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(id_screen, "_BITS", 3)
    rows = [
        order(order_id)
        for order_id in (None, None, -(2**63), -2, 0, 1, 2, 4, 2**63 - 1)
    ]
    lake = Lake(spark, tmp_path / "lake").create(
        create_partitioned_orders_df(spark, [*rows, order(1)])
    )
    repairs.deduplicate(lake)
    assert to_multiset(lake.read()) == to_multiset(
        [with_partition_date(row) for row in rows]
    )


@pytest.mark.parametrize("large_folder_rows", [0, 200])
def test_compaction_shuffles_only_large_partitions(
    spark, tmp_path, monkeypatch, large_folder_rows
):
    small_partition_rows = [
        row | {"created_at": noon_plus(days=1)} for row in ORDERS[:100]
    ]
    rows = small_partition_rows + ORDERS[:large_folder_rows]
    lake = Lake(spark, tmp_path / "lake").create(
        create_partitioned_orders_df(spark, rows)
    )
    with shuffled_bytes(spark, monkeypatch) as shuffle_sizes:
        compaction.compact(lake, rows_per_file=20)
    assert sum(shuffle_sizes) / len(LONG_ITEM) < large_folder_rows + 20
    task_ids = {name.split("part-")[1][:5] for name in read_data_files(lake.root)}
    assert len(task_ids) == len(read_data_files(lake.root)) == len(rows) / 20
    assert to_multiset(lake.read()) == to_multiset(
        [with_partition_date(row) for row in rows]
    )


def test_maintenance_shuffles_orders_at_most_three_times(
    spark, tmp_path, monkeypatch, no_broadcast
):
    lake_rows = [
        row | {"folder_date": NOON.date(), "landed_at": NOON} for row in ORDERS
    ]
    lake_rows[-1]["landed_at"] = utc("2200-01-01")
    tables = {
        "lake_orders": lake_rows,
        "order_messages": [make_message(0, ORDERS[0])],
        "food_orders": [
            *(row | {"order_status": "DELIVERED"} for row in ORDERS),
            order(-1),
        ],
    }
    for name, schema in TABLE_SCHEMAS.items():
        write_table(create_df(spark, tables.get(name, []), schema), str(tmp_path), name)
    with shuffled_bytes(spark, monkeypatch) as shuffle_sizes:
        result_df = materialize(lake_maintenance(spark, str(tmp_path)))
    assert sum(shuffle_sizes) / TOTAL_ITEM_BYTES < 3.5
    assert to_multiset(result_df) == to_multiset(
        run_sql(str(tmp_path), LAKE_MAINTENANCE_SQL)
    )


def test_maintenance_limits_read_amplification(spark, tmp_path):
    orders = [order(order_id) for order_id in range(1000)]
    edge_cases = [order(None), order(7, item=None), order(-5, created_at=None)]
    lake_rows = [
        row | {"folder_date": NOON.date(), "landed_at": NOON}
        for row in orders + edge_cases
    ]
    lake_rows[3]["landed_at"] = utc("2200-01-01")
    tables = {
        "lake_orders": lake_rows,
        "order_messages": [make_message(0, orders[0]), make_message(1, None)],
        "food_orders": [*orders, order(-1, created_at=None), order(-2)],
    }
    for name, schema in TABLE_SCHEMAS.items():
        write_table(
            create_df(spark, tables.get(name, []), schema).coalesce(1),
            str(tmp_path),
            name,
        )
    with stage_reads(spark, tmp_path) as reads:
        result = to_multiset(lake_maintenance(spark, str(tmp_path)))
    assert result == to_multiset(run_sql(str(tmp_path), LAKE_MAINTENANCE_SQL))
    assert 0 < sum(reads.values()) / len(orders) < 27.5


def create_timestamped_lake(spark, path, rows: list[dict]) -> Lake:
    schema = build_schema(ORDER_SCHEMA, landed_at=TimestampType())
    orders_df = create_df(
        spark,
        [with_partition_date(row) for row in rows],
        build_schema(schema, date=DateType()),
    )
    return Lake(spark, path, schema=schema).create(orders_df)


def test_read_landed_since_skips_older_files(spark, tmp_path):
    old_rows = [
        order(order_id, created_at=noon_plus(days=-1), landed_at=noon_plus(days=-1))
        for order_id in range(50)
    ]
    lake = create_timestamped_lake(
        spark, tmp_path / "lake", [*old_rows, order(-2, landed_at=NOON), order(-1)]
    )
    with stage_reads(spark, tmp_path) as reads:
        assert lake.read_landed_since(NOON).count() == 2
    assert sum(reads.values()) == 2
    assert collect_order_ids(lake.read_landed_since(utc("2200-01-01"))) == []


def test_daily_totals_aggregate_rewritten_partition_in_one_scan(spark, tmp_path):
    rows = [
        order(order_id, landed_at=noon_plus(hours=order_id % 3))
        for order_id in range(300)
    ]
    lake = create_timestamped_lake(spark, tmp_path / "lake", rows)
    totals = DailyTotals(spark, tmp_path / "days")
    totals.follow(lake, landed_before=noon_plus(hours=1))
    lake.rewrite(lake.folders(), lambda: lake.read().where("order_id > 0"))
    with stage_reads(spark, tmp_path) as reads:
        totals.follow(lake, landed_before=noon_plus(hours=2))
    # Allow a second scan to find the latest landed_at timestamp.
    assert 0 < sum(reads.values()) / len(rows) < 2.5
    assert [day.row_count for day in totals.read().collect()] == [199]


def test_empty_bitmap_filter_skips_candidate_scan(spark, tmp_path):
    orders_df = materialize(create_df(spark, [order(1), order(1), order(None)]))
    bitmap_filter = id_screen.IdBitmapFilter(create_df(spark, []))
    with stage_reads(spark, tmp_path) as reads:
        assert bitmap_filter.suspects(orders_df).count() == 0
    assert sum(reads.values()) == 0
    assert to_multiset(bitmap_filter.others(orders_df)) == to_multiset(orders_df)
