"""Check that synchronization compares orders exactly while shuffling each payload only once."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import DateType, TimestampType

from orderflow.jobs import repairs
from orderflow.jobs.lake_reader import folder_sizes
from orderflow.operators import id_screen
from orderflow.schema import MONEY, ORDER_SCHEMA, build_schema
from orderflow.sources.lake import Lake, LakeError
from orderflow.sources.scratch_database import create_scratch_order_table
from tests.support import (
    noon_plus,
    to_multiset,
    with_partition_date,
    create_partitioned_orders_df,
    create_df,
    collect_order_ids,
    order,
    shuffled_bytes,
    stage_reads,
)

# Synthetic value, long enough to dominate the row size.
LONG_ITEM = "Soup " * 1000


def test_changed_orders_are_shuffled_once(spark, tmp_path, monkeypatch, no_broadcast):
    placed_orders = [order(order_id, item=LONG_ITEM) for order_id in range(200)]
    delivered_orders = [row | {"order_status": "DELIVERED"} for row in placed_orders]
    lake = Lake(spark, tmp_path / "lake").create(
        create_partitioned_orders_df(spark, placed_orders)
    )
    with shuffled_bytes(spark, monkeypatch) as shuffle_sizes:
        repairs.synchronize(lake, create_df(spark, delivered_orders))
    assert 1 < sum(shuffle_sizes) / (len(placed_orders) * len(LONG_ITEM)) < 1.5
    assert to_multiset(lake.read()) == to_multiset(
        [with_partition_date(row) for row in delivered_orders]
    )


def test_read_amplification_is_bounded(spark, tmp_path):
    placed_orders = [order(order_id) for order_id in range(1000)]
    source_rows = placed_orders[:500] + [
        row | {"order_status": "DELIVERED"} for row in placed_orders[500:]
    ]
    lake = Lake(spark, tmp_path / "lake").create(
        create_partitioned_orders_df(spark, [*placed_orders, order(0)])
    )
    with stage_reads(spark, tmp_path) as reads:
        repairs.synchronize(lake, create_df(spark, source_rows))
    assert 0 < sum(reads.values()) / len(placed_orders) < 11
    assert to_multiset(lake.read()) == to_multiset(
        [with_partition_date(row) for row in source_rows]
    )


def test_handles_duplicate_and_null_ids_in_source_and_lake(spark, tmp_path):
    lake_rows = [
        order(1),
        order(2),
        order(2),
        order(3),
        order(None, created_at=noon_plus(days=3)),
    ]
    lake = Lake(spark, tmp_path / "lake").create(
        create_partitioned_orders_df(spark, lake_rows)
    )
    source_rows = [
        order(1),
        order(2),
        order(3, item=None),
        *[order(4), order(None)] * 2,
    ]
    changes_df = repairs.synchronize(lake, create_df(spark, source_rows))
    inserts = [(4, "insert", 0)] * 2
    assert sorted(map(tuple, changes_df.collect())) == [
        (2, "update", 2),
        (3, "update", 1),
        *inserts,
    ]
    assert to_multiset(lake.read()) == to_multiset(
        [with_partition_date(row) for row in source_rows]
    )


def test_raises_when_multiple_source_rows_match_existing_order(spark, tmp_path):
    lake = Lake(spark, tmp_path / "lake").create(
        create_partitioned_orders_df(spark, [order(1)])
    )
    with pytest.raises(LakeError):
        repairs.synchronize(lake, create_df(spark, [order(1), order(1, "11.00")]))
    assert to_multiset(lake.read()) == to_multiset([with_partition_date(order(1))])


@pytest.mark.parametrize("colliding", [False, True])
def test_hash_collisions_do_not_affect_results(spark, tmp_path, monkeypatch, colliding):
    if colliding:
        monkeypatch.setattr(id_screen, "_BITS", 2)
        monkeypatch.setattr(repairs, "_checksum", lambda: lit(0).alias("_checksum"))

    def make_lake_row(row, tip, hours=0):
        return with_partition_date(row) | {
            "tip": Decimal(tip),
            "landed_at": noon_plus(hours=hours),
        }

    moved_order = order(2, created_at=None)
    source_rows = [order(1), moved_order, order(3, "11.00"), order(4), order(6)]
    lake_rows = [
        make_lake_row(order(order_id), "1.00") for order_id in (None, 1, 2, 3, 4, 5)
    ]
    lake_rows += [
        make_lake_row(order(4, "9.00"), "2.00"),
        make_lake_row(order(4, "8.00"), "3.00", hours=1),
    ]
    schema = build_schema(ORDER_SCHEMA, landed_at=TimestampType(), tip=MONEY)
    lake = Lake(spark, tmp_path / "lake", schema=schema)
    lake.create(create_df(spark, lake_rows, build_schema(schema, date=DateType())))

    changes_df = repairs.synchronize(lake, create_df(spark, source_rows))
    updates = [(2, "update", 1), (3, "update", 1), (4, "update", 3)]
    assert sorted(map(tuple, changes_df.collect())) == [
        *updates,
        (5, "delete", 1),
        (6, "insert", 0),
    ]
    expected = [
        *(make_lake_row(row, "1.00") for row in source_rows[:3]),
        make_lake_row(order(4), "2.00"),
    ]
    assert to_multiset(lake.read().where("tip IS NOT NULL")) == to_multiset(expected)
    assert collect_order_ids(lake.read()) == [1, 2, 3, 4, 6]


def inject_before_rewrite(monkeypatch, lake, hook):
    original_rewrite = lake.rewrite

    def rewrite_with_hook(*args):
        hook()
        original_rewrite(*args)

    monkeypatch.setattr(lake, "rewrite", rewrite_with_hook)


def test_concurrent_source_update_does_not_drop_order(spark, tmp_path, monkeypatch):
    lake = Lake(spark, tmp_path / "lake").create(
        create_partitioned_orders_df(spark, [order(1)])
    )
    source_table = create_scratch_order_table(create_df(spark, [order(1, "11.00")]))
    inject_before_rewrite(
        monkeypatch,
        lake,
        lambda: source_table.refill(create_df(spark, [order(1, "12.00")])),
    )
    repairs.synchronize(lake, source_table.read())
    assert to_multiset(lake.read()) == to_multiset(
        [with_partition_date(order(1, "11.00"))]
    )


def test_concurrent_append_aborts_rewrite_without_data_loss(
    spark, tmp_path, monkeypatch
):
    lake = Lake(spark, tmp_path / "lake").create(
        create_partitioned_orders_df(spark, [order(1)])
    )
    inject_before_rewrite(
        monkeypatch,
        lake,
        lambda: lake.append(create_partitioned_orders_df(spark, [order(2)]), "late"),
    )
    with pytest.raises(LakeError, match="rows landed"):
        repairs.synchronize(lake, create_df(spark, [order(1, "11.00")]))
    assert collect_order_ids(lake.read()) == [1, 2]


def test_large_partition_is_written_by_multiple_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(repairs, "ROWS_PER_FILE", 100)
    lake = Lake(spark, tmp_path / "lake")
    source_rows = [order(i * 5000) for i in range(-200, 200)]
    repairs.synchronize(lake, create_df(spark, source_rows))
    [partition] = folder_sizes(lake).collect()
    assert (partition.row_count, partition.files) == (
        400,
        4,
    ) and partition.fullest_file_rows < 150


def test_empty_source_deletes_all_lake_rows(spark, tmp_path):
    lake = Lake(spark, tmp_path / "lake").create(
        create_partitioned_orders_df(spark, [order(1), order(None)])
    )
    assert collect_order_ids(repairs.synchronize(lake, create_df(spark, []))) == [1]
    assert lake.read().isEmpty()
