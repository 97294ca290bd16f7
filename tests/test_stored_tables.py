"""Test keyed tables and the batch jobs that keep stored tables up to date."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from orderflow.jobs.daily_totals import DailyTotals
from orderflow.jobs.loading import load_inserts
from orderflow.jobs.replica import OrderReplica
from orderflow.operators.id_sets import covering_ranges, in_ranges
from orderflow.plans.derived_tables import CHANGE_LOG_MERGE_SQL
from orderflow.sources.keyed_table import KeyedTable
from orderflow.sources.orders import FileSource
from orderflow.sources.tables import TABLE_SCHEMAS, change_log, lake_rows, source_orders
from tests.support import (
    NOON,
    noon_plus,
    to_multiset,
    create_df,
    order,
    get_physical_plan,
    collect_records,
    run_sql,
)

COUNTS_SCHEMA = "order_id bigint, copies bigint"
LARGE_ORDER_ID = 5 << 20


def create_counts_table(spark, path, **options):
    def sum_copies(df):
        return df.groupBy("order_id").agg(F.sum("copies").alias("copies"))

    return KeyedTable(spark, path, COUNTS_SCHEMA, ["order_id"], sum_copies, **options)


def create_unit_counts_df(spark, *order_ids):
    return create_df(
        spark,
        [{"order_id": order_id, "copies": 1} for order_id in order_ids],
        COUNTS_SCHEMA,
    )


def collect_as_dict(df):
    return dict(map(tuple, df.collect()))


def test_upsert_applies_each_version_once(spark, tmp_path):
    table = create_counts_table(spark, tmp_path)
    assert collect_as_dict(table.read()) == {}
    for version, order_ids in [
        (0, [1, 1, 2, None]),
        (1, [1, None]),
        (1, [1]),
        (0, [1]),
    ]:
        table.upsert(create_unit_counts_df(spark, *order_ids), version)
    assert collect_as_dict(table.read()) == {1: 3, 2: 1, None: 2}


def test_compaction_limits_version_count_and_deletes_only_current_run_versions(
    spark, tmp_path
):
    create_counts_table(spark, tmp_path).upsert(create_unit_counts_df(spark, 1), 0)
    table = create_counts_table(spark, tmp_path, fold_after=2)
    for version in range(1, 9):
        table.upsert(create_unit_counts_df(spark, 1), version)
    assert collect_as_dict(table.read()) == {1: 9}
    assert (table.root / "_retired").names() == ["0_to_0"] and len(
        table.root.names()
    ) <= 4


def test_small_upserts_do_not_rewrite_a_large_table(spark, tmp_path):
    table = create_counts_table(spark, tmp_path, fold_after=2)
    table.upsert(create_unit_counts_df(spark, *range(10_000)), -1)
    for version in range(3):
        table.upsert(create_unit_counts_df(spark, 1), version)
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "-1_to_-1",
        "0_to_2",
    }
    assert collect_as_dict(table.read().where("order_id < 2")) == {0: 1, 1: 4}


def test_lookup_prunes_shards_by_key(spark, tmp_path):
    table = create_counts_table(spark, tmp_path, sharded=True)
    table.upsert(create_unit_counts_df(spark, 1, LARGE_ORDER_ID, LARGE_ORDER_ID + 1), 0)
    table.upsert(create_unit_counts_df(spark, LARGE_ORDER_ID), 1)
    result_df = table.lookup(
        create_unit_counts_df(spark, LARGE_ORDER_ID, LARGE_ORDER_ID + 2)
    )
    assert collect_as_dict(result_df) == {LARGE_ORDER_ID: 2}
    assert all("shard=5" in path for path in result_df.inputFiles())


def test_outlier_ids_do_not_widen_scan_ranges(spark, tmp_path):
    outlier_ids = random.Random(0).sample(range(-(10**9), 10**9), 200)
    ranges = covering_ranges(
        create_unit_counts_df(spark, *range(10**9, 10**9 + 100_000), *outlier_ids, None)
    )
    assert sum(high - low + 1 for low, high in ranges) == 100_200

    source = FileSource(spark, tmp_path)
    source.append(
        create_df(
            spark,
            [order(order_id + offset) for order_id in outlier_ids for offset in (0, 1)],
        ),
        "all",
    )
    result_df = source.read_ids(ranges)
    assert sorted(row.order_id for row in result_df.collect()) == sorted(outlier_ids)
    assert re.search(r"PushedFilters: \[.*order_id", get_physical_plan(result_df))


def test_sparse_ids_are_covered_by_bounded_number_of_ranges(spark):
    sparse_ids_df = spark.range(40_000).select(xxhash64("id").alias("order_id"))
    ranges = covering_ranges(
        sparse_ids_df.union(
            create_unit_counts_df(spark, -(2**63), 2**63 - 1).drop("copies")
        )
    )
    assert len(ranges) <= 256 and (ranges[0][0], ranges[-1][1]) == (-(2**63), 2**63 - 1)
    assert sparse_ids_df.where(in_ranges(ranges)).count() == 40_000
    assert covering_ranges(create_unit_counts_df(spark)) == []


def test_daily_totals_refresh_is_idempotent(spark, awkward_tables, tmp_path):
    lake_df = lake_rows(spark, awkward_tables)
    DailyTotals(spark, tmp_path).refresh(lake_df)
    totals = DailyTotals(spark, tmp_path)
    state_before = to_multiset(totals.read()), totals.applied_through()
    totals.refresh(lake_df)
    assert (to_multiset(totals.read()), totals.applied_through()) == state_before
    assert state_before[1] == max(row["landed_at"] for row in collect_records(lake_df))


def test_replica_handles_out_of_order_and_duplicate_batches(
    spark, awkward_tables, tmp_path
):
    changes_df = change_log(spark, awkward_tables)
    replica = OrderReplica(spark, tmp_path)
    replica.start_from(source_orders(spark, awkward_tables))
    is_later_batch = col("log_position") > 2**39
    for batch_filter in (is_later_batch, ~is_later_batch, ~is_later_batch):
        replica.apply(changes_df.where(batch_filter))
    assert to_multiset(replica.read()) == to_multiset(
        run_sql(awkward_tables, CHANGE_LOG_MERGE_SQL)
    )


@pytest.mark.parametrize("runs", [1, 2])
def test_load_rejects_statements_atomically_and_reports_reasons(spark, tmp_path, runs):
    statements = [
        (1, order(None, created_at=None)),
        (2, order(None)),
        (2, order(50, item=None)),
        (3, order(7)),
        (1, order(None, created_at=noon_plus(days=-1))),
    ]
    inserts = [
        row
        | {
            "line_id": line_id,
            "statement_id": statement_id,
            "submitted_at": noon_plus(seconds=line_id),
        }
        for line_id, (statement_id, row) in enumerate(statements)
    ]
    table = FileSource(spark, tmp_path / "orders")
    table.append(create_df(spark, [order(7)]), "existing")
    for _ in range(runs):
        inserts_df = create_df(spark, inserts, TABLE_SCHEMAS["order_inserts"])
        rejections_df = load_inserts(
            table, inserts_df, "monday", tmp_path / "rejections"
        )
    assert collect_as_dict(rejections_df.drop("violations")) == {
        2: "item_null",
        3: "order_id_exists",
    }
    expected = [
        order(7),
        order(51, created_at=NOON),
        order(52, created_at=noon_plus(days=-1)),
    ]
    assert to_multiset(table.read()) == to_multiset(expected)
