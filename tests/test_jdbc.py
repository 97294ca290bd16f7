"""Test JDBC reads against an embedded Derby database running in the Spark process."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql.functions import spark_partition_id
from orderflow.schema import ORDER_SCHEMA
from orderflow.sources.cursor import Cursor
from orderflow.sources.jdbc import JdbcSource
from orderflow.sources.orders import select_orders
from orderflow.sources.scratch_database import create_scratch_order_table
from tests.support import NOON, noon_plus, to_multiset, create_df, order

ORDERS = [
    *(
        order(order_id, created_at=noon_plus(microseconds=order_id // 4))
        for order_id in range(36)
    ),
    order(-(2**63), "-99999999.99", None, customer_name="", item="trailing  "),
    order(
        2**63 - 1,
        "0.01",
        noon_plus(hours=-9, minutes=-30),
        customer_name="Zoë 🍜 'x'\n",
    ),
    order(2**40, created_at=noon_plus(days=-30_000)),
    order(2**41, created_at=None),
]


@pytest.fixture(scope="module")
def table(spark):
    scratch_table = create_scratch_order_table(create_df(spark, ORDERS))
    return replace(scratch_table, max_connections=4, rows_per_connection=5)


def test_read_preserves_values_and_types(table):
    orders_df = table.read()
    assert orders_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in ORDER_SCHEMA
    ]
    assert to_multiset(orders_df) == to_multiset(ORDERS)


def test_read_partitions_are_balanced_with_skewed_ids(table):
    partition_counts_df = table.read().groupBy(spark_partition_id()).count()
    assert [row["count"] for row in partition_counts_df.collect()] == [10] * 4


@pytest.mark.parametrize(
    "cursor", [Cursor(), Cursor(NOON), Cursor(NOON, 1), Cursor(noon_plus(days=1))]
)
def test_cursor_pushdown_matches_spark_filter(spark, table, cursor):
    assert to_multiset(table.read(after=cursor)) == to_multiset(
        select_orders(create_df(spark, ORDERS), cursor)
    )


def test_reads_id_ranges_without_counting_table(table, monkeypatch):
    monkeypatch.delattr(JdbcSource, "_extent")
    single_id_ranges = [(order_id, order_id) for order_id in range(30, 530, 2)]
    ranges = [(-(2**63), -(2**63)), (3, 25), *single_id_ranges, (2**41, 2**63 - 1)]
    expected = [
        row
        for row in ORDERS
        if any(lower <= row["order_id"] <= upper for lower, upper in ranges)
    ]
    assert to_multiset(table.read_ids(ranges)) == to_multiset(expected)
    assert table.read_ids([]).isEmpty()


def test_long_text_is_not_truncated(spark):
    orders = [order(1, item="🍜" * 40_000)]
    assert to_multiset(
        create_scratch_order_table(create_df(spark, orders)).read()
    ) == to_multiset(orders)
