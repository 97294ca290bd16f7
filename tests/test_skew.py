"""Check that skew-aware operators match their Spark equivalents and balance work across tasks."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number, spark_partition_id, struct

from orderflow.operators import ordered
from orderflow.operators.joins import join_lookup
from orderflow.operators.ordered import OrderedGroups
from orderflow.operators.ranking import top_per_key
from tests.support import to_multiset, get_physical_plan, collect_records

NUM_ROWS = 6000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows share a hot key and a sixth have a null key."""
    return spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 3 > 0 THEN string(id % 401) END AS key",
        "xxhash64(id) % 50 AS time",
        "xxhash64(id, 1) % 1000 AS value",
    )


@pytest.fixture
def fixed_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def largest_task_share(df) -> float:
    partition_ids = [
        row["task"]
        for row in collect_records(df.withColumn("task", spark_partition_id()))
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


@pytest.mark.parametrize(
    "keys", [[], ["key"], ["value"]], ids=["one group", "hot", "all small"]
)
def test_scan_matches_window_functions(skewed, keys):
    groups = OrderedGroups.of(skewed, keys, ["time", "id"]).scan(
        position=ordered.row_number(),
        so_far=ordered.running_sum("value"),
        whole=ordered.group_sum("value"),
        highest=ordered.running_max("value", include_own=False),
        before=ordered.previous_row("id", "key"),
        after=ordered.next_row("id"),
    )
    window = Window.partitionBy(*keys).orderBy("time", "id")
    expected_df = skewed.withColumns(
        {
            "position": row_number().over(window),
            "so_far": F.sum("value").over(window),
            "whole": F.sum("value").over(Window.partitionBy(*keys)),
            "highest": F.max("value").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "before": lag(struct("id", "key")).over(window),
            "after": lead(struct("id")).over(window),
        }
    )
    assert groups.rows().orderBy("id").collect() == expected_df.orderBy("id").collect()


def test_scan_propagates_state_across_slices_emptied_by_filter(skewed):
    is_sampled = col("id") % 500 == 0
    groups = OrderedGroups.of(skewed, ["key"], ["id"]).where(is_sampled)
    result_df = groups.scan(before=ordered.previous_row("id")).rows().orderBy("id")
    assert [row.id for row in result_df.select("before.id").collect()] == [
        None,
        *range(0, 5500, 500),
    ]


def test_scan_of_empty_input_returns_no_rows(skewed):
    groups = OrderedGroups.of(skewed.where("id < 0"), [], ["id"])
    assert groups.scan(position=ordered.row_number()).rows().isEmpty()


@pytest.mark.parametrize("keys", [[], ["key"]], ids=["one group", "hot"])
def test_scan_distributes_large_group_across_tasks(skewed, fixed_partitions, keys):
    groups = OrderedGroups.of(skewed, keys, ["time", "id"]).scan(
        position=ordered.row_number()
    )
    assert largest_task_share(groups.rows()) < 0.3


@pytest.fixture
def lookup(spark):
    """Return a lookup table with two rows for the hot key and one each for half the other keys."""
    return spark.range(200).selectExpr(
        "if(id < 2, 'hot', string(id)) AS key", "id AS found"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(skewed, lookup, no_broadcast, how):
    joined_df = join_lookup(skewed, lookup, ["key"], how)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset(skewed.join(lookup, "key", how))


def test_salted_join_distributes_identical_rows(
    skewed, lookup, no_broadcast, fixed_partitions
):
    assert (
        largest_task_share(join_lookup(skewed.select("key"), lookup, ["key"], "left"))
        < 0.3
    )


def test_small_lookup_uses_broadcast_join(skewed, lookup):
    assert "BroadcastHashJoin" in get_physical_plan(
        join_lookup(skewed, lookup, ["key"])
    )


def test_top_per_key_applies_partial_limit_before_shuffle(skewed):
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_per_key(skewed, ["key"], ["value"], 3)
    )
