"""Check that scans use predicate pushdown and column pruning and avoid redundant work."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from orderflow.operators.messages import parse_valid_orders
from orderflow.plans import lake
from orderflow.sources.lake import Lake
from orderflow.sources.scratch import materialize, get_shared_dir
from orderflow.sources.tables import topic_messages
from tests.support import NOON, create_partitioned_orders_df, order, get_physical_plan


def test_customer_lookup_pushes_down_filter(spark, small_tables):
    plan = get_physical_plan(lake.lookup_by_customer(spark, small_tables))
    assert re.search(r"PushedFilters: .*EqualTo\(customer_name", plan)


def test_duplicate_key_check_reads_only_key_column(spark, small_tables):
    plan = get_physical_plan(lake.duplicate_keys(spark, small_tables))
    assert "ReadSchema: struct<order_id:bigint>" in plan


def test_messages_are_parsed_once_without_shuffle(spark, small_tables):
    plan = get_physical_plan(parse_valid_orders(topic_messages(spark, small_tables)))
    # Only the amount is re-parsed, in the rare case that its rounding is ambiguous.
    from_json_calls = re.findall(r"(THEN )?from_json\(StructField\((\w+)", plan)
    assert from_json_calls == [("", "order_id"), ("THEN ", "amount")]
    assert "Exchange" not in plan


def test_lake_writes_timestamp_statistics_and_preserves_session_config(spark, tmp_path):
    Lake(spark, tmp_path / "lake").create(
        create_partitioned_orders_df(spark, [order(1)])
    )
    [file] = tmp_path.glob("lake/*/*.parquet")
    assert pq.read_metadata(file).row_group(0).column(6).statistics.max == NOON
    assert spark.conf.get("spark.sql.parquet.outputTimestampType", None) is None


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
