from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import lit

from orderflow.jobs import compaction, repairs
from orderflow.jobs.lake_reader import folder_sizes
from orderflow.plans.repairs import lake_compaction
from orderflow.sources.files import StagingPath
from orderflow.sources.lake import FORMAT_OPTIONS, Lake, LakeError
from orderflow.sources.topic import FolderTopic
from tests.support import (
    noon_plus,
    to_multiset,
    read_data_files,
    with_partition_date,
    create_partitioned_orders_df,
    create_df,
    make_message,
    create_messages_df,
    order,
    collect_records,
)

VALID_ORDER = order(1, created_at=noon_plus(days=-5))
INVALID_ORDERS = [
    order(2),
    order(2, "11.00", None),
    order(None),
    order(3, customer_name=" BO ", date=noon_plus(days=1).date()),
]
SOURCE_ORDERS = [VALID_ORDER, order(2), order(4, created_at=noon_plus(days=2))]


def replay(lake):
    topic = FolderTopic(lake.spark, f"{lake.root}-topic")
    topic.restore(
        create_messages_df(
            lake.spark, [make_message(*pair) for pair in enumerate(SOURCE_ORDERS)]
        ),
        "all",
    )
    repairs.replay_topic(lake, topic)


REPAIRS = {
    "deduplicate": repairs.deduplicate,
    "refile": repairs.refile,
    "replay": replay,
    "backfill": lambda lake: repairs.backfill(
        lake, create_df(lake.spark, SOURCE_ORDERS), noon_plus(days=9)
    ),
    "synchronize": lambda lake: repairs.synchronize(
        lake, create_df(lake.spark, SOURCE_ORDERS)
    ),
    "erase": lambda lake: repairs.erase_customers(lake, ["Bo"]),
}


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake").create(
        create_partitioned_orders_df(spark, [VALID_ORDER, *INVALID_ORDERS])
    )


@pytest.mark.parametrize("repair", REPAIRS.values(), ids=REPAIRS)
def test_repair_preserves_valid_partitions_and_is_idempotent(lake, repair):
    files_before = read_data_files(lake.root)
    valid_files = {
        name: data
        for name, data in files_before.items()
        if name.startswith("date=2025-03-04")
    }
    repair(lake)
    files_after = read_data_files(lake.root)
    assert (
        files_after != files_before
        and valid_files
        and valid_files.items() <= files_after.items()
    )
    repair(lake)
    assert read_data_files(lake.root) == files_after


def test_erase_customers_removes_name_from_all_lake_files(spark, tmp_path):
    rows = [order(1, customer_name="Quillon Varr"), order(2, customer_name=None)]
    lake = Lake(spark, tmp_path / "lake", "json").create(
        create_partitioned_orders_df(spark, rows)
    )
    orphaned_staging = StagingPath(lake.root)
    create_partitioned_orders_df(spark, rows).write.json(orphaned_staging.location.uri)
    assert repairs.erase_customers(lake, [" quillon varr"]) == ["date=2025-03-09"]
    files = [file for file in (tmp_path / "lake").rglob("*") if file.is_file()]
    assert files and not any(b"Quillon" in file.read_bytes() for file in files)
    assert to_multiset(lake.read()) == to_multiset(
        [with_partition_date(row | {"customer_name": None}) for row in rows]
    )


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
@pytest.mark.parametrize("compacted", [False, True])
def test_deduplicate_keeps_oldest_record_without_landed_at(
    spark, tmp_path, file_format, compacted
):
    lake = Lake(spark, tmp_path / "lake", file_format)
    lake.create(create_partitioned_orders_df(spark, [order(1, "20.00")]))
    lake.append(create_partitioned_orders_df(spark, [order(1, "5.00")]), "later")
    if compacted:
        compaction.compact(lake)
    repairs.deduplicate(lake)
    assert collect_records(lake.read()) == [with_partition_date(order(1, "20.00"))]


def create_fragmented_lake(spark, path, file_format="parquet"):
    """Create a lake with partitions of 30, 21 and 3 mostly duplicate rows, in three files each."""
    lake = Lake(spark, path, file_format)
    rows = (
        [order(1)] * 10
        + [order(2, created_at=None)] * 7
        + [order(3, created_at=noon_plus(days=1))]
    )
    for batch in range(3):
        lake.append(create_partitioned_orders_df(spark, rows), f"batch-{batch}")
    return lake


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_compaction_minimizes_file_count_within_row_limit(spark, tmp_path, file_format):
    lake = create_fragmented_lake(spark, tmp_path / "lake", file_format)
    rows_before = to_multiset(lake.read())
    compaction.compact(lake, rows_per_file=15)
    for partition in folder_sizes(lake).collect():
        assert (
            partition.files == math.ceil(partition.row_count / 15)
            and partition.fullest_file_rows <= 15
        )
    assert to_multiset(lake.read()) == rows_before

    compacted_files = read_data_files(lake.root)
    compaction.compact(lake, rows_per_file=15)
    assert read_data_files(lake.root) == compacted_files


def test_compaction_aborts_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    lake = create_fragmented_lake(spark, tmp_path / "lake")
    files_before = read_data_files(lake.root)

    def read_with_missing_rows(lake, partitions):
        return lake.read(partitions).limit(40).withColumn("place", lit(0))

    monkeypatch.setattr(compaction, "_numbered_rows", read_with_missing_rows)
    with pytest.raises(LakeError, match="as many rows"):
        compaction.compact(lake, rows_per_file=15)
    assert read_data_files(lake.root) == files_before
