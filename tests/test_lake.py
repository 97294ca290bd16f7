from __future__ import annotations

import random
from datetime import date

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType

from orderflow.jobs.conversion import convert_lake
from orderflow.plans.common import lake_orders
from orderflow.plans.lake import partition_inventory, preview_rows
from orderflow.schema import ORDER_SCHEMA, build_schema
from orderflow.sources.files import Location, StorageError
from orderflow.sources.lake import (
    FORMAT_OPTIONS,
    NULL_DATE_PARTITION,
    Lake,
    LakeError,
    format_micro_batch_name,
)
from orderflow.sources.topic import FolderTopic
from orderflow.streaming.routing import QuarantiningConsumer
from tests.support import (
    NOON,
    noon_plus,
    to_multiset,
    read_data_files,
    with_partition_date,
    create_partitioned_orders_df,
    collect_order_ids,
    order,
)

DAY_1 = NOON.date()
DAY_2 = noon_plus(days=1).date()
FOLDER_1 = "date=2025-03-09"
FOLDER_2 = "date=2025-03-10"
ORDERS = [
    order(1, created_at=noon_plus(microseconds=1), item=' "🍜"\n'),
    order(2, created_at=noon_plus(days=1), item="", order_status=None),
    order(3, created_at=None),
]


class SimulatedCrash(Exception):
    """Raised to simulate the job's process being killed."""


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake").create(
        create_partitioned_orders_df(spark, ORDERS)
    )


def inject_crash_on_move(monkeypatch, should_crash):
    original_move = Location.move_to

    def move_or_crash(source, target):
        if should_crash(target.uri):
            raise SimulatedCrash
        original_move(source, target)

    monkeypatch.setattr(Location, "move_to", move_or_crash)


def rewrite_order_ids(lake, partitions, check=None):
    def renumber_orders():
        return lake.read(partitions).withColumn("order_id", col("order_id") * 10)

    lake.rewrite(partitions, renumber_orders, check)


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_orders_round_trip_in_every_format(spark, tmp_path, file_format):
    lake = Lake(spark, tmp_path, file_format)
    lake.append(create_partitioned_orders_df(spark, ORDERS), "first")
    assert lake.root.names() == [FOLDER_1, FOLDER_2, NULL_DATE_PARTITION]
    assert to_multiset(lake.read()) == to_multiset(
        [with_partition_date(row) for row in ORDERS]
    )


def test_reads_and_rewrites_externally_written_files_with_int32_ids(spark, lake):
    int32_df = create_partitioned_orders_df(spark, [order(4)]).withColumn(
        "order_id", col("order_id").cast("int")
    )
    int32_df.write.mode("append").partitionBy("date").parquet(lake.root.uri)
    assert to_multiset(lake.read()) == to_multiset(
        [with_partition_date(row) for row in [*ORDERS, order(4)]]
    )
    rewrite_order_ids(lake, [FOLDER_1, FOLDER_2])
    assert collect_order_ids(lake.read()) == [3, 10, 20, 40]


def test_missing_lake_reads_as_empty(spark, tmp_path):
    orders_df = Lake(spark, tmp_path / "none").read()
    assert orders_df.isEmpty() and orders_df.columns == [
        *ORDER_SCHEMA.fieldNames(),
        "date",
    ]


def test_date_range_read_prunes_partitions(lake):
    orders_df = lake.read_between(DAY_2, date.max)
    assert collect_order_ids(orders_df) == [2]
    assert all("date=2025-03-10" in path for path in orders_df.inputFiles())


def test_append_is_idempotent_and_visible_to_external_readers(spark, lake):
    for _ in range(2):
        lake.append(create_partitioned_orders_df(spark, [order(4)]), "batch-1")
    assert collect_order_ids(spark.read.parquet(lake.root.uri)) == [1, 2, 3, 4]


def test_replayed_batches_are_skipped_with_one_commit_marker_per_stream(
    spark, lake, tmp_path
):
    batch_names = [
        "by-hand",
        *(format_micro_batch_name("stream", batch_id) for batch_id in (8, 9, 10)),
    ]
    for writer in (lake, Lake(spark, lake.root)):
        for order_id, batch_name in enumerate(batch_names, start=4):
            writer.append(
                create_partitioned_orders_df(spark, [order(order_id)]), batch_name
            )
    assert collect_order_ids(lake.read()) == [1, 2, 3, 4, 5, 6, 7]
    assert len([*(tmp_path / "lake/_changes/done").glob("stream*/*")]) == 1


def test_jobs_that_rename_directories_reject_object_stores(spark, lake, tmp_path):
    s3_lake = Lake(spark, "s3a://made-up-bucket/lake")
    orders_df = lake.read()
    stream_df = FolderTopic(spark, tmp_path / "topic").subscribe()
    for operation in (
        s3_lake.release,
        lambda: s3_lake.append(orders_df, "first"),
        lambda: s3_lake.rewrite([FOLDER_1], lambda: orders_df),
        lambda: QuarantiningConsumer(spark, s3_lake.root).start(stream_df),
    ):
        with pytest.raises(StorageError, match="object store"):
            operation()


@pytest.mark.parametrize(
    "fatal_target", ["/pending/", "lake/date=2025-03-10", "/done/"]
)
def test_retry_completes_interrupted_append(spark, lake, monkeypatch, fatal_target):
    batch_df = create_partitioned_orders_df(
        spark, [order(4), order(5, created_at=noon_plus(days=1))]
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash_on_move(patch, lambda target: fatal_target in target)
        lake.append(batch_df, "batch-1")
    lake.append(batch_df, "batch-1")
    assert collect_order_ids(lake.read()) == [1, 2, 3, 4, 5]


@pytest.mark.parametrize(
    ("fatal_target", "expected"),
    [
        ("/pending/", [1, 2, 3]),
        ("lake-retired/", [3, 10, 20]),
        ("lake/date=2025-03-10", [3, 10, 20]),
        ("/done/", [3, 10, 20]),
    ],
)
def test_interrupted_rewrite_is_atomic(
    spark, lake, monkeypatch, fatal_target, expected
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash_on_move(patch, lambda target: fatal_target in target)
        rewrite_order_ids(lake, [FOLDER_1, FOLDER_2])
    assert collect_order_ids(lake.read()) == expected
    lake.finish_pending()
    assert collect_order_ids(spark.read.parquet(lake.root.uri)) == expected


def test_rewrite_retains_replaced_files(lake, tmp_path):
    files_before = read_data_files(lake.root)
    lake.rewrite(
        [FOLDER_1, NULL_DATE_PARTITION], lambda: lake.read([NULL_DATE_PARTITION])
    )
    [retired_dir] = (tmp_path / "lake-retired").iterdir()
    assert read_data_files(retired_dir) == {
        k: v for k, v in files_before.items() if "2025-03-10" not in k
    }
    assert collect_order_ids(lake.read()) == [2, 3]


def test_rewrite_rejects_rows_outside_target_partitions(lake):
    with pytest.raises(LakeError, match="2025-03-10"):
        lake.rewrite([FOLDER_1], lake.read)
    assert collect_order_ids(lake.read()) == [1, 2, 3]


def test_rewrite_aborts_on_concurrent_append(spark, lake):
    def append_during_rewrite(_):
        lake.append(create_partitioned_orders_df(spark, [order(4)]), "meanwhile")

    with pytest.raises(LakeError, match="landed"):
        rewrite_order_ids(lake, [FOLDER_1], check=append_during_rewrite)
    assert collect_order_ids(lake.read()) == [1, 2, 3, 4]


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_rewrite_rejects_files_with_columns_not_in_schema(spark, tmp_path, file_format):
    lake = Lake(spark, tmp_path / "lake", file_format).create(
        create_partitioned_orders_df(spark, ORDERS)
    )
    extended_lake = Lake(
        spark, lake.root, file_format, build_schema(ORDER_SCHEMA, note=StringType())
    )
    extended_lake.append(
        create_partitioned_orders_df(spark, [order(4)]).withColumn("note", lit("ring")),
        "wider",
    )
    with pytest.raises(LakeError, match="note"):
        rewrite_order_ids(lake, [FOLDER_1])


def test_lake_round_trips_through_csv(spark, tmp_path):
    rng = random.Random(0)
    tokens = [*" \t\r\n,\"'\\#\x00\ufeff🍜", "\r\n", '""', "null", "\\N"]
    texts = [None, *("".join(rng.choices(tokens, k=i % 5)) for i in range(2_000))]
    rows = [
        order(i, item=text, order_status=rng.choice(texts))
        for i, text in enumerate(texts)
    ]
    rows += [*ORDERS, dict.fromkeys(ORDER_SCHEMA.names), order(-(2**63), "-0.01")]
    original_lake = Lake(spark, tmp_path / "lake").create(
        create_partitioned_orders_df(spark, rows)
    )
    files_before = read_data_files(original_lake.root)
    csv_lake = Lake(spark, tmp_path / "csv", "csv")
    restored_lake = Lake(spark, tmp_path / "back")
    convert_lake(original_lake, csv_lake)
    convert_lake(csv_lake, restored_lake)
    assert to_multiset(restored_lake.read_with_landing_time()) == to_multiset(
        original_lake.read_with_landing_time()
    )
    assert read_data_files(original_lake.root) == files_before
    assert all(
        data.startswith(b"order_id,")
        for data in read_data_files(csv_lake.root).values()
    )


def test_lossy_conversion_fails_and_leaves_target_empty(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setitem(FORMAT_OPTIONS["csv"], "ignoreLeadingWhiteSpace", True)
    csv_lake = Lake(spark, tmp_path / "csv", "csv")
    with pytest.raises(LakeError, match=FOLDER_1):
        convert_lake(lake, csv_lake)
    assert csv_lake.folders() == []


def test_preview_returns_twenty_lake_rows(spark, small_tables):
    preview = to_multiset(preview_rows(spark, small_tables))
    assert preview.total() == 20 and preview <= to_multiset(
        lake_orders(spark, small_tables)
    )
