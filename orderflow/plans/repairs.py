"""Plans that run each repair job on a copy of the exported lake and return the result."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    current_timestamp,
    lit,
    row_number,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import TimestampType

from orderflow.functions.money import total
from orderflow.functions.times import HOUR, floor_time, from_micros
from orderflow.jobs import repairs
from orderflow.jobs.compaction import ROWS_PER_FILE, compact
from orderflow.jobs.conversion import convert_lake
from orderflow.jobs.daily_totals import DailyTotals
from orderflow.jobs.upkeep import run_maintenance
from orderflow.operators.joins import can_broadcast, join_lookup
from orderflow.plans.common import (
    AS_PUBLISHED_SQL,
    COLUMNS_SQL,
    EXAMPLE_CUSTOMER,
    LAKE_COMPLETE_BEFORE,
    MESSAGES_SQL,
    date_sql,
    load_exported_topic,
    json_amount_sql,
    create_lake_from_export,
)
from orderflow.schema import MONEY, ORDER_COLUMNS, ORDER_SCHEMA, build_schema
from orderflow.sources.lake import Lake, is_from_batch
from orderflow.sources.scratch import (
    materialize,
    create_scratch_staging_path,
    create_scratch_dir,
)
from orderflow.sources.tables import lake_rows, source_orders
from orderflow.streaming.ingest import Consumer

_LANDED_ORDER_SCHEMA = build_schema(ORDER_SCHEMA, landed_at=TimestampType())


def _read_with_batch_flag(lake: Lake, batch_name: str, flag_column: str) -> DataFrame:
    """Read the lake and add ``flag_column``, which is true for rows from the given batch."""
    df = lake.read(file_facts=["file_name"])
    return df.withColumn(flag_column, is_from_batch(batch_name)).drop("file_name")


def lake_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the lake, keeping the earliest landed row for each order."""
    lake = create_lake_from_export(spark, data_dir, _LANDED_ORDER_SCHEMA)
    repairs.deduplicate(lake)
    return lake.read().select(*ORDER_COLUMNS, "date", "landed_at")


LAKE_DEDUPLICATE_SQL = f"""
SELECT {COLUMNS_SQL}, folder_date AS date, landed_at FROM lake_orders
QUALIFY order_id IS NULL OR row_number() OVER (
    PARTITION BY order_id ORDER BY landed_at, created_at, amount, order_status, customer_name,
        restaurant_name, item, folder_date) = 1"""


def lake_backfill(
    spark: SparkSession, data_dir: str, before: datetime = LAKE_COMPLETE_BEFORE
) -> DataFrame:
    """Backfill missing paid orders from the source and return the updated lake."""
    lake = create_lake_from_export(spark, data_dir)
    batch_name = repairs.backfill(lake, source_orders(spark, data_dir), before)
    return _read_with_batch_flag(lake, batch_name, "backfilled")


LAKE_BACKFILL_SQL = f"""
WITH {AS_PUBLISHED_SQL}
SELECT {COLUMNS_SQL}, folder_date AS date, false AS backfilled FROM lake_orders
UNION ALL
SELECT {COLUMNS_SQL}, date, true FROM as_published ANTI JOIN lake_orders USING (order_id)
WHERE amount > 0 AND source_time < TIMESTAMPTZ '2025-03-31 00:00:00+00'"""


def lake_replay_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the whole topic into the lake, skipping orders that are already present."""
    lake = create_lake_from_export(spark, data_dir)
    batch_name = repairs.replay_topic(lake, load_exported_topic(spark, data_dir))
    return _read_with_batch_flag(lake, batch_name, "replayed")


LAKE_REPLAY_MERGE_SQL = f"""
WITH {MESSAGES_SQL}
SELECT {COLUMNS_SQL}, folder_date AS date, false AS replayed FROM lake_orders
UNION ALL
SELECT {COLUMNS_SQL}, date, true FROM valid ANTI JOIN lake_orders USING (order_id)
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY published_at, topic_partition, message_offset) = 1"""


def lake_sync_from_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the lake with the source and return each order with the action applied to it."""
    lake = create_lake_from_export(spark, data_dir)
    changes = repairs.synchronize(lake, source_orders(spark, data_dir))
    orders = lake.read().join(changes, "order_id", "full")
    return orders.fillna({"action": "keep", "rows_before": 1})


LAKE_SYNC_FROM_SOURCE_SQL = f"""
WITH {AS_PUBLISHED_SQL},
target AS (SELECT *, ({COLUMNS_SQL}, date) AS wanted FROM as_published WHERE amount > 0),
lake AS (
    SELECT order_id, count(*) AS copies, any_value(({COLUMNS_SQL}, folder_date)) AS stored
    FROM lake_orders WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT {COLUMNS_SQL}, date,
    CASE WHEN copies IS NULL THEN 'insert' WHEN amount IS NULL THEN 'delete'
        WHEN copies = 1 AND stored IS NOT DISTINCT FROM wanted THEN 'keep'
        ELSE 'update' END AS action,
    coalesce(copies, 0) AS rows_before
FROM target FULL JOIN lake USING (order_id)"""


def _repartition_by_landing_hour(df: DataFrame) -> DataFrame:
    """Repartition so that each task holds at most one landing hour per date partition."""
    df = df.withColumn(
        "landing", struct("date", floor_time("landed_at", HOUR).alias("hour"))
    )
    task_id = row_number().over(
        Window.partitionBy("landing.date").orderBy("landing.hour")
    )
    task_lookup = materialize(
        df.select("landing").distinct().withColumn("task", task_id)
    )
    num_partitions = task_lookup.agg(F.max("task")).first()[0] or 1
    return join_lookup(df, task_lookup, ["landing"]).repartitionById(
        num_partitions, "task"
    )


def lake_compaction(
    spark: SparkSession, data_dir: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Write the lake as hourly files, compact it, and count files and rows per partition."""
    lake = Lake(spark, create_scratch_dir(spark, "lake") / "orders")
    lake.append(
        _repartition_by_landing_hour(lake_rows(spark, data_dir)), "hourly", gather=False
    )
    sizes = compact(lake, rows_per_file=rows_per_file)

    stats_before = sizes.select(
        col("date").alias("folder"), col("files").alias("files_before")
    )
    by_partition = lake.read(file_facts=["file_name"]).groupBy("date")
    stats_after = by_partition.agg(
        count("*").alias("row_count"),
        total().alias("total_amount"),
        count_distinct("file_name").alias("files_after"),
    )
    joined = stats_after.join(stats_before, col("date").eqNullSafe(col("folder")))
    return joined.select(
        "date", "row_count", "total_amount", "files_before", "files_after"
    )


def lake_redate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the lake by UTC date and count rows by source and target partition."""
    lake = create_lake_from_export(spark, data_dir)
    move_counts = repairs.refile(lake)
    partition_counts = (
        lake.read().groupBy("date").agg(count("*").alias("folder_rows_after"))
    )
    return move_counts.join(
        partition_counts, col("to_date").eqNullSafe(col("date"))
    ).drop("date")


LAKE_REDATE_SQL = f"""
SELECT folder_date AS from_date, {date_sql("created_at")} AS to_date, count(*) AS row_count,
    from_date IS DISTINCT FROM to_date AS moved,
    CAST(sum(count(*)) OVER (PARTITION BY to_date) AS BIGINT) AS folder_rows_after
FROM lake_orders GROUP BY from_date, to_date"""


def customer_erasure(
    spark: SparkSession, data_dir: str, names: Sequence[str] = (EXAMPLE_CUSTOMER,)
) -> DataFrame:
    """Erase the given customers' names from the lake, keeping their orders."""
    retired_dir = create_scratch_staging_path(spark, "retired")
    lake = Lake(
        spark, create_scratch_dir(spark, "lake"), retired_path=retired_dir.location
    )
    repairs.erase_customers(lake.create(lake_rows(spark, data_dir)), names)
    # This run created the lake, so its replaced files are safe to delete.
    retired_dir.discard()
    return lake.read()


CUSTOMER_ERASURE_SQL = f"""
SELECT * REPLACE (
    if(lower(trim(customer_name, ' ')) = lower('{EXAMPLE_CUSTOMER}'), NULL, customer_name)
        AS customer_name)
FROM (SELECT {COLUMNS_SQL}, folder_date AS date FROM lake_orders)"""


def lake_format_conversion(
    spark: SparkSession, data_dir: str, to_format: str = "csv"
) -> DataFrame:
    """Convert the lake to another file format, validating each partition."""
    original = create_lake_from_export(spark, data_dir, _LANDED_ORDER_SCHEMA)
    converted = Lake(
        spark, create_scratch_dir(spark, "lake") / "orders", to_format, original.schema
    )
    convert_lake(original, converted)
    return converted.read()


LAKE_FORMAT_CONVERSION_SQL = f"""
SELECT {COLUMNS_SQL}, landed_at, folder_date AS date FROM lake_orders"""


def _nullify_late_landing_times(
    df: DataFrame, is_late: Column, existing_ids: DataFrame
) -> DataFrame:
    """Set ``landed_at`` to null on late rows, except for the orders in ``existing_ids``."""

    def nullify_landed_at(subset: DataFrame) -> DataFrame:
        flagged = join_lookup(subset, existing_ids, ["order_id"], "left")
        landed_at = when(~is_late | col("is_old"), col("landed_at"))
        return flagged.withColumn("landed_at", landed_at).drop("is_old")

    if can_broadcast(existing_ids):
        return nullify_landed_at(df)
    # A second scan is cheaper than shuffling every row for the lookup join.
    return df.where(~is_late).unionByName(nullify_landed_at(df.where(is_late)))


def lake_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, run all maintenance jobs, and return orders with tips and daily totals.

    ``first_landed_at`` is null for orders that maintenance inserted from the source.
    """
    scratch_dir = create_scratch_dir(spark, "lake")
    lake = Lake(
        spark,
        scratch_dir / "orders",
        schema=build_schema(_LANDED_ORDER_SCHEMA, tip=MONEY),
    )
    exported = lake_rows(spark, data_dir).withColumn("tip", lit(None).cast(MONEY))
    # Skip the shuffle on write, since compaction consolidates each partition later.
    lake.create(exported, gather=False)
    consumer = Consumer(
        load_exported_topic(spark, data_dir),
        lake,
        scratch_dir / "checkpoint",
        backdate=True,
    )
    consumer.drain()
    consumer.release_lake()
    totals = DailyTotals(spark, scratch_dir / "totals")
    totals.follow(lake)
    # Rows inserted by maintenance have landed_at >= now, so only existing rows in that range
    # need to be tracked by ID.
    now_micros = spark.range(1).select(unix_micros(current_timestamp())).first()[0]
    is_late = (unix_micros("landed_at") >= now_micros).eqNullSafe(True)
    existing_late = lake.read_landed_since(from_micros(now_micros))
    existing_late = materialize(
        existing_late.select("order_id", lit(True).alias("is_old")).distinct()
    )
    run_maintenance(lake, source_orders(spark, data_dir), totals)

    join_key = struct("date", "restaurant_name").alias("day")
    daily_totals = totals.read().select(join_key, "row_count", "total_amount")
    orders = _nullify_late_landing_times(lake.read(), is_late, existing_late).select(
        "*", join_key
    )
    orders = join_lookup(
        orders.drop("date", "restaurant_name"), daily_totals, ["day"], "left"
    )
    return orders.select("*", "day.*").select(
        *ORDER_COLUMNS,
        "date",
        "tip",
        col("landed_at").alias("first_landed_at"),
        col("row_count").alias("day_rows"),
        col("total_amount").alias("day_amount"),
    )


LAKE_MAINTENANCE_SQL = f"""
WITH {MESSAGES_SQL}, {AS_PUBLISHED_SQL},
landed AS (
    SELECT {COLUMNS_SQL}, folder_date AS date, NULL AS tip, landed_at FROM lake_orders
    UNION ALL SELECT {COLUMNS_SQL}, date, {json_amount_sql("tip")}, published_at FROM valid),
kept AS (
    SELECT order_id, tip, landed_at FROM landed
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY landed_at, created_at, amount, order_status, customer_name,
            restaurant_name, item, date, tip) = 1)
SELECT {COLUMNS_SQL}, date, tip, landed_at AS first_landed_at, count(*) OVER day AS day_rows,
    CAST(sum(amount) OVER day AS DECIMAL(20,2)) AS day_amount
FROM as_published LEFT JOIN kept USING (order_id) WHERE amount > 0
WINDOW day AS (PARTITION BY date, restaurant_name)"""
