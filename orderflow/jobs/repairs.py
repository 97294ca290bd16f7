"""Repair jobs for a lake.

Each job first identifies the affected partitions and leaves the rest untouched. All jobs are
idempotent.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    current_timestamp,
    explode,
    first,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from orderflow.functions.columns import (
    is_distinct_from,
    first_match,
    nulls_last_sort_key,
)
from orderflow.functions.text import lower_trim_name
from orderflow.functions.times import truncate_to_millis, utc_date
from orderflow.jobs.compaction import ROWS_PER_FILE
from orderflow.operators.id_screen import IdBitmapFilter
from orderflow.operators.inspection import union_with_labels, count_rows_by_date
from orderflow.operators.joins import join_lookup
from orderflow.operators.layout import rebalance_by_partition, repartition_into_files
from orderflow.operators.messages import (
    parse_valid_orders,
    has_id,
    is_paid,
    with_order_date,
)
from orderflow.operators.topic_audit import get_first_deliveries
from orderflow.schema import LANDED_AT, ORDER_COLUMNS, PUBLISH_SORT_COLUMNS
from orderflow.sources.lake import (
    Lake,
    LakeError,
    partition_name_column,
    collect_partition_names,
)
from orderflow.sources.scratch import materialize
from orderflow.sources.topic import Topic

# Tie-breakers for duplicates of an order that have the same landing time.
_TIE_BREAKS = (
    "created_at",
    "amount",
    "order_status",
    "customer_name",
    "restaurant_name",
    "item",
    "date",
)

# Columns that must match between lake and source, and a compact key used in place of the full row.
_CONTENT = (*ORDER_COLUMNS, "date")
_VERSION = ("order_id", "_checksum")


def _collect_folder_set() -> Column:
    """Collect a group's partition dates, wrapped in structs so the null date is not dropped."""
    return collect_set(struct("date"))


def _extra_columns(lake: Lake) -> list[str]:
    """Return the message fields that are not in the source table."""
    return [name for name in lake.message_schema.names if name not in ORDER_COLUMNS]


def _lake_only_fields(lake: Lake) -> Column:
    """Return a struct of the columns that exist only in the lake."""
    return struct(*_extra_columns(lake), LANDED_AT)


def _deduplicate_by_first_landing(df: DataFrame, lake: Lake) -> DataFrame:
    """Return the earliest-landed row for each id, with the id's row count in ``_copies``.

    The sort key includes every non-key column, so its minimum contains the whole row.
    """
    sort_cols = [LANDED_AT, *_TIE_BREAKS, *_extra_columns(lake)]
    earliest = F.min(nulls_last_sort_key(*sort_cols)).alias("first")
    orders = df.groupBy("order_id").agg(earliest, count("*").alias("_copies"))
    return orders.select(
        "order_id", *(col("first")[c].alias(c) for c in sort_cols), "_copies"
    )


def _source_to_lake_rows(source: DataFrame, lake: Lake) -> DataFrame:
    """Convert paid source orders to lake rows, as if they had been ingested through the topic."""
    orders = source.where(is_paid()).withColumn(
        "created_at", truncate_to_millis("created_at")
    )
    missing_fields = [
        field for field in lake.message_schema if field.name not in source.columns
    ]
    null_cols = {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    return with_order_date(orders).withColumns(null_cols)


def _append_new_orders(lake: Lake, orders: DataFrame, label: str) -> str:
    lake.finish_pending()
    existing_ids = lake.read().select("order_id").where(has_id()).distinct()
    batch_name = f"{label}-{uuid.uuid4().hex}"
    lake.append(orders.join(existing_ids, "order_id", "left_anti"), batch_name)
    return batch_name


def backfill(lake: Lake, source: DataFrame, before: datetime) -> str:
    """Append paid source orders created before the cutoff whose ids are missing from the lake.

    Choose a cutoff that capture has already passed, or the orders will be ingested again through
    the topic. Returns the name of the appended batch.
    """
    orders = _source_to_lake_rows(source.where(col("created_at") < before), lake)
    return _append_new_orders(lake, orders, "backfill")


def replay_topic(lake: Lake, topic: Topic) -> str:
    """Append the first valid message of each order missing from the lake; return the batch name."""
    schema = lake.message_schema
    orders = parse_valid_orders(topic.replay(), schema)
    deduped = get_first_deliveries(
        orders.select(*schema.fieldNames(), "date", *PUBLISH_SORT_COLUMNS)
    )
    return _append_new_orders(lake, deduped, "replay")


def _find_duplicate_ids(lake: Lake) -> DataFrame:
    """Return duplicate ids, plus the null id if present, with their partitions in ``folders``."""
    by_order = lake.read().groupBy("order_id")
    id_counts = by_order.agg(
        count("*").alias("copies"), _collect_folder_set().alias("folders")
    )
    return materialize(id_counts.where((col("copies") > 1) | ~has_id()))


def deduplicate(lake: Lake) -> None:
    """Keep the earliest-landed row per order. Rows with a null id cannot be matched and are kept.

    Only candidate duplicates are compared. Other rows in the same partitions are copied as is.
    """
    lake.finish_pending()
    duplicate_ids = _find_duplicate_ids(lake).where(has_id())
    partitions = collect_partition_names(duplicate_ids.select(inline("folders")))

    def build_deduplicated_rows() -> DataFrame:
        df = lake.read_with_landing_time(partitions)
        id_filter = IdBitmapFilter(duplicate_ids)
        deduped = _deduplicate_by_first_landing(id_filter.suspects(df), lake).drop(
            "_copies"
        )
        return id_filter.others(df).unionByName(rebalance_by_partition(deduped, "date"))

    lake.rewrite(partitions, build_deduplicated_rows)


def synchronize(lake: Lake, source: DataFrame) -> DataFrame:
    """Reconcile the lake so that it exactly matches the source's current paid orders.

    An updated order keeps the landing time and extra fields of its earliest-landed row.
    Returns each changed order with its ``action`` (insert, update or delete) and its
    ``rows_before``. Rows with a null id are deleted and not reported.

    Orders are compared by checksum first, and column by column only when checksums match. A changed
    order's full row is therefore shuffled only once, to the task that writes it. The comparison
    carries the lake-only columns, so partitions are rewritten without rereading the old files.
    """
    lake.finish_pending()
    # Snapshot the source, since reads from a live table are not repeatable.
    target = materialize(_source_to_lake_rows(source, lake).select(*_CONTENT))
    initial_extents = lake.folder_extents()
    duplicate_ids = _find_duplicate_ids(lake)
    compared = _compare_checksums(
        lake, target, IdBitmapFilter(duplicate_ids.where(has_id()))
    )
    orders = _compare_details(lake, target, compared)

    action = col("action")
    action_counts = materialize(
        count_rows_by_date(orders, "_stored_date", "action", "_is_repeated")
    )
    affected_dates = (
        action_counts.where(action.isin("insert", "update")).select("date"),
        action_counts.where(action.isin("update", "delete")).select("_stored_date"),
        duplicate_ids.select(inline("folders")),
    )
    partitions = collect_partition_names(
        reduce(lambda acc, df: acc.union(df), affected_dates)
    )

    def build_synced_rows() -> DataFrame:
        if lake.folder_extents() != initial_extents:
            raise LakeError(
                "rows landed while the lake was being compared with the source"
            )
        if not action_counts.where(
            col("_is_repeated") & (action != "insert")
        ).isEmpty():
            raise LakeError("the source has several rows for an order of the lake")
        is_affected = partition_name_column().isin(partitions)
        should_write = is_affected & (action != "delete")
        sizes = (
            action_counts.where(should_write)
            .groupBy("date")
            .agg(F.sum("row_count").alias("row_count"))
        )
        return _merge_order_details(
            orders.where(should_write), target.where(is_affected), sizes
        )

    lake.rewrite(partitions, build_synced_rows)
    changes = orders.where(has_id() & (action != "keep"))
    return changes.select(
        "order_id", "action", col("_copies").alias("rows_before")
    ).fillna(0)


def _checksum() -> Column:
    return F.hash(*_CONTENT).alias("_checksum")


def _compare_checksums(
    lake: Lake, target: DataFrame, dup_filter: IdBitmapFilter
) -> DataFrame:
    """Diff the lake against ``target`` by checksum, leaving ``action`` null where inconclusive."""
    df = lake.read_with_landing_time().where(has_id())
    unique_df = dup_filter.others(df).withColumn("_copies", lit(1))
    stored = unique_df.unionByName(
        _deduplicate_by_first_landing(dup_filter.suspects(df), lake)
    ).select(
        "order_id",
        "_copies",
        _lake_only_fields(lake).alias("_own"),
        col("date").alias("_stored_date"),
        _checksum().alias("_stored_checksum"),
    )
    actions = {
        "insert": isnull("_copies"),
        "delete": isnull("_checksum"),
        "update": (col("_copies") > 1)
        | is_distinct_from("_stored_checksum", "_checksum"),
    }
    is_duplicate = count("*").over(Window.partitionBy("order_id")) > 1
    expected = target.select("order_id", "date", _checksum()).withColumn(
        "_is_repeated", is_duplicate
    )
    joined = expected.join(stored, "order_id", "full")
    return materialize(
        joined.withColumn("action", first_match(actions)).drop("_stored_checksum")
    )


def _compare_details(lake: Lake, target: DataFrame, compared: DataFrame) -> DataFrame:
    """Resolve orders with matching checksums to keep or update by comparing their full rows."""
    unresolved = compared.where(isnull("action")).select(*_VERSION)
    unmatched = _find_unmatched_versions(lake, target, IdBitmapFilter(unresolved))
    collisions = join_lookup(unresolved, unmatched, _VERSION, "left_semi")
    collisions = materialize(collisions.withColumn("_found", lit("update")))
    orders = join_lookup(compared, collisions, _VERSION, "left")
    return orders.withColumn("action", coalesce("action", "_found", lit("keep"))).drop(
        "_found"
    )


def _find_unmatched_versions(
    lake: Lake, target: DataFrame, id_filter: IdBitmapFilter
) -> DataFrame:
    """Return the id and checksum of candidate ``target`` rows with no exact match in the lake."""
    combined = union_with_labels(
        {"target": target, "lake": lake.read().select(*_CONTENT)}, "side"
    )
    versions = id_filter.suspects(combined).groupBy(*_CONTENT)
    versions = versions.agg(bool_or(col("side") == "lake").alias("is_stored"))
    return materialize(
        versions.where(~col("is_stored")).select("order_id", _checksum())
    )


def _merge_order_details(
    orders: DataFrame, target: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Merge the compared orders with their full ``target`` rows, partitioned by output file.

    Uses a union instead of a join so that one shuffle both matches rows and groups them into files.
    """
    inputs = {"compared": orders.select(*_VERSION, "date", "_own"), "target": target}
    df = repartition_into_files(union_with_labels(inputs, "part"), sizes, ROWS_PER_FILE)
    df = df.withColumn("_checksum", coalesce("_checksum", _checksum()))
    version_window = Window.partitionBy(*_VERSION, "date", "file")
    df = df.withColumn("_own", first("_own", ignorenulls=True).over(version_window))
    df = df.where(col("part") == "target").select(*_CONTENT, "_own.*")
    return df.withColumn(LANDED_AT, coalesce(LANDED_AT, current_timestamp()))


def refile(lake: Lake) -> DataFrame:
    """Move each row to its UTC date partition; return row counts by old and new partition."""
    lake.finish_pending()
    by_date_pair = lake.read().groupBy(
        col("date").alias("from_date"), utc_date("created_at").alias("to_date")
    )
    counts = by_date_pair.agg(count("*").alias("row_count"))
    summary = materialize(
        counts.withColumn("moved", is_distinct_from("from_date", "to_date"))
    )
    dates = explode(array("from_date", "to_date")).alias("date")
    _rewrite_with_count_check(
        lake,
        collect_partition_names(summary.where("moved").select(dates)),
        with_order_date,
    )
    return summary


def erase_customers(lake: Lake, names: Sequence[str]) -> list[str]:
    """Set ``customer_name`` to null where it matches ``names``; return the changed partitions.

    Matching ignores case and surrounding spaces. The names are removed from all active lake files
    but remain in the replaced files in ``lake.retired``. Delete those to complete the erasure.
    """
    lake.finish_pending()
    lake.retire_drafts()
    should_erase = lower_trim_name("customer_name").isin(
        [lower_trim_name(lit(name)) for name in names]
    )
    redacted = when(~should_erase, col("customer_name"))
    partitions = collect_partition_names(lake.read().where(should_erase))
    _rewrite_with_count_check(
        lake, partitions, lambda df: df.withColumn("customer_name", redacted)
    )
    return partitions


def _rewrite_with_count_check(
    lake: Lake, partitions: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> None:
    def check_count(written_df: DataFrame) -> None:
        if written_df.count() != lake.read(partitions).count():
            raise LakeError("the rewritten folders do not hold as many rows as before")

    lake.rewrite(
        partitions,
        lambda: transform(lake.read_with_landing_time(partitions)),
        check_count,
    )
