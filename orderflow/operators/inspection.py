"""Basic inspection queries for order tables: row counts, freshness, ordering and duplicates."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_first,
    lit,
    unix_micros,
    when,
)

from orderflow.functions.money import total
from orderflow.operators.ordered import OrderedGroups, next_row, row_number

_MAX_TIME_SENTINEL = 2**63 - 1


def union_with_labels(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union the DataFrames by column name, prepending a column with each one's label."""
    labeled_dfs = (
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_dfs
    )


def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(count("*").alias("row_count"))


def get_max_timestamp(orders: DataFrame) -> DataFrame:
    """Return the maximum ``created_at`` as ``max_ts``, or null if no order has a timestamp."""
    return orders.agg(F.max("created_at").alias("max_ts"))


def count_rows_by_date(df: DataFrame, *extra_keys: str) -> DataFrame:
    return df.groupBy("date", *extra_keys).agg(count("*").alias("row_count"))


def count_total_and_by_date(df: DataFrame) -> DataFrame:
    """Return the total and per-date row counts, labeled by ``section``."""
    date_counts = count_rows_by_date(df)
    grand_total = date_counts.agg(
        coalesce(F.sum("row_count"), lit(0)).alias("row_count")
    )
    return union_with_labels({"date": date_counts, "total": grand_total}, "section")


def find_duplicate_keys(df: DataFrame, key: str = "order_id") -> DataFrame:
    """Return the keys that occur more than once. Null is treated as a regular key."""
    return (
        df.groupBy(key).agg(count("*").alias("row_count")).where(col("row_count") > 1)
    )


def count_rows_and_distinct_keys(df: DataFrame, key: str = "order_id") -> DataFrame:
    """Compute exact row and distinct key counts in one pass. Null counts as one key."""
    key_counts = df.groupBy(key).count()
    totals = key_counts.agg(
        coalesce(F.sum("count"), lit(0)).alias("total_rows"),
        count("*").alias("distinct_ids"),
    )
    return totals.withColumn("surplus_rows", col("total_rows") - col("distinct_ids"))


def count_amounts_by_sign(orders: DataFrame) -> DataFrame:
    amount = col("amount")
    return orders.agg(
        count_if(amount < 0).alias("negative_rows"),
        count_if(amount == 0).alias("zero_rows"),
        count_if(amount.isNull()).alias("null_rows"),
        count_if(amount > 0).alias("positive_rows"),
    )


def filter_orders_by_customer(orders: DataFrame, customer_name: str) -> DataFrame:
    """Filter by exact customer name, without normalizing case, whitespace or Unicode."""
    return orders.where(col("customer_name") == customer_name)


def get_latest_orders(orders: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` orders for each ``scope``, breaking ties by highest id.

    The 'all' scope sorts null timestamps first, matching the source database. The 'dated' scope
    excludes them.
    """
    newest_first = [desc_nulls_first("created_at"), desc("order_id")]
    scopes = {"all": orders, "dated": orders.where(col("created_at").isNotNull())}
    latest_by_scope = {
        name: df.orderBy(*newest_first).limit(limit) for name, df in scopes.items()
    }
    position = F.row_number().over(Window.partitionBy("scope").orderBy(*newest_first))
    combined = union_with_labels(latest_by_scope, "scope")
    return combined.select("scope", position.alias("position"), *orders.columns)


def _time_sort_columns() -> list[Column]:
    """Return sort keys that order by timestamp (nulls last), then by id."""
    return [
        coalesce(unix_micros("created_at"), lit(_MAX_TIME_SENTINEL)),
        col("order_id"),
    ]


def with_time_row_numbers(orders: DataFrame) -> DataFrame:
    """Add ascending and descending row numbers by timestamp. Nulls sort as newest."""
    row_count = orders.count()
    ordered = OrderedGroups.of(orders, [], _time_sort_columns(), row_count=row_count)
    numbered = ordered.scan(position_asc=row_number()).rows()
    return numbered.withColumn("position_desc", row_count + 1 - col("position_asc"))


def paginate_by_cursor(orders: DataFrame, page_size: int) -> DataFrame:
    """Paginate timestamped orders by timestamp and id, returning each page's end cursor.

    ``splits_tie`` flags the pages after which a timestamp-only cursor would skip rows.
    """
    df = orders.select("order_id", "created_at", "amount")
    numbered = OrderedGroups.of(df, [], _time_sort_columns()).scan(
        position=row_number(), following=next_row("created_at")
    )
    position = col("position")
    is_page_end = (position % page_size == 0) | col("following").isNull()
    is_tied_with_next = col("following.created_at").eqNullSafe(col("created_at"))
    page_no = call_function("div", position - 1, lit(page_size)) + 1
    pages = numbered.rows().groupBy(page_no.alias("page_no"))
    return pages.agg(
        count("*").alias("row_count"),
        total().alias("total_amount"),
        F.max("created_at").alias("last_created_at"),
        F.max(when(is_page_end, col("order_id"))).alias("last_order_id"),
        bool_or(is_page_end & is_tied_with_next).alias("splits_tie"),
    )
