"""First, last and top-N rows and exact percentiles per group, avoiding single-task sorts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from orderflow.functions.columns import ColumnOrName
from orderflow.operators.ordered import OrderedGroups, group_sum, running_sum
from orderflow.sources.scratch import materialize


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: ColumnOrName
) -> DataFrame:
    """Return the row with the minimum ``order_by`` value for each key.

    With partial aggregation, each task shuffles only one row per key.
    """
    first_row = min_by(_pack_non_key_columns(df, keys), order_by)
    return df.groupBy(*keys).agg(first_row.alias("_row")).select(*keys, "_row.*")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: ColumnOrName
) -> DataFrame:
    """Return the row with the maximum ``order_by`` value for each key."""
    last_row = max_by(_pack_non_key_columns(df, keys), order_by)
    return df.groupBy(*keys).agg(last_row.alias("_row")).select(*keys, "_row.*")


def _pack_non_key_columns(df: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*(name for name in df.columns if name not in keys))


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows for each key, with a 1-based ``position``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark also applies the limit
    before the shuffle, so each task shuffles at most ``limit`` rows of a hot key.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(col("position") <= limit)


def value_counts(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return a materialized table with the ``count`` of each value in each group."""
    return materialize(df.groupBy(*keys, value_column).count())


def exact_percentiles(counts: DataFrame, percentiles: Mapping[str, int]) -> DataFrame:
    """Return ``row_count`` and one column per percentile for each group of ``value_counts``.

    Uses the nearest-rank method: percentile p of n rows is the value at ascending rank
    ceiling(p * n / 100). Values must be non-null integers.
    """
    *keys, value_column, count_column = counts.columns
    ranked = OrderedGroups.of(counts, keys, [value_column]).scan(
        _up_to=running_sum(count_column), row_count=group_sum(count_column)
    )

    def contains_percentile(percentile: int) -> Column:
        scaled_rank = col("row_count") * percentile
        preceding_count = col("_up_to") - col(count_column)
        return (preceding_count * 100 < scaled_rank) & (
            scaled_rank <= col("_up_to") * 100
        )

    percentile_columns = {
        name: when(contains_percentile(p), col(value_column))
        for name, p in percentiles.items()
    }
    return (
        ranked.rows()
        .where(coalesce(*percentile_columns.values()).isNotNull())
        .groupBy(*keys, "row_count")
        .agg(
            *(F.max(column).alias(name) for name, column in percentile_columns.items())
        )
    )
