"""Joins that handle key skew by broadcasting or salting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from orderflow.session import get_shuffle_partitions

# Number of counters used by approx_top_k, and the maximum number of hot keys to salt.
_COUNTERS, _MAX_HOT_KEYS = 20_000, 1_000
_SAMPLE_FRACTION = 0.05

# Keys sampled at most this often do not justify replicating their lookup rows to every task.
_SAMPLE_COUNT_THRESHOLD = 8


def can_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the session's broadcast threshold.

    The size is measured for materialized or cached tables, and tends to be overestimated otherwise.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key.

    The lookup is broadcast if it is small enough. Otherwise an extra pass over ``df`` finds the
    hot keys to salt. ``how`` must be an inner, left, left semi or left anti join.
    """
    if can_broadcast(lookup):
        return df.join(broadcast(lookup), list(join_keys), how)
    return salted_join(df, lookup, join_keys, find_hot_keys(df, join_keys), how)


def find_hot_keys(df: DataFrame, join_keys: Sequence[str]) -> list[int]:
    """Return the hashes of keys that each exceed half the rows of an average shuffle partition.

    Detection is approximate, which affects a join's load balance but never its result.
    """
    hashed_key = xxhash64(*join_keys)
    top_k = call_function(
        "approx_top_k", hashed_key, lit(_MAX_HOT_KEYS), lit(_COUNTERS)
    )
    sample_size, key_counts = (
        df.sample(_SAMPLE_FRACTION, seed=0).agg(F.count("*"), top_k).first()
    )
    rows_per_partition = sample_size / get_shuffle_partitions(df.sparkSession)
    threshold = max(rows_per_partition / 2, _SAMPLE_COUNT_THRESHOLD)
    return [key_hash for key_hash, count in key_counts if count > threshold]


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    hot_keys: Sequence[int],
    how: str = "inner",
) -> DataFrame:
    """Join with hot keys salted across tasks and their lookup rows replicated for each salt."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied lookup rows")
    if not hot_keys:
        return df.join(lookup, list(join_keys), how)

    is_hot = xxhash64(*join_keys).isin(list(hot_keys))
    num_salts = get_shuffle_partitions(df.sparkSession)
    # Salting by partition id distributes even identical rows and is deterministic on task retry.
    row_salt = when(is_hot, pmod(spark_partition_id(), num_salts)).otherwise(0)
    all_salts = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    replicated = lookup.withColumn("_salt", explode(all_salts))
    return (
        df.withColumn("_salt", row_salt)
        .join(replicated, [*join_keys, "_salt"], how)
        .drop("_salt")
    )
