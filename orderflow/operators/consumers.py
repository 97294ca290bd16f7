"""Compute consumer group lag from committed offsets.

A committed offset is the next offset to read. Every group is expected to read every message, so the
distinct groups are collected to the driver, as are the topic's distinct hours. Scans over a topic
partition are distributed across many tasks, even when the topic is heavily skewed.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnull,
    last,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from orderflow.functions.times import HOUR, floor_time, to_micros
from orderflow.operators.ordered import OrderedGroups, running_max
from orderflow.sources.scratch import materialize

_GROUP = "consumer_group"
_PARTITION = "topic_partition"

# Timestamps in this module are epoch microseconds. The maximum bigint means "never".
_NEVER_SENTINEL = 2**63 - 1


def hourly_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the lag per consumer group and partition at the end of each hour with messages.

    Each check covers the messages and commits before it. A group's position is the greater of its
    latest committed offset (even after a rewind) and the partition's first offset.
    ``expired_messages`` is the position minus the committed offset, and ``lag_seconds`` is the age
    of the oldest message at or after the position.
    """
    state = materialize(_compute_hourly_state(messages, commits))
    positions = state.select(_PARTITION, col("position").alias("offset")).distinct()
    oldest_unread = _with_earliest_event_time(
        positions, _select_offset_times(messages), [_PARTITION]
    )
    oldest_unread = oldest_unread.withColumnRenamed("offset", "position")
    age_seconds = (col("check") - col("earliest")) / 1e6
    return state.join(oldest_unread, [_PARTITION, "position"]).select(
        timestamp_micros("check").alias("checked_at"),
        _GROUP,
        _PARTITION,
        "committed_offset",
        "end_offset",
        greatest(col("end_offset") - col("position"), lit(0)).alias("lag_messages"),
        greatest(age_seconds, lit(0.0)).alias("lag_seconds"),
        zeroifnull(col("position") - col("committed_offset")).alias("expired_messages"),
    )


def find_lag_incidents(
    messages: DataFrame, commits: DataFrame, max_lag: timedelta
) -> DataFrame:
    """Return the intervals in which a group left a message unread for longer than ``max_lag``.

    A message counts as read at the earliest commit past its offset, regardless of later rewinds.
    Overlapping or adjacent intervals are merged across partitions into one incident. ``ended_at``
    is null if a message was never read and was due before the latest message or commit.
    """
    due, until = col("due"), col("until")
    overdue = _find_overdue_messages(messages, commits, max_lag).groupBy(
        _GROUP, "due", _PARTITION
    )
    intervals = overdue.agg(
        F.max(until).alias("until"),
        count("*").alias("overdue_messages"),
        count_if(until == _NEVER_SENTINEL).alias("unread_messages"),
    )
    starts_incident = isnull("open_until") | (due > col("open_until"))
    sessionized = (
        OrderedGroups.of(materialize(intervals), [_GROUP], ["due", _PARTITION])
        .scan(open_until=running_max(until, include_own=False))
        .scan(started=running_max(when(starts_incident, due)))
        .rows()
    )
    return sessionized.groupBy(
        _GROUP, timestamp_micros("started").alias("started_at")
    ).agg(
        timestamp_micros(when(F.max(until) < _NEVER_SENTINEL, F.max(until))).alias(
            "ended_at"
        ),
        F.sum("overdue_messages").alias("overdue_messages"),
        F.sum("unread_messages").alias("unread_messages"),
        count_distinct(_PARTITION).alias("partitions"),
    )


def _select_offset_times(messages: DataFrame) -> DataFrame:
    offset = col("message_offset")
    publish_time = unix_micros("published_at")
    return messages.select(
        _PARTITION, offset.alias("offset"), publish_time.alias("time")
    )


def _explode_distinct_values(df: DataFrame, col_name: str) -> Column:
    """Collect the distinct values of a low-cardinality column and explode them into rows."""
    values = [value for (value,) in df.select(col_name).distinct().collect()]
    return explode(lit(values).cast(f"array<{dict(df.dtypes)[col_name]}>"))


def _with_earliest_event_time(
    probes: DataFrame, events: DataFrame, keys: list[str]
) -> DataFrame:
    """Add ``earliest`` to each probe row: the minimum event ``time`` at or after its ``offset``."""
    combined = probes.unionByName(events, allowMissingColumns=True)
    is_probe = isnull("time")
    by_offset_desc = OrderedGroups.of(
        combined, keys, [bitwise_not("offset"), is_probe.cast("int")]
    )
    scanned = by_offset_desc.scan(negated=running_max(-col("time"))).rows()
    return scanned.where(is_probe).select(
        *probes.columns, (-col("negated")).alias("earliest")
    )


def _compute_hourly_state(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Aggregate messages and commits by hour, then forward-fill their offsets to later checks."""

    def hour_end(time_col: str) -> Column:
        return (unix_micros(floor_time(time_col, HOUR)) + to_micros(HOUR)).alias(
            "check"
        )

    hourly_offsets = messages.groupBy(_PARTITION, hour_end("published_at")).agg(
        F.min("message_offset").alias("first"),
        (F.max("message_offset") + 1).alias("end_offset"),
    )
    hourly_offsets = materialize(hourly_offsets)
    start_offsets = hourly_offsets.groupBy(_PARTITION).agg(
        F.min("first").alias("first")
    )
    checks = start_offsets.withColumn(
        "check", _explode_distinct_values(hourly_offsets, "check")
    )
    end_offsets = checks.join(
        hourly_offsets.drop("first"), [_PARTITION, "check"], "left"
    )
    last_commit = max_by("committed_offset", struct("committed_at", "commit_id"))
    hourly_commits = commits.groupBy(_GROUP, _PARTITION, hour_end("committed_at")).agg(
        last_commit.alias("committed_offset")
    )

    running_window = Window.partitionBy(_GROUP, _PARTITION).orderBy("check")
    forward_filled = {
        "end_offset": F.max("end_offset").over(running_window),
        "committed_offset": last("committed_offset", ignorenulls=True).over(
            running_window
        ),
    }
    return (
        end_offsets.withColumn(_GROUP, _explode_distinct_values(commits, _GROUP))
        .join(hourly_commits, [_GROUP, _PARTITION, "check"], "full")
        .withColumns(forward_filled)
        .where(col("first").isNotNull() & col("end_offset").isNotNull())
        .withColumn("position", greatest("committed_offset", "first"))
    )


def _find_overdue_messages(
    messages: DataFrame, commits: DataFrame, max_lag: timedelta
) -> DataFrame:
    """Return each group's messages that were unread at ``due``, with the read time as ``until``."""
    last_read_offset = col("committed_offset") - 1
    commit_time = unix_micros("committed_at")
    reads = commits.select(
        _GROUP, _PARTITION, last_read_offset.alias("offset"), commit_time.alias("time")
    )
    max_event_time = (
        _select_offset_times(messages)
        .select("time")
        .union(reads.select("time"))
        .agg(F.max("time"))
        .first()[0]
    )

    expected_reads = _select_offset_times(messages).withColumn(
        _GROUP, _explode_distinct_values(commits, _GROUP)
    )
    expected_reads = expected_reads.withColumn(
        "due", col("time") + to_micros(max_lag)
    ).drop("time")
    first_reads = reads.groupBy(_GROUP, _PARTITION, "offset").agg(
        F.min("time").alias("time")
    )
    with_read_time = _with_earliest_event_time(
        expected_reads, materialize(first_reads), [_GROUP, _PARTITION]
    )
    overdue = with_read_time.where(
        col("due") < coalesce("earliest", lit(max_event_time))
    )
    return overdue.withColumn("until", coalesce("earliest", lit(_NEVER_SENTINEL)))
