"""Reconciliation of orders across the source, topic and lake.

Most comparisons union and aggregate their inputs instead of joining. This needs a single shuffle,
and partial aggregation reduces a hot key to one row per task beforehand.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    isnull,
    least,
    lit,
    sha2,
    struct,
    unix_micros,
    when,
)

from orderflow.functions.columns import is_distinct_from, first_match
from orderflow.functions.money import total
from orderflow.functions.times import (
    EPOCH,
    ceil_time,
    truncate_to_millis,
    to_micros,
    micros_between,
)
from orderflow.operators.changes import is_insert
from orderflow.operators.inspection import union_with_labels
from orderflow.operators.joins import join_lookup
from orderflow.operators.messages import (
    has_id,
    is_paid,
    is_valid,
    parse_messages,
    with_order_date,
)
from orderflow.operators.ordered import OrderedGroups, running_max
from orderflow.operators.ranking import top_per_key
from orderflow.schema import DETAIL_COLUMNS, ORDER_COLUMNS, select_order_fields
from orderflow.session import create_literal_df
from orderflow.sources.cursor import Cursor
from orderflow.sources.scratch import materialize

_COMPARED_COLUMNS = ("order_id", "amount", "created_at")


def _select_stages(
    source: DataFrame, messages: DataFrame, lake: DataFrame
) -> Mapping[str, DataFrame]:
    topic = parse_messages(messages, select_order_fields(*_COMPARED_COLUMNS))
    stages = {"source": source, "topic": topic, "lake": lake}
    return {name: df.select(*_COMPARED_COLUMNS) for name, df in stages.items()}


def _is_stage(stage: str) -> Column:
    return col("stage") == stage


def summarize_stages(
    source: DataFrame, messages: DataFrame, lake: DataFrame, cursor: Cursor
) -> DataFrame:
    """Return counts and the latest order timestamp per stage, plus a final row for the cursor."""

    def summarize(df: DataFrame) -> DataFrame:
        return df.agg(
            count("*").alias("row_count"),
            count_if(is_valid()).alias("valid_rows"),
            count_distinct("order_id").alias("distinct_ids"),
            count_if(cursor.is_before_row()).alias("rows_after_cursor"),
            F.max("created_at").alias("max_ts"),
        )

    summaries = {
        name: summarize(df)
        for name, df in _select_stages(source, messages, lake).items()
    }
    cursor_summary = create_literal_df(
        source.sparkSession, [{"max_ts": cursor.time}], "max_ts timestamp"
    )
    return union_with_labels({**summaries, "cursor": cursor_summary}, "stage")


def trace_orders(
    source: DataFrame, messages: DataFrame, lake: DataFrame, cursor: Cursor
) -> DataFrame:
    """For each order id in any stage, report the stages it reached and a ``verdict`` on why."""
    combined = union_with_labels(_select_stages(source, messages, lake), "stage").where(
        has_id()
    )
    orders = combined.groupBy("order_id").agg(
        bool_or(_is_stage("source")).alias("in_source"),
        count_if(_is_stage("topic")).alias("topic_messages"),
        count_if(_is_stage("lake")).alias("lake_rows"),
        bool_or(_is_stage("topic") & is_paid()).alias("has_valid_message"),
        bool_or(_is_stage("source") & is_paid()).alias("is_paid"),
        F.max(when(_is_stage("source"), col("created_at"))).alias("created_at"),
    )
    verdicts = {
        "not_in_source": ~col("in_source"),
        "duplicated": col("lake_rows") > 1,
        "landed": col("lake_rows") == 1,
        "awaiting_ingest": col("has_valid_message"),
        "filtered": ~col("is_paid"),
        "bad_message": col("topic_messages") > 0,
        "no_time": isnull("created_at"),
        "awaiting_capture": cursor.is_before_row(),
    }
    verdict = first_match(verdicts, otherwise="missed").alias("verdict")
    return orders.select(
        "order_id", "in_source", "topic_messages", "lake_rows", verdict
    )


def reconcile_by_date(source: DataFrame, lake: DataFrame) -> DataFrame:
    """Reconcile paid source orders with all lake rows by order date, not partition date."""
    stages = {"source": source.where(is_paid()), "lake": lake}
    combined = union_with_labels(
        {name: df.select(*_COMPARED_COLUMNS) for name, df in stages.items()}, "stage"
    )
    measures = {
        "source_rows": _is_stage("source").cast("bigint"),
        "source_amount": when(_is_stage("source"), col("amount")),
        "lake_rows": _is_stage("lake").cast("bigint"),
        "lake_amount": when(_is_stage("lake"), col("amount")),
    }
    per_order = with_order_date(combined).groupBy("date", "order_id")
    order_totals = per_order.agg(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )

    matched_count = least("source_rows", "lake_rows")
    daily_totals = order_totals.groupBy("date").agg(
        F.sum("source_rows").alias("source_rows"),
        total("source_amount").alias("source_amount"),
        F.sum("lake_rows").alias("lake_rows"),
        total("lake_amount").alias("lake_amount"),
        F.sum(col("source_rows") - matched_count).alias("missing_orders"),
        F.sum(col("lake_rows") - matched_count).alias("surplus_rows"),
    )
    all_matched = (col("missing_orders") == 0) & (col("surplus_rows") == 0)
    return daily_totals.withColumn(
        "balanced", all_matched & ~is_distinct_from("source_amount", "lake_amount")
    )


def compute_field_drift(source: DataFrame, lake: DataFrame) -> DataFrame:
    """Count lake rows that differ from the current source value, per date partition and field."""

    def pack_details(df: DataFrame, name: str) -> DataFrame:
        as_published = df.withColumn("created_at", truncate_to_millis("created_at"))
        return as_published.withColumn(name, struct(*DETAIL_COLUMNS)).drop(
            *DETAIL_COLUMNS
        )

    landed = pack_details(lake.where(has_id()).select(*ORDER_COLUMNS, "date"), "landed")
    joined = join_lookup(landed, pack_details(source, "current"), ["order_id"])
    order_drift = joined.groupBy("date", "order_id").agg(
        count("*").alias("pairs"),
        *(
            count_if(is_distinct_from(f"landed.{c}", f"current.{c}")).alias(c)
            for c in DETAIL_COLUMNS
        ),
    )

    def aggregate_drift(name: str) -> Column:
        row_count = F.sum(name)
        order_count = count_if(col(name) > 0)
        return struct(
            row_count.alias("differing_rows"), order_count.alias("differing_orders")
        ).alias(name)

    partition_drift = order_drift.groupBy("date").agg(
        F.sum("pairs").alias("compared_rows"), *map(aggregate_drift, DETAIL_COLUMNS)
    )
    field_drift = partition_drift.unpivot(
        ["date", "compared_rows"], list(DETAIL_COLUMNS), "field", "drift"
    )
    return field_drift.select("date", "field", "compared_rows", "drift.*")


def compare_with_source(orders: DataFrame, source: DataFrame) -> DataFrame:
    """Add the current source amount and status to each order, with a comparison ``verdict``."""
    current = source.select(
        "order_id",
        col("amount").alias("source_amount"),
        col("order_status").alias("source_status"),
        lit(True).alias("is_known"),
    )
    verdicts = {
        "unknown_order": isnull("is_known"),
        "amount_changed": is_distinct_from("amount", "source_amount"),
        "status_changed": is_distinct_from("order_status", "source_status"),
    }
    joined = join_lookup(orders, current, ["order_id"], "left")
    return joined.withColumn("verdict", first_match(verdicts, "same")).drop("is_known")


def find_inserts_missed_by_polling(
    changes: DataFrame, poll_interval: timedelta
) -> DataFrame:
    """Find the inserts missed by polling with a timestamp cursor, each with a ``reason``.

    Polls run every ``poll_interval``. An insert is missed if its timestamp is null, or if an
    earlier poll already advanced the cursor to or past that timestamp.
    """
    inserts = changes.where(is_insert()).select(
        "log_position",
        "order_id",
        "created_at",
        ceil_time("committed_at", poll_interval).alias("poll_at"),
    )
    polls = materialize(
        inserts.groupBy("poll_at").agg(F.max("created_at").alias("newest"))
    )
    high_watermarks = OrderedGroups.of(polls, [], [unix_micros("poll_at")]).scan(
        reached=running_max("newest", include_own=False)
    )
    cursor = greatest("reached", lit(EPOCH)).alias("cursor_before")
    cursors = materialize(high_watermarks.rows().select("poll_at", cursor))

    reasons = {
        "null_time": isnull("created_at"),
        "tie": col("created_at") == col("cursor_before"),
        "behind": col("created_at") < col("cursor_before"),
    }
    classified = join_lookup(inserts, cursors, ["poll_at"]).select(
        *inserts.columns, "cursor_before", first_match(reasons).alias("reason")
    )
    return classified.where(col("reason").isNotNull()).distinct()


def count_recoverable_by_lookback(
    missed: DataFrame, lookbacks: Sequence[timedelta]
) -> DataFrame:
    """Count the inserts from ``find_inserts_missed_by_polling`` each lookback would recover."""
    lag_micros = micros_between("created_at", "cursor_before")

    def aggregate_recovery(lookback: timedelta) -> Column:
        recovered = count_if(lag_micros < to_micros(lookback))
        return struct(
            lit(lookback.total_seconds()).alias("lookback_seconds"),
            recovered.alias("recovered"),
            (count("*") - recovered).alias("still_missed"),
        )

    recovery_stats = missed.agg(
        array(*map(aggregate_recovery, lookbacks)).alias("outcomes")
    )
    return recovery_stats.select(inline("outcomes"))


def sample_for_audit(source: DataFrame, lake: DataFrame, per_day: int) -> DataFrame:
    """Sample up to ``per_day`` orders per day, each with its lake row count and sampling weight.

    Orders with the lowest SHA-256 digests of their ids are selected, so the sample is reproducible.
    """
    dated = with_order_date(source)
    digest = sha2(col("order_id").cast("string"), 256)
    sample = materialize(top_per_key(dated, ["date"], [digest], per_day))

    order_count = count("*")
    daily_groups = dated.groupBy(col("date").alias("day"))
    weights = daily_groups.agg(
        (order_count / least(order_count, lit(per_day))).alias("weight")
    )
    landed = join_lookup(
        lake.select("order_id"), sample.select("order_id"), ["order_id"]
    )
    lake_counts = landed.groupBy("order_id").agg(count("*").alias("lake_rows"))
    return (
        sample.join(lake_counts, "order_id", "left")
        .fillna({"lake_rows": 0})
        .join(weights, col("date").eqNullSafe(col("day")))
        .select(*ORDER_COLUMNS, "date", "lake_rows", "weight")
    )
