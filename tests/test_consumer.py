from __future__ import annotations

import re
from dataclasses import replace
from datetime import timedelta

import hypothesis
import pytest
from orderflow.jobs.compaction import compact
from orderflow.jobs.repairs import deduplicate
from orderflow.plans.ingest import (
    SOURCE_TO_LAKE_SQL,
    STREAM_INGEST_SQL,
    stream_watermark_dedup,
)
from tests.support import (
    noon_plus,
    to_multiset,
    make_message,
    create_messages_df,
    order,
    collect_records,
    run_sql,
)


def publish_orders(topic, *orders, hour=0):
    batch_id = len(topic.root.names())
    messages = [
        make_message(batch_id * 100 + i, row, noon_plus(hours=hour))
        for i, row in enumerate(orders)
    ]
    topic.restore(
        create_messages_df(topic.spark, messages).coalesce(1), f"batch-{batch_id}"
    )


def test_stream_dedup_keeps_one_message_per_order_within_watermark(
    spark, awkward_tables
):
    deduplicated_rows = collect_records(
        stream_watermark_dedup(spark, awkward_tables, timedelta(days=30))
    )
    valid_rows = collect_records(run_sql(awkward_tables, STREAM_INGEST_SQL))
    assert sorted(row["order_id"] for row in deduplicated_rows) == sorted(
        {row["order_id"] for row in valid_rows}
    )
    assert to_multiset(deduplicated_rows) <= to_multiset(valid_rows)
    # Some duplicates in this export arrive days apart, after a one-day watermark evicts their state.
    assert (
        to_multiset(deduplicated_rows)
        < to_multiset(stream_watermark_dedup(spark, awkward_tables))
        <= to_multiset(valid_rows)
    )
