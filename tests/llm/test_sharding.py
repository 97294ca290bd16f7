from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from orderflow.llm.columns import document_hash
from orderflow.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    preserves_conflicting_columns,
    make_document_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_records

ROWS = make_document_rows(*(generate_text(i, 5 + i * 37 % 200) for i in range(300)))


def compute_expected_shards(
    rows: list[dict], max_bytes: int, prefix: str = ""
) -> dict[int, str]:
    if len(rows) < 2 or sum(row["n_bytes"] for row in rows) <= max_bytes:
        return {row["doc_id"]: f"h{prefix}" for row in rows}
    buckets = defaultdict(list)
    for row in rows:
        buckets[format(row["hash"] % 2**64, "064b")[len(prefix)]].append(row)
    assignments = (
        compute_expected_shards(bucket, max_bytes, prefix + bit)
        for bit, bucket in buckets.items()
    )
    return {
        doc_id: shard
        for assignment in assignments
        for doc_id, shard in assignment.items()
    }


def assert_within_limit(rows: list[dict], max_bytes: int) -> None:
    sizes = Counter()
    counts = Counter(row["shard"] for row in rows)
    for row in rows:
        sizes[row["shard"]] += len((row["text"] or "").encode())
    assert all(row["shard_bytes"] == sizes[row["shard"]] for row in rows)
    assert all(size <= max_bytes or counts[shard] == 1 for shard, size in sizes.items())


@pytest.mark.parametrize("limit", [1_000, 12_000, 10**9])
def test_only_oversized_buckets_split(spark, no_broadcast, limit):
    rows = collect_records(
        assign_shards(corpus(spark, ROWS), limit).withColumn("hash", document_hash())
    )
    assert {row["doc_id"]: row["shard"] for row in rows} == compute_expected_shards(
        rows, limit
    )
    assert len(rows) == len(ROWS)
    assert_within_limit(rows, limit)


def test_adding_documents_preserves_shard_prefixes(spark):
    before = collect_records(assign_shards(corpus(spark, ROWS[:200]), 12_000))
    after = {
        r["doc_id"]: r["shard"]
        for r in collect_records(assign_shards(corpus(spark, ROWS), 12_000))
    }
    assert all(after[row["doc_id"]].startswith(row["shard"]) for row in before)


def test_writes_edge_case_and_heavily_duplicated_rows_within_size_limit(
    spark, tmp_path
):
    input_rows = [*EDGE_CASE_ROWS, *[ROWS[1]] * 500]
    documents_df = with_conflicting_columns(corpus(spark, input_rows)).withColumn(
        "shard", lit("old")
    )
    sharded_df = write_shards(documents_df, tmp_path / "shards", 10_000)
    rows = collect_records(sharded_df)
    assert to_multiset(sharded_df.select("doc_id", "text", "source")) == to_multiset(
        input_rows
    ) and preserves_conflicting_columns(rows)
    assert_within_limit(rows, 10_000)
    file_counts = Counter(
        file.parent.name for file in (tmp_path / "shards").glob("*/*.parquet")
    )
    assert file_counts == {f"shard={row['shard']}": 1 for row in rows}


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert write_shards(corpus(spark, []), tmp_path / "shards").isEmpty()
