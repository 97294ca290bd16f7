from __future__ import annotations

import hashlib

import duckdb
import numpy as np
import pytest

from orderflow.llm.exact_duplicates import SnapshotStore
from orderflow.llm.fuse_filter import FuseFilter
from orderflow.llm.queries import (
    EXACT_DUPLICATES_SQL,
    read_corpus_table,
    exact_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    lower_ascii,
    make_document_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_records


@pytest.mark.parametrize("size", [0, 1, 2, 3, 11, 1_000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.random.default_rng(size).integers(0, 2**64, size + 100_000, np.uint64)
    fuse_filter = FuseFilter.of(np.tile(keys[:size], 2))
    assert fuse_filter.may_contain(keys[:size]).all()
    assert 0.002 < fuse_filter.may_contain(keys[size:]).mean() < 0.006
    assert fuse_filter.table.nbytes <= 1.2 * size + 512


def brute_force_exact_duplicates(rows: list[dict]) -> list[dict]:
    expected = []
    for row in rows:
        text = lower_ascii(row["text"])
        matching_ids = [
            other["doc_id"] for other in rows if lower_ascii(other["text"]) == text
        ]
        keep_id = max(
            (doc_id for doc_id in matching_ids if doc_id is not None), default=None
        )
        expected.append(
            {
                "doc_id": row["doc_id"],
                "keep_id": keep_id,
                "group_size": len(matching_ids),
                "kept": row["doc_id"] == keep_id,
                "text_sha256": hashlib.sha256(text.encode()).hexdigest(),
            }
        )
    return expected


@pytest.mark.parametrize("key_bits", [64, 3], ids=["usual", "colliding"])
def test_groups_duplicates_by_text_bytes_across_snapshots(
    spark, tmp_path, no_broadcast, key_bits
):
    texts = [
        generate_text(i % 70, 8).upper() if i % 3 else generate_text(i % 70, 8)
        for i in range(200)
    ]
    rows = [
        *make_document_rows(*texts),
        *EDGE_CASE_ROWS,
        {"doc_id": None, "text": texts[0]},
    ]
    store = SnapshotStore(spark, tmp_path, keys_per_filter=4, key_bits=key_bits)
    for name, batch in [
        ("monday", rows[:20]),
        ("tuesday", rows[150:]),
        ("friday", rows[20:150]),
    ]:
        store.add(name, with_conflicting_columns(corpus(spark, batch)))
    assert to_multiset(store.groups()) == to_multiset(
        brute_force_exact_duplicates(rows)
    )


def test_add_flags_previously_seen_documents_and_is_idempotent(spark, tmp_path):
    rows = make_document_rows("old", "Old", "OLD", "new", "NEW", "é", "É")
    SnapshotStore(spark, tmp_path).add("first", corpus(spark, rows[:2]))
    original_files = {file: file.read_bytes() for file in tmp_path.rglob("*.parquet")}
    for batch in (rows[2:], rows):
        added = SnapshotStore(spark, tmp_path).add("second", corpus(spark, batch))
        actual = [
            (row["seen"], row["first_id"])
            for row in collect_records(added.orderBy("doc_id"))
        ]
        assert actual == [(True, 1), (False, 4), (False, 4), (False, 5), (False, 6)]
    assert all(file.read_bytes() == content for file, content in original_files.items())


def test_empty_stores_and_batches_have_no_groups(spark, tmp_path):
    store = SnapshotStore(spark, tmp_path)
    assert store.groups().isEmpty() and store.add("empty", corpus(spark, [])).isEmpty()
    assert not store.add("one", corpus(spark, make_document_rows("text"))).first().seen


def test_exact_duplicates_match_reference_sql_on_exported_corpus(spark, medium_tables):
    with duckdb.connect() as conn:
        conn.register("documents", read_corpus_table(spark, medium_tables).toArrow())
        expected = conn.sql(EXACT_DUPLICATES_SQL).to_arrow_table()
    assert to_multiset(exact_duplicates(spark, medium_tables)) == to_multiset(expected)
