from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from orderflow.llm.quality import fit_quality, score_quality, term_vectors
from orderflow.llm.queries import read_corpus_table, quality_scores
from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    preserves_conflicting_columns,
    make_document_rows,
    generate_text,
    with_conflicting_columns,
    tokenize,
)
from tests.support import create_df, collect_records

LABEL_SCHEMA = "doc_id bigint, quality int"


def text_of(number: int) -> str:
    """Generate clean text for even numbers and deliberately corrupted text for odd numbers."""
    words = generate_text(number, 80).split()
    corrupted_texts = ["!! ".join(words).upper(), " ".join(words[:3] * 30)]
    return corrupted_texts[number // 2 % 2] if number % 2 else " ".join(words)


ROWS = make_document_rows(*map(text_of, range(160)))


def create_labels_df(spark, doc_ids):
    return create_df(
        spark, [{"doc_id": i, "quality": 1 - i % 2} for i in doc_ids], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality(corpus(spark, ROWS), create_labels_df(spark, range(100)))


def test_scores_match_weighted_knn_vote(spark, model):
    mixed_texts = [
        f"{text_of(i)[: 9 * i]} {text_of(i + 1)[:400]}" for i in range(0, 60, 2)
    ]
    rows = collect_records(
        score_quality(
            corpus(spark, make_document_rows(*mixed_texts)), model, neighbours=40
        )
    )
    for row in rows:
        embedding = (
            term_vectors(pa.array([row["text"]]))[0] - model.centre
        ) @ model.axes
        similarities = [
            example @ embedding / np.linalg.norm(embedding)
            for example in model.examples
        ]
        neighbours = [
            (sim, label)
            for sim, label in sorted(zip(similarities, model.labels))[-40:]
            if sim > 0
        ]
        expected = sum(sim * label for sim, label in neighbours) / sum(
            sim for sim, _ in neighbours
        )
        assert row["score"] == pytest.approx(expected, abs=1e-6)
    assert any(0 < row["score"] < 1 for row in rows)


def test_classifies_unseen_documents(spark, model):
    rows = collect_records(score_quality(corpus(spark, ROWS[100:]), model))
    assert all((row["score"] >= 0.7) == (row["doc_id"] % 2 == 0) for row in rows)


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    labels_df = create_labels_df(spark, [*range(160), 0, 999])
    first, second = (
        fit_quality(corpus(spark, ROWS * 2, n), labels_df, 20) for n in (1, 5)
    )
    assert len(first.labels) == 20 and np.array_equal(first.examples, second.examples)


def test_knn_vote_includes_all_tied_neighbours(spark):
    rows = make_document_rows(*[text_of(0)] * 4, text_of(1))
    model = fit_quality(corpus(spark, rows), create_labels_df(spark, range(5)))
    assert (
        collect_records(score_quality(corpus(spark, rows[:1]), model, neighbours=1))[0][
            "score"
        ]
        == 0.5
    )


def test_scores_edge_case_rows_and_assigns_zero_to_blank_text(spark, model):
    rows = collect_records(
        score_quality(with_conflicting_columns(corpus(spark, EDGE_CASE_ROWS)), model)
    )
    assert len(rows) == len(EDGE_CASE_ROWS) and preserves_conflicting_columns(rows)
    assert all(0 <= row["score"] <= (1 if tokenize(row["text"]) else 0) for row in rows)
    assert (
        collect_records(
            score_quality(corpus(spark, make_document_rows(None), 1), model)
        )[0]["score"]
        == 0
    )


def test_accepts_all_non_blank_documents_when_no_labels_are_usable(spark):
    unusable_labels = [
        {"doc_id": 0, "quality": 0},
        {"doc_id": 3},
        {"doc_id": None, "quality": 0},
    ]
    model = fit_quality(
        corpus(spark, EDGE_CASE_ROWS), create_df(spark, unusable_labels, LABEL_SCHEMA)
    )
    assert {
        row["score"]
        for row in collect_records(score_quality(corpus(spark, ROWS), model))
    } == {1.0}
    assert collect_records(score_quality(corpus(spark, []), model)) == []


def test_predicts_held_out_labels_of_exported_corpus(spark, medium_tables):
    labels_df = read_corpus_table(spark, medium_tables, "labels")
    rows = collect_records(
        quality_scores(spark, medium_tables).join(labels_df, "doc_id")
    )
    assert all(
        r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in rows
    )
    is_correct = [row["predicted"] == row["quality"] for row in rows if row["held_out"]]
    assert np.mean(is_correct) >= 0.97
