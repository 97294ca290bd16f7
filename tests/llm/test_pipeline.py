from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from orderflow.llm.queries import read_corpus_table
from orderflow.llm.storage import store
from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
    tokenize,
)
from tests.support import create_df, collect_records

BENCHMARK_ITEM = generate_text(999, 30)
CLEAN_DOCS = {100 + i: generate_text(100 + i, 200) for i in range(90)}
# Deliberately corrupted text.
LOW_QUALITY_DOCS = {
    200 + i: generate_text(200 + i, 200).upper().replace(" ", "!! ") for i in range(40)
}
DUPLICATE_DOCS = {300: CLEAN_DOCS[100], 301: f"{CLEAN_DOCS[101]} and a little more"}
CONTAMINATED_DOCS = {
    400: f"{generate_text(400, 100)} {BENCHMARK_ITEM} {generate_text(401, 100)}"
}


def write_tables(spark, folder, documents: list[dict]) -> str:
    labels = [
        {"doc_id": i, "quality": int(i in CLEAN_DOCS)}
        for i in [*CLEAN_DOCS, *LOW_QUALITY_DOCS]
    ]
    tables = {
        "documents": corpus(spark, documents).withColumn("n_chars", length("text")),
        "labels": create_df(spark, labels, "doc_id bigint, quality int"),
        "benchmark": create_df(
            spark,
            [{"item_id": 0, "text": BENCHMARK_ITEM}],
            "item_id bigint, text string",
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write a corpus of synthetic documents and edge-case rows, and return its directory."""
    texts_by_id = CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS
    rows = [
        {"doc_id": i, "text": text, "source": f"s{i % 3}"}
        for i, text in texts_by_id.items()
    ]
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), rows + EDGE_CASE_ROWS)


@pytest.fixture(scope="module")
def stages(spark, folder) -> dict[str, list[dict]]:
    """Return each stage's output rows for the test corpus with conflicting columns added."""
    documents_df = with_conflicting_columns(read_corpus_table(spark, folder))
    documents_df = documents_df.withColumns(
        {"score": lit("mine"), "epoch": lit("mine")}
    )
    stage_outputs, schema = {}, documents_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == schema
        documents_df = store(stage(spark, documents_df, folder))
        stage_outputs[name] = collect_records(documents_df)
    return stage_outputs


def test_each_filter_drops_target_documents_and_keeps_clean_ones(stages):
    def get_retained_ids(stage):
        return {row["doc_id"] for row in stages[stage]} & {*range(100, 500)}

    assert get_retained_ids("quality") == {
        *CLEAN_DOCS,
        *DUPLICATE_DOCS,
        *CONTAMINATED_DOCS,
    }
    assert get_retained_ids("near_duplicates") == {*CLEAN_DOCS, *CONTAMINATED_DOCS}
    assert get_retained_ids("decontamination") == {*CLEAN_DOCS}


def test_mixing_preserves_word_count_and_sharding_preserves_rows(stages):
    words_before, words_after = (
        sum(len(tokenize(row["text"])) for row in stages[name])
        for name in ("decontamination", "mixing")
    )
    doc_counts = Counter(row["doc_id"] for row in stages["mixing"])
    assert (
        words_after == pytest.approx(words_before, abs=3)
        and max(doc_counts.values()) == 3
    )
    assert Counter(row["doc_id"] for row in stages["sharding"]) == doc_counts
    for row in stages["sharding"]:
        assert (
            row["n_chars"] == len(row["text"])
            and row["score"] == row["epoch"] == "mine"
        )
    assert preserves_conflicting_columns(stages["sharding"])


def test_build_resumes_after_last_completed_stage(
    spark, folder, stages, tmp_path, monkeypatch, capsys
):
    def fail(*args):
        raise OSError("the cluster is gone")

    original_stages = corpus_pipeline.STAGES
    output_dir = tmp_path / "output"
    failing_stages = [(name, fail) for name, _ in original_stages]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", original_stages[:2] + failing_stages[2:]
    )
    with pytest.raises(OSError):
        corpus_pipeline.build_corpus(spark, folder, output_dir)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", failing_stages[:2] + original_stages[2:]
    )
    corpus_pipeline.main([folder, str(output_dir)])

    log_records = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    reported_counts = {
        (x["stage"], x.get("source")): x["documents"] for x in log_records if x["step"]
    }
    assert reported_counts == Counter(
        (name, row["source"]) for name in stages for row in stages[name]
    )
    actual, expected = (
        Counter((row["doc_id"], row["text"], row["shard"]) for row in rows)
        for rows in (
            collect_records(spark.read.parquet(str(output_dir / "sharding"))),
            stages["sharding"],
        )
    )
    assert actual == expected
    with pytest.raises(ValueError, match="other inputs"):
        corpus_pipeline.build_corpus(
            spark, write_tables(spark, tmp_path, []), output_dir
        )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).isEmpty()
