from __future__ import annotations

from collections import Counter
from fractions import Fraction

import pytest

from orderflow.llm.mixing import assign_cyclic_weights, mix_sources
from orderflow.llm.queries import read_corpus_table, source_mix
from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
    tokenize,
)
from tests.support import to_multiset, create_df, get_physical_plan, collect_records

SOURCES = ["hot"] * 12 + ["Z", "a", "é", "\U0001f35c", "～", None]
ROWS = [
    {
        "doc_id": i,
        "text": generate_text(i, 1 + i * 7 % 60),
        "source": SOURCES[i % len(SOURCES)],
    }
    for i in range(400)
]


def count_words_by_source(
    rows: list[dict], count_words=lambda row: len(tokenize(row["text"]))
) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row["source"]] += count_words(row)
    return totals


def compute_expected_targets(sizes: Counter) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}, {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        scale = Fraction(sizes.total() - sum(capped.values()), sum(uncapped.values()))
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if scale * uncapped[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {name: scale * weight for name, weight in uncapped.items()}
        capped |= newly_capped


def assert_meets_targets(allocation: list[dict], documents: list[dict]) -> None:
    sizes = count_words_by_source(documents)
    targets = compute_expected_targets(sizes)
    allocated = count_words_by_source(allocation, lambda r: r["taken"])
    assert Counter((row["doc_id"], row["size"]) for row in allocation) == Counter(
        (row["doc_id"], len(tokenize(row["text"]))) for row in documents
    )
    for row in allocation:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(float(targets[row["source"]]))
        assert 0 <= row["taken"] <= 3 * row["size"]
    assert all(abs(allocated[name] - target) <= 0.5 for name, target in targets.items())


def mix_with_weights(documents_df, **options):
    return mix_sources(
        documents_df, assign_cyclic_weights(documents_df, (5, 2, 1)), **options
    )


def test_meets_exact_word_budgets_regardless_of_partitioning(spark, no_broadcast):
    mix = mix_with_weights(corpus(spark, ROWS))
    allocation = collect_records(mix.allocation())
    assert_meets_targets(allocation, ROWS)
    assert any(row["target"] == 3 * row["source_size"] for row in allocation)

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert to_multiset(
            mix_with_weights(corpus(spark, ROWS[::-1], 7)).allocation()
        ) == to_multiset(allocation)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    output_word_counts = Counter()
    for row in collect_records(mix.rows()):
        assert ROWS[row["doc_id"]]["text"].startswith(row["text"])
        output_word_counts[row["doc_id"]] += len(tokenize(row["text"]))
    assert output_word_counts == {
        row["doc_id"]: row["taken"] for row in allocation if row["taken"]
    }


def test_mixes_edge_case_rows_and_preserves_extra_columns(spark):
    mix = mix_with_weights(with_conflicting_columns(corpus(spark, EDGE_CASE_ROWS)))
    allocation = collect_records(mix.allocation())
    rows = collect_records(mix.rows())
    assert_meets_targets(allocation, EDGE_CASE_ROWS)
    assert count_words_by_source(rows) == count_words_by_source(
        allocation, lambda row: row["taken"]
    )
    assert preserves_conflicting_columns(rows)


def test_excludes_unweighted_sources_and_caps_others_at_max_epochs(spark):
    weight_rows = [{"source": "a", "weight": 1.0}, {"source": "Z", "weight": 0.0}]
    weights_df = create_df(spark, weight_rows, "source string, weight double")
    rows = collect_records(mix_sources(corpus(spark, ROWS), weights_df).rows())
    assert count_words_by_source(rows) == {"a": 3 * count_words_by_source(ROWS)["a"]}
    assert {row["epoch"] for row in rows} == {0, 1, 2}


def test_empty_input_returns_empty_mix(spark):
    mix = mix_with_weights(corpus(spark, []))
    assert mix.allocation().isEmpty() and mix.rows().isEmpty()


def test_mixes_exported_corpus_without_python_udfs(spark, small_tables):
    allocation_df = source_mix(spark, small_tables)
    assert "Python" not in get_physical_plan(allocation_df)
    assert_meets_targets(
        collect_records(allocation_df),
        collect_records(read_corpus_table(spark, small_tables)),
    )
