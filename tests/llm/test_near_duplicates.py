from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from orderflow.llm import near_duplicates as module
from orderflow.llm.lsh_forest import ForestConfig
from orderflow.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from orderflow.llm.queries import read_corpus_table, near_duplicates
from orderflow.session import session_setting
from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    preserves_conflicting_columns,
    make_document_rows,
    generate_text,
    with_conflicting_columns,
    tokenize,
)
from tests.support import to_multiset, collect_records


def brute_force_near_duplicates(
    rows: list[dict], shingle_size: int, threshold_pct: int
) -> list[dict]:
    def build_shingles(text):
        words = tokenize(text)
        starts = range(max(1, len(words) - shingle_size + 1)) if words else []
        return {" ".join(words[start : start + shingle_size]) for start in starts}

    shingle_sets = [(row["doc_id"], build_shingles(row["text"])) for row in rows]
    components = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (id_a, a), (id_b, b) in combinations(
        [s for s in shingle_sets if s[0] is not None and s[1]], 2
    ):
        overlap = len(a & b)
        if (
            100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)
            and components[id_a] != components[id_b]
        ):
            low, high = sorted((components[id_a], components[id_b]))
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return [
        {
            "doc_id": i,
            "n_shingles": len(shingles),
            "component_id": components[i],
            "kept": components[i] == i,
        }
        for i, shingles in shingle_sets
    ]


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.choice([0, 1, 1])] = [
            f"x{rng.randrange(9)}"
        ] * rng.choice([0, 1, 1])
    return " ".join(words)


def make_adversarial_corpus() -> list[dict]:
    """Build a corpus with borderline duplicates, a shared passage, a transitive chain and exact duplicates."""
    variants = [
        apply_random_edits(generate_text(1, 120), i, 1 + i % 7) for i in range(250)
    ]
    shared_prefix = [
        f"{generate_text(2, 90)} {generate_text(100 + i, 4 + i % 30)}"
        for i in range(150)
    ]
    chain = [
        " ".join(generate_text(3, 400).split()[i : i + 100]) for i in range(0, 300, 6)
    ]
    texts = [
        *variants,
        *shared_prefix,
        *chain,
        *[generate_text(4, 50)] * 100,
        *(generate_text(i, 30) for i in range(5, 60)),
    ]
    return make_document_rows(*random.Random(0).sample(texts, len(texts)))


@pytest.mark.parametrize(("size", "percent", "leaf_size"), [(3, 85, 6), (5, 80, 1)])
def test_groups_match_brute_force(spark, no_broadcast, size, percent, leaf_size):
    rows = make_adversarial_corpus()
    # Use small Arrow batches and many range partitions so regions span both kinds of boundary.
    with (
        session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 50),
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
    ):
        groups_df = near_duplicate_groups(
            corpus(spark, rows), size, percent / 100, leaf_size=leaf_size
        )
    assert to_multiset(groups_df) == to_multiset(
        brute_force_near_duplicates(rows, size, percent)
    )


def test_applies_exact_threshold_and_contracts_edges_over_task_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(module, "_LINKS_PER_TASK", 5)
    words = [f"w{i}" for i in range(2_000)]
    at_threshold = [
        " ".join(words[i : i + n]) for i in range(0, 1_000, 100) for n in (100, 85)
    ]
    below_threshold = [
        " ".join(words[i : i + n]) for i in range(1_000, 2_000, 100) for n in (100, 84)
    ]
    rows = collect_records(
        near_duplicate_groups(
            corpus(spark, make_document_rows(*at_threshold, *below_threshold)), 1, 0.85
        )
    )
    assert sorted(row["doc_id"] for row in rows if not row["kept"]) == [
        *range(1, 20, 2)
    ]


def test_groups_long_chains_and_exact_duplicates_with_few_edges_per_task(
    spark, monkeypatch
):
    monkeypatch.setattr(module, "_LINKS_PER_TASK", 100)
    chains = [
        " ".join(f"{c}{i + n}" for n in range(10)) for c in "ab" for i in range(200)
    ]
    documents_df = corpus(spark, make_document_rows(*chains, *["copy"] * 200))
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 50):
        groups = collect_records(near_duplicate_groups(documents_df, 1, 0.8))
    expected = {doc_id: doc_id // 200 * 200 for doc_id in range(600)}
    assert {row["doc_id"]: row["component_id"] for row in groups} == expected


def test_deduplicates_edge_case_rows_to_one_per_group(spark):
    documents_df = with_conflicting_columns(corpus(spark, EDGE_CASE_ROWS))
    assert to_multiset(near_duplicate_groups(documents_df)) == to_multiset(
        brute_force_near_duplicates(EDGE_CASE_ROWS, 5, 80)
    )
    deduplicated = collect_records(drop_near_duplicates(documents_df))
    expected = {row["doc_id"]: 1 for row in EDGE_CASE_ROWS if row["text"] != "ONE"}
    assert Counter(
        row["doc_id"] for row in deduplicated
    ) == expected and preserves_conflicting_columns(deduplicated)


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.85, 1.0])
def test_forest_config_bounds_false_negative_rate(threshold):
    config = ForestConfig.for_threshold(threshold, 1e-6, leaf_size=6)
    assert (1 - threshold**config.min_depth) ** config.trees <= 1e-6


def test_exported_corpus_groups_match_brute_force(spark, small_tables):
    rows = collect_records(read_corpus_table(spark, small_tables))
    assert to_multiset(near_duplicates(spark, small_tables)) == to_multiset(
        brute_force_near_duplicates(rows, 3, 85)
    )
