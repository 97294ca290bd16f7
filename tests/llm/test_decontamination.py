from __future__ import annotations

import math
import re

import numpy as np
import pytest

from orderflow.llm.decontamination import (
    LeakSearchConfig,
    flag_contaminated,
    drop_contaminated,
    find_leaks,
)
from orderflow.llm.queries import benchmark_leaks, read_corpus_table
from orderflow.llm.simhash import HammingIndex, WindowHasher
from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    preserves_conflicting_columns,
    make_document_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df, collect_records

BENCHMARK_ITEMS = [
    generate_text(500 + i, num_words)
    for i, num_words in enumerate([5, 14, 15, 22, 37, 40, 59, 300])
]


def create_benchmark_df(spark, texts, ids=None):
    rows = [
        {"item_id": i, "text": text} for i, text in zip(ids or range(len(texts)), texts)
    ]
    return create_df(spark, rows, "item_id bigint, text string")


@pytest.mark.parametrize("size", [1, 30, 85, 86, 400])
def test_sliding_fingerprints_match_weighted_majority_vote(size):
    rng = np.random.default_rng(size)
    hashes = rng.integers(0, 2**64, 1_000, np.uint64)
    weights = rng.choice(np.array([1, 3], np.uint8), 1_000)
    hashes[:500], weights[:500] = hashes[0], 3
    votes = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64) * 2.0 - 1
    sums = [weights[i : i + size] @ votes[i : i + size] for i in range(1_001 - size)]
    expected = np.packbits(np.array(sums) > 0).view(np.uint64)
    assert np.array_equal(
        WindowHasher(hashes, weights, size).sliding(size, 9_999), expected
    )


@pytest.mark.parametrize("radius", [0, 3, 4, 11])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    fingerprints = np.tile(rng.integers(0, 2**64, 100, np.uint64), 2)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: i % 14])
        for i in range(3_000)
    ]
    queries = rng.choice(fingerprints, 3_000) ^ np.array(flip_masks, np.uint64)
    expected = np.argwhere(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert HammingIndex(fingerprints, radius).search(queries) == set(
        map(tuple, expected.tolist())
    )


@pytest.mark.parametrize(
    "search",
    [
        LeakSearchConfig(),
        LeakSearchConfig(size_step=1, radius=0),
        LeakSearchConfig(words_per_pass=2_000),
    ],
    ids=["usual", "exact sizes", "several passes"],
)
def test_finds_verbatim_items_at_any_position(spark, search):
    texts, expected = [], []
    for item_id, text in enumerate(BENCHMARK_ITEMS):
        for words_before, words_after in [(0, 0), (0, 9), (70, 0), (16_380, 50)]:
            variant = text.upper().replace(" ", ", “\n") if words_after else text
            expected.append((len(texts), item_id, 1.0, words_before))
            texts.append(
                f"{generate_text(item_id, words_before)} {variant} {generate_text(item_id + 1, words_after)}"
            )
    leaks = find_leaks(
        corpus(spark, make_document_rows(*texts)),
        create_benchmark_df(spark, BENCHMARK_ITEMS),
        search,
    )
    assert sorted(map(tuple, leaks.drop("document").collect())) == expected


def test_finds_near_duplicates_but_not_reversed_or_partial_items(spark):
    items = [generate_text(900 + i, 50 + i % 20).split() for i in range(100)]
    edits = [
        [*w[:25], *change, *w[26:]]
        for w in items
        for change in (["other"], [], [w[25], "x"])
    ]
    negatives = [
        variant
        for w in items
        for variant in (w[::-1], w[: len(w) // 2], w[len(w) // 2 :])
    ]
    documents = corpus(spark, make_document_rows(*map(" ".join, edits + negatives)), 1)
    leaks = find_leaks(documents, create_benchmark_df(spark, [*map(" ".join, items)]))
    matched_ids = [row.doc_id for row in leaks.collect()]
    assert len(matched_ids) >= 0.98 * len(edits) and max(matched_ids) < len(edits)


def test_downweights_instruction_shared_by_many_items(spark):
    instruction = generate_text(1, 44)
    question = generate_text(2, 6)
    items = [
        f"{instruction} {suffix}"
        for suffix in [question, *(f"q{i} {question}" for i in range(19))]
    ]
    documents = corpus(
        spark, make_document_rows(f"{instruction} but then some other words follow")
    )
    leaks = find_leaks(
        documents,
        create_benchmark_df(spark, items),
        LeakSearchConfig(min_similarity=0.01),
    )
    prefix_weight = 40 * math.log(2)
    unique_weight = 4 * math.log(21)
    suffix_weight = 2 * math.log(2)
    similarity = leaks.where("item_id = 0").first().similarity
    assert (
        similarity
        == pytest.approx(
            prefix_weight / (prefix_weight + unique_weight + suffix_weight)
        )
        and similarity < 0.8
    )


def test_keeps_edge_case_rows_unless_contaminated(spark, no_broadcast):
    contaminated = [
        {"doc_id": None, "text": BENCHMARK_ITEMS[3]},
        *[{"doc_id": 3, "text": " ".join(BENCHMARK_ITEMS)}] * 2,
    ]
    texts = [
        None,
        "",
        "one",
        BENCHMARK_ITEMS[3],
        BENCHMARK_ITEMS[4],
        BENCHMARK_ITEMS[4],
    ]
    benchmark = with_conflicting_columns(
        create_benchmark_df(spark, texts, [1, 2, 3, None, 5, 5])
    )
    documents = with_conflicting_columns(
        corpus(spark, [*EDGE_CASE_ROWS, *contaminated])
    )
    clean = drop_contaminated(documents, benchmark)
    assert to_multiset(clean.select("doc_id", "text", "source")) == to_multiset(
        EDGE_CASE_ROWS
    )
    assert preserves_conflicting_columns(collect_records(clean))
    flags = collect_records(flag_contaminated(documents, benchmark))
    assert sorted(row["n_items"] for row in flags) == [0] * len(EDGE_CASE_ROWS) + [
        1,
        2,
        2,
    ]


def test_empty_benchmark_or_corpus_has_no_leaks(spark):
    assert find_leaks(
        corpus(spark, EDGE_CASE_ROWS), create_benchmark_df(spark, [])
    ).isEmpty()
    assert find_leaks(
        corpus(spark, make_document_rows(None), 1),
        create_benchmark_df(spark, BENCHMARK_ITEMS),
    ).isEmpty()
    assert flag_contaminated(
        corpus(spark, []), create_benchmark_df(spark, BENCHMARK_ITEMS)
    ).isEmpty()


def test_contamination_flags_match_substring_search_on_exported_corpus(
    spark, medium_tables
):
    def load_normalized_texts(table_name, id_column):
        rows = collect_records(read_corpus_table(spark, medium_tables, table_name))
        return {
            row[id_column]: re.sub(r"[\W_]+", " ", f" {row['text']} ".lower())
            for row in rows
        }

    items = load_normalized_texts("benchmark", "item_id").values()
    texts = load_normalized_texts("documents", "doc_id")
    flags = {
        r["doc_id"]: r["contaminated"]
        for r in collect_records(benchmark_leaks(spark, medium_tables))
    }
    assert flags == {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(flags.values())
