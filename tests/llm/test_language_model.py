from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from orderflow.llm.language_model import score_corpus
from orderflow.llm.queries import read_corpus_table, language_model_scores
from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    make_document_rows,
    generate_text,
    with_conflicting_columns,
    tokenize,
)
from tests.support import collect_records

START, END = " start", " end"

# Build texts from repeated phrases so that higher-order n-grams improve predictions.
ROWS = make_document_rows(
    *(" ".join(generate_text(i * j % 41, 4) for j in range(3, 12)) for i in range(200))
)


class ReferenceLanguageModel:
    """Pure-Python reference implementation of the interpolated n-gram model."""

    def __init__(self, texts, order):
        self.order = order
        self.grams = Counter()
        self.contexts = Counter()
        for text in texts:
            for ngrams in self.grams_of(text):
                self.grams.update(enumerate(ngrams))
                self.contexts.update((n, ngram[:-1]) for n, ngram in enumerate(ngrams))
        self.known = sum(n == 0 for n, _ in self.grams)

    def grams_of(self, text):
        tokens = [*[START] * self.order, *tokenize(text), END]
        for i in range(self.order, len(tokens)):
            yield [tuple(tokens[i - n : i + 1]) for n in range(self.order)]

    def estimate(self, n, ngram):
        context_count = self.contexts[n, ngram[:-1]]
        return self.grams[n, ngram] / max(1, context_count), context_count.bit_length()

    def probability(self, ngrams, weights):
        interpolated = 1 / (self.known + 1)
        for n, bucket_weights in enumerate(weights):
            estimate, bucket = self.estimate(n, ngrams[n])
            interpolated = (
                bucket_weights[bucket] * estimate
                + (1 - bucket_weights[bucket]) * interpolated
            )
        return interpolated

    def base(self, text):
        counts = [self.grams[0, ngrams[0]] for ngrams in self.grams_of(text)]
        score = sum(
            math.log10((c + 1) / (self.contexts[0, ()] + self.known + 1))
            for c in counts
        )
        return len(counts), sum(c > 0 for c in counts), score


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, order):
    rows = [*ROWS, *EDGE_CASE_ROWS]
    documents_df = with_conflicting_columns(corpus(spark, rows))
    scored = score_corpus(documents_df, col("source") != "s1", order)
    reference = ReferenceLanguageModel(
        [row["text"] for row in rows if row["source"] not in ("s1", None)], order
    )

    def build_expected_row(row):
        probabilities = (
            reference.probability(g, scored.weights)
            for g in reference.grams_of(row["text"])
        )
        score = sum(map(math.log10, probabilities))
        return (
            str(row["doc_id"]),
            row["source"] in ("s1", None),
            *reference.base(row["text"]),
            score,
        )

    actual = sorted((str(doc_id), *rest) for doc_id, *rest in scored.scores.collect())
    assert actual == [
        pytest.approx(row) for row in sorted(map(build_expected_row, rows))
    ]
    assert (scored.train_tokens, scored.vocabulary_size) == (
        reference.contexts[0, ()],
        reference.known,
    )

    history = (START, START, tokenize(ROWS[0]["text"])[0])
    tokens = [" unknown", *(ngram[0] for n, ngram in reference.grams if n == 0)]
    continuations = (
        [(*history, token)[-n - 1 :] for n in range(order)] for token in tokens
    )
    assert sum(
        reference.probability(ngrams, scored.weights) for ngrams in continuations
    ) == pytest.approx(1)


def test_interpolation_weights_maximize_held_out_likelihood(spark):
    scored = score_corpus(corpus(spark, ROWS), col("doc_id") < 41, delete_one_in=3)
    texts = [row["text"] for row in ROWS[:41]]
    held_out = [text for text in texts if zlib.crc32(text.encode()) % 3 == 0]
    reference = ReferenceLanguageModel(
        [text for text in texts if text not in held_out], 3
    )
    reference.known = scored.vocabulary_size

    weight_grid = np.linspace(0.001, 0.999, 999)
    log_likelihoods = defaultdict(float)
    for ngrams in (ngrams for text in held_out for ngrams in reference.grams_of(text)):
        for n, ngram in enumerate(ngrams):
            estimate, bucket = reference.estimate(n, ngram)
            lower_order_prob = reference.probability(ngrams, scored.weights[:n])
            log_likelihoods[n, bucket] += np.log(
                weight_grid * estimate + (1 - weight_grid) * lower_order_prob
            )
    for (n, bucket), log_likelihood in log_likelihoods.items():
        best_weight = (
            weight_grid[
                np.argmax(log_likelihood + np.log(weight_grid * (1 - weight_grid)))
            ]
            if bucket
            else 0
        )
        assert scored.weights[n, bucket] == pytest.approx(best_weight, abs=0.005)

    train_only = score_corpus(corpus(spark, ROWS[:41], 1), lit(True), delete_one_in=3)
    assert np.array_equal(train_only.weights, scored.weights)


def test_handles_empty_training_set_and_empty_input(spark):
    untrained = collect_records(
        score_corpus(corpus(spark, ROWS[:3]), lit(False)).scores
    )
    assert [(row["n_known"], row["score"]) for row in untrained] == [(0, 0.0)] * 3
    assert score_corpus(corpus(spark, []), lit(True)).scores.isEmpty()


def test_model_beats_unigram_baseline_on_held_out_exported_documents(
    spark, medium_tables
):
    scores_df = language_model_scores(spark, medium_tables)
    rows = collect_records(
        scores_df.join(read_corpus_table(spark, medium_tables), "doc_id")
    )
    assert all(
        r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 7 == 2) for r in rows
    )
    reference = ReferenceLanguageModel(
        [row["text"] for row in rows if not row["held_out"]], 1
    )
    for row in rows:
        actual = row["n_tokens"], row["n_known"], row["base_score"], row["train_tokens"]
        assert actual == pytest.approx(
            (*reference.base(row["text"]), reference.contexts[0, ()])
        )
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0
