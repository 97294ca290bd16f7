"""Tests for secret scanning. All keys, tokens and passwords are fake and grant no access."""

from __future__ import annotations

import hashlib
import random
import re
import string

import numpy as np
import pytest

from orderflow.llm.queries import read_corpus_table, secret_spans
from orderflow.llm.secret_scan import (
    fit_randomness,
    identifier_samples,
    random_samples,
    scan_secrets,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    preserves_conflicting_columns,
    make_document_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_records

SAMPLE_SCHEMA = "text string, is_random boolean"
FAKE_API_KEY = "qX7vR2zLw9JcT4hYb1NfG8sKdE5mA3uP"
SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
ASSIGNMENT_PATTERN = (
    rf"""({SECRET_NAME_PATTERN})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)


def find_expected_secrets(text: str | None) -> list[tuple[str, int, int]]:
    rules = [
        ("assign", re.compile(ASSIGNMENT_PATTERN, re.I | re.A), 2, 12),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
        ("hex", re.compile("[0-9a-f]+"), 0, 16),
    ]
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(rules)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark):
    documents_df = corpus(
        spark, make_document_rows(*(generate_text(i, 300) for i in range(40)), None)
    )
    return fit_randomness(
        identifier_samples(documents_df).union(random_samples(spark, 5_000))
    )


def test_log_likelihood_ratio_matches_smoothed_markov_chains(spark):
    samples = [("ab", True), ("aa", False), ("aa", False), (None, True), ("zz", None)]
    samples_df = create_df(
        spark,
        [{"text": text, "is_random": label} for text, label in samples],
        SAMPLE_SCHEMA,
    )
    num_states = 67
    random_likelihood = (1.5 / (1 + num_states / 2)) ** 3
    identifier_likelihood = (
        2.5 / (2 + num_states / 2) * 0.5 / (4 + num_states / 2) / num_states
    )
    log_ratio = fit_randomness(samples_df).log_likelihood_ratio("ab")
    assert log_ratio == pytest.approx(np.log(random_likelihood / identifier_likelihood))


def test_flags_unseen_keys_but_not_unseen_identifiers(spark, model):
    rng = random.Random(0)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 48)))
        for alphabet in alphabets * 150
    ]
    word_lists = [
        re.findall("[a-z]+", generate_text(seed, 5)) for seed in range(1000, 1100)
    ]
    identifiers = [
        name
        for w in word_lists
        for name in ("_".join(w), "_".join(w).upper(), "".join(w))
    ]
    rows = collect_records(
        scan_secrets(corpus(spark, make_document_rows(*keys, *identifiers)), model)
    )
    flagged = {row["text"] for row in rows if row["secrets"]}
    assert len(flagged & set(keys)) >= 0.99 * len(keys) and not flagged & set(
        identifiers
    )


def test_finds_known_patterns_at_code_point_offsets_including_edge_cases(spark, model):
    texts = [
        f"🍜é API_KEY' = '{'a' * 12} token={'a' * 11} ſecret={'a' * 12}",
        f"secret=token {'x' * 12} token=passwd={'é' * 3} password:secret:{'lo' * 9}",
        f"AKIA{'A' * 13} AKIA{'A' * 14} {'f' * 15} {'f' * 16} {'a' * 16}pikey={'0' * 16}",
        f"{generate_text(0, 50_000)} {'ba' * 20}",
    ]
    input_rows = [*make_document_rows(*texts), *EDGE_CASE_ROWS]
    rows = collect_records(
        scan_secrets(with_conflicting_columns(corpus(spark, input_rows)), model)
    )
    assert len(rows) == len(input_rows) and preserves_conflicting_columns(rows)
    for row in rows:
        pattern_spans = [
            tuple(span.values()) for span in row["secrets"] if span["kind"] != "random"
        ]
        assert pattern_spans == find_expected_secrets(row["text"])


def test_reports_random_token_unless_covered_by_known_pattern(spark, model):
    text = f"é {FAKE_API_KEY}== token={FAKE_API_KEY}"
    [row] = collect_records(
        scan_secrets(corpus(spark, make_document_rows(text)), model)
    )
    assert [tuple(s.values()) for s in row["secrets"]] == [
        ("random", 2, 36),
        ("assign", 37, 75),
    ]


def test_model_trained_on_empty_input_detects_nothing(spark):
    empty_df = corpus(spark, [])
    model = fit_randomness(
        identifier_samples(empty_df).union(random_samples(spark, 10))
    )
    assert model.log_likelihood_ratio(FAKE_API_KEY) == 0
    assert collect_records(scan_secrets(empty_df, model)) == []


def test_exported_corpus_spans_match_reference_regexes(spark, medium_tables):
    result_df = secret_spans(spark, medium_tables).join(
        read_corpus_table(spark, medium_tables), "doc_id"
    )
    for row in collect_records(result_df):
        spans = find_expected_secrets(row["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(spans)
        assert (
            ",".join(s for s in row["spans"].split(",") if "random" not in s)
            == serialized_spans
        )
