from __future__ import annotations

import random
import re

import pytest

from orderflow.llm.licenses import (
    SHORT_NOTICES,
    STANDARD_NOTICES,
    LicenseTemplate,
    scan_licenses,
)
from orderflow.llm.queries import read_corpus_table, license_labels
from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    preserves_conflicting_columns,
    lower_ascii,
    make_document_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_records

TEMPLATES = SHORT_NOTICES + STANDARD_NOTICES


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force_template_matches(
    text: str | None, templates=TEMPLATES
) -> list[tuple[int, str]]:
    words, matches = split(text), []
    for template in templates:
        (first_offset, first_phrase), *_ = phrases = template.key_phrases()
        for start in (i for i, word in enumerate(words) if word == first_phrase[0]):
            phrase_positions = (
                (start + offset - first_offset, phrase) for offset, phrase in phrases
            )
            if all(
                words[pos : pos + len(phrase)] == phrase
                for pos, phrase in phrase_positions
            ):
                matches.append((start, template.name))
    return sorted(matches)


def shuffled_notices(seed: int) -> str:
    """Concatenate random complete and truncated license notices to produce many near matches."""
    rng, words = random.Random(seed), []
    for template in rng.choices(TEMPLATES, k=12):
        words += template.words()[
            rng.choice([0, 0, 1, 3]) : rng.choice([None, None, -1, 4])
        ]
    return rng.choice([" ", "\n * ", "-"]).join(
        rng.choice([w, w.upper()]) for w in words
    )


@pytest.mark.parametrize("indexed_words", [1, 3])
def test_indexed_scan_matches_brute_force(spark, indexed_words):
    edge_cases = ["cc by nc", "cc cc by nc by nc", "écc by nc", "under the MİT license"]
    long_texts = [f"{generate_text(0, 50_000)} CC-BY-NC", "cc by nc " * 5_000]
    input_rows = [
        *make_document_rows(
            *map(shuffled_notices, range(60)), *edge_cases, *long_texts
        ),
        *EDGE_CASE_ROWS,
    ]
    documents_df = with_conflicting_columns(corpus(spark, input_rows))
    rows = collect_records(scan_licenses(documents_df, indexed_words=indexed_words))
    assert len(rows) == len(input_rows) and preserves_conflicting_columns(rows)
    for row in rows:
        assert row["n_words"] == len(split(row["text"]))
        actual = [(match["start"], match["template"]) for match in row["licenses"]]
        assert actual == brute_force_template_matches(row["text"])


def test_optional_words_affect_score_and_key_phrases_are_required(spark):
    template = LicenseTemplate(
        "made-up", "made-up", "you may [copy this] freely but [never sell] it"
    )
    texts = [
        "You may copy this freely, but never sell it.",
        "copy this gladly but never sell",
        "You may copy this freely, but never lend it.",
    ]
    rows = collect_records(
        scan_licenses(corpus(spark, make_document_rows(*texts)), [template]).orderBy(
            "doc_id"
        )
    )
    exact, partial, rejected = (
        [match["score"] for match in row["licenses"]] for row in rows
    )
    assert exact == [1.0] and 0.4 < partial[0] < 0.7 and rejected == []


def test_template_requires_key_phrase():
    with pytest.raises(ValueError, match="key phrases"):
        LicenseTemplate("vague", "none", "nothing here is mandatory")


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(corpus(spark, [])).isEmpty()


def test_scans_exported_corpus_without_python_udfs_or_shuffle(spark, medium_tables):
    result_df = license_labels(spark, medium_tables)
    assert not re.search("Python|Exchange", get_physical_plan(result_df))
    rows = collect_records(
        result_df.join(read_corpus_table(spark, medium_tables), "doc_id")
    )
    label_by_template = {template.name: template.label for template in TEMPLATES}
    for row in rows:
        base_matches, all_matches = brute_force_template_matches(
            row["text"], SHORT_NOTICES
        ), brute_force_template_matches(row["text"])
        starts = [start for start, _ in base_matches] or [None]
        assert (row["first_word"], row["last_word"]) == (starts[0], starts[-1])
        assert row["base_labels"] == ",".join(
            sorted({label_by_template[name] for _, name in base_matches})
        )
        assert row["labels"] == ",".join(
            sorted({label_by_template[name] for _, name in all_matches})
        )
        assert row["n_base"] == len(base_matches) and (0 < row["score"] <= 1) == bool(
            all_matches
        )
    assert any(row["labels"] != row["base_labels"] for row in rows)
