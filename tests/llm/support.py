"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

_SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sha", "ve", "or", "dé", "pin", "ul", "ba"]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key key_ cut cut_key bucket bucket_key rank row size draw node range a.b".split()
)


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(words)


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def make_document_rows(*texts: str | None) -> list[dict]:
    return [
        {"doc_id": i, "text": text, "source": f"s{i % 4}"}
        for i, text in enumerate(texts)
    ]


def corpus(spark, rows: list[dict], num_partitions: int = 3) -> DataFrame:
    return create_df(spark, rows, DOCUMENT_SCHEMA).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def preserves_conflicting_columns(rows: list[dict]) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES)


# Covers nulls in every column, blank and very long texts, special characters, and duplicate rows.
EDGE_CASE_ROWS = [
    *make_document_rows(
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "ONE",
        "É é \U0001f35c\x00 K",
        generate_text(1, 60_000),
    ),
    {"doc_id": None, "text": "a row without an id", "source": None},
    {"doc_id": -(2**63), "text": " two\nwords ", "source": None},
    *[{"doc_id": 2**63 - 1, "text": generate_text(2, 40), "source": ""}] * 3,
]
