"""Secret detection using regex rules for known formats and a randomness model for the rest.

Two character-level Markov chains are trained on labelled samples, one on random strings and one
on ordinary identifiers. A long token is flagged as a secret if it is far more likely under the
first chain than the second. Scanning requires no shuffle.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat,
    elt,
    explode,
    initcap,
    left,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    substr,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from orderflow.llm.columns import document_hash, sanitized_text

# Characters allowed in a token. For the Markov chains, tokens are padded with a space on each side.
_TOKEN_CHARACTERS = string.ascii_letters + string.digits + "+/_-"
_TOKEN_CLASS = re.escape(_TOKEN_CHARACTERS)
_STATES = np.frombuffer(f" {_TOKEN_CHARACTERS}".encode(), np.uint8)

# Alphabets commonly used to encode secret keys.
_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)

_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
)

Span = tuple[str, int, int]


@dataclass(frozen=True)
class SecretRule:
    """A regex for a known secret format. ``group`` must capture at least ``min_length`` chars."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def spans(self, text: str) -> Iterator[Span]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[self.group] or "") >= self.min_length:
                yield self.kind, *match.span()


KNOWN_SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
RANDOM_KIND = "random"


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. identifier) for each ASCII character transition."""

    log_ratios: np.ndarray

    def log_likelihood_ratio(self, token: str) -> float:
        codes = np.frombuffer(f" {token} ".encode("ascii", "replace"), np.uint8)
        return float(self.log_ratios[codes[:-1], codes[1:]].sum())


def fit_randomness(samples: DataFrame, smoothing: float = 0.5) -> RandomnessModel:
    """Train both Markov chains on all ``samples``, which have ``text`` and ``is_random`` columns.

    Rows with a null are ignored. If either class has no samples, the model flags nothing as random.
    """
    padded = regexp_replace(
        concat(lit(" "), "text", lit(" ")), f"[^{_TOKEN_CLASS}]+", " "
    )
    bigrams = samples.where(col("is_random").isNotNull()).select(
        col("is_random").cast("boolean"),
        explode(regexp_extract_all(padded, lit("(?=(..))"))).alias("step"),
    )
    counts = np.zeros((2, 128, 128))
    for is_random, bigram, count in (
        bigrams.groupBy("is_random", "step").count().collect()
    ):
        counts[int(is_random), ord(bigram[0]), ord(bigram[1])] = count

    log_ratios = np.zeros((128, 128))
    states = np.ix_(_STATES, _STATES)
    if counts.any(axis=(1, 2)).all():
        smoothed = np.stack([chain[states] for chain in counts]) + smoothing
        log_p_identifier, log_p_random = np.log(
            smoothed / smoothed.sum(axis=2, keepdims=True)
        )
        log_ratios[states] = log_p_random - log_p_identifier
    return RandomnessModel(log_ratios)


def random_samples(
    spark: SparkSession, count: int = 35_000, length: int = 32
) -> DataFrame:
    """Generate deterministic, labelled pseudorandom strings from common key alphabets."""
    alphabet = _choose_option(col("id"), [lit(alphabet) for alphabet in _ALPHABETS])

    def sample_char(position: Column) -> Column:
        return substring(
            alphabet, pmod(F.hash("id", position), F.length(alphabet)) + 1, 1
        )

    text = array_join(transform(sequence(lit(1), lit(length)), sample_char), "")
    return spark.range(count).select(text.alias("text"), lit(True).alias("is_random"))


def identifier_samples(documents: DataFrame, sample_size: int = 2_000) -> DataFrame:
    """Generate labelled identifiers from corpus words, in styles such as snake_case and camelCase.

    The words come from a hash-based sample of about ``sample_size`` documents.
    """
    sample_modulus = max(1, documents.count() // sample_size)
    sampled = documents.where(pmod(document_hash(), lit(sample_modulus)) == 0)
    triples = regexp_extract_all(
        sanitized_text(), lit("[A-Za-z]+([^A-Za-z]+[A-Za-z]+){0,2}"), 0
    )
    phrases = sampled.select(explode(triples).alias("phrase"))
    words = lower(regexp_replace("phrase", "[^A-Za-z]+", " "))
    camel = concat(left(words, lit(1)), substr(initcap(words), lit(2)))
    styles = [(words, sep) for sep in ("", "_", "-", "/")]
    styles += [
        (upper(words), "_"),
        (initcap(words), ""),
        (initcap(words), "_"),
        (camel, ""),
    ]
    variants = [replace(cased_words, lit(" "), lit(sep)) for cased_words, sep in styles]
    number = pmod(F.hash("phrase"), lit(1000))
    suffix = when(number < 100, number.cast("string")).otherwise("")
    text = concat(_choose_option(xxhash64("phrase"), variants), suffix)
    return phrases.select(text.alias("text"), lit(False).alias("is_random"))


def _choose_option(selector: Column, options: Sequence[Column]) -> Column:
    return elt(pmod(selector, lit(len(options))).cast("int") + 1, *options)


def scan_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    rules: Sequence[SecretRule] = KNOWN_SECRET_RULES,
    min_length: int = 16,
    min_log_ratio: float = 15.0,
) -> DataFrame:
    """Add ``secrets``: spans with a ``kind``, and a ``start`` and exclusive ``end`` in code points.

    Each rule yields the full span of its leftmost non-overlapping matches. A token of at least
    ``min_length`` characters that those spans do not fully cover gets the kind "random" if its
    log-likelihood ratio is at least ``min_log_ratio``. Spans are sorted by start, then by rule
    order, with "random" last.

    Each row is scanned in full and independently, regardless of its id. Null or empty text has no
    spans, and empty input returns no rows.
    """
    token_pattern = re.compile(f"([{_TOKEN_CLASS}]{{{min_length},}})={{0,2}}")

    def find_spans(text: str) -> list[Span]:
        spans = [span for rule in rules for span in rule.spans(text)]
        covered = np.zeros(len(text), bool)
        for _, start, end in spans:
            covered[start:end] = True
        for match in token_pattern.finditer(text):
            has_uncovered_chars = not covered[match.start() : match.end(1)].all()
            if (
                has_uncovered_chars
                and model.log_likelihood_ratio(match[1]) >= min_log_ratio
            ):
                spans.append((RANDOM_KIND, *match.span()))
        return sorted(spans, key=lambda span: span[1])

    @arrow_udf(_SPANS_TYPE)
    def detect_secrets(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_spans(text.as_py()) for text in texts], pa.list_(_SPAN_ARROW_TYPE)
        )

    return documents.withColumn("secrets", detect_secrets(sanitized_text()))
