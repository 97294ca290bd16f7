"""Score documents using an n-gram model with deleted interpolation (Jelinek and Mercer, 1980).

Each order interpolates its maximum-likelihood estimate with the next lower-order model, down to a
uniform distribution over the vocabulary plus one unknown token::

    P(w | h) = weight * count(h w) / count(h) + (1 - weight) * P(w | h without its first word)

Contexts are bucketed by the bit length of their count, with one weight per bucket. To fit the
weights, a split of the training documents is deleted from the counts, and its likelihood is
maximised by expectation-maximisation (EM). The final model counts all training documents.

All n-grams are counted, keyed by a 64-bit hash. The counts remain distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, log2, rint, size, when

from orderflow.llm.arrays import (
    ngram_hashes,
    pack_arrays,
    lag_within_rows,
    slice_by_bytes,
    split_words,
    unpack_arrays,
)
from orderflow.llm.columns import doc_id, sanitized_text
from orderflow.llm.key_counts import (
    CHUNK_BYTES,
    ShufflePlan,
    CountSpec,
    apply_counts,
    count_keys,
    lookup_counts,
    distinct_keys,
    plan_shuffle,
    store_chunks,
)
from orderflow.llm.storage import Workspace, store

# Document roles: always counted, excluded from the counts while fitting weights, or only scored.
_ROLES = _RETAINED, _DELETED, _SCORED = "retained", "deleted", "scored"
_TRAINING = "training"

# A space is safe to use as the end token because it can never be a word.
_END_TOKEN = np.uint64(xxhash.xxh3_64_intdigest(b" "))

_BUCKETS = 64

# Held-out tokens are binned by likelihood ratio, with this many bins per doubling. This bounds the
# size of the histogram used to fit the weights, regardless of corpus size.
_STEPS_PER_OCTAVE = 32
_MAX_ITERATIONS, _TOLERANCE = 1000, 1e-9

_CHUNKS_SCHEMA = """
    role string, doc_ids array<bigint>, n_tokens bigint, vocabulary binary, codes binary,
    bounds binary
"""
_SCORES_SCHEMA = """
    doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double,
    score double
"""


@dataclass(frozen=True)
class ScoredCorpus:
    """Document scores and fitted parameters. ``weights`` is indexed by ``[order - 1, bucket]``."""

    scores: DataFrame
    weights: np.ndarray
    train_tokens: int
    vocabulary_size: int


class _CountStats(NamedTuple):
    """The name of a set of n-gram counts, with its document and token totals."""

    name: str
    documents: int
    tokens: int


def score_corpus(
    documents: DataFrame, is_training: Column, order: int = 3, delete_one_in: int = 10
) -> ScoredCorpus:
    """Train on the rows where ``is_training`` is true, then score every row.

    Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Each
    output row has ``doc_id``, ``held_out`` (excluded from training), ``n_tokens``, ``n_known``
    (in-vocabulary tokens), ``score`` (log10 probability) and ``base_score`` (the same under an
    add-one unigram baseline). One in ``delete_one_in`` training texts, selected by checksum, is
    used to fit the weights. ``held_out`` rows do not affect the model.

    Null or blank text yields only the end token. A null ``is_training`` is treated as false. Null
    ids and duplicate rows are counted and scored normally. With no training rows, every token is
    unknown and all scores are 0. Empty input produces no rows.
    """
    if order < 1 or delete_one_in < 2:
        raise ValueError("order must be at least 1, and delete_one_in at least 2")
    is_deleted = crc32(sanitized_text()) % delete_one_in == 0
    role = when(is_training, when(is_deleted, _DELETED).otherwise(_RETAINED)).otherwise(
        _SCORED
    )
    texts = documents.select(doc_id(), role.alias("role"), sanitized_text())
    with Workspace() as workspace:
        chunks = store_chunks(texts.mapInArrow(_make_chunks, _CHUNKS_SCHEMA), workspace)
        retained_stats = _extent(chunks, _RETAINED, [_RETAINED])
        training_stats = _extent(chunks, _TRAINING, [_RETAINED, _DELETED])
        plan = plan_shuffle(chunks, "n_tokens")

        # Count orders sequentially so only one order's shuffle files are on disk at a time.
        responses_by_order = [
            _count_ngrams(chunks, n, plan, workspace) for n in range(1, order + 1)
        ]
        responses = reduce(DataFrame.union, responses_by_order)
        vocab_size = distinct_keys(responses_by_order[0], f"{_TRAINING}-1")

        events = workspace.store(
            _held_out_events(chunks, responses, retained_stats, order)
        )
        weights = _fit_interpolation_weights(events, order, vocab_size)
        scores = store(
            _score_chunks(chunks, responses, training_stats, weights, vocab_size)
        )
    return ScoredCorpus(scores, weights, training_stats.tokens, vocab_size)


def _make_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for role in _ROLES:
            rows = batch.filter(pc.equal(batch["role"], role))
            for row_slice in slice_by_bytes(rows["text"], CHUNK_BYTES):
                ids = rows["doc_id"][row_slice]
                words = split_words(pc.ascii_lower(rows["text"][row_slice]))
                codes = np.insert(words.codes, words.bounds[1:], len(words.vocabulary))
                yield pa.record_batch(
                    {
                        "role": [role],
                        "doc_ids": pa.ListArray.from_arrays([0, len(ids)], ids),
                        "n_tokens": [len(codes)],
                        "vocabulary": pack_arrays(
                            np.append(words.vocabulary, _END_TOKEN)
                        ),
                        "codes": pack_arrays(codes),
                        "bounds": pack_arrays(words.bounds + np.arange(len(ids) + 1)),
                    }
                )


def _hash_tokens(chunk: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a chunk's token hashes and document bounds."""
    vocabulary = unpack_arrays(chunk["vocabulary"], np.uint64)
    codes = unpack_arrays(chunk["codes"], np.int32)
    return vocabulary[0][codes[0]], unpack_arrays(chunk["bounds"], np.int64)[0]


def _hash_ngrams(order: int, chunk: pa.RecordBatch) -> np.ndarray:
    return ngram_hashes(*_hash_tokens(chunk), order)


def _extent(chunks: DataFrame, name: str, roles: Sequence[str]) -> _CountStats:
    role_chunks = chunks.where(col("role").isin(*roles))
    num_documents, num_tokens = role_chunks.agg(
        F.sum(size("doc_ids")), F.sum("n_tokens")
    ).first()
    return _CountStats(name, num_documents or 0, num_tokens or 0)


def _count_ngrams(
    chunks: DataFrame, order: int, plan: ShufflePlan, workspace: Workspace
) -> DataFrame:
    specs = [
        CountSpec(f"{_TRAINING}-{order}", counted=[_RETAINED, _DELETED], told=_ROLES),
        CountSpec(f"{_RETAINED}-{order}", counted=[_RETAINED], told=[_DELETED]),
    ]
    with Workspace() as relay_workspace:
        return workspace.store(
            count_keys(
                chunks, partial(_hash_ngrams, order), specs, plan, relay_workspace
            )
        )


def _iter_order_estimates(
    chunk: pa.Table, responses: pa.Table, stats: _CountStats, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield per-token n-gram counts, maximum-likelihood estimates and context buckets for each order.

    Every word is followed by a token, so a context's count equals that of the (n-1)-gram ending at
    the previous token. The start-of-text context occurs once per document.
    """
    hashes, bounds = _hash_tokens(chunk)
    context_counts = np.full(len(hashes), stats.tokens)
    for n in range(1, order + 1):
        ngram_counts = lookup_counts(
            ngram_hashes(hashes, bounds, n), responses, f"{stats.name}-{n}"
        )
        yield ngram_counts, ngram_counts / context_counts.clip(1), np.frexp(
            context_counts
        )[1]
        context_counts = lag_within_rows(ngram_counts, bounds, stats.documents)


def _held_out_events(
    chunks: DataFrame, responses: DataFrame, retained_stats: _CountStats, order: int
) -> DataFrame:
    """Return one row per deleted-split token, with per-order estimates and buckets from retained counts."""

    def build_events(chunk: pa.Table, chunk_responses: pa.Table) -> pa.Table:
        columns = {}
        for n, (_, estimates, buckets) in enumerate(
            _iter_order_estimates(chunk, chunk_responses, retained_stats, order)
        ):
            columns |= {f"estimate_{n}": estimates, f"bucket_{n}": buckets}
        return pa.table(columns)

    return apply_counts(
        chunks.where(col("role") == _DELETED),
        responses.where(col("tally").startswith(retained_stats.name)),
        build_events,
        ", ".join(f"estimate_{n} double, bucket_{n} int" for n in range(order)),
    )


def _fit_interpolation_weights(
    events: DataFrame, order: int, vocab_size: int
) -> np.ndarray:
    """Fit weights from the lowest order up, holding the fitted lower-order model fixed."""
    weights = []
    lower_order_prob = lit(1 / (vocab_size + 1))
    for n in range(order):
        estimate = col(f"estimate_{n}")
        bucket = col(f"bucket_{n}")
        log_ratio = (
            rint(log2(estimate / lower_order_prob) * _STEPS_PER_OCTAVE)
            / _STEPS_PER_OCTAVE
        )
        ratio = when(estimate > 0, F.pow(2.0, log_ratio)).otherwise(0.0)
        histogram = sorted(
            events.where(bucket > 0).groupBy(bucket, ratio).count().collect()
        )
        buckets, ratios, token_counts = np.array(histogram, float).reshape(-1, 3).T
        weights.append(maximise_likelihood(buckets.astype(int), ratios, token_counts))
        weight = lit(weights[-1].tolist())[bucket]
        lower_order_prob = weight * estimate + (1 - weight) * lower_order_prob
    return np.array(weights)


def maximise_likelihood(
    buckets: np.ndarray, ratios: np.ndarray, token_counts: np.ndarray
) -> np.ndarray:
    """Fit bucket weights by EM from a histogram of likelihood ratios against the lower-order model.

    A pseudocount of one per component keeps weights strictly between 0 and 1. An empty bucket uses
    the weight of the nearest non-empty bucket below it, or 0.5 if there is none. Bucket 0 holds
    unseen contexts and has a weight of 0.
    """
    totals = np.bincount(buckets, token_counts, _BUCKETS)
    weights = np.full(_BUCKETS, 0.5)
    for _ in range(_MAX_ITERATIONS):
        weighted_ratios = weights[buckets] * ratios
        expected_counts = (
            token_counts * weighted_ratios / (weighted_ratios + 1 - weights[buckets])
        )
        prev_weights = weights
        weights = (np.bincount(buckets, expected_counts, _BUCKETS) + 1) / (totals + 2)
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    weights = weights[np.maximum.accumulate(np.arange(_BUCKETS) * (totals > 0))]
    weights[0] = 0.0
    return weights


def _score_chunks(
    chunks: DataFrame,
    responses: DataFrame,
    training_stats: _CountStats,
    weights: np.ndarray,
    vocab_size: int,
) -> DataFrame:
    def score_chunk(chunk: pa.Table, chunk_responses: pa.Table) -> pa.Table:
        order_estimates = list(
            _iter_order_estimates(chunk, chunk_responses, training_stats, len(weights))
        )
        probs = 1 / (vocab_size + 1)
        for (_, estimates, buckets), bucket_weights in zip(order_estimates, weights):
            probs = (
                bucket_weights[buckets] * estimates
                + (1 - bucket_weights[buckets]) * probs
            )
        unigram_counts = order_estimates[0][0]
        bounds = unpack_arrays(chunk["bounds"], np.int64)[0]
        baseline_probs = (unigram_counts + 1) / (training_stats.tokens + vocab_size + 1)
        return pa.table(
            {
                "doc_id": chunk["doc_ids"][0].values,
                "held_out": np.full(
                    len(bounds) - 1, chunk["role"][0].as_py() == _SCORED
                ),
                "n_tokens": np.diff(bounds),
                "n_known": np.add.reduceat(
                    unigram_counts > 0, bounds[:-1], dtype=np.int64
                ),
                "base_score": np.add.reduceat(np.log10(baseline_probs), bounds[:-1]),
                "score": np.add.reduceat(np.log10(probs), bounds[:-1]),
            }
        )

    training_responses = responses.where(col("tally").startswith(training_stats.name))
    return apply_counts(chunks, training_responses, score_chunk, _SCORES_SCHEMA)
