"""A k-nearest-neighbours document quality classifier using latent semantic analysis.

Each text has three feature groups: hashed words, character-class trigrams and gaps between
repeated words. The latent space is fitted with a truncated SVD of the labelled texts' term
vectors. The labelled vectors are broadcast, and documents are compared with all of them in
blocks, so scoring requires no shuffle.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from orderflow.llm.arrays import (
    bounds_to_row_indices,
    pack_arrays,
    lag_within_rows,
    mix64,
    slice_by_bytes,
    split_words,
    unpack_arrays,
)
from orderflow.llm.columns import doc_id, sanitized_text

# Other ASCII characters map to class 0, and non-ASCII bytes to class 7.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:'\"",
)
_ASCII_CLASS = [
    next((i for i, c in enumerate(_CHAR_CLASSES, 1) if chr(b) in c), 0)
    for b in range(128)
]
_CLASS_OF_BYTE = np.array(_ASCII_CLASS + [7] * 128, np.uint16)
_WORD_TERMS = 512
_SHAPE_TERMS = 8**3
_GAP_TERMS = 32
_NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + _GAP_TERMS

_BLOCK_ROWS = 64

# Differences below this are treated as floating-point error.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class QualityModel:
    """The ``centre`` and ``axes`` of the latent space, with L2-normalised examples and their labels."""

    centre: np.ndarray
    axes: np.ndarray
    examples: np.ndarray
    labels: np.ndarray


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    dimensions: int = 48,
) -> QualityModel:
    """Fit a model on document texts and their ``labels`` (``doc_id`` and a ``quality`` of 0 or 1).

    At most ``max_examples`` documents are sampled by id hash. This bounds memory per example to
    about 4 kB for fitting and 8 bytes per dimension for the broadcast.

    Labels that are null, have no matching document or refer to a text without words are ignored.
    Multiple labels for an id are averaged, and only one text is used for a duplicate id.
    """
    if max_examples < 1 or dimensions < 1:
        raise ValueError("max_examples and dimensions must be positive")
    labels_by_id = labels.where(col("quality").isNotNull()).groupBy(doc_id())
    sampled_labels = (
        labels_by_id.agg(avg(col("quality").cast("double")).alias("label"))
        .join(documents.select(doc_id()).distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )

    @arrow_udf("binary")
    def vectorize(texts: pa.Array) -> pa.Array:
        vectors = np.vstack(
            [term_vectors(texts[row_slice]) for row_slice in slice_by_bytes(texts)]
        )
        return pack_arrays(vectors.ravel(), np.arange(len(texts) + 1) * _NUM_TERMS)

    labelled_docs = documents.select(doc_id(), "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    deduplicated = labelled_docs.groupBy("doc_id", "label").agg(
        F.max(sanitized_text()).alias("text")
    )
    table = deduplicated.select(
        "doc_id", "label", vectorize("text").alias("terms")
    ).toArrow()
    vectors = unpack_arrays(table["terms"], np.float32)[0].reshape(-1, _NUM_TERMS)
    train_indices = np.argsort(table["doc_id"].to_numpy())
    train_indices = train_indices[vectors.any(axis=1)[train_indices]]
    return _fit_latent_space(
        vectors[train_indices], table["label"].to_numpy()[train_indices], dimensions
    )


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    neighbours: int = 15,
    column: str = "score",
) -> DataFrame:
    """Add a score from 0 to 1: the mean label of the nearest examples, weighted by cosine similarity.

    The score depends only on the full text, so null ids and duplicate rows have no effect. Examples
    tied with the k-th neighbour are included. Null or blank text scores 0. Other texts get the mean
    label if no example has positive similarity, or 1 if the model has no examples. Empty input
    returns no rows.
    """
    if neighbours < 1:
        raise ValueError("neighbours must be positive")
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        local_model = QualityModel(**broadcast_model.value)
        scores = []
        for row_slice in slice_by_bytes(texts):
            vectors = term_vectors(texts[row_slice])
            for block in np.split(
                vectors, range(_BLOCK_ROWS, len(vectors), _BLOCK_ROWS)
            ):
                scores.append(
                    _predict_knn(block, local_model, neighbours) * block.any(axis=1)
                )
        return pa.array(np.concatenate(scores))

    return documents.withColumn(column, score(sanitized_text()))


def term_vectors(texts: pa.Array) -> np.ndarray:
    """Return square roots of relative term frequencies per feature group, or zeros if a text has no words."""
    words = split_words(pc.ascii_lower(texts))
    hashes = words.hashes()
    word_row_indices = bounds_to_row_indices(words.bounds)
    text_bytes, byte_bounds = unpack_arrays(texts, np.uint8)
    class_ngrams = char_classes = _CLASS_OF_BYTE[text_bytes]
    for _ in range(2):
        class_ngrams = lag_within_rows(class_ngrams, byte_bounds, 0) * 8 + char_classes

    def compute_sqrt_tf(
        row_indices: np.ndarray, terms: np.ndarray, num_terms: int
    ) -> np.ndarray:
        counts = np.bincount(
            row_indices * num_terms + terms, minlength=len(texts) * num_terms
        ).reshape(-1, num_terms)
        return np.sqrt(
            counts / counts.sum(axis=1, keepdims=True).clip(1), dtype=np.float32
        )

    feature_groups = (
        compute_sqrt_tf(
            word_row_indices, (hashes % _WORD_TERMS).astype(int), _WORD_TERMS
        ),
        compute_sqrt_tf(bounds_to_row_indices(byte_bounds), class_ngrams, _SHAPE_TERMS),
        compute_sqrt_tf(
            word_row_indices, _gap_terms(hashes, word_row_indices), _GAP_TERMS
        ),
    )
    return np.hstack(feature_groups) * (np.diff(words.bounds) > 0)[:, None]


def _gap_terms(hashes: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Return the bit length of each word's distance to its previous occurrence in the text, or 0."""
    position_bits = len(hashes).bit_length()
    word_keys = mix64(hashes + row_indices.astype(np.uint64)) << position_bits
    sorted_keys = np.sort(word_keys | np.arange(len(hashes), dtype=np.uint64))
    positions = (sorted_keys & ((1 << position_bits) - 1)).astype(int)
    gaps = np.zeros(len(hashes))
    gaps[positions[1:]] = np.diff(positions) * (
        np.diff(sorted_keys >> position_bits) == 0
    )
    return np.frexp(gaps)[1]


def _fit_latent_space(
    vectors: np.ndarray, labels: np.ndarray, dimensions: int
) -> QualityModel:
    centre = vectors.sum(axis=0, dtype=float) / max(1, len(vectors))
    centred = vectors - centre
    variances, axes = np.linalg.eigh(centred.T @ centred)
    axes = np.ascontiguousarray(axes[:, variances > _TOLERANCE][:, -dimensions:])
    return QualityModel(centre, axes, _l2_normalize(centred @ axes), labels)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(_TOLERANCE)


def _predict_knn(
    vectors: np.ndarray, model: QualityModel, neighbours: int
) -> np.ndarray:
    if not len(model.labels):
        return np.ones(len(vectors))
    similarities = (
        _l2_normalize((vectors - model.centre) @ model.axes) @ model.examples.T
    )
    kth_index = -min(neighbours, len(model.labels))
    min_similarity = (
        np.partition(similarities, kth_index, axis=1)[:, [kth_index]] - _TOLERANCE
    )
    row_indices, neighbour_indices = np.nonzero(
        similarities >= min_similarity.clip(_TOLERANCE)
    )
    weights = similarities[row_indices, neighbour_indices]
    total_weight = np.bincount(row_indices, weights, len(vectors))
    weighted_sum = np.bincount(
        row_indices, weights * model.labels[neighbour_indices], len(vectors)
    )
    return np.where(
        total_weight > 0,
        weighted_sum / total_weight.clip(_TOLERANCE),
        model.labels.mean(),
    ).round(9)
