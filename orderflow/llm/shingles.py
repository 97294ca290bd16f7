"""Word shingling and exact Jaccard similarity checks."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from orderflow.llm.arrays import (
    sizes_to_bounds,
    ngram_hashes,
    pack_arrays,
    runs,
    slice_by_bytes,
    split_words,
)
from orderflow.operators.joins import find_hot_keys, can_broadcast, salted_join


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    ``shingle_words`` words yields one shingle, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    ngrams = ngram_hashes(words.hashes(), words.bounds, shingle_words)
    sets = []
    for start, stop in pairwise(words.bounds.tolist()):
        sorted_hashes = np.sort(
            ngrams[start:stop][min(shingle_words, stop - start) - 1 :]
        )
        sets.append(sorted_hashes[runs(sorted_hashes)[:-1]])
    return np.concatenate(sets), sizes_to_bounds([len(shingles) for shingles in sets])


def packed_shingles(text: Column, shingle_words: int) -> Column:
    """Return the text's shingle set as binary, using eight bytes per shingle."""

    @arrow_udf("binary")
    def encode_shingles(texts: pa.Array) -> pa.Array:
        chunk_sets = (
            shingle_sets(texts[chunk], shingle_words) for chunk in slice_by_bytes(texts)
        )
        return pa.concat_arrays([pack_arrays(*sets) for sets in chunk_sets])

    return encode_shingles(text)


def filter_similar_pairs(
    pairs: DataFrame, shingles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Filter materialized ``pairs`` (``src``, ``dst``) by exact Jaccard similarity >= ``threshold``.

    ``shingles`` holds the packed shingle set of each ``node``. Hot keys are salted to reduce skew.
    """

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mask = [
                _is_similar(*pair, threshold) for pair in zip(batch["a"], batch["b"])
            ]
            yield batch.select(["src", "dst"]).filter(pa.array(mask, pa.bool_()))

    joined = pairs
    for join_key, alias in (("src", "a"), ("dst", "b")):
        lookup = shingles.select(
            col("node").alias(join_key), col("shingles").alias(alias)
        )
        hot_keys = [] if can_broadcast(shingles) else find_hot_keys(pairs, [join_key])
        joined = salted_join(joined, lookup, [join_key], hot_keys)
    return joined.mapInArrow(verify_pairs, "src bigint, dst bigint")


def _is_similar(left: pa.Scalar, right: pa.Scalar, threshold: Fraction) -> bool:
    a, b = (np.frombuffer(packed.as_buffer(), np.uint64) for packed in (left, right))
    overlap = len(np.intersect1d(a, b, assume_unique=True))
    return (
        overlap * threshold.denominator
        >= (len(a) + len(b) - overlap) * threshold.numerator
    )
