"""Candidate pair generation with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree reads the MinHash signature from a different offset and is represented as sorted rows.
Documents that share a prefix form a contiguous bucket, and those with the longest common prefix
are adjacent. The rows are range-partitioned, so no bucket has to fit in a single task.

Buckets start with a prefix of ``min_depth`` values. A bucket larger than ``leaf_size`` is oversized
and is split by extending the prefix one value at a time. Splitting can separate similar documents,
so documents in oversized buckets are also flagged for an exact search among themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, concat, explode, lit, substring

from orderflow.llm.arrays import mix64, unpack_arrays

_VALUE_BYTES = 2


class ForestConfig(NamedTuple):
    """LSH forest parameters for a given Jaccard similarity ``threshold``."""

    threshold: float
    trees: int
    min_depth: int
    max_depth: int
    leaf_size: int

    @classmethod
    def for_threshold(
        cls, threshold: float, false_negative_rate: float, leaf_size: int
    ) -> ForestConfig:
        """Size the forest to miss a pair at the threshold at no more than ``false_negative_rate``.

        ``min_depth`` is the longest prefix on which such a pair collides in at least 40% of trees.
        """
        similarity = min(threshold, 0.9)
        depth = max(1, math.floor(math.log(0.4, similarity)))
        num_trees = max(
            3, math.ceil(math.log(false_negative_rate, 1 - similarity**depth))
        )
        return cls(threshold, num_trees, depth, 3 * depth, leaf_size)


def compute_minhash_signatures(
    shingles: np.ndarray, bounds: np.ndarray, config: ForestConfig
) -> np.ndarray:
    """Compute one row of 16-bit MinHash values per set. Rows for empty sets are not meaningful."""
    num_hashes = config.trees * config.min_depth
    multipliers = (
        mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    hashes = mix64(shingles).astype(np.uint32)
    is_nonempty = np.diff(bounds) > 0
    min_hashes = np.zeros((len(is_nonempty), num_hashes), np.uint64)
    for column, multiplier in enumerate(multipliers):
        min_hashes[is_nonempty, column] = np.minimum.reduceat(
            hashes * multiplier, bounds[:-1][is_nonempty]
        )
    return mix64(min_hashes).astype(np.uint16)


def neighbours(nodes: DataFrame, config: ForestConfig) -> DataFrame:
    """Return candidate pairs (``src``, ``dst``) from rows of ``node``, set ``size`` and ``signature``.

    A node in an oversized bucket is flagged by also pairing it with itself.
    """
    doubled_signature = concat("signature", "signature")
    width = config.max_depth * _VALUE_BYTES
    labels = [
        concat(
            lit(tree.to_bytes(_VALUE_BYTES)),
            substring(
                doubled_signature, tree * config.min_depth * _VALUE_BYTES + 1, width
            ),
        )
        for tree in range(config.trees)
    ]
    entries = nodes.select("node", "size", explode(array(*labels)).alias("label"))
    sorted_entries = entries.repartitionByRange("label", "node").sortWithinPartitions(
        "label", "node"
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _scan_sorted_partition(batches, config)

    return sorted_entries.mapInArrow(
        scan_partition, "src bigint, dst bigint"
    ).distinct()


def _scan_sorted_partition(
    batches: Iterator[pa.RecordBatch], config: ForestConfig
) -> Iterator[pa.RecordBatch]:
    """Yield candidate pairs from one sorted range partition.

    The first and last buckets are treated as oversized because they may span partitions. Enough of
    each batch's last bucket is carried into the next batch to either process the bucket in full or
    detect that it is oversized.
    """
    carryover, in_first_bucket = None, True
    for batch in batches:
        rows = batch if carryover is None else pa.concat_batches([carryover, batch])
        nodes = rows["node"].to_numpy()
        prefix_lengths = _common_prefix_lengths(rows["label"])
        bucket_ids, bucket_sizes = _regions(prefix_lengths, config.min_depth)
        is_oversized = (bucket_sizes > config.leaf_size) | (
            (bucket_ids == bucket_ids[0]) & in_first_bucket
        )
        yield _make_pair_batch(nodes[is_oversized], nodes[is_oversized])

        left, right = _neighbouring_rows(prefix_lengths, config)
        min_sizes, max_sizes = np.sort(
            rows["size"].to_numpy()[np.stack([left, right])], axis=0
        )
        passes_size_filter = min_sizes + 1 > max_sizes * config.threshold
        yield _make_pair_batch(
            nodes[left[passes_size_filter]], nodes[right[passes_size_filter]]
        )
        carryover = rows[-min(bucket_sizes[-1], config.leaf_size + 1) :]
        in_first_bucket &= bucket_ids[-1] == bucket_ids[0]
    if carryover is not None:
        yield _make_pair_batch(
            carryover["node"].to_numpy(), carryover["node"].to_numpy()
        )


def _common_prefix_lengths(labels: pa.Array) -> np.ndarray:
    """Return each label's common prefix length with the previous label, or -1 if their trees differ."""
    values = unpack_arrays(labels, np.uint16)[0].reshape(len(labels), -1)
    prefix_matches = np.logical_and.accumulate(values[1:] == values[:-1], axis=1)
    return np.concatenate(([0], prefix_matches.sum(axis=1))) - 1


def _regions(prefix_lengths: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's bucket id and bucket size at the given depth."""
    bucket_ids = np.cumsum(prefix_lengths < depth)
    return bucket_ids, np.bincount(bucket_ids)[bucket_ids]


def _neighbouring_rows(
    prefix_lengths: np.ndarray, config: ForestConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs for adjacent rows in each leaf, and all pairs in non-oversized buckets."""
    depths = np.full(len(prefix_lengths), config.min_depth)
    for depth in range(config.min_depth, config.max_depth):
        depths += _regions(prefix_lengths, depth)[1] > config.leaf_size
    right_indices = [np.flatnonzero(prefix_lengths >= depths)]

    bucket_ids, _ = _regions(prefix_lengths, config.min_depth)
    for step in range(2, config.leaf_size):
        in_same_leaf = (bucket_ids[step:] == bucket_ids[:-step]) & (
            depths[step:] == config.min_depth
        )
        right_indices.append(np.flatnonzero(in_same_leaf) + step)
    left_indices = [indices - step for step, indices in enumerate(right_indices, 1)]
    return np.concatenate(left_indices), np.concatenate(right_indices)


def _make_pair_batch(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"src": np.minimum(left, right), "dst": np.maximum(left, right)}
    )
