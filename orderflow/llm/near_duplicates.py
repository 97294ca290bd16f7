"""Near-duplicate detection with MinHash.

1. Collapse all documents with identical shingle sets into a single node.
2. Generate candidate pairs with an LSH forest, and flag nodes in oversized buckets.
3. Run an exact prefix filter on the flagged nodes to recover pairs the forest may have missed.
4. Verify candidates against their full shingle sets, and compute connected components.

There are no false positives. A similar pair is missed only if it shares no bucket in any tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, min_by, struct

from orderflow.llm.arrays import pack_arrays, mix64, slice_by_bytes
from orderflow.llm.columns import (
    doc_id,
    semi_join_keys,
    anti_join_keys,
    sanitized_text,
    with_lookup_struct,
)
from orderflow.llm.lsh_forest import (
    ForestConfig,
    neighbours,
    compute_minhash_signatures,
)
from orderflow.llm.prefix_filter import (
    find_hub_pairs,
    find_cross_component_pairs,
    build_prefix_postings,
)
from orderflow.llm.shingles import packed_shingles, shingle_sets, filter_similar_pairs
from orderflow.llm.storage import Workspace, store
from orderflow.operators.graphs import connected_components

# Approximate number of edges each task merges locally, to reduce distributed iterations.
_LINKS_PER_TASK = 250_000


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    false_negative_rate: float = 1e-6,
    leaf_size: int = 6,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Documents share an edge if the Jaccard similarity of their shingle sets is at least
    ``threshold``. ``component_id`` is the smallest id in the connected component, and that document
    is kept. An edge exactly at the threshold is missed with probability at most
    ``false_negative_rate``, and one above it far less often. ``leaf_size`` only affects performance.

    A text with fewer than ``shingle_words`` words forms one shingle. Null or blank text has no
    shingles and no edges. A row with a null id is kept and has no edges or component. Rows with the
    same id are treated as one document with the edges of all their texts. Empty input returns no
    rows.
    """
    if (
        shingle_words < 1
        or leaf_size < 1
        or not (0 < threshold <= 1 and 0 < false_negative_rate < 1)
    ):
        raise ValueError(
            "sizes must be positive, and threshold and miss_chance between 0 and 1"
        )
    config = ForestConfig.for_threshold(threshold, false_negative_rate, leaf_size)
    texts = documents.select(doc_id(), sanitized_text())
    with Workspace() as workspace:
        sketches = workspace.store(_compute_sketches(texts, shingle_words, config))
        valid_sketches = sketches.where((col("size") > 0) & col("doc_id").isNotNull())
        by_shingle_set = valid_sketches.groupBy("digest", "size", "signature")
        nodes = workspace.store(
            by_shingle_set.agg(F.min("doc_id").alias("node"), count("*").alias("rows"))
        )
        duplicate_digests = nodes.where(col("rows") > 1).select("digest", "node")
        copies = with_lookup_struct(
            valid_sketches.select("doc_id", "digest"),
            "of",
            col("digest"),
            duplicate_digests,
        )
        copies = workspace.store(
            copies.select("of.node", "doc_id").toDF("src", "dst").dropna()
        )

        candidates = workspace.store(neighbours(nodes, config))
        node_shingles = workspace.store(
            _build_candidate_shingle_sets(candidates, texts, shingle_words, workspace)
        )
        exact_threshold = Fraction(threshold).limit_denominator(10**6)
        components = _find_components(
            copies, candidates, node_shingles, exact_threshold, workspace
        )
        return store(_label(sketches, components))


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per group from ``near_duplicate_groups``, preserving all columns.

    If several rows share the kept id, keep the one whose text sorts first.
    """
    groups = near_duplicate_groups(documents, shingle_words, threshold)
    id_counts = (
        groups.where(col("doc_id").isNotNull()).groupBy("doc_id", "kept").count()
    )
    affected_ids = store(id_counts.where(~col("kept") | (col("count") > 1)))
    unaffected_docs = anti_join_keys(documents, doc_id(), affected_ids.select("doc_id"))
    duplicate_ids = affected_ids.where("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return unaffected_docs
    first_row = min_by(struct("*"), sanitized_text()).alias("row")
    deduplicated = (
        semi_join_keys(documents, doc_id(), duplicate_ids)
        .groupBy(doc_id())
        .agg(first_row)
    )
    return unaffected_docs.union(deduplicated.select("row.*"))


def _compute_sketches(
    texts: DataFrame, shingle_words: int, config: ForestConfig
) -> DataFrame:
    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                shingles, bounds = shingle_sets(batch["text"][row_slice], shingle_words)
                signatures = compute_minhash_signatures(shingles, bounds, config)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "size": np.diff(bounds),
                        "digest": [
                            *map(
                                xxhash.xxh3_128_digest, np.split(shingles, bounds[1:-1])
                            )
                        ],
                        "signature": pack_arrays(
                            signatures.ravel(),
                            np.arange(len(bounds)) * signatures.shape[1],
                        ),
                    }
                )

    return texts.mapInArrow(
        sketch_partition, "doc_id bigint, size bigint, digest binary, signature binary"
    )


def _build_candidate_shingle_sets(
    pairs: DataFrame, texts: DataFrame, shingle_words: int, workspace: Workspace
) -> DataFrame:
    """Build full shingle sets for only the nodes that appear in a candidate pair."""
    candidate_nodes = workspace.store(
        pairs.select(explode(array("src", "dst")).alias("node")).distinct()
    )
    shingles = packed_shingles(col("text"), shingle_words).alias("shingles")
    candidate_texts = semi_join_keys(texts, col("doc_id"), candidate_nodes).distinct()
    return candidate_texts.select(col("doc_id").alias("node"), shingles)


def _find_components(
    copies: DataFrame,
    candidates: DataFrame,
    node_shingles: DataFrame,
    threshold: Fraction,
    workspace: Workspace,
) -> DataFrame:
    """Verify candidate pairs and return the ``component`` of each ``node`` that has an edge."""
    in_oversized_bucket = col("src") == col("dst")
    flagged_nodes = candidates.where(in_oversized_bucket).select(
        col("src").alias("node")
    )
    postings = build_prefix_postings(
        node_shingles.join(flagged_nodes, "node", "left_semi"), threshold, workspace
    )
    initial_pairs = workspace.store(
        candidates.where(~in_oversized_bucket)
        .union(find_hub_pairs(postings))
        .distinct()
    )
    edges = copies.union(
        workspace.store(filter_similar_pairs(initial_pairs, node_shingles, threshold))
    )
    components = connected_components(edges, _propose_local_roots)

    new_pairs = find_cross_component_pairs(postings, components, workspace).join(
        initial_pairs, ["src", "dst"], "left_anti"
    )
    new_edges = workspace.store(
        filter_similar_pairs(workspace.store(new_pairs), node_shingles, threshold)
    )
    return (
        components
        if new_edges.isEmpty()
        else connected_components(new_edges.union(components), _propose_local_roots)
    )


def _propose_local_roots(links: DataFrame, seed: int) -> DataFrame:
    """Propose a root for each node: the lowest-hash node in its task-local component."""

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_edges = [], 0
        for batch in batches:
            if num_edges >= _LINKS_PER_TASK:
                yield _union_find(pa.Table.from_batches(buffer), seed)
                buffer, num_edges = [], 0
            buffer.append(batch)
            num_edges += len(batch)
        if num_edges:
            yield _union_find(pa.Table.from_batches(buffer), seed)

    coalesced_edges = links.coalesce(math.ceil(links.count() / _LINKS_PER_TASK))
    return coalesced_edges.mapInArrow(
        find_roots, "node bigint, component bigint, draw bigint"
    )


def _union_find(links: pa.Table, seed: int) -> pa.RecordBatch:
    """Run union-find with path compression, rooting each component at its lowest-hash node."""
    ids = np.stack([column.to_numpy() for column in links.columns])
    hashes = mix64(mix64(ids.view(np.uint64)) + np.uint64(seed)).view(np.int64)
    unique_hashes, first_indices, endpoints = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = ids.ravel()[first_indices]
    roots = np.arange(len(unique_hashes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return pa.record_batch(
        {"node": nodes, "component": nodes[roots], "draw": unique_hashes[roots]}
    )


def _label(sketches: DataFrame, components: DataFrame) -> DataFrame:
    min_nodes = components.groupBy("component").agg(F.min("node").alias("least"))
    labels = with_lookup_struct(
        components, "group", col("component"), min_nodes
    ).select("node", "group.least")
    labelled_docs = with_lookup_struct(
        sketches.select("doc_id", "size"), "label", col("doc_id"), labels
    )
    component_id = coalesce("label.least", "doc_id")
    return labelled_docs.select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        col("doc_id").eqNullSafe(component_id).alias("kept"),
    )
