"""Exact prefix filtering to find the edges that connect sets in oversized LSH buckets.

With shingles sorted by ascending frequency, two similar sets must share a shingle in their
prefixes, and the position of the first shared shingle bounds the size of the other set (Xiao et
al., 2008). Widely quoted passages generate no candidates, because each document's rarer shingles
sort first.

Only connectivity matters, so near duplicates need no all-pairs comparison. Each set is first
compared with the hub (most central set) of each prefix shingle. After that, only pairs that span
different components need to be checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from orderflow.llm.arrays import (
    bounds_to_row_indices,
    pack_arrays,
    slice_by_bytes,
    unpack_arrays,
)
from orderflow.llm.columns import with_lookup_struct
from orderflow.llm.key_counts import (
    CHUNK_BYTES,
    CountSpec,
    apply_counts,
    count_keys,
    lookup_counts,
    plan_shuffle,
    store_chunks,
)
from orderflow.llm.storage import Workspace
from orderflow.operators.joins import join_lookup

_FREQUENCY_SPEC = CountSpec("frequency", counted=["set"], told=["set"])
_CHUNKS_SCHEMA = (
    "role string, n_shingles bigint, nodes binary, shingles binary, bounds binary"
)
_POSTINGS_SCHEMA = "shingle bigint, node bigint, size bigint, reach bigint"

# Each shingle's postings are salted into buckets of roughly this size to limit join skew.
_CELL_SIZE = 64


def build_prefix_postings(
    node_shingles: DataFrame, threshold: Fraction, workspace: Workspace
) -> DataFrame:
    """Return one row per ``node`` and prefix ``shingle`` that could produce a match.

    ``reach`` is the maximum size of a matching set, ``hub`` is the shingle's most central node, and
    ``cells`` is the number of salt buckets for its postings.
    """

    def extract_chunk_prefixes(chunk: pa.Table, counts: pa.Table) -> pa.Table:
        return _extract_prefixes(chunk, counts, threshold)

    chunks = store_chunks(
        node_shingles.mapInArrow(_make_chunks, _CHUNKS_SCHEMA), workspace
    )
    shuffle_plan = plan_shuffle(chunks, "n_shingles")
    frequencies = count_keys(
        chunks, _unpack_shingles, [_FREQUENCY_SPEC], shuffle_plan, workspace
    )
    postings = workspace.store(
        apply_counts(chunks, frequencies, extract_chunk_prefixes, _POSTINGS_SCHEMA)
    )

    size = col("size")
    max_match_size = col("reach")
    shingle_stats = postings.groupBy("shingle").agg(
        F.min(size).alias("least_size"),
        F.max(max_match_size).alias("most_reach"),
        F.max(struct(max_match_size - size, "node"))["node"].alias("hub"),
        count("*").alias("length"),
    )
    joined = join_lookup(postings, shingle_stats.where(col("length") > 1), ["shingle"])
    filtered_postings = joined.where(
        (max_match_size >= col("least_size")) & (size <= col("most_reach"))
    )
    num_salts = ceil(col("length") / _CELL_SIZE).alias("cells")
    return workspace.store(
        filtered_postings.select(*postings.columns, "hub", num_salts)
    )


def find_hub_pairs(postings: DataFrame) -> DataFrame:
    """Pair each node with the hubs of its shingles. The result may contain duplicates."""
    return _select_ordered_pairs(
        postings.where(col("node") != col("hub")), col("node"), col("hub")
    )


def find_cross_component_pairs(
    postings: DataFrame, components: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return all candidate pairs whose nodes belong to different components.

    At least one node of such a pair is outside the component of the shingle's hub, so only those
    nodes are used to probe the postings.
    """
    for column in ("node", "hub"):
        postings = with_lookup_struct(
            postings, "entry", col(column), components.select("node", "component")
        )
        postings = postings.withColumn(
            f"{column}_group", coalesce("entry.component", column)
        )
    postings = workspace.store(postings.drop("entry"))

    posting = struct("node", "size", "reach", "node_group")
    all_salts = explode(sequence(lit(0), col("cells") - 1))
    salt = pmod(xxhash64("node"), col("cells"))
    outside_hub_component = postings.where(col("node_group") != col("hub_group"))
    probes = outside_hub_component.select(
        "shingle", all_salts.alias("cell"), posting.alias("a")
    )
    salted_postings = postings.select("shingle", salt.alias("cell"), posting.alias("b"))
    a, b = col("a"), col("b")
    passes_size_filter = (a["size"] <= b["reach"]) & (b["size"] <= a["reach"])
    joined = salted_postings.join(probes, ["shingle", "cell"])
    cross_component_pairs = joined.where(
        passes_size_filter & (a["node_group"] != b["node_group"])
    )
    return _select_ordered_pairs(cross_component_pairs, a["node"], b["node"]).distinct()


def _select_ordered_pairs(df: DataFrame, left: Column, right: Column) -> DataFrame:
    return df.select(
        least(left, right).alias("src"), greatest(left, right).alias("dst")
    )


def _make_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["shingles"], CHUNK_BYTES):
            shingles, bounds = unpack_arrays(batch["shingles"][row_slice], np.uint64)
            yield pa.record_batch(
                {
                    "role": _FREQUENCY_SPEC.counted,
                    "n_shingles": [len(shingles)],
                    "nodes": pack_arrays(batch["node"][row_slice].to_numpy()),
                    "shingles": pack_arrays(shingles),
                    "bounds": pack_arrays(bounds),
                }
            )


def _unpack_shingles(chunk: pa.Table | pa.RecordBatch) -> np.ndarray:
    return unpack_arrays(chunk["shingles"], np.uint64)[0]


def _extract_prefixes(
    chunk: pa.Table, counts: pa.Table, threshold: Fraction
) -> pa.Table:
    shingles, (bounds, _) = _unpack_shingles(chunk), unpack_arrays(
        chunk["bounds"], np.int64
    )
    frequencies = lookup_counts(shingles, counts, _FREQUENCY_SPEC.name)
    row_indices = bounds_to_row_indices(bounds)
    # Each set is already sorted by hash, so this stable sort breaks ties consistently across sets.
    frequency_order = np.lexsort((frequencies, row_indices))
    sizes = np.diff(bounds)[row_indices]
    suffix_lengths = bounds[row_indices + 1] - np.arange(len(row_indices))
    numerator, denominator = threshold.as_integer_ratio()
    is_candidate = (suffix_lengths * denominator >= sizes * numerator) & (
        frequencies[frequency_order] > 1
    )
    return pa.table(
        {
            "shingle": shingles[frequency_order].view(np.int64),
            "node": unpack_arrays(chunk["nodes"], np.int64)[0][row_indices],
            "size": sizes,
            "reach": suffix_lengths * (numerator + denominator) // numerator - sizes,
        }
    ).filter(is_candidate)
