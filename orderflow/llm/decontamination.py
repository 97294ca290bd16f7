"""Detect benchmark contamination in documents using SimHash.

A window of roughly an item's length slides over each document one word at a time, and its
fingerprint is looked up in an index of item fingerprints. Matches within the Hamming radius are
candidates, which are verified by aligning the item with the passage and computing the exact
weighted shingle overlap. Only verified matches flag a document.

Matching ignores case and punctuation. Verbatim copies are always detected because their
fingerprints are identical. Edited copies are detected if any fingerprint stays within the radius.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    log1p,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from orderflow.llm.arrays import (
    sizes_to_bounds,
    ngram_hashes,
    pack_arrays,
    slice_by_bytes,
    split_words,
    unpack_arrays,
)
from orderflow.llm.columns import (
    doc_id,
    document_hash,
    anti_join_keys,
    sanitized_text,
    with_lookup_struct,
)
from orderflow.llm.simhash import MAX_WEIGHT, HammingIndex, WindowHasher
from orderflow.llm.storage import Workspace, store
from orderflow.operators.joins import join_lookup

_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7F\pL\pN\pM]"
_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)

# Words of up to this many bytes tend to be common, so they get a low fingerprint weight.
_SHORT_WORD_LENGTH = 3

# Window positions fingerprinted per block, sized so that their counters fit in the CPU cache.
_STRIDE = 1 << 12

# Memory overhead of one item in the Hamming index, as an equivalent number of words.
_ITEM_OVERHEAD_WORDS = 600

_ITEMS_SCHEMA = (
    "item bigint, item_id bigint, hashes binary, weights binary, shingles array<bigint>"
)
_LEAKS_SCHEMA = "doc_id bigint, document bigint, item_id bigint, similarity double, start_word bigint"


class LeakSearchConfig(NamedTuple):
    """Match thresholds and search parameters for leak detection.

    An item has leaked if a passage contains at least ``min_similarity`` of its total shingle
    weight. Shingles are IDF-weighted, so instructions shared by many items contribute little.
    Window sizes grow by a factor of ``size_step``, and each item uses the largest size that does
    not exceed its length. A step of 1 uses each item's exact length. At most about
    ``words_per_pass`` benchmark words (roughly 30 bytes each) are broadcast at once, so larger
    benchmarks need multiple passes over the documents.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 11
    size_step: float = 1.25
    words_per_pass: int = 5_000_000


class _BenchmarkItem(NamedTuple):
    item_id: int | None
    hashes: np.ndarray
    weights: np.ndarray
    shingles: np.ndarray
    shingle_weights: np.ndarray


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) found in it.

    The output has ``doc_id``, ``document`` (a hash of the id and text), ``item_id``, and the
    ``similarity`` and ``start_word`` of the best-matching passage. Ties go to the first passage.

    Null and blank texts never match. Items that are null or shorter than a shingle are ignored to
    avoid chance matches. Null ids on either side are preserved. Duplicate items count once, while
    duplicate documents are each reported. The result is empty if either input is empty.
    """
    if (
        config.shingle_words < 1
        or config.radius < 0
        or not 0 < config.min_similarity <= 1
    ):
        raise ValueError(f"{config} is out of range")
    texts = documents.select(
        doc_id(), document_hash().alias("document"), sanitized_text()
    )
    with Workspace() as workspace:
        items = workspace.store(
            _build_weighted_items(benchmark, config.shingle_words, workspace)
        )
        size_in_words = (
            items.agg(F.sum(octet_length("weights") + _ITEM_OVERHEAD_WORDS)).first()[0]
            or 1
        )
        num_passes = math.ceil(size_in_words / config.words_per_pass)
        partitions = (
            items.where(pmod("item", lit(num_passes)) == i) for i in range(num_passes)
        )
        return reduce(
            DataFrame.union,
            [_scan(texts, partition, config) for partition in partitions],
        )


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and leaked item count (``n_items``).

    ``item_id``, ``similarity`` and ``start_word`` describe the best match from ``find_leaks``.
    Clean documents have a similarity of 0.
    """
    ranked_leak = struct(-col("similarity"), "start_word", "item_id", "similarity")
    leaks_by_document = (
        find_leaks(documents, benchmark, config).distinct().groupBy("document")
    )
    best_matches = leaks_by_document.agg(
        count("*").alias("n_items"), F.min(ranked_leak).alias("leak")
    )
    document_keys = documents.select(doc_id(), document_hash().alias("document"))
    return with_lookup_struct(
        document_keys, "found", col("document"), best_matches
    ).select(
        "doc_id",
        col("found").isNotNull().alias("contaminated"),
        zeroifnull("found.n_items").alias("n_items"),
        "found.leak.item_id",
        zeroifnull("found.leak.similarity").alias("similarity"),
        "found.leak.start_word",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Drop the documents matched by ``find_leaks``, preserving all input columns."""
    leaks = find_leaks(documents, benchmark, config)
    return anti_join_keys(
        documents, document_hash(), leaks.select("document").distinct()
    )


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize the texts and return word hashes, fingerprint weights and per-text bounds."""
    lowered = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION_PATTERN, " "
    )
    text_bytes, bounds = unpack_arrays(lowered, np.uint8)
    words = split_words(
        pack_arrays(_PUNCTUATION_TO_SPACE[text_bytes], bounds).view(pa.string())
    )
    weights = np.where(words.lengths > _SHORT_WORD_LENGTH, MAX_WEIGHT, 1).astype(
        np.uint8
    )
    return words.hashes(), weights[words.codes], words.bounds


def _hash_shingles(hashes: np.ndarray, shingle_words: int) -> np.ndarray:
    ngrams = ngram_hashes(hashes, np.array([0, len(hashes)]), shingle_words)
    return ngrams[shingle_words - 1 :].view(np.int64)


def _build_weighted_items(
    benchmark: DataFrame, shingle_words: int, workspace: Workspace
) -> DataFrame:
    """Return each item's hashed words and shingles, with shingle IDF over the whole benchmark."""

    def tokenize_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                hashes, weights, bounds = _words(batch["text"][row_slice])
                hashes_per_item = np.split(hashes, bounds[1:-1])
                shingle_sets = [
                    np.unique(_hash_shingles(words, shingle_words))
                    for words in hashes_per_item
                ]
                set_bounds = sizes_to_bounds(
                    [len(shingles) for shingles in shingle_sets]
                )
                yield pa.record_batch(
                    {
                        "item": batch["item"][row_slice],
                        "item_id": batch["item_id"][row_slice],
                        "hashes": pack_arrays(hashes, bounds),
                        "weights": pack_arrays(weights, bounds),
                        "shingles": pa.ListArray.from_arrays(
                            set_bounds, np.concatenate(shingle_sets)
                        ),
                    }
                )

    texts = benchmark.select(col("item_id").cast("bigint"), sanitized_text()).distinct()
    items = texts.withColumn("item", xxhash64("item_id", "text")).mapInArrow(
        tokenize_items, _ITEMS_SCHEMA
    )
    items = workspace.store(items.where(F.size("shingles") > 0))
    item_shingles = items.select("item", explode("shingles").alias("shingle"))
    idf = item_shingles.groupBy("shingle").agg(
        log1p(items.count() / count("*")).alias("weight")
    )
    sorted_shingles = sort_array(collect_list(struct("shingle", "weight"))).alias(
        "listed"
    )
    weighted_shingles = (
        join_lookup(item_shingles, idf, ["shingle"])
        .groupBy("item")
        .agg(sorted_shingles)
    )
    return items.join(weighted_shingles, "item").select(
        "item", "item_id", "hashes", "weights", "listed.shingle", "listed.weight"
    )


def _scan(texts: DataFrame, items: DataFrame, config: LeakSearchConfig) -> DataFrame:
    broadcast_items = texts.sparkSession.sparkContext.broadcast(items.toArrow())

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _LeakMatcher(broadcast_items.value, config)
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                if leaks := list(matcher.leaks(batch["text"][row_slice])):
                    rows, item_ids, similarities, starts = zip(*leaks)
                    ids = (
                        batch[row_slice].select(["doc_id", "document"]).take(list(rows))
                    )
                    yield pa.record_batch(
                        [
                            *ids.columns,
                            pa.array(item_ids, pa.int64()),
                            similarities,
                            starts,
                        ],
                        [*ids.column_names, "item_id", "similarity", "start_word"],
                    )

    matches = store(texts.mapInArrow(scan_partition, _LEAKS_SCHEMA))
    broadcast_items.unpersist()
    return matches


class _LeakMatcher:
    """Match texts against each item's start, middle and end fingerprints, indexed by window size."""

    def __init__(self, items: pa.Table, config: LeakSearchConfig):
        self._search = config
        self._items = [
            _BenchmarkItem(
                item_id.as_py(),
                np.frombuffer(hashes.as_buffer(), np.uint64),
                np.frombuffer(weights.as_buffer(), np.uint8),
                shingles.values.to_numpy(),
                shingle_weights.values.to_numpy(),
            )
            for _, item_id, hashes, weights, shingles, shingle_weights in zip(
                *items.columns
            )
        ]
        self._windows = defaultdict(list)
        fingerprints = defaultdict(list)
        for item_idx, item in enumerate(self._items):
            size = self._window_size(len(item.hashes))
            offsets = np.unique(np.linspace(0, len(item.hashes) - size, 3, dtype=int))
            self._windows[size] += [(item_idx, offset) for offset in offsets.tolist()]
            hasher = WindowHasher(item.hashes, item.weights, size)
            fingerprints[size].append(hasher.fingerprints(offsets, offsets + size))
        self._indexes = {
            size: HammingIndex(np.concatenate(item_fingerprints), config.radius)
            for size, item_fingerprints in fingerprints.items()
        }

    def leaks(self, texts: pa.Array) -> Iterator[tuple[int, int | None, float, int]]:
        """Yield (row index, item id, similarity, start word) for the best passage of each leak."""
        hashes, weights, bounds = _words(texts)
        candidate_starts = defaultdict(set)
        for row, item, start in self._candidates(hashes, weights, bounds):
            candidate_starts[row, item].add(start)
        for (row, item_idx), starts in candidate_starts.items():
            item = self._items[item_idx]
            words = hashes[bounds[row] : bounds[row + 1]]
            similarity, start = self._best_passage(item, words, sorted(starts))
            if similarity >= self._search.min_similarity:
                yield row, item.item_id, similarity, start

    def _window_size(self, item_length: int) -> int:
        size = 1
        while (
            next_size := max(size + 1, int(size * self._search.size_step))
        ) <= item_length:
            size = next_size
        return size

    def _candidates(
        self, hashes: np.ndarray, weights: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (row index, item index, aligned start word) for each fingerprint match."""
        lengths = np.diff(bounds)
        for size, fingerprints in self._fingerprints(hashes, weights, bounds).items():
            for position, window_idx in self._indexes[size].search(fingerprints):
                row = int(np.searchsorted(bounds, position, "right")) - 1
                start, (item_idx, offset) = (
                    position - bounds[row],
                    self._windows[size][window_idx],
                )
                if start == 0 or start + size <= lengths[row]:
                    yield row, item_idx, start - offset

    def _fingerprints(
        self, hashes: np.ndarray, weights: np.ndarray, bounds: np.ndarray
    ) -> dict[int, np.ndarray]:
        """Fingerprint the sliding windows of each size. Texts shorter than a window are hashed whole."""
        by_size = {size: np.zeros(len(hashes), np.uint64) for size in self._indexes}
        lengths = np.diff(bounds)
        max_size = max(by_size, default=0)
        for block_start in range(0, len(hashes), _STRIDE):
            span = slice(block_start, block_start + _STRIDE + max_size)
            hasher = WindowHasher(hashes[span], weights[span], max_size)
            rows = np.arange(
                *np.searchsorted(bounds[:-1], [block_start, block_start + _STRIDE])
            )
            rows = rows[(lengths[rows] > 0) & (lengths[rows] < max_size)]
            text_fingerprints = hasher.fingerprints(
                bounds[rows] - block_start, bounds[rows + 1] - block_start
            )
            for size, fingerprints in by_size.items():
                windows = hasher.sliding(size, _STRIDE)
                is_short = lengths[rows] < size
                fingerprints[block_start : block_start + len(windows)] = windows
                fingerprints[bounds[rows[is_short]]] = text_fingerprints[is_short]
        return by_size

    def _best_passage(
        self, item: _BenchmarkItem, words: np.ndarray, starts: Sequence[int]
    ) -> tuple[float, int]:
        """Return the item's highest weighted containment in any passage, and where the match starts."""
        best_similarity = 0.0
        best_start = 0
        padding = len(item.hashes) // 4
        for start in starts:
            passage_start = max(0, start - padding)
            passage = words[passage_start : start + len(item.hashes) + padding]
            shingles = _hash_shingles(passage, self._search.shingle_words)
            _, matched_indices, positions = np.intersect1d(
                item.shingles, shingles, return_indices=True
            )
            similarity = round(
                item.shingle_weights[matched_indices].sum()
                / item.shingle_weights.sum(),
                9,
            )
            if similarity > best_similarity:
                best_similarity = float(similarity)
                best_start = int(passage_start + positions.min())
            if best_similarity == 1:
                break
        return best_similarity, best_start
