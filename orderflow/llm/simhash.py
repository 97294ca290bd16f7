"""SimHash fingerprints of word windows (Charikar, 2002) and a Hamming distance search index."""

from __future__ import annotations

import numpy as np

from orderflow.llm.arrays import sizes_to_bounds

MAX_WEIGHT = 3

_BLOCKS, _BLOCK_VALUES = 4, 1 << 16


class WindowHasher:
    """Computes fingerprints for windows of up to ``max_size`` words using prefix sums.

    Word weights must be odd. A fingerprint bit is set if the words whose hashes have that bit set
    carry more than half of the window's weight. Every word casts ``MAX_WEIGHT`` votes, and those in
    excess of its weight are split evenly, so windows of equal size share a majority threshold.

    Each word's 64 counters are packed into 64-bit integers. Carries between counters cancel when
    two prefix sums are subtracted, so a counter only needs to be wide enough for one window.
    """

    def __init__(self, hashes: np.ndarray, weights: np.ndarray, max_size: int):
        self._counter = np.min_scalar_type(max_size * MAX_WEIGHT)
        votes = np.zeros((len(hashes) + 1, 64), self._counter)
        votes[1:] = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        packed = votes.view(np.uint64)
        weight = weights.astype(np.uint64)[:, None]
        packed_ones = np.ones(64, self._counter).view(np.uint64)[0]
        packed[1:] *= weight
        packed[1:] += (MAX_WEIGHT - weight) // 2 * packed_ones
        self._votes = np.cumsum(packed, axis=0, out=packed)

    def fingerprints(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return self._majorities(
            self._votes[stops] - self._votes[starts], (stops - starts)[:, None]
        )

    def sliding(self, size: int, count: int) -> np.ndarray:
        """Fingerprint the first ``count`` windows of ``size`` words, omitting incomplete ones."""
        end_sums = self._votes[size : size + count]
        return self._majorities(end_sums - self._votes[: len(end_sums)], size)

    def _majorities(self, votes: np.ndarray, size: int | np.ndarray) -> np.ndarray:
        return np.packbits(votes.view(self._counter) > size * MAX_WEIGHT // 2).view(
            np.uint64
        )


class HammingIndex:
    """Finds all fingerprints within Hamming distance ``radius`` (Norouzi, Punjani and Fleet, 2012).

    Two fingerprints within the radius differ by at most a quarter of it in at least one of their
    four blocks. Each block therefore has a table that indexes a fingerprint under every value
    within that distance of its own block value, so a query needs only one lookup per block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._radius = radius
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _BLOCKS]
        self._tables = []
        for block in _split_blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            positions = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            offsets = sizes_to_bounds(
                np.bincount(keys, minlength=_BLOCK_VALUES)
            ).astype(np.int32)
            self._tables.append(
                (np.diff(offsets) > 0, offsets, positions, fingerprints[positions])
            )

    def search(self, queries: np.ndarray) -> set[tuple[int, int]]:
        """Return all (query index, stored fingerprint index) pairs within the radius."""
        matches = set()
        for block, (has_key, offsets, positions, candidates) in zip(
            _split_blocks(queries), self._tables
        ):
            query_ids = has_key.take(block).nonzero()[0]
            keys = block[query_ids].astype(np.intp)
            cursor = offsets.take(keys).astype(np.intp)
            stop = offsets.take(keys + 1)
            # Scan all posting lists in lockstep, dropping each query once its list is exhausted.
            while len(query_ids):
                distances = np.bitwise_count(
                    queries.take(query_ids) ^ candidates.take(cursor)
                )
                if distances.min() <= self._radius:
                    is_match = distances <= self._radius
                    matches.update(
                        zip(
                            query_ids[is_match].tolist(),
                            positions[cursor[is_match]].tolist(),
                        )
                    )
                cursor += 1
                active = (cursor < stop).nonzero()[0]
                query_ids = query_ids.take(active)
                cursor = cursor.take(active)
                stop = stop.take(active)
        return matches


def _split_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
