"""A static binary fuse filter for 64-bit keys (Graf and Lemire, 2022).

Each key maps to one slot in each of three consecutive segments, and the bytes in those slots XOR to
its fingerprint. The filter uses about nine bits per key, with no false negatives and a false
positive rate of 1/256.
"""

from __future__ import annotations

import itertools
import math
from typing import NamedTuple

import numpy as np

from orderflow.llm.arrays import mix64


class FuseFilter(NamedTuple):
    seed: int
    segment_length: int
    table: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> FuseFilter:
        """Build a filter from unsigned ``keys``, which may contain duplicates."""
        keys = np.unique(keys)
        # Sizing parameters from the paper for a 3-wise filter.
        size = max(2, len(keys))
        segment_length = 2 ** min(18, math.floor(math.log(size, 3.33) + 2.25))
        capacity = size * max(1.125, 0.875 + 0.25 * math.log(1e6, size))
        num_segments = max(3, math.ceil(capacity / segment_length))
        for seed in itertools.count():
            candidate = cls(
                seed, segment_length, np.zeros(num_segments * segment_length, np.uint8)
            )
            if candidate._fill(keys):
                return candidate

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        slots, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.table[slots], axis=1) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        length = self.segment_length
        primary_hash = mix64(mix64(keys) + np.uint64(self.seed))
        secondary_hash = mix64(primary_hash)
        first = primary_hash % (len(self.table) - 2 * length)
        second = (first + length) ^ ((secondary_hash >> 8) % length)
        third = (first + 2 * length) ^ ((secondary_hash >> 32) % length)
        return np.stack([first, second, third], axis=1).astype(
            int
        ), secondary_hash.astype(np.uint8)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton slots, then assign those slots in reverse order.

        Return False if peeling stalls because the remaining keys have no singleton slot.
        """
        slots, fingerprints = self._locate(keys)
        slot_counts = np.bincount(slots.ravel(), minlength=len(self.table))
        key_index_sums = np.zeros(len(self.table), int)
        np.add.at(key_index_sums, slots.ravel(), np.arange(len(keys)).repeat(3))

        peel_rounds = []
        singletons = np.flatnonzero(slot_counts == 1)
        while len(singletons):
            peeled, first_indices = np.unique(
                key_index_sums[singletons], return_index=True
            )
            peel_rounds.append((peeled, singletons[first_indices]))
            affected_slots = slots[peeled].ravel()
            np.subtract.at(slot_counts, affected_slots, 1)
            np.subtract.at(key_index_sums, affected_slots, peeled.repeat(3))
            singletons = affected_slots[slot_counts[affected_slots] == 1]

        for peeled, assigned_slots in reversed(peel_rounds):
            other_slots_xor = np.bitwise_xor.reduce(self.table[slots[peeled]], axis=1)
            self.table[assigned_slots] = fingerprints[peeled] ^ other_slots_xor
        return not slot_counts.any()
