from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from orderflow.llm import key_counts
from orderflow.llm.arrays import mix64, unpack_arrays
from orderflow.llm.key_counts import (
    ShufflePlan,
    CountSpec,
    apply_counts,
    count_keys,
    lookup_counts,
    distinct_keys,
    plan_shuffle,
    store_chunks,
)
from orderflow.llm.storage import Workspace

KEYS = np.append(mix64(np.arange(300, dtype=np.uint64)), np.uint64(2**64 - 1))
ROLES = ["old", "new", "idle"]
TALLIES = [
    CountSpec("both", ["old", "new"], ["old", "new"]),
    CountSpec("earlier", ["old"], ["new"]),
]


@pytest.mark.parametrize(("fan", "hops"), [(1000, 1), (6, 2), (3, 3)])
def test_counts_are_independent_of_shuffle_hops(spark, monkeypatch, fan, hops):
    monkeypatch.setattr(key_counts, "MAX_FAN", fan)
    rng = np.random.default_rng(0)
    # The last key is a hot key in every non-empty chunk; its total count overflows one byte.
    chunk_keys = [
        (ROLES[i % 3], np.append(rng.choice(KEYS, 60), KEYS[[-1] * 40]))
        for i in range(24)
    ]
    chunk_keys.append(("old", KEYS[:0]))
    rows = [(role, len(keys), keys.tobytes()) for role, keys in chunk_keys]
    input_df = spark.createDataFrame(
        rows, "role string, n bigint, keys binary"
    ).coalesce(1)

    def extract_keys(chunk):
        return unpack_arrays(chunk["keys"], np.uint64)[0]

    def format_counts(chunk, counts):
        keys = extract_keys(chunk)
        names = counts["tally"].unique().to_pylist()
        entries = [
            f"{t} {k} {n}"
            for t in names
            for k, n in zip(keys, lookup_counts(keys, counts, t))
        ]
        return pa.table({"fact": pa.array(entries, pa.string())})

    with Workspace() as workspace:
        chunks = store_chunks(input_df, workspace)
        plan = plan_shuffle(chunks, "n")
        counts = workspace.store(
            count_keys(chunks, extract_keys, TALLIES, plan, workspace)
        )
        actual = apply_counts(chunks, counts, format_counts, "fact string").collect()
        distinct_count = distinct_keys(counts, "both")

    def get_keys_for_roles(roles):
        return [
            key for role, keys in chunk_keys if role in roles for key in keys.tolist()
        ]

    totals = {spec.name: Counter(get_keys_for_roles(spec.counted)) for spec in TALLIES}
    expected = [
        f"{t.name} {k} {totals[t.name][k]}"
        for t in TALLIES
        for k in get_keys_for_roles(t.told)
    ]
    assert plan.hops == hops
    assert sorted(row.fact for row in actual) == sorted(expected)
    assert distinct_count == len(totals["both"])


def test_shuffle_routes_each_key_to_one_shard_within_fan_limits(monkeypatch):
    monkeypatch.setattr(key_counts, "MAX_FAN", 10)
    plan = ShufflePlan.between(chunks=900, shards=200)
    keys_by_sender = dict.fromkeys(range(900), set(KEYS.tolist()))
    for hop in range(plan.hops):
        senders_by_shard = defaultdict(set)
        keys_by_shard = defaultdict(set)
        for sender, sender_keys in keys_by_sender.items():
            keys = sorted(sender_keys)
            shards = plan.shards(hop, sender, np.array(keys, np.uint64)).tolist()
            assert len(set(shards)) <= 10
            for shard, key in zip(shards, keys):
                senders_by_shard[shard].add(sender)
                keys_by_shard[shard].add(key)
        assert max(map(len, senders_by_shard.values())) <= 10
        keys_by_sender = keys_by_shard
    assert sum(map(len, keys_by_sender.values())) == len(KEYS)


def test_shuffle_plan_uses_two_hops_for_100_tb():
    chunks = 10**14 // key_counts.CHUNK_BYTES
    shards = 10**14 // 6 // key_counts.KEYS_PER_SHARD
    assert ShufflePlan.between(chunks, shards) == ShufflePlan(
        hops=2, fan_in=4883, fan_out=3334
    )
