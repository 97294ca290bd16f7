"""Count 64-bit keys across a corpus and look up the total for each occurrence.

A join with one row per word would shuffle many times the corpus size. Instead, documents are
grouped into chunks of a few megabytes, and packed arrays are exchanged in three steps:

1. Each chunk pre-aggregates its keys and sends a request to the shard that owns each key range.
2. Each shard sums the counts and responds with only the totals, in request order.
3. Each chunk is cogrouped with its responses.

A chunk sends each key once, regardless of frequency. Nothing is broadcast, pruned or collected.

Each task's fan-in and fan-out are capped at ``MAX_FAN``. With more chunks or shards than that,
requests pass through relay shards, which merge them and later route the totals back. This prevents
hot keys from overloading a task and keeps rows densely packed with keys.

Each chunk has a ``role``, which determines the counts it participates in, along with the columns
its keys are derived from.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, shiftright

from orderflow.llm.arrays import sizes_to_bounds, pack_arrays, runs, unpack_arrays
from orderflow.llm.storage import Workspace
from orderflow.session import get_shuffle_partitions

CHUNK_BYTES = 4 << 20
KEYS_PER_SHARD = 1_500_000
MAX_FAN = 1 << 14

# Most counts fit in one byte. This sentinel means the value is stored in large_counts instead.
_LARGE = 255
_COUNTS = "small_counts binary, large_counts binary"
_QUESTIONS = f"asker bigint, role string, shard bigint, keys binary, {_COUNTS}"
_ANSWERS = f"asker bigint, role string, shard bigint, tally string, {_COUNTS}, distinct_keys bigint"


class CountSpec(NamedTuple):
    """A named count over chunks with a ``counted`` role, returned to chunks with a ``told`` role."""

    name: str
    counted: Sequence[str]
    told: Sequence[str]


class ShufflePlan(NamedTuple):
    """A plan for routing keys from chunks to their owning shards in ``hops`` shuffles.

    Each hop merges ``fan_in`` chunk groups into one and splits each key range into ``fan_out``
    subranges. A shard handles one range for one group, so its key count stays roughly constant
    across hops. Each chunk starts in its own group, and one group remains after the last hop.
    """

    hops: int
    fan_in: int
    fan_out: int

    @classmethod
    def between(cls, chunks: int, shards: int) -> ShufflePlan:
        hops = 1
        while MAX_FAN**hops < max(chunks, shards):
            hops += 1
        factors = range(1, MAX_FAN + 1)
        return cls(
            hops, *(next(f for f in factors if f**hops >= n) for n in (chunks, shards))
        )

    def shards(self, hop: int, asker: int, keys: np.ndarray) -> np.ndarray:
        """Return each key's target shard. ``asker`` is a chunk at hop 0, else a previous-hop shard."""
        group = asker // self.fan_out**hop // self.fan_in
        num_ranges = self.fan_out ** (hop + 1)
        return group * num_ranges + (((keys >> 32) * num_ranges) >> 32).astype(np.int64)


def store_chunks(chunks: DataFrame, workspace: Workspace) -> DataFrame:
    """Materialize the chunks and assign each a ``chunk`` id.

    Ids are interleaved across tasks: every task's first chunk, then every task's second, and so on.
    Adjacent chunks therefore have similar sizes, so round-robin partitioning gives balanced tasks.
    """
    stored = workspace.store(chunks.withColumn("chunk", monotonically_increasing_id()))
    partition_id = shiftright("chunk", 33)
    row_offset = col("chunk") % 2**33
    num_partitions = (stored.agg(F.max(partition_id)).first()[0] or 0) + 1
    return stored.withColumn(
        "chunk", (row_offset * num_partitions + partition_id).cast("int")
    )


def plan_shuffle(chunks: DataFrame, key_count_col: str) -> ShufflePlan:
    """Build a shuffle plan. ``key_count_col`` holds each chunk's key count, including duplicates."""
    max_chunk_id, num_keys = (
        n or 0 for n in chunks.agg(F.max("chunk"), F.sum(key_count_col)).first()
    )
    num_shards = max(
        get_shuffle_partitions(chunks.sparkSession),
        math.ceil(num_keys / KEYS_PER_SHARD),
    )
    return ShufflePlan.between(max_chunk_id + 1, num_shards)


def count_keys(
    chunks: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], np.ndarray],
    specs: Sequence[CountSpec],
    plan: ShufflePlan,
    workspace: Workspace,
) -> DataFrame:
    """Return the count responses for all chunks. The result depends on tables in ``workspace``."""

    def request_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                chunk = batch.slice(row, 1)
                chunk_id = chunk["chunk"][0].as_py()
                role = chunk["role"][0].as_py()
                keys = np.sort(extract_keys(chunk))
                run_bounds = runs(keys)
                yield _build_requests(
                    plan, 0, chunk_id, role, keys[run_bounds[:-1]], np.diff(run_bounds)
                )

    def aggregate_shard(questions: pa.Table) -> pa.Table:
        return pa.concat_tables(_aggregate_requests(questions, specs))

    requests = chunks.mapInArrow(request_counts, _QUESTIONS)
    relayed_requests = []
    for hop in range(1, plan.hops):
        relayed_requests.append(workspace.store(requests))
        requests = _forward_requests(relayed_requests[-1], plan, hop)
    totals = requests.groupBy("shard").applyInArrow(aggregate_shard, _ANSWERS)
    responses = reduce(_relay_responses, reversed(relayed_requests), totals)
    return responses.withColumn("chunk", col("asker").cast("int")).drop("asker", "role")


def distinct_keys(answers: DataFrame, tally: str) -> int:
    """Return the distinct key count of ``tally``. Its ``told`` roles must include all ``counted`` roles."""
    return (
        answers.where(col("tally") == tally).agg(F.sum("distinct_keys")).first()[0] or 0
    )


def apply_counts(
    chunks: DataFrame,
    answers: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each chunk and its responses, which it can read with ``lookup_counts``."""
    num_partitions = get_shuffle_partitions(chunks.sparkSession)
    chunks_df, responses_df = (
        df.repartitionById(num_partitions, "chunk") for df in (chunks, answers)
    )
    return (
        chunks_df.groupBy("chunk")
        .cogroup(responses_df.groupBy("chunk"))
        .applyInArrow(func, schema)
    )


def lookup_counts(keys: np.ndarray, answers: pa.Table, tally: str) -> np.ndarray:
    """Return each key's count in ``tally``. ``keys`` must match the keys the chunk requested."""
    responses = answers.filter(pc.equal(answers["tally"], tally)).sort_by("shard")
    return _unpack_counts(responses)[np.unique(keys, return_inverse=True)[1]]


def _pack_counts(counts: np.ndarray, bounds: np.ndarray) -> dict[str, pa.Array]:
    is_large = counts >= _LARGE
    return {
        "small_counts": pack_arrays(counts.clip(max=_LARGE).astype(np.uint8), bounds),
        "large_counts": pack_arrays(
            counts[is_large], sizes_to_bounds(is_large)[bounds]
        ),
    }


def _unpack_counts(table: pa.Table) -> np.ndarray:
    counts = unpack_arrays(table["small_counts"], np.uint8)[0].astype(np.int64)
    counts[counts == _LARGE] = unpack_arrays(table["large_counts"], np.int64)[0]
    return counts


def _build_requests(
    plan: ShufflePlan,
    hop: int,
    asker: int,
    role: str,
    keys: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    """Build one request row per target shard. ``keys`` must be distinct and sorted."""
    shard_ids = plan.shards(hop, asker, keys)
    bounds = runs(shard_ids)
    return pa.record_batch(
        {
            "asker": pa.repeat(asker, len(bounds) - 1),
            "role": pa.repeat(role, len(bounds) - 1),
            "shard": shard_ids[bounds[:-1]],
            "keys": pack_arrays(keys, bounds),
            **_pack_counts(counts, bounds),
        }
    )


def _build_responses(
    questions: pa.Table, tally: str, totals: np.ndarray, num_distinct: int
) -> pa.Table:
    """Build one row of key totals per request. Only the first row carries ``num_distinct``."""
    bounds = (
        sizes_to_bounds(pc.binary_length(questions["keys"]).to_numpy())
        // np.uint64().itemsize
    )
    return pa.table(
        {
            **{name: questions[name] for name in ("asker", "role", "shard")},
            "tally": pa.repeat(tally, len(questions)),
            **_pack_counts(totals, bounds),
            "distinct_keys": num_distinct * (np.arange(len(questions)) == 0),
        }
    )


def _aggregate_requests(
    questions: pa.Table, specs: Sequence[CountSpec]
) -> Iterator[pa.Table]:
    keys, bounds = unpack_arrays(questions["keys"], np.uint64)
    counts = _unpack_counts(questions)
    sizes = np.diff(bounds)
    key_indices = np.unique(keys, return_inverse=True)[1]
    roles = questions["role"].to_numpy()
    for spec in specs:
        is_counted = np.isin(roles, spec.counted)
        is_recipient = np.isin(roles, spec.told)
        totals = np.bincount(key_indices, counts * is_counted.repeat(sizes)).astype(
            np.int64
        )
        recipient_totals = totals[key_indices[is_recipient.repeat(sizes)]]
        yield _build_responses(
            questions.filter(is_recipient),
            spec.name,
            recipient_totals,
            np.count_nonzero(totals),
        )


def _forward_requests(questions: DataFrame, plan: ShufflePlan, hop: int) -> DataFrame:
    """Merge each relay's requests by role and key, and forward them to the next hop."""

    def merge_requests(requests: pa.Table) -> pa.Table:
        relay_id = requests["shard"][0].as_py()
        batches = []
        for role, role_requests in _split_by(requests, "role").items():
            keys, key_indices = np.unique(
                unpack_arrays(role_requests["keys"], np.uint64)[0], return_inverse=True
            )
            counts = np.bincount(key_indices, _unpack_counts(role_requests)).astype(
                np.int64
            )
            batches.append(_build_requests(plan, hop, relay_id, role, keys, counts))
        return pa.Table.from_batches(batches)

    return questions.groupBy("shard").applyInArrow(merge_requests, _QUESTIONS)


def _relay_responses(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Map the responses each relay received back to the original requests it merged."""

    def iter_responses(requests: pa.Table, responses: pa.Table) -> Iterator[pa.Table]:
        requests_by_role = _split_by(requests, "role")
        for role, role_responses in _split_by(
            responses.sort_by("shard"), "role"
        ).items():
            role_requests = requests_by_role[role]
            key_indices = np.unique(
                unpack_arrays(role_requests["keys"], np.uint64)[0], return_inverse=True
            )[1]
            for tally, rows in _split_by(role_responses, "tally").items():
                num_distinct = pc.sum(rows["distinct_keys"]).as_py()
                yield _build_responses(
                    role_requests,
                    tally,
                    _unpack_counts(rows)[key_indices],
                    num_distinct,
                )

    def route_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        return (
            pa.concat_tables(iter_responses(requests, responses))
            if len(responses)
            else responses
        )

    cogrouped = questions.groupBy("shard").cogroup(answers.groupBy("asker"))
    return cogrouped.applyInArrow(route_responses, _ANSWERS)


def _split_by(table: pa.Table, column: str) -> dict[str, pa.Table]:
    values = table[column]
    return {
        value.as_py(): table.filter(pc.equal(values, value))
        for value in values.unique()
    }
