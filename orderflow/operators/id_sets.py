"""Compact representations for sets of order ids, which are sequential and therefore usually dense.

A bitmap stores one row per 64 consecutive ids. It uses about two bits per id and is built mostly by
map-side aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    try_subtract,
    when,
    zeroifnull,
)

from orderflow.operators.messages import has_id, is_paid
from orderflow.operators.ordered import OrderedGroups, running_max
from orderflow.sources.scratch import materialize

# Inclusive (min, max) bounds of an id range.
IdRange = tuple[int, int]

_RUN_SHIFT = 20
_BLOCK_SHIFTS = range(10, 64, 6)
_MAX_BLOCKS, _MAX_RANGES = 16_384, 256
_WORD_SHIFT = 6
_WORD_SIZE = 1 << _WORD_SHIFT


def id_shard(num_shards: int) -> Column:
    """Map each id to a shard below ``num_shards``. Runs of about a million ids share a shard."""
    return pmod(shiftright("order_id", _RUN_SHIFT), num_shards)


def shards_for_ranges(ranges: Sequence[IdRange], num_shards: int) -> set[int]:
    """Return every ``id_shard`` value that ids in ``ranges`` can map to."""
    run_ranges = (
        range(low >> _RUN_SHIFT, (high >> _RUN_SHIFT) + 1) for low, high in ranges
    )
    return {
        run % num_shards for run_range in run_ranges for run in run_range[:num_shards]
    }


def covering_ranges(orders: DataFrame) -> list[IdRange]:
    """Return ascending ranges that cover the ids in ``orders``, for use in data skipping.

    Ranges are built from non-empty id blocks, so an outlier gets its own range instead of widening
    another. If there are too many ranges, those separated by the smallest gaps are merged.
    """
    order_id = col("order_id")
    for shift in _BLOCK_SHIFTS:
        by_block = orders.where(has_id()).groupBy(shiftright(order_id, shift))
        blocks = sorted(
            by_block.agg(F.min(order_id), F.max(order_id)).take(_MAX_BLOCKS + 1)
        )
        if len(blocks) <= _MAX_BLOCKS:
            break
    block_pairs = enumerate(pairwise(blocks), start=1)
    gaps = sorted(
        (curr[1] - prev[2], i)
        for i, (prev, curr) in block_pairs
        if curr[0] > prev[0] + 1
    )
    boundaries = [0, *sorted(i for _, i in gaps[1 - _MAX_RANGES :]), len(blocks)]
    return [
        (blocks[start][1], blocks[end - 1][2])
        for start, end in pairwise(boundaries)
        if end
    ]


def in_ranges(ranges: Sequence[IdRange]) -> Column:
    """Build a pushdown-friendly binary search predicate on ``order_id``. ``ranges`` must ascend."""

    # Use a SQL string because building hundreds of Column comparisons one by one is slow.
    def build_sql(subset: Sequence[IdRange]) -> str:
        if len(subset) == 1:
            return "order_id >= {}L AND order_id <= {}L".format(*subset[0])
        left = subset[: len(subset) // 2]
        right = subset[len(subset) // 2 :]
        pivot = f"{right[0][0]}L"
        return f"order_id < {pivot} AND ({build_sql(left)}) OR order_id >= {pivot} AND ({build_sql(right)})"

    return expr(build_sql(ranges)) if ranges else lit(False)


def _word() -> Column:
    return shiftright("order_id", _WORD_SHIFT).alias("word")


def _bit_mask(bit_index: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index.cast("int"))


def _order_id_mask() -> Column:
    return _bit_mask(pmod("order_id", _WORD_SIZE))


def _bitmaps_overlap(left: Column, right: Column) -> Column:
    return left.bitwiseAND(right) != 0


@dataclass(frozen=True)
class IdBitmap:
    """An exact, materialized bitmap of order ids, with at most one row per id."""

    words: DataFrame

    @classmethod
    def of(cls, orders: DataFrame) -> IdBitmap:
        by_word = orders.where(has_id()).groupBy(_word())
        return cls(materialize(by_word.agg(bit_or(_order_id_mask()).alias("bits"))))

    def absent(self, orders: DataFrame) -> DataFrame:
        """Return the orders whose id is not in the bitmap. Expects unique, non-null ids."""
        joined = orders.select("*", _word()).join(self.words, "word", "left")
        return joined.where(
            ~_bitmaps_overlap(zeroifnull("bits"), _order_id_mask())
        ).select(*orders.columns)


def find_id_gaps(lake: DataFrame, source: DataFrame) -> DataFrame:
    """Return each range of missing ids between two lake ids, with its source order counts.

    The cost per gap is the same whether it spans one id or billions.
    """
    ordered_ids = OrderedGroups.of(
        materialize(_find_missing_and_boundary_ids(lake, source)), [], ["order_id"]
    )
    lake_id = when(col("in_lake"), col("order_id"))
    with_prev_id = ordered_ids.scan(
        below=running_max(lake_id, include_own=False)
    ).rows()

    closes_gap = col("starts_run") & (col("order_id") > col("below") + 1)
    gaps = (
        with_prev_id.where(col("below").isNotNull() & (closes_gap | ~col("in_lake")))
        .groupBy((col("below") + 1).alias("gap_start"))
        .agg(
            (F.max(lake_id) - 1).alias("gap_end"),
            F.sum("source_orders").alias("source_orders"),
            F.sum("valid_orders").alias("valid_orders"),
        )
    )
    gap_size = try_subtract(col("gap_end") + 1, "gap_start").alias("missing_ids")
    bounded_gaps = gaps.where(col("gap_end").isNotNull())
    return bounded_gaps.select(
        "gap_start", "gap_end", gap_size, "source_orders", "valid_orders"
    )


def _find_missing_and_boundary_ids(lake: DataFrame, source: DataFrame) -> DataFrame:
    """Return source ids missing from the lake, and lake ids that start or end a run in their word.

    A bitmap word with no lake ids lies within a single gap, so it is emitted as one row keyed by
    its first id.
    """
    empty_mask = lit(0).cast("bigint")
    lake_masks = lake.where(has_id()).select(
        _word(), _order_id_mask(), empty_mask, empty_mask
    )
    source_masks = source.select(
        _word(),
        empty_mask,
        _order_id_mask(),
        when(is_paid(), _order_id_mask()).otherwise(0),
    )
    bitmap_cols = ("lake", "source", "paid")
    masks = lake_masks.union(source_masks).toDF("word", *bitmap_cols)
    words = masks.groupBy("word").agg(
        *(bit_or(name).alias(name) for name in bitmap_cols)
    )

    lake_bits = col("lake")
    has_prev = shiftleft(lake_bits, 1)
    has_next = shiftrightunsigned(lake_bits, 1)
    interior_bits = lake_bits.bitwiseAND(has_prev).bitwiseAND(has_next)
    missing_or_boundary = lake_bits.bitwiseOR(col("source")).bitwiseXOR(interior_bits)

    max_bit_index = when(lake_bits == 0, 0).otherwise(_WORD_SIZE - 1)
    exploded = words.withColumn("place", explode(sequence(lit(0), max_bit_index)))
    row_mask = when(lake_bits == 0, bitwise_not(empty_mask)).otherwise(
        _bit_mask(col("place"))
    )
    missing_bits = row_mask.bitwiseAND(bitwise_not(lake_bits))
    return exploded.where(_bitmaps_overlap(missing_or_boundary, row_mask)).select(
        (shiftleft("word", _WORD_SHIFT) + col("place")).alias("order_id"),
        _bitmaps_overlap(lake_bits, row_mask).alias("in_lake"),
        (
            _bitmaps_overlap(lake_bits, row_mask)
            & ~_bitmaps_overlap(has_prev, row_mask)
        ).alias("starts_run"),
        bit_count(missing_bits.bitwiseAND(col("source"))).alias("source_orders"),
        bit_count(missing_bits.bitwiseAND(col("paid"))).alias("valid_orders"),
    )
