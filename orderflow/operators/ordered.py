"""Scalable window functions over groups of any size, up to the whole table.

A standard window processes each group in a single task. This module samples the data to find
oversized groups and range-partitions them into slices by sort key. The window runs within each
slice, and per-slice aggregates carry the result across slice boundaries. If no group is oversized,
this reduces to a standard window.

Sampling affects only load balance, never the result. A row's slice depends only on the row itself,
so task retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    greatest,
    lag,
    lead,
    least,
    lit,
    lpad,
    max_by,
    min_by,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from orderflow.functions.columns import ColumnOrName, as_column
from orderflow.session import get_shuffle_partitions

# The target slice count is twice the number of shuffle partitions, clamped to these bounds.
MIN_SLICES, MAX_SLICES = 128, 32_768
SAMPLES_PER_SLICE = 16

_GROUP = "_group"
_PLACE = "_place"
_SLICE = "_slice"


@dataclass(frozen=True)
class Scan:
    """A window function decomposed so that it can be evaluated across slices.

    ``within`` computes the slice-local value, and ``summary`` aggregates a slice. ``carried``
    derives a slice's carry value from the group's slice summaries, and ``combine`` merges it with
    the slice-local value.
    """

    within: Callable[[WindowSpec], Column]
    summary: Column
    carried: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def row_number() -> Scan:
    """Return a scan for the 1-based row number within each group."""
    return running_sum(lit(1))


def running_sum(value: ColumnOrName) -> Scan:
    """Return a scan for the cumulative sum through the current row. ``value`` must be non-null."""
    return Scan(
        within=lambda window: F.sum(value).over(_up_to(window, 0)),
        summary=F.sum(value),
        carried=lambda sums, window: F.sum(sums).over(_up_to(window, -1)),
        combine=_add_carry,
    )


def group_sum(value: ColumnOrName) -> Scan:
    """Return a scan for the sum over the whole group. ``value`` must be non-null."""
    return Scan(
        within=lambda window: F.sum(value).over(
            _up_to(window, Window.unboundedFollowing)
        ),
        summary=F.sum(value),
        carried=lambda sums, window: F.sum(sums).over(
            _up_to(window, Window.unboundedFollowing)
        ),
        combine=lambda slice_total, group_total: coalesce(group_total, slice_total),
    )


def running_max(value: ColumnOrName, include_own: bool = True) -> Scan:
    """Return a scan for the running maximum, which is null until a non-null value is seen."""
    return Scan(
        within=lambda window: F.max(value).over(
            _up_to(window, 0 if include_own else -1)
        ),
        summary=F.max(value),
        carried=lambda maxima, window: F.max(maxima).over(_up_to(window, -1)),
        combine=greatest,
    )


def previous_row(*columns: str) -> Scan:
    """Return a scan for the previous row's ``columns`` as a struct; null on a group's first row."""
    return Scan(
        within=lambda window: lag(struct(*columns)).over(window),
        summary=max_by(struct(*columns), _PLACE),
        carried=lambda last_rows, window: lag(last_rows).over(window),
        combine=coalesce,
    )


def next_row(*columns: str) -> Scan:
    """Return a scan for the next row's ``columns`` as a struct; null on a group's last row."""
    return Scan(
        within=lambda window: lead(struct(*columns)).over(window),
        summary=min_by(struct(*columns), _PLACE),
        carried=lambda first_rows, window: lead(first_rows).over(window),
        combine=coalesce,
    )


def _up_to(window: WindowSpec, end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


def _add_carry(within: Column, carried: Column) -> Column:
    return within + coalesce(carried, lit(0))


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped and ordered for scans. Chained scans reuse the same shuffle."""

    _rows: DataFrame
    _keys: Sequence[str]
    _large_groups: Sequence[int]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[ColumnOrName],
        sample_from: DataFrame | None = None,
        row_count: int | None = None,
    ) -> OrderedGroups:
        """Group by ``keys``, which may be empty, and sort ascending by ``order_by``.

        The sort columns must be non-null integers that together uniquely identify a row within its
        group. ``sample_from`` is a cheaper DataFrame to sample with the same keys and sort columns,
        such as the input ``df`` was aggregated from. Passing ``row_count`` avoids an extra pass.
        """
        group_hash = xxhash64(*keys) if keys else lit(0)
        sort_columns = {
            _GROUP: group_hash,
            _PLACE: _to_sortable_bytes([group_hash, *order_by] if keys else order_by),
        }
        sample_source = df if sample_from is None else sample_from
        boundaries = _cut_points(
            sample_source.withColumns(sort_columns).select(*sort_columns), row_count
        )
        sliced = _with_slice_id(
            df.withColumns(sort_columns), [sort_key for _, sort_key in boundaries]
        )
        return cls(
            sliced, list(keys), sorted({group_hash for group_hash, _ in boundaries})
        )

    def scan(self, **scans: Scan) -> OrderedGroups:
        """Add one column for each scan."""
        window = Window.partitionBy(_GROUP, _SLICE, *self._keys).orderBy(_PLACE)
        df = self._rows.withColumns(
            {name: scan.within(window) for name, scan in scans.items()}
        )
        if self._large_groups:
            carry = col("_carry")
            join_condition = [
                col(name).eqNullSafe(carry[name]) for name in (*self._keys, _SLICE)
            ]
            combined = {
                name: scan.combine(col(name), carry[name])
                for name, scan in scans.items()
            }
            # Safe to broadcast: one row per slice of a large group, at most 2 * MAX_SLICES.
            carries = broadcast(self._carries(scans))
            df = (
                df.join(carries, join_condition, "left")
                .withColumns(combined)
                .drop("_carry")
            )
        return replace(self, _rows=df)

    def where(self, condition: Column) -> OrderedGroups:
        """Keep only rows matching ``condition`` in subsequent scans and in the result."""
        return replace(self, _rows=self._rows.where(condition))

    def rows(self) -> DataFrame:
        return self._rows.drop(_GROUP, _PLACE, _SLICE)

    def _carries(self, scans: dict[str, Scan]) -> DataFrame:
        # Use a SQL string because building thousands of literals individually is slow.
        large_group_rows = self._rows.where(
            f"{_GROUP} IN ({', '.join(map(str, self._large_groups))})"
        )
        summaries = large_group_rows.groupBy(_SLICE, *self._keys).agg(
            F.max(_GROUP).alias(_GROUP),
            *(scan.summary.alias(name) for name, scan in scans.items()),
        )
        window = Window.partitionBy(_GROUP, *self._keys).orderBy(_SLICE)
        carry_columns = {
            name: scan.carried(col(name), window) for name, scan in scans.items()
        }
        carry = struct(*self._keys, _SLICE, *scans)
        return summaries.withColumns(carry_columns).select(carry.alias("_carry"))


def _to_sortable_bytes(columns: Sequence[ColumnOrName]) -> Column:
    """Encode integer columns as an order-preserving binary sort key, eight bytes per column."""
    unsigned = (
        as_column(column).cast("bigint").bitwiseXOR(-(2**63)) for column in columns
    )
    return unhex(concat(*(lpad(F.hex(column), 16, "0") for column in unsigned)))


def _cut_points(sort_keys: DataFrame, row_count: int | None) -> list[tuple[int, bytes]]:
    """Return sorted slice boundaries as (group hash, sort key). Small groups are not split."""
    num_slices = min(
        max(2 * get_shuffle_partitions(sort_keys.sparkSession), MIN_SLICES), MAX_SLICES
    )
    fraction = min(
        1.0, num_slices * SAMPLES_PER_SLICE / max(1, row_count or sort_keys.count())
    )
    sample = sorted(map(tuple, sort_keys.sample(fraction, seed=0).collect()))
    boundaries = set()
    for _, group_rows in groupby(sample, key=lambda row: row[0]):
        group_sample = list(group_rows)
        if len(group_sample) > 2 * SAMPLES_PER_SLICE:
            boundaries.update(group_sample[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE])
    return sorted(boundaries)


def _with_slice_id(df: DataFrame, boundaries: Sequence[bytes]) -> DataFrame:
    """Assign slice ids by binary search, counting the boundaries at or before each row's sort key.

    Each search step is a separate projection so that Spark can generate code for it. A loop inside
    a single expression would be interpreted and many times slower.
    """
    df = df.withColumn(_SLICE, lit(0))
    packed_boundaries = lit(b"".join(boundaries))
    slice_id = col(_SLICE)
    for bit in reversed(range(len(boundaries).bit_length())):
        probe = least(slice_id + (1 << bit), lit(len(boundaries)))
        width = len(boundaries[0])
        boundary = substring(packed_boundaries, (probe - 1) * width + 1, width)
        df = df.withColumn(
            _SLICE, when(boundary <= col(_PLACE), probe).otherwise(slice_id)
        )
    return df
