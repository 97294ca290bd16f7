"""Size-bounded sharding using extendible hashing (Fagin et al., 1979).

A document's address is a hash of its id and text, and a bucket holds the addresses that share a
bit prefix. Only oversized buckets are split on the next bit, so adding documents to a corpus
reassigns existing ones only within the shards that grow past the size limit.

A bucket id is a leading 1 bit followed by the bucket's prefix, so its parent is ``id >> 1``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    conv,
    count,
    explode,
    floor,
    format_string,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    rpad,
    shiftright,
    shiftrightunsigned,
    struct,
    substr,
)

from orderflow.llm.columns import document_hash, unused_column_name, with_lookup_struct
from orderflow.llm.storage import Workspace, store, write_table
from orderflow.operators.ordered import OrderedGroups, row_number
from orderflow.session import get_shuffle_partitions
from orderflow.sources.files import PathLike

SHARD_BYTES = 64 << 20

_ADDRESS_BITS = 62
_ROOT_BUCKET = 1


@dataclass(frozen=True)
class ShardDirectory:
    """Maps each occupied ``slot`` (the first ``depth`` bits of an address) to its bucket."""

    depth: int
    slots: DataFrame


def assign_shards(documents: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add the ``n_bytes`` (text size), ``shard``, ``local_depth`` and ``shard_bytes`` columns.

    A shard name is "h" followed by its ``local_depth`` prefix bits. A shard exceeds ``max_bytes``
    only if it holds a single oversized row. Every row is assigned a shard: null text counts as zero
    bytes, and a null id is hashed like any other. Rows with the same id and text share an address
    and cannot be split, so a bucket they overfill is divided into overflow shards, suffixed "-0",
    "-1" and so on. Empty input produces no shards.
    """
    return _place(documents, build_directory(documents, max_bytes), max_bytes)


def write_shards(
    documents: DataFrame, path: PathLike, max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write one Parquet file per shard to ``path/shard=NAME``, and return the stored rows.

    Rows are sorted by hash address, giving a pseudorandom order. ``path`` must not already exist.
    """
    directory = build_directory(documents, max_bytes)
    # Partition by prefix bits to give each shard its own task; hash partitioning would collide.
    num_bits = max(
        0, directory.slots.select("bucket").distinct().count() - 1
    ).bit_length()
    prefix, page = (
        regexp_extract("shard", r"h([01]*)-?(\d*)", group) for group in (1, 2)
    )
    base_partition = conv(concat(lit("0"), rpad(prefix, num_bits, "0")), 2, 10).cast(
        "int"
    )
    partition_id = base_partition + concat(lit("0"), page).cast("int")
    num_partitions = max(2**num_bits, get_shuffle_partitions(documents.sparkSession))
    sharded = _place(documents, directory, max_bytes).repartitionById(
        num_partitions, partition_id
    )
    return write_table(
        sharded.sortWithinPartitions("shard", _hash_address()), path, ["shard"]
    )


def build_directory(
    documents: DataFrame, max_bytes: int = SHARD_BYTES
) -> ShardDirectory:
    """Split buckets until each fits, scanning the text once. The directory stays distributed."""
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    with Workspace() as workspace:
        entries = workspace.store(
            documents.select(
                _hash_address().alias("address"), _text_bytes().alias("bytes")
            )
        )
        total_bytes = entries.agg(F.sum("bytes")).first()[0] or 0
        depth = (total_bytes // max_bytes).bit_length()
        while True:
            depth = min(_ADDRESS_BITS, depth + max(2, depth // 4))
            prefixes = workspace.store(_aggregate_by_prefix(entries, depth))
            if prefixes.where(_must_split(max_bytes)).isEmpty():
                break

        buckets = workspace.store(_find_leaf_buckets(prefixes, depth, max_bytes))
        min_depth, max_depth = (
            n or 0 for n in buckets.agg(F.min("depth"), F.max("depth")).first()
        )
        slots = prefixes.select(
            shiftright("cell", depth - max_depth).alias("slot")
        ).distinct()
        ancestors = slots.withColumn(
            "bucket", _explode_ancestors("slot", max_depth - min_depth)
        )
        slot_buckets = ancestors.join(buckets, "bucket").select(
            "slot", *buckets.columns
        )
        return ShardDirectory(max_depth, store(slot_buckets))


def _place(
    documents: DataFrame, directory: ShardDirectory, max_bytes: int
) -> DataFrame:
    bucket_col = unused_column_name(documents, "bucket")
    bucketed = with_lookup_struct(
        documents,
        bucket_col,
        _address_prefix(_hash_address(), directory.depth),
        directory.slots,
    )
    bucket = col(bucket_col)
    columns = _shard_columns(bucket, lit(""), bucket["bytes"])
    if directory.slots.where("overflows").isEmpty():
        return bucketed.withColumns(columns).drop(bucket_col)
    non_overflow = (
        bucketed.where(~bucket["overflows"]).withColumns(columns).drop(bucket_col)
    )
    return non_overflow.union(
        _assign_overflow_shards(
            bucketed.where(bucket["overflows"]), bucket_col, max_bytes
        )
    )


def _hash_address() -> Column:
    bits = shiftrightunsigned(document_hash(), 64 - _ADDRESS_BITS)
    return bits.bitwiseOR(_ROOT_BUCKET << _ADDRESS_BITS)


def _text_bytes() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("bigint")


def _address_prefix(address: Column, depth: int) -> Column:
    return shiftright(address, _ADDRESS_BITS - depth)


def _explode_ancestors(bucket_col: str, levels: int) -> Column:
    """Emit one row for the bucket and one for each ancestor up to ``levels`` above it."""
    return explode(
        array(*(shiftright(bucket_col, shift) for shift in range(levels + 1)))
    )


def _bucket_aggregates() -> dict[str, Column]:
    return {"bytes": F.sum("bytes"), "first": F.min("first"), "last": F.max("last")}


def _must_split(max_bytes: int, stats: dict[str, Column] | None = None) -> Column:
    stats = stats or {name: col(name) for name in _bucket_aggregates()}
    return (stats["bytes"] > max_bytes) & (stats["first"] < stats["last"])


def _aggregate_by_prefix(entries: DataFrame, depth: int) -> DataFrame:
    return entries.groupBy(_address_prefix(col("address"), depth).alias("cell")).agg(
        count("*").alias("rows"),
        F.sum("bytes").alias("bytes"),
        F.min("address").alias("first"),
        F.max("address").alias("last"),
    )


def _find_leaf_buckets(prefixes: DataFrame, depth: int, max_bytes: int) -> DataFrame:
    """Return the leaf buckets: those that need no split but whose parent, if any, does."""
    by_prefix = prefixes.withColumn(
        "bucket", _explode_ancestors("cell", depth)
    ).groupBy("bucket")
    buckets = by_prefix.agg(
        F.sum("rows").alias("rows"),
        *(agg.alias(name) for name, agg in _bucket_aggregates().items()),
    )
    sibling_window = Window.partitionBy(shiftright("bucket", 1))
    parent_stats = {
        name: agg.over(sibling_window) for name, agg in _bucket_aggregates().items()
    }
    is_reachable = (col("bucket") == _ROOT_BUCKET) | _must_split(
        max_bytes, parent_stats
    )
    leaves = buckets.withColumn("reached", is_reachable).where(
        col("reached") & ~_must_split(max_bytes)
    )
    return leaves.select(
        "bucket",
        (length(F.bin("bucket")) - 1).alias("depth"),
        "rows",
        "bytes",
        ((col("bytes") > max_bytes) & (col("rows") > 1)).alias("overflows"),
    )


def _shard_columns(
    bucket: Column, suffix: Column, shard_bytes: Column
) -> dict[str, Column]:
    return {
        "n_bytes": _text_bytes(),
        "local_depth": bucket["depth"],
        "shard_bytes": shard_bytes,
        "shard": concat(lit("h"), substr(F.bin(bucket["bucket"]), lit(2)), suffix),
    }


def _assign_overflow_shards(
    bucketed: DataFrame, bucket_col: str, max_bytes: int
) -> DataFrame:
    """Distribute each oversized bucket's duplicate rows across as many shards as needed."""
    rows = bucketed.select(
        struct("*").alias("row"),
        col(bucket_col)["bucket"].alias("bucket"),
        monotonically_increasing_id().alias("serial"),
    )
    # Materialize first so the generated ids are stable across task retries.
    ranked = (
        OrderedGroups.of(store(rows), ["bucket"], ["serial"])
        .scan(rank=row_number())
        .rows()
    )
    rank_col = unused_column_name(bucketed, "rank")
    bucket = col(bucket_col)
    rows_per_page = greatest(lit(1), floor(max_bytes / _text_bytes()))
    page = floor((col(rank_col) - 1) / rows_per_page)
    page_bytes = (
        least(rows_per_page, bucket["rows"] - page * rows_per_page) * _text_bytes()
    )
    columns = _shard_columns(bucket, format_string("-%d", page), page_bytes)
    return (
        ranked.select("row.*", col("rank").alias(rank_col))
        .withColumns(columns)
        .drop(bucket_col, rank_col)
    )
