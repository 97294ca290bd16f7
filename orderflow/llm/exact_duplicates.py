"""Incremental exact deduplication of a corpus ingested in batches.

Each batch is stored as an immutable snapshot, with binary fuse filters over the texts first seen in
that batch. Later batches probe those filters with their digests. Only positives are joined to the
snapshot's hash buckets, and only texts in the same bucket are compared byte by byte. Duplicates
within a batch are detected separately by counting its digests.

A bucket's ``key`` is a prefix of the digest. Key collisions do not affect correctness.
"""

from __future__ import annotations

import math
import re
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    explode,
    lit,
    pmod,
    sequence,
    sha2,
    shiftleft,
    shiftrightunsigned,
    struct,
    substring,
    xxhash64,
)

from orderflow.llm.arrays import pack_arrays, unpack_arrays
from orderflow.llm.columns import doc_id, lower_ascii, semi_join_keys, anti_join_keys
from orderflow.llm.fuse_filter import FuseFilter
from orderflow.llm.storage import Workspace, write_table
from orderflow.operators.joins import join_lookup
from orderflow.session import create_literal_df, get_shuffle_partitions
from orderflow.sources.files import StagingPath, Location, PathLike

# Schemas of the tables in each snapshot.
_SCHEMAS = {
    "texts": "doc_id bigint, text string, text_sha256 string, key bigint",
    "members": "doc_id bigint, text_sha256 string, key bigint, seen boolean, first_id bigint",
    "filters": "part bigint, parts bigint, seed bigint, segment_length bigint, table binary",
}


class SnapshotStore:
    """A directory of snapshots. Supports only one writer at a time.

    Texts are duplicates if they are identical after ASCII lowercasing. Null text is treated as
    empty. All rows are counted, including duplicates, and null ids sort lowest. Columns other than
    ``doc_id`` and ``text`` are ignored. An empty batch produces an empty snapshot.

    A snapshot has roughly one filter per ``keys_per_filter`` texts, and each task loads one filter
    at a time. Reducing ``key_bits`` produces larger buckets and therefore more comparisons.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: PathLike,
        keys_per_filter: int = 500_000,
        key_bits: int = 64,
    ):
        if keys_per_filter < 1 or not 1 <= key_bits <= 64:
            raise ValueError(
                "keys_per_filter must be positive, and key_bits from 1 to 64"
            )
        self.spark = spark
        self.folder = Location(spark, path)
        self.keys_per_filter = keys_per_filter
        self.key_bits = key_bits

    def add(self, name: str, batch: DataFrame) -> DataFrame:
        """Write a batch as snapshot ``name`` unless it exists, and return its rows' duplicate status.

        Each row has ``doc_id``, ``text_sha256``, ``seen`` (whether an earlier snapshot contains the
        text) and ``first_id`` (the text's largest id in the first snapshot that contained it).
        """
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
            raise ValueError(f"{name!r} cannot be the name of a snapshot's folder")
        if not (self.folder / name).exists():
            staging = StagingPath(self.folder)
            with Workspace() as workspace:
                texts = write_table(self._digested(batch), staging.location / "texts")
                members = write_table(
                    self._members(texts, workspace), staging.location / "members"
                )
                write_table(
                    self._filters(_get_first_occurrences(members)),
                    staging.location / "filters",
                )
            staging.publish_as(self.folder / name)
        return self._read(name, "members").drop("key")

    def groups(self) -> DataFrame:
        """Return the rows of all snapshots, each with the largest id in its duplicate group.

        The columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
        ``kept`` compares ids, so it is true for every copy of the retained row.
        """
        member_dfs = [self._read(name, "members") for name in self.folder.names()]
        empty_df = create_literal_df(self.spark, [], _SCHEMAS["members"])
        members = reduce(DataFrame.union, member_dfs, empty_df)
        members = members.withColumn("group", struct("text_sha256", "first_id"))
        groups = members.groupBy("group").agg(
            F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
        )
        is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
        joined = join_lookup(members, groups, ["group"])
        return joined.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")

    def _read(self, snapshot: str, table: str) -> DataFrame:
        return self.spark.read.schema(_SCHEMAS[table]).parquet(
            (self.folder / snapshot / table).uri
        )

    def _digested(self, batch: DataFrame) -> DataFrame:
        def parse_uint32(start: int) -> Column:
            return conv(substring("text_sha256", start, 8), 16, 10).cast("bigint")

        text = lower_ascii(coalesce(col("text").cast("string"), lit("")))
        key = shiftrightunsigned(
            shiftleft(parse_uint32(1), 32).bitwiseOR(parse_uint32(9)),
            64 - self.key_bits,
        )
        texts = batch.select(doc_id(), text.alias("text"))
        return texts.withColumn("text_sha256", sha2("text", 256)).withColumn("key", key)

    def _members(self, texts: DataFrame, workspace: Workspace) -> DataFrame:
        key_counts = workspace.store(texts.groupBy("key").count())
        duplicate_keys = key_counts.where(col("count") > 1).select("key")
        prior_texts = []
        for snapshot in self.folder.names():
            first_occurrences = _get_first_occurrences(self._read(snapshot, "members"))
            matches = workspace.store(
                first_occurrences.join(
                    self._screen(key_counts, snapshot), "key", "left_semi"
                )
            )
            duplicate_keys = duplicate_keys.union(matches.select("key"))
            join_key = xxhash64("key", "doc_id")
            prior_texts.append(
                semi_join_keys(
                    self._read(snapshot, "texts"), join_key, matches.select(join_key)
                )
            )

        duplicate_keys = workspace.store(duplicate_keys.distinct())
        unique_rows = anti_join_keys(texts.drop("text"), col("key"), duplicate_keys)
        unique_rows = unique_rows.withColumns(
            {"seen": lit(False), "first_id": col("doc_id")}
        )
        candidates = workspace.store(semi_join_keys(texts, col("key"), duplicate_keys))
        return unique_rows.unionByName(
            _resolve_duplicates_by_bytes(candidates, prior_texts)
        )

    def _filters(self, first_occurrences: DataFrame) -> DataFrame:
        min_filters = math.ceil(first_occurrences.count() / self.keys_per_filter)
        num_partitions = max(min_filters, get_shuffle_partitions(self.spark))

        def build_filter(keys: pa.Table) -> pa.Table:
            fuse_filter = FuseFilter.of(keys["key"].to_numpy().view(np.uint64))
            return pa.table(
                {
                    "part": keys["part"][:1],
                    "parts": [num_partitions],
                    "seed": [fuse_filter.seed],
                    "segment_length": [fuse_filter.segment_length],
                    "table": pack_arrays(fuse_filter.table),
                }
            )

        keys = first_occurrences.select(
            "key", pmod("key", lit(num_partitions)).alias("part")
        )
        return keys.groupBy("part").applyInArrow(build_filter, _SCHEMAS["filters"])

    def _screen(self, keys: DataFrame, snapshot: str) -> DataFrame:
        """Return keys that may be in the snapshot. Large batches are salted to limit group size."""
        filters = self._read(snapshot, "filters")
        num_partitions = filters.agg(F.max("parts")).first()[0] or 1
        num_salts = max(
            1, math.ceil(keys.count() / num_partitions / self.keys_per_filter)
        )
        salted_keys = keys.select(
            "key",
            pmod("key", lit(num_partitions)).alias("part"),
            pmod(F.hash("key"), lit(num_salts)).alias("lane"),
        )
        replicated_filters = filters.withColumn(
            "lane", explode(sequence(lit(0), lit(num_salts - 1)))
        )
        cogrouped = salted_keys.groupBy("part", "lane").cogroup(
            replicated_filters.groupBy("part", "lane")
        )
        return cogrouped.applyInArrow(_filter_candidate_keys, "key bigint")


def _get_first_occurrences(members: DataFrame) -> DataFrame:
    """Return one row for each text first seen in this snapshot."""
    is_first = ~col("seen") & col("doc_id").eqNullSafe(col("first_id"))
    return members.where(is_first).select("key", "doc_id").distinct()


def _filter_candidate_keys(asked: pa.Table, stored: pa.Table) -> pa.Table:
    keys = asked.select(["key"])
    if not len(stored) or not len(keys):
        return keys[:0]
    table, _ = unpack_arrays(stored["table"], np.uint8)
    fuse_filter = FuseFilter(
        stored["seed"][0].as_py(), stored["segment_length"][0].as_py(), table
    )
    return keys.filter(fuse_filter.may_contain(keys["key"].to_numpy().view(np.uint64)))


def _resolve_duplicates_by_bytes(
    candidates: DataFrame, prior_texts: list[DataFrame]
) -> DataFrame:
    """Group new and prior texts by exact content, and assign each new row its group's ``first_id``."""
    seen_dfs = [texts.withColumn("seen", lit(True)) for texts in prior_texts]
    all_texts = reduce(
        DataFrame.unionByName, seen_dfs, candidates.withColumn("seen", lit(False))
    )
    first_occurrence = F.max(struct("seen", col("doc_id").alias("first_id"))).alias(
        "first"
    )
    joined = join_lookup(
        candidates,
        all_texts.groupBy("key", "text").agg(first_occurrence),
        ["key", "text"],
    )
    return joined.select("doc_id", "text_sha256", "key", "first.*")
