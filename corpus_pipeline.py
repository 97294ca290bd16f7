"""Pipeline that turns raw documents into a sharded training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables. Every
stage except the last preserves its input columns.

``run`` uses scratch storage. ``build_corpus`` persists each stage and can resume after a failure::

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    octet_length,
    struct,
    to_json,
    when,
    zeroifnull,
)

from orderflow.llm.columns import unused_column_name
from orderflow.llm.decontamination import drop_contaminated
from orderflow.llm.near_duplicates import drop_near_duplicates
from orderflow.llm.quality import score_quality
from orderflow.llm.queries import (
    MIN_QUALITY,
    read_corpus_table,
    train_quality_model,
    build_weighted_mix,
)
from orderflow.llm.sharding import write_shards
from orderflow.llm.storage import Workspace, write_table
from orderflow.session import get_or_create_session
from orderflow.sources.files import StagingPath, Location, PathLike
from orderflow.sources.scratch import discard_scratch, create_scratch_dir
from orderflow.sources.tables import get_table_path

_INPUTS = ("documents", "labels", "benchmark")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or blank text.

    If there are no labels, only null and blank texts are dropped. IDs, duplicates and other
    columns do not affect the result.
    """
    score_col = unused_column_name(docs, "score")
    scored_df = score_quality(
        docs, train_quality_model(spark, sf_dir), column=score_col
    )
    return scored_df.where(col(score_col) >= MIN_QUALITY).drop(score_col)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep a single row, with the lowest ID, from each cluster of near-duplicates.

    Near-duplicates have at least 80% similarity on five-word shingles. Rows with no ID or no
    words are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing a benchmark item. Keep all others, including nulls and duplicates."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target share of words.

    Repeated documents keep their ID. One document per source may be truncated to fit the budget,
    in which case its ``n_chars`` is updated. Documents with no words are dropped.
    """
    epoch_col = unused_column_name(docs, "epoch")
    original_length_col = unused_column_name(docs, "whole")
    text_length = length("text")
    mixed_df = build_weighted_mix(
        docs.withColumn(original_length_col, text_length)
    ).rows(epoch_col)
    if "n_chars" in docs.columns:
        truncated_length = when(
            text_length < col(original_length_col),
            text_length.cast(docs.schema["n_chars"].dataType),
        )
        mixed_df = mixed_df.withColumn("n_chars", coalesce(truncated_length, "n_chars"))
    return mixed_df.drop(epoch_col, original_length_col)


def split_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows to shards of at most 64 MiB of text and return the written rows.

    Adds ``shard``, ``local_depth``, ``n_bytes`` and ``shard_bytes``, replacing any existing
    columns with those names.
    """
    return write_shards(docs, create_scratch_dir(spark, "shards"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", split_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, storing intermediate results as Parquet. Empty input returns no rows."""
    *preprocessing_stages, (_, write_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir)
    with Workspace() as workspace:
        for _, stage in preprocessing_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return write_stage(spark, docs, sf_dir)


def build_corpus(spark: SparkSession, sf_dir: str, output: PathLike) -> DataFrame:
    """Write each stage's table to ``output/STAGE`` and return statistics by stage and source.

    Tables are published atomically and existing ones are skipped, so a rerun resumes where the
    previous run stopped. Raises ``ValueError`` if the path, file count or size of an input has
    changed. The last table contains the shards. The report columns are ``step`` (0 for the input),
    ``stage``, ``source``, ``documents`` and ``text_bytes``. Empty tables produce no report rows.
    """
    folder = Location(spark, output)
    folder.require_atomic_renames()
    _check_or_record_inputs(folder, sf_dir)
    docs = read_corpus_table(spark, sf_dir)
    tables = {"input": docs}
    for name, stage in STAGES:
        if not (folder / name).exists():
            staging = StagingPath(folder)
            if stage is split_into_shards:
                write_shards(docs, staging.location)
            else:
                write_table(stage(spark, docs, sf_dir), staging.location)
            staging.publish_as(folder / name)
        docs = tables[name] = spark.read.schema(docs.schema).parquet(
            (folder / name).uri
        )
    reports = (
        _summarize_by_source(step, name, table)
        for step, (name, table) in enumerate(tables.items())
    )
    return reduce(DataFrame.union, reports)


def _check_or_record_inputs(folder: Location, sf_dir: str) -> None:
    paths = (Location(folder.spark, get_table_path(sf_dir, name)) for name in _INPUTS)
    manifest = "".join(
        "{}: {} files, {} bytes\n".format(path, *path.extent()) for path in paths
    )
    manifest_path = folder / "_inputs"
    if not manifest_path.exists():
        staging = StagingPath(folder)
        staging.location.write_text(manifest)
        staging.publish_as(manifest_path)
    elif manifest_path.read_text() != manifest:
        raise ValueError(
            f"{folder} was begun from the other inputs in {manifest_path}; take a new one"
        )


def _summarize_by_source(step: int, stage: str, docs: DataFrame) -> DataFrame:
    text_bytes = zeroifnull(F.sum(octet_length("text"))).alias("text_bytes")
    totals_df = docs.groupBy("source").agg(count("*").alias("documents"), text_bytes)
    return totals_df.select(lit(step).alias("step"), lit(stage).alias("stage"), "*")


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "tables", help=f"the folder with the tables {', '.join(_INPUTS)}"
    )
    parser.add_argument("output", help="a new folder, or that of a run to resume")
    args = parser.parse_args(argv)
    try:
        report_df = build_corpus(
            get_or_create_session("corpus"), args.tables, args.output
        ).orderBy("step", "source")
        for (line,) in report_df.select(to_json(struct("*"))).toLocalIterator():
            print(line)
    finally:
        discard_scratch()


if __name__ == "__main__":
    main()
