"""Predefined queries over a directory of corpus tables, each stored as ``NAME.parquet``.

* ``documents``: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.
* ``labels``: a ``quality`` label (0 or 1) for a subset of ``doc_id`` values.
* ``benchmark``: ``item_id`` and ``text`` of test items that must be excluded from training.
* ``conversations``: ``conv_id``, ``turn``, ``role`` and ``text``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    percentile_approx,
    sha2,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from orderflow.llm.chat_layouts import normalize_turns
from orderflow.llm.chat_template import ChatTemplate, format_chats, extract_loss_text
from orderflow.llm.decontamination import flag_contaminated
from orderflow.llm.exact_duplicates import SnapshotStore
from orderflow.llm.language_model import score_corpus
from orderflow.llm.licenses import SHORT_NOTICES, scan_licenses
from orderflow.llm.mixing import MixPlan, assign_cyclic_weights, mix_sources
from orderflow.llm.near_duplicates import near_duplicate_groups
from orderflow.llm.quality import QualityModel, fit_quality, score_quality
from orderflow.llm.secret_scan import (
    KNOWN_SECRET_RULES,
    RANDOM_KIND,
    fit_randomness,
    identifier_samples,
    random_samples,
    scan_secrets,
)
from orderflow.llm.sharding import write_shards
from orderflow.llm.storage import store
from orderflow.sources.scratch import create_scratch_dir
from orderflow.sources.tables import get_table_path

MIN_QUALITY = 0.7
SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, name))


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold, based on the CRC32 of its id."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(2)


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents, holding out a quarter of them."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out(4))
    return fit_quality(read_corpus_table(spark, data_dir), labels)


def build_weighted_mix(documents: DataFrame) -> MixPlan:
    """Plan a corpus-sized mix, assigning ``SOURCE_WEIGHTS`` to the sources round-robin."""
    return mix_sources(documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS))


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards of at most 64 MiB of text and return the shard assignments."""
    stored = write_shards(
        read_corpus_table(spark, data_dir), create_scratch_dir(spark, "shards")
    )
    return stored.select("doc_id", "shard", "local_depth", "n_bytes", "shard_bytes")


def compute_chat_digests(records: DataFrame) -> DataFrame:
    """Format and store each conversation (``conv_id``, JSON ``record``), then re-read and hash it.

    ``turns_sha256`` covers every role and text, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text selected by the loss mask.
    """
    template = ChatTemplate()
    formatted = col("formatted")
    chats = format_chats(normalize_turns(records), template)
    stored = store(chats.select("conv_id", "layout", "formatted", "loss_spans"))
    parsed = stored.withColumns(
        {
            "turns": template.parse(formatted),
            "learned": template.unescape(
                extract_loss_text(formatted, col("loss_spans"))
            ),
        }
    )
    lines = transform("turns", lambda t: concat_ws("\n", t["role"], t["text"], lit("")))
    return parsed.select(
        "conv_id",
        array_size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("learned").cast("bigint").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        length(formatted).cast("bigint").alias("formatted_chars"),
        "layout",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and best score. The baseline uses short notices only."""

    def join_labels(matches_col: str) -> Column:
        return array_join(sort_array(array_distinct(col(matches_col)["label"])), ",")

    short_notice_names = [template.name for template in SHORT_NOTICES]
    base_matches = F.filter(
        "licenses", lambda match: match["template"].isin(short_notice_names)
    )
    scanned = scan_licenses(read_corpus_table(spark, data_dir)).withColumn(
        "base", base_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        join_labels("base").alias("base_labels"),
        join_labels("licenses").alias("labels"),
        zeroifnull(array_max("licenses.score")).alias("score"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag the documents held out from training."""
    scored = score_quality(
        read_corpus_table(spark, data_dir), train_quality_model(spark, data_dir)
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out(4).alias("held_out"), "score", predicted)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates across a snapshot (the lower half of ids) and a new batch (the rest).

    The document with the largest id in each group is kept.
    """
    documents = read_corpus_table(spark, data_dir)
    median_id = documents.agg(percentile_approx("doc_id", 0.5)).first()[0]
    is_older = (col("doc_id") <= lit(median_id)).eqNullSafe(True)
    snapshots = SnapshotStore(spark, create_scratch_dir(spark, "snapshots"))
    snapshots.add("older", documents.where(is_older))
    snapshots.add("newer", documents.where(~is_older))
    return snapshots.groups()


EXACT_DUPLICATES_SQL = """
WITH texts AS (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM texts WINDOW equal AS (PARTITION BY text)
"""


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as kind:start:end. The baseline uses regex rules only."""

    def format_spans(spans: Column) -> Column:
        texts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(texts, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("secrets", lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    documents = read_corpus_table(spark, data_dir)
    model = fit_randomness(identifier_samples(documents).union(random_samples(spark)))
    base_spans = F.filter("secrets", lambda span: span["kind"] != RANDOM_KIND)
    return scan_secrets(documents, model).select(
        "doc_id",
        *(
            count_spans(rule.kind).alias(f"n_{rule.kind}")
            for rule in KNOWN_SECRET_RULES
        ),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_spans(RANDOM_KIND).alias("n_random"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on the corpus, holding out a seventh."""
    scored = score_corpus(read_corpus_table(spark, data_dir), ~is_held_out(7))
    return scored.scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(scored.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 0.85."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir), shingle_words=3, threshold=0.85
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the matching item."""
    return flag_contaminated(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation when sources are mixed at their target weights."""
    return build_weighted_mix(read_corpus_table(spark, data_dir)).allocation()
