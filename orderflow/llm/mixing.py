"""Weighted source mixing using native Spark functions.

Each source is assigned a word budget, which is filled with full epochs followed by one partial
epoch. For the partial epoch, documents are ordered by a seeded hash and a prefix sum locates the
word at which the budget is exhausted. This yields one cutoff per source, so applying a mix does
not shuffle any text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    spark_partition_id,
    split,
    when,
    zeroifnull,
)

from orderflow.llm.columns import (
    doc_id,
    document_hash,
    unused_column_name,
    sanitized_text,
    with_lookup_struct,
)
from orderflow.llm.storage import Workspace, store

_SPACE = r"[\x20\x09-\x0D]"
_NOT_SPACE = r"[^\x20\x09-\x0D]"


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan holding the documents, their word counts and the cutoff for each source."""

    documents: DataFrame
    sizes: DataFrame
    cuts: DataFrame
    seed: int

    def allocation(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source`` per row.

        ``target`` is the source's word budget. ``taken`` counts the row's sampled words over all epochs.
        """
        cutoff, size = col("cut"), col("size")
        partial_epoch_words = (
            when(col("draw") < cutoff["draw"], size)
            .when(col("draw") == cutoff["draw"], least(size, cutoff["words"]))
            .otherwise(0)
        )
        return with_lookup_struct(self.sizes, "cut", _source_key(), self.cuts).select(
            "doc_id",
            "size",
            "cut.source_size",
            "cut.target",
            (cutoff["epochs"] * size + partial_epoch_words).alias("taken"),
            "source",
        )

    def rows(self, epoch_column: str = "epoch") -> DataFrame:
        """Return the mixed corpus, with one row per sampled document and zero-based epoch.

        In the partial epoch, the document at a source's cutoff is truncated to fit the budget.
        """
        cutoff_column = unused_column_name(self.documents, "cut")
        cutoff = col(cutoff_column)
        doc_hash = document_hash(self.seed)
        is_at_cutoff = (doc_hash == cutoff["draw"]) & (cutoff["words"] > 0)
        num_copies = cutoff["epochs"] + when(
            (doc_hash < cutoff["draw"]) | is_at_cutoff, 1
        ).otherwise(0)
        words = split("text", f"(?<={_NOT_SPACE})(?={_SPACE})")
        truncated_text = array_join(F.slice(words, 1, cutoff["words"].cast("int")), "")
        should_truncate = (col(epoch_column) == cutoff["epochs"]) & is_at_cutoff
        return (
            with_lookup_struct(self.documents, cutoff_column, _source_key(), self.cuts)
            .where((num_copies > 0) & col("text").rlike(_NOT_SPACE))
            .withColumn(epoch_column, explode(sequence(lit(0), num_copies - 1)))
            .withColumn(
                "text", when(should_truncate, truncated_text).otherwise(col("text"))
            )
            .drop(cutoff_column)
        )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = 1,
) -> MixPlan:
    """Plan a mix of ``fraction`` times the corpus word count, split by ``weight`` per ``source``.

    Each source is capped at ``max_epochs`` times its size. Any shortfall is redistributed to the
    others by weight, and the mix is smaller if all reach their cap. Word budgets are met exactly,
    except that rows with the same id and text split the words at a cutoff evenly, rounded down.

    A null source is treated as a regular source. Sources without a positive weight are excluded,
    and multiple weights for a source are summed. Null and blank texts have no words and are never
    sampled. Null ids and duplicate rows are included as is. Empty input produces an empty mix.
    """
    if fraction < 0 or max_epochs < 1:
        raise ValueError(
            "share must not be negative, and max_epochs must be at least 1"
        )
    word_count = regexp_count(sanitized_text(), lit(f"{_NOT_SPACE}+")).cast("bigint")
    sizes = store(
        documents.select(
            doc_id(),
            "source",
            document_hash(seed).alias("draw"),
            word_count.alias("size"),
        )
    )
    with Workspace() as workspace:
        targets = workspace.store(
            _compute_source_targets(sizes, weights, fraction, max_epochs, workspace)
        )
        return MixPlan(
            documents,
            sizes,
            store(_compute_source_cutoffs(sizes, targets, workspace)),
            seed,
        )


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    sources = documents.select("source").distinct()
    keyed_sources = sources.withColumns({"key": _source_key(), "rank": lit(1)})
    with Workspace() as workspace:
        ranked = _with_running_sums(
            keyed_sources, [], [col("key")], ["rank"], workspace
        )
        weight_index = ((col("running_rank") - 1) % len(weights)).cast("int")
        weight = lit([float(weight) for weight in weights])[weight_index]
        return store(ranked.select("source", weight.alias("weight")))


def _source_key() -> Column:
    """Build a non-null join key that preserves source order, with nulls last."""
    return coalesce(concat(lit("0"), col("source").cast("string")), lit("1"))


def _with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    value_columns: Sequence[str],
    workspace: Workspace,
) -> DataFrame:
    """Add ``running_<name>``, the inclusive cumulative sum per group, for each value column.

    Rows are range-partitioned in sort order to spread large groups across tasks. Each partition
    computes a local running sum, offset by the totals of the preceding partitions.
    """
    # Materialise because range boundaries are sampled and could change on recomputation.
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "range", spark_partition_id()
    )
    partitioned = workspace.store(partitioned)
    totals = partitioned.groupBy(*keys, "range").agg(
        *(F.sum(name).alias(name) for name in value_columns)
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        *keys,
        "range",
        *(
            zeroifnull(F.sum(name).over(preceding_window)).alias(f"running_{name}")
            for name in value_columns
        ),
    )
    partition_window = Window.partitionBy(*keys, "range").orderBy(*order_by)
    running_window = partition_window.rowsBetween(Window.unboundedPreceding, 0)
    sums = {
        f"running_{n}": col(f"running_{n}") + F.sum(n).over(running_window)
        for n in value_columns
    }
    return partitioned.join(offsets, [*keys, "range"]).withColumns(sums).drop("range")


def _compute_source_targets(
    sizes: DataFrame,
    weights: DataFrame,
    fraction: float,
    max_epochs: int,
    workspace: Workspace,
) -> DataFrame:
    """Compute each source's ``target``: its weight times a shared scale, up to its epoch cap.

    Sources reach their cap in order of size-to-weight ratio. Each source yields a candidate scale
    assuming only those with a lower ratio are capped. The true scale is the largest candidate.
    """
    key = _source_key().alias("key")
    size = col("source_size")
    weight = col("weight")
    total_weight = F.sum(weight.cast("double")).alias("weight")
    source_weights = weights.where(weight > 0).groupBy(key).agg(total_weight)
    sources = sizes.groupBy(key).agg(F.sum("size").alias("source_size"))
    sources = workspace.store(sources.join(source_weights, "key", "left"))
    total_words, eligible_words = sources.agg(
        F.sum(size), F.sum(when(weight > 0, size))
    ).first()

    order_by = [(size / weight).desc(), col("key")]
    ranked = _with_running_sums(
        sources.where(weight > 0), [], order_by, ["source_size", "weight"], workspace
    )
    capped_words = max_epochs * ((eligible_words or 0) - col("running_source_size"))
    candidate_scales = (fraction * (total_words or 0) - capped_words) / col(
        "running_weight"
    )
    scale = ranked.agg(F.max(candidate_scales)).first()[0] or 0.0
    target = least(max_epochs * size, scale * zeroifnull(weight))
    return sources.select("key", size, target.alias("target"))


def _compute_source_cutoffs(
    sizes: DataFrame, targets: DataFrame, workspace: Workspace
) -> DataFrame:
    """Compute each source's full ``epochs`` and its partial epoch cutoff (``draw`` and ``words``)."""
    budget = F.round("target").cast("bigint")
    source_size = greatest("source_size", lit(1))
    budgets = targets.withColumns(
        {
            "epochs": call_function("div", budget, source_size),
            "rest": budget % source_size,
        }
    )
    sizes_by_hash = sizes.groupBy(_source_key().alias("key"), "draw").agg(
        F.sum("size").alias("size"), count("*").alias("rows")
    )
    running_sizes = _with_running_sums(
        sizes_by_hash, ["key"], [col("draw")], ["size"], workspace
    )
    remaining_words = col("budget.rest") - (col("running_size") - col("size"))
    cutoffs = (
        with_lookup_struct(
            workspace.store(running_sizes), "budget", col("key"), budgets
        )
        .where((remaining_words >= 0) & (remaining_words < col("size")))
        .select(
            "key",
            "draw",
            call_function("div", remaining_words, col("rows")).alias("words"),
        )
    )
    return budgets.drop("rest").join(cutoffs, "key", "left")
