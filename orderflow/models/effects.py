"""Additive models over high-cardinality factors, such as restaurants and customers.

A score is an intercept plus one effect per factor. Factors are fitted sequentially, each on the
residuals of the previous ones, and the effects of rare levels are shrunk towards zero. Effects are
grouped aggregates stored in tables, so the number of levels is unbounded, and a level not seen
during training has an effect of zero.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from orderflow.functions.columns import ColumnOrName
from orderflow.operators.joins import join_lookup
from orderflow.sources.files import Location
from orderflow.sources.scratch import materialize


@dataclass(frozen=True)
class Factor:
    """A categorical feature. ``prior_weight`` is the per-level pseudo-count used for shrinkage."""

    level: ColumnOrName
    prior_weight: float


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    factors: Sequence[Factor]
    effects: Sequence[DataFrame]

    def score(self, df: DataFrame) -> DataFrame:
        """Add a non-null ``score`` column."""
        level_cols = _hash_factor_levels(self.factors)
        return _apply_effects(
            df.withColumns(level_cols), self.intercept, self.effects
        ).drop(*level_cols)

    def save(self, folder: Location) -> None:
        """Save the model to a new folder. Until saved, its tables exist only in scratch storage."""
        for i, effect_df in enumerate(self.effects):
            effect_df.write.parquet((folder / f"effects-{i}").uri)
        (folder / "intercept").write_text(repr(self.intercept))

    @classmethod
    def load(cls, folder: Location, factors: Sequence[Factor]) -> AdditiveModel:
        """Load a saved model. ``factors`` must match those it was fitted with."""
        intercept = float((folder / "intercept").read_text())
        paths = (folder / f"effects-{i}" for i in range(len(factors)))
        return cls(
            intercept, factors, [folder.spark.read.parquet(path.uri) for path in paths]
        )


def fit_additive(
    df: DataFrame,
    target: Column,
    factors: Sequence[Factor],
    intercept: Column,
    effect: Callable[[float, float], Column],
) -> AdditiveModel:
    """Fit an additive model on the rows with a non-null ``target``.

    ``intercept`` aggregates the ``target`` column over all training rows. ``effect`` takes the
    fitted intercept and a prior weight, and returns a per-level aggregate of ``target`` and the
    current ``score``.
    """
    level_cols = _hash_factor_levels(factors)
    encoded_df = df.withColumns({**level_cols, "target": target})
    training_df = materialize(encoded_df.select(*level_cols, "target").dropna())
    intercept_value = training_df.agg(intercept).first()[0]
    effects: list[DataFrame] = []
    for level, factor in zip(level_cols, factors):
        by_level = _apply_effects(training_df, intercept_value, effects).groupBy(level)
        estimate = effect(intercept_value, factor.prior_weight).alias("_effect")
        effects.append(materialize(by_level.agg(estimate)))
    return AdditiveModel(intercept_value, factors, effects)


def _hash_factor_levels(factors: Sequence[Factor]) -> dict[str, Column]:
    """Return a hashed level column per factor. Hashing makes null a level of its own."""
    return {f"_level{i}": xxhash64(factor.level) for i, factor in enumerate(factors)}


def _apply_effects(
    df: DataFrame, intercept: float, effects: Sequence[DataFrame]
) -> DataFrame:
    scored_df = df.withColumn("score", lit(intercept))
    for effect_df in effects:
        joined_df = join_lookup(scored_df, effect_df, effect_df.columns[:1], "left")
        score = col("score") + coalesce("_effect", lit(0.0))
        scored_df = joined_df.withColumn("score", score).drop("_effect")
    return scored_df
