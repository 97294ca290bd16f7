"""Connected components and PageRank over edge DataFrames (``src``, ``dst``).

Both run iterative joins until convergence, checkpointing to tables to truncate their lineage.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from orderflow.operators.joins import find_hot_keys, join_lookup, salted_join
from orderflow.sources.scratch import (
    IterationCheckpoint,
    materialize,
    create_scratch_staging_path,
)

# Takes edges and a seed, and proposes reachable nodes as labels (``component``) for each ``node``.
# Each label has a random priority (``draw``) that depends only on that label and the seed.
LabelProposer = Callable[[DataFrame, int], DataFrame]

_STEPS_PER_CHECK = 7

# A node's scores since the last convergence check, oldest first.
_SCORE_HISTORY_COLUMNS = [f"score_{step}" for step in range(_STEPS_PER_CHECK + 1)]


def connected_components(
    edges: DataFrame, proposer: LabelProposer | None = None
) -> DataFrame:
    """Return the ``component`` label of every ``node`` that has an edge to another node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node takes the candidate
    label with the lowest ``draw``, and the graph shrinks by a constant factor per iteration, even
    on a long chain. By default, a node's candidates are itself and its neighbours. A ``proposer``
    that includes more distant nodes finds the same components in fewer iterations.
    """
    contractions = []
    edge_checkpoint = IterationCheckpoint("edges")
    label_checkpoint = IterationCheckpoint("labels")
    edges = edge_checkpoint.store(_normalize_edges(edges))
    while not edges.isEmpty():
        candidates = (proposer or _propose_min_endpoints)(
            edges, len(contractions)
        ).groupBy("node")
        staging_path = create_scratch_staging_path(edges.sparkSession, "choices")
        assignments = materialize(
            candidates.agg(min_by("component", "draw").alias("component")), staging_path
        )
        contractions.append((assignments, staging_path))
        contracted_edges = _relabel_nodes(
            _relabel_nodes(edges, "src", assignments), "dst", assignments
        )
        edges = edge_checkpoint.store(_normalize_edges(contracted_edges))

    labels = edges.toDF("node", "component")
    for assignments, staging_path in reversed(contractions):
        labels = label_checkpoint.store(
            _relabel_nodes(assignments, "component", labels)
        )
        staging_path.discard()
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    return edges.where(col("src") != col("dst")).select(*endpoints).distinct()


def _propose_min_endpoints(edges: DataFrame, seed: int) -> DataFrame:
    """For each edge, propose the endpoint with the lower ``draw`` as a label for both endpoints."""
    endpoints = [
        struct(
            xxhash64(lit(seed), endpoint).alias("draw"),
            col(endpoint).alias("component"),
        )
        for endpoint in ("src", "dst")
    ]
    node = explode(array("src", "dst")).alias("node")
    return edges.select(node, least(*endpoints).alias("lesser")).select(
        "node", "lesser.*"
    )


def _relabel_nodes(df: DataFrame, col_name: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``col_name`` with its component label, if it has one."""
    lookup = labels.select(
        col("node").alias(col_name), col("component").alias("_label")
    )
    joined = join_lookup(df, lookup, [col_name], "left")
    return joined.withColumn(col_name, coalesce("_label", col_name)).select(*df.columns)


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each ``node`` with ``weight_in``, ``weight_out`` and its PageRank ``score``.

    ``edges`` must have one row per pair of distinct nodes, with a ``weight``. Teleportation and
    the scores of dangling nodes are distributed uniformly. Since both only scale the result, each
    iteration sets a node's score to 1 plus its incoming contributions, and scores are normalised
    to sum to 1 at the end. Iteration stops when the relative L1 change is below ``tolerance``.
    """
    degrees = materialize(_compute_weighted_degrees(nodes, edges))
    transitions = materialize(_build_transitions(degrees, edges, damping))
    hot_keys = find_hot_keys(transitions, ["node"])
    scores = degrees.select(
        "node", lit(1 / (1 - damping)).alias(_SCORE_HISTORY_COLUMNS[0])
    )
    checkpoint = IterationCheckpoint("scores")
    can_extrapolate = True
    prev_residual = math.inf
    while True:
        for _ in range(_STEPS_PER_CHECK):
            scores = _run_iteration(scores, transitions, hot_keys)
        history = checkpoint.store(scores)

        total_score, residual, gram_matrix = _measure_convergence(history)
        if not total_score or residual < tolerance * total_score:
            score = col(_SCORE_HISTORY_COLUMNS[-1]) / lit(total_score)
            return degrees.join(history.select("node", score.alias("score")), "node")

        # Plain iteration guarantees this convergence rate. Stop extrapolating if it is ever slower.
        can_extrapolate &= residual <= prev_residual * damping**_STEPS_PER_CHECK
        start_score = (
            _extrapolate_scores(gram_matrix)
            if can_extrapolate
            else col(_SCORE_HISTORY_COLUMNS[-1])
        )
        scores = history.select("node", start_score.alias(_SCORE_HISTORY_COLUMNS[0]))
        prev_residual = residual


def _compute_weighted_degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    zero = lit(0).cast("bigint")
    weights = (
        nodes.select("node", zero.alias("weight_in"), zero.alias("weight_out"))
        .union(edges.select("dst", "weight", zero))
        .union(edges.select("src", zero, "weight"))
    )
    return weights.groupBy("node").agg(
        *(F.sum(c).alias(c) for c in ("weight_in", "weight_out"))
    )


def _build_transitions(
    degrees: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Return the damped transition probability (``share``) of each edge.

    Every node also gets a zero-weight self-loop. This retains nodes with no incoming edges and
    carries each node's score history forward, avoiding a second join per iteration.
    """
    out_edges = join_lookup(edges.withColumnRenamed("src", "node"), degrees, ["node"])
    share = damping * col("weight") / col("weight_out")
    transitions = out_edges.select("node", "dst", share.alias("share"))
    return transitions.union(degrees.select("node", "node", lit(0.0)))


def _run_iteration(
    scores: DataFrame, transitions: DataFrame, hot_keys: list[int]
) -> DataFrame:
    """Run one PageRank iteration and append the result as the next score history column."""
    history_cols = scores.columns[1:]
    history_exprs = (
        f"max(if(node = dst, {name}, NULL)) AS {name}" for name in history_cols
    )
    score_expr = f"1 + sum({history_cols[-1]} * share) AS {_SCORE_HISTORY_COLUMNS[len(history_cols)]}"
    contributions = salted_join(transitions, scores, ["node"], hot_keys).groupBy("dst")
    return contributions.agg(
        *map(expr, [*history_exprs, score_expr])
    ).withColumnRenamed("dst", "node")


def _measure_convergence(
    history: DataFrame,
) -> tuple[float | None, float | None, list[list[float]]]:
    """Return the total score, the L1 norm of the last delta, and the Gram matrix of the deltas."""
    deltas = [
        f"({after} - {before})" for before, after in pairwise(_SCORE_HISTORY_COLUMNS)
    ]
    gram_rows = (
        ", ".join(f"sum({left} * {right})" for right in deltas) for left in deltas
    )
    gram_sql = ", ".join(f"array({row})" for row in gram_rows)
    totals = history.selectExpr(
        f"sum({_SCORE_HISTORY_COLUMNS[-1]})",
        f"sum(abs{deltas[-1]})",
        f"array({gram_sql})",
    )
    return tuple(totals.first())


def _extrapolate_scores(gram_matrix: list[list[float]]) -> Column:
    """Return the weighted mean of the score history that minimises the residual.

    This is reduced rank extrapolation (Sidi, 2008). It cuts the iteration count by more than half.
    """
    regularised = np.array(gram_matrix) / np.trace(gram_matrix) + 1e-14 * np.eye(
        _STEPS_PER_CHECK
    )
    weights = np.linalg.solve(regularised, np.ones(_STEPS_PER_CHECK))
    return sum(
        col(name) * float(w)
        for name, w in zip(_SCORE_HISTORY_COLUMNS[1:], weights / weights.sum())
    )
