"""Recommend restaurants that a customer has not ordered from yet.

Each customer is assigned a *home* restaurant by a TF-IDF-style weight, which favours restaurants
they order from often and few other customers do. A restaurant's score is the share of customers
with the same home who have ordered from it, smoothed towards its share among all customers.

This defines a score for every customer-restaurant pair, but no cross join is needed. For a customer
who has tried t restaurants, the top n are within the first t + n of either their home's ranking or
the global ranking, so the cost scales with the number of visits and the results remain exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    least,
    lit,
    log,
    max_by,
    sequence,
    struct,
    xxhash64,
)

from orderflow.operators.joins import join_lookup
from orderflow.operators.ordered import OrderedGroups, row_number
from orderflow.operators.ranking import top_per_key
from orderflow.session import get_shuffle_partitions
from orderflow.sources.scratch import materialize

# Pseudo-count of customers used to smooth each home's shares towards the global shares.
PRIOR_CUSTOMERS = 5

_RANKS_PER_CHUNK = 1000
_PAIR_KEYS = ("customer_name", "restaurant_name")


def recommend_restaurants(orders: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` highest-scoring unvisited restaurants per customer in ``orders``."""
    visits = materialize(orders.groupBy(*_PAIR_KEYS).agg(count("*").alias("orders")))
    total_customers = visits.select("customer_name").distinct().count()
    popularity = visits.groupBy("restaurant_name").agg(count("*").alias("customers"))
    global_ranking = _rank_restaurants(popularity, [], ["customers"])
    customers = materialize(
        _find_home_restaurants(visits, global_ranking, total_customers)
    )

    visits_with_home = join_lookup(visits, customers, ["customer_name"])
    home_counts = visits_with_home.groupBy("home", "restaurant_name").agg(
        count("*").alias("alike")
    )
    home_counts = join_lookup(
        home_counts, global_ranking.drop("rank"), ["restaurant_name"]
    )
    home_ranking = _rank_restaurants(home_counts, ["home"], ["alike", "customers"])

    ranks = _explode_ranks(customers, col("tried") + top_n)
    home_candidates = join_lookup(ranks, home_ranking, ["home", "rank"])
    global_candidates = join_lookup(ranks, global_ranking, ["rank"]).withColumn(
        "alike", lit(0)
    )
    candidates = _score_candidates(
        home_candidates.unionByName(global_candidates), home_ranking, total_customers
    )

    # Union in visits as unscored rows to filter out restaurants the customer has already tried.
    by_pair = candidates.unionByName(visits, allowMissingColumns=True).groupBy(
        *_PAIR_KEYS
    )
    merged = by_pair.agg(F.max("score").alias("score"), count("orders").alias("visits"))
    unvisited = merged.where(col("visits") == 0)
    recommendations = top_per_key(
        unvisited, ["customer_name"], [desc("score"), "restaurant_name"], top_n
    )
    return recommendations.select(
        "customer_name", "position", "restaurant_name", "score"
    )


def _rank_restaurants(
    restaurants: DataFrame, group_keys: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Add each restaurant's ``rank`` within its group, ordered by ``count_cols`` descending."""
    sort_keys = [*(-col(name) for name in count_cols), xxhash64("restaurant_name")]
    ranked = OrderedGroups.of(materialize(restaurants), group_keys, sort_keys).scan(
        rank=row_number()
    )
    return materialize(ranked.rows())


def _find_home_restaurants(
    visits: DataFrame, global_ranking: DataFrame, total_customers: int
) -> DataFrame:
    """Return each customer's ``home`` restaurant and the number of restaurants ``tried``."""
    customers = col("customers")
    # Down-weight very rare names, such as typos, which have too few customers to learn from.
    idf_weight = (
        log(1 + total_customers / customers) * customers / (customers + PRIOR_CUSTOMERS)
    )
    sort_key = struct(col("orders") * idf_weight, "restaurant_name")
    by_customer = join_lookup(visits, global_ranking, ["restaurant_name"]).groupBy(
        "customer_name"
    )
    return by_customer.agg(
        max_by("restaurant_name", sort_key).alias("home"), count("*").alias("tried")
    )


def _explode_ranks(customers: DataFrame, max_rank: Column) -> DataFrame:
    """Emit one row per ``rank`` up to ``max_rank``, chunked to spread the work across tasks."""
    chunks = customers.withColumn(
        "run", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_CHUNK)))
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(customers.sparkSession), "customer_name", "run"
    )
    chunk_end = least(col("run") + _RANKS_PER_CHUNK - 1, max_rank)
    return repartitioned.withColumn("rank", explode(sequence("run", chunk_end)))


def _score_candidates(
    candidates: DataFrame, home_ranking: DataFrame, total_customers: int
) -> DataFrame:
    homes = home_ranking.where(col("home") == col("restaurant_name"))
    with_home_size = join_lookup(
        candidates, homes.select("home", col("alike").alias("home_size")), ["home"]
    )
    smoothed_count = col("alike") + PRIOR_CUSTOMERS * col("customers") / total_customers
    return with_home_size.select(
        *_PAIR_KEYS,
        (smoothed_count / (col("home_size") + PRIOR_CUSTOMERS)).alias("score"),
    )
