"""Graph operators for restaurants: name variant clustering and customer switching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    md5,
    min_by,
    overlay,
    sequence,
    struct,
    unhex,
    unix_micros,
)

from orderflow.functions.text import normalize_name
from orderflow.operators.customers import filter_purchases
from orderflow.operators.graphs import connected_components, page_rank
from orderflow.operators.joins import join_lookup
from orderflow.operators.ordered import OrderedGroups, previous_row
from orderflow.session import get_shuffle_partitions
from orderflow.sources.scratch import materialize


def _md5_digest(text: Column) -> Column:
    return unhex(md5(text))


def cluster_name_variants(orders: DataFrame) -> DataFrame:
    """Map each restaurant name to its canonical name, the variant with the most orders.

    Two names are linked if their normalized forms have an edit distance of at most 1. Clusters are
    the connected components of the resulting graph.
    """
    counts = orders.groupBy("restaurant_name").agg(count("*").alias("order_count"))
    normalized = normalize_name("restaurant_name")
    names = materialize(
        counts.withColumns({"plain": normalized, "node": _md5_digest(normalized)})
    )

    components = connected_components(
        _build_one_edit_edges(names.select("node", "plain"))
    )
    members = join_lookup(names, components, ["node"], "left").select(
        "restaurant_name", "order_count", coalesce("component", "node").alias("cluster")
    )
    sort_key = struct(-col("order_count"), "restaurant_name")
    clusters = members.groupBy("cluster").agg(
        min_by("restaurant_name", sort_key).alias("canonical_name"),
        count("*").alias("cluster_names"),
        F.sum("order_count").alias("cluster_orders"),
    )
    return join_lookup(members, materialize(clusters), ["cluster"]).drop("cluster")


def _build_one_edit_edges(names: DataFrame) -> DataFrame:
    """Build edges connecting all names at edit distance 1, without pairwise comparison.

    Each name gets a blocking key for every (prefix, suffix) pair left by removing at most one
    character. Two names are one edit apart if and only if they share a key, so each is linked to
    the minimum node in its block. Block size is bounded by the size of the alphabet.
    """
    normalized = col("plain")
    split_pos = col("cut")
    # Repartition first, because each name explodes into two rows per character.
    repartitioned = names.distinct().repartition(
        get_shuffle_partitions(names.sparkSession), "node"
    )
    splits = repartitioned.withColumn(
        "cut", explode(sequence(lit(0), length(normalized)))
    )
    deletion_key = _md5_digest(overlay(normalized, lit(""), split_pos + 1, 1))
    keyed = splits.select(
        "node", split_pos, explode(array("node", deletion_key)).alias("ends")
    )
    min_node = F.min("node").over(Window.partitionBy("cut", "ends"))
    return keyed.select(col("node").alias("src"), min_node.alias("dst"))


def count_restaurant_switches(orders: DataFrame) -> DataFrame:
    """Count switches from restaurant ``src`` to ``dst`` between a customer's consecutive orders."""
    sort_keys = [unix_micros("created_at"), "order_id"]
    histories = OrderedGroups.of(orders, ["customer_name"], sort_keys)
    with_previous = histories.scan(before=previous_row("restaurant_name")).rows()
    src = col("before.restaurant_name")
    dst = col("restaurant_name")
    switches = with_previous.where(src != dst).groupBy(
        src.alias("src"), dst.alias("dst")
    )
    return switches.agg(count("*").alias("weight"))


def compute_restaurant_pagerank(orders: DataFrame) -> DataFrame:
    """Score restaurants by PageRank over the graph of customer switches."""
    purchases = filter_purchases(orders)
    nodes = purchases.select(col("restaurant_name").alias("node"))
    ranked = page_rank(nodes, materialize(count_restaurant_switches(purchases)))
    return ranked.withColumnsRenamed(
        {
            "node": "restaurant_name",
            "weight_in": "switches_in",
            "weight_out": "switches_out",
        }
    )
