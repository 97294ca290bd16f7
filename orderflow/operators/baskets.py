"""Frequent itemset mining over dishes, using pattern growth (Han, Pei and Yin, 2000).

Itemsets are extended one dish at a time, in name order. The baskets containing a frequent itemset
are projected to their suffixes (the dishes that sort after it), and only frequent extensions are
explored further. Baskets with the same suffix are merged into one weighted row.

Spark's built-in FP-growth has one global minimum support, whereas here it is set per restaurant.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
)

from orderflow.operators.customers import filter_purchases
from orderflow.operators.joins import join_lookup
from orderflow.sources.scratch import IterationCheckpoint, materialize

_BASKET_KEYS = ("restaurant_name", "customer_name", "created_at")
_ITEMSET_KEYS = ("restaurant_name", "all_baskets", "item_set")


def find_frequent_itemsets(
    orders: DataFrame, min_baskets: int = 5, min_percent: int = 1
) -> DataFrame:
    """Return each restaurant's itemsets of two or more dishes that meet both support thresholds.

    A basket is the set of dishes one customer ordered from one restaurant at the same timestamp.
    """
    basket_count = col("baskets")
    is_frequent = (basket_count >= min_baskets) & (
        basket_count * 100 >= col("all_baskets") * min_percent
    )

    suffixes = _extend_itemsets(_frequent_dishes_by_basket(orders, is_frequent))
    results = []
    checkpoint = IterationCheckpoint("remainders")
    while True:
        suffixes = checkpoint.store(suffixes)
        extensions = materialize(_count_extensions(suffixes).where(is_frequent))
        results.append(extensions)
        if extensions.isEmpty():
            break
        suffixes = _extend_itemsets(_prune_infrequent_extensions(suffixes, extensions))

    item_set = array_append("item_set", col("item"))
    return reduce(DataFrame.unionByName, results).select(
        "restaurant_name",
        item_set.alias("item_set"),
        size(item_set).alias("set_size"),
        basket_count,
        (basket_count / col("all_baskets")).alias("support"),
    )


def _frequent_dishes_by_basket(orders: DataFrame, is_frequent: Column) -> DataFrame:
    """Return one row per basket, with an empty itemset and its sorted frequent dishes in ``rest``.

    Infrequent dishes are dropped before ``collect_list``. At a threshold of p percent, this caps
    each array at 100 / p times the restaurant's mean basket size, regardless of its original size.
    """
    line_items = materialize(
        filter_purchases(orders).select(*_BASKET_KEYS, "item").distinct()
    )
    basket_totals = line_items.groupBy("restaurant_name").agg(
        count_distinct("customer_name", "created_at").alias("all_baskets")
    )
    dish_counts = line_items.groupBy("restaurant_name", "item").agg(
        count("*").alias("baskets")
    )
    frequent_dishes = join_lookup(
        dish_counts, materialize(basket_totals), ["restaurant_name"]
    ).where(is_frequent)
    filtered_items = join_lookup(
        line_items, materialize(frequent_dishes), ["restaurant_name", "item"]
    )
    return filtered_items.groupBy(*_BASKET_KEYS, "all_baskets").agg(
        array().cast("array<string>").alias("item_set"),
        sort_array(collect_list("item")).alias("rest"),
        lit(1).alias("baskets"),
    )


def _extend_itemsets(suffixes: DataFrame) -> DataFrame:
    """Extend each itemset by each dish in ``rest`` but the last. Later dishes stay in ``rest``."""
    suffix_size = size("rest")
    candidates = suffixes.where(suffix_size > 1).select(
        "*", posexplode(F.slice("rest", 1, suffix_size - 1)).alias("place", "item")
    )
    extended = candidates.withColumns(
        {
            "item_set": array_append("item_set", col("item")),
            "rest": F.slice("rest", col("place") + 2, suffix_size),
        }
    )
    return extended.groupBy(*_ITEMSET_KEYS, "rest").agg(
        F.sum("baskets").alias("baskets")
    )


def _count_extensions(suffixes: DataFrame) -> DataFrame:
    """For each itemset and dish in its suffix, count the baskets that contain both."""
    exploded = suffixes.withColumn("item", explode("rest"))
    return exploded.groupBy(*_ITEMSET_KEYS, "item").agg(
        F.sum("baskets").alias("baskets")
    )


def _prune_infrequent_extensions(
    suffixes: DataFrame, extensions: DataFrame
) -> DataFrame:
    """Filter each ``rest`` array to the dishes that are frequent extensions of its itemset."""
    frequent_items = extensions.groupBy(*_ITEMSET_KEYS).agg(
        collect_list("item").alias("followed")
    )
    joined = join_lookup(
        suffixes, frequent_items.where(size("followed") > 1), _ITEMSET_KEYS
    )
    return joined.withColumn("rest", sort_array(array_intersect("rest", "followed")))
