"""Check frequent itemsets, name clustering and PageRank against brute-force implementations."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from orderflow.operators.baskets import find_frequent_itemsets
from orderflow.operators.graphs import connected_components, page_rank
from orderflow.operators.restaurants import cluster_name_variants
from orderflow.plans import sales
from orderflow.sources.files import StagingPath
from orderflow.sources.scratch import get_run_dir
from orderflow.sources.tables import source_orders
from tests.support import noon_plus, to_multiset, create_df, order, collect_records


def filter_paid_orders_with_timestamp(orders):
    return [row for row in orders if row["amount"] > 0 and row["created_at"]]


def brute_force_frequent_itemsets(orders):
    baskets = defaultdict(set)
    for row in filter_paid_orders_with_timestamp(orders):
        baskets[row["restaurant_name"], row["customer_name"], row["created_at"]].add(
            row["item"]
        )
    basket_counts = Counter(restaurant for restaurant, _, _ in baskets)
    itemset_counts = Counter(
        (restaurant, itemset)
        for (restaurant, _, _), items in baskets.items()
        for size in range(2, len(items) + 1)
        for itemset in combinations(sorted(items), size)
    )
    return [
        {
            "restaurant_name": restaurant,
            "item_set": itemset,
            "set_size": len(itemset),
            "baskets": count,
            "support": count / basket_counts[restaurant],
        }
        for (restaurant, itemset), count in itemset_counts.items()
        if count >= 5 and count * 100 >= basket_counts[restaurant]
    ]


def test_frequent_itemsets_match_brute_force(spark, awkward_tables):
    expected = brute_force_frequent_itemsets(
        collect_records(source_orders(spark, awkward_tables))
    )
    assert expected
    assert to_multiset(sales.frequent_item_sets(spark, awkward_tables)) == to_multiset(
        expected
    )


def test_frequent_itemsets_enforce_min_support_without_size_limit(spark, no_broadcast):
    baskets = ["abcde"] * 6 + ["xy"] * 5 + ["abz"] * 3 + ["a"] * 586
    orders = [
        order(0, created_at=noon_plus(seconds=i), item=item)
        for i, basket in enumerate(baskets)
        for item in basket
    ]
    itemsets = collect_records(find_frequent_itemsets(create_df(spark, orders)))
    assert len(itemsets) == 2**5 - 5 - 1
    assert to_multiset(itemsets) == to_multiset(brute_force_frequent_itemsets(orders))


def within_one_edit(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) <= 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def brute_force_name_clusters(orders):
    counts = Counter(row["restaurant_name"] for row in orders)
    normalized = {name: re.sub(" +", " ", name.strip(" ").lower()) for name in counts}
    clusters = {name: {name} for name in counts}
    for left, right in combinations(counts, 2):
        if within_one_edit(normalized[left], normalized[right]):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        {
            "restaurant_name": name,
            "order_count": counts[name],
            "canonical_name": min(
                members, key=lambda member: (-counts[member], member)
            ),
            "cluster_names": len(members),
            "cluster_orders": sum(counts[member] for member in members),
        }
        for name, members in clusters.items()
    ]


def test_name_clusters_match_brute_force(spark, medium_tables):
    expected = brute_force_name_clusters(
        collect_records(source_orders(spark, medium_tables))
    )
    assert to_multiset(
        sales.restaurant_name_clusters(spark, medium_tables)
    ) == to_multiset(expected)


def test_name_clustering_compares_full_names_by_code_point(spark, no_broadcast):
    long_prefix = "the long house " * 40
    names = [
        "",
        " ",
        "x",
        "🍜",
        "🍜🍣",
        "wxyz",
        "xwyz",
        "Café Uno",
        "Café Uno",
        " CAFÉ   UNO",
    ]
    names += [
        f"{long_prefix}one",
        f"{long_prefix}on",
        f"{long_prefix}two",
        "tab\tbed",
        "tab\t\t\tbed",
    ]
    orders = [
        order(order_id, restaurant_name=name) for order_id, name in enumerate(names)
    ]
    assert to_multiset(cluster_name_variants(create_df(spark, orders))) == to_multiset(
        brute_force_name_clusters(orders)
    )


def test_each_long_chain_forms_one_connected_component(spark):
    edges_df = spark.range(300).selectExpr("id AS src", "id + 2 AS dst")
    components = defaultdict(list)
    for row in connected_components(edges_df).orderBy("node").collect():
        components[row.component].append(row.node)
    assert sorted(components.values()) == [[*range(0, 302, 2)], [*range(1, 302, 2)]]


def test_connected_components_cleans_up_intermediate_tables(spark):
    def list_staging_tables():
        return {
            staging_path.name
            for staging_path in StagingPath.all_below(get_run_dir(spark))
        }

    tables_before = list_staging_tables()
    labels_df = connected_components(
        spark.range(12).selectExpr("id AS src", "id + 1 AS dst")
    )
    assert sorted(
        name.split("-")[0] for name in list_staging_tables() - tables_before
    ) == ["edges", "labels"]
    assert [
        row["count"] for row in labels_df.groupBy("component").count().collect()
    ] == [13]


def solve_page_rank(nodes, weights):
    adjacency = np.zeros((len(nodes), len(nodes)))
    for (src, dst), weight in weights.items():
        adjacency[nodes.index(dst), nodes.index(src)] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
        )
    )


def test_restaurant_switch_rank_matches_exact_solution(spark, awkward_tables):
    orders = filter_paid_orders_with_timestamp(
        collect_records(source_orders(spark, awkward_tables))
    )
    orders.sort(
        key=lambda row: (row["customer_name"], row["created_at"], row["order_id"])
    )
    weights = Counter(
        (a["restaurant_name"], b["restaurant_name"])
        for a, b in pairwise(orders)
        if a["customer_name"] == b["customer_name"]
        and a["restaurant_name"] != b["restaurant_name"]
    )
    expected = solve_page_rank(
        sorted({row["restaurant_name"] for row in orders}), weights
    )

    ranks = sales.restaurant_switch_rank(spark, awkward_tables).collect()
    assert {row.restaurant_name: row.score for row in ranks} == pytest.approx(
        expected, abs=1e-8
    )
    for name, switches_in, switches_out, _ in ranks:
        assert switches_in == sum(
            weight for (_, dst), weight in weights.items() if dst == name
        )
        assert switches_out == sum(
            weight for (src, _), weight in weights.items() if src == name
        )


@pytest.mark.parametrize(
    "weights",
    [
        {},
        {(0, 1): 3, (0, 2): 1, (1, 2): 1, (3, 0): 1},
        {(0, 1): 1, (1, 0): 1, (2, 0): 1},
    ],
    ids=["no edges", "dead ends", "a trap"],
)
def test_page_rank_on_degenerate_graphs(spark, weights):
    rows = [
        {"src": src, "dst": dst, "weight": weight}
        for (src, dst), weight in weights.items()
    ]
    edges_df = create_df(spark, rows, "src bigint, dst bigint, weight bigint")
    ranks_df = page_rank(spark.range(5).toDF("node"), edges_df)
    scores = {row.node: row.score for row in ranks_df.collect()}
    assert scores == pytest.approx(solve_page_rank([*range(5)], weights), abs=1e-8)
