"""Tests for co-purchase pairs, frequent category sets and graph algorithms against brute-force results."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.events import recorded
from tests.support import make_df, collect_sorted_rows, session_settings
from tillhouse.datasets import BIGINT, ITEMS, ORDERS, PRODUCTS, STRING, build_schema
from tillhouse.operators import baskets, graph
from tillhouse.sources.snapshot import read_tables


def make_basket_tables(spark, basket_products):
    """Build orders and items DataFrames where order n contains the products in ``basket_products[n]``."""
    orders = [
        {"order_id": str(n), "order_status": "delivered"}
        for n in range(len(basket_products))
    ]
    items = [
        {"order_id": str(n), "order_item_id": position, "product_id": product}
        for n, products in enumerate(basket_products)
        for position, product in enumerate(products)
    ]
    return make_df(spark, ORDERS, orders), make_df(spark, ITEMS, items)


def make_edges_df(spark, rows):
    schema = build_schema(one=STRING, other=STRING, weight=BIGINT)
    return make_df(spark, schema, [dict(zip(schema.names, row)) for row in rows])


def solve_pagerank(edges) -> dict[str, float]:
    index = {
        node: n for n, node in enumerate({node for edge in edges for node in edge[:2]})
    }
    weights = np.zeros((len(index), len(index)))
    for src, dst, weight in edges:
        weights[index[src], index[dst]] = weights[index[dst], index[src]] = weight
    coefficients = np.eye(len(index)) - 0.85 * weights / weights.sum(axis=0)
    return dict(zip(index, np.linalg.solve(coefficients, np.full(len(index), 0.15))))


@pytest.mark.parametrize("bulk_basket", [1, 6, 1000])
def test_co_purchase_counts_are_exact_for_any_bulk_threshold(spark, bulk_basket):
    rng = Random(3)
    catalog = [f"p{n:02}" for n in range(60)]
    small_baskets = [
        rng.choices([*catalog, None, *["hot"] * 20], k=rng.randrange(6))
        for _ in range(150)
    ]
    repeated_baskets = [[f"s{n}" for n in range(12)] + ["hot"]] * 4
    basket_products = (
        small_baskets
        + repeated_baskets
        + [rng.sample(catalog, size) + ["hot"] for size in (7, 15, 30, 55)]
    )
    pair_counts = Counter(
        pair
        for products in basket_products
        for pair in combinations(sorted(set(products) - {None}), 2)
    )

    pairs_df = baskets.co_purchased_products(
        *make_basket_tables(spark, basket_products), bulk_basket=bulk_basket
    )
    assert collect_sorted_rows(pairs_df) == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= 2
    )


def test_large_basket_avoids_quadratic_pair_explosion(spark):
    large_basket = [f"p{n}" for n in range(100_000)]
    pairs_df = baskets.co_purchased_products(
        *make_basket_tables(
            spark, [large_basket, ["p1", "p2", "other"], ["p2", "p1"], ["p3", "p9"]]
        )
    )
    assert collect_sorted_rows(pairs_df) == [("p1", "p2", 3), ("p3", "p9", 2)]


def test_co_purchase_rejects_min_orders_below_two(spark):
    with pytest.raises(ValueError, match="two baskets"):
        baskets.co_purchased_products(
            *make_basket_tables(spark, [["a", "b"]]), min_orders=1
        )


def test_category_set_min_share_is_inclusive(spark):
    basket_products = [list("abc")] * 7 + [list("de")] * 6 + [["f"]] * 87
    products_df = make_df(
        spark,
        PRODUCTS,
        [{"product_id": name, "product_category_name": name} for name in "abcdef"],
    )
    itemsets_df = baskets.frequent_category_sets(
        *make_basket_tables(spark, basket_products),
        products_df,
        min_share=Fraction(7, 100),
    )
    assert collect_sorted_rows(itemsets_df) == [
        ("a|b", 2, 7, 0.07),
        ("a|b|c", 3, 7, 0.07),
        ("a|c", 2, 7, 0.07),
        ("b|c", 2, 7, 0.07),
    ]


def test_connected_components_handles_long_chains_and_stars(spark):
    chain = [(f"c{n:04}", f"c{n + 1:04}") for n in range(999)]
    star = [("s9", f"s{n}") for n in range(9)]
    components_df = graph.connected_components(
        make_edges_df(spark, [*chain, *star, ("y", "x")]).drop("weight")
    )
    assert collect_sorted_rows(components_df) == [
        *((f"c{n:04}", "c0000", 1000) for n in range(1000)),
        *((f"s{n}", "s0", 10) for n in range(10)),
        ("x", "x", 2),
        ("y", "x", 2),
    ]


@pytest.mark.parametrize("arcs_per_task", [60, 1_000_000])
def test_page_rank_handles_stars_chains_and_skewed_weights(spark, arcs_per_task):
    star = [("hub", f"leaf{n}", 2 + n % 5) for n in range(200)]
    chain = [(f"c{n}", f"c{n + 1}", 2 if n % 2 else 900) for n in range(30)]
    edges = [*star, *chain, ("x", "y", 2)]
    result = graph.page_rank(
        make_edges_df(spark, edges), arcs_per_task=arcs_per_task
    ).toArrow()
    assert dict(collect_sorted_rows(result, "node", "score")) == pytest.approx(
        solve_pagerank(edges), rel=0.005
    )
    assert dict(collect_sorted_rows(result, "node", "degree")) == Counter(
        node for edge in edges for node in edge[:2]
    )


def test_page_rank_shuffles_edges_only_once(spark, tmp_path):
    edges = [(f"n{a}", f"n{b}", 1 + a * b % 7) for a, b in combinations(range(120), 2)]
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, no_broadcast_conf), recorded(
        spark, tmp_path / "events"
    ) as metrics:
        result = graph.page_rank(
            make_edges_df(spark, edges), arcs_per_task=4000
        ).toArrow()
    assert dict(collect_sorted_rows(result, "node", "score")) == pytest.approx(
        solve_pagerank(edges), rel=0.005
    )
    assert metrics.shuffles_of_at_least(2 * len(edges)) == 1


def test_co_purchase_centrality_matches_reference_page_rank(spark, medium_shop):
    tables = read_tables(spark, medium_shop, ORDERS, ITEMS)
    scores = dict(
        collect_sorted_rows(
            baskets.co_purchase_centrality(*tables), "product_id", "score"
        )
    )
    assert scores == pytest.approx(
        solve_pagerank(collect_sorted_rows(baskets.co_purchased_products(*tables))),
        rel=0.005,
    )


def test_page_rank_raises_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="settle"):
        graph.page_rank(
            make_edges_df(spark, [("a", "b", 1), ("b", "c", 9)]),
            tolerance=1e-9,
            max_steps=5,
        )
