"""Market basket analysis. A basket is the set of products or categories in one valid order."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.datasets import CATEGORY
from tillhouse.operators import facts, graph
from tillhouse.operators.co_purchase import (
    BULK_BASKET_SIZE,
    count_baskets_per_product,
    to_bidirectional_edges,
    build_product_baskets,
    count_product_pairs,
)
from tillhouse.operators.skew import join_lookup
from tillhouse.runtime import materialized


def co_purchased_products(
    orders: DataFrame,
    items: DataFrame,
    min_orders: int = 2,
    bulk_basket: int = BULK_BASKET_SIZE,
) -> DataFrame:
    """Count the orders containing each product pair, keeping pairs found in at least ``min_orders`` orders."""
    return count_product_pairs(
        build_product_baskets(facts.distinct_orders(orders), items, bulk_basket),
        min_orders,
    )


def bought_together(
    orders: DataFrame, items: DataFrame, top_n: int = 5, min_orders: int = 2
) -> DataFrame:
    """Return each product's ``top_n`` most frequently co-purchased products, with confidence and lift."""
    baskets = build_product_baskets(facts.distinct_orders(orders), items)
    basket_counts = count_baskets_per_product(baskets)
    rank_window = Window.partitionBy("product_id").orderBy(
        F.desc("order_count"), "partner_id"
    )
    top_pairs = (
        to_bidirectional_edges(count_product_pairs(baskets, min_orders))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top_n)
        .join(basket_counts, "product_id")
    )
    confidence = F.col("order_count") / F.col("basket_count")
    partner_support = (
        F.col("partner_baskets") / baskets.agg(F.count_distinct("order_id")).scalar()
    )
    return join_lookup(
        top_pairs, basket_counts.toDF("partner_id", "partner_baskets"), ["partner_id"]
    ).select(
        "product_id",
        "partner_id",
        "rank",
        "order_count",
        confidence.alias("confidence"),
        (confidence / partner_support).alias("lift"),
    )


def co_purchase_groups(
    orders: DataFrame, items: DataFrame, min_orders: int = 2
) -> DataFrame:
    """Find the connected components of the co-purchase graph. Each is identified by its lowest product id."""
    edges = co_purchased_products(orders, items, min_orders).select(
        "product_a", "product_b"
    )
    return graph.connected_components(edges).toDF(
        "product_id", "group_id", "group_size"
    )


def co_purchase_centrality(
    orders: DataFrame, items: DataFrame, min_orders: int = 2
) -> DataFrame:
    """Score co-purchased products by weighted PageRank to find those central to many baskets. Scores average 1."""
    edges = co_purchased_products(orders, items, min_orders)
    return graph.page_rank(edges).toDF("product_id", "partner_count", "score")


def frequent_category_sets(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    min_share: Fraction = Fraction(2, 1000),
    min_orders: int = 3,
) -> DataFrame:
    """Find itemsets of two or more categories that meet both the ``min_share`` and ``min_orders`` support thresholds.

    Categories are deduplicated per basket, so basket size is bounded by the number of categories, not by order size.
    """
    baskets = materialized(
        facts.order_categories(items, products)
        .groupBy("order_id")
        .agg(F.collect_set(CATEGORY).alias("items"))
        .join(facts.distinct_orders(orders), "order_id")
        .select("items"),
        "category-baskets",
    )
    basket_count = baskets.count()
    min_count = max(min_orders, math.ceil(min_share * basket_count))
    # FP-growth converts minSupport back to a count by rounding up; subtracting 0.5 makes that exactly min_count.
    fp_growth = FPGrowth(minSupport=(min_count - 0.5) / max(basket_count, min_count))
    itemsets = fp_growth.fit(baskets).freqItemsets
    return itemsets.filter(
        (F.size("items") >= 2) & (F.col("freq") >= min_count)
    ).select(
        F.array_join(F.sort_array("items"), "|").alias("categories"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("order_count"),
        (F.col("freq") / basket_count).alias("support"),
    )
