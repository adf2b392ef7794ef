"""Compute exact product co-occurrence counts without enumerating every pair in large baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import floor_div
from tillhouse.operators.skew import join_lookup, self_join_in_blocks, with_group_size
from tillhouse.runtime import materialized

# Orders with at least this many item positions are bulk orders. This affects the pairing strategy, not the results.
BULK_BASKET_SIZE = 256

_OVERLAP_KEYS = ("order_id", "other_order")


def build_product_baskets(
    orders: DataFrame, items: DataFrame, bulk_basket: int = BULK_BASKET_SIZE
) -> DataFrame:
    """Add ``products`` and ``is_bulk`` to a table with one row per order. The result is materialized.

    Products are collected in chunks of ``bulk_basket`` item positions to bound the array size. A regular basket is
    therefore one row, while a bulk basket spans several rows, which may contain the same product.
    """
    position = F.col("order_item_id")
    chunks = (
        items.filter(F.col("product_id").isNotNull())
        .groupBy("order_id", floor_div(position, bulk_basket).alias("run"))
        .agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    )
    bulk_orders = (
        items.filter(position.isNull() | ~position.between(0, bulk_basket - 1))
        .groupBy("order_id")
        .agg(F.lit(True).alias("is_long"))
    )
    flagged_chunks = join_lookup(
        chunks, orders.join(bulk_orders, "order_id", "left"), ["order_id"]
    )
    is_bulk = F.col("is_long").isNotNull() | (F.size("products") > bulk_basket)
    return materialized(
        flagged_chunks.select(*orders.columns, "products", is_bulk.alias("is_bulk")),
        "baskets",
    )


def explode_baskets(baskets: DataFrame) -> DataFrame:
    """Explode baskets into distinct ``order_id, product_id`` rows."""
    basket_items = baskets.select(
        "order_id", F.explode("products").alias("product_id"), "is_bulk"
    )
    return (
        basket_items.filter(~F.col("is_bulk"))
        .union(basket_items.filter("is_bulk").distinct())
        .drop("is_bulk")
    )


def count_product_pairs(baskets: DataFrame, min_orders: int = 2) -> DataFrame:
    """Return ``order_count`` for each pair ``product_a < product_b`` that occurs in at least ``min_orders`` baskets.

    Pairs in regular baskets are enumerated directly, at a bounded cost per product. Bulk baskets would produce a
    quadratic number of pairs, nearly all occurring only once, so they are instead searched for pairs that also
    occur in other baskets. Both strategies give exact counts.
    """
    if min_orders < 2:
        raise ValueError("A link needs at least two baskets.")
    pairs = _generate_regular_pairs(baskets.filter(~F.col("is_bulk")))
    if not baskets.filter("is_bulk").isEmpty():
        pairs = pairs.union(_generate_bulk_pairs(baskets))
    pair_counts = pairs.groupBy("product_a", "product_b").agg(
        F.count("*").alias("order_count")
    )
    return pair_counts.filter(F.col("order_count") >= min_orders)


def to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions as ``product_id, partner_id, order_count``."""
    directed_edges = [
        F.struct(F.col(src).alias("product_id"), F.col(dst).alias("partner_id"))
        for src, dst in (("product_a", "product_b"), ("product_b", "product_a"))
    ]
    return edges.select(F.inline(F.array(directed_edges)), "order_count")


def count_baskets_per_product(baskets: DataFrame) -> DataFrame:
    """Count the baskets containing each product, returning ``product_id, basket_count``."""
    return (
        explode_baskets(baskets)
        .groupBy("product_id")
        .agg(F.count("*").alias("basket_count"))
    )


def _generate_regular_pairs(baskets: DataFrame) -> DataFrame:
    exploded = baskets.select(
        "products", F.posexplode("products").alias("at", "product_a")
    )
    remaining_products = F.slice("products", F.col("at") + 2, F.size("products"))
    return exploded.select(
        "product_a", F.explode(remaining_products).alias("product_b")
    )


def _generate_bulk_pairs(baskets: DataFrame) -> DataFrame:
    """Return one row per bulk basket and candidate pair, including every pair that also occurs in another basket.

    Each basket item uses the cheaper of two strategies (after Chiba and Nishizeki, 1985). Frequent products, whose
    basket count is at least the basket size, are paired within the basket. The rest are paired via basket overlaps.
    """
    bulk_items = explode_baskets(baskets.filter("is_bulk"))
    recurring = join_lookup(
        bulk_items, count_baskets_per_product(baskets), ["product_id"]
    ).filter(F.col("basket_count") > 1)
    candidates = with_group_size(recurring, ["order_id"], "basket_size")
    is_frequent = F.col("basket_count") >= F.col("basket_size")

    anchors = materialized(
        candidates.filter(is_frequent).select(
            "order_id", F.col("product_id").alias("anchor")
        ),
        "anchors",
    )
    anchor_pairs = (
        candidates.join(anchors, "order_id")
        .filter(~is_frequent | (F.col("anchor") < F.col("product_id")))
        .select(F.least("anchor", "product_id"), F.greatest("anchor", "product_id"))
    )
    overlaps = with_group_size(
        _find_basket_overlaps(candidates.filter(~is_frequent), baskets),
        _OVERLAP_KEYS,
        "overlap_size",
    )
    overlap_pairs = (
        self_join_in_blocks(
            overlaps.filter(F.col("overlap_size") > 1),
            _OVERLAP_KEYS,
            "product_id",
            "overlap_size",
            BULK_BASKET_SIZE,
        )
        .select(
            "order_id",
            F.col("low.product_id").alias("product_a"),
            F.col("high.product_id").alias("product_b"),
        )
        .distinct()
    )
    return overlap_pairs.drop("order_id").union(anchor_pairs)


def _find_basket_overlaps(bulk_items: DataFrame, baskets: DataFrame) -> DataFrame:
    """Intersect each basket's ``bulk_items`` with every other basket. Any two products in an overlap co-occur in both.

    A basket's overlaps are merged into one when they are so redundant that generating pairs from their union is
    cheaper, as with a recurring weekly order.
    """
    matches = bulk_items.join(
        explode_baskets(baskets).toDF("other_order", "product_id"), "product_id"
    )
    overlaps = materialized(
        matches.filter(F.col("order_id") != F.col("other_order")), "overlaps"
    )
    strategies = (
        overlaps.groupBy(*_OVERLAP_KEYS, "basket_size")
        .count()
        .groupBy("order_id")
        .agg(
            (F.sum(F.pow("count", 2)) <= F.pow(F.max("basket_size"), 2)).alias(
                "keep_apart"
            )
        )
    )
    group_key = F.when(F.col("keep_apart"), F.col("other_order")).otherwise(
        F.col("order_id")
    )
    rekeyed = overlaps.join(
        materialized(strategies, "overlap-choices"), "order_id"
    ).withColumn("other_order", group_key)
    return rekeyed.select(*_OVERLAP_KEYS, "product_id").distinct()
