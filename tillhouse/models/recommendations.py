"""Recommend the products each customer is likely to buy next."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.datasets import CUSTOMER_UNIQUE_ID, PURCHASED_AT
from tillhouse.models import before
from tillhouse.operators import co_purchase, facts
from tillhouse.operators.salting import estimate_size_and_large_keys
from tillhouse.operators.skew import top_n_rows, join_lookup
from tillhouse.runtime import ROWS_PER_TASK, materialized, get_partition_count

# Smoothing term added to a product's basket count, so candidates from rarely purchased products get low scores.
_PRIOR_BASKETS = 40


def product_recommendations(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    cutoff: date,
    count: int = 10,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return the top ``count`` unpurchased products, with ``rank, score``, per customer who bought before ``cutoff``.

    Candidates come from two kinds of source. Each purchased product contributes its co-purchased products, scored by
    the estimated probability that a basket containing it also contains the candidate. Global popularity contributes
    every product, scored by the fraction of customers who bought it.
    A product's score is its maximum across sources. The result is the exact top N, with ties broken by product ID.
    Each task processes about ``rows_per_task`` candidates, which bounds its memory without affecting the result.
    """
    baskets = co_purchase.build_product_baskets(
        facts.purchases(orders.filter(before(PURCHASED_AT, cutoff)), customers), items
    )
    purchased = materialized(
        baskets.select(
            CUSTOMER_UNIQUE_ID, F.explode("products").alias("product_id")
        ).distinct(),
        "owned",
    )
    source_scores = materialized(_score_candidates(baskets, purchased), "suggestions")

    # A shallow search resolves nearly all customers. Retry the rest at a greater depth, then at a per-customer depth.
    resolved = []
    for depth in (2 * count, 100 * count, None):
        top_n = materialized(
            _top_n_at_depth(purchased, source_scores, depth, count, rows_per_task),
            "recommendations",
        )
        unresolved = materialized(
            top_n.filter("is_frontier").select(CUSTOMER_UNIQUE_ID).distinct(),
            "unsettled",
        )
        resolved.append(top_n.join(unresolved, CUSTOMER_UNIQUE_ID, "left_anti"))
        if unresolved.isEmpty():
            break
        purchased = purchased.join(unresolved, CUSTOMER_UNIQUE_ID, "left_semi")
    return reduce(DataFrame.unionByName, resolved).select(
        CUSTOMER_UNIQUE_ID, "rank", "product_id", "score"
    )


def _score_candidates(baskets: DataFrame, purchased: DataFrame) -> DataFrame:
    """Return ``source, product_id, score`` per candidate. The source is a product ID, or null for global popularity."""
    edges = co_purchase.to_bidirectional_edges(co_purchase.count_product_pairs(baskets))
    co_purchased = join_lookup(
        edges, co_purchase.count_baskets_per_product(baskets), ["product_id"]
    ).select(
        "product_id",
        "partner_id",
        (F.col("order_count") - 1) / (F.col("basket_count") + _PRIOR_BASKETS),
    )
    num_customers = purchased.agg(F.count_distinct(CUSTOMER_UNIQUE_ID)).scalar()
    popular = (
        purchased.groupBy("product_id")
        .count()
        .select(F.lit(None), "product_id", F.col("count") / num_customers)
    )
    return co_purchased.union(popular).toDF("source", "product_id", "score")


def _top_n_at_depth(
    purchased: DataFrame,
    source_scores: DataFrame,
    depth: int | None,
    count: int,
    rows_per_task: int,
) -> DataFrame:
    """Return each customer's top N using only the first ``depth`` candidates from each source.

    The candidate at rank ``depth`` is the source's frontier. It is an upper bound on all unread candidates, so it is
    ranked even if already purchased. A top N with no frontier row is final (Fagin, Lotem and Naor, 2001).
    """
    if depth:
        retrieved = _get_candidates_at_depth(
            purchased, source_scores, depth, rows_per_task
        )
    else:
        retrieved = _get_sufficient_candidates(purchased, source_scores, count)
    exclusions = purchased.withColumn("is_frontier", F.lit(False))
    candidates = retrieved.unionByName(exclusions, allowMissingColumns=True)
    estimated_rows, skewed_keys = estimate_size_and_large_keys(
        candidates, CUSTOMER_UNIQUE_ID, rows_per_task
    )
    num_partitions = get_partition_count(
        purchased.sparkSession, estimated_rows, rows_per_task
    )
    if not skewed_keys:
        return _top_n_unpurchased(
            candidates, [CUSTOMER_UNIQUE_ID], count, num_partitions
        )

    # Salt by product hash for customers with too many candidates for one task, then re-rank their partial results.
    is_skewed = F.col(CUSTOMER_UNIQUE_ID).isin(skewed_keys)
    salted = candidates.withColumn(
        "slice",
        F.when(is_skewed, F.pmod(F.xxhash64("product_id"), F.lit(num_partitions))),
    )
    ranked = materialized(
        _top_n_unpurchased(
            salted, [CUSTOMER_UNIQUE_ID, "slice"], count, num_partitions
        ).drop("slice"),
        "winners",
    )
    return ranked.filter(~is_skewed).unionByName(
        _top_n_per_key(ranked.filter(is_skewed), [CUSTOMER_UNIQUE_ID], count)
    )


def _top_n_unpurchased(
    candidates: DataFrame, keys: Sequence[str], count: int, num_partitions: int
) -> DataFrame:
    """Return the top N products per key, excluding those marked as purchased by a row with a null score.

    Few candidates are duplicates, so map-side aggregation would only waste task memory. Repartitioning first shuffles
    the rows once, and both aggregation and ranking then run within each partition.
    """
    scored = (
        candidates.repartition(num_partitions, *keys)
        .groupBy(*keys, "product_id", "is_frontier")
        .agg(
            F.max("score").alias("score"),
            F.bool_or(F.col("score").isNull()).alias("is_owned"),
        )
    )
    return _top_n_per_key(
        scored.filter(~F.col("is_owned")).drop("is_owned"), keys, count
    )


def _get_candidates_at_depth(
    purchased: DataFrame, source_scores: DataFrame, depth: int, rows_per_task: int
) -> DataFrame:
    """Return the top ``depth`` candidates from each of a customer's sources.

    The most popular products are the same for every customer, so they are attached as a scalar subquery to avoid a join.
    """
    candidate_cols = ["product_id", "score", "is_frontier"]
    ranked = materialized(_top_n_per_key(source_scores, ["source"], depth), "heads")
    top_per_source = ranked.withColumn("is_frontier", F.col("rank") == depth)
    best_sellers = (
        top_per_source.filter(F.col("source").isNull())
        .agg(F.collect_list(F.struct(candidate_cols)))
        .scalar()
    )
    customers = materialized(purchased.select(CUSTOMER_UNIQUE_ID).distinct(), "persons")
    num_partitions = get_partition_count(
        purchased.sparkSession, customers.count() * depth, rows_per_task
    )
    popular = (
        customers.repartition(num_partitions)
        .withColumn("head", best_sellers)
        .select(CUSTOMER_UNIQUE_ID, F.inline("head"))
    )
    co_purchased = purchased.withColumnRenamed("product_id", "source").join(
        top_per_source, "source"
    )
    return co_purchased.select(CUSTOMER_UNIQUE_ID, *candidate_cols).unionByName(popular)


def _get_sufficient_candidates(
    purchased: DataFrame, source_scores: DataFrame, count: int
) -> DataFrame:
    """Return each source's top candidates, to a depth of the customer's number of purchased products plus ``count``.

    At least ``count`` of those are unpurchased, so no lower-ranked candidate can reach the customer's top N.
    """
    depths = materialized(
        purchased.groupBy(CUSTOMER_UNIQUE_ID).agg(
            (F.count("*") + count).alias("depth")
        ),
        "depths",
    )
    max_depth = depths.agg(F.max("depth")).first()[0]
    best_sellers = top_n_rows(
        source_scores.filter(F.col("source").isNull()),
        [F.desc("score"), "product_id"],
        max_depth,
    )
    popular = depths.withColumn("rank", F.explode(F.sequence(F.lit(1), "depth"))).join(
        best_sellers, "rank"
    )
    top_per_source = _top_n_per_key(
        source_scores.dropna(subset="source"), ["source"], max_depth
    )
    sources = join_lookup(
        purchased.withColumnRenamed("product_id", "source"),
        depths,
        [CUSTOMER_UNIQUE_ID],
    )
    co_purchased = sources.join(top_per_source, "source").filter(
        F.col("rank") <= F.col("depth")
    )
    return co_purchased.unionByName(popular).select(
        CUSTOMER_UNIQUE_ID, "product_id", "score", F.lit(False).alias("is_frontier")
    )


def _top_n_per_key(scored: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """Return the top ``count`` rows per key. Spark applies the limit per task before shuffling, so skew is harmless."""
    window = Window.partitionBy(*keys).orderBy(F.desc("score"), "product_id")
    return scored.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= count
    )
