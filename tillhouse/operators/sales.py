"""Sales reports by time, category, region and customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.datasets import CATEGORY
from tillhouse.functions.money import to_amount, to_cents, total_amount
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.functions.times import DAY, time_bucket
from tillhouse.operators import facts
from tillhouse.operators.skew import top_n_rows, join_lookup


def average_order_value(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the order count, total value and mean value per purchase month, for orders that have a value."""
    total_value = to_amount(F.sum("order_cents"))
    return (
        facts.dated_orders(orders, facts.purchase_month())
        .join(facts.order_values(items), "order_id")
        .groupBy("purchase_month")
        .agg(
            F.count("*").alias("order_count"),
            total_value.alias("total_value"),
            (total_value / F.count("*")).alias("mean_order_value"),
        )
    )


def top_categories(
    orders: DataFrame, items: DataFrame, products: DataFrame, depth: int = 10
) -> DataFrame:
    """Return the top ``depth`` categories by dense rank of all-time sales, including ties."""
    product_totals = (
        join_lookup(_priced_items(items), facts.distinct_orders(orders), ["order_id"])
        .groupBy("product_id")
        .agg(F.count("*").alias("item_count"), F.sum("cents").alias("cents"))
    )
    category_totals = (
        product_totals.join(facts.product_categories(products), "product_id")
        .groupBy(CATEGORY)
        .agg(
            F.sum("item_count").alias("item_count"),
            to_amount(F.sum("cents")).alias("total_selling_value"),
        )
    )
    return _rank_top_categories(category_totals, [], depth)


def top_categories_hourly(
    orders: DataFrame, items: DataFrame, products: DataFrame, depth: int = 3
) -> DataFrame:
    """Return the top ``depth`` categories by dense rank of sales in each purchase hour, including ties."""
    category_totals = (
        join_lookup(
            _priced_items(items),
            facts.dated_orders(orders, facts.purchase_hour()),
            ["order_id"],
        )
        .join(facts.product_categories(products), "product_id")
        .groupBy("window_start", CATEGORY)
        .agg(to_amount(F.sum("cents")).alias("total_selling_value"))
    )
    return _rank_top_categories(category_totals, ["window_start"], depth)


def regional_sales(
    items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Return the item count and total price per customer state and seller state. Nulls form their own group."""
    seller_items = facts.distinct_items(items, "seller_id", "price").join(
        facts.seller_states(sellers), "seller_id"
    )
    customer_orders = facts.with_customer_columns(
        facts.distinct_orders(orders, "customer_id"),
        customers,
        "customer_state",
        how="inner",
    )
    return (
        join_lookup(seller_items, customer_orders, ["order_id"])
        .groupBy("customer_state", "seller_state")
        .agg(
            F.count("*").alias("item_count"), total_amount("price").alias("total_price")
        )
    )


def top_customers(orders: DataFrame, items: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` combinations of ``customer_id`` and purchase hour by total order value."""
    customer_totals = (
        facts.dated_orders(
            orders.filter(F.col("customer_id").isNotNull()),
            "customer_id",
            facts.purchase_hour(),
        )
        .join(facts.order_values(items), "order_id")
        .groupBy("customer_id", "window_start")
        .agg(to_amount(F.sum("order_cents")).alias("total_order_value"))
    )
    return top_n_rows(
        customer_totals,
        [F.desc("total_order_value"), "customer_id", "window_start"],
        limit,
    )


def sales_rollup(
    orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Roll up sales from month, customer state and category (``detail_level`` 3) to the grand total (0).

    Items are pre-aggregated by order and category, and by order. An order has one month and one state, so a row
    count gives the distinct order count at every level, which keeps order ids out of the final shuffle.
    """
    order_totals = (
        facts.distinct_items(items, "product_id", "price")
        .join(facts.product_categories(products), "product_id", "left")
        .groupingSets([["order_id", CATEGORY], ["order_id"]], "order_id", CATEGORY)
        .agg(
            F.when(F.grouping(CATEGORY) == 0, F.lit([3]))
            .otherwise(F.lit([2, 1, 0]))
            .alias("levels"),
            F.count("*").alias("item_count"),
            F.sum(to_cents("price")).alias("cents"),
        )
    )
    dated_orders = facts.dated_orders(orders, "customer_id", facts.purchase_month())
    dimensions = [
        F.when(F.col("detail_level") >= level, F.col(name)).alias(name)
        for level, name in enumerate(
            ["purchase_month", "customer_state", CATEGORY], start=1
        )
    ]
    return (
        join_lookup(
            order_totals,
            facts.with_customer_columns(dated_orders, customers, "customer_state"),
            ["order_id"],
        )
        .withColumn("detail_level", F.explode("levels"))
        .groupBy("detail_level", *dimensions)
        .agg(
            F.sum("item_count").alias("item_count"),
            F.count("*").alias("order_count"),
            to_amount(sum_or_zero("cents")).alias("total_price"),
        )
    )


def hourly_order_counts(orders: DataFrame) -> DataFrame:
    """Return ``window_start, order_count`` for every purchase hour that has orders."""
    dated_orders = facts.dated_orders(orders, facts.purchase_hour())
    return dated_orders.groupBy("window_start").agg(F.count("*").alias("order_count"))


def order_spikes(
    hourly_counts: DataFrame, days: int = 28, factor: int = 3, min_orders: int = 5
) -> DataFrame:
    """Flag spikes in ``hourly_order_counts`` against the mean for the same hour of day over the preceding ``days``.

    Hours without orders count as 0. The baseline is null, and no spike is flagged, until ``days`` of history exist.
    """
    start_micros = F.unix_micros("window_start")
    baseline_window = (
        Window.partitionBy(F.pmod(start_micros, F.lit(DAY)))
        .orderBy(time_bucket("window_start", DAY))
        .rangeBetween(-days, -1)
    )
    has_history = (
        start_micros - hourly_counts.agg(F.min(start_micros)).scalar() >= days * DAY
    )
    prior_total = F.col("earlier_orders")
    current_count = F.col("order_count")
    return hourly_counts.withColumn(
        "earlier_orders",
        F.when(has_history, F.zeroifnull(F.sum(current_count).over(baseline_window))),
    ).select(
        "window_start",
        "order_count",
        (prior_total / days).alias("baseline"),
        (
            prior_total.isNotNull()
            & (current_count >= min_orders)
            & (current_count * days > prior_total * factor)
        ).alias("is_spike"),
    )


def _priced_items(items: DataFrame) -> DataFrame:
    return facts.distinct_items(
        items.filter(F.col("price").isNotNull()),
        "product_id",
        to_cents("price").alias("cents"),
    )


def _rank_top_categories(
    totals: DataFrame, partition_cols: list[str], depth: int
) -> DataFrame:
    """Rank per-category totals. Spark limits each task's rows to the top ``depth`` ranks before the shuffle."""
    sales_window = Window.partitionBy(*partition_cols).orderBy(
        F.desc("total_selling_value")
    )
    return totals.withColumn("rank", F.dense_rank().over(sales_window)).filter(
        F.col("rank") <= depth
    )
