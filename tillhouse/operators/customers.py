"""What persons are worth. A person, ``customer_unique_id``, may hold many accounts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.datasets import CUSTOMER_UNIQUE_ID, PURCHASED_AT
from tillhouse.functions.money import to_amount
from tillhouse.functions.numbers import floor_div
from tillhouse.functions.times import HOUR, SECOND, to_micros, utc_date, utc_month
from tillhouse.operators import facts
from tillhouse.operators.skew import order_statistics, with_preceding_aggregates
from tillhouse.runtime import materialized

_SCORE_LEVELS = 5

# Maximum number of distinct values (days, order counts or cents) that one task sorts to find a score boundary.
_VALUES_PER_SLICE = 4096


def lifetime_value(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return each customer's order count, total value, and first and last purchase times. Includes undated orders."""
    customer_orders = facts.with_customer_unique_id(
        facts.distinct_orders(orders, "customer_id", PURCHASED_AT), customers
    )
    return (
        facts.with_order_value(customer_orders, items)
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(
            F.count("*").alias("order_count"),
            to_amount(F.sum("order_cents")).alias("lifetime_value"),
            F.min(PURCHASED_AT).alias("first_purchase"),
            F.max(PURCHASED_AT).alias("last_purchase"),
        )
    )


def value_segments(
    lifetime_values: DataFrame, medium_threshold: float, high_threshold: float
) -> DataFrame:
    """Assign each row of ``lifetime_value`` to the ``low``, ``medium`` or ``high`` tier."""
    if medium_threshold > high_threshold:
        raise ValueError("The medium tier can't start above the high tier.")
    value = F.col("lifetime_value")
    tier = (
        F.when(value >= high_threshold, "high")
        .when(value >= medium_threshold, "medium")
        .otherwise("low")
    )
    return lifetime_values.select(CUSTOMER_UNIQUE_ID, value, tier.alias("segment"))


def rfm_measures(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return ``recency_days``, ``order_count`` and ``total_cents`` per customer.

    Recency is relative to the latest purchase across all customers. The aggregates are materialized eagerly because
    scoring and clustering read them several times.
    """
    aggregated = (
        facts.purchases_with_value(orders, items, customers)
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(
            utc_date(F.max(PURCHASED_AT)).alias("last_day"),
            F.count("*").alias("order_count"),
            F.sum("order_cents").alias("total_cents"),
        )
    )
    customer_stats = materialized(aggregated, "persons")
    recency = F.datediff(customer_stats.agg(F.max("last_day")).scalar(), "last_day")
    return customer_stats.select(
        CUSTOMER_UNIQUE_ID, recency.alias("recency_days"), "order_count", "total_cents"
    )


def rfm_segments(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Score customers from 1 to 5 by quintile of recency, frequency and monetary value.

    A score is 1 plus the number of full quintiles strictly below the customer. At least k customers rank lower if and
    only if the k-th lowest does, so no global ranking is needed: it is enough to find four boundaries per measure and
    count those that each customer exceeds. Ties get the same score.
    """
    rfm = rfm_measures(orders, items, customers)
    measures = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "monetary_score": F.col("total_cents"),
    }

    def get_quintile_indices(size: Column) -> list[Column]:
        return [
            floor_div(size * quintile - 1, _SCORE_LEVELS)
            for quintile in range(1, _SCORE_LEVELS)
        ]

    def compute_score(measure_index: int, value: Column) -> Column:
        return 1 + F.size(
            F.filter(
                F.col("boundaries")[measure_index], lambda boundary: value > boundary
            )
        )

    unpivoted = rfm.select(
        F.posexplode(F.array(*measures.values())).alias("measure", "merit")
    )
    quintiles = order_statistics(
        unpivoted, ["measure"], "merit", get_quintile_indices, _VALUES_PER_SLICE
    )
    boundaries = quintiles.agg(
        F.array(
            [
                F.max(F.when(F.col("measure") == i, F.col("picks")))
                for i in range(len(measures))
            ]
        )
    )
    return rfm.withColumn("boundaries", boundaries.scalar()).select(
        CUSTOMER_UNIQUE_ID,
        "recency_days",
        "order_count",
        to_amount("total_cents").alias("total_value"),
        *(
            compute_score(i, value).alias(name)
            for i, (name, value) in enumerate(measures.items())
        ),
    )


def cohort_retention(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute monthly retention and cumulative value per customer for each first-purchase-month cohort.

    Orders are pre-aggregated by customer and month, so each window partition has at most one row per month.
    """
    active_months = (
        facts.purchases_with_value(orders, items, customers)
        .groupBy(CUSTOMER_UNIQUE_ID, utc_month(PURCHASED_AT).alias("month"))
        .agg(F.sum("order_cents").alias("cents"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy(CUSTOMER_UNIQUE_ID))
        )
    )
    cohort_activity = active_months.groupBy(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
    ).agg(F.count("*").alias("active_persons"), F.sum("cents").alias("cents"))
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = F.first("active_persons").over(cohort_window)
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        "active_persons",
        cohort_size.alias("cohort_size"),
        (F.col("active_persons") / cohort_size).alias("retention"),
        (to_amount(F.sum("cents").over(cohort_window)) / cohort_size).alias(
            "value_per_person"
        ),
    )


def history_features(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build point-in-time features per order, using only the customer's strictly earlier orders to avoid leakage.

    The customer's running totals are evaluated at purchase time and 30 days earlier. Their difference gives the 30-day
    order count, so a task holds only an hour of a high-volume customer's orders rather than a full month.
    """
    is_purchase_time = F.col("look_back") == 0
    as_of_micros = F.unix_micros(PURCHASED_AT) - F.col("look_back")
    running_totals = with_preceding_aggregates(
        facts.purchases_with_value(orders, items, customers).withColumn(
            "look_back", F.explode(F.lit([0, to_micros(timedelta(days=30))]))
        ),
        [CUSTOMER_UNIQUE_ID],
        as_of_micros,
        HOUR,
        sums={
            "orders_before": is_purchase_time.cast("long"),
            "cents_before": F.when(is_purchase_time, F.col("order_cents")),
        },
        maxima={"last_before": F.when(is_purchase_time, as_of_micros)},
    )

    def get_value_at_purchase(value: Column) -> Column:
        return F.max(F.when(is_purchase_time, value))

    orders_before = F.col("orders_before")
    return running_totals.groupBy("order_id", CUSTOMER_UNIQUE_ID).agg(
        to_amount(F.max("order_cents")).alias("order_value"),
        get_value_at_purchase(orders_before).alias("prior_orders"),
        to_amount(get_value_at_purchase(F.col("cents_before"))).alias("prior_value"),
        (F.max(orders_before) - F.min(orders_before)).alias("prior_orders_30d"),
        floor_div(
            get_value_at_purchase(as_of_micros - F.col("last_before")), SECOND
        ).alias("seconds_since_last"),
    )
