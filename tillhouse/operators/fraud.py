"""Rule-based fraud signals: unusually large payments and orders in quick succession."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import CUSTOMER_UNIQUE_ID, PURCHASED_AT
from tillhouse.functions.money import to_amount, to_cents
from tillhouse.functions.numbers import floor_div
from tillhouse.functions.times import (
    HOUR,
    SECOND,
    to_micros,
    micros_between,
    time_bucket,
)
from tillhouse.operators import facts
from tillhouse.operators.cleaning import kept_payments
from tillhouse.operators.rules import top_payments_by_type
from tillhouse.operators.skew import join_in_blocks, with_preceding_aggregates
from tillhouse.runtime import run_in_parallel, materialized

REPEAT_GAP = timedelta(hours=24)


def rapid_repeat_purchases(
    orders: DataFrame, customers: DataFrame, max_gap: timedelta = REPEAT_GAP
) -> DataFrame:
    """Return orders placed at most ``max_gap`` after the same customer's previous order, across all their accounts.

    Orders with the same timestamp are ordered by ascending order ID.
    """
    return find_rapid_repeats(facts.purchases(orders, customers), max_gap)


def find_rapid_repeats(
    purchases: DataFrame, max_gap: timedelta = REPEAT_GAP
) -> DataFrame:
    """Apply the ``rapid_repeat_purchases`` rule to a DataFrame with the ``facts.purchases`` schema."""
    with_previous = with_preceding_aggregates(
        purchases,
        [CUSTOMER_UNIQUE_ID],
        F.unix_micros(PURCHASED_AT),
        HOUR,
        maxima={"previous": F.struct(PURCHASED_AT, "order_id")},
        tie_breaker="order_id",
    )
    gap_micros = micros_between(F.col("previous")[PURCHASED_AT], PURCHASED_AT)
    return with_previous.filter(gap_micros <= to_micros(max_gap)).select(
        "order_id",
        CUSTOMER_UNIQUE_ID,
        PURCHASED_AT,
        F.col("previous.order_id").alias("previous_order_id"),
        floor_div(gap_micros, SECOND).alias("gap_seconds"),
    )


def find_repeat_pairs(
    incoming: DataFrame,
    existing: DataFrame,
    max_gap: timedelta = REPEAT_GAP,
    block_size: int = 1000,
) -> DataFrame:
    """Return all same-customer purchase pairs at most ``max_gap`` apart that include an ``incoming`` purchase.

    Purchases are bucketed into ``max_gap`` intervals, so each is only compared within its own and adjacent
    buckets. Skewed buckets are split further into blocks to distribute their pairs across tasks.
    """
    bucket = time_bucket(PURCHASED_AT, to_micros(max_gap))
    all_purchases = incoming.withColumn("is_new", F.lit(True)).unionByName(
        existing.withColumn("is_new", F.lit(False))
    )
    probes = incoming.withColumn(
        "period", F.explode(F.sequence(bucket - 1, bucket + 1))
    )
    pairs = join_in_blocks(
        probes,
        all_purchases.withColumn("period", bucket),
        [CUSTOMER_UNIQUE_ID, "period"],
        block_size,
    )
    left, right = (
        F.struct(f"{side}.{PURCHASED_AT}", f"{side}.order_id")
        for side in ("left", "right")
    )
    earlier = F.least(left, right)
    later = F.greatest(left, right)
    gap_micros = micros_between(earlier[PURCHASED_AT], later[PURCHASED_AT])
    return pairs.filter(
        (gap_micros <= to_micros(max_gap)) & (~F.col("right.is_new") | (right < left))
    ).select(
        earlier["order_id"].alias("earlier_order_id"),
        later["order_id"].alias("later_order_id"),
        CUSTOMER_UNIQUE_ID,
        floor_div(gap_micros, SECOND).alias("gap_seconds"),
    )


def fraud_alerts(
    orders: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
    depth: int = 10,
    max_gap: timedelta = REPEAT_GAP,
) -> DataFrame:
    """Return valid orders that have a top-ranked payment for its type or are rapid repeat purchases."""
    customer_orders = facts.with_customer_columns(
        facts.distinct_orders(orders, "customer_id", PURCHASED_AT),
        customers,
        CUSTOMER_UNIQUE_ID,
    )
    writes = [
        partial(materialized, customer_orders, "orders"),
        partial(materialized, kept_payments(payments), "payments"),
    ]
    valid_orders, deduped_payments = run_in_parallel(orders.sparkSession, writes)
    top_payments = top_payments_by_type(
        deduped_payments.dropna(subset="payment_value"), depth
    )
    return build_order_alerts(
        with_paid_cents(valid_orders, deduped_payments),
        top_payments,
        find_rapid_repeats(valid_orders.dropna(), max_gap),
    )


def with_paid_cents(orders: DataFrame, deduped_payments: DataFrame) -> DataFrame:
    """Add ``cents``, the sum of each order's deduplicated payments, to a DataFrame with one row per order."""
    payment_totals = deduped_payments.groupBy("order_id").agg(
        F.sum(to_cents("payment_value")).alias("cents")
    )
    return orders.join(payment_totals, "order_id", "left").fillna({"cents": 0})


def build_order_alerts(
    orders: DataFrame, top_payments: DataFrame, rapid_repeats: DataFrame
) -> DataFrame:
    """Build alerts for the ``orders`` (order ID, unique customer ID and paid ``cents``) flagged by either signal."""
    flags = (
        top_payments.select("order_id", F.lit(True).alias("is_large"))
        .unionByName(rapid_repeats.select("order_id", F.lit(False).alias("is_large")))
        .groupBy("order_id")
        .agg(
            F.bool_or("is_large").alias("high_value"),
            F.bool_or(~F.col("is_large")).alias("rapid_repeat"),
        )
    )
    paid_value = to_amount("cents").alias("paid_value")
    return orders.join(flags, "order_id").select(
        "order_id", CUSTOMER_UNIQUE_ID, paid_value, "high_value", "rapid_repeat"
    )
