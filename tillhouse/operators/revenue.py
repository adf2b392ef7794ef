"""Payment aggregations and reconciliation against order totals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import PAYMENTS, CUSTOMER_UNIQUE_ID, PURCHASED_AT
from tillhouse.functions.money import (
    discounted_cents,
    item_cents,
    to_amount,
    to_cents,
    total_amount,
)
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.functions.times import days_late
from tillhouse.operators import facts
from tillhouse.operators.cleaning import kept_payments, payment_values
from tillhouse.operators.rules import CARD_DISCOUNT, CREDIT_CARD
from tillhouse.operators.skew import top_n_rows


def payment_totals_by_type(payments: DataFrame) -> DataFrame:
    """Count and sum deduplicated payments by type, including unknown types."""
    return (
        kept_payments(payments)
        .groupBy("payment_type")
        .agg(
            F.count("*").alias("payment_count"),
            total_amount("payment_value").alias("total_value"),
        )
    )


def top_payments_overall(payments: DataFrame, count: int = 10) -> DataFrame:
    """Return the ``count`` largest deduplicated payments across all types, breaking ties by ascending key."""
    non_null_payments = kept_payments(
        payments.filter(F.col("payment_value").isNotNull())
    )
    return top_n_rows(
        non_null_payments, [F.desc("payment_value"), *PAYMENTS.key], count
    )


def sum_payments_per_order(payments: DataFrame) -> DataFrame:
    """Aggregate deduplicated payments into ``order_id, payment_count, paid_cents``."""
    return (
        payment_values(payments)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("payment_count"),
            sum_or_zero(to_cents("payment_value")).alias("paid_cents"),
        )
    )


def order_facts(
    orders: DataFrame, items: DataFrame, payments: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return one wide row per order of any status, pre-aggregating items and payments to avoid join fan-out."""
    item_totals = (
        facts.distinct_items(items, "seller_id", item_cents().alias("cents"))
        .groupBy("order_id")
        .agg(
            F.count("*").alias("item_count"),
            F.count_distinct("seller_id").alias("seller_count"),
            F.sum("cents").alias("order_cents"),
        )
    )
    order_headers = orders.select(
        "order_id",
        "customer_id",
        "order_status",
        PURCHASED_AT,
        days_late().alias("delivery_delay"),
    )
    return (
        facts.with_customer_columns(
            order_headers.dropDuplicates(["order_id"]),
            customers,
            CUSTOMER_UNIQUE_ID,
            "customer_state",
        )
        .join(item_totals, "order_id", "left")
        .join(sum_payments_per_order(payments), "order_id", "left")
        .fillna(
            0,
            [
                "item_count",
                "seller_count",
                "order_cents",
                "payment_count",
                "paid_cents",
            ],
        )
        .select(
            "order_id",
            "order_status",
            PURCHASED_AT,
            CUSTOMER_UNIQUE_ID,
            "customer_state",
            "item_count",
            "seller_count",
            to_amount("order_cents").alias("order_value"),
            "payment_count",
            to_amount("paid_cents").alias("paid_value"),
            "delivery_delay",
        )
    )


def payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Return orders of any status that lack items or payments, or whose two totals differ by at least a cent."""
    item_totals = (
        facts.distinct_items(items, item_cents().alias("cents"))
        .groupBy("order_id")
        .agg(sum_or_zero("cents").alias("order_cents"))
    )
    order_cents = F.col("order_cents")
    paid_cents = F.col("paid_cents")
    difference = F.zeroifnull(paid_cents) - F.zeroifnull(order_cents)
    issue = (
        F.when(order_cents.isNull(), "no_items")
        .when(paid_cents.isNull(), "no_payment")
        .when(difference < 0, "underpaid")
        .when(difference > 0, "overpaid")
    )
    return (
        item_totals.join(sum_payments_per_order(payments), "order_id", "full")
        .select(
            "order_id",
            to_amount(F.zeroifnull(order_cents)).alias("order_value"),
            to_amount(F.zeroifnull(paid_cents)).alias("paid_value"),
            to_amount(difference).alias("difference"),
            issue.alias("issue"),
        )
        .filter(F.col("issue").isNotNull())
    )


def card_discount_cost(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    rate: Decimal = CARD_DISCOUNT,
) -> DataFrame:
    """Return the card discount cost per purchase month, counting each item once even if it has multiple payments."""
    price_cents = to_cents("price")
    item_totals = (
        facts.distinct_items(items.filter(F.col("price").isNotNull()), "price")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("item_count"),
            F.sum(price_cents).alias("full_cents"),
            F.sum(discounted_cents(price_cents, rate)).alias("card_cents"),
        )
    )
    payment_methods = (
        kept_payments(payments)
        .groupBy("order_id")
        .agg(F.bool_or(F.col("payment_type") == CREDIT_CARD).alias("by_card"))
    )
    has_card_payment = F.col("by_card")
    gross = F.sum("full_cents")
    net = F.sum(
        F.when(has_card_payment, F.col("card_cents")).otherwise(F.col("full_cents"))
    )
    return (
        facts.dated_orders(orders, facts.purchase_month())
        .join(item_totals, "order_id")
        .join(payment_methods, "order_id", "left")
        .groupBy("purchase_month")
        .agg(
            F.sum("item_count").alias("item_count"),
            sum_or_zero(F.when(has_card_payment, F.col("item_count"))).alias(
                "discounted_count"
            ),
            to_amount(gross).alias("gross_sales"),
            to_amount(net).alias("net_sales"),
            to_amount(gross - net).alias("discount_cost"),
        )
    )
