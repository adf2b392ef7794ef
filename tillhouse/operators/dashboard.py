"""Daily KPIs for the shop dashboard."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.datasets import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
)
from tillhouse.functions.money import to_amount
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.functions.times import utc_date
from tillhouse.operators import facts
from tillhouse.operators.fraud import fraud_alerts
from tillhouse.operators.logistics import is_open_order

_METRICS = (
    "order_count",
    "alert_count",
    "cents",
    "new_persons",
    "open_count",
    "overdue_count",
)


def daily_kpis(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return one row of KPIs per UTC date in the inclusive range, based on valid orders with a purchase time.

    The end-of-day backlog includes orders placed before the range. Each order emits a +1 delta when it enters the
    backlog and a -1 delta when it leaves, so it produces only a few rows however long it stays open. The running
    totals are then computed over one row per date.
    """
    purchase_date = utc_date(PURCHASED_AT)
    delivery_date = utc_date(DELIVERED_AT)

    def build_backlog_deltas(metric: str, entry_date: Column) -> list[Column]:
        enters_backlog = entry_date.isNotNull() & (
            is_open_order() | (delivery_date > entry_date)
        )
        return [
            _metric_delta(F.when(enters_backlog, entry_date), metric, F.lit(1)),
            _metric_delta(F.when(enters_backlog, delivery_date), metric, F.lit(-1)),
        ]

    alerts = fraud_alerts(orders, payments, customers).select(
        "order_id", F.lit(1).alias("alert")
    )
    dated_orders = facts.dated_orders(
        orders, "order_status", PURCHASED_AT, DELIVERED_AT, ESTIMATED_DELIVERY
    )
    deltas = [
        _metric_delta(purchase_date, "order_count", F.lit(1)),
        _metric_delta(purchase_date, "alert_count", F.col("alert")),
        _metric_delta(purchase_date, "cents", F.col("order_cents")),
        *build_backlog_deltas("open_count", purchase_date),
        *build_backlog_deltas(
            "overdue_count",
            F.when(
                F.col(ESTIMATED_DELIVERY).isNotNull(),
                F.greatest(purchase_date, utc_date(ESTIMATED_DELIVERY)),
            ),
        ),
    ]
    order_deltas = (
        facts.with_order_value(dated_orders, items)
        .join(alerts, "order_id", "left")
        .select(F.inline(F.array(deltas)))
    )
    first_purchases = (
        facts.purchases(orders, customers)
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(F.min(purchase_date).alias("first"))
    )
    customer_deltas = first_purchases.select(
        F.inline(F.array(_metric_delta(F.col("first"), "new_persons", F.lit(1))))
    )
    date_spine = orders.sparkSession.range((end_date - start_date).days + 1).select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("kpi_date")
    )
    daily_totals = (
        order_deltas.union(customer_deltas)
        .unionByName(date_spine, allowMissingColumns=True)
        .filter(F.col("kpi_date") <= end_date)
        .groupBy("kpi_date")
        .agg(
            *(
                sum_or_zero(F.when(F.col("figure") == name, F.col("amount"))).alias(
                    name
                )
                for name in _METRICS
            )
        )
    )
    date_window = Window.orderBy(F.unix_date("kpi_date"))
    return daily_totals.select(
        "kpi_date",
        "order_count",
        "alert_count",
        to_amount("cents").alias("total_value"),
        to_amount(F.sum("cents").over(date_window.rangeBetween(-6, 0))).alias(
            "value_7d"
        ),
        "new_persons",
        F.sum("open_count").over(date_window).alias("open_count"),
        F.sum("overdue_count").over(date_window).alias("overdue_count"),
    ).filter(F.col("kpi_date") >= start_date)


def _metric_delta(kpi_date: Column, metric: str, amount: Column) -> Column:
    return F.struct(
        kpi_date.alias("kpi_date"),
        F.lit(metric).alias("figure"),
        amount.cast("long").alias("amount"),
    )
