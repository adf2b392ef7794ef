"""Streaming jobs that process typed rows, such as a decoded topic, using static lookup tables.

Static tables are joined, aggregated and stored sorted by key when a job is built; rebuild the job to refresh them.
Each micro-batch looks up only the keys it contains, so the static side is never fully shuffled.

``lateness`` is the watermark delay: how far an order's purchase time may lag behind the latest one seen in previous
micro-batches. Orders behind the watermark may be dropped so that old results can be finalized. Use
``operators.topic_health.measure_lateness`` to choose a value, or pass ``None`` to never drop late orders.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import PURCHASED_AT
from tillhouse.functions.times import to_micros
from tillhouse.incremental import IncrementalView
from tillhouse.incremental.clock import WatermarkedView
from tillhouse.incremental.enrichment import (
    HourlyTotals,
    StreamStaticJoin,
    RepeatPurchaseAlerts,
)
from tillhouse.incremental.payments import PaymentRanking, PaymentTotals
from tillhouse.jobs.result_tables import (
    CARD_DISCOUNTS,
    CATEGORY_HOURLY_SALES,
    CUSTOMER_HOURLY_VALUE,
    ENRICHED_ITEMS,
)
from tillhouse.operators import rules
from tillhouse.operators.cleaning import valid_orders
from tillhouse.operators.fraud import REPEAT_GAP
from tillhouse.operators.narrowing import StaticTables
from tillhouse.streaming.runs import StreamJob, UpdateJob, ViewJob, deduplicate_stream


def enriched_items(
    items: DataFrame,
    folder: str,
    *,
    orders: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
) -> ViewJob:
    """Append each incoming item, enriched with its customer and seller locations."""
    static_tables = StaticTables(
        order_id=rules.order_destinations(orders, customers), seller_id=sellers
    )
    view = StreamStaticJoin(
        items.sparkSession,
        f"{folder}/table",
        ENRICHED_ITEMS.spec,
        rules.with_places,
        static_tables,
    )
    return ViewJob(items, folder, view)


def card_discounts(payments: DataFrame, folder: str, *, items: DataFrame) -> ViewJob:
    """Join each incoming payment to its order's item prices, apply card discounts and append the result."""

    def apply_discounts(batch_df: DataFrame, prices_df: DataFrame) -> DataFrame:
        return rules.card_discounts(prices_df, batch_df)

    static_tables = StaticTables(order_id=items.select("order_id", "price"))
    view = StreamStaticJoin(
        payments.sparkSession,
        f"{folder}/table",
        CARD_DISCOUNTS.spec,
        apply_discounts,
        static_tables,
    )
    return ViewJob(payments, folder, view)


def customer_hourly_value(
    orders: DataFrame, folder: str, *, items: DataFrame, lateness: timedelta | None
) -> ViewJob:
    """Maintain the total order value per customer and purchase hour."""
    view = HourlyTotals(
        orders.sparkSession,
        f"{folder}/table",
        CUSTOMER_HOURLY_VALUE.spec,
        rules.order_totals(items),
    )
    return _create_order_job(orders, folder, view, lateness)


def category_hourly_sales(
    orders: DataFrame,
    folder: str,
    *,
    items: DataFrame,
    products: DataFrame,
    lateness: timedelta | None,
) -> ViewJob:
    """Maintain total sales per category and purchase hour."""
    totals_df = rules.order_category_totals(items, products)
    view = HourlyTotals(
        orders.sparkSession, f"{folder}/table", CATEGORY_HOURLY_SALES.spec, totals_df
    )
    return _create_order_job(orders, folder, view, lateness)


def hourly_order_counts(
    orders: DataFrame, folder: str, *, lateness: timedelta | None
) -> StreamJob:
    """Maintain the count of valid orders per purchase hour, for ``sales.order_spikes``.

    Duplicates are counted once. State for orders and windows older than the watermark is evicted.
    """
    valid_df = valid_orders(orders).select("order_id", PURCHASED_AT).dropna()
    if lateness is not None:
        valid_df = valid_df.withWatermark(
            PURCHASED_AT, f"{to_micros(lateness)} microseconds"
        )
    window_counts_df = (
        deduplicate_stream(valid_df, valid_df.columns)
        .groupBy(F.window(PURCHASED_AT, "1 hour"))
        .count()
    )
    hourly_counts_df = window_counts_df.selectExpr(
        "window.start AS window_start", "count AS order_count"
    )
    return UpdateJob(hourly_counts_df, folder, ["window_start"])


def top_payments(payments: DataFrame, folder: str, depth: int = 10) -> ViewJob:
    """Maintain a table of the payments with the top ``depth`` values seen so far for each payment type."""
    return ViewJob(
        payments,
        folder,
        PaymentRanking(payments.sparkSession, f"{folder}/table", depth),
    )


def payment_totals(payments: DataFrame, folder: str) -> ViewJob:
    """Maintain totals per payment type, accounting for redelivered and corrected payments."""
    return ViewJob(
        payments, folder, PaymentTotals(payments.sparkSession, f"{folder}/tables")
    )


def rapid_repeats(
    orders: DataFrame,
    folder: str,
    *,
    customers: DataFrame,
    lateness: timedelta | None,
    gap: timedelta = REPEAT_GAP,
) -> ViewJob:
    """Append an alert for each pair of valid orders placed by the same person at most ``gap`` apart."""
    return _create_order_job(
        orders,
        folder,
        RepeatPurchaseAlerts(orders.sparkSession, f"{folder}/tables", customers, gap),
        lateness,
    )


def _create_order_job(
    orders: DataFrame, folder: str, view: IncrementalView, lateness: timedelta | None
) -> ViewJob:
    if lateness is not None:
        view = WatermarkedView(
            orders.sparkSession, f"{folder}/clock", view, PURCHASED_AT, lateness
        )
    return ViewJob(orders, folder, view)
