"""Business rules that produce the result tables.

There are nine rules, including ``cleaning.valid_orders`` and ``cleaning.filled_products``. Cleaning the inputs is
left to the caller: all statuses are included and duplicate rows fan out in joins. The streaming jobs reuse these
rules or their components. See ``salted_join`` for the meaning of ``plain_keys``.
"""

from __future__ import annotations

from collections.abc import Collection
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import CATEGORY, DELIVERED_AT, ESTIMATED_DELIVERY, PURCHASED_AT
from tillhouse.functions.money import discounted_cents, item_cents, to_amount, to_cents
from tillhouse.functions.times import days_late
from tillhouse.operators.cleaning import has_category, has_payment_type, payment_values
from tillhouse.operators.salting import salted_join
from tillhouse.operators.skew import top_n_by_dense_rank

# The payment type eligible for a discount, and the discount rate.
CREDIT_CARD = "credit_card"
CARD_DISCOUNT = Decimal("0.05")

CUSTOMER_LOCATION_COLUMNS = ("customer_id", "customer_city", "customer_state")
SELLER_LOCATION_COLUMNS = ("seller_id", "seller_city", "seller_state")


def order_destinations(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return ``order_id`` and the customer's ID, city and state for each matching pair of order and customer rows."""
    order_keys = orders.select("order_id", "customer_id")
    return salted_join(
        order_keys, customers.select(*CUSTOMER_LOCATION_COLUMNS), "customer_id"
    )


def with_places(
    items: DataFrame,
    destinations: DataFrame,
    sellers: DataFrame,
    orders: DataFrame | None = None,
    sellers_last: bool = False,
    plain_keys: Collection[str] = (),
) -> DataFrame:
    """Join items to their sellers and ``order_destinations``. Pass ``orders`` if ``destinations`` isn't materialized.

    Sellers are joined first, before duplicate orders can fan out a seller's items. If there are no duplicates and
    the items are partitioned by order, ``sellers_last`` returns the same rows with one fewer shuffle.
    """
    enriched = items.select("order_id", "product_id", "seller_id", "price")
    joins = [
        (sellers.select(*SELLER_LOCATION_COLUMNS), "seller_id", sellers),
        (destinations, "order_id", destinations if orders is None else orders),
    ]
    for locations, join_key, source in reversed(joins) if sellers_last else joins:
        enriched = salted_join(
            enriched,
            locations,
            join_key,
            origins=(items, source),
            plain_keys=plain_keys,
        )
    return enriched.select(
        "order_id",
        "product_id",
        "price",
        *CUSTOMER_LOCATION_COLUMNS,
        *SELLER_LOCATION_COLUMNS,
    )


def enriched_items(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    sellers_last: bool = False,
    plain_keys: Collection[str] = (),
) -> DataFrame:
    """Enrich items with the customer's and seller's city and state. Items unmatched in any join are dropped.

    Orders are joined to customers first, so items, the largest table, go through two joins rather than three.
    """
    return with_places(
        items,
        order_destinations(orders, customers),
        sellers,
        orders,
        sellers_last,
        plain_keys,
    )


def order_totals(items: DataFrame) -> DataFrame:
    """Return ``order_id, cents``, summing price plus freight over all item rows; null if no row has both."""
    keyed_items = items.filter(F.col("order_id").isNotNull())
    return keyed_items.groupBy("order_id").agg(F.sum(item_cents()).alias("cents"))


def order_category_totals(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return ``order_id, product_category_name, cents``, with prices summed per order and product.

    Totals are scaled by the product's duplicate count instead of fanning out the items in the join.
    """
    categorized_totals = _order_product_totals(items).join(
        _count_catalog_rows(products), "product_id"
    )
    return _scale_by_duplicate_count(categorized_totals).select(
        "order_id", CATEGORY, "cents"
    )


def join_purchase_windows(
    orders: DataFrame, totals: DataFrame, window: str = "1 hour"
) -> DataFrame:
    """Join orders to per-order ``totals`` and add the purchase ``window``, dropping orders with no purchase time.

    Identical order rows are counted before the join, and ``cents`` is multiplied by that count.
    """
    return _join_orders(totals, orders).select("*", F.window(PURCHASED_AT, window))


def sum_per_window(
    windowed: DataFrame, group_column: str, output_column: str
) -> DataFrame:
    """Sum ``cents`` from ``join_purchase_windows`` per ``group_column`` and window into the amount ``output_column``."""
    totals = windowed.groupBy(group_column, "window").agg(
        to_amount(F.sum("cents")).alias(output_column)
    )
    return totals.select(
        group_column,
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        output_column,
    )


def customer_hourly_value(
    items: DataFrame, orders: DataFrame, window: str = "1 hour"
) -> DataFrame:
    """Sum price plus freight per customer and purchase hour, to identify high-value customers."""
    windowed = join_purchase_windows(
        orders.select("order_id", "customer_id", PURCHASED_AT),
        order_totals(items),
        window,
    )
    return sum_per_window(windowed, "customer_id", "total_order_value")


def category_hourly_sales(
    items: DataFrame, products: DataFrame, orders: DataFrame, window: str = "1 hour"
) -> DataFrame:
    """Sum prices, excluding freight, per valid category and purchase hour.

    Items are joined to orders first, so ``order_id`` can be dropped before the shuffle for the product join.
    """
    order_sales = _join_orders(
        _order_product_totals(items), orders.select("order_id", PURCHASED_AT)
    )
    sales = order_sales.select("product_id", PURCHASED_AT, "cents")
    categorized_sales = salted_join(
        sales, _count_catalog_rows(products), "product_id", origins=(items, products)
    )
    windowed = _scale_by_duplicate_count(categorized_sales).select(
        "*", F.window(PURCHASED_AT, window)
    )
    return sum_per_window(windowed, CATEGORY, "total_selling_value")


def delivery_delay(orders: DataFrame, estimate_minus_actual: bool = False) -> DataFrame:
    """Add ``delivery_delay`` in UTC calendar days and ``is_late`` to orders with actual and estimated delivery dates.

    ``estimate_minus_actual`` flips the sign, so *early* deliveries get ``is_late`` = "Yes". It exists only for
    compatibility with consumers that rely on that convention.
    """
    delay = -days_late() if estimate_minus_actual else days_late()
    delivered = orders.filter(
        F.col(DELIVERED_AT).isNotNull() & F.col(ESTIMATED_DELIVERY).isNotNull()
    )
    return delivered.withColumn("delivery_delay", delay).withColumn(
        "is_late", F.when(F.col("delivery_delay") > 0, "Yes").otherwise("No")
    )


def top_payments_by_type(payments: DataFrame, depth: int = 10) -> DataFrame:
    """Flag payments with the ``depth`` highest values per valid payment type as possible fraud, including ties."""
    valid_payments = payments.filter(has_payment_type()).select(
        "order_id", "payment_type", "payment_value"
    )
    return top_n_by_dense_rank(valid_payments, "payment_type", "payment_value", depth)


def card_discounts(
    items: DataFrame,
    payments: DataFrame,
    rate: Decimal = CARD_DISCOUNT,
    plain_keys: Collection[str] = (),
) -> DataFrame:
    """Return the price for each item and payment pair in an order, discounted by ``rate`` for credit cards.

    An order with three items and two payments produces six rows, so these prices must not be summed as revenue.
    """
    item_prices = items.select(
        "order_id",
        "price",
        to_amount(discounted_cents(to_cents("price"), rate)).alias("by_card"),
    )
    price_paid = F.when(
        F.col("payment_type") == CREDIT_CARD, F.col("by_card")
    ).otherwise(F.col("price"))
    return salted_join(
        item_prices,
        payments.select("order_id", "payment_type"),
        "order_id",
        plain_keys=plain_keys,
    ).select("order_id", "price", "payment_type", price_paid.alias("discount_price"))


def deduplicated_payments(payments: DataFrame) -> DataFrame:
    """Deduplicate payments, keeping the highest value per key. ``row_count``, the rows left per key, is always 1."""
    return payment_values(payments).withColumn("row_count", F.lit(1).cast("long"))


def _order_product_totals(items: DataFrame) -> DataFrame:
    keyed_items = items.filter(F.col("order_id").isNotNull())
    return keyed_items.groupBy("order_id", "product_id").agg(
        F.sum(to_cents("price")).alias("cents")
    )


def _count_catalog_rows(products: DataFrame) -> DataFrame:
    return _count_duplicates(
        products.filter(has_category()).select("product_id", CATEGORY)
    )


def _join_orders(totals: DataFrame, orders: DataFrame) -> DataFrame:
    """Collapse duplicate orders into a count, then join without salting to reuse any partitioning by order."""
    return _scale_by_duplicate_count(_count_duplicates(orders).join(totals, "order_id"))


def _count_duplicates(df: DataFrame) -> DataFrame:
    return df.groupBy(df.columns).agg(F.count("*").alias("copies"))


def _scale_by_duplicate_count(df: DataFrame) -> DataFrame:
    return df.withColumn("cents", F.col("cents") * F.col("copies"))
