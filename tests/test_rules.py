"""Tests for the business rules against hand-computed expected results."""

from __future__ import annotations

import pytest

from tests.support import (
    assert_same_rows,
    at,
    make_df,
    physical_plan,
    collect_sorted_rows,
    session_settings,
)
from tillhouse.datasets import (
    CUSTOMERS,
    DELIVERED_AT,
    ESTIMATED_DELIVERY,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    PURCHASED_AT,
    SELLERS,
)
from tillhouse.operators import cleaning, rules
from tillhouse.sources.snapshot import read_table, read_tables


def make_payments_df(spark, *rows):
    return make_df(spark, PAYMENTS, [dict(zip(PAYMENTS.columns, row)) for row in rows])


def test_only_listed_statuses_are_valid(spark):
    valid_statuses = [
        "approved",
        "created",
        "delivered",
        "invoiced",
        "processing",
        "shipped",
    ]
    invalid_statuses = [
        "cancelled",
        "canceled",
        "unavailable",
        "Delivered",
        "shipped ",
        "",
        None,
    ]
    orders = make_df(
        spark,
        ORDERS,
        [{"order_status": status} for status in valid_statuses + invalid_statuses],
    )
    assert collect_sorted_rows(cleaning.valid_orders(orders), "order_status") == [
        (status,) for status in valid_statuses
    ]


def test_enrichment_drops_unmatched_items_and_keeps_duplicates(spark):
    items = make_df(
        spark,
        ITEMS,
        [
            {"order_id": "o", "seller_id": seller_id}
            for seller_id in ("s", "s", "unknown", None)
        ],
    )
    orders = make_df(spark, ORDERS, [{"order_id": "o", "customer_id": "c"}])
    customers = make_df(
        spark, CUSTOMERS, [{"customer_id": "c", "customer_city": "here"}]
    )
    sellers = make_df(
        spark,
        SELLERS,
        [{"seller_id": "s", "seller_city": "there"}, {"seller_city": "nowhere"}],
    )
    enriched = rules.enriched_items(items, orders, customers, sellers)
    assert (
        collect_sorted_rows(enriched, "customer_city", "seller_city")
        == [("here", "there")] * 2
    )


def test_hourly_windows_are_half_open_and_sums_skip_items_with_null_amounts(spark):
    purchase_times = {
        "a": at("2024-01-01 10:59:59.999999"),
        "b": at("2024-01-01 11:00"),
        "c": None,
        None: at("2024-01-01"),
    }
    orders = make_df(
        spark,
        ORDERS,
        [
            {"order_id": order_id, PURCHASED_AT: ts}
            for order_id, ts in purchase_times.items()
        ],
    )
    item_rows = [
        ("a", 10, 2),
        ("a", 5, None),
        ("b", None, 1),
        ("c", 1, 1),
        (None, 1, 1),
    ]
    items = make_df(
        spark,
        ITEMS,
        [dict(zip(["order_id", "price", "freight_value"], row)) for row in item_rows],
    )
    assert collect_sorted_rows(rules.customer_hourly_value(items, orders)) == [
        (None, at("2024-01-01 10:00"), at("2024-01-01 11:00"), 12.0),
        (None, at("2024-01-01 11:00"), at("2024-01-01 12:00"), None),
    ]


def test_category_sales_fan_out_on_duplicates_and_exclude_null_placeholder(spark):
    product_rows = [
        ("p", "toys"),
        ("p", "toys"),
        ("q", "NULL"),
        ("r", None),
        ("s", "null"),
    ]
    products = make_df(
        spark, PRODUCTS, [dict(zip(PRODUCTS.columns, row)) for row in product_rows]
    )
    items = make_df(
        spark,
        ITEMS,
        [
            {"order_id": "o", "product_id": product_id, "price": 0.1}
            for product_id in "pqrs"
        ],
    )
    orders = make_df(
        spark, ORDERS, [{"order_id": "o", PURCHASED_AT: at("2024-01-01")}] * 3
    )
    sales = rules.category_hourly_sales(items, products, orders)
    assert collect_sorted_rows(
        sales, "product_category_name", "total_selling_value"
    ) == [("null", 0.3), ("toys", 0.6)]


@pytest.mark.parametrize(
    ("flipped", "expected"),
    [
        (False, [(-8, "No"), (0, "No"), (2, "Yes")]),
        (True, [(8, "Yes"), (0, "No"), (-2, "No")]),
    ],
)
def test_delivery_delay_counts_calendar_days(spark, flipped, expected):
    delivery_times = [
        at("2024-10-10 12:00"),
        at("2024-10-18 23:59"),
        at("2024-10-20 00:00"),
        None,
    ]
    orders = make_df(
        spark,
        ORDERS,
        [
            {DELIVERED_AT: ts, ESTIMATED_DELIVERY: at("2024-10-18")}
            for ts in delivery_times
        ],
    )
    delays = collect_sorted_rows(
        rules.delivery_delay(orders, flipped), DELIVERED_AT, "delivery_delay", "is_late"
    )
    assert [row[1:] for row in delays] == expected


def test_payment_ranks_are_dense_and_keep_ties(spark):
    card_rows = [("o", 1, "card", 1, value) for value in [11, *range(1, 12)]]
    other_rows = [
        ("o", 1, "slip", 1, -5),
        ("o", 1, "slip", 1, None),
        ("o", 1, "not_defined", 1, 99),
        ("o", 1, None, 1, 99),
    ]
    top_payments = rules.top_payments_by_type(
        make_payments_df(spark, *card_rows, *other_rows)
    )
    assert collect_sorted_rows(
        top_payments, "payment_type", "rank", "payment_value"
    ) == [
        ("card", 1, 11),
        *(("card", rank, 12 - rank) for rank in range(1, 11)),
        ("slip", 1, -5),
        ("slip", 2, None),
    ]


def test_card_discounts_round_half_away_from_zero(spark):
    items = make_df(
        spark,
        ITEMS,
        [{"order_id": "o", "price": price} for price in (10.10, -10.10, None)],
    )
    payments = make_payments_df(spark, ("o", 1, "credit_card"), ("o", 2, "Credit_Card"))
    assert collect_sorted_rows(
        rules.card_discounts(items, payments), "payment_type", "discount_price"
    ) == [
        ("Credit_Card", None),
        ("Credit_Card", -10.10),
        ("Credit_Card", 10.10),
        ("credit_card", None),
        ("credit_card", -9.60),
        ("credit_card", 9.60),
    ]


def test_payment_deduplication_follows_priority_order(spark):
    expected_rows = [
        ("o", 1, "z", 9, -1.0),
        ("o", 2, "", 9, 5.0),
        ("o", 3, "a", 2, None),
        ("o", 4, None, None, None),
    ]
    duplicate_rows = [
        ("o", 1, "a", 1, -2.0),
        ("o", 1, "a", 1, None),
        ("o", 2, "a", 1, 5.0),
        ("o", 2, None, 1, 5.0),
        ("o", 3, "a", 3, None),
        ("o", 3, "a", None, None),
    ]
    for rows in (
        expected_rows + duplicate_rows,
        duplicate_rows + expected_rows + expected_rows,
    ):
        assert (
            collect_sorted_rows(cleaning.kept_payments(make_payments_df(spark, *rows)))
            == expected_rows
        )


def test_payment_deduplication_is_idempotent(spark, small_shop):
    deduplicated = cleaning.kept_payments(read_table(spark, small_shop, PAYMENTS))
    assert_same_rows(cleaning.kept_payments(deduplicated.repartition(3)), deduplicated)


def test_only_missing_weights_and_lengths_get_defaults(spark):
    products = make_df(
        spark, PRODUCTS, [{}, {"product_weight_g": 0, "product_length_cm": 0}]
    )
    assert collect_sorted_rows(
        cleaning.filled_products(products), *PRODUCTS.columns[-4:]
    ) == [
        (0, 0, None, None),
        (100, 20, None, None),
    ]


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_shop):
    sales = rules.category_hourly_sales(
        *read_tables(spark, small_shop, ITEMS, PRODUCTS, ORDERS)
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(sales)
    assert "Not(EqualTo(product_category_name,NULL))" in plan
    assert "ReadSchema: struct<order_id:string,product_id:string,price:double>" in plan
    assert (
        "ReadSchema: struct<order_id:string,order_purchase_timestamp:timestamp>" in plan
    )
