"""Check every audit and report against hand-calculated results on a small synthetic dataset.

The orders cover boundary values: b is placed exactly 24 hours and c exactly 720 hours after a, and the three customers
have lifetime values of 1000, 200 and 199.99.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from tests.support import (
    at,
    make_df,
    make_message,
    collect_sorted_rows,
    write_data_folder,
)
from tillhouse.datasets import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    CUSTOMER_UNIQUE_ID,
    PRODUCTS,
    SELLERS,
)
from tillhouse.operators import customers, fraud, sales
from tillhouse.plans.index import named_queries

JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))
A, B, C, D = map(
    at, ["2024-01-31 23:00", "2024-02-01 23:00", "2024-03-01 23:00", "2024-02-01 23:30"]
)
HOUR, DAY = timedelta(hours=1), timedelta(days=1)

TOY = ("p1", "toys", None, None, None, 1000, None, None, None)
TEA = ("p2", "tea", None, None, None, None, 5, None, None)

SHOP = {
    CUSTOMERS: [
        *[("c1", "u1", 1, "x", "AA")] * 2,
        ("c2", "u1", 1, "x", "BB"),
        ("c3", "u2", 1, "x", "AA"),
        ("c4", "u3", 1, "", None),
        ("c5", None, 1, "x", "AA"),
    ],
    SELLERS: [("s1", 1, "x", "AA"), ("s2", 1, "x", "BB")],
    PRODUCTS: [TOY, TEA, TEA, ("p3", "NULL", None, None, None, 1001, 0)],
    ORDERS: [
        *[("a", "c1", "delivered", A, A + HOUR, A + DAY, A + 4 * DAY, at("2024-02-03"))]
        * 2,
        ("b", "c2", "shipped", B, B - HOUR, B + 2 * DAY, None, at("2024-02-05")),
        ("c", "c1", "delivered", C, C, C + 12 * HOUR, C + 2 * DAY, at("2024-03-06")),
        ("d", "c3", "created", D),
        ("e", "c3", "cancelled", D),
        ("f", "c4", "approved"),
        ("g", "c5", "invoiced", at("2024-02-10")),
        ("h", None, "Shipped"),
    ],
    ITEMS: [
        *[("a", 1, "p1", "s1", A + DAY, 10.10, 2)] * 2,
        ("a", 2, "p2", "s2", A + HOUR, 80, 7.90),
        ("b", 1, "p1", "s1", B + HOUR, 300, 0),
        ("b", 2, "p2", "s1", None, 190, 10),
        ("c", 1, "p3", "s1", None, 399, 1),
        ("c", 2, "p1", "s1", None, None, 5),
        ("d", 1, "p2", "s2", None, 110, 90),
        ("e", 1, "p1", "s1", None, 50, 0),
        ("f", 1, "p1", "unknown", None, 199.99, 0),
        ("x", 1, None, "s1", None, 7, 0),
    ],
    PAYMENTS: [
        *[("a", 1, "credit_card", 1, 100)] * 2,
        ("a", 1, "voucher", 1, 60),
        ("b", 1, "voucher", 1, 499.99),
        ("c", 1, "credit_card", 1, 400),
        ("c", 1, "bank_slip", 2, 400),
        ("d", 1, "not_defined", 1, 200.01),
        ("d", 2),
        ("y", 1, "voucher", 1, 5),
    ],
}

STATUS_MESSAGES = [(B, "shipped"), (A, "created"), (C, "created"), (C, "cancelled")]

EXPECTED = {
    "order_status_counts": [
        ("approved", 1),
        ("created", 1),
        ("delivered", 3),
        ("invoiced", 1),
        ("shipped", 1),
    ],
    "distinct_valid_statuses": [
        ("approved",),
        ("created",),
        ("delivered",),
        ("invoiced",),
        ("shipped",),
    ],
    "payment_type_counts": [
        (None, 1),
        ("bank_slip", 1),
        ("credit_card", 3),
        ("not_defined", 1),
        ("voucher", 3),
    ],
    "payment_duplicate_audit": [
        ("a", 1, 60, 1),
        ("a", 1, 100, 2),
        ("b", 1, 499.99, 1),
        ("c", 1, 400, 2),
        ("d", 1, 200.01, 1),
        ("d", 2, None, 1),
        ("y", 1, 5, 1),
    ],
    "repeated_payments": [("a", 1, 100, 3), ("c", 1, 400, 2)],
    "products_missing_weight": [TEA, TEA],
    "products_missing_length": [TOY],
    "filled_product_counts": [(4, 0, 0, 4, 4)],
    "reference_audit": [
        ("order_items", "order_id", 11, 0, 1, 3),
        ("order_items", "product_id", 11, 1, 0, 3),
        ("order_items", "seller_id", 11, 0, 1, 0),
        ("order_payments", "order_id", 9, 0, 1, 3),
        ("shop_orders", "customer_id", 9, 1, 0, 3),
    ],
    "cleaning_impact": [
        (JAN, 224.20, 124.20, 0, 100),
        (FEB, 750, 0, 50, 700),
        (MAR, 400, 0, 0, 400),
    ],
    "average_order_value": [(JAN, 1, 100, 100), (FEB, 2, 700, 350), (MAR, 1, 400, 400)],
    "top_categories": [("tea", 3, 380, 2), ("toys", 3, 510.09, 1)],
    "top_categories_hourly": [
        (A, "tea", 80, 1),
        (A, "toys", 10.10, 2),
        (B, "tea", 300, 1),
        (B, "toys", 300, 1),
    ],
    "regional_sales": [
        ("AA", "AA", 3, 409.10),
        ("AA", "BB", 2, 190),
        ("BB", "AA", 2, 490),
    ],
    "top_customers": [
        (1, "c2", B, 500),
        (2, "c1", C, 400),
        (3, "c3", B, 200),
        (4, "c1", A, 100),
    ],
    "sales_rollup": [
        (0, None, None, None, 7, 4, 1089.10),
        (1, JAN, None, None, 2, 1, 90.10),
        (1, FEB, None, None, 3, 2, 600),
        (1, MAR, None, None, 2, 1, 399),
        (2, JAN, "AA", None, 2, 1, 90.10),
        (2, FEB, "AA", None, 1, 1, 110),
        (2, FEB, "BB", None, 2, 1, 490),
        (2, MAR, "AA", None, 2, 1, 399),
        (3, JAN, "AA", "tea", 1, 1, 80),
        (3, JAN, "AA", "toys", 1, 1, 10.10),
        (3, FEB, "AA", "tea", 1, 1, 110),
        (3, FEB, "BB", "tea", 1, 1, 190),
        (3, FEB, "BB", "toys", 1, 1, 300),
        (3, MAR, "AA", None, 1, 1, 399),
        (3, MAR, "AA", "toys", 1, 1, 0),
    ],
    "payment_totals_by_type": [
        (None, 1, 0),
        ("bank_slip", 1, 400),
        ("credit_card", 1, 100),
        ("not_defined", 1, 200.01),
        ("voucher", 2, 504.99),
    ],
    "top_payments_overall": [
        (1, "b", 1, "voucher", 1, 499.99),
        (2, "c", 1, "bank_slip", 2, 400),
        (3, "d", 1, "not_defined", 1, 200.01),
        (4, "a", 1, "credit_card", 1, 100),
        (5, "y", 1, "voucher", 1, 5),
    ],
    "order_facts": [
        ("a", "delivered", A, "u1", "AA", 2, 2, 100, 1, 100, 1),
        ("b", "shipped", B, "u1", "BB", 2, 1, 500, 1, 499.99, None),
        ("c", "delivered", C, "u1", "AA", 2, 1, 400, 1, 400, -3),
        ("d", "created", D, "u2", "AA", 1, 1, 200, 2, 200.01, None),
        ("e", "cancelled", D, "u2", "AA", 1, 1, 50, 0, 0, None),
        ("f", "approved", None, "u3", None, 1, 1, 199.99, 0, 0, None),
        ("g", "invoiced", at("2024-02-10"), None, "AA", 0, 0, 0, 0, 0, None),
        ("h", "Shipped", None, None, None, 0, 0, 0, 0, 0, None),
    ],
    "payment_reconciliation": [
        ("b", 500, 499.99, -0.01, "underpaid"),
        ("d", 200, 200.01, 0.01, "overpaid"),
        ("e", 50, 0, -50, "no_payment"),
        ("f", 199.99, 0, -199.99, "no_payment"),
        ("x", 7, 0, -7, "no_payment"),
        ("y", 0, 5, 5, "no_items"),
    ],
    "card_discount_cost": [
        (JAN, 2, 2, 90.10, 85.60, 4.50),
        (FEB, 3, 0, 600, 600, 0),
        (MAR, 1, 0, 399, 399, 0),
    ],
    "customer_lifetime_value": [
        ("u1", 3, 1000, A, C),
        ("u2", 1, 200, D, D),
        ("u3", 1, 199.99, None, None),
    ],
    "customer_segments": [
        ("u1", 1000, "high"),
        ("u2", 200, "medium"),
        ("u3", 199.99, "low"),
    ],
    "rfm_segments": [("u1", 0, 3, 1000, 3, 3, 3), ("u2", 29, 1, 200, 1, 1, 1)],
    "cohort_retention": [
        (JAN, 0, 1, 1, 1, 100),
        (JAN, 1, 1, 1, 1, 600),
        (JAN, 2, 1, 1, 1, 1000),
        (FEB, 0, 1, 1, 1, 200),
    ],
    "customer_history_features": [
        ("a", "u1", 100, 0, 0, 0, None),
        ("b", "u1", 500, 1, 100, 1, 86_400),
        ("c", "u1", 400, 2, 600, 2, 29 * 86_400),
        ("d", "u2", 200, 0, 0, 0, None),
    ],
    "rapid_repeat_purchases": [("b", "u1", B, "a", 86_400)],
    "fraud_alerts": [
        ("a", "u1", 100, True, False),
        ("b", "u1", 499.99, True, True),
        ("c", "u1", 400, True, False),
    ],
    "average_delivery_delay": [(JAN, 1, 1, 1), (MAR, 1, -3, 0)],
    "seller_scorecard": [
        ("s1", 5, 3, 899.10, 0.5, 0.5, 24),
        ("s2", 2, 2, 190, 1, 1, 24),
        ("unknown", 1, 1, 199.99, None, None, None),
    ],
    "delivery_lane_performance": [
        ("AA", "AA", 2, 3, pytest.approx(3.8), 0.5),
        ("BB", "AA", 1, 4, 4, 1),
    ],
    "fulfilment_stage_times": [
        (JAN, "approval", 0, 0, 1, 1),
        (JAN, "handover", 0, 0, 1, 23),
        (JAN, "transit", 0, 0, 1, 72),
        (FEB, "approval", 2, 1, 0, None),
        (FEB, "handover", 0, 0, 1, 49),
        (FEB, "transit", 1, 0, 0, None),
        (MAR, "approval", 0, 0, 1, 0),
        (MAR, "handover", 0, 0, 1, 12),
        (MAR, "transit", 0, 0, 1, 36),
    ],
    "order_status_history": [
        ("a", "cancelled", C, None, None),
        ("a", "created", A, B, "shipped"),
        ("a", "shipped", B, C, "cancelled"),
    ],
    "freight_by_weight": [
        (1, False, 4, 7, 1.75),
        (1, True, 3, 107.90, pytest.approx(35.966667)),
        (2, False, 1, 1, 1),
    ],
    "bought_together": [
        ("p1", "p2", 1, 2, 0.5, pytest.approx(5 / 6)),
        ("p2", "p1", 1, 2, pytest.approx(2 / 3), pytest.approx(5 / 6)),
    ],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    tables = {
        dataset.table: [dict(zip(dataset.columns, row)) for row in rows]
        for dataset, rows in SHOP.items()
    }
    tables["topic_messages"] = [
        make_message(
            ORDERS,
            offset,
            sent_at.isoformat(),
            {"order_id": "a", "order_status": status},
        )
        for offset, (sent_at, status) in enumerate(STATUS_MESSAGES)
    ]
    return write_data_folder(tmp_path_factory.mktemp("by-hand"), tables)


@pytest.fixture(scope="module")
def results(spark, shop):
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda query: collect_sorted_rows(query(spark, shop)),
                named_queries()[name],
            )
            for name in EXPECTED
        }


def make_purchase_tables(spark, **purchase_times):
    """Build orders, items and customers with one order of value 10 per customer and purchase timestamp."""
    purchases = [
        (f"{customer}{n}", customer, ts)
        for customer, timestamps in purchase_times.items()
        for n, ts in enumerate(timestamps)
    ]
    orders = [
        dict(zip(ORDERS.columns, (order_id, customer, "shipped", ts)))
        for order_id, customer, ts in purchases
    ]
    items = [
        {"order_id": order_id, "order_item_id": 1, "price": 10, "freight_value": 0}
        for order_id, _, _ in purchases
    ]
    customer_rows = [
        {"customer_id": customer, CUSTOMER_UNIQUE_ID: customer}
        for customer in purchase_times
    ]
    return (
        make_df(spark, ORDERS, orders),
        make_df(spark, ITEMS, items),
        make_df(spark, CUSTOMERS, customer_rows),
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report(results, name):
    assert results[name].result() == EXPECTED[name]


def test_required_column_audit_flags_only_nulls_outside_products_table(spark, shop):
    audit = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            named_queries()["required_column_audit"](spark, shop)
        )
    }
    assert len(audit) == 38
    assert audit["shop_customers", "customer_state"] == (True, 6, 1, True)
    assert audit["shop_customers", "customer_city"] == (True, 6, 0, False)
    assert audit["shop_products", "product_weight_g"] == (False, 4, 2, False)


def test_daily_kpis_account_for_orders_before_period_start(spark, shop):
    assert [
        row[1:]
        for row in collect_sorted_rows(
            named_queries()["daily_kpis"](spark, shop, FEB, FEB + 6 * DAY)
        )
    ] == [
        (2, 1, 700, 800, 1, 3, 0),
        (0, 0, 0, 800, 0, 3, 0),
        (0, 0, 0, 800, 0, 3, 1),
        (0, 0, 0, 800, 0, 2, 0),
        (0, 0, 0, 800, 0, 2, 1),
        (0, 0, 0, 800, 0, 2, 1),
        (0, 0, 0, 700, 0, 2, 1),
    ]


def test_lookback_windows_exclude_orders_one_microsecond_past_24_or_720_hours(spark):
    microsecond = timedelta(microseconds=1)
    orders, items, customers_df = make_purchase_tables(
        spark, u=[A, A + DAY + microsecond, A + 30 * DAY + microsecond], v=[A, A]
    )
    assert collect_sorted_rows(
        fraud.rapid_repeat_purchases(orders, customers_df), "order_id", "gap_seconds"
    ) == [("v1", 0)]
    prior_counts = collect_sorted_rows(
        customers.history_features(orders, items, customers_df),
        "order_id",
        "prior_orders_30d",
    )
    assert prior_counts == [("u0", 0), ("u1", 1), ("u2", 1), ("v0", 0), ("v1", 0)]


def test_rfm_ties_share_lowest_score(spark):
    scored = customers.rfm_segments(
        *make_purchase_tables(spark, u=[A], v=[A], w=[B], x=[A, B], y=[A, B, C])
    )
    assert collect_sorted_rows(
        scored, CUSTOMER_UNIQUE_ID, "recency_score", "frequency_score", "monetary_score"
    ) == [
        ("u", 1, 1, 1),
        ("v", 1, 1, 1),
        ("w", 3, 1, 1),
        ("x", 3, 4, 4),
        ("y", 5, 5, 5),
    ]


def test_spike_baseline_starts_on_day_28_and_spans_28_days(spark):
    counts = {0: 55, 27: 1, 28: 6, 29: 5, 57: 4}
    orders, _, _ = make_purchase_tables(
        spark, u=[A + day * DAY for day, count in counts.items() for _ in range(count)]
    )
    spikes = collect_sorted_rows(sales.order_spikes(sales.hourly_order_counts(orders)))
    assert [row[2:] for row in spikes] == [
        (None, False),
        (None, False),
        (2, False),
        (0.25, True),
        (5 / 28, False),
    ]
