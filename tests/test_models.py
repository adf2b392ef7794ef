"""Tests for the models: out-of-time accuracy, absence of data leakage, and exact results where guaranteed."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import permutations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    collect_sorted_rows,
    run_sql,
    write_data_folder,
)
from tillhouse.datasets import (
    CUSTOMERS,
    DELIVERED_AT,
    SHIPPED_AT,
    ITEMS,
    ORDERS,
    PAYMENTS,
    CUSTOMER_UNIQUE_ID,
    PRODUCTS,
    PURCHASED_AT,
    SELLERS,
)
from tillhouse.models import before
from tillhouse.models.delivery_promise import delivery_promise_days
from tillhouse.models.delivery_risk import late_delivery_risk
from tillhouse.models.lifetime_value import lifetime_value_forecast
from tillhouse.models.payment_anomalies import payment_anomaly_scores
from tillhouse.models.recommendations import product_recommendations
from tillhouse.models.sales_forecast import (
    category_sales_forecast,
    forecast_daily_totals,
)
from tillhouse.plans import predictions
from tillhouse.plans.customers import RFM_SEGMENTS_SQL
from tillhouse.plans.predictions import CUTOFF
from tillhouse.plans.sql import CLEAN_TABLES
from tillhouse.sources.snapshot import read_tables

DAILY_SALES_SQL = """
SELECT product_category_name, purchased::DATE AS sales_date, sum(price)::DOUBLE AS sales
FROM items JOIN dated USING (order_id) JOIN categories USING (product_id) GROUP BY ALL
"""


@pytest.fixture(scope="module")
def odd_shop(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=3)
    )


def query_clean_tables(data_dir, query):
    return run_sql(data_dir, f"WITH {CLEAN_TABLES} {query}")


def test_clusters_are_compact_and_converged(spark, medium_shop):
    result = predictions.customer_clusters(spark, medium_shop).toArrow()
    features = result.drop_columns("cluster_id")
    assert_same_rows(
        features, run_sql(medium_shop, RFM_SEGMENTS_SQL).select(features.column_names)
    )

    labels = result["cluster_id"].to_numpy()
    points = np.log1p(
        np.maximum(features.drop_columns(CUSTOMER_UNIQUE_ID).to_pandas().to_numpy(), 0)
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert np.mean(nearest == labels) >= 0.95
    assert np.sum((points - centroids[labels]) ** 2) <= 0.4 * np.sum(points**2)


def test_delivery_risk_meets_auc_and_calibration_targets_on_holdout(spark, medium_shop):
    scored = (
        predictions.late_delivery_risk(spark, medium_shop)
        .toPandas()
        .dropna(subset="was_late")
    )
    is_late = scored.was_late.astype(bool)
    roc_auc = (
        scored.late_probability.rank()[is_late].mean() - (is_late.sum() + 1) / 2
    ) / (~is_late).sum()
    assert roc_auc >= 0.78
    assert scored.late_probability.mean() == pytest.approx(is_late.mean(), abs=0.05)


def test_delivery_risk_scores_every_holdout_order(spark, odd_shop):
    result = predictions.late_delivery_risk(spark, odd_shop).toArrow()
    expected_sql = """
    SELECT order_id, days_late > 0 AS was_late FROM dated
    WHERE purchased >= '2024-10-01' AND order_estimated_delivery_date IS NOT NULL
    """
    assert_same_rows(
        result.drop_columns("late_probability"),
        query_clean_tables(odd_shop, expected_sql),
    )
    assert all(
        0 <= probability <= 1 for probability in result["late_probability"].to_pylist()
    )


@pytest.mark.parametrize(
    ("model", "prediction"),
    [
        (late_delivery_risk, "late_probability"),
        (delivery_promise_days, "promised_days"),
    ],
)
def test_delivery_models_ignore_post_cutoff_events(
    spark, small_shop, model, prediction
):
    orders, *other_tables = read_tables(
        spark, small_shop, ORDERS, ITEMS, CUSTOMERS, SELLERS, PRODUCTS
    )
    shifted_timestamps = {
        name: F.when(before(name, CUTOFF), F.col(name)).otherwise(
            F.col(name) + F.lit(timedelta(days=40))
        )
        for name in (SHIPPED_AT, DELIVERED_AT)
    }
    original, shifted = (
        dict(
            collect_sorted_rows(
                model(variant, *other_tables, CUTOFF), "order_id", prediction
            )
        )
        for variant in (orders, orders.withColumns(shifted_timestamps))
    )
    assert shifted == pytest.approx(original)


def test_delivery_promises_have_90_percent_coverage_and_beat_constant_baselines(
    spark, medium_shop
):
    result = predictions.delivery_promise_days(spark, medium_shop).toPandas().dropna()
    actual = result.actual_days

    def quantile_loss(promised_days):
        return (
            9 * np.maximum(actual - promised_days, 0)
            + np.maximum(promised_days - actual, 0)
        ).mean()

    assert (result.expected_days - actual).abs().mean() < 0.8 * (
        actual.median() - actual
    ).abs().mean()
    assert (actual <= result.promised_days).mean() == pytest.approx(0.9, abs=0.04)
    assert quantile_loss(result.promised_days) < 0.85 * min(
        map(quantile_loss, range(100))
    )


def test_delivery_promises_cover_every_holdout_order(spark, odd_shop):
    result = predictions.delivery_promise_days(spark, odd_shop).toArrow()
    expected_sql = """
    SELECT order_id, (order_delivered_customer_date::DATE - purchased::DATE)::INT AS actual_days
    FROM dated WHERE purchased >= '2024-10-01'
    """
    assert_same_rows(
        result.select(["order_id", "actual_days"]),
        query_clean_tables(odd_shop, expected_sql),
    )
    assert all(
        0 <= expected <= promised < np.inf
        for expected, promised in collect_sorted_rows(
            result, "expected_days", "promised_days"
        )
    )


def test_sales_forecast_uses_history_older_than_26_weeks(spark, small_shop):
    orders, *other_tables = read_tables(spark, small_shop, ORDERS, ITEMS, PRODUCTS)
    full_history_forecast, recent_history_forecast = (
        category_sales_forecast(variant, *other_tables, CUTOFF)
        .agg(F.sum("predicted_sales"))
        .first()[0]
        for variant in (
            orders,
            orders.where(~before(PURCHASED_AT, CUTOFF - timedelta(weeks=26))),
        )
    )
    assert full_history_forecast != pytest.approx(recent_history_forecast, rel=1e-3)


def test_sales_forecast_beats_seasonal_naive_baseline(spark, large_shop):
    sales = defaultdict(
        float,
        {
            row[:2]: row[2] or 0
            for row in collect_sorted_rows(
                query_clean_tables(large_shop, DAILY_SALES_SQL)
            )
        },
    )
    error = naive_error = 0
    for category, day, predicted, actual in collect_sorted_rows(
        predictions.category_sales_forecast(spark, large_shop)
    ):
        error += (predicted - actual) ** 2
        naive_error += (
            sales[category, CUTOFF + timedelta(days=(day - CUTOFF).days % 7 - 7)]
            - actual
        ) ** 2
    assert 0 < error < 0.75 * naive_error


def test_sales_forecast_covers_every_known_category_and_day(spark, odd_shop):
    result = predictions.category_sales_forecast(spark, odd_shop).toArrow()
    expected_sql = f"""
    SELECT product_category_name, sales_date, coalesce(sales, 0) AS actual_sales
    FROM (SELECT DISTINCT product_category_name, DATE '2024-10-01' + unnest(range(28))::INT AS sales_date
          FROM ({DAILY_SALES_SQL}) AS history WHERE history.sales_date < '2024-10-01')
    LEFT JOIN ({DAILY_SALES_SQL}) USING (product_category_name, sales_date)
    """
    assert_same_rows(
        result.drop_columns("predicted_sales"),
        query_clean_tables(odd_shop, expected_sql),
    )
    assert all(0 <= sales < np.inf for sales in result["predicted_sales"].to_pylist())


def test_daily_forecast_captures_trend_and_weekly_seasonality_and_ignores_outlier():
    weekday_factors = [1.2, 1.1, 1.0, 1.0, 1.1, 0.8, 0.8]
    totals = [
        (100 + 2 * week) * factor for week in range(22) for factor in weekday_factors
    ]
    history = [0.0] * 14 + totals[:70] + [10 * totals[70]] + totals[71:140]
    assert forecast_daily_totals(history, 14) == pytest.approx(totals[140:], rel=0.05)
    assert forecast_daily_totals([0.0] * 14, 2) == [0.0, 0.0]


def test_lifetime_value_forecast_identifies_high_value_customers(spark, large_shop):
    result = predictions.lifetime_value_forecast(spark, large_shop).toPandas()
    top_quintile = result.sort_values(
        ["predicted_value", CUSTOMER_UNIQUE_ID], ascending=[False, True]
    ).head(len(result) // 5)
    assert top_quintile.actual_value.sum() >= 0.3 * result.actual_value.sum()
    assert 0.5 <= result.predicted_value.sum() / result.actual_value.sum() <= 2


def test_lifetime_value_forecast_covers_every_known_customer(spark, odd_shop):
    result = predictions.lifetime_value_forecast(spark, odd_shop).toArrow()
    expected_sql = """
    SELECT customer_unique_id, sum(order_value) FILTER (purchased < '2024-10-01')::DOUBLE AS past_value,
           sum(if(purchased::DATE BETWEEN '2024-10-01' AND '2024-12-29', order_value, 0))::DOUBLE AS actual_value
    FROM purchases GROUP BY ALL HAVING past_value IS NOT NULL
    """
    assert_same_rows(
        result.drop_columns("predicted_value"),
        query_clean_tables(odd_shop, expected_sql),
    )
    assert all(0 <= value < np.inf for value in result["predicted_value"].to_pylist())


@pytest.mark.parametrize(
    ("model", "lookup_table", "columns"),
    [
        (
            category_sales_forecast,
            PRODUCTS,
            ["product_category_name", "sales_date", "predicted_sales"],
        ),
        (lifetime_value_forecast, CUSTOMERS, [CUSTOMER_UNIQUE_ID, "predicted_value"]),
        (
            product_recommendations,
            CUSTOMERS,
            [CUSTOMER_UNIQUE_ID, "rank", "product_id", "score"],
        ),
    ],
)
def test_post_cutoff_purchases_do_not_leak_into_predictions(
    spark, small_shop, model, lookup_table, columns
):
    orders, *other_tables = read_tables(spark, small_shop, ORDERS, ITEMS, lookup_table)
    with_holdout, without_holdout = (
        {
            row[:-1]: row[-1]
            for row in collect_sorted_rows(
                model(variant, *other_tables, CUTOFF), *columns
            )
        }
        for variant in (orders, orders.where(before(PURCHASED_AT, CUTOFF)))
    )
    assert with_holdout == pytest.approx(without_holdout)


def test_recommendations_beat_popularity_baseline(spark, medium_shop):
    purchases = {True: defaultdict(set), False: defaultdict(set)}
    query = """
    SELECT purchased < '2024-10-01', customer_unique_id, product_id
    FROM purchases JOIN items USING (order_id) WHERE product_id IS NOT NULL
    """
    for is_train, customer, product in collect_sorted_rows(
        query_clean_tables(medium_shop, query)
    ):
        purchases[is_train][customer].add(product)
    train, holdout = purchases[True], purchases[False]
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        customer: [
            product for product in best_sellers if product not in train[customer]
        ][:10]
        for customer in train
    }
    baseline_hits = sum(
        not holdout[customer].isdisjoint(baseline[customer]) for customer in train
    )

    result = collect_sorted_rows(
        predictions.product_recommendations(spark, medium_shop)
    )
    assert [row[:2] for row in result] == [
        (customer, rank) for customer in sorted(train) for rank in range(1, 11)
    ]
    assert (
        len(
            {
                customer
                for customer, _, product, _ in result
                if product in holdout[customer]
            }
        )
        > 1.1 * baseline_hits
    )


@pytest.mark.parametrize("count", [1, 3])
def test_recommendations_are_exact_top_k_even_when_customer_bought_most_of_catalog(
    spark, count
):
    rng = Random(5)
    catalog = [f"p{n:03}" for n in range(130)]
    purchases = [
        (f"u{rng.randrange(40)}", set(rng.choices(catalog[:25], k=4)))
        for _ in range(150)
    ]
    purchases += [
        ("reseller", set(catalog[:128])),
        ("rare", set(catalog[128:])),
        ("collector", set(catalog)),
    ]
    products_by_customer = defaultdict(set)
    for customer, products in purchases:
        products_by_customer[customer] |= products
    buyer_counts = Counter(
        product for products in products_by_customer.values() for product in products
    )
    basket_counts = Counter(
        product for _, products in purchases for product in products
    )
    pair_counts = Counter(
        pair for _, products in purchases for pair in permutations(products, 2)
    )

    def score_product(customer, product):
        pair_scores = [
            (pair_counts[source, product] - 1) / (basket_counts[source] + 40)
            for source in products_by_customer[customer]
        ]
        return max(buyer_counts[product] / len(products_by_customer), *pair_scores)

    def get_top_k(customer):
        scores = {
            product: score_product(customer, product)
            for product in set(catalog) - products_by_customer[customer]
        }
        ranked = sorted(scores, key=lambda product: (-scores[product], product))[:count]
        return [
            (customer, rank, product, scores[product])
            for rank, product in enumerate(ranked, start=1)
        ]

    order = {"order_status": "shipped", PURCHASED_AT: at("2024-01-01")}
    orders = [
        {**order, "order_id": str(n), "customer_id": customer}
        for n, (customer, _) in enumerate(purchases)
    ]
    items = [
        {"order_id": str(n), "order_item_id": position, "product_id": product}
        for n, (_, products) in enumerate(purchases)
        for position, product in enumerate(products)
    ]
    customers = [
        {"customer_id": customer, CUSTOMER_UNIQUE_ID: customer}
        for customer in products_by_customer
    ]
    tables = (
        make_df(spark, ORDERS, orders),
        make_df(spark, ITEMS, items),
        make_df(spark, CUSTOMERS, customers),
    )
    assert collect_sorted_rows(product_recommendations(*tables, CUTOFF, count)) == [
        row for c in sorted(products_by_customer) for row in get_top_k(c)
    ]


def test_injected_anomalies_score_highest_with_expected_main_signal(spark):
    # The fraud cases are synthetic: each differs from the normal orders in one way.
    rng = Random(11)
    rows = [
        (f"o{n}", f"c{n % 100}", rng.randrange(80, 120), 1, rng.choice([1, 2]))
        for n in range(400)
    ]
    rows += [
        ("huge", "new", 50_000, 1, 1),
        ("overpaid", "other", 4, 25, 1),
        ("stretched", "third", 100, 1, 48),
    ]
    orders, items, payments = [], [], []
    for day, (order, customer, price, markup, installments) in enumerate(rows):
        purchased_at = at("2024-01-01") + timedelta(days=day)
        orders.append(
            {
                "order_id": order,
                "customer_id": customer,
                "order_status": "shipped",
                PURCHASED_AT: purchased_at,
            }
        )
        items.append(
            {"order_id": order, "order_item_id": 1, "price": price, "freight_value": 0}
        )
        payments.append(
            dict(
                zip(
                    PAYMENTS.columns,
                    (order, 1, "credit_card", installments, price * markup),
                )
            )
        )
    # A null value is a data quality issue and must not outrank the fraud cases.
    payments[0]["payment_value"] = None
    customers = [{"customer_id": row[1], CUSTOMER_UNIQUE_ID: row[1]} for row in rows]
    tables = zip(
        (PAYMENTS, ORDERS, ITEMS, CUSTOMERS), (payments, orders, items, customers)
    )

    scores = payment_anomaly_scores(
        *(make_df(spark, dataset, records) for dataset, records in tables)
    )
    top_anomalies = collect_sorted_rows(
        scores, "anomaly_score", "order_id", "main_signal"
    )[-3:]
    main_signals = {order: signal for _, order, signal in top_anomalies}
    assert main_signals == {
        "huge": "amount",
        "overpaid": "order_mismatch",
        "stretched": "payment_plan",
    }


def test_every_deduplicated_payment_has_finite_anomaly_score(spark, odd_shop):
    result = predictions.payment_anomaly_scores(spark, odd_shop).toArrow()
    assert_same_rows(
        result.select(PAYMENTS.columns),
        query_clean_tables(odd_shop, "SELECT * EXCLUDE (amount) FROM kept"),
    )
    assert all(0 <= score < np.inf for score in result["anomaly_score"].to_pylist())
