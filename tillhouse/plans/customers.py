"""Customer value, retention and fraud reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import CUSTOMERS, ITEMS, ORDERS, PAYMENTS
from tillhouse.operators import customers, fraud
from tillhouse.plans.sql import CLEAN_TABLES
from tillhouse.sources.snapshot import read_tables


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each unique customer's lifetime value across all their accounts."""
    return customers.lifetime_value(
        *read_tables(spark, data_dir, ORDERS, ITEMS, CUSTOMERS)
    )


CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH {CLEAN_TABLES}
SELECT customer_unique_id, count(*) AS order_count, sum(order_value)::DOUBLE AS lifetime_value,
       min(purchased) AS first_purchase, max(purchased) AS last_purchase
FROM persons_orders GROUP BY ALL
"""


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    medium_from: float = 200,
    high_from: float = 1000,
) -> DataFrame:
    """Assign each unique customer to a low, medium or high lifetime value segment."""
    return customers.value_segments(
        customer_lifetime_value(spark, data_dir), medium_from, high_from
    )


CUSTOMER_SEGMENTS_SQL = f"""
SELECT customer_unique_id, lifetime_value,
       CASE WHEN lifetime_value < 200 THEN 'low' WHEN lifetime_value < 1000 THEN 'medium' ELSE 'high' END AS segment
FROM ({CUSTOMER_LIFETIME_VALUE_SQL})
"""


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each unique customer's recency, frequency and monetary value (RFM) by quintile, from 1 to 5."""
    return customers.rfm_segments(
        *read_tables(spark, data_dir, ORDERS, ITEMS, CUSTOMERS)
    )


RFM_SEGMENTS_SQL = f"""
WITH {CLEAN_TABLES},
persons AS (
    SELECT customer_unique_id,
           ((SELECT max(purchased)::DATE FROM purchases) - max(purchased)::DATE)::INT AS recency_days,
           count(*) AS order_count, sum(order_value)::DOUBLE AS total_value
    FROM purchases GROUP BY customer_unique_id)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_value) - 1) // count(*) OVER ())::INT AS monetary_score
FROM persons
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and cumulative value per unique customer for each first-purchase-month cohort."""
    return customers.cohort_retention(
        *read_tables(spark, data_dir, ORDERS, ITEMS, CUSTOMERS)
    )


COHORT_RETENTION_SQL = f"""
WITH {CLEAN_TABLES},
cohorts AS (SELECT customer_unique_id, min(purchase_month) AS cohort_month FROM purchases GROUP BY ALL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY ALL),
cells AS (
    SELECT cohort_month, date_diff('month', cohort_month, purchase_month)::INT AS months_since,
           count(DISTINCT customer_unique_id) AS active_persons, sum(order_value) AS spent
    FROM purchases JOIN cohorts USING (customer_unique_id) GROUP BY ALL)
SELECT cohort_month, months_since, active_persons, cohort_size, active_persons / cohort_size AS retention,
       sum(spent) OVER (PARTITION BY cohort_month ORDER BY months_since)::DOUBLE / cohort_size AS value_per_person
FROM cells JOIN sizes USING (cohort_month)
"""


def customer_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time customer history features for each order, as input for scoring models."""
    return customers.history_features(
        *read_tables(spark, data_dir, ORDERS, ITEMS, CUSTOMERS)
    )


CUSTOMER_HISTORY_FEATURES_SQL = f"""
WITH {CLEAN_TABLES}
SELECT this.order_id, this.customer_unique_id, this.order_value::DOUBLE AS order_value,
       count(past.order_id) AS prior_orders, coalesce(sum(past.order_value), 0)::DOUBLE AS prior_value,
       count(*) FILTER (past.purchased >= this.purchased - INTERVAL 720 HOUR) AS prior_orders_30d,
       min(epoch_us(this.purchased) - epoch_us(past.purchased)) // 1000000 AS seconds_since_last
FROM purchases AS this
LEFT JOIN purchases AS past ON past.customer_unique_id = this.customer_unique_id AND past.purchased < this.purchased
GROUP BY ALL
"""


def rapid_repeat_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders placed within 24 hours of the same unique customer's previous order."""
    return fraud.rapid_repeat_purchases(
        *read_tables(spark, data_dir, ORDERS, CUSTOMERS)
    )


RAPID_REPEAT_PURCHASES_SQL = f"""
WITH {CLEAN_TABLES},
sequenced AS (
    SELECT *, lag(order_id) OVER history AS previous_order_id,
           epoch_us(purchased) - lag(epoch_us(purchased)) OVER history AS gap
    FROM purchases WINDOW history AS (PARTITION BY customer_unique_id ORDER BY purchased, order_id))
SELECT order_id, customer_unique_id, purchased AS order_purchase_timestamp, previous_order_id,
       gap // 1000000 AS gap_seconds
FROM sequenced WHERE gap <= 86400000000
"""


def fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid orders flagged for fraud review due to a high-value payment or a rapid repeat purchase."""
    return fraud.fraud_alerts(
        *read_tables(spark, data_dir, ORDERS, PAYMENTS, CUSTOMERS)
    )


FRAUD_ALERTS_SQL = f"""
WITH {CLEAN_TABLES},
large AS (
    SELECT order_id FROM kept WHERE payment_type <> 'not_defined' AND amount IS NOT NULL
    QUALIFY dense_rank() OVER (PARTITION BY payment_type ORDER BY amount DESC) <= 10),
flagged AS (
    SELECT order_id, customer_unique_id,
           coalesce((SELECT sum(amount) FROM kept WHERE order_id = valid.order_id), 0)::DOUBLE AS paid_value,
           order_id IN (SELECT order_id FROM large) AS high_value,
           order_id IN (SELECT order_id FROM ({RAPID_REPEAT_PURCHASES_SQL})) AS rapid_repeat
    FROM valid LEFT JOIN accounts USING (customer_id))
SELECT * FROM flagged WHERE high_value OR rapid_repeat
"""
