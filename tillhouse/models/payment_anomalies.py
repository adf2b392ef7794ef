"""Unsupervised anomaly detection for payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import PAYMENTS
from tillhouse.functions.money import to_amount, total_amount
from tillhouse.operators import facts
from tillhouse.operators.cleaning import kept_payments, payment_values
from tillhouse.operators.customers import history_features
from tillhouse.operators.skew import join_lookup
from tillhouse.runtime import materialized

# Order-level signals on a log scale. Their baseline ranges are estimated across all payments.
_ORDER_MEASURES = ("order_mismatch", "buyer_spend")

# Categorical signals scored by frequency, mapped to their grouping columns.
_PATTERNS = {
    "payment_plan": ["payment_type", "payment_installments"],
    "buyer_pace": ["recent_orders"],
}

# Most orders are paid exactly, so the estimated spread can be 0. Floor it at about 10%.
_MIN_SPREAD = 0.1

# A normal distribution's interquartile range in standard deviations.
_IQR_IN_SIGMAS = 1.349

# Numeric signals are modeled with a Student's t distribution. Its heavy tails keep any one signal from dominating.
_DEGREES_OF_FREEDOM = 4


def payment_anomaly_scores(
    payments: DataFrame, orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return each cleaned payment with a non-negative ``anomaly_score`` and its top contributor, ``main_signal``.

    The score is the sum of the negative log-likelihoods of five signals:

    - ``amount``: the payment value, relative to payments of the same type;
    - ``order_mismatch``: the total paid for the order, relative to the cost of its items;
    - ``buyer_spend``: the total paid, relative to the mean of the customer's earlier orders;
    - ``payment_plan``: the combination of payment type and installments;
    - ``buyer_pace``: the customer's order count in the previous 30 days.

    A signal that can't be computed, e.g. for a first-time customer, contributes 0. Baseline ranges come from
    quartiles, which are robust to the anomalies themselves.
    """
    signals = materialized(
        _compute_signals(payments, orders, items, customers), "payment-signals"
    )
    baseline_aggs = [
        (keys, F.count("*").alias(name)) for name, keys in _PATTERNS.items()
    ]
    baseline_aggs.append((["payment_type"], _quartiles("amount")))
    enriched = signals
    for keys, agg_expr in baseline_aggs:
        enriched = join_lookup(
            enriched,
            materialized(signals.groupBy(keys).agg(agg_expr), "payment-norms"),
            keys,
        )

    total_count, *global_quartiles = signals.agg(
        F.count("*"), *map(_quartiles, _ORDER_MEASURES)
    ).first()
    ranges = {
        name: F.lit(values).cast("array<double>")
        for name, values in zip(_ORDER_MEASURES, global_quartiles)
    }
    ranges["amount"] = F.col("amount_quartiles")
    scores = {
        name: _outlier_score(F.col(name), quartiles)
        for name, quartiles in ranges.items()
    }
    scores |= {name: F.log(total_count / F.col(name)) for name in _PATTERNS}
    top_signal = F.greatest(
        *(
            F.struct(F.col(name).alias("surprise"), F.lit(name).alias("name"))
            for name in scores
        )
    )
    return enriched.withColumns(scores).select(
        *PAYMENTS.columns,
        sum(map(F.col, scores)).alias("anomaly_score"),
        top_signal["name"].alias("main_signal"),
    )


def _compute_signals(
    payments: DataFrame, orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add signal columns to each payment, using ``asinh`` as a log transform that handles zero and negative amounts.

    A refund is compared with its order by absolute value. If any of an order's payment values is null, so is its total.
    """
    value = F.col("payment_value")
    log_paid = F.asinh(F.abs("paid"))
    order_signals = (
        payment_values(payments)
        .groupBy("order_id")
        .agg(F.when(F.bool_and(value.isNotNull()), total_amount(value)).alias("paid"))
        .join(facts.order_values(items), "order_id", "left")
        .join(history_features(orders, items, customers), "order_id", "left")
        .select(
            "order_id",
            (log_paid - F.asinh(to_amount("order_cents"))).alias("order_mismatch"),
            (log_paid - F.asinh(F.try_divide("prior_value", "prior_orders"))).alias(
                "buyer_spend"
            ),
            F.floor(F.log2(F.zeroifnull("prior_orders_30d") + 1)).alias(
                "recent_orders"
            ),
        )
    )
    return join_lookup(kept_payments(payments), order_signals, ["order_id"]).withColumn(
        "amount", F.asinh("payment_value")
    )


def _quartiles(measure: str) -> Column:
    return F.percentile_approx(measure, [0.25, 0.5, 0.75]).alias(f"{measure}_quartiles")


def _outlier_score(measure: Column, quartiles: Column) -> Column:
    spread = F.greatest(
        (quartiles[2] - quartiles[0]) / _IQR_IN_SIGMAS, F.lit(_MIN_SPREAD)
    )
    z_score = (measure - quartiles[1]) / spread
    return F.zeroifnull(
        (_DEGREES_OF_FREEDOM + 1) / 2 * F.log1p(F.pow(z_score, 2) / _DEGREES_OF_FREEDOM)
    )
