"""Attribute each sale to the locations and product category valid at purchase time, using point-in-time joins."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tillhouse.datasets import (
    CATEGORY,
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PRODUCTS,
    PURCHASED_AT,
    SELLERS,
    TIMESTAMP,
    Dataset,
    extend_schema,
)
from tillhouse.operators import history
from tillhouse.operators.cleaning import valid_orders
from tillhouse.operators.skew import join_lookup
from tillhouse.runtime import run_in_parallel, materialized, scratch_space
from tillhouse.sinks.tables import TableSpec, Target
from tillhouse.sources.messages import latest_versions, decode_versioned_records

_DIMENSION_ATTRIBUTES = {
    CUSTOMERS: ["customer_city", "customer_state"],
    SELLERS: ["seller_city", "seller_state"],
    PRODUCTS: [CATEGORY],
}


def history_table_spec(dataset: Dataset) -> TableSpec:
    """Return the spec for a dataset's SCD Type 2 history table: each record version with its validity period."""
    schema = extend_schema(dataset.schema, valid_from=TIMESTAMP, valid_to=TIMESTAMP)
    return TableSpec(f"{dataset.table}_versions", schema, sort_key=dataset.key[0])


def store_versions(log: DataFrame, dataset: Dataset, target: Target) -> None:
    """Overwrite a dataset's history table with the record versions in ``log``."""
    with scratch_space(log.sparkSession) as materialize:
        target.write(
            history_table_spec(dataset),
            history.with_validity_periods(
                materialize(decode_versioned_records(log, dataset)), *dataset.key
            ),
        )


def sales_as_of_purchase(log: DataFrame, target: Target) -> DataFrame:
    """Write the customer, seller and product histories, and as-of join the items of valid, dated orders to them.

    Orders and items use their latest version. An unmatched customer, seller or product yields null attributes.
    """
    orders, items = (
        latest_versions(decode_versioned_records(log, dataset), dataset.key)
        for dataset in (ORDERS, ITEMS)
    )
    dated_orders = (
        valid_orders(orders)
        .select("order_id", "customer_id", PURCHASED_AT)
        .dropna(subset=PURCHASED_AT)
    )
    sales = join_lookup(
        items.select(*ITEMS.key, "seller_id", "product_id", "price"),
        dated_orders,
        ["order_id"],
    )
    history_writes = [
        partial(store_versions, log, dataset, target)
        for dataset in _DIMENSION_ATTRIBUTES
    ]
    sales, *_ = run_in_parallel(
        log.sparkSession, [partial(materialized, sales, "sales"), *history_writes]
    )

    enriched_df = sales
    for dataset, columns in _DIMENSION_ATTRIBUTES.items():
        as_of_df = history.lookup_as_of(
            sales,
            target.read(history_table_spec(dataset)),
            *dataset.key,
            PURCHASED_AT,
            columns,
        )
        enriched_df = join_lookup(
            enriched_df, as_of_df, [*dataset.key, PURCHASED_AT], "left"
        )
    return enriched_df.select(
        *ITEMS.key,
        PURCHASED_AT,
        "price",
        *(name for names in _DIMENSION_ATTRIBUTES.values() for name in names),
    )
