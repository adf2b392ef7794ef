"""Result table definitions (schema, sort key and business rule) and the job that writes them."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.datasets import (
    BIGINT,
    CATEGORY,
    CUSTOMERS,
    DOUBLE,
    INT,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    PURCHASED_AT,
    SELLERS,
    STRING,
    TIMESTAMP,
    Dataset,
    extend_schema,
    build_schema,
)
from tillhouse.functions.money import total_amount
from tillhouse.operators import audits, cleaning, revenue, rules
from tillhouse.operators.salting import copartition
from tillhouse.runtime import cached_tables, fits_in_memory, run_in_parallel
from tillhouse.sinks.tables import TableSpec, Target

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ResultTable:
    """An output table, the rule that computes it from its input datasets, and its control total column.

    ``reads`` lists the non-key input columns the rule needs; if unset, it needs all of them.
    ``rule_when_clean`` is an equivalent rule optimized for ``cleaned_inputs``, and takes their ``plain_keys``.
    """

    spec: TableSpec
    rule: Callable[..., DataFrame]
    inputs: tuple[Dataset, ...]
    control_column: str | None = None
    reads: tuple[str, ...] | None = None
    rule_when_clean: Callable[..., DataFrame] | None = None

    def compute(
        self,
        tables: Mapping[Dataset, DataFrame],
        is_clean: bool = False,
        plain_keys: Collection[str] = (),
    ) -> DataFrame:
        """Apply the rule to its input datasets."""
        rule = (
            partial(self.rule_when_clean, plain_keys=plain_keys)
            if is_clean and self.rule_when_clean
            else self.rule
        )
        return rule(*(tables[dataset] for dataset in self.inputs))


_PAYMENT_COUNTS = build_schema(
    order_id=STRING, payment_sequential=INT, payment_value=DOUBLE, row_count=BIGINT
)

VALID_ORDERS = ResultTable(
    TableSpec("filtered_orders", ORDERS.schema, sort_key="order_id"),
    rule=cleaning.valid_orders,
    inputs=(ORDERS,),
)

ENRICHED_ITEMS = ResultTable(
    TableSpec(
        "enriched_orders_items",
        build_schema(
            order_id=STRING,
            product_id=STRING,
            price=DOUBLE,
            customer_id=STRING,
            customer_city=STRING,
            customer_state=STRING,
            seller_id=STRING,
            seller_city=STRING,
            seller_state=STRING,
        ),
        sort_key="order_id",
    ),
    rule=rules.enriched_items,
    inputs=(ITEMS, ORDERS, CUSTOMERS, SELLERS),
    control_column="price",
    reads=(
        "product_id",
        "price",
        *rules.CUSTOMER_LOCATION_COLUMNS,
        *rules.SELLER_LOCATION_COLUMNS,
    ),
    rule_when_clean=partial(rules.enriched_items, sellers_last=True),
)

CUSTOMER_HOURLY_VALUE = ResultTable(
    TableSpec(
        "customer_score_data",
        build_schema(
            customer_id=STRING,
            window_start=TIMESTAMP,
            window_end=TIMESTAMP,
            total_order_value=DOUBLE,
        ),
        sort_key="total_order_value",
    ),
    rule=rules.customer_hourly_value,
    inputs=(ITEMS, ORDERS),
    control_column="total_order_value",
    reads=("price", "freight_value", "customer_id", PURCHASED_AT),
)

DELIVERY_DELAYS = ResultTable(
    TableSpec(
        "delivery_stat",
        extend_schema(ORDERS.schema, delivery_delay=INT, is_late=STRING),
        sort_key="order_id",
    ),
    rule=rules.delivery_delay,
    inputs=(ORDERS,),
    control_column="delivery_delay",
)

TOP_PAYMENTS = ResultTable(
    TableSpec(
        "high_value_order_stat",
        build_schema(
            order_id=STRING, payment_type=STRING, payment_value=DOUBLE, rank=INT
        ),
        sort_key="order_id",
    ),
    rule=rules.top_payments_by_type,
    inputs=(PAYMENTS,),
    control_column="payment_value",
)

CATEGORY_HOURLY_SALES = ResultTable(
    TableSpec(
        "top_selling_product_category",
        build_schema(
            product_category_name=STRING,
            window_start=TIMESTAMP,
            window_end=TIMESTAMP,
            total_selling_value=DOUBLE,
        ),
        sort_key=CATEGORY,
    ),
    rule=rules.category_hourly_sales,
    inputs=(ITEMS, PRODUCTS, ORDERS),
    control_column="total_selling_value",
    reads=("product_id", "price", CATEGORY, PURCHASED_AT),
)

CARD_DISCOUNTS = ResultTable(
    TableSpec(
        "credit_card_dscns",
        build_schema(
            order_id=STRING, price=DOUBLE, payment_type=STRING, discount_price=DOUBLE
        ),
        sort_key="order_id",
    ),
    rule=rules.card_discounts,
    inputs=(ITEMS, PAYMENTS),
    control_column="discount_price",
    reads=("price", "payment_type"),
    rule_when_clean=rules.card_discounts,
)

DEDUPLICATED_PAYMENTS = ResultTable(
    TableSpec("order_pymnts_dedup", _PAYMENT_COUNTS, sort_key="order_id"),
    rule=rules.deduplicated_payments,
    inputs=(PAYMENTS,),
    control_column="payment_value",
)

FILLED_PRODUCTS = ResultTable(
    TableSpec("products_cleaned", PRODUCTS.schema, sort_key="product_id"),
    rule=cleaning.filled_products,
    inputs=(PRODUCTS,),
    control_column="product_weight_g",
)

# The nine tables that every run of the application writes.
RESULT_TABLES = (
    VALID_ORDERS,
    ENRICHED_ITEMS,
    CUSTOMER_HOURLY_VALUE,
    DELIVERY_DELAYS,
    TOP_PAYMENTS,
    CATEGORY_HOURLY_SALES,
    CARD_DISCOUNTS,
    DEDUPLICATED_PAYMENTS,
    FILLED_PRODUCTS,
)

# Data quality reports on a run's inputs, stored alongside its results.
AUDIT_TABLES = (
    ResultTable(
        TableSpec(
            "audit_order_statuses",
            build_schema(order_status=STRING, row_count=BIGINT),
            sort_key="order_status",
        ),
        rule=audits.order_status_counts,
        inputs=(ORDERS,),
    ),
    ResultTable(
        TableSpec(
            "audit_payment_types",
            build_schema(payment_type=STRING, row_count=BIGINT),
            sort_key="payment_type",
        ),
        rule=audits.payment_type_counts,
        inputs=(PAYMENTS,),
    ),
    ResultTable(
        TableSpec("audit_repeated_payments", _PAYMENT_COUNTS, sort_key="order_id"),
        rule=audits.repeated_payments,
        inputs=(PAYMENTS,),
    ),
    ResultTable(
        TableSpec("audit_incomplete_products", PRODUCTS.schema, sort_key="product_id"),
        rule=audits.products_needing_defaults,
        inputs=(PRODUCTS,),
    ),
)

PAYMENT_TOTALS = ResultTable(
    TableSpec(
        "total_payment_by_type",
        build_schema(payment_type=STRING, payment_count=BIGINT, total_value=DOUBLE),
        sort_key="payment_type",
    ),
    rule=revenue.payment_totals_by_type,
    inputs=(PAYMENTS,),
    control_column="total_value",
)

LARGEST_PAYMENTS = ResultTable(
    TableSpec(
        "overall_top_transactions",
        build_schema(
            rank=INT, **{column.name: column.dataType for column in PAYMENTS.schema}
        ),
        sort_key="order_id",
    ),
    rule=revenue.top_payments_overall,
    inputs=(PAYMENTS,),
    control_column="payment_value",
)

# The nine result tables plus the two optional payment reports.
WAREHOUSE_TABLES = (*RESULT_TABLES, PAYMENT_TOTALS, LARGEST_PAYMENTS)

# Columns needed to validate orders and deduplicate payments.
_CLEANING_COLUMNS = ("order_status", *PAYMENTS.columns)


def clean_tables(tables: Mapping[Dataset, DataFrame]) -> dict[Dataset, DataFrame]:
    """Drop duplicate rows and invalid orders, and keep one record per payment."""
    return {
        **{dataset: df.distinct() for dataset, df in tables.items()},
        ORDERS: cleaning.valid_orders(tables[ORDERS]).distinct(),
        PAYMENTS: cleaning.kept_payments(tables[PAYMENTS]),
    }


def select_required_inputs(
    tables: Mapping[Dataset, DataFrame], results: Sequence[ResultTable]
) -> dict[Dataset, DataFrame]:
    """Return the input tables for ``results``, keeping the columns used by rules or cleaning and hashing the rest."""
    required_columns: dict[Dataset, set[str]] = {}
    for result in results:
        for dataset in result.inputs:
            rule_columns = result.reads or tables[dataset].columns
            required_columns.setdefault(
                dataset, {*dataset.key, *_CLEANING_COLUMNS}
            ).update(rule_columns)
    return {
        dataset: cleaning.hash_other_columns(tables[dataset], names)
        for dataset, names in required_columns.items()
    }


@contextmanager
def cleaned_inputs(
    spark: SparkSession,
    tables: Mapping[Dataset, DataFrame],
    results: Sequence[ResultTable],
) -> Iterator[tuple[dict[Dataset, DataFrame], list[str]]]:
    """Clean and cache the inputs required by ``results`` once, for all rules run inside the ``with`` block.

    The rules reuse the deduplication shuffle, which leaves orders, items and payments co-partitioned. Sellers are
    broadcast if they fit in memory, to avoid reshuffling the items.

    Yields the tables and their ``plain_keys``, the join keys that need no skew detection: ``order_id`` if no hot key
    was found before the shuffle, and ``seller_id`` if sellers are broadcast.
    """
    required = select_required_inputs(tables, results)
    partitioned = dict(
        zip(
            required,
            copartition(
                list(required.values()), [dataset.key[0] for dataset in required]
            ),
        )
    )
    has_order_skew = any(
        partitioned[dataset] is required[dataset]
        for dataset in required
        if "order_id" in dataset.key
    )
    plain_keys = [] if has_order_skew else ["order_id"]
    cleaned = clean_tables({**tables, **partitioned})
    with cached_tables(
        spark, {dataset: cleaned[dataset] for dataset in required}
    ) as inputs:
        if SELLERS in inputs and fits_in_memory(inputs[SELLERS]):
            inputs[SELLERS] = F.broadcast(inputs[SELLERS])
            plain_keys.append("seller_id")
        yield inputs, plain_keys


def write_result_tables(
    spark: SparkSession,
    tables: Mapping[Dataset, DataFrame],
    target: Target,
    *,
    append: bool = False,
    run_id: str | None = None,
    clean: bool = False,
    audit: bool = True,
    results: Sequence[ResultTable] = RESULT_TABLES,
) -> None:
    """Overwrite or append to the ``results`` in ``target``. Appends skip tables that already contain ``run_id``.

    With ``clean``, the inputs are cleaned once before any rule runs. With ``audit``, the audit tables are also
    written, always from the uncleaned inputs. A restarted run computes only the results it has not yet written, and
    cleans only the tables and columns they require.
    """

    def filter_pending(requested: Sequence[ResultTable]) -> list[ResultTable]:
        return [
            result
            for result in requested
            if not (append and run_id and target.resume(result.spec, run_id))
        ]

    def write(
        result: ResultTable, inputs: Mapping[Dataset, DataFrame], **options
    ) -> None:
        target.write(result.spec, result.compute(inputs, **options), append, run_id)
        logger.info("Wrote table %s", result.spec.name)

    pending = filter_pending(results)
    with (
        cleaned_inputs(spark, tables, pending) if clean else nullcontext((tables, []))
    ) as (rule_inputs, plain_keys):
        writes = [
            partial(write, result, rule_inputs, is_clean=clean, plain_keys=plain_keys)
            for result in pending
        ]
        if audit:
            writes += [
                partial(write, report, tables)
                for report in filter_pending(AUDIT_TABLES)
            ]
        run_in_parallel(spark, writes)


def summarize(
    read_table: Callable[[TableSpec], DataFrame],
    results: Sequence[ResultTable] = RESULT_TABLES,
) -> DataFrame:
    """Read each result table and return its ``table_name, row_count, control_total``, for reconciling runs."""

    def summarize_table(result: ResultTable) -> DataFrame:
        control_value = (
            F.col(result.control_column) if result.control_column else F.lit(None)
        )
        return read_table(result.spec).agg(
            F.lit(result.spec.name).alias("table_name"),
            F.count("*").alias("row_count"),
            total_amount(control_value.cast(DOUBLE)).alias("control_total"),
        )

    return reduce(DataFrame.unionByName, map(summarize_table, results))
