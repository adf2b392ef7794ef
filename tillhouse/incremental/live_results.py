"""Result tables and payment reports, maintained incrementally from the six topics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import DATASETS, ITEMS, ORDERS, PAYMENTS, PRODUCTS
from tillhouse.incremental import IncrementalView
from tillhouse.incremental.hourly import HourlyTable
from tillhouse.incremental.leaders import TopPaymentsByType
from tillhouse.incremental.payments import PaymentTotalsStore
from tillhouse.incremental.revisions import Revision, ShopRecordStore, Tables
from tillhouse.jobs import result_tables
from tillhouse.jobs.result_tables import RESULT_TABLES, ResultTable
from tillhouse.operators import rules
from tillhouse.runtime import run_in_parallel
from tillhouse.sinks.merging import UpsertTable
from tillhouse.sinks.tables import TableSpec


class LiveResultTables(IncrementalView):
    """A view in which each table in ``results`` equals its rule applied to the latest record per key.

    Orders whose latest status is invalid are excluded from all rules. Each batch recomputes only the affected orders,
    using the same rule functions as the batch job. The payment reports are always maintained, so they can be added to
    ``results`` on any restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        results: Sequence[ResultTable] = RESULT_TABLES,
    ) -> None:
        self._spark = spark
        self._results = results
        self._records = ShopRecordStore(spark, f"{folder}/records", DATASETS)
        self._leaders = TopPaymentsByType(
            spark, f"{folder}/leading_payments", self._records
        )
        factories = {
            result_tables.VALID_ORDERS: _PerOrderResult,
            result_tables.ENRICHED_ITEMS: _PerOrderResult,
            result_tables.DELIVERY_DELAYS: _PerOrderResult,
            result_tables.CARD_DISCOUNTS: _PerOrderResult,
            result_tables.DEDUPLICATED_PAYMENTS: _PerOrderResult,
            result_tables.FILLED_PRODUCTS: _PerProductResult,
            result_tables.CUSTOMER_HOURLY_VALUE: partial(
                _HourlyResult, order_totals=_customer_totals
            ),
            result_tables.CATEGORY_HOURLY_SALES: partial(
                _HourlyResult, order_totals=_category_totals
            ),
            result_tables.PAYMENT_TOTALS: _PerPaymentTypeResult,
        }
        self._tables = {
            result: factory(spark, f"{folder}/{result.spec.name}", result)
            for result, factory in factories.items()
        }
        self._stores = [self._leaders, *self._tables.values()]

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        pending = [store for store in self._stores if not store.has(batch_id)]
        if pending:
            with self._records.revise(batch, batch_id) as revision:
                run_in_parallel(
                    self._spark,
                    [partial(store.update, revision, batch_id) for store in pending],
                )

    def tables(self) -> dict[TableSpec, DataFrame]:
        """Return a consistent snapshot of the tables, as of the last batch committed to all of them."""
        last_committed = min(store.last_batch() for store in self._stores)
        top_payments = self._leaders.read(last_committed)
        return {
            result.spec: (
                self._tables[result].read(last_committed)
                if result in self._tables
                else result.rule(top_payments)
            )
            for result in self._results
        }

    def read(self) -> DataFrame:
        """Return the row count and control total of each table."""
        return result_tables.summarize(self.tables().__getitem__, self._results)


class _PerOrderResult(UpsertTable):
    """A result table keyed by order. Each update replaces all rows of the affected orders."""

    def __init__(self, spark: SparkSession, folder: str, result: ResultTable) -> None:
        super().__init__(
            spark, folder, result.spec.schema, ORDERS.key, lists_all_keys=True
        )
        self._result = result

    def update(self, revision: Revision, batch_id: int) -> None:
        self.replace(
            self._result.compute(revision.after),
            batch_id,
            revision.order_ids if batch_id else None,
        )


class _PerProductResult(UpsertTable):
    """A result table with one row per product. Each update upserts the changed products."""

    def __init__(self, spark: SparkSession, folder: str, result: ResultTable) -> None:
        super().__init__(spark, folder, result.spec.schema, PRODUCTS.key)
        self._result = result

    def update(self, revision: Revision, batch_id: int) -> None:
        self.replace(self._result.compute(revision.changed), batch_id)


class _HourlyResult(HourlyTable):
    """An hourly aggregate. Each update retracts the affected orders' previous contributions and adds the new ones."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        result: ResultTable,
        order_totals: Callable[[Tables], DataFrame],
    ) -> None:
        super().__init__(spark, folder, result.spec)
        self._order_totals = order_totals

    def update(self, revision: Revision, batch_id: int) -> None:
        snapshots = (revision.before, revision.after)
        self.correct(
            *(
                self.contributions(tables[ORDERS], self._order_totals(tables))
                for tables in snapshots
            ),
            batch_id,
        )


class _PerPaymentTypeResult(PaymentTotalsStore):
    def __init__(self, spark: SparkSession, folder: str, _: ResultTable) -> None:
        super().__init__(spark, folder)

    def update(self, revision: Revision, batch_id: int) -> None:
        self.exchange(revision.before[PAYMENTS], revision.after[PAYMENTS], batch_id)


def _customer_totals(tables: Tables) -> DataFrame:
    return rules.order_totals(tables[ITEMS])


def _category_totals(tables: Tables) -> DataFrame:
    return rules.order_category_totals(tables[ITEMS], tables[PRODUCTS])
