"""Compute the order-level changes caused by a batch of messages.

Nearly every result is a union or a sum over orders. An incremental update therefore only needs to find the orders a
batch affects, directly or through a customer, product or seller, and compute their contribution before and after.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.datasets import FOREIGN_KEYS, ORDERS, Dataset
from tillhouse.incremental.records import LatestRecords
from tillhouse.operators.cleaning import valid_orders
from tillhouse.operators.narrowing import KeySet
from tillhouse.runtime import fetched_once, run_in_parallel, scratch_space
from tillhouse.sinks.merging import COMPACTION_INTERVAL

Tables = Mapping[Dataset, DataFrame]


@dataclass(frozen=True)
class Revision:
    """The change set for one batch.

    ``order_ids`` lists the affected orders. ``before`` and ``after`` are snapshots of all records for these orders
    and the dimension records they reference; each snapshot excludes orders that are invalid at that point.
    ``changed`` holds the new state of inserted or updated customers, products and sellers.
    """

    order_ids: DataFrame
    before: Tables
    after: Tables
    changed: Tables


class ShopRecordStore:
    """State store for the latest records of several datasets, under one folder.

    Reads are always filtered by a ``KeySet``, so a batch shuffles only the affected orders, not the full history.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        datasets: Sequence[Dataset],
        fold_every: int = COMPACTION_INTERVAL,
    ) -> None:
        self._spark = spark
        self._stores = {
            dataset: LatestRecords(
                spark, f"{folder}/{dataset.table}", dataset, fold_every
            )
            for dataset in datasets
        }
        self._order_parts = [
            dataset for dataset in datasets if "order_id" in dataset.key
        ]
        self._dimensions = {
            parent: (child, column)
            for child, column, parent in FOREIGN_KEYS
            if parent != ORDERS and parent in datasets
        }

    def current(self, dataset: Dataset, keys: KeySet) -> DataFrame:
        """Return the latest version of the dataset's records that match ``keys``."""
        return self._stores[dataset].current(keys)

    def versions(self, dataset: Dataset) -> DataFrame:
        """Return all stored versions of a dataset's records, including superseded ones."""
        return self._stores[dataset].versions()

    def of_orders(
        self, order_ids: DataFrame, materialize: Callable[[DataFrame], DataFrame]
    ) -> Tables:
        """Return the current snapshot of the given orders, in the same form as ``Revision.after``."""
        keys = KeySet(order_ids, "order_id")
        tables = self._for_each(
            self._order_parts, lambda dataset: materialize(self.current(dataset, keys))
        )
        for dim, (child, foreign_key) in self._dimensions.items():
            tables[dim] = self.current(dim, KeySet(tables[child], foreign_key))
        return _filter_valid_orders(tables)

    @contextmanager
    def revise(self, messages: DataFrame, batch_id: int) -> Iterator[Revision]:
        """Upsert a batch and yield its change set, which is only valid inside the ``with`` block."""
        with fetched_once(messages) as batch:
            run_in_parallel(
                self._spark,
                [
                    partial(store.apply, batch, batch_id)
                    for store in self._stores.values()
                ],
            )
        incoming = {
            dataset: store.sent_in(batch_id) for dataset, store in self._stores.items()
        }
        direct_ids = [
            incoming[dataset].select("order_id") for dataset in self._order_parts
        ]
        if batch_id == 0:
            empty_tables = {
                dataset: df.filter(F.lit(False)) for dataset, df in incoming.items()
            }
            yield Revision(
                _distinct_union(direct_ids),
                empty_tables,
                _filter_valid_orders(incoming),
                incoming,
            )
            return

        with scratch_space(self._spark) as materialize:
            dims = self._dimensions
            changed = self._for_each(
                dims,
                lambda dim: materialize(self._changed(dim, incoming[dim], batch_id)),
            )
            dependent_ids = self._for_each(
                dims, lambda dim: self._dependent_orders(dim, changed, batch_id)
            )
            order_ids = materialize(
                _distinct_union([*direct_ids, *dependent_ids.values()])
            )
            keys = KeySet(order_ids, "order_id")
            states = self._for_each(
                self._order_parts,
                lambda ds: materialize(self._stores[ds].around(batch_id, keys)),
            )
            states |= self._for_each(
                dims, lambda dim: materialize(self._mentioned(dim, states, batch_id))
            )
            yield Revision(
                order_ids,
                _select_snapshot(states, "before"),
                _select_snapshot(states, "after"),
                changed,
            )

    def _changed(
        self, dim: Dataset, incoming_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Drop duplicate and stale records, so resending a high-volume seller doesn't reprocess all their orders."""
        states = self._stores[dim].around(batch_id, KeySet(incoming_df, dim.key[0]))
        return states.filter(~F.col("before").eqNullSafe(F.col("after"))).select(
            "after.*"
        )

    def _dependent_orders(
        self, dim: Dataset, changed: Tables, batch_id: int
    ) -> DataFrame:
        """Return the IDs of stored orders that reference a changed dimension record. Skips the scan if none changed."""
        child, foreign_key = self._dimensions[dim]
        return (
            KeySet(changed[dim], foreign_key)
            .narrow(self._stores[child].versions(batch_id - 1))
            .select("order_id")
        )

    def _mentioned(self, dim: Dataset, states: Tables, batch_id: int) -> DataFrame:
        child, key = self._dimensions[dim]
        referenced_keys = states[child].select(
            F.explode(F.array(f"before.{key}", f"after.{key}")).alias(key)
        )
        return self._stores[dim].around(batch_id, KeySet(referenced_keys.dropna(), key))

    def _for_each(
        self, datasets: Collection[Dataset], func: Callable[[Dataset], DataFrame]
    ) -> dict:
        return dict(
            zip(
                datasets,
                run_in_parallel(
                    self._spark, [partial(func, dataset) for dataset in datasets]
                ),
            )
        )


def _distinct_union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs).distinct()


def _select_snapshot(states: Tables, side: str) -> Tables:
    exists = F.col(side).isNotNull()
    return _filter_valid_orders(
        {
            dataset: df.filter(exists).select(f"{side}.*")
            for dataset, df in states.items()
        }
    )


def _filter_valid_orders(tables: Tables) -> Tables:
    return {**tables, ORDERS: valid_orders(tables[ORDERS])}
