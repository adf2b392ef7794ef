"""Top-N payments per payment type, maintained incrementally under inserts and updates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.datasets import PAYMENTS
from tillhouse.incremental.revisions import Revision, ShopRecordStore
from tillhouse.operators.narrowing import KeySet
from tillhouse.operators.skew import join_lookup, top_n_by_dense_rank
from tillhouse.runtime import scratch_space
from tillhouse.sinks.merging import UpsertTable

_TYPE = "payment_type"


class TopPaymentsByType(UpsertTable):
    """The current payments with the ``depth`` highest values per type, including null and unknown types.

    New payments only need to be ranked against the stored top N. Updating a top payment may promote a lower-ranked
    one, so the stored payments of that type are rescanned.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        record_store: ShopRecordStore,
        depth: int = 10,
    ) -> None:
        super().__init__(spark, folder, PAYMENTS.schema, [_TYPE])
        self._records = record_store
        self._depth = depth

    def update(self, revision: Revision, batch_id: int) -> None:
        """Update the ranking with a batch's payment changes."""
        if self.has(batch_id):
            return
        prev_top = self.read(batch_id - 1)
        before = revision.before[PAYMENTS]
        after = revision.after[PAYMENTS]
        candidates = prev_top.join(
            revision.order_ids, "order_id", "left_anti"
        ).unionByName(after)
        with scratch_space(self._spark) as materialize:
            if batch_id and (
                stale_types := KeySet(before.subtract(after).intersect(prev_top), _TYPE)
            ):
                candidates = candidates.unionByName(
                    self._best_stored(stale_types, materialize)
                ).distinct()
            top_payments = top_n_by_dense_rank(
                candidates, _TYPE, "payment_value", self._depth
            ).drop("rank")
            self.replace(top_payments, batch_id, prev_top.select(_TYPE).distinct())

    def _best_stored(
        self, types: KeySet, materialize: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the current top-N candidates for the given payment types.

        All stored versions are ranked before superseded ones are dropped, so each task can prune its rows locally.
        """
        depth = self._depth
        while True:
            depth *= 4
            ranked = materialize(
                top_n_by_dense_rank(
                    types.narrow(self._records.versions(PAYMENTS)),
                    _TYPE,
                    "payment_value",
                    depth,
                )
            )
            current = self._records.current(PAYMENTS, KeySet(ranked, "order_id"))
            candidates = materialize(
                join_lookup(ranked, current, PAYMENTS.columns, "left_semi")
            )
            coverage = candidates.groupBy(_TYPE).agg(
                (F.count_distinct("rank") >= self._depth).alias("is_full")
            )
            if join_lookup(
                ranked.filter(F.col("rank") == depth),
                coverage.filter("is_full"),
                [_TYPE],
                "left_anti",
            ).isEmpty():
                return candidates.drop("rank")
