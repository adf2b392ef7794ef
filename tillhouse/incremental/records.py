"""Latest-state views of records that are republished whenever they change."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.datasets import BIGINT, FOREIGN_KEYS, PRODUCTS, Dataset, extend_schema
from tillhouse.incremental import IncrementalView
from tillhouse.operators.cleaning import filled_products
from tillhouse.operators.narrowing import KeySet
from tillhouse.sinks.merging import COMPACTION_INTERVAL, MergingTable
from tillhouse.sources.messages import (
    VERSION_SCHEMA,
    latest_versions,
    decode_versioned_records,
)

_PRODUCT_ATTRIBUTES = [name for name in PRODUCTS.columns if name not in PRODUCTS.key]


class LatestRecords(IncrementalView):
    """A view of the latest record per key in a dataset, regardless of message arrival order."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dataset: Dataset,
        fold_every: int = COMPACTION_INTERVAL,
    ) -> None:
        self.name = dataset.table
        self._dataset = dataset
        schema = extend_schema(dataset.schema, version=VERSION_SCHEMA, batch=BIGINT)
        foreign_keys = [
            column
            for child, column, _ in FOREIGN_KEYS
            if child == dataset and column not in dataset.key
        ]
        deduplicate = partial(latest_versions, key=dataset.key)
        self._table = MergingTable(
            spark,
            folder,
            schema,
            deduplicate,
            fold_every,
            lookup_by=[dataset.key[0], *foreign_keys],
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._table.append(
            decode_versioned_records(batch, self._dataset).withColumn(
                "batch", F.lit(batch_id)
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return one row per key, with the dataset's columns and the message timestamp as ``updated_at``."""
        return self._table.read().select(
            *self._dataset.columns, F.col("version.msg_timestamp").alias("updated_at")
        )

    def sent_in(self, batch_id: int) -> DataFrame:
        """Return the records received in a batch, one per key. Some may be older than the version already stored."""
        return (
            self._table.written_by(batch_id)
            .filter(F.col("batch") == batch_id)
            .select(self._dataset.columns)
        )

    def current(self, keys: KeySet) -> DataFrame:
        """Return the latest version of the records whose first key column is in ``keys``."""
        return self._table.read(within=keys).select(self._dataset.columns)

    def versions(self, through: int | None = None) -> DataFrame:
        """Return the records stored as of a batch, including superseded versions not yet removed by compaction."""
        return self._table.unmerged(through).select(self._dataset.columns)

    def around(self, batch_id: int, keys: KeySet) -> DataFrame:
        """Return each record's key and its state ``before`` and ``after`` a batch, as structs.

        Only records whose first key column is in ``keys`` are included.
        """
        versions = self._table.unmerged(batch_id - 1).unionByName(
            self._table.written_by(batch_id)
        )
        record = F.struct(self._dataset.columns)
        return (
            keys.narrow(versions)
            .groupBy(*self._dataset.key)
            .agg(
                F.max_by(
                    record, F.when(F.col("batch") < batch_id, F.col("version"))
                ).alias("before"),
                F.max_by(record, "version").alias("after"),
            )
        )


class ProductCatalog(IncrementalView):
    """A view of the latest non-null value of each product attribute, so that partial updates preserve other values.

    Each attribute tracks the version of its source message. Defaults are applied on read and never stored,
    so they can't override a late-arriving value from an older message.
    """

    name = "product_catalog"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = extend_schema(
            PRODUCTS.schema,
            **{f"{name}_version": VERSION_SCHEMA for name in _PRODUCT_ATTRIBUTES},
        )
        self._table = MergingTable(spark, folder, schema, _get_latest_attributes)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        version_cols = {
            f"{name}_version": F.when(F.col(name).isNotNull(), F.col("version"))
            for name in _PRODUCT_ATTRIBUTES
        }
        self._table.append(
            decode_versioned_records(batch, PRODUCTS)
            .withColumns(version_cols)
            .drop("version"),
            batch_id,
        )

    def read(self) -> DataFrame:
        return filled_products(self._table.read().select(PRODUCTS.columns))


def _get_latest_attributes(products: DataFrame) -> DataFrame:
    return products.groupBy(*PRODUCTS.key).agg(
        *(
            F.max_by(name, f"{name}_version").alias(name)
            for name in _PRODUCT_ATTRIBUTES
        ),
        *(
            F.max(f"{name}_version").alias(f"{name}_version")
            for name in _PRODUCT_ATTRIBUTES
        ),
    )
