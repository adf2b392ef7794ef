"""Filter a large stored table to the rows matching a batch's keys, without shuffling the full table."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import any_of
from tillhouse.operators.skew import join_lookup
from tillhouse.runtime import run_in_parallel, new_scratch_folder, scratch_space

MAX_IN_LIST_KEYS = 200
BROADCAST_BYTES = 64 << 20

# Maximum size, in 64-bit words, of the Bloom filter used for key sets that are too large to broadcast.
_FILTER_WORDS = 1 << 21

# Longer IN lists are pushed down to Parquet only as a single min/max range.
_KEYS_PER_LIST = 10

# Lookups read whole Parquet pages, so keep the pages small.
_PAGE_ROWS = 1000


class KeySet:
    """The distinct values of ``column``, used to filter a large table with the cheapest strategy for their size.

    Small sets become a pushed-down IN predicate that skips non-matching pages in ``write_for_lookup`` files.
    Medium sets are broadcast. Larger sets use a fixed-size Bloom filter to prefilter the table before the join.
    """

    def __init__(
        self,
        rows: DataFrame,
        column: str,
        listed_keys: int = MAX_IN_LIST_KEYS,
        broadcast_bytes: int = BROADCAST_BYTES,
    ) -> None:
        self._column = column
        self._keys = rows.select(column).distinct()
        # Each broadcast key has about 64 bytes of overhead on top of its string length.
        key_bytes = F.zeroifnull(F.octet_length(F.col(column).cast("string"))) + 64
        key_count, total_bytes = self._keys.agg(F.count("*"), F.sum(key_bytes)).first()
        self._fits_broadcast = (total_bytes or 0) <= broadcast_bytes
        self._listed = None
        if key_count <= listed_keys:
            self._listed = [key for (key,) in self._keys.collect()] if key_count else []

    def __bool__(self) -> bool:
        return self._listed != []

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in this set, using null-safe equality."""
        key = F.col(self._column)
        if self._listed is not None:
            non_null_keys = sorted(value for value in self._listed if value is not None)
            predicates = [
                key.isin(non_null_keys[start : start + _KEYS_PER_LIST])
                for start in range(0, len(non_null_keys), _KEYS_PER_LIST)
            ]
            return rows.filter(
                any_of(predicates + [key.isNull()] * (None in self._listed))
            )
        if self._fits_broadcast:
            return join_lookup(
                rows, F.broadcast(self._keys), [self._column], "left_semi"
            )
        word_index = F.pmod(F.xxhash64(key), F.lit(_FILTER_WORDS))
        bit_index = F.pmod(F.hash(key), F.lit(64))
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        bloom_filter = self._keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        candidates = rows.join(
            F.broadcast(bloom_filter),
            [word_index == F.col("_word"), F.bit_get("_bits", bit_index) == 1],
            "left_semi",
        )
        return join_lookup(candidates, self._keys, [self._column], "left_semi")


def join_large_table(
    probes: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    max_broadcast_rows: int = 500_000,
) -> DataFrame:
    """Join ``probes``, a materialized table with a few numeric columns, to the matching subset of a large ``table``.

    Broadcast ``probes`` if its row count is small enough. Otherwise, filter ``table`` on the first join key
    before the shuffle.
    """
    if probes.count() <= max_broadcast_rows:
        return table.join(F.broadcast(probes), list(keys))
    return KeySet(probes, keys[0]).narrow(table).join(probes, list(keys))


def write_for_lookup(rows: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Write Parquet files sorted by the first of ``columns``, with a Bloom filter on each of the others."""
    options = {f"parquet.bloom.filter.enabled#{name}": True for name in columns[1:]}
    if columns:
        rows = rows.sortWithinPartitions(columns[0])
        options |= {
            "parquet.page.row.count.limit": _PAGE_ROWS,
            "parquet.bloom.filter.adaptive.enabled": True,
        }
    rows.write.options(**options).parquet(path)


class StaticTables:
    """Static lookup tables, keyed by join column name, that are materialized once and reused across batches."""

    def __init__(self, **tables: DataFrame) -> None:
        self._spark = next(iter(tables.values())).sparkSession
        writes = [
            partial(self._stored, rows.dropna(subset=column), column)
            for column, rows in tables.items()
        ]
        self._tables = dict(zip(tables, run_in_parallel(self._spark, writes)))

    @contextmanager
    def matching(self, batch: DataFrame) -> Iterator[list[DataFrame]]:
        """Yield each table filtered to the batch's join keys. The results are only valid inside the context."""
        with scratch_space(self._spark) as materialize:

            def fetch_matching_rows(column: str) -> DataFrame:
                return materialize(KeySet(batch, column).narrow(self._tables[column]))

            yield run_in_parallel(
                self._spark,
                [partial(fetch_matching_rows, column) for column in self._tables],
            )

    def _stored(self, rows: DataFrame, column: str) -> DataFrame:
        path = new_scratch_folder(self._spark, "static")
        write_for_lookup(rows, path, [column])
        return self._spark.read.schema(rows.schema).parquet(path)
