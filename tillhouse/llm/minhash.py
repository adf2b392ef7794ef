"""Find near-duplicate documents using bottom-k MinHash sketches with a single hash function.

1. Sketch each document as its k lowest shingle hashes. Documents with identical shingle sets collapse into one node.
2. Build an inverted index on sketch values to group overlapping sketches. Similar documents share enough values that
   each can omit its most frequent ones (prefix filtering), which keeps boilerplate from making every pair a candidate.
3. Within each posting list, estimate each pair's similarity from the sketch of its union. Pairs that pass form
   candidate clusters.
4. Within each cluster, verify pairs by the exact Jaccard similarity of their full shingle sets. A large, sparse
   cluster, such as a long chain of revisions, is verified per posting list to avoid comparing distant members.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    distinct,
    flatten_lists,
    list_array,
    factorize,
    offsets_of,
    parent_indices,
    rolling_hashes,
)
from tillhouse.llm.components import Store, with_roots
from tillhouse.llm.documents import ROW_KEY, select_keyed_texts, join_results
from tillhouse.llm.tasks import unused_column_name, with_computed_columns
from tillhouse.llm.tiles import (
    choose_comparison_groups,
    find_similarity_components,
    find_candidate_lists,
)
from tillhouse.llm.words import Words, make_translation_table
from tillhouse.operators.narrowing import join_large_table
from tillhouse.operators.skew import join_lookup
from tillhouse.runtime import materialized, scratch_steps

_LOWER_CASE_WORDS = make_translation_table(lower_case=True)

# When sizing blocks, a document's weight is its shingle count divided by this value, rounded up.
_SHINGLES_PER_WEIGHT = 512
_VALUE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate search settings for near-duplicate detection.

    ``miss_chance`` bounds the false negative probability for a pair exactly at ``threshold``; that probability drops
    steeply above it. ``block_size`` is the number of short documents a task compares at once and doesn't affect results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sketch_size: int = 64
    miss_chance: float = 1e-6
    block_size: int = 1024

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.sketch_size, self.block_size) < 1
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], and sizes must be positive."
            )

    @cached_property
    def exact_threshold(self) -> Fraction:
        """The threshold as an exact fraction, so rounding errors can't exclude a pair on the boundary."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @cached_property
    def least_shared(self) -> int:
        """Chernoff lower bound on the number of values two near duplicates share in their union's bottom-k sketch."""
        k, threshold = self.sketch_size, self.threshold
        for shared in range(math.ceil(threshold * k) - 1, 0, -1):
            unshared = k - shared
            if (threshold * k / shared) ** shared * (
                (1 - threshold) * k / unshared
            ) ** unshared <= self.miss_chance:
                return shared
        return 1


def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near duplicates and return ``doc_id, n_shingles, component_id, kept`` for every input row.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document is represented by its set of shingles, or by
    its whole word sequence if shorter than one shingle. Two documents are linked if the Jaccard similarity of their
    sets is at least the threshold. ``component_id`` is the smallest id in the connected component, and ``kept`` is
    true when it equals the row's own id.

    Null or blank text has an empty set and no links. Rows with the same id are evaluated independently by their text.
    A row with a null id has no links, has a null ``component_id`` and is kept. Other columns are ignored.
    """
    return (
        _assign_survivors(documents, similarity)
        .select("doc_id", "n_shingles", F.col("survivor.doc_id").alias("component_id"))
        .withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id")))
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the smallest id per ``near_duplicate_groups`` component, preserving all columns.

    Rows with the same id and text are deduplicated even if they have no words. All rows with a null id are kept.
    """
    survivors = _assign_survivors(documents, similarity).filter(
        F.col("survivor") == F.struct(*ROW_KEY)
    )
    tmp_col = unused_column_name(documents)
    joined = join_results(documents, survivors.groupBy(*ROW_KEY).count(), tmp_col)
    # Only duplicate rows need a second shuffle.
    unique = joined.filter(F.col(tmp_col)["count"] == 1)
    duplicates = joined.filter(F.col(tmp_col)["count"] > 1)
    return (
        unique.union(duplicates.dropDuplicates([tmp_col]))
        .drop(tmp_col)
        .union(documents.filter(F.col("doc_id").isNull()))
    )


def _assign_survivors(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``ROW_KEY``, ``n_shingles`` and ``survivor``, the smallest row key in its component."""
    texts = select_keyed_texts(documents)
    row_key = F.struct(*ROW_KEY)
    with scratch_steps(documents.sparkSession) as store:
        schema = "n_shingles long, set_digest binary, sketch array<long>"
        sketches = store(
            with_computed_columns(
                texts, ["text"], partial(_compute_sketches, similarity), schema
            ).drop("text")
        )
        is_linkable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        nodes = store(
            sketches.filter(is_linkable)
            .groupBy("set_digest", "n_shingles", "sketch")
            .agg(F.min(row_key).alias("first"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        components = store(
            with_roots(
                nodes.drop("sketch"), _find_components(nodes, texts, similarity, store)
            )
        )
        survivors = join_lookup(
            components,
            components.groupBy("root").agg(F.min("first").alias("survivor")),
            ["root"],
        )
        linked = join_lookup(
            sketches.filter(is_linkable),
            survivors.select("set_digest", "survivor"),
            ["set_digest"],
        )
        assignments = linked.unionByName(
            sketches.filter(~is_linkable).withColumn("survivor", row_key)
        )
        return materialized(
            assignments.select(*ROW_KEY, "n_shingles", "survivor"), "near-duplicates"
        )


def _find_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Return ``node, root`` by clustering on sketches, then rereading only the candidates' texts to verify them."""
    sketches = nodes.select("node", "sketch")
    block_size = similarity.block_size
    postings = _build_inverted_index(sketches, similarity, store)
    estimate = partial(_may_be_similar, similarity)
    verify = partial(_is_similar, similarity)
    clusters = find_similarity_components(
        postings.withColumn("weight", F.lit(1)), sketches, estimate, block_size, store
    )

    weight = F.ceil(F.col("n_shingles") / _SHINGLES_PER_WEIGHT).alias("weight")
    candidates = store(
        clusters.join(nodes, "node").select("root", "node", weight, "first.*")
    )
    candidate_texts = store(
        join_large_table(candidates, texts, ROW_KEY).select("node", "text").distinct()
    )
    members = choose_comparison_groups(
        candidates.drop(*ROW_KEY), postings, block_size, store
    )
    return find_similarity_components(
        members, candidate_texts, verify, block_size, store
    )


def _build_inverted_index(
    sketches: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Build a prefix-filtered inverted index from sketch values to nodes.

    If two sketches share n values, the rarest of those can't be among the n - 1 most frequent values of either.
    """
    threshold = similarity.exact_threshold
    small_set_overlap = F.ceil(
        F.size("sketch").cast("long") * threshold.numerator / threshold.denominator
    )
    min_overlap = F.least(small_set_overlap, F.lit(similarity.least_shared)).cast("int")
    postings = sketches.select(
        "node", min_overlap.alias("needed"), F.explode("sketch").alias("value")
    )
    frequencies = (
        postings.groupBy("value")
        .agg(F.count("*").alias("spread"))
        .filter(F.col("spread") > 1)
    )
    prefix_postings = (
        join_lookup(postings, frequencies, ["value"])
        .groupBy("node", "needed")
        .agg(
            F.sort_array(F.collect_list(F.struct("spread", "value")))["value"].alias(
                "shared"
            )
        )
        .filter(F.size("shared") >= F.col("needed"))
        .select(
            "node",
            F.explode(
                F.slice("shared", 1, F.size("shared") - F.col("needed") + 1)
            ).alias("group"),
        )
    )
    return store(
        find_candidate_lists(store(prefix_postings), ["group"]).select("group", "node")
    )


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    words = Words(texts, _LOWER_CASE_WORDS)
    hashes = words.hashes()
    shingles = rolling_hashes(hashes, width).view(np.int64)

    def get_shingle_set(start: int, end: int) -> np.ndarray:
        if 0 < end - start < width:
            return np.frombuffer(xxhash.xxh3_64_digest(hashes[start:end]), "<i8")
        return distinct(shingles[start : max(end - width + 1, start)])

    return [
        get_shingle_set(start, end) for start, end in pairwise(words.offsets.tolist())
    ]


def _compute_sketches(similarity: SimilarityConfig, texts: pa.Array) -> list:
    shingle_sets = _shingle_sets(texts, similarity.shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    bottom_k = np.concatenate(
        [shingles[: similarity.sketch_size] for shingles in shingle_sets]
    )
    digests = [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
    return [
        sizes,
        digests,
        list_array(offsets_of(np.minimum(sizes, similarity.sketch_size)), bottom_k),
    ]


def _may_be_similar(
    similarity: SimilarityConfig,
    tile: pa.RecordBatch,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Return a mask of candidate pairs based on sketch overlap.

    Both sets are fully known up to the smaller of the two sketches' maximum hashes, so that range samples their union.
    """
    offsets, values = flatten_lists(tile["sketch"])
    values = values.to_numpy()
    cutoffs = np.where(
        np.diff(offsets) < similarity.sketch_size,
        np.iinfo(np.int64).max,
        values[offsets[1:] - 1],
    )

    def count_within_cutoff(rows: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
        counts = np.empty((len(rows), len(other_rows)), np.int32)
        other_cutoffs = cutoffs[other_rows]
        for i, row in enumerate(rows):
            counts[i] = values[offsets[row] : offsets[row + 1]].searchsorted(
                other_cutoffs, side="right"
            )
        return counts

    overlap = _intersection_sizes(offsets, values, left, right)
    union = (
        count_within_cutoff(left, right) + count_within_cutoff(right, left).T - overlap
    )
    return overlap * similarity.sketch_size >= union * similarity.least_shared


def _is_similar(
    similarity: SimilarityConfig,
    tile: pa.RecordBatch,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    shingle_sets = _shingle_sets(tile["text"], similarity.shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    overlap = _intersection_sizes(
        offsets_of(sizes), np.concatenate(shingle_sets), left, right
    )
    threshold = similarity.exact_threshold
    return (
        overlap * threshold.denominator
        >= (sizes[left, None] + sizes[right] - overlap) * threshold.numerator
    )


def _intersection_sizes(
    offsets: np.ndarray, values: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute ``left`` by ``right`` set intersection sizes using indicator matrix products. Not valid for self-pairs."""
    _, codes = factorize(values)
    is_shared = np.bincount(codes) > 1
    entries = np.flatnonzero(is_shared[codes])
    columns = (np.cumsum(is_shared) - 1)[codes[entries]]
    column_order = np.argsort(columns)
    rows = parent_indices(offsets)[entries[column_order]]
    columns = columns[column_order]

    overlap = np.zeros((len(left), len(right)), np.int64)
    n_columns = int(is_shared.sum())
    for start in range(0, n_columns, _VALUE_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, [start, start + _VALUE_BATCH_SIZE]))
        indicators = np.zeros(
            (len(offsets) - 1, min(_VALUE_BATCH_SIZE, n_columns - start)), np.float32
        )
        indicators[rows[batch], columns[batch] - start] = 1
        overlap += (indicators[left] @ indicators[right].T).astype(np.int64)
    return overlap
