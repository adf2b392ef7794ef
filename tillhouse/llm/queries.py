"""Queries that run each operator on a full corpus table and return compact results for comparison across runs.

A corpus directory holds ``documents``, ``embeddings``, ``pages``, ``benchmark``, ``labels`` and ``conversations`` as
``<table>.parquet``. The ``*_SQL`` constants are equivalent DuckDB queries, assuming unique, non-null ids.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import decontaminate
from tillhouse.llm.embedding_dedup import near_duplicate_vectors
from tillhouse.llm.language import identify_languages, train_language_profiles
from tillhouse.llm.minhash import SimilarityConfig, near_duplicate_groups
from tillhouse.llm.packing import chunk_documents, pack_chunks
from tillhouse.llm.site_style import extract_main_text
from tillhouse.llm.substring_dedup import remove_repeated_passages
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.tokenization import Vocabulary
from tillhouse.llm.toxicity import score_toxicity, train_toxicity
from tillhouse.runtime import new_scratch_folder

EOS_TOKEN_ID = 1
SEQUENCE_LENGTH = 4096


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def training_vocabulary(spark: SparkSession) -> Vocabulary:
    """Load the vocabulary used to tokenize documents. It marks word endings itself and drops whitespace."""
    return Vocabulary.load(spark, "word_bpe_49k.json", by_word=True)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and return word counts and a hash of each remaining text."""
    normalized_text = F.trim(F.regexp_replace("text", r"[\t-\r ]{2,}|[\t-\r]", " "))
    return remove_repeated_passages(_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.coalesce(normalized_text, F.lit("")), 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, if(count(*) OVER ahead = 50, string_agg(word, ' ') OVER ahead, NULL) AS passage FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
judged AS (SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats FROM windows),
marked AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, read them back and return each document's offset, token count and checksum."""
    output_dir = new_scratch_folder(spark, "tokens")
    write_token_files(
        _texts(spark, data_dir), output_dir, training_vocabulary(spark), EOS_TOKEN_ID
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a Jaccard similarity threshold of 0.85."""
    return near_duplicate_groups(
        _texts(spark, data_dir), SimilarityConfig(threshold=0.85)
    )


_FOLDED_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"

NEAR_DUPLICATE_DOCUMENTS_SQL = rf"""
WITH RECURSIVE
texts AS (SELECT doc_id, regexp_extract_all({_FOLDED_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start:start + 4], ' ') AS shingle
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 4, 1))) AS start FROM texts WHERE len(words) > 0)),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS here, b.doc_id AS there FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY ALL HAVING 100 * count(*) >= 85 * (any_value(a.n_shingles + b.n_shingles) - count(*))),
reach AS (SELECT doc_id, doc_id AS here FROM texts UNION SELECT doc_id, there FROM reach JOIN links USING (here))
SELECT doc_id, n_shingles, min(here) AS component_id, doc_id = min(here) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and near-duplicate group, using cosine similarity >= 0.98 within its label."""
    return near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


NEAR_DUPLICATE_EMBEDDINGS_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0),
links AS (
    SELECT a.vec_id AS here, b.vec_id AS there FROM usable AS a JOIN usable AS b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98),
reach AS (SELECT vec_id, vec_id AS here FROM embeddings UNION SELECT vec_id, there FROM reach JOIN links USING (here))
SELECT vec_id, (SELECT count(*) FROM links WHERE links.here = vec_id) AS n_links, min(here) AS component_id,
       vec_id = min(here) AS kept
FROM reach GROUP BY vec_id
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained without the 20% holdout set."""
    documents = read_corpus_table(spark, data_dir, "documents")
    profiles = train_language_profiles(documents.filter(~_is_held_out()))
    return identify_languages(documents, profiles).select(
        "doc_id", _is_held_out(), "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and a checksum of its tokens."""
    chunks = chunk_documents(
        _texts(spark, data_dir),
        training_vocabulary(spark),
        EOS_TOKEN_ID,
        SEQUENCE_LENGTH,
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the 20% holdout set."""
    documents = _texts(spark, data_dir)
    model = train_toxicity(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id", _is_held_out(), "score", predicted
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matching benchmark items."""
    return decontaminate(
        _texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


_PLAIN_WORDS_SQL = (
    rf"regexp_extract_all({_FOLDED_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS (SELECT doc_id, {_PLAIN_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_PLAIN_WORDS_SQL} AS words, least(len(words), 10) AS width FROM benchmark),
phrases AS (
    SELECT item, width, array_to_string(words[start:start + width - 1], ' ') AS phrase
    FROM (SELECT *, unnest(generate_series(1, len(words) - width + 1)) AS start FROM items WHERE width > 0)),
windows AS (
    SELECT doc_id, start, width, array_to_string(words[start:start + width - 1], ' ') AS phrase
    FROM (SELECT *, generate_subscripts(words, 1) AS start FROM texts), (SELECT DISTINCT width FROM phrases)),
hits AS (
    SELECT doc_id, item, unnest(range(start, start + width)) AS place FROM windows JOIN phrases USING (width, phrase))
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")
