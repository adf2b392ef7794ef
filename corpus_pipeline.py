"""Five-stage pipeline from raw documents to packed training sequences. Each stage reads the previous one's full output.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and all but the last preserve the
columns of ``docs``. The first stage drops documents that are null, empty or have no letters, and the second drops
duplicate rows. Later stages pass such rows through when run on their own. Empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import decontaminate
from tillhouse.llm.documents import apply_operator
from tillhouse.llm.language import identify_languages, train_language_profiles
from tillhouse.llm.minhash import drop_near_duplicates
from tillhouse.llm.packing import chunk_documents, pack_chunks
from tillhouse.llm.queries import (
    EOS_TOKEN_ID,
    SEQUENCE_LENGTH,
    read_corpus_table,
    training_vocabulary,
)
from tillhouse.llm.substring_dedup import remove_repeated_passages
from tillhouse.runtime import materialized, scratch_passes


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that do not score above chance for any of the corpus's labelled languages.

    If the corpus has no labels, only documents without letters are dropped.
    """
    profiles = train_language_profiles(docs)
    is_accepted = (
        F.col("score") > profiles.chance_score
        if profiles.names
        else F.col("text").rlike(r"\p{L}")
    )
    return apply_operator(
        docs, partial(identify_languages, profiles=profiles), is_accepted
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document. Drop documents that lose all their words."""
    return apply_operator(
        docs,
        remove_repeated_passages,
        F.col("n_removed") < F.greatest("n_words", F.lit(1)),
    )


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match the benchmark. Drop documents that lose all their words."""
    operator = partial(
        decontaminate, benchmark=read_corpus_table(spark, sf_dir, "benchmark")
    )
    return apply_operator(
        docs, operator, F.col("n_hit") < F.greatest("n_words", F.lit(1))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and packed position. ``assemble_sequences`` concatenates them."""
    chunks = chunk_documents(
        docs, training_vocabulary(spark), EOS_TOKEN_ID, SEQUENCE_LENGTH
    )
    return pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_LENGTH)


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_dedup", keep_one_of_each),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output to shared storage as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (last_stage_name, last_stage) = STAGES
    with scratch_passes(spark) as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialized(last_stage(spark, docs, sf_dir), last_stage_name)
