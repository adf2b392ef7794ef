"""Round-trip tests for token files, checked against direct tokenizer calls."""

from __future__ import annotations

import random
import shutil

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    crc32,
    documents,
    sort_rows,
    random_words,
    read_corpus_rows,
    with_clashing_columns,
)
from tests.support import session_settings
from tillhouse.llm import queries
from tillhouse.llm.token_files import TokenFile, read_token_files, write_token_files
from tillhouse.llm.tokenization import Vocabulary

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \n\x01\x0b\x1c\u00a0\u0301eΣİ'", "'s", "12", "<|endoftext|>"]
)


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.none() | st.text() | st.lists(EDGE_CASE_FRAGMENTS).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(
    word_vocabulary, plain_ids, texts
):
    offsets, ids = word_vocabulary.encode(pa.array(texts, pa.string()), 1)
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        plain_ids(text) for text in texts
    ]


def test_whitespace_preserving_vocabulary_rejects_per_word_encoding(spark):
    with pytest.raises(ValueError, match="white space"):
        Vocabulary.load(spark, "byte_bpe_50k.json", by_word=True)


def test_edge_case_rows_round_trip_in_order_across_files(
    spark, word_vocabulary, plain_ids, tmp_path
):
    rng = random.Random(1)
    folder = str(tmp_path / "my corpus é")
    rows = [
        (rng.randrange(-(10**6), 10**6), " ".join(random_words(rng, rng.randrange(30))))
        for _ in range(400)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        (-(2**63), "low"),
        (2**63 - 1, "high"),
        (None, "a"),
        (None, None),
    ]
    rows += [(3, "one")] * 40
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        write_token_files(
            with_clashing_columns(documents(spark, rows), "task"),
            folder,
            word_vocabulary,
            1,
            3000,
        )
    result = sorted(
        read_token_files(spark, folder).collect(), key=lambda row: row.start
    )
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in result]
    assert sort_rows(actual) == sort_rows(
        (doc_id, plain_ids(text)) for doc_id, text in rows
    )
    assert [row.doc_id for row in result] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
        None,
    ]
    assert [row.start for row in result] == [
        0,
        *np.cumsum([row.n_tokens for row in result[:-1]]),
    ]
    assert spark.read.parquet(f"{folder}/manifest").count() > 5


@pytest.mark.parametrize(("end_id", "id_bytes"), [(50_256, 2), (70_000, 4)])
def test_memory_mapped_file_supports_random_access(
    spark, byte_vocabulary, tmp_path, end_id, id_bytes
):
    rows = [(-(2**63), " Two  spaces\n"), (7, ""), (2**63 - 1, "Last.")]
    write_token_files(documents(spark, rows), str(tmp_path), byte_vocabulary, end_id)
    (path,) = tmp_path.glob("*.tokens")
    token_file = TokenFile(np.memmap(path, mode="r"))
    assert (token_file.tokens.itemsize, token_file[1].tolist()) == (id_bytes, [end_id])
    texts = [
        byte_vocabulary.tokenizer().decode(ids[:-1].tolist()) for ids in token_file
    ]
    assert list(zip(token_file.doc_ids().to_pylist(), texts)) == rows


def test_ignores_orphan_files_and_rejects_overwrite(spark, word_vocabulary, tmp_path):
    docs = documents(spark, [(1, "a"), (2, "b")])
    write_token_files(docs, str(tmp_path), word_vocabulary, 1)
    shutil.copy(
        next(tmp_path.glob("*.tokens")), tmp_path / "0000000000000000-lost.tokens"
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path), word_vocabulary, 1)
    assert read_token_files(spark, str(tmp_path)).count() == 2


def test_empty_input(spark, word_vocabulary, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), word_vocabulary, 1)
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_corpus_query_matches_reference(spark, corpus, plain_ids):
    expected, start = [], 0
    for doc_id, text in sorted(read_corpus_rows(corpus, "documents", "doc_id", "text")):
        ids = plain_ids(text)
        expected.append((doc_id, start, len(ids), crc32(ids)))
        start += len(ids)
    assert sorted(queries.stored_tokens(spark, corpus).collect()) == expected
