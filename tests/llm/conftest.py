"""Shared corpus and vocabulary fixtures for the LLM tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tillhouse.llm.queries import training_vocabulary
from tillhouse.llm.tokenization import Vocabulary


@pytest.fixture(scope="session")
def corpus() -> str:
    """Path to a corpus directory with a thousand documents."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_corpus() -> str:
    """Path to a corpus directory with enough labels for model evaluation."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def word_vocabulary(spark) -> Vocabulary:
    return training_vocabulary(spark)


@pytest.fixture(scope="session")
def byte_vocabulary(spark) -> Vocabulary:
    return Vocabulary.load(spark, "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def plain_ids():
    """A reference encoder that tokenizes a text in a single call and appends the EOS token id."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
