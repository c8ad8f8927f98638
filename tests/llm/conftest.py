"""Tokenizer fixtures for the corpus operator tests."""

import os

import pytest
from tokenizers import Tokenizer

from decoytrail.llm.queries import TOKENIZER_FILE
from decoytrail.llm.tokens import TOKENIZER_DIR_VARIABLE, Tokenization, vocabulary_path
from tests.llm.corpora import END_ID


@pytest.fixture(scope="session")
def vocabulary_dir() -> str:
    if TOKENIZER_DIR_VARIABLE not in os.environ:
        pytest.skip(f"{TOKENIZER_DIR_VARIABLE} is not set")
    return os.environ[TOKENIZER_DIR_VARIABLE]


@pytest.fixture(scope="session")
def tokenizer(vocabulary_dir: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(TOKENIZER_FILE, vocabulary_dir))


@pytest.fixture(scope="session")
def tokenization(vocabulary_dir: str) -> Tokenization:
    return Tokenization.from_file(
        vocabulary_path(TOKENIZER_FILE, vocabulary_dir), END_ID
    )
