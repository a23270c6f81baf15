"""Fixtures for the corpus tests."""

import os

import pytest

from tillhouse.llm import bpe, queries


@pytest.fixture(scope="session")
def vocabulary() -> bpe.Vocabulary:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip(f"Set TOKENIZER_DIR to the folder that holds {queries.RANK_FILE}.")
    return queries.load_default_vocabulary()
