"""Shared vocabulary fixture for the tokenizer tests."""

import pytest

from runrate.llm.lattice import Vocabulary, load_vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_vocabulary()
