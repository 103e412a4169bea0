"""Fixtures for the text operators."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from closebook.llm.queries import TOKENIZER_FILE, load_tokenizer


@pytest.fixture(scope="session")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="session")
def library_tokenizer():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE))
