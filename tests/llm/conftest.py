"""Shared vocabulary and reference tokenizer fixtures."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tillroll.llm.bpe import DEFAULT_VOCABULARY, Vocabulary, load_vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_vocabulary()


@pytest.fixture(scope="session")
def tokenizer(vocabulary) -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )
