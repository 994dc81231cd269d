"""Fixtures for the corpus tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from zoneflow.llm.bpe import DEFAULT_VOCABULARY, BytePairCodec


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.exit(
            f"Set TOKENIZER_DIR to the folder that holds {DEFAULT_VOCABULARY}",
            returncode=4,
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def codec(tokenizer_dir) -> BytePairCodec:
    return BytePairCodec.load(str(tokenizer_dir / DEFAULT_VOCABULARY))


@pytest.fixture(scope="session")
def tokenizer(tokenizer_dir) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_dir / DEFAULT_VOCABULARY))
