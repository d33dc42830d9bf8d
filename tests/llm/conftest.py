"""Shared tokenizer fixtures for the corpus tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from kerbline.llm.queries import TOKENIZER_FILE
from kerbline.llm.subwords import SubwordTokenizer


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def subwords(tokenizer_dir: Path) -> SubwordTokenizer:
    return SubwordTokenizer.from_file(tokenizer_dir / TOKENIZER_FILE)


@pytest.fixture(scope="session")
def tokenizer(tokenizer_dir: Path) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_dir / TOKENIZER_FILE))
