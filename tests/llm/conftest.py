"""Shared tokenizer fixtures: the library's byte-level BPE and the reference implementation."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from foldsmith.llm.bpe import ByteBpe


@pytest.fixture(scope="session")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"


@pytest.fixture(scope="session")
def bpe(tokenizer_file: Path) -> ByteBpe:
    return ByteBpe.from_file(tokenizer_file)


@pytest.fixture(scope="session")
def standard(tokenizer_file: Path) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file))
