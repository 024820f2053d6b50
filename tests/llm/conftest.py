from __future__ import annotations

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from claimweave.llm.tokens import DEFAULT_VOCABULARY, END_ID, Vocabulary


@pytest.fixture(scope="session")
def corpus_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def tokenizer_folder() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def vocabulary(spark, tokenizer_folder) -> Vocabulary:
    return Vocabulary(spark)


@pytest.fixture(scope="session")
def plain_ids(tokenizer_folder):
    """Return a reference encoder that calls the tokenizer directly and appends END_ID."""
    tokenizer = Tokenizer.from_file(str(tokenizer_folder / DEFAULT_VOCABULARY))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]
