"""Vocabulary fixtures for the tokenizer tests."""

import base64
import os

import pytest
import tiktoken

from marketlens.llm.queries import RANK_FILE, tokenizer_path
from marketlens.llm.words import SPLIT_PATTERN


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder of the vocabulary files")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def expected_ids(tokenizer_dir):
    """Return an independent reference encoder that uses tiktoken with the same vocabulary."""
    lines = tokenizer_path(RANK_FILE, tokenizer_dir).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "expected", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")
