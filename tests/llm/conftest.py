"""Fixtures for corpus operator tests: a seeded RNG, sample data and a reference tokenizer."""

import base64
import os
import random
from pathlib import Path

import pytest
import tiktoken

from wardmart.llm.byte_bpe import SPLIT_PATTERN
from wardmart.llm.queries import BYTE_VOCABULARY


@pytest.fixture
def chance():
    return random.Random(11)


@pytest.fixture(scope="session")
def samples(sample_tables):
    return str(sample_tables / "sf0.001")


@pytest.fixture(scope="session")
def encode_whole():
    """Return a reference tiktoken encoder that tokenizes text without chunking."""
    lines = Path(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary
