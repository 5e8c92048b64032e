"""Fixtures for the tokenizer under test and the reference tiktoken encoding."""

import base64
import os
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql import SparkSession

from punctual.llm.bpe import Tokenizer
from punctual.llm.pretokens import SPLIT_PATTERN
from punctual.llm.recipe import RANK_FILE


@pytest.fixture(scope="session")
def rank_file() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR doesn't name the folder of the rank files")
    return Path(os.environ["TOKENIZER_DIR"]) / RANK_FILE


@pytest.fixture(scope="session")
def tokenizer(spark: SparkSession, rank_file: Path) -> Tokenizer:
    return Tokenizer.load(spark, rank_file)


@pytest.fixture(scope="session")
def encoding(rank_file: Path) -> tiktoken.Encoding:
    lines = map(bytes.split, rank_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
