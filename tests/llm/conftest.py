"""Fixtures for the corpus operators."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from luresift.llm import bpe
from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return corpora.write_tables(tmp_path_factory.mktemp("odd-corpus"))


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return corpora.write_tables(tmp_path_factory.mktemp("empty-corpus"), empty=True)


@pytest.fixture(scope="session")
def codec() -> bpe.Codec:
    return bpe.Codec(bpe.default_tokenizer_path())


@pytest.fixture(scope="session")
def library() -> Tokenizer:
    """The reference tokenizer, loaded by the ``tokenizers`` library from the same file as ``codec``."""
    return Tokenizer.from_file(bpe.default_tokenizer_path())


@pytest.fixture
def cluster_like(spark):
    """A session with automatic broadcast joins and partition coalescing disabled, to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    return session
