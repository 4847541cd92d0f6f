"""Shared fixtures for the corpus operator tests."""

import os

import pytest
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from candlewick.llm.joins import BROADCAST_ROWS_SETTING
from candlewick.llm.pieces import DEFAULT_MODEL, Vocabulary
from candlewick.operators.skew import HOT_ROWS_SETTING


@pytest.fixture(scope="session")
def crowded_spark(spark) -> SparkSession:
    """A session that forces large-corpus code paths: no broadcasts and a low hot-key threshold."""
    session = spark.newSession()
    session.conf.set(HOT_ROWS_SETTING, "3")
    session.conf.set(BROADCAST_ROWS_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(params=["spark", "crowded_spark"])
def any_spark(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def sentencepiece() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
