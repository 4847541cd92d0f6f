"""Tests for the physical plan properties that the corpus operators rely on at scale."""

import re

import numpy as np

from candlewick.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    configure_arrow_batch_size,
)
from candlewick.llm.license_scan import scan_licenses
from candlewick.llm.merge_dropout import encode
from candlewick.llm.quality_rules import evaluate_rules
from candlewick.llm.queries import read_table
from candlewick.llm.secret_scan import with_secrets
from candlewick.llm.token_counts import with_token_counts
from tests.test_plans import count_plan_nodes, get_plan


def test_rules_and_license_scan_avoid_python_udfs_and_prune_columns(spark, small_data):
    docs = read_table(spark, small_data)
    for result in (evaluate_rules(docs), scan_licenses(docs)):
        assert not re.search(
            "Python|Arrow|Pandas|Cartesian|NestedLoop", get_plan(result)
        )
        assert "ReadSchema: struct<doc_id:bigint,text:string>" in get_plan(result)


def test_per_document_operators_use_one_arrow_pass_and_no_shuffle(
    spark, small_data, vocabulary
):
    docs = read_table(spark, small_data)
    secrets_df = with_secrets(docs, np.zeros((128, 128)))
    for result in (
        with_token_counts(docs, vocabulary),
        encode(docs, vocabulary),
        secrets_df,
    ):
        assert count_plan_nodes(result, "Exchange", "ArrowEvalPython") == [0, 1]


def test_arrow_batch_size_is_limited_unless_explicitly_configured(spark):
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(BATCH_BYTES_SETTING, "1000")
    for session, expected in (
        (default_session, BATCH_BYTES),
        (configured_session, 1000),
    ):
        configure_arrow_batch_size(session)
        assert session.conf.get(BATCH_BYTES_SETTING) == str(expected)
