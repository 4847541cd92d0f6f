"""Test the operators with their production settings on the sample tables."""

from hashlib import sha256

import duckdb
import pytest
from pyspark.sql import functions as F

from candlewick.llm import queries
from tests.compare import Result, assert_matches_sql
from tests.llm.corpus import split_words


def run_query_with_texts(spark, query, data_dir: str) -> list:
    docs = queries.read_table(spark, data_dir)
    rows = (
        query(spark, data_dir)
        .join(docs.withColumnRenamed("text", "original"), "doc_id")
        .collect()
    )
    assert len(rows) == docs.count()
    return rows


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.near_copy_groups, queries.NEAR_COPY_GROUPS_SQL),
        (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL),
    ],
    ids=["near_copy_groups", "nearest_vectors"],
)
def test_matches_sql(spark, medium_data, query, sql):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.sql(f"CREATE VIEW {table} AS FROM '{medium_data}/{table}.parquet'")
    assert_matches_sql(Result.of(query(spark, medium_data)), connection, sql)


def test_detects_license_notices_without_false_positives(spark, medium_data):
    for row in run_query_with_texts(spark, queries.document_licenses, medium_data):
        if "Released under the MIT License." in row.original.split("\n"):
            assert "MIT" in row.licenses
        assert not row.licenses or any(
            keyword in row.original.lower() for keyword in ("licen", "rights")
        )


def test_detects_secrets_without_flagging_prose(spark, medium_data):
    rows = run_query_with_texts(spark, queries.secret_spans, medium_data)
    assert any(row.n_random for row in rows)
    for row in rows:
        pattern_spans = [
            span for span in row.spans.split(",") if not span.startswith("random")
        ]
        assert row.base_sha256 == sha256(",".join(pattern_spans).encode()).hexdigest()
        assert row.n_assign == row.original.lower().count('token = "')
        assert not row.spans or any(map(str.isdigit, row.original))


def test_sampled_size_per_source_is_close_to_target(spark, medium_data):
    rows = run_query_with_texts(spark, queries.source_mix, medium_data)
    assert all(
        row.taken <= 2 * row["size"] == 2 * len(split_words(row.original))
        for row in rows
    )
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row["size"] for row in rows)
    )
    for source, target in targets.items():
        sampled_size = sum(row.taken for row in rows if row.source == source)
        assert sampled_size == pytest.approx(target, rel=0.05)


def test_quality_rules_agree_with_labels(spark, medium_data):
    labels = queries.read_table(spark, medium_data, "labels")
    predictions = queries.rule_verdicts(spark, medium_data)
    assert predictions.where("base_failed AND kept").isEmpty()
    labeled = predictions.where("NOT base_failed").join(labels, "doc_id")
    assert labeled.agg(F.avg(F.expr("int(kept = (quality = 1))"))).first()[0] > 0.99


def test_token_counts_and_lossless_encodings(spark, medium_data, sentencepiece):
    for row in run_query_with_texts(spark, queries.document_token_counts, medium_data):
        n_tokens = len(sentencepiece.encode(row.original))
        assert row[1:4] == (len(row.original.encode()), n_tokens, n_tokens > 4096)
    assert all(
        row.is_lossless
        for row in run_query_with_texts(spark, queries.dropout_encodings, medium_data)
    )
