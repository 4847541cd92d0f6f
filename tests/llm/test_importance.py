"""Test importance resampling: accuracy on held-out labels and the sampling distribution."""

from math import log
from random import Random

import pytest
from pyspark.sql import functions as F

from candlewick.llm.importance import classify_quality, gumbel_top_k, filter_by_quality
from candlewick.llm.queries import read_table
from tests.llm.corpus import documents, generate_text
from tests.rows import make_df, values

LABEL_SCHEMA = "doc_id long, quality int"


@pytest.mark.parametrize("data", ["medium_data", "large_data"])
def test_accuracy_on_held_out_labels(spark, request, data):
    data_dir = request.getfixturevalue(data)
    labels = read_table(spark, data_dir, "labels")
    predictions = classify_quality(
        read_table(spark, data_dir), labels.where("doc_id % 2 = 0")
    )
    held_out = predictions.join(labels.where("doc_id % 2 = 1"), "doc_id")
    keep_rates = dict(
        held_out.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.1, keep_rates


def test_drops_corrupted_documents_and_keeps_edge_case_rows(any_spark):
    random = Random(1)
    clean = [(doc_id, generate_text(random, 200)) for doc_id in range(60)]
    # Deliberately corrupted text.
    corrupted = [
        (doc_id, generate_text(random, 200).replace(" ", "$$$ "))
        for doc_id in range(100, 120)
    ]
    edge_cases = [
        clean[0],
        (None, generate_text(random, 200)),
        (70, None),
        (71, ""),
        (72, generate_text(random, 5000)),
    ]
    labels = [(doc_id, int(doc_id < 100)) for doc_id, _ in (clean + corrupted)[::2]]
    labels += [(None, 1), (1, None), (100, 1)]
    docs = documents(any_spark, clean + corrupted + edge_cases)
    filtered = filter_by_quality(
        docs, make_df(any_spark, LABEL_SCHEMA, labels), max_labels=30
    )
    assert filtered.columns == docs.columns
    assert values(filtered, "doc_id") == [None, 0, *range(60), 70, 71, 72]


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)]])
def test_keeps_all_documents_when_no_labels_are_negative(spark, labels):
    random = Random(2)
    docs = documents(
        spark,
        [
            *(generate_text(random, 100) for _ in range(20)),
            generate_text(random, 200_000),
        ],
    )
    assert (
        values(classify_quality(docs, make_df(spark, LABEL_SCHEMA, labels)), "kept")
        == [True] * 21
    )


def test_samples_exactly_k_rows_in_proportion_to_weight(spark):
    is_high_weight = F.col("id") % 2 == 0
    log_weight = F.when(is_high_weight, log(3)).otherwise(0.0)
    df = spark.range(200_000).withColumns(
        {"doc_id": F.col("id"), "log_weight": log_weight}
    )
    sampled = df.where(gumbel_top_k(df, 4000)(log_weight))
    assert sampled.count() == 4000
    assert sampled.where(is_high_weight).count() == pytest.approx(3000, abs=100)
    assert df.where(gumbel_top_k(df, 0)(log_weight)).isEmpty()


def test_empty_table(spark):
    assert (
        classify_quality(
            documents(spark, []), make_df(spark, LABEL_SCHEMA, [(1, 1)])
        ).collect()
        == []
    )
