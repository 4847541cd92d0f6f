"""Test source mixing: target sizes, sampling rates and copy counts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from candlewick.llm.mixing import cyclic_weights, mix, plan_mix, word_sizes
from tests.llm.corpus import documents
from tests.rows import make_df, values

SIZE_SCHEMA = "doc_id long, source string, size long"


def test_assigns_weights_in_code_point_order_with_nulls_last(any_spark):
    sorted_sources = ["", "B", "a", "ｚ", "😀", None]
    sizes = make_df(
        any_spark,
        SIZE_SCHEMA,
        [(0, source, 1) for source in reversed(sorted_sources)] * 2,
    )
    weights = dict(cyclic_weights(sizes, (3, 1, 2)).collect())
    assert [weights[source] for source in sorted_sources] == [3, 1, 2, 3, 1, 2]


def test_redistributes_excess_until_no_source_exceeds_its_cap(any_spark):
    # With a budget of 15,000 words, "a" is capped at 2,000. The null source would then get 8,667,
    # but is capped at 6,000.
    sources = ["a"] * 100 + ["b"] * 600 + [None] * 300
    sizes = make_df(
        any_spark,
        SIZE_SCHEMA,
        [(doc_id, source, 10) for doc_id, source in enumerate(sources)],
    )
    plan = plan_mix(sizes, cyclic_weights(sizes, (3, 1, 2)))
    expected = [(None, 3000, 6000), ("a", 1000, 2000), ("b", 6000, 7000)]
    assert values(plan, "source", "source_size", "target") == expected

    mixed = values(mix(sizes, plan), "source", "doc_id")
    assert {(source, n) for (source, _), n in Counter(mixed).items()} == {
        *((None, 2), ("a", 2), ("b", 1), ("b", 2))
    }
    assert len(mixed) == pytest.approx(1500, abs=4)
    assert values(mix(sizes.repartition(5), plan), "source", "doc_id") == mixed


def test_downsamples_at_rate_below_one_and_drops_unweighted_sources(spark):
    sizes = make_df(
        spark, SIZE_SCHEMA, [(doc_id, "abc"[doc_id % 3], 1) for doc_id in range(3000)]
    )
    weights = make_df(spark, "source string, weight double", [("a", 1.0), ("b", None)])
    mixed = values(
        mix(sizes, plan_mix(sizes, weights, total=0.1, trials=1)), "source", "doc_id"
    )
    assert len(set(mixed)) == len(mixed) == pytest.approx(300, abs=45)
    assert {source for source, _ in mixed} == {"a"}


def test_edge_case_rows(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (None, "c " * 300_000),
        (2, None),
        (3, ""),
        (4, " \n"),
    ]
    docs = documents(spark, rows).withColumn(
        "source", F.when(F.col("doc_id") > 2, "wordless")
    )
    sizes = word_sizes(docs)
    assert values(sizes, "size") == [0, 0, 0, 2, 2, 300_000]
    mixed = mix(docs, plan_mix(sizes, cyclic_weights(sizes, [1]), total=5))
    assert mixed.columns == docs.columns
    assert values(mixed.where("rate = 'mine'"), "doc_id") == [
        None,
        None,
        1,
        1,
        1,
        1,
        2,
        2,
    ]


def test_empty_table(spark):
    sizes = make_df(spark, SIZE_SCHEMA, [])
    assert mix(sizes, plan_mix(sizes, cyclic_weights(sizes, [1]))).collect() == []
