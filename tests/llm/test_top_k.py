"""Test histogram-based top-k selection against a full sort of the scores."""

from random import Random

import pytest
from pyspark.sql import functions as F

from candlewick.llm.top_k import MAX_SCORE, quantize, top_k
from tests.rows import make_df, values

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def inner_product(left: list, right: list) -> int:
    return min(max(sum(a * b for a, b in zip(left, right)), -MAX_SCORE), MAX_SCORE)


def brute_force_top_k(queries: list, candidates: list, k: int) -> list[tuple]:
    neighbors = []
    for query_id, query in queries:
        others = ((id_, vector) for id_, vector in candidates if id_ != query_id)
        scored = sorted((-inner_product(query, vector), id_) for id_, vector in others)
        neighbors += [
            (query_id, rank, id_, -score)
            for rank, (score, id_) in enumerate(scored[:k], 1)
        ]
    return neighbors


@pytest.mark.parametrize("largest", [1, 300, 2**28])
def test_matches_brute_force_with_ties_and_large_scores(spark, largest):
    random = Random(largest)
    rows = [
        (vec_id, [random.randint(-largest, largest) for _ in range(6)])
        for vec_id in range(200)
    ]
    rows += [(vec_id, rows[0][1]) for vec_id in range(200, 300)] + [(301, [0] * 6)]
    neighbors = top_k(
        make_df(spark, VECTOR_SCHEMA, rows[::10]),
        make_df(spark, VECTOR_SCHEMA, rows),
        5,
        block_rows=16,
    )
    assert values(neighbors, *neighbors.columns) == brute_force_top_k(
        rows[::10], rows, 5
    )


def test_handles_vectors_of_any_magnitude(spark):
    random = Random(0)
    rows = [
        (vec_id, [random.randint(-300, 300) for _ in range(3)]) for vec_id in range(40)
    ]
    # The element-wise products of the last two vectors overflow a bigint but sum to a score of 35.
    large_vectors = [
        [2**40 + 1, 0, 1],
        [-(2**63), 2**63 - 1, 0],
        [2**50, 2**50, 5],
        [2**50, -(2**50), 7],
    ]
    rows += enumerate(large_vectors, 40)
    df = make_df(spark, VECTOR_SCHEMA, rows)
    neighbors = top_k(df, df, 42, block_rows=16)
    assert values(neighbors, *neighbors.columns) == brute_force_top_k(rows, rows, 42)


def test_edge_case_rows_and_fewer_candidates_than_k(spark):
    valid_rows = [(1, [2, -3]), (2, [5]), (3, []), (4, [-1, 1, 7]), (7, [2**62, 1])]
    edge_cases = [
        valid_rows[0],
        (None, [1, 1]),
        (5, None),
        (6, [1, None]),
        (2, [9, None]),
    ]
    df = make_df(spark, VECTOR_SCHEMA, valid_rows + edge_cases).withColumns(
        {"low": F.lit(""), "score": F.lit("")}
    )
    neighbors = top_k(df, df, 5)
    assert values(neighbors, *neighbors.columns) == brute_force_top_k(
        valid_rows, valid_rows, 5
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001, -3e38], [float("nan")], [float("-inf")], [None], None]
    df = make_df(spark, "n int, v array<float>", list(enumerate(vectors)))
    quantized = values(df.withColumn("v", quantize(F.col("v"))), "n", "v")
    assert [vector for _, vector in quantized] == [
        [128, -1, -(2**63)],
        None,
        None,
        None,
        None,
    ]


def test_empty_tables(spark):
    empty_df = make_df(spark, VECTOR_SCHEMA, [])
    single_row_df = make_df(spark, VECTOR_SCHEMA, [(1, [1])])
    assert (
        top_k(empty_df, single_row_df, 5).collect()
        == top_k(single_row_df, empty_df, 5).collect()
        == []
    )
