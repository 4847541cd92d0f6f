"""Tests for deduplication by key and upserts."""

from functools import reduce
from itertools import permutations

from candlewick.operators.merge import greatest_per_key, upsert
from tests.rows import make_df, values

ROW_SCHEMA = "key string, value int, load int"


def test_greatest_per_key_ranks_nulls_lowest_and_breaks_ties_on_other_columns(spark):
    rows = [
        ("a", 9, None),
        ("a", 1, 5),
        ("a", 2, 5),
        ("b", None, None),
        (None, 3, 1),
        (None, 4, 0),
    ]
    deduplicated = greatest_per_key(make_df(spark, ROW_SCHEMA, rows), ["key"], ["load"])
    assert values(deduplicated, *deduplicated.columns) == [
        (None, 3, 1),
        ("a", 2, 5),
        ("b", None, None),
    ]


def test_upsert_updates_all_matches_inserts_new_keys_and_preserves_other_rows(
    either_spark,
):
    existing = make_df(
        either_spark,
        ROW_SCHEMA,
        [("kept", 1, 5)] * 5 + [("old", n, 5) for n in range(5)],
    )
    incoming = make_df(
        either_spark, ROW_SCHEMA, [("old", None, 0), ("new", 7, 6), ("OLD", 8, 6)]
    )
    expected = [
        ("OLD", 8, 6),
        *[("kept", 1, 5)] * 5,
        ("new", 7, 6),
        *[("old", None, 0)] * 5,
    ]

    merged = upsert(existing, incoming, ["key"])
    assert values(merged, *merged.columns) == expected
    assert values(upsert(merged, incoming, ["key"]), *merged.columns) == expected


def test_upsert_keeps_highest_ranked_incoming_row_per_key(spark):
    existing = make_df(spark, "key string, value int", [("a", 0)])
    incoming = make_df(spark, ROW_SCHEMA, [("a", 1, 1), ("a", None, 3), ("a", 2, 2)])
    assert values(upsert(existing, incoming, ["key"], "load"), "key", "value") == [
        ("a", None)
    ]


def test_upserts_are_order_independent_when_target_stores_rank(spark):
    existing = make_df(spark, ROW_SCHEMA, [("a", 0, None), ("c", 0, None)])
    batches = [[("a", 1, 1), ("b", 1, 1)], [("a", 2, 2)], [("a", 3, 0), ("b", None, 3)]]
    for permutation in permutations(
        make_df(spark, ROW_SCHEMA, rows) for rows in batches
    ):
        merged = reduce(
            lambda target, batch: upsert(target, batch, ["key"], "load"),
            permutation,
            existing,
        )
        assert values(merged, "key", "value") == [("a", 2), ("b", None), ("c", 0)]
