"""Tests that skew-aware operators match standard joins and windows and balance their partitions."""

from datetime import datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators import skew
from candlewick.operators.ordered import (
    earlier_rows,
    with_row_numbers,
    rows_so_far,
    sort_evenly,
)
from candlewick.operators.skew import (
    HOT_ROWS_SETTING,
    salted_join,
    lookup_join,
    split_hot_groups,
)
from tests.compare import assert_same_rows
from tests.outages import simulate_executor_loss
from tests.rows import make_df, values

KEYS = ["hot"] * 40 + [None] * 20 + ["unmatched"] * 10 + ["a", "a", "b", "c"]


@pytest.fixture(scope="module")
def facts(skewed_spark) -> DataFrame:
    rng = Random(0)
    rows = [
        (key, position, rng.choice([None, *range(9)]))
        for position, key in enumerate(KEYS)
    ]
    return make_df(
        skewed_spark, "key string, at int, value int", rng.sample(rows, len(rows))
    )


@pytest.fixture(scope="module")
def flood(spark) -> DataFrame:
    """Return a skewed DataFrame of 60,000 rows, a third of which are identical."""
    session = spark.newSession()
    session.conf.set(HOT_ROWS_SETTING, "2000")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return session.range(60_000, numPartitions=16).select(
        F.ceil(skewed_id / 10).alias("key"), skewed_id.alias("at")
    )


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def test_detects_hot_keys_including_null(facts):
    split = split_hot_groups(facts, ["key"])
    assert values(split.hot_groups.keys, "key") == [None, "hot", "unmatched"]
    assert values(split.ordinary, "key") == ["a", "a", "b", "c"]
    assert_same_rows(split.rows().collect(), facts.collect())


def test_hot_key_values_are_preserved_exactly(skewed_spark):
    # This timestamp falls in the DST gap of the session time zone (New York).
    key = (datetime(2025, 3, 9, 2, 30, 0, 1), Decimal("0.00000001"))
    df = make_df(skewed_spark, "at timestamp_ntz, price decimal(38,8)", [key] * 20)
    assert values(split_hot_groups(df, df.columns).hot, *df.columns) == [key] * 20


def test_small_table_has_no_hot_groups(spark):
    assert (
        split_hot_groups(make_df(spark, "key string", [("a",)] * 500), ["key"]).hot
        is None
    )


def test_detects_hot_key_in_highly_compressed_input(spark, tmp_path):
    spark.range(20_000_000).select(F.lit("same").alias("key")).write.parquet(
        f"{tmp_path}/keys"
    )
    split = split_hot_groups(spark.read.parquet(f"{tmp_path}/keys"), ["key"])
    assert values(split.hot_groups.keys, "key") == ["same"]


def test_groups_beyond_max_hot_keys_use_standard_path(facts, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    split = split_hot_groups(facts, ["key"])
    assert values(split.hot_groups.keys, "key") == ["hot"]
    assert_same_rows(split.rows().collect(), facts.collect())


@pytest.mark.parametrize("how", ["inner", "left", "full", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(facts, how):
    rows = [("hot", 1), (None, 2), ("a", 3), ("only here", 4)]
    lookup_df = make_df(facts.sparkSession, "key string, found int", rows)
    joined_df = lookup_join(facts, lookup_df, ["key"], how)
    assert_same_rows(joined_df.collect(), facts.join(lookup_df, "key", how).collect())


def test_salted_join_matches_standard_join(facts):
    left_df = facts.drop("at")
    right_df = facts.where("key IS DISTINCT FROM 'unmatched'").select("key", "at")
    expected_df = left_df.join(right_df, "key")
    assert_same_rows(
        salted_join(left_df, right_df, ["key"]).collect(), expected_df.collect()
    )
    deduplicated_df = salted_join(left_df, right_df, ["key"], copies_matter=False)
    assert set(deduplicated_df.collect()) == set(expected_df.collect())


def test_chained_calculations_match_standard_window_functions(facts):
    window = Window.partitionBy("key").orderBy("at")
    value = F.col("value")
    expected_df = (
        facts.withColumn("row_no", F.row_number().over(window))
        .withColumn("back", F.lag(value, 3).over(window))
        .withColumn("ahead", F.lead(value, 2).over(window))
        .where("at % 4 > 0")
        .withColumn("total", F.sum("at").over(rows_so_far(window)))
        .withColumn("most", F.max(value).over(earlier_rows(window)))
        .withColumn("least", F.min(value).over(earlier_rows(window)))
    )
    actual = (
        with_row_numbers(split_hot_groups(facts, ["key"]), ["at"])
        .with_neighbours("value", back=-3, ahead=2)
        .where("at % 4 > 0")
        .running_sum(F.col("at"), "total")
        .max_before(value, "most")
        .min_before(value, "least")
    )
    assert_same_rows(
        actual.rows().select(expected_df.columns).collect(), expected_df.collect()
    )


def test_sliding_window_rejects_filtered_series(facts):
    with pytest.raises(ValueError, match="every row"):
        with_row_numbers(split_hot_groups(facts, ["key"]), ["at"]).where(
            "at > 3"
        ).with_neighbours("at", back=-1)


def test_duplicates_get_distinct_row_numbers_without_partition_skew(flood):
    numbered_df = (
        with_row_numbers(split_hot_groups(flood, ["key"]), ["at"])
        .with_neighbours("row_no", back=-1)
        .rows()
    )
    assert values(numbered_df.where("key = 0"), "back") == [None, *range(1, 20_000)]
    assert largest_partition_share(numbered_df) < 0.15


def test_adaptive_execution_does_not_coalesce_hot_group_partitions(spark):
    session = spark.newSession()
    session.conf.set(HOT_ROWS_SETTING, "1000")
    single_key_df = session.range(8000, numPartitions=8).selectExpr(
        "id div 8000 AS key", "id"
    )
    series = with_row_numbers(split_hot_groups(single_key_df, ["key"]), ["id"])
    assert (
        largest_partition_share(series.running_sum(F.col("id"), "total").rows()) < 0.2
    )
    assert largest_partition_share(series.with_neighbours("id", back=-1).rows()) < 0.3


def test_hot_series_is_recomputed_consistently_after_executor_loss(flood):
    totals_df = (
        with_row_numbers(split_hot_groups(flood, ["key"]), ["at"])
        .running_sum(F.lit(2), "total")
        .rows()
    )
    counts_df = totals_df.agg(
        F.count("*"), F.count_if(F.col("total") == 2 * F.col("row_no"))
    )
    for _ in range(2):
        assert counts_df.collect() == [(60_000, 60_000)]
        simulate_executor_loss(flood.sparkSession)


def test_standard_window_puts_duplicates_in_one_partition(flood):
    numbered_df = flood.withColumn(
        "n", F.row_number().over(Window.partitionBy("key").orderBy("at"))
    )
    assert largest_partition_share(numbered_df) > 1 / 3


def test_lookup_join_distributes_hot_key_across_partitions(flood):
    lookup_df = flood.groupBy("key").count()
    assert (
        largest_partition_share(lookup_join(flood, lookup_df, ["key"], "inner")) < 0.15
    )


def test_salted_join_distributes_hot_key_matches_across_partitions(flood):
    skewed_df = flood.sparkSession.range(6000).selectExpr(
        "if(id < 800, 0, id) AS key", "id"
    )
    assert (
        largest_partition_share(
            salted_join(skewed_df, skewed_df.toDF("key", "other"), ["key"])
        )
        < 0.3
    )


def test_sort_evenly_distributes_ties_and_preserves_order(flood):
    sorted_df = sort_evenly(flood, ["at"])
    sort_keys = sorted_df.toArrow()["at"].to_pylist()
    assert sort_keys == sorted(sort_keys)
    assert largest_partition_share(sorted_df) < 0.2
