"""Tests for physical plan properties that the jobs rely on at scale."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from candlewick.history.audits import prices_as_of
from candlewick.history.versions import backfill_versions, take_snapshot
from candlewick.operators.columns import empty_frame
from candlewick.operators.merge import upsert
from candlewick.operators.quality import check_not_null
from candlewick.plans.tables import MART, PRICE_TIMELINE
from candlewick.prices.audits import recent_row_count
from candlewick.prices.dashboard import (
    compare_raw_to_features,
    symbol_trend,
    rank_top_momentum,
)
from candlewick.prices.mart import get_latest_mart_rows, price_mart, build_price_series
from candlewick.prices.signals import find_bullish_streaks
from candlewick.queries import dashboard
from candlewick.schemas import BAR_KEY
from candlewick.sessions.summary import summarize_sessions
from candlewick.sources.feed import build_value_report
from candlewick.sources.inputs import Inputs
from candlewick.sources.price_files import parse_price_files
from tests.rows import day, hour


@pytest.fixture(scope="module")
def read(spark, small_data):
    """Return an input table reader whose session has automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return Inputs(session, small_data).read


def get_plan(df) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def count_plan_nodes(df, *node_names: str) -> list[int]:
    return [len(re.findall(rf"- {name} ", get_plan(df))) for name in node_names]


def test_mart_reads_three_columns_with_one_shuffle_sort_and_window(read):
    mart_df = price_mart(read("raw_prices"))
    assert count_plan_nodes(mart_df, "Exchange", "Sort", "Window") == [1, 1, 1]
    assert (
        "ReadSchema: struct<symbol:string,price_date:date,close:decimal(38,8)>"
        in get_plan(mart_df)
    )


def test_row_numbers_and_indicators_share_one_sort_and_window(read):
    assert count_plan_nodes(
        build_price_series(read("raw_prices")).rows(), "Sort", "Window"
    ) == [1, 1]


def test_chained_series_calculations_reuse_partitioning(read):
    assert count_plan_nodes(
        find_bullish_streaks(build_price_series(read("raw_prices"))), "Exchange"
    ) == [1]


def test_session_summary_shuffles_each_input_once(read):
    summary_df = summarize_sessions(
        read("user_session_channel"), read("session_timestamp")
    )
    assert count_plan_nodes(summary_df, "Exchange") == [2]


def test_upsert_shuffles_each_side_once_and_preaggregates_batch(read):
    merged_df = upsert(read("raw_prices"), read("price_batches"), BAR_KEY, "row_id")
    assert count_plan_nodes(merged_df, "Exchange", "FileScan") == [2, 2]
    assert re.search(r"Exchange .*\n.*partial_max_by", get_plan(merged_df))


def test_snapshot_shuffles_each_input_once(read):
    snapshot_df = take_snapshot(read("price_history"), read("raw_prices"), generation=0)
    assert count_plan_nodes(snapshot_df, "Exchange", "SortMergeJoin") == [2, 1]


def test_raw_to_features_comparison_reuses_series_shuffle(read):
    assert count_plan_nodes(
        compare_raw_to_features(read("raw_prices")), "Exchange", "FileScan"
    ) == [2, 1]


def test_symbol_trend_uses_materialized_rows(read):
    assert "raw_prices" not in get_plan(symbol_trend(read("raw_prices"), "A"))


def test_warehouse_symbol_trend_uses_filtered_mart_scan(spark, read, warehouse):
    warehouse.table(MART).replace(price_mart(read("raw_prices")))
    trend_df = dashboard.symbol_trend(spark, warehouse.root, "A")
    assert "EqualTo(symbol,A)" in get_plan(trend_df) and "avg" not in get_plan(trend_df)
    assert count_plan_nodes(trend_df, "FileScan") == [1]


def test_window_group_limits_apply_before_shuffle(read):
    raw_df = read("raw_prices")
    for limited_df in (
        get_latest_mart_rows(raw_df),
        rank_top_momentum(build_price_series(raw_df)),
    ):
        assert re.search(
            r"Exchange .*\n.*WindowGroupLimit .* Partial", get_plan(limited_df)
        )


def test_date_and_timestamp_filters_are_pushed_down(read):
    recent_df = recent_row_count(read("raw_prices"), day(365))
    assert "GreaterThanOrEqual(price_date,2025-01-01)" in get_plan(recent_df)
    assert "LessThanOrEqual(valid_from," in get_plan(
        prices_as_of(read("price_history"), hour(0))
    )


def test_backfill_into_empty_timeline_skips_join(read):
    batches_df = read("price_batches")
    timeline_df = empty_frame(batches_df.sparkSession, PRICE_TIMELINE.schema)
    assert count_plan_nodes(
        backfill_versions(timeline_df, batches_df), "Exchange", "FileScan"
    ) == [1, 1]


def test_all_columns_are_checked_in_one_scan(read):
    assert count_plan_nodes(check_not_null(read("raw_prices")), "FileScan") == [1]


def test_daily_pipeline_avoids_python_udfs_and_cross_joins(read):
    steps = [
        build_value_report(read("feed_downloads"), read("feed_rows")),
        parse_price_files(read("price_files")),
        price_mart(read("raw_prices")),
        take_snapshot(read("price_history"), read("raw_prices"), generation=0),
    ]
    for step in steps:
        assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", get_plan(step))
