"""Tests that the mart is written in sorted order and daily writes avoid recomputation."""

from candlewick.operators import ordered
from candlewick.plans import models, tables
from candlewick.plans.ingest import Feed, ingest
from candlewick.prices.mart import price_mart
from candlewick.schemas import BAR, BAR_KEY
from candlewick.sources.inputs import create_ticker_list
from candlewick.sources.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.rows import bar, batch_row, day, make_df, hour, values
from tests.writes import plans_written, read_rows_by_file

BARS = [
    bar(symbol, day_num, day_num) for day_num in range(200, 0, -1) for symbol in "CAB"
]


def test_ingest_deduplicates_feed_rows_only_once(spark, warehouse):
    download = (1, "A", day(9), hour(0), None, None, ["Open", "High", "Low", "Close"])
    feed_rows = [(1, line_no, str(day(3)), [str(line_no)] * 4) for line_no in (2, 1)]
    downloads_df = make_df(spark, "feed_downloads", [download])
    tickers = create_ticker_list(spark, "A")
    with plans_written() as plans:
        ingest(
            warehouse,
            Feed(downloads_df, make_df(spark, "feed_rows", feed_rows), tickers),
            day(9),
        )
    assert not any("max_by" in plan for plan in plans.values())
    assert values(warehouse.table(tables.RAW_PRICES).read(), "close") == [2]


def test_mart_is_globally_sorted_without_range_partition_sampling(either_spark):
    warehouse = Warehouse.scratch(either_spark)
    warehouse.table(tables.RAW_PRICES).replace(
        make_df(either_spark, BAR, [*BARS, bar("A", None)])
    )
    with plans_written() as plans:
        models.build_models(warehouse)
    (plan,) = (plan for path, plan in plans.items() if tables.MART.name in path)
    assert "rangepartitioning" not in plan
    rows_by_file = read_rows_by_file(
        warehouse.table(tables.MART).read(), "price_date", "symbol"
    )
    dated_rows = [
        (day(day_num), symbol) for day_num in range(1, 201) for symbol in "ABC"
    ]
    assert [row for rows in rows_by_file for row in rows] == [(None, "A"), *dated_rows]


def test_refresh_unpacks_merged_bars_only_after_sort(spark, warehouse):
    raw = warehouse.table(tables.RAW_PRICES)
    mart = warehouse.table(tables.MART)
    raw.replace(make_df(spark, BAR, BARS))
    mart.replace(price_mart(raw.read()))
    revision_df = make_df(spark, "price_batches", [batch_row(1, 201, "A", 100, 7)])
    with plans_written() as plans:
        models.load_and_refresh_mart(warehouse, revision_df)
    (plan,) = (plan for plan in plans.values() if "rangepartitioning" in plan)
    post_sort_plan, pre_sort_plan = plan.split("rangepartitioning")
    assert ".close AS" in post_sort_plan and ".close AS" not in pre_sort_plan
    assert all(rows == sorted(rows) for rows in read_rows_by_file(raw.read(), *BAR_KEY))
    assert_same_rows(mart.read().collect(), price_mart(raw.read()).collect())


def test_sort_by_group_counts_splits_skewed_group_across_partitions(skewed_spark):
    df = skewed_spark.range(1000).selectExpr("id div 990 AS day", "-id AS n")
    partitions = ordered.sort_by_group_counts(df, ["day"], ["n"]).rdd.glom().collect()
    assert [row for partition in partitions for row in partition] == sorted(
        df.collect()
    )
    assert max(map(len, partitions)) < 500


def test_sort_by_group_counts_sorts_when_group_limit_is_exceeded(
    skewed_spark, monkeypatch
):
    monkeypatch.setattr(ordered, "_MAX_COUNTED_GROUPS", 50)
    df = skewed_spark.range(1000).selectExpr("id % 500 AS day", "-id AS n")
    assert ordered.sort_by_group_counts(df, ["day"], ["n"]).collect() == sorted(
        df.collect()
    )
