"""Tests for the state persisted by the model, transform and daily jobs, including after failures."""

from datetime import timedelta

import pytest

from candlewick.operators.quality import DataQualityError
from candlewick.plans import daily, models, tables
from candlewick.plans.ingest import Feed
from candlewick.plans.load import upsert_bars
from candlewick.prices.mart import price_mart
from candlewick.queries.models import DAILY_PRICE_RUN_SQL
from candlewick.queries.trial import RUN_DATE, create_scratch_warehouse
from candlewick.schemas import BAR
from candlewick.sources.inputs import Inputs
from tests.compare import Result, assert_matches_sql, assert_same_rows, connect_duckdb
from tests.outages import SimulatedOutage, fail_after
from tests.reads import folders_read
from tests.rows import bar, batch_row, make_bars_from_closes, make_df, values

DAY_BEFORE = RUN_DATE - timedelta(days=1)


def test_staging_view_reflects_raw_table_without_rebuild(spark, warehouse):
    assert models.create_staging_view(warehouse).collect() == []
    upsert_bars(
        warehouse.table(tables.RAW_PRICES), make_df(spark, BAR, [bar("a", 0, 1)])
    )
    assert values(warehouse.view(tables.STAGING_VIEW), "symbol", "close") == [("A", 1)]


def test_data_quality_failure_keeps_new_models_and_blocks_snapshot(spark, warehouse):
    warehouse.table(tables.RAW_PRICES).replace(
        make_df(spark, BAR, [bar("A", 0, 1), bar(None, 0, 2)])
    )
    with pytest.raises(DataQualityError) as exc_info:
        models.transform(warehouse)
    assert exc_info.value.failures == 3
    assert warehouse.table(tables.MART).read().count() == 2
    assert not warehouse.table(tables.HISTORY).exists()


def test_incremental_refresh_matches_rebuild_without_rewriting_earlier_quarters(
    spark, warehouse
):
    raw = warehouse.table(tables.RAW_PRICES)
    mart = warehouse.table(tables.MART)
    raw.replace(
        make_bars_from_closes(spark, range(60), step=5).union(
            make_bars_from_closes(spark, range(60), "B", step=5)
        )
    )
    models.build_models(warehouse)
    first_quarter_files = mart.read(["20251"]).inputFiles()

    late_bar = make_df(spark, "price_batches", [batch_row(1, 300, "a", 101, 1000)])
    models.load_and_refresh_mart(warehouse, late_bar)
    assert_same_rows(mart.read().collect(), price_mart(raw.read()).collect())
    assert mart.read(["20251"]).inputFiles() == first_quarter_files


@pytest.mark.parametrize("step, quarters", [(1, 3), (30, 7)])
def test_incremental_refresh_reads_only_partitions_needed_for_averages(
    spark, warehouse, step, quarters
):
    raw = warehouse.table(tables.RAW_PRICES)
    mart = warehouse.table(tables.MART)
    raw.replace(make_bars_from_closes(spark, range(600 // step), step=step))
    mart.replace(price_mart(raw.read()))
    batch = make_df(spark, "price_batches", [batch_row(1, 601, "A", 600, 7)])
    with folders_read() as folders:
        models.load_and_refresh_mart(warehouse, batch)
    assert len({path.rpartition("=")[2] for path in folders}) == quarters
    assert_same_rows(mart.read().collect(), price_mart(raw.read()).collect())


def test_incremental_refresh_does_not_recompute_unaffected_symbols(spark, warehouse):
    mart = warehouse.table(tables.MART)
    warehouse.table(tables.RAW_PRICES).replace(make_bars_from_closes(spark, [1], "B"))
    mart.replace(price_mart(make_bars_from_closes(spark, [77], "B")))
    batch = make_df(spark, "price_batches", [batch_row(1, 9, "A", 0, 5)])
    models.load_and_refresh_mart(warehouse, batch)
    assert values(mart.read(), "symbol", "sma_5") == [("A", 5), ("B", 77)]


def test_daily_run_recovers_from_failure_at_each_step_and_is_idempotent(
    spark, small_data
):
    inputs = Inputs(spark, small_data)
    warehouse = create_scratch_warehouse(inputs, "raw_prices", "price_history")
    feed = Feed.landed(inputs)
    for step in ("ingest", "build_tested_models", "snapshot"):
        with fail_after(daily, step), pytest.raises(SimulatedOutage):
            daily.run_day(warehouse, feed, DAY_BEFORE)
        with pytest.raises(daily.RunOrderError, match="has to finish"):
            daily.run_day(warehouse, feed, RUN_DATE)

    for run_date in (DAY_BEFORE, RUN_DATE, RUN_DATE, DAY_BEFORE):
        daily.run_day(warehouse, feed, run_date)
    with pytest.raises(daily.RunOrderError, match="can't follow"):
        daily.run_day(warehouse, feed, DAY_BEFORE - timedelta(days=1))

    actual = Result.of(daily.mart_with_version_counts(warehouse))
    assert_matches_sql(actual, connect_duckdb(small_data), DAILY_PRICE_RUN_SQL)
