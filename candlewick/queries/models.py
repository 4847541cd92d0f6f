"""Queries that build, test and refresh the price models, standalone or in the daily run."""

import logging
from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators.columns import conform_to_schema, union_with_label
from candlewick.operators.quality import DataQualityError, require_checks_passed
from candlewick.plans import daily, models, serving, tables
from candlewick.plans.ingest import Feed
from candlewick.plans.load import load_batches, summarize_runs, runs_in_order
from candlewick.queries.history import snapshot_sql
from candlewick.queries.ingest import ingested_sql
from candlewick.queries.sql_parts import (
    MART_LIST,
    MEASURE_LIST,
    MERGED_BATCHES_SQL,
    series_sql,
)
from candlewick.queries.trial import LEAD_SYMBOL, RUN_DATE, create_scratch_warehouse
from candlewick.runtime import run_concurrently
from candlewick.schemas import MART, MEASURE, schema
from candlewick.sources.inputs import Inputs
from candlewick.sources.scratch import materialize

log = logging.getLogger(__name__)

# The raw table, and the pending batches treated as if loaded without validation.
MODEL_SOURCES = ("raw_prices", "price_batches")


def stage_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view: raw bars with uppercase symbols and typed measures."""
    return models.create_staging_view(
        create_scratch_warehouse(Inputs(spark, data_dir), raw="raw_prices")
    )


STAGE_PRICES_SQL = (
    f"SELECT upper(symbol) AS symbol, price_date, {MEASURE_LIST} FROM raw_prices"
)


def price_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full build and return the mart: moving averages, momentum and the bullish flag."""
    warehouse = create_scratch_warehouse(Inputs(spark, data_dir), raw="raw_prices")
    models.build_models(warehouse)
    return warehouse.table(tables.MART).read()


PRICE_MART_SQL = f"SELECT {MART_LIST} FROM {series_sql()}"


def mart_preview(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """Build the mart and return a few arbitrary rows for manual inspection."""
    return price_mart(spark, data_dir).limit(rows)


def check_price_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models from each source and return the six not-null check results per source."""

    def build_and_check(source: str) -> DataFrame:
        warehouse = create_scratch_warehouse(Inputs(spark, data_dir), raw=source)
        models.build_models(warehouse)
        checks = materialize(models.model_checks(warehouse))
        try:
            require_checks_passed(checks)
        except DataQualityError as error:
            log.error("the models of %s fail: %s", source, error)
        else:
            log.info("the models of %s pass", source)
        return checks

    return _union_source_reports(spark, build_and_check)


CHECK_PRICE_MODELS_SQL = " UNION ALL ".join(f"""
    SELECT '{source}' AS source, unnest(['staging', 'features', 'mart']) AS model,
        '{column}' AS column_name, count(*) - count({column}) AS failures,
        failures <> 0 AS should_warn, failures <> 0 AS should_error
    FROM {source}""" for source in MODEL_SOURCES for column in ("symbol", "price_date"))


def build_test_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the transform job's output per source. The job snapshots only if all tests pass."""

    def run_transform(source: str) -> DataFrame:
        warehouse = create_scratch_warehouse(
            Inputs(spark, data_dir), raw=source, history="price_history"
        )
        try:
            models.transform(warehouse)
        except DataQualityError as error:
            log.error(
                "the transform of %s stopped before its snapshot: %s", source, error
            )
            return models.transform_report(warehouse, error.failures)
        return models.transform_report(warehouse, 0)

    return _union_source_reports(spark, run_transform)


BUILD_TEST_SNAPSHOT_SQL = " UNION ALL ".join(f"""(
    WITH built AS (
        SELECT count(*) AS mart_rows, count(*) FILTER (bull_signal_cross = 1) AS bullish_rows,
            3 * ((count(symbol) < count(*))::INT + (count(price_date) < count(*))::INT)
                AS failed_tests,
            failed_tests = 0 AS snapshot_taken
        FROM {series_sql(source)}),
    kept AS (
        FROM {snapshot_sql("price_history", source)} WHERE (SELECT snapshot_taken FROM built)
        UNION ALL FROM price_history WHERE NOT (SELECT snapshot_taken FROM built))
    SELECT '{source}' AS source, *, (SELECT count(*) FROM kept) AS history_rows,
        (SELECT count(*) FROM kept WHERE valid_to IS NULL) AS open_versions
    FROM built)""" for source in MODEL_SOURCES)


def incremental_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load batches in run order, refreshing the mart after each run, and return the mart."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs, raw="raw_prices")
    models.build_models(warehouse)
    batches = inputs.read("price_batches")
    run_summaries = summarize_runs(batches)
    for run_date, batch in runs_in_order(batches, run_summaries.keys()):
        models.load_and_refresh_mart(warehouse, batch, run_summaries[run_date])
    return warehouse.table(tables.MART).read()


INCREMENTAL_MART_REFRESH_SQL = (
    f"SELECT {MART_LIST} FROM {series_sql(MERGED_BATCHES_SQL)}"
)


def serve_stored_models(
    spark: SparkSession, data_dir: str, symbol: str = LEAD_SYMBOL
) -> DataFrame:
    """Serve the trend and raw-versus-features queries after a load but before the next build."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs, raw="raw_prices")
    models.build_models(warehouse)
    load_batches(warehouse, inputs.read("price_batches"))

    warehouse_inputs = Inputs(spark, warehouse.root)
    output_schema = schema(schema(MART[:2], raw_close=MEASURE), MART[2:])
    results = {
        "trend": conform_to_schema(
            serving.trend(warehouse_inputs, symbol), output_schema
        ),
        "compare": conform_to_schema(
            serving.raw_against_features(warehouse_inputs), output_schema
        ),
    }
    return union_with_label(results, "request")


SERVE_STORED_MODELS_SQL = f"""
WITH mart AS (SELECT {MART_LIST} FROM {series_sql()})
SELECT 'trend' AS request, symbol, price_date, NULL::DECIMAL(38, 8) AS raw_close,
    * EXCLUDE (symbol, price_date)
FROM mart WHERE symbol = '{LEAD_SYMBOL}'
UNION ALL
SELECT 'compare', symbol, price_date, raw.close, mart.close, sma_5, sma_20, sma_50,
    momentum_5d_pct, NULL
FROM {MERGED_BATCHES_SQL} raw JOIN mart USING (symbol, price_date)"""


def daily_price_run(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily job for two days through ``run_date``; return the mart with version counts."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(
        inputs, raw="raw_prices", history="price_history"
    )
    for day in (run_date - timedelta(days=1), run_date):
        daily.run_day(warehouse, Feed.landed(inputs), day)
    return daily.mart_with_version_counts(warehouse)


DAILY_PRICE_RUN_SQL = f"""
WITH first_raw AS {ingested_sql("raw_prices", RUN_DATE - timedelta(days=1))},
second_raw AS {ingested_sql("first_raw", RUN_DATE)},
first_history AS {snapshot_sql("price_history", "first_raw")},
counts AS (
    SELECT upper(symbol) AS symbol, price_date,
        count(*) AS n_versions, count(*) - count(valid_to) AS n_open
    FROM {snapshot_sql("first_history", "second_raw")} GROUP BY ALL)
SELECT {MART_LIST}, n_versions, n_open
FROM {series_sql("second_raw")} LEFT JOIN counts USING (symbol, price_date)"""


def _union_source_reports(
    spark: SparkSession, report_fn: Callable[[str], DataFrame]
) -> DataFrame:
    reports = run_concurrently(
        spark, *(partial(report_fn, source) for source in MODEL_SOURCES)
    )
    return union_with_label(dict(zip(MODEL_SOURCES, reports)), "source")
