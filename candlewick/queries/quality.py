"""Row counts and data quality reports for the input tables."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import quality
from candlewick.operators.columns import union_with_label
from candlewick.prices import audits, tickers
from candlewick.prices.closes import daily_closes
from candlewick.queries.research import DAILY_CLOSES_SQL
from candlewick.queries.sessions import SESSION_TABLES
from candlewick.queries.sql_parts import MEASURE_LIST, TICKER_MENTIONS_SQL
from candlewick.queries.trial import RUN_DATE
from candlewick.schemas import INPUTS
from candlewick.sources.inputs import Inputs
from candlewick.sources.scratch import materialize

log = logging.getLogger(__name__)

NOT_NULL_TABLES = ("raw_prices", "price_batches", *SESSION_TABLES)
UNIQUE_COLUMNS = {"user_session_channel": "sessionid", "price_history": "scd_id"}
LAST_LOADED_RUN = date(2025, 6, 25)


def raw_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the two raw session tables."""
    return quality.row_counts(
        {name: Inputs(spark, data_dir).read(name) for name in SESSION_TABLES}
    )


RAW_TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS n_rows FROM {table}"
    for table in SESSION_TABLES
)


def recent_row_count(
    spark: SparkSession, data_dir: str, today: date = RUN_DATE
) -> DataFrame:
    """Count the raw bars within the lookback window."""
    return audits.recent_row_count(Inputs(spark, data_dir).read("raw_prices"), today)


RECENT_ROW_COUNT_SQL = f"""
SELECT DATE '{RUN_DATE}' - 365 AS since_date, count(*) AS n_rows
FROM raw_prices WHERE price_date >= DATE '{RUN_DATE}' - 365"""


def not_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a not-null check on every column of the raw price, batch and session tables."""
    inputs = Inputs(spark, data_dir)
    checks = {
        name: quality.check_not_null(inputs.read(name)) for name in NOT_NULL_TABLES
    }
    return union_with_label(checks, "table_name")


NOT_NULL_REPORT_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
        count(*) - count({column}) AS failures,
        failures <> 0 AS should_warn, failures <> 0 AS should_error
    FROM {table}""" for table in NOT_NULL_TABLES for column in INPUTS[table].names)


def unique_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate session IDs and SCD IDs, and log each table's check result."""
    inputs = Inputs(spark, data_dir)
    duplicates_by_table = {
        table: quality.duplicate_values(inputs.read(table), column)
        for table, column in UNIQUE_COLUMNS.items()
    }
    duplicates = materialize(union_with_label(duplicates_by_table, "table_name"))
    checks = {
        table: quality.summarize_failures(
            duplicates.where(F.col("table_name") == table)
        )
        for table in duplicates_by_table
    }
    for result in union_with_label(checks, "table_name").collect():
        level = logging.ERROR if result.should_error else logging.INFO
        log.log(level, "%s has %d repeated values", result.table_name, result.failures)
    return duplicates


UNIQUE_VALUE_CHECK_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {column} AS unique_field, count(*) AS n_records
    FROM {table} GROUP BY {column} HAVING count({column}) > 1"""
    for table, column in UNIQUE_COLUMNS.items()
)


def price_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys in the raw table and in each pending batch."""
    inputs = Inputs(spark, data_dir)
    return audits.price_key_violations(
        inputs.read("raw_prices"), inputs.read("price_batches")
    )


PRICE_KEY_VIOLATIONS_SQL = f"""
SELECT source, run_date, symbol, price_date,
    if(symbol IS NULL OR price_date IS NULL, 'null_key', 'repeated_key') AS problem,
    count(*) AS n_records, count(DISTINCT [{MEASURE_LIST}]) AS n_variants
FROM (
    SELECT 'raw_prices' AS source, * FROM raw_prices
    UNION ALL BY NAME SELECT 'price_batches' AS source, * FROM price_batches)
GROUP BY ALL HAVING problem = 'null_key' OR n_records > 1"""


def bar_sanity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw bars with invalid values and the validation rules they violate."""
    return audits.implausible_bars(Inputs(spark, data_dir).read("raw_prices"))


BAR_SANITY_CHECK_SQL = """
SELECT symbol, price_date, rule, count(*) AS n_rows
FROM (
    SELECT *, 'missing_close' AS rule FROM raw_prices WHERE close IS NULL
    UNION ALL SELECT *, 'non_positive_price' FROM raw_prices
        WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR adj_close <= 0
    UNION ALL SELECT *, 'high_below_low' FROM raw_prices WHERE high < low
    UNION ALL SELECT *, 'outside_range' FROM raw_prices
        WHERE open > high OR close > high OR open < low OR close < low
    UNION ALL SELECT *, 'negative_volume' FROM raw_prices WHERE volume < 0)
GROUP BY ALL"""


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely data entry errors: closes at least 10x above or below both adjacent closes."""
    return audits.price_spikes(daily_closes(Inputs(spark, data_dir).read("raw_prices")))


PRICE_SPIKES_SQL = f"""
SELECT symbol, price_date, close,
    lag(close) OVER w AS close_before, lead(close) OVER w AS close_after, CASE
        WHEN close >= 10 * greatest(close_before, close_after) THEN 'up'
        WHEN close * 10 <= least(close_before, close_after) THEN 'down' END AS direction
FROM {DAILY_CLOSES_SQL} WINDOW w AS (PARTITION BY symbol ORDER BY price_date)
QUALIFY close_before > 0 AND close_after > 0 AND direction IS NOT NULL"""


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps, which make row-based moving averages span more days than intended."""
    return audits.price_gaps(Inputs(spark, data_dir).read("raw_prices"))


PRICE_GAPS_SQL = """
SELECT symbol, price_date + 1 AS gap_start,
    lead(price_date) OVER (PARTITION BY symbol ORDER BY price_date) - 1 AS gap_end,
    (gap_end - price_date)::INT AS n_days
FROM (SELECT upper(symbol) AS symbol, price_date FROM raw_prices WHERE close IS NOT NULL)
QUALIFY n_days > 0"""


def ticker_freshness(
    spark: SparkSession, data_dir: str, run_date: date = LAST_LOADED_RUN
) -> DataFrame:
    """Report data freshness per configured ticker to detect those that ingestion keeps skipping."""
    inputs = Inputs(spark, data_dir)
    return tickers.check_ticker_freshness(
        inputs.ticker_lists(), inputs.read("raw_prices"), run_date
    )


TICKER_FRESHNESS_SQL = f"""
SELECT t.symbol, max(price_date) AS last_date,
    count(DISTINCT price_date) FILTER (price_date >= DATE '{LAST_LOADED_RUN}' - 365) AS recent_days,
    CASE WHEN last_date IS NULL THEN 'never_loaded'
        WHEN last_date = DATE '{LAST_LOADED_RUN}' - 1 THEN 'fresh' ELSE 'stale' END AS status
FROM (SELECT DISTINCT symbol FROM {TICKER_MENTIONS_SQL}) t
LEFT JOIN raw_prices r ON upper(r.symbol) = t.symbol AND price_date < DATE '{LAST_LOADED_RUN}'
GROUP BY t.symbol"""
