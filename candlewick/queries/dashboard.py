"""Queries for charts, screeners and signal analysis on the price mart."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators.ordered import Series
from candlewick.plans import serving, tables
from candlewick.prices import bars, dashboard, signals
from candlewick.prices.mart import price_mart, build_price_series
from candlewick.prices.tickers import get_listed_symbols
from candlewick.queries.sql_parts import (
    MEASURES_DESC_SQL,
    MART_LIST,
    TICKER_MENTIONS_SQL,
    percent_change_sql,
    series_sql,
)
from candlewick.queries.trial import LEAD_SYMBOL
from candlewick.sources.inputs import Inputs

CHART_START = date(2025, 1, 1)
CHART_END = date(2025, 3, 31)

_BY_ROW_SQL = "w AS (PARTITION BY symbol ORDER BY row_no)"
_CLOSING_ROWS_SQL = f"""(
    FROM {series_sql()} QUALIFY row_no = max(row_no) OVER (PARTITION BY symbol, price_date))"""
_FLAG_RUNS_SQL = f"""(
    SELECT *, max(row_no) OVER (PARTITION BY symbol) AS last_no,
        row_no - row_number() OVER (PARTITION BY symbol, bull_signal_cross ORDER BY row_no) AS run
    FROM {series_sql()})"""


def dashboard_series(
    spark: SparkSession,
    data_dir: str,
    tickers: str | None = None,
    start: date | None = CHART_START,
    end: date | None = CHART_END,
) -> DataFrame:
    """Return the data points for the price, momentum and signal charts.

    ``tickers`` is a comma-separated list and defaults to all configured tickers.
    """
    inputs = Inputs(spark, data_dir)
    # Indicators need each symbol's earlier rows, so only the start date filter can't be pushed down.
    raw_prices = dashboard.filter_prices(inputs.read("raw_prices"), end=end)
    mart = price_mart(raw_prices, get_listed_symbols(inputs.ticker_lists(tickers)))
    return dashboard.chart_series(mart, start=start)


DASHBOARD_SERIES_SQL = f"""
SELECT symbol, price_date,
    unnest(['price', 'price', 'price', 'price', 'momentum', 'signal']) AS chart,
    unnest(['close', 'sma_5', 'sma_20', 'sma_50', 'momentum_5d_pct', 'bull_signal_cross'])
        AS series,
    unnest([close::DOUBLE, sma_5, sma_20, sma_50, momentum_5d_pct, bull_signal_cross]) AS value
FROM {series_sql()}
WHERE price_date BETWEEN DATE '{CHART_START}' AND DATE '{CHART_END}'
    AND symbol IN (SELECT symbol FROM {TICKER_MENTIONS_SQL})"""


def symbol_trend(
    spark: SparkSession, data_dir: str, symbol: str = LEAD_SYMBOL
) -> DataFrame:
    """Return all mart rows for a symbol, newest first, using the stored mart if available."""
    inputs = Inputs(spark, data_dir)
    if inputs.keeps(tables.MART.name):
        return serving.trend(inputs, symbol)
    return dashboard.symbol_trend(inputs.read("raw_prices"), symbol)


SYMBOL_TREND_SQL = f"""
SELECT row_number() OVER (ORDER BY s.row_no DESC) AS row_no, {MART_LIST}
FROM {series_sql()} s WHERE symbol = '{LEAD_SYMBOL}' ORDER BY 1"""


def raw_vs_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw close with its 20-row moving average and momentum, newest first.

    Uses the stored features table if available.
    """
    inputs = Inputs(spark, data_dir)
    if inputs.keeps(tables.FEATURES.name):
        comparison = serving.raw_against_features(inputs)
    else:
        comparison = dashboard.compare_raw_to_features(inputs.read("raw_prices"))
    return comparison.select(
        "symbol", "price_date", "raw_close", "sma_20", "momentum_5d_pct"
    )


RAW_VS_FEATURES_SQL = f"""
SELECT symbol, price_date, r.close AS raw_close, sma_20, momentum_5d_pct
FROM raw_prices r JOIN {series_sql()} USING (symbol, price_date) ORDER BY price_date DESC"""


def top_momentum_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten symbols by momentum for each day."""
    return dashboard.rank_top_momentum(_load_price_series(spark, data_dir))


TOP_MOMENTUM_DAILY_SQL = f"""
SELECT price_date, (row_number() OVER strongest)::INT AS place, symbol, close, momentum_5d_pct
FROM {_CLOSING_ROWS_SQL} WHERE momentum_5d_pct IS NOT NULL
WINDOW strongest AS (PARTITION BY price_date ORDER BY round(momentum_5d_pct, 6) DESC, symbol)
QUALIFY place <= 10"""


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of symbols that are bullish, above their 50-row average, or rising."""
    return dashboard.compute_market_breadth(_load_price_series(spark, data_dir))


MARKET_BREADTH_SQL = f"""
SELECT price_date, count(*) AS n_symbols, count(*) FILTER (bull_signal_cross = 1) AS n_bullish,
    count(*) FILTER (close > sma_50) AS n_above_sma_50,
    count(*) FILTER (momentum_5d_pct > 0) AS n_rising, n_bullish / n_symbols AS bullish_share
FROM {_CLOSING_ROWS_SQL} GROUP BY price_date"""


def approx_momentum_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily percentile bands for the momentum chart."""
    return dashboard.compute_momentum_bands(_load_price_series(spark, data_dir).rows())


SORTED_MOMENTUM_SQL = f"""
SELECT price_date, list_sort(list(momentum_5d_pct)) FROM {series_sql()}
WHERE momentum_5d_pct IS NOT NULL GROUP BY price_date"""


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample prices to weekly and monthly bars for charts over long date ranges."""
    return bars.period_bars(Inputs(spark, data_dir).read("raw_prices"))


PERIOD_BARS_SQL = f"""
WITH days AS (
    FROM (SELECT * REPLACE (upper(symbol) AS symbol) FROM raw_prices)
    QUALIFY row_number() OVER (PARTITION BY symbol, price_date
        ORDER BY ingested_at DESC NULLS LAST, {MEASURES_DESC_SQL}) = 1)
SELECT symbol, grain, date_trunc(grain, price_date)::DATE AS period_start,
    arg_min(open, price_date) AS open, max(high) AS high, min(low) AS low,
    arg_max(close, price_date) AS close, sum(volume) AS volume, count(*) AS n_days
FROM (SELECT *, unnest(['week', 'month']) AS grain FROM days) GROUP BY ALL"""


def latest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest indicators, signal and signal start date for screening."""
    return signals.latest_signals(_load_price_series(spark, data_dir))


LATEST_SIGNALS_SQL = f"""
SELECT {MART_LIST}, min(price_date) OVER w AS signal_since, count(*) OVER w AS signal_rows
FROM {_FLAG_RUNS_SQL} WINDOW w AS (PARTITION BY symbol, bull_signal_cross, run)
QUALIFY row_no = last_no"""


def signal_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars where the fast moving average starts or stops exceeding the slow one."""
    return signals.find_signal_crossings(_load_price_series(spark, data_dir))


SIGNAL_CROSSINGS_SQL = f"""
SELECT symbol, (row_number() OVER w)::INT AS crossing_no, price_date,
    if(bull_signal_cross = 1, 'up', 'down') AS direction, close, sma_5, sma_20
FROM (
    FROM {series_sql()} WINDOW {_BY_ROW_SQL}
    QUALIFY bull_signal_cross <> lag(bull_signal_cross) OVER w)
WINDOW {_BY_ROW_SQL}"""


def bullish_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's bullish streaks with their length and price change."""
    return signals.find_bullish_streaks(_load_price_series(spark, data_dir))


BULLISH_STREAKS_SQL = f"""
SELECT symbol, (row_number() OVER (PARTITION BY symbol ORDER BY run))::INT AS streak_no,
    min(price_date) AS start_date, max(price_date) AS end_date, count(*) AS n_rows,
    {percent_change_sql("first(close ORDER BY row_no)", "last(close ORDER BY row_no)")} AS change_pct,
    bool_or(row_no = last_no) AS ongoing
FROM {_FLAG_RUNS_SQL} WHERE bull_signal_cross = 1 GROUP BY symbol, run"""


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forward returns after bullish and non-bullish bars by month."""
    return signals.compute_forward_returns(_load_price_series(spark, data_dir))


SIGNAL_FORWARD_RETURNS_SQL = f"""
SELECT date_trunc('month', price_date)::DATE AS month, bull_signal_cross, count(*) AS n_rows,
    count(*) FILTER (later > close) AS n_gains,
    avg({percent_change_sql("close", "later")}) AS mean_return_pct
FROM (SELECT *, lead(close, 5) OVER w AS later FROM {series_sql()} WINDOW {_BY_ROW_SQL})
WHERE close > 0 AND later > 0 GROUP BY ALL"""


def signal_strategy_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each symbol's buy-and-hold growth with holding only after bullish bars."""
    return signals.compute_strategy_returns(_load_price_series(spark, data_dir))


SIGNAL_STRATEGY_RETURNS_SQL = f"""
SELECT symbol, count(*) AS n_steps, count(*) FILTER (held) AS n_held,
    product(factor) AS hold_growth, product(if(held, factor, 1)) AS signal_growth
FROM (
    SELECT symbol, close::DOUBLE / lag(close::DOUBLE) OVER w AS factor,
        lag(bull_signal_cross) OVER w = 1 AS held
    FROM {series_sql()} WHERE close > 0 WINDOW {_BY_ROW_SQL})
WHERE factor IS NOT NULL GROUP BY symbol"""


def _load_price_series(spark: SparkSession, data_dir: str) -> Series:
    return build_price_series(Inputs(spark, data_dir).read("raw_prices"))
