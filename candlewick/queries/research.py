"""Risk metrics, cross-symbol correlations and models based on daily closes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlewick.prices import closes, forecast, learning, pairs
from candlewick.queries.sql_parts import moving_average_sql, percent_change_sql
from candlewick.queries.trial import LEAD_SYMBOL
from candlewick.sources.inputs import Inputs

# Models evaluated out of sample are trained only on bars before this date.
TRAINING_CUTOFF = date(2025, 4, 1)

_BY_DATE_SQL = "w AS (PARTITION BY symbol ORDER BY price_date)"

DAILY_CLOSES_SQL = """(
    SELECT upper(symbol) AS symbol, price_date, max(r.close) AS close, max(r.close)::DOUBLE AS price
    FROM raw_prices r WHERE r.close > 0 GROUP BY ALL)"""

OVERNIGHT_RETURNS_SQL = f"""(
    SELECT b.symbol, b.price_date, ln(b.price / a.price) AS r
    FROM {DAILY_CLOSES_SQL} a JOIN {DAILY_CLOSES_SQL} b
        ON a.symbol = b.symbol AND a.price_date + 1 = b.price_date)"""

RETURN_EXAMPLES_SQL = f"""(
    SELECT symbol, price_date, ln(price / lag(price, 5) OVER w) AS momentum,
        ln(avg(price) OVER (w ROWS 4 PRECEDING) / avg(price) OVER (w ROWS 19 PRECEDING)) AS trend,
        ln(lead(price) OVER w / price) AS target, (lead(close) OVER w > close)::INT AS went_up,
        lead(price_date) OVER w AS next_date
    FROM {DAILY_CLOSES_SQL} WINDOW {_BY_DATE_SQL}
    QUALIFY momentum IS NOT NULL AND next_date IS NOT NULL)"""


def calendar_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages and momentum over calendar days rather than rows."""
    return closes.calendar_indicators(_load_daily_closes(spark, data_dir))


CALENDAR_INDICATORS_SQL = f"""
WITH days AS (
    SELECT symbol,
        unnest(generate_series(min(price_date), max(price_date), INTERVAL 1 DAY))::DATE AS day
    FROM {DAILY_CLOSES_SQL} GROUP BY symbol),
filled AS (
    SELECT d.symbol, day AS price_date, close, day <> c.price_date AS carried
    FROM days d ASOF JOIN {DAILY_CLOSES_SQL} c ON d.symbol = c.symbol AND day >= c.price_date)
SELECT *, {moving_average_sql(5)} AS sma_5d, {moving_average_sql(20)} AS sma_20d, {moving_average_sql(50)} AS sma_50d,
    {percent_change_sql("lag(close, 5) OVER w", "close")} AS momentum_5d_pct
FROM filled WINDOW {_BY_DATE_SQL}"""


def volatility_and_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log return, 20-row rolling volatility and drawdown for each daily close."""
    return closes.volatility_and_drawdown(_load_daily_closes(spark, data_dir))


VOLATILITY_AND_DRAWDOWN_SQL = f"""
SELECT symbol, price_date, log_return,
    stddev_samp(log_return) OVER (w ROWS 19 PRECEDING) AS volatility_20,
    {percent_change_sql("max(close) OVER w", "close")} AS drawdown_pct
FROM (
    SELECT *, ln(price / lag(price) OVER w) AS log_return
    FROM {DAILY_CLOSES_SQL} WINDOW {_BY_DATE_SQL})
WINDOW {_BY_DATE_SQL}"""


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages with spans of 5, 20 and 50 rows."""
    return closes.exponential_averages(_load_daily_closes(spark, data_dir))


EXPONENTIAL_AVERAGES_SQL = f"""
SELECT symbol, price_date, close,
    list_reduce(so_far, lambda ema, x: ema + 2 / 6 * (x - ema)) AS ema_5,
    list_reduce(so_far, lambda ema, x: ema + 2 / 21 * (x - ema)) AS ema_20,
    list_reduce(so_far, lambda ema, x: ema + 2 / 51 * (x - ema)) AS ema_50
FROM (SELECT *, list(price) OVER w AS so_far FROM {DAILY_CLOSES_SQL} WINDOW {_BY_DATE_SQL})"""


def lead_symbol_beta(
    spark: SparkSession, data_dir: str, leader: str = LEAD_SYMBOL
) -> DataFrame:
    """Compute each symbol's beta and correlation against the benchmark symbol ``leader``."""
    return closes.leader_betas(_load_daily_closes(spark, data_dir), leader)


LEAD_SYMBOL_BETA_SQL = f"""
SELECT a.symbol, count(*) AS n_days,
    CASE WHEN count(DISTINCT b.r) > 1 THEN regr_slope(a.r, b.r) END AS beta,
    CASE WHEN count(DISTINCT a.r) > 1 AND count(DISTINCT b.r) > 1 THEN corr(a.r, b.r) END
        AS correlation
FROM {OVERNIGHT_RETURNS_SQL} a JOIN {OVERNIGHT_RETURNS_SQL} b USING (price_date)
WHERE b.symbol = '{LEAD_SYMBOL}' GROUP BY a.symbol HAVING n_days >= 2"""


def correlated_symbol_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbol pairs with highly correlated daily returns."""
    return pairs.find_correlated_pairs(
        closes.overnight_returns(_load_daily_closes(spark, data_dir))
    )


ALL_CORRELATED_PAIRS_SQL = f"""
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_days, corr(a.r, b.r) AS correlation
FROM {OVERNIGHT_RETURNS_SQL} a JOIN {OVERNIGHT_RETURNS_SQL} b USING (price_date)
WHERE a.symbol < b.symbol GROUP BY ALL
HAVING n_days >= 50 AND correlation >= 0.9 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)"""


def next_return_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression per symbol to predict the next return from momentum and trend."""
    return learning.fit_return_regressions(_load_daily_closes(spark, data_dir))


def price_direction_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that the next close is higher for each holdout bar."""
    return learning.predict_price_direction(_load_daily_closes(spark, data_dir), cutoff)


def symbol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols by mean absolute return, share of up days and price level."""
    return learning.cluster_symbols(_load_daily_closes(spark, data_dir))


SYMBOL_TRAITS_SQL = f"""
SELECT symbol, avg(abs(r)) AS mean_move, avg((r > 0)::INT) AS up_share, avg(ln(price)) AS log_level
FROM (SELECT *, ln(price / lag(price) OVER w) AS r FROM {DAILY_CLOSES_SQL} WINDOW {_BY_DATE_SQL})
GROUP BY symbol HAVING count(r) >= 20"""


def close_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast closes per symbol for seven days after the latest raw bar, with 90% intervals."""
    return forecast.forecast_closes(_load_daily_closes(spark, data_dir))


def close_forecast_backtest(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Backtest the forecast on holdout bars and report interval coverage and forecast error."""
    return forecast.backtest_forecast(_load_daily_closes(spark, data_dir), cutoff)


def _load_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return closes.daily_closes(Inputs(spark, data_dir).read("raw_prices"))
