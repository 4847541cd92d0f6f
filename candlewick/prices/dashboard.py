"""Queries for dashboard charts and screeners."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.merge import greatest_per_key
from candlewick.operators.ordered import Series, with_row_numbers, sort_evenly
from candlewick.operators.quantiles import approximate_percentiles
from candlewick.operators.skew import (
    salted_join,
    self_join_within_groups,
    split_hot_groups,
)
from candlewick.prices.mart import (
    build_feature_series,
    newest_first,
    build_price_series,
    select_staged_closes,
)
from candlewick.prices.tickers import select_symbols
from candlewick.schemas import BAR_KEY, FEATURES, MART, MEAN
from candlewick.sources.scratch import materialize

CHARTS = {
    "price": ("close", "sma_5", "sma_20", "sma_50"),
    "momentum": ("momentum_5d_pct",),
    "signal": ("bull_signal_cross",),
}


def filter_prices(
    prices: DataFrame,
    tickers: DataFrame | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Filter prices by optional ticker lists and inclusive date bounds."""
    if tickers is not None:
        prices = select_symbols(prices, tickers)
    if start is not None:
        prices = prices.where(F.col("price_date") >= start)
    if end is not None:
        prices = prices.where(F.col("price_date") <= end)
    return prices


def chart_series(
    mart: DataFrame,
    tickers: DataFrame | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Filter the mart and unpivot it to one row per bar and chart series, keeping null values."""
    points = [
        F.struct(
            F.lit(chart).alias("chart"),
            F.lit(name).alias("series"),
            F.col(name).cast("double").alias("value"),
        )
        for chart, names in CHARTS.items()
        for name in names
    ]
    return filter_prices(mart, tickers, start, end).select(
        *BAR_KEY, F.inline(F.array(*points))
    )


def symbol_trend(raw: DataFrame, symbol: str) -> DataFrame:
    """Compute all mart rows for one symbol, newest first, with ``row_no`` 1 for the newest."""
    bars = materialize(select_staged_closes(raw).where(F.col("symbol") == symbol))
    reverse_row_no = bars.agg(F.count("*")).scalar() + 1 - F.col("row_no")
    mart_rows = build_price_series(bars).rows()
    return mart_rows.select(reverse_row_no.alias("row_no"), *MART.names).orderBy(
        "row_no"
    )


def stored_trend(mart: DataFrame, symbol: str) -> DataFrame:
    """Like :func:`symbol_trend`, from a stored mart. Ties on date and close sort arbitrarily."""
    groups = split_hot_groups(mart.where(F.col("symbol") == symbol), ["symbol"])
    return (
        with_row_numbers(groups, newest_first())
        .rows()
        .select("row_no", *MART.names)
        .orderBy("row_no")
    )


def compare_raw_to_features(raw: DataFrame) -> DataFrame:
    """Join each ``raw_close`` to every feature row with the same key, newest first.

    The join is case-sensitive and feature symbols are upper-case, so other raw symbols don't match.
    """
    symbol = F.col("symbol")
    flagged = raw.select(
        *BAR_KEY, "close", (symbol == F.upper(symbol)).alias("is_upper")
    )
    staged = flagged.withColumn("symbol", F.upper(symbol))
    raw_close = F.when(F.col("is_upper"), F.struct(F.col("close").alias("raw_close")))
    joined = self_join_within_groups(
        build_feature_series(staged).groups(), BAR_KEY, raw_close, like=staged
    )
    return _sort_close_comparison(
        joined.withColumn("raw_close", F.col("partner.raw_close"))
    )


def compare_raw_to_stored(raw: DataFrame, features: DataFrame) -> DataFrame:
    """Like :func:`compare_raw_to_features` with stored features, which may lag behind ``raw``."""
    closes = raw.select(*BAR_KEY, F.col("close").alias("raw_close"))
    return _sort_close_comparison(salted_join(closes, features, BAR_KEY))


def rank_top_momentum(series: Series, top_n: int = 10) -> DataFrame:
    """Return each date's top symbols by momentum rounded to six decimals, breaking ties by symbol.

    Spark applies the rank limit before the shuffle, so no task receives all rows for a date.
    """
    rank_window = Window.partitionBy("price_date").orderBy(F.desc("strength"), "symbol")
    return (
        _get_last_daily_rows(series, "close", "momentum_5d_pct")
        .where("momentum_5d_pct IS NOT NULL")
        .withColumn("strength", F.round("momentum_5d_pct", 6))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select("price_date", "place", "symbol", "close", "momentum_5d_pct")
    )


def compute_market_breadth(series: Series) -> DataFrame:
    """Count the symbols that are bullish, above ``sma_50`` or rising on each date."""
    conditions = {
        "n_bullish": F.col("bull_signal_cross") == 1,
        # Without the cast, the comparison would round the average to the close's eight decimals.
        "n_above_sma_50": F.col("close").try_cast(MEAN) > F.col("sma_50"),
        "n_rising": F.col("momentum_5d_pct") > 0,
    }
    counts = [F.count_if(name).alias(name) for name in conditions]
    return (
        _get_last_daily_rows(series.with_columns(conditions), *conditions)
        .groupBy("price_date")
        .agg(F.count("*").alias("n_symbols"), *counts)
        .withColumn("bullish_share", F.col("n_bullish") / F.col("n_symbols"))
    )


def compute_momentum_bands(
    mart: DataFrame, percentiles: tuple[int, ...] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute approximate percentiles of momentum across all symbols, per date."""
    return approximate_percentiles(mart, ["price_date"], "momentum_5d_pct", percentiles)


def _sort_close_comparison(joined: DataFrame) -> DataFrame:
    return sort_evenly(
        joined.select(*FEATURES.names, "raw_close"), [F.desc("price_date"), "symbol"]
    )


def _get_last_daily_rows(series: Series, *columns: str) -> DataFrame:
    """Return ``columns`` from the last row per symbol and date."""
    return greatest_per_key(
        series.rows().select(*BAR_KEY, "row_no", *columns), BAR_KEY, ["row_no"]
    )
