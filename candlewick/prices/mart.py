"""The price models: staging, features and the mart.

A symbol's *series* is its rows ordered by date and then close, nulls last, including duplicates.
Indicator windows are measured in rows rather than days, and early rows use partial windows.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlewick.functions.returns import percent_change
from candlewick.operators.means import moving_means, with_summands
from candlewick.operators.ordered import Series, with_row_numbers
from candlewick.operators.skew import lookup_join, split_hot_groups
from candlewick.schemas import BAR_KEY, FEATURES, MART, MEASURES

SMA_WINDOWS = {"sma_5": 5, "sma_20": 20, "sma_50": 50}
MOMENTUM_ROWS = 5
# Number of preceding rows needed to compute a row's indicators.
WARMUP_ROWS = max(SMA_WINDOWS.values()) - 1

# Staging upper-cases the symbols and casts the measures. Rows aren't filtered or deduplicated.
STAGING_COLUMNS = {
    "symbol": "upper(symbol)",
    "price_date": "CAST(price_date AS DATE)",
    **{measure: f"CAST({measure} AS DECIMAL(38, 8))" for measure in MEASURES},
}


def add_moving_averages(
    df: DataFrame, series: WindowSpec, window_sizes: Mapping[str, int]
) -> DataFrame:
    """Add exact trailing moving averages of the non-null closes, to 12 decimal places.

    An average that overflows 26 integer digits, which only a corrupt close can cause, is null
    instead of failing the job. Only rows whose window frame contains that close are affected.
    """
    return moving_means(df, "close", series, window_sizes)


def momentum(series: WindowSpec, rows: int = MOMENTUM_ROWS) -> Column:
    """Return the close's percent change over ``rows`` rows; null for a missing close or zero base."""
    return percent_change(F.lag("close", rows).over(series), F.col("close"))


def bull_signal(fast: str = "sma_5", slow: str = "sma_20") -> Column:
    """Return 1 if the fast average exceeds the slow one, else 0, including when either is null."""
    return F.when(F.col(fast) > F.col(slow), 1).otherwise(0)


def price_features(staged: DataFrame) -> DataFrame:
    """Return the close, three moving averages and momentum for each staged row."""
    return (
        build_feature_series(staged.select(*BAR_KEY, "close"))
        .rows()
        .select(FEATURES.names)
    )


def add_bull_signal(features: DataFrame) -> DataFrame:
    """Add ``bull_signal_cross``, which flags a bullish state rather than a crossover event."""
    return features.withColumn("bull_signal_cross", bull_signal())


def price_mart(raw: DataFrame, symbols: DataFrame | None = None) -> DataFrame:
    """Build one mart row per raw row: close, three moving averages, momentum and bullish flag.

    If given, ``symbols`` must hold distinct upper-case symbols, and only those are computed.
    """
    return build_price_series(raw, symbols).rows().select(MART.names)


def build_price_series(raw: DataFrame, symbols: DataFrame | None = None) -> Series:
    """Build the mart as one series per symbol, for downstream ordered calculations."""
    features = build_feature_series(select_staged_closes(raw), symbols)
    return features.with_columns({"bull_signal_cross": bull_signal()})


def build_feature_series(closes: DataFrame, symbols: DataFrame | None = None) -> Series:
    """Build one series per symbol from staged rows and add the indicators."""
    groups = split_hot_groups(closes, ["symbol"])
    if symbols is not None:
        groups = groups.lookup(symbols, "left_semi")
    groups = groups.map(lambda rows: with_summands(rows, "close"))
    series = with_row_numbers(
        groups, [F.asc_nulls_last("price_date"), F.asc_nulls_last("close")]
    )
    return series.sliding(_add_indicators, before=WARMUP_ROWS)


def newest_first() -> list[Column]:
    """Return sort expressions for the reverse of the series order."""
    return [F.desc_nulls_first("price_date"), F.desc_nulls_first("close")]


def select_staged_closes(raw: DataFrame) -> DataFrame:
    """Select the staged symbol, date and close columns that the indicators need."""
    return raw.select(
        *(F.expr(STAGING_COLUMNS[name]).alias(name) for name in (*BAR_KEY, "close"))
    )


def get_latest_closes(
    raw: DataFrame, rows: int, symbols: DataFrame | None = None
) -> DataFrame:
    """Return the last ``rows`` staged closes of each series, with ``age`` 1 for the latest.

    Spark applies the limit before the shuffle, so each task emits at most that many rows per
    symbol, even for a hot key.
    """
    closes = select_staged_closes(raw)
    if symbols is not None:
        closes = lookup_join(closes, symbols, ["symbol"], "left_semi")
    recency_rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(newest_first())
    )
    return closes.withColumn("age", recency_rank).where(F.col("age") <= rows)


def get_latest_mart_rows(raw: DataFrame) -> DataFrame:
    """Return the last :func:`price_mart` row per symbol without computing the full history."""
    window = Window.partitionBy("symbol").orderBy(F.desc("age"))
    latest_features = _add_indicators(
        get_latest_closes(raw, WARMUP_ROWS + 1), window
    ).where("age = 1")
    return add_bull_signal(latest_features).select(MART.names)


def _add_indicators(rows: DataFrame, series: WindowSpec) -> DataFrame:
    with_momentum = with_summands(rows, "close").withColumn(
        "momentum_5d_pct", momentum(series)
    )
    with_averages = add_moving_averages(with_momentum, series, SMA_WINDOWS)
    return with_averages.select(
        *with_averages.drop("momentum_5d_pct").columns, "momentum_5d_pct"
    )
