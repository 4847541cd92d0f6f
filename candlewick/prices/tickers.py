"""Parse the configured ticker lists, filter by their symbols and check data freshness."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.text import ticker_symbol
from candlewick.functions.times import LOOKBACK_DAYS, in_lookback
from candlewick.operators.skew import lookup_join


def explode_ticker_lists(ticker_lists: DataFrame) -> DataFrame:
    """Return a ``list_id, symbol`` row for each non-blank list entry, including duplicates."""
    entries = ticker_lists.select(
        "list_id", F.explode(F.split("tickers", ",")).alias("entry")
    )
    return entries.select("list_id", ticker_symbol("entry").alias("symbol")).where(
        "symbol <> ''"
    )


def get_listed_symbols(ticker_lists: DataFrame) -> DataFrame:
    """Return the distinct ``symbol`` values across all ticker lists."""
    return explode_ticker_lists(ticker_lists).select("symbol").distinct()


def select_symbols(df: DataFrame, ticker_lists: DataFrame) -> DataFrame:
    """Filter ``df`` to rows whose symbol appears in a ticker list."""
    return lookup_join(df, get_listed_symbols(ticker_lists), ["symbol"], "left_semi")


def filter_listed_downloads(downloads: DataFrame, ticker_lists: DataFrame) -> DataFrame:
    """Filter downloads to the configured tickers, ignoring case and surrounding whitespace."""
    normalized = downloads.withColumn("symbol", ticker_symbol("ticker"))
    return select_symbols(normalized, ticker_lists).drop("symbol")


def summarize_ticker_selection(
    ticker_lists: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Count the lists, list entries and download requests for each configured symbol."""
    list_counts = (
        explode_ticker_lists(ticker_lists)
        .groupBy("symbol")
        .agg(
            F.count_distinct("list_id").alias("n_lists"),
            F.count("*").alias("n_mentions"),
        )
    )
    download_counts = downloads.groupBy(ticker_symbol("ticker").alias("symbol")).agg(
        F.count("*").alias("n_downloads")
    )
    return list_counts.join(download_counts, "symbol", "left").fillna(
        0, ["n_downloads"]
    )


def check_ticker_freshness(
    ticker_lists: DataFrame,
    raw_prices: DataFrame,
    run_date: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Report each configured symbol's last bar date before ``run_date`` and lookback coverage.

    A symbol is ``fresh`` if it has a bar for the previous day, else ``stale`` or ``never_loaded``.
    """
    price_date = F.col("price_date")
    coverage = (
        raw_prices.where(price_date < run_date)
        .select(F.upper("symbol").alias("symbol"), price_date)
        .distinct()
        .groupBy("symbol")
        .agg(
            F.max(price_date).alias("last_date"),
            F.count_if(in_lookback(price_date, run_date, lookback_days)).alias(
                "recent_days"
            ),
        )
    )
    age_days = F.datediff(F.lit(run_date), "last_date")
    status = (
        F.when(age_days.isNull(), "never_loaded")
        .when(age_days == 1, "fresh")
        .otherwise("stale")
    )
    listed_coverage = get_listed_symbols(ticker_lists).join(coverage, "symbol", "left")
    return listed_coverage.fillna(0, ["recent_days"]).withColumn("status", status)
