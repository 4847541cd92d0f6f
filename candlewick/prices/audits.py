"""Data quality checks for stored bars and pending batches."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.returns import growth_ratio
from candlewick.functions.times import LOOKBACK_DAYS
from candlewick.operators.columns import union_with_label
from candlewick.operators.quality import key_violations
from candlewick.prices.closes import symbol_date_window
from candlewick.schemas import BAR_KEY, MEASURES

SPIKE_FACTOR = 10
SANITY_RULES = {
    "missing_close": "close IS NULL",
    "non_positive_price": "least(open, high, low, close, adj_close) <= 0",
    "high_below_low": "high < low",
    "outside_range": "greatest(open, close) > high OR least(open, close) < low",
    "negative_volume": "volume < 0",
}


def recent_row_count(
    raw: DataFrame, today: date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return one row with the lookback start date and the count of bars dated on or after it."""
    since = today - timedelta(days=lookback_days)
    recent = raw.where(F.col("price_date") >= since)
    return recent.agg(F.lit(since).alias("since_date"), F.count("*").alias("n_rows"))


def implausible_bars(raw: DataFrame) -> DataFrame:
    """Count the rows that violate each sanity rule, per key."""
    violations = F.array(
        *(F.when(F.expr(rule), name) for name, rule in SANITY_RULES.items())
    )
    return (
        raw.select(*BAR_KEY, F.explode(violations).alias("rule"))
        .where("rule IS NOT NULL")
        .groupBy(*BAR_KEY, "rule")
        .agg(F.count("*").alias("n_rows"))
    )


def price_gaps(raw: DataFrame) -> DataFrame:
    """Find missing date ranges between consecutive closes, per upper-cased symbol."""
    close_dates = raw.where("close IS NOT NULL").select(
        F.upper("symbol").alias("symbol"), "price_date"
    )
    return (
        close_dates.distinct()
        .select(
            "symbol",
            F.date_add(F.lag("price_date").over(symbol_date_window()), 1).alias(
                "gap_start"
            ),
            F.date_sub("price_date", 1).alias("gap_end"),
        )
        .withColumn("n_days", F.datediff("gap_end", "gap_start") + 1)
        .where("n_days > 0")
    )


def price_spikes(closes: DataFrame, factor: int = SPIKE_FACTOR) -> DataFrame:
    """Find daily closes at least ``factor`` times higher, or lower, than both adjacent closes.

    A real jump persists. One that reverts on the next close is most likely a misplaced decimal
    point, which passes the row-level checks but distorts fifty rows of moving averages.
    """

    def meets_spike_threshold(high: str, low: str) -> Column:
        # Double division rounds, while integral division of decimals is exact but may overflow.
        far_above_threshold = growth_ratio(F.expr(low), F.expr(high)) > 2 * factor
        return F.when(far_above_threshold, True).otherwise(
            F.expr(f"{high} div {low}") >= factor
        )

    direction = F.when(
        meets_spike_threshold("close", "greatest(close_before, close_after)"), "up"
    ).when(meets_spike_threshold("least(close_before, close_after)", "close"), "down")
    return (
        closes.withColumn("close_before", F.lag("close").over(symbol_date_window()))
        .withColumn("close_after", F.lead("close").over(symbol_date_window()))
        .withColumn("direction", direction)
        .dropna()
    )


def price_key_violations(raw: DataFrame, batches: DataFrame) -> DataFrame:
    """Find null and duplicate keys across the stored table and within each pending run."""
    stored_violations = key_violations(raw, BAR_KEY, MEASURES).select(
        F.lit(None).cast("date").alias("run_date"), "*"
    )
    batch_violations = key_violations(batches, ["run_date", *BAR_KEY], MEASURES)
    return union_with_label(
        {"raw_prices": stored_violations, "price_batches": batch_violations}, "source"
    )
