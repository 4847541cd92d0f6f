"""Indicators on daily closes: one positive close per symbol and day.

Closes are deduplicated first, so a symbol has at most one row per calendar day and a window
partitioned by symbol is safe regardless of skew in the raw table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlewick.functions.returns import (
    correlation,
    log_change,
    percent_change,
    has_variation,
)
from candlewick.operators.ordered import earlier_rows, rows_so_far
from candlewick.prices.mart import SMA_WINDOWS, momentum, add_moving_averages
from candlewick.schemas import BAR_KEY

# Limits the exponent so that EMA weights within a block stay well inside the range of a double.
_EMA_BLOCK_ROWS = 512


def symbol_date_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by date."""
    return Window.partitionBy("symbol").orderBy("price_date")


def trailing_window(n_rows: int) -> WindowSpec:
    """Return a per-symbol window of up to ``n_rows`` daily rows, ending at the current row."""
    return symbol_date_window().rowsBetween(1 - n_rows, 0)


def daily_closes(raw: DataFrame) -> DataFrame:
    """Return the highest positive close per upper-cased symbol and date."""
    return (
        raw.where("close > 0")
        .groupBy(F.upper("symbol").alias("symbol"), "price_date")
        .agg(F.max("close").alias("close"))
    )


def log_return() -> Column:
    """Compute the log return from the previous close, regardless of any date gap."""
    return log_change(F.lag("close").over(symbol_date_window()), F.col("close"))


def overnight_returns(closes: DataFrame) -> DataFrame:
    """Compute ``log_return`` for rows that have a close on the previous calendar day."""
    days_apart = F.datediff(
        "price_date", F.lag("price_date").over(symbol_date_window())
    )
    overnight_return = F.when(days_apart == 1, log_return()).alias("log_return")
    return closes.select(*BAR_KEY, overnight_return).where("log_return IS NOT NULL")


def calendar_indicators(closes: DataFrame) -> DataFrame:
    """Compute moving averages and momentum over calendar days, forward-filling missing closes."""
    days_held = F.coalesce(
        F.datediff(F.lead("price_date").over(symbol_date_window()), "price_date"),
        F.lit(1),
    )
    filled_closes = (
        closes.withColumn("days_held", days_held)
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("days_held") - 1)))
        .select(
            "symbol",
            F.date_add("price_date", "age").alias("price_date"),
            "close",
            (F.col("age") > 0).alias("carried"),
        )
    )
    window_sizes = {f"{name}d": size for name, size in SMA_WINDOWS.items()}
    with_averages = add_moving_averages(
        filled_closes, symbol_date_window(), window_sizes
    )
    return with_averages.withColumn("momentum_5d_pct", momentum(symbol_date_window()))


def volatility_and_drawdown(closes: DataFrame, window_size: int = 20) -> DataFrame:
    """Compute each close's log return, rolling volatility and drawdown from the running peak."""
    peak = F.max("close").over(rows_so_far(symbol_date_window()))
    return closes.withColumns({"log_return": log_return(), "peak": peak}).select(
        *BAR_KEY,
        "log_return",
        F.stddev_samp("log_return")
        .over(trailing_window(window_size))
        .alias(f"volatility_{window_size}"),
        percent_change(F.col("peak"), F.col("close")).alias("drawdown_pct"),
    )


def exponential_averages(
    closes: DataFrame, spans: Sequence[int] = (5, 20, 50)
) -> DataFrame:
    """Add ``ema_<span>`` columns with alpha = 2 / (span + 1), seeded with a symbol's first close.

    The deviation ``d = close - ema`` follows the recurrence ``d = decay * (previous d + change)``.
    Unrolled, this is a running sum of changes weighted by powers of the decay, which a window can
    compute. The exponents reset in each block of rows, and the few block totals are folded to give
    each block its initial deviation. No terms are truncated, and a constant series stays exact.
    """
    if min(spans) < 2:
        raise ValueError("an exponential average spans at least 2 rows")
    price = F.col("close").cast("double")
    step = F.col("step")
    decays = {f"ema_{span}": (span - 1) / (span + 1) for span in spans}

    def compute_block_deviation(name: str) -> Column:
        block_window = rows_so_far(
            Window.partitionBy("symbol", "block").orderBy("price_date")
        )
        weighted_sum = F.sum(F.col("change") * F.pow(decays[name], -step)).over(
            block_window
        )
        return (weighted_sum * F.pow(decays[name], step + 1)).alias(name)

    def compute_ema(name: str) -> Column:
        block_decay = decays[name] ** _EMA_BLOCK_ROWS
        initial_deviation = F.aggregate(
            "block_ends",
            F.lit(0.0),
            lambda acc, block_total: acc * block_decay + block_total[name],
        )
        deviation = F.col("gained")[name] + initial_deviation * F.pow(
            decays[name], step + 1
        )
        return (price - deviation).alias(name)

    row_index = F.row_number().over(symbol_date_window()) - 1
    block_end = F.when(step == _EMA_BLOCK_ROWS - 1, F.col("gained"))
    return (
        closes.withColumns(
            {
                "block": F.floor(row_index / _EMA_BLOCK_ROWS),
                "step": row_index % _EMA_BLOCK_ROWS,
                "change": F.zeroifnull(price - F.lag(price).over(symbol_date_window())),
            }
        )
        .withColumn("gained", F.struct(*map(compute_block_deviation, decays)))
        .withColumn(
            "block_ends",
            F.collect_list(block_end).over(earlier_rows(symbol_date_window())),
        )
        .select(*closes.columns, *map(compute_ema, decays))
    )


def leader_betas(closes: DataFrame, benchmark: str) -> DataFrame:
    """Compute the beta and correlation of each symbol's overnight returns against ``benchmark``.

    Each statistic is null when the returns in its denominator have zero variance.
    """
    # Safe to broadcast: a single symbol has at most one return per calendar day.
    benchmark_returns = overnight_returns(
        closes.where(F.col("symbol") == benchmark)
    ).select("price_date", F.col("log_return").alias("lead_return"))
    beta = F.covar_pop("log_return", "lead_return") / F.var_pop("lead_return")
    return (
        overnight_returns(closes)
        .join(F.broadcast(benchmark_returns), "price_date")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_days"),
            F.when(has_variation("lead_return"), beta).alias("beta"),
            correlation("log_return", "lead_return").alias("correlation"),
        )
        .where("n_days >= 2")
    )
