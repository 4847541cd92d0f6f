"""Analyze changes in the bullish signal and backtest its returns.

All functions take the output of :func:`candlewick.prices.mart.build_price_series`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.returns import growth_ratio, log_change, percent_change
from candlewick.operators.ordered import Series
from candlewick.schemas import MART

_SIGNAL_COLUMN = "bull_signal_cross"
_STARTS_RUN = f"previous IS DISTINCT FROM {_SIGNAL_COLUMN}"
_ENDS_RUN = f"following IS DISTINCT FROM {_SIGNAL_COLUMN}"


def latest_signals(series: Series) -> DataFrame:
    """Return each symbol's latest mart row, with its signal run's start date and row count."""
    value_columns = [name for name in MART.names if name != "symbol"]
    run_start = F.when(F.expr(_STARTS_RUN), F.struct("row_no", "price_date"))
    return (
        _find_run_boundaries(series)
        .rows()
        .groupBy("symbol")
        .agg(
            F.max(F.struct("row_no", *value_columns)).alias("newest"),
            F.max(run_start).alias("start"),
        )
        .select(
            "symbol",
            *(f"newest.{name}" for name in value_columns),
            F.col("start.price_date").alias("signal_since"),
            (F.col("newest.row_no") - F.col("start.row_no") + 1).alias("signal_rows"),
        )
    )


def find_signal_crossings(series: Series) -> DataFrame:
    """Return rows where the signal changes, numbered per symbol and marked ``up`` or ``down``."""
    return (
        series.with_neighbours(_SIGNAL_COLUMN, previous=-1)
        .where(F.col(_SIGNAL_COLUMN) != F.col("previous"))
        .running_sum(F.lit(1), "crossing_no")
        .rows()
        .select(
            "symbol",
            F.col("crossing_no").cast("int"),
            "price_date",
            F.when(F.col(_SIGNAL_COLUMN) == 1, "up")
            .otherwise("down")
            .alias("direction"),
            "close",
            "sma_5",
            "sma_20",
        )
    )


def find_bullish_streaks(series: Series) -> DataFrame:
    """Return each run of consecutive bullish rows with its length, price change and ongoing flag."""
    boundary_row = F.struct("row_no", "price_date", "close", "following")
    return (
        _find_run_boundaries(series)
        .where(F.col(_SIGNAL_COLUMN) == 1)
        .running_sum(F.expr(_STARTS_RUN).cast("int"), "streak_no")
        .rows()
        .groupBy("symbol", "streak_no")
        .agg(F.min(boundary_row).alias("first"), F.max(boundary_row).alias("last"))
        .select(
            "symbol",
            F.col("streak_no").cast("int"),
            F.col("first.price_date").alias("start_date"),
            F.col("last.price_date").alias("end_date"),
            (F.col("last.row_no") - F.col("first.row_no") + 1).alias("n_rows"),
            percent_change(F.col("first.close"), F.col("last.close")).alias(
                "change_pct"
            ),
            F.col("last.following").isNull().alias("ongoing"),
        )
    )


def compute_forward_returns(series: Series, rows_ahead: int = 5) -> DataFrame:
    """Aggregate forward returns by month and signal value, where both closes are positive."""
    close = F.col("close")
    future_close = F.col("later")
    return (
        series.with_neighbours("close", later=rows_ahead)
        .rows()
        .where((close > 0) & (future_close > 0))
        .groupBy(F.trunc("price_date", "month").alias("month"), _SIGNAL_COLUMN)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(future_close > close).alias("n_gains"),
            F.avg(percent_change(close, future_close)).alias("mean_return_pct"),
        )
    )


def compute_strategy_returns(series: Series) -> DataFrame:
    """Compare each symbol's buy-and-hold growth with holding only after bullish rows.

    Each step runs from one positive close to the next. The position depends on the signal at the
    start of the step, which avoids look-ahead bias.
    """
    is_held = F.col(f"start.{_SIGNAL_COLUMN}") == 1
    strategy_return = F.when(
        is_held, log_change(F.col("start.price"), F.col("price"))
    ).otherwise(0.0)
    first_price = F.min_by("start.price", "row_no")
    last_price = F.max_by("price", "row_no")
    return (
        series.where("close > 0")
        .with_columns({"price": F.col("close").cast("double")})
        .max_before(F.struct("row_no", "price", _SIGNAL_COLUMN), "start")
        .rows()
        .where("start IS NOT NULL")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_steps"),
            F.count_if(is_held).alias("n_held"),
            growth_ratio(first_price, last_price).alias("hold_growth"),
            F.exp(F.sum(strategy_return)).alias("signal_growth"),
        )
    )


def _find_run_boundaries(series: Series) -> Series:
    """Return the first and last row of each signal run, with the previous and next signals."""
    with_adjacent_signals = series.with_neighbours(
        _SIGNAL_COLUMN, previous=-1, following=1
    )
    return with_adjacent_signals.where(f"{_STARTS_RUN} OR {_ENDS_RUN}")
