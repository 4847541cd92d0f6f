"""Forecasts of daily closes, with prediction intervals calibrated on historical errors.

The model extrapolates a fraction of the recent drift in a symbol's log close. Drift and errors are
normalised by the symbol's recent mean absolute return, which makes symbols comparable. The drift
coefficient and error quantiles are therefore fitted once per horizon, pooled across all symbols,
so even a symbol with a short history gets a usable interval.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.returns import clip, log_change
from candlewick.prices.closes import symbol_date_window, trailing_window
from candlewick.schemas import BAR_KEY
from candlewick.sources.scratch import materialize

DRIFT_ROWS = 10
SCALE_ROWS = 40

# Prior for the scale, added as one pseudo-observation to cover symbols with little history.
_PRIOR_ABS_RETURN = 0.03
# A larger absolute daily log return is more likely a data error than a real price move.
_MAX_ABS_RETURN = 1.0
# Clips normalised outcomes to limit the influence of outliers on the fitted drift coefficient.
_MAX_OUTCOME = 15.0


def forecast_closes(
    closes: DataFrame,
    horizon_days: int = 7,
    coverage: float = 0.9,
    as_of: date | None = None,
) -> DataFrame:
    """Forecast each symbol's close and interval for the ``horizon_days`` days after ``as_of``.

    ``as_of`` defaults to the latest date of any close; later closes are ignored. Beyond
    ``horizon_days`` from a symbol's last close, its interval widens as for a random walk.
    """
    history = closes if as_of is None else closes.where(F.col("price_date") <= as_of)
    states = materialize(_compute_forecast_states(history, horizon_days))
    origin_date = (
        states.agg(F.max("price_date")).scalar() if as_of is None else F.lit(as_of)
    )
    lead_days = F.datediff("forecast_date", "price_date")
    latest_states = (
        states.where("is_latest")
        .withColumn("day_no", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))))
        .withColumn("forecast_date", F.date_add(origin_date, "day_no"))
        .withColumn("horizon", F.least(lead_days, F.lit(horizon_days)))
    )

    # Fall back to random-walk errors for horizons with no historical outcomes.
    fallback_error = 2 * F.sqrt("horizon")
    width_factor = F.sqrt(lead_days / F.col("horizon"))
    errors = {
        "forecast_close": F.lit(0.0),
        "lower_close": F.least(F.coalesce("low_error", -fallback_error), F.lit(0.0)),
        "upper_close": F.greatest(F.coalesce("high_error", fallback_error), F.lit(0.0)),
    }
    expected_return = F.zeroifnull("persistence") * F.col("drift")
    horizon_calibration = F.broadcast(
        _calibrate_horizons(states, horizon_days, coverage)
    )
    return latest_states.join(horizon_calibration, "horizon", "left").select(
        "symbol",
        F.col("price_date").alias("last_date"),
        F.col("day_no").alias("horizon"),
        "forecast_date",
        *(
            F.exp(
                F.col("level")
                + F.col("scale") * (expected_return + error * width_factor)
            ).alias(name)
            for name, error in errors.items()
        ),
    )


def backtest_forecast(
    closes: DataFrame, cutoff: date, horizon_days: int = 7, coverage: float = 0.9
) -> DataFrame:
    """Evaluate forecasts fitted on closes before ``cutoff`` against actual closes, per horizon.

    Reports the mean absolute log error of the forecast and of a naive last-close baseline.
    """
    history = closes.where(F.col("price_date") < cutoff)
    last_closes = history.groupBy("symbol").agg(
        F.max_by("close", "price_date").alias("last_close")
    )
    actuals = closes.withColumnRenamed("price_date", "forecast_date")
    close = F.col("close")
    is_covered = close.between(F.col("lower_close"), F.col("upper_close"))
    return (
        forecast_closes(
            closes, horizon_days, coverage, as_of=cutoff - timedelta(days=1)
        )
        .join(last_closes, "symbol")
        .join(actuals, ["symbol", "forecast_date"])
        .groupBy("horizon")
        .agg(
            F.count("*").alias("n_forecasts"),
            F.avg(is_covered.cast("int")).alias("covered"),
            F.avg(F.abs(log_change(F.col("forecast_close"), close))).alias(
                "forecast_error"
            ),
            F.avg(F.abs(log_change(F.col("last_close"), close))).alias("naive_error"),
        )
    )


def _compute_forecast_states(closes: DataFrame, horizon_days: int) -> DataFrame:
    """Compute the point-in-time level, scale and drift at each close, plus the subsequent levels."""
    log_close = F.log("close")
    last_three = F.array_sort(F.collect_list(log_close).over(trailing_window(3)))
    median = F.when(F.size("last_three") == 3, F.get("last_three", 1))
    returns = (
        closes.withColumn("last_three", last_three)
        .withColumn(
            "level",
            F.when(F.abs(log_close - median) > _MAX_ABS_RETURN, median).otherwise(
                log_close
            ),
        )
        .withColumn(
            "move",
            clip(
                F.col("level") - F.lag("level").over(symbol_date_window()),
                _MAX_ABS_RETURN,
            ),
        )
    )

    scale_window = trailing_window(SCALE_ROWS)
    drift_window = trailing_window(DRIFT_ROWS)
    log_return = F.zeroifnull("move")
    scale = (F.sum(F.abs(log_return)).over(scale_window) + _PRIOR_ABS_RETURN) / (
        F.count("move").over(scale_window) + 1
    )
    future_levels = F.collect_list(F.struct("price_date", "level")).over(
        symbol_date_window().rowsBetween(1, horizon_days)
    )
    return returns.select(
        *BAR_KEY,
        "level",
        scale.alias("scale"),
        (F.sum(log_return).over(drift_window) / DRIFT_ROWS).alias("drift"),
        future_levels.alias("following"),
    ).withColumns(
        {
            "drift": F.col("drift") / F.col("scale"),
            "is_latest": F.size("following") == 0,
        }
    )


def _calibrate_horizons(
    states: DataFrame, horizon_days: int, coverage: float
) -> DataFrame:
    """Fit the drift coefficient and error quantiles, returning one row per horizon."""
    outcomes = (
        states.withColumn("later", F.explode("following"))
        .select(
            F.datediff("later.price_date", "price_date").alias("horizon"),
            "drift",
            ((F.col("later.level") - F.col("level")) / F.col("scale")).alias("outcome"),
        )
        .where(F.col("horizon") <= horizon_days)
    )
    drift, outcome = F.col("drift"), F.col("outcome")
    slope = F.try_divide(
        F.sum(drift * clip(outcome, _MAX_OUTCOME)), F.sum(drift * drift)
    )
    slopes = outcomes.groupBy("horizon").agg(F.zeroifnull(slope).alias("persistence"))
    quantiles = [(1 - coverage) / 2, (1 + coverage) / 2]
    bounds = F.percentile_approx(
        outcome - F.col("persistence") * drift, quantiles, 1000
    )
    return (
        outcomes.join(F.broadcast(slopes), "horizon")
        .groupBy("horizon", "persistence")
        .agg(bounds[0].alias("low_error"), bounds[1].alias("high_error"))
    )
