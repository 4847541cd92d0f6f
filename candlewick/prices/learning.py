"""Return regression, direction classification and symbol clustering on daily closes."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.returns import clip, log_change
from candlewick.operators.learning import assign_clusters, fit_logistic
from candlewick.prices.closes import symbol_date_window, trailing_window, log_return
from candlewick.prices.mart import SMA_WINDOWS, MOMENTUM_ROWS
from candlewick.schemas import BAR_KEY
from candlewick.sources.scratch import materialize

# Clips features so that a mistyped price can't dominate a model shared by all symbols.
FEATURE_LIMIT = 0.3


def build_return_examples(closes: DataFrame) -> DataFrame:
    """Build momentum and trend features and labels for closes with five before and one after."""
    fast_sma, slow_sma = (
        F.avg("price").over(trailing_window(SMA_WINDOWS[name]))
        for name in ("sma_5", "sma_20")
    )
    lagged_price = F.lag("price", MOMENTUM_ROWS).over(symbol_date_window())
    close = F.col("close")
    next_close = F.lead("close").over(symbol_date_window())
    return (
        closes.withColumn("price", close.cast("double"))
        .select(
            *BAR_KEY,
            log_change(lagged_price, F.col("price")).alias("momentum"),
            log_change(slow_sma, fast_sma).alias("trend"),
            log_change(F.col("price"), next_close).alias("target"),
            (next_close > close).cast("int").alias("went_up"),
            F.lead("price_date").over(symbol_date_window()).alias("next_date"),
        )
        .where("momentum IS NOT NULL AND next_date IS NOT NULL")
    )


def fit_return_regressions(
    closes: DataFrame, penalty: float = 0.001, min_examples: int = 20
) -> DataFrame:
    """Fit a ridge regression of the next log return on momentum and trend for each symbol.

    With two features the normal equations have a closed form, so all symbols are fitted by a single
    aggregation of their moments. The intercept isn't penalised. Below, one-letter names are means
    and two-letter names are covariances.
    """
    variables = {"m": "momentum", "t": "trend", "y": "target"}
    covariance_pairs = ("mm", "tt", "mt", "my", "ty", "yy")
    moments = (
        build_return_examples(closes)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_examples"),
            *(F.avg(column).alias(name) for name, column in variables.items()),
            *(
                F.covar_pop(variables[a], variables[b]).alias(a + b)
                for a, b in covariance_pairs
            ),
        )
        .where(F.col("n_examples") >= min_examples)
    )
    m, t, y, mm, tt, mt, my, ty, yy = map(F.col, (*variables, *covariance_pairs))
    ridge = penalty / F.col("n_examples")
    determinant = (mm + ridge) * (tt + ridge) - mt * mt
    w_momentum = ((tt + ridge) * my - mt * ty) / determinant
    w_trend = ((mm + ridge) * ty - mt * my) / determinant
    mse = yy - w_momentum * (my + ridge * w_momentum) - w_trend * (ty + ridge * w_trend)
    return moments.select(
        "symbol",
        "n_examples",
        (y - w_momentum * m - w_trend * t).alias("intercept"),
        w_momentum.alias("w_momentum"),
        w_trend.alias("w_trend"),
        F.sqrt(F.greatest(mse, F.lit(0.0))).alias("rmse"),
    )


def predict_price_direction(closes: DataFrame, cutoff: date) -> DataFrame:
    """Predict ``p_up``, the probability of a higher next close, with one model for all symbols.

    The model is trained on outcomes known before ``cutoff`` and scores the remaining examples.
    """
    feature_cols = ["momentum", "trend"]
    clipped = {name: clip(F.col(name), FEATURE_LIMIT) for name in feature_cols}
    examples = materialize(
        build_return_examples(closes).withColumns(clipped).drop("target")
    )
    is_train = F.col("next_date") < cutoff
    p_up = fit_logistic(examples.where(is_train), feature_cols, "went_up")
    return examples.where(~is_train).select(*BAR_KEY, "went_up", p_up.alias("p_up"))


def cluster_symbols(closes: DataFrame, k: int = 4, min_returns: int = 20) -> DataFrame:
    """Cluster symbols by mean absolute return, share of positive returns and mean log price."""
    features = {
        "mean_move": F.avg(F.abs("move")),
        "up_share": F.avg((F.col("move") > 0).cast("double")),
        "log_level": F.avg(F.log("close")),
    }
    symbol_features = (
        closes.withColumn("move", log_return())
        .groupBy("symbol")
        .agg(
            F.count("move").alias("n_returns"),
            *(features[name].alias(name) for name in features),
        )
        .where(F.col("n_returns") >= min_returns)
        .drop("n_returns")
    )
    return assign_clusters(materialize(symbol_features), list(features), k)
