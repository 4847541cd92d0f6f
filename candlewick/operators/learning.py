"""Spark ML model fitting, with fallbacks for degenerate inputs that Spark ML rejects."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.runtime import run_concurrently


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def fit_logistic(
    train_df: DataFrame, features: Sequence[str], label_col: str, reg_param: float = 0.0
) -> Column:
    """Fit a logistic regression and return P(label = 1) as a column expression over the features.

    Unless both classes are present, no model is fitted and every row gets the smoothed positive
    rate. ``train_df`` is read several times, so it should be materialized.
    """
    n_rows, n_positive = train_df.agg(
        F.count("*"), F.count_if(F.col(label_col) == 1)
    ).first()
    if n_positive in (0, n_rows):
        return F.lit((n_positive + 1) / (n_rows + 2))
    points = train_df.select(
        _assemble_vector(features), F.col(label_col).cast("double").alias("label")
    )
    model = LogisticRegression(regParam=reg_param).fit(points)
    weights = model.coefficients.toArray().tolist()
    terms = (weight * F.col(name) for weight, name in zip(weights, features))
    return logistic(sum(terms, F.lit(model.intercept)))


def assign_clusters(
    df: DataFrame, features: Sequence[str], k: int, restarts: int = 6
) -> DataFrame:
    """Add ``cluster`` using k-means on the standardised features, keeping the lowest-cost restart.

    With fewer than ``k`` distinct points, each gets its own cluster. ``df`` should be materialized.
    """
    k = df.select(*features).distinct().limit(k).count()
    if k < 2:
        return df.withColumn("cluster", F.lit(0))
    points = df.select("*", _assemble_vector(_standardise_features(df, features)))
    estimators = [
        KMeans(k=k, seed=seed, initSteps=k - 1, tol=0.01, predictionCol="cluster")
        for seed in range(restarts)
    ]
    models = run_concurrently(
        df.sparkSession, *(partial(estimator.fit, points) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")


def _standardise_features(df: DataFrame, features: Sequence[str]) -> list[Column]:
    """Scale each feature to zero mean and unit variance. Constant features become 0."""
    stats = df.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in features)
    ).first()
    return [
        (F.col(name) - mean) / (stddev or 1)
        for name, (mean, stddev) in zip(features, stats)
    ]


def _assemble_vector(features: Sequence[Column | str]) -> Column:
    return array_to_vector(F.array(*features).cast("array<double>")).alias("features")
