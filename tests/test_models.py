"""Tests for ML models against brute-force reference fits and held-out data."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from candlewick.operators.learning import assign_clusters
from candlewick.prices.closes import daily_closes
from candlewick.prices.forecast import forecast_closes
from candlewick.prices.learning import predict_price_direction
from candlewick.queries import research, sessions
from candlewick.sessions.scoring import predict_user_returns
from candlewick.sessions.summary import compute_session_times
from candlewick.sources.inputs import Inputs
from tests.compare import assert_same_rows, connect_duckdb
from tests.rows import make_bars_from_closes, day, make_df, values


def build_design_matrix(
    examples: pd.DataFrame, clip_limit: float = np.inf
) -> np.ndarray:
    features = examples[["momentum", "trend"]].to_numpy().clip(-clip_limit, clip_limit)
    return np.column_stack([np.ones(len(examples)), features])


def log_loss(labels, probabilities) -> float:
    return -np.log(
        np.where(np.asarray(labels) == 1, probabilities, 1 - probabilities)
    ).mean()


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (1 - labels).sum()
    return (scores.rank()[labels == 1].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def within_cluster_sum_of_squares(points: np.ndarray, clusters: np.ndarray) -> float:
    members = (points[clusters == cluster] for cluster in set(clusters))
    return sum(((group - group.mean(axis=0)) ** 2).sum() for group in members)


def run_lloyd_kmeans(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    for _ in range(30):
        clusters = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array(
            [points[clusters == cluster].mean(axis=0) for cluster in set(clusters)]
        )
    return clusters


@pytest.mark.parametrize("data", ["medium_data", "messy_data"])
def test_regression_matches_closed_form_ridge_solution(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = {}
    for symbol, examples in (
        connect_duckdb(data_dir)
        .sql(research.RETURN_EXAMPLES_SQL)
        .df()
        .groupby("symbol")
    ):
        if len(examples) >= 20:
            x = build_design_matrix(examples)
            y = examples.target.to_numpy()
            weights = np.linalg.solve(x.T @ x + np.diag([0, 0.001, 0.001]), x.T @ y)
            expected[symbol] = (
                len(y),
                *weights,
                np.sqrt(((x @ weights - y) ** 2).mean()),
            )
    fitted = {
        row[0]: row[1:]
        for row in research.next_return_regression(spark, data_dir).collect()
    }
    assert fitted == {
        symbol: approx(fit, rel=1e-9, abs=1e-9) for symbol, fit in expected.items()
    }


def test_direction_classifier_log_loss_matches_reference_logistic_regression(
    spark, medium_data
):
    examples = connect_duckdb(medium_data).sql(research.RETURN_EXAMPLES_SQL).df()
    is_train = examples.next_date < pd.Timestamp(research.TRAINING_CUTOFF)
    x = build_design_matrix(examples[is_train], 0.3)
    y = examples.went_up[is_train].to_numpy()
    weights = np.zeros(3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(x.T * (p * (1 - p)) @ x, x.T @ (y - p))
    holdout = examples[~is_train]
    reference_loss = log_loss(
        holdout.went_up, 1 / (1 + np.exp(-build_design_matrix(holdout, 0.3) @ weights))
    )

    scored = research.price_direction_classifier(spark, medium_data).toPandas()
    assert (len(scored), scored.went_up.sum()) == (len(holdout), holdout.went_up.sum())
    assert log_loss(scored.went_up, scored.p_up) <= reference_loss * 1.002


def test_direction_scores_do_not_leak_future_closes(spark, small_data):
    cutoff = research.TRAINING_CUTOFF
    all_closes = daily_closes(Inputs(spark, small_data).read("raw_prices"))
    truncated_closes = all_closes.where(
        F.col("price_date") < cutoff + timedelta(days=20)
    )
    truncated_scores, full_scores = (
        {row[:2]: row.p_up for row in predict_price_direction(closes, cutoff).collect()}
        for closes in (truncated_closes, all_closes)
    )
    assert truncated_scores and truncated_scores == approx(
        {key: full_scores[key] for key in truncated_scores}
    )


@pytest.mark.parametrize("data", ["medium_data", "large_data"])
def test_cluster_inertia_is_close_to_best_kmeans_restart(spark, request, data):
    data_dir = request.getfixturevalue(data)
    actual = research.symbol_clusters(spark, data_dir).toPandas()
    expected = connect_duckdb(data_dir).sql(research.SYMBOL_TRAITS_SQL).fetchall()
    assert_same_rows(actual.drop(columns="cluster").to_numpy().tolist(), expected)

    features = actual[["mean_move", "up_share", "log_level"]].to_numpy()
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    initial_centroids = (
        np.random.default_rng(seed).choice(points, 4, replace=False)
        for seed in range(200)
    )
    best_inertia = min(
        within_cluster_sum_of_squares(points, run_lloyd_kmeans(points, centroids))
        for centroids in initial_centroids
    )
    assert set(actual.cluster) == {0, 1, 2, 3}
    assert (
        within_cluster_sum_of_squares(points, actual.cluster.to_numpy())
        <= 1.25 * best_inertia
    )


@pytest.mark.parametrize("distinct", [1, 3])
def test_fewer_than_k_distinct_points_get_one_cluster_each(spark, distinct):
    points = make_df(spark, "x double, y double", [(n % distinct, 7) for n in range(9)])
    clusters = set(values(assign_clusters(points, ["x", "y"], k=4), "cluster", "x"))
    assert sorted(cluster for cluster, _ in clusters) == list(range(distinct))


@pytest.mark.parametrize("data", ["medium_data", "large_data"])
def test_user_return_auc_is_at_least_session_count_baseline(spark, request, data):
    users = sessions.user_return_classifier(
        spark, request.getfixturevalue(data)
    ).toPandas()
    assert users.p_return.between(0, 1).all()
    baseline_auc = area_under_roc(users.came_back, users.n_sessions)
    assert area_under_roc(users.came_back, users.p_return) >= baseline_auc > 0.5


def test_user_return_scores_do_not_leak_future_events(spark, small_data):
    channels, events = map(Inputs(spark, small_data).read, sessions.SESSION_TABLES)
    cutoff = sessions.RETURN_CUTOFF
    truncated_scores, full_scores = (
        dict(
            values(
                predict_user_returns(
                    compute_session_times(channels, input_events), cutoff
                ),
                "userid",
                "p_return",
            )
        )
        for input_events in (events.where(F.col("ts").cast("date") < cutoff), events)
    )
    assert truncated_scores == approx(full_scores)


def test_forecast_intervals_achieve_nominal_coverage_in_backtest(spark, large_data):
    horizons = research.close_forecast_backtest(spark, large_data).toPandas()
    assert sorted(horizons.horizon) == [1, 2, 3, 4, 5, 6, 7]
    assert horizons.covered.mean() == approx(0.9, abs=0.05)
    assert horizons.forecast_error.mean() <= horizons.naive_error.mean() * 1.05


def test_forecasts_extrapolate_trend_and_handle_single_close(spark):
    rising = make_bars_from_closes(spark, [round(1.02**n, 8) for n in range(90)])
    raw = rising.union(make_bars_from_closes(spark, [5] * 30, "FLAT")).union(
        make_bars_from_closes(spark, [3], "NEW")
    )
    rows = {
        (row.symbol, row.horizon): row
        for row in forecast_closes(daily_closes(raw)).collect()
    }
    assert len(rows) == 21
    assert all(
        0 < r.lower_close <= r.forecast_close <= r.upper_close for r in rows.values()
    )
    assert rows["A", 7].forecast_close == approx(1.02**96, rel=0.02)
    assert rows["FLAT", 7].forecast_close == approx(5)
    assert rows["NEW", 7].forecast_close == approx(3)
    assert all(row.forecast_date == day(89 + row.horizon) for row in rows.values())


def test_stale_symbol_gets_wider_prediction_interval(spark):
    prices = [100 + 7 * n % 11 for n in range(110)]
    raw = make_bars_from_closes(spark, prices).union(
        make_bars_from_closes(spark, prices[:55], "STALE")
    )
    last_horizon = forecast_closes(daily_closes(raw)).where("horizon = 7")
    widths = dict(
        last_horizon.select("symbol", F.expr("ln(upper_close / lower_close)")).collect()
    )
    assert widths["STALE"] == approx(widths["A"] * (62 / 7) ** 0.5) and widths["A"] > 0


def test_robot_predictions_agree_with_held_out_labels(spark, large_data):
    scored = sessions.learned_robot_scores(spark, large_data).where("is_held_out")
    flag_rates = dict(
        scored.groupBy("judged_robot").agg(F.avg(F.expr("int(is_robot)"))).collect()
    )
    assert flag_rates[True] > 0.75 and flag_rates[False] < 0.06, flag_rates
