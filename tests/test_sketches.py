"""Compare approximate reports with exact counts and ranks."""

from bisect import bisect_left, bisect_right
from math import ceil, floor

import pytest

from candlewick.queries import dashboard, models, sessions
from tests.compare import connect_duckdb


@pytest.fixture(params=["large_data", "messy_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def assert_near_rank(
    sorted_values: list, value: float, percentile: int, tolerance: float
) -> None:
    """Assert that ``value`` is in ``sorted_values`` at a rank within ``tolerance`` of the percentile."""
    epsilon = abs(value) * 1e-9 + 1e-12
    min_rank = bisect_left(sorted_values, value - epsilon) + 1
    max_rank = bisect_right(sorted_values, value + epsilon)
    assert min_rank <= max_rank
    assert min_rank <= ceil((percentile / 100 + tolerance) * len(sorted_values))
    assert max_rank >= floor((percentile / 100 - tolerance) * len(sorted_values))


def test_momentum_band_rank_error_is_within_one_percent(spark, data):
    exact = dict(connect_duckdb(data).sql(dashboard.SORTED_MOMENTUM_SQL).fetchall())
    bands = dashboard.approx_momentum_bands(spark, data).collect()
    assert len({row[:2] for row in bands}) == len(bands) == 5 * len(exact)
    for price_date, percentile, n_rows, value in bands:
        assert n_rows == len(exact[price_date])
        assert_near_rank(exact[price_date], value, percentile, 0.01)


def test_session_quantile_rank_error_is_within_half_a_percent(spark, data):
    exact = dict(connect_duckdb(data).sql(sessions.SORTED_SESSION_SIZES_SQL).fetchall())
    quantiles = sessions.approx_session_quantiles(spark, data).collect()
    assert len({row[:3] for row in quantiles}) == len(quantiles) == 6 * len(exact)
    for channel, measure, percentile, n_sessions, value in quantiles:
        assert n_sessions == len(exact[channel][measure])
        assert_near_rank(exact[channel][measure], value, percentile, 0.005)


def test_finds_all_heavy_hitters_and_excludes_low_volume_sessions(spark, data):
    exact = dict(connect_duckdb(data).sql(sessions.ROWS_PER_SESSION_SQL).fetchall())
    total_rows = sum(exact.values())
    estimates = dict(sessions.approx_heavy_sessions(spark, data).collect())
    assert (
        estimates.keys()
        >= {key for key, n_rows in exact.items() if n_rows >= total_rows / 1000}
        != set()
    )
    for key, estimate in estimates.items():
        assert exact[key] >= total_rows / 2000 >= abs(estimate - exact[key])


def test_active_user_estimates_are_within_five_percent(spark, data):
    exact = {
        row[:2]: row[2]
        for row in connect_duckdb(data).sql(sessions.EXACT_ACTIVE_USERS_SQL).fetchall()
    }
    estimates = {
        row[:2]: row[2] for row in sessions.approx_active_users(spark, data).collect()
    }
    assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_preview_returns_twenty_mart_rows(spark, small_data):
    mart = [
        row[:6]
        for row in connect_duckdb(small_data).sql(models.PRICE_MART_SQL).fetchall()
    ]
    preview = [row[:6] for row in models.mart_preview(spark, small_data).collect()]
    assert len(preview) == 20
    assert all(preview.count(row) <= mart.count(row) for row in preview)
