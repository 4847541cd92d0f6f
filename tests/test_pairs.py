"""Compare the hash-based search for correlated symbols with an exact all-pairs search."""

import numpy as np
import pytest
from pytest import approx

from candlewick.prices.closes import daily_closes, overnight_returns
from candlewick.prices.pairs import find_correlated_pairs
from candlewick.queries.research import ALL_CORRELATED_PAIRS_SQL
from candlewick.sources.inputs import Inputs
from tests.compare import connect_duckdb
from tests.rows import day, make_df, values

RETURN_SCHEMA = "symbol string, price_date date, log_return double"


def returns(spark, series: dict[str, dict]):
    rows = [
        (symbol, day(offset), r)
        for symbol in series
        for offset, r in series[symbol].items()
    ]
    return make_df(spark, RETURN_SCHEMA, rows)


# Ten bits is the hash width used for one million symbols.
@pytest.mark.parametrize("hash_bits", [None, 10])
def test_pairs_match_exact_results_with_at_least_90_percent_recall(
    spark, large_data, hash_bits
):
    exact = {
        row[:2]: row[2:]
        for row in connect_duckdb(large_data).sql(ALL_CORRELATED_PAIRS_SQL).fetchall()
    }
    returns_df = overnight_returns(
        daily_closes(Inputs(spark, large_data).read("raw_prices"))
    )
    pairs = find_correlated_pairs(returns_df, hash_bits=hash_bits).collect()
    assert len({row[:2] for row in pairs}) == len(pairs) >= 0.9 * len(exact) > 0
    assert all(row[2:] == approx(exact[row[:2]], rel=1e-9) for row in pairs)


def test_correlation_uses_common_dates_and_excludes_constant_returns(spark):
    log_returns = dict(enumerate(np.random.default_rng(0).normal(0, 0.03, 400)))
    series = {
        "LEAD": log_returns,
        "SPARSE": {offset: 2 * log_returns[offset] for offset in range(0, 400, 8)},
        "FIFTY": {offset: log_returns[offset] + 0.5 for offset in range(100, 150)},
        "SHORT": {offset: log_returns[offset] for offset in range(300, 349)},
        "OPPOSITE": {offset: -log_returns[offset] for offset in log_returns},
        "FLAT": dict.fromkeys(log_returns, 0.0),
        "STEADY": dict.fromkeys(log_returns, 0.1),
    }
    pairs_df = find_correlated_pairs(returns(spark, series))
    expected = [("FIFTY", "LEAD", 50), ("LEAD", "SPARSE", 50)]
    assert values(pairs_df, "symbol_a", "symbol_b", "n_days") == expected


def test_tiling_identical_series_preserves_all_pairs(spark):
    log_returns = dict(enumerate(np.random.default_rng(0).normal(0, 0.03, 60)))
    returns_df = returns(spark, {f"COPY{i}": log_returns for i in range(40)})
    assert find_correlated_pairs(returns_df, tile_symbols=10).count() == 40 * 39 // 2


def test_finds_pair_with_sparse_date_overlap_among_many_symbols(spark):
    noise = np.random.default_rng(0).normal(0, 0.03, (200, 540))
    series = {
        f"OTHER{i}": dict(enumerate(log_returns))
        for i, log_returns in enumerate(noise[1:])
    }
    series["A"] = {offset: r for offset, r in enumerate(noise[0]) if offset % 8 <= 4}
    series["B"] = {offset: r for offset, r in enumerate(noise[0]) if offset % 8 >= 4}
    pairs_df = find_correlated_pairs(returns(spark, series))
    assert values(pairs_df, "symbol_a", "symbol_b", "n_days") == [("A", "B", 67)]


def test_finds_pairs_despite_outliers_outside_common_dates(spark):
    series = {}
    for i, log_returns in enumerate(np.random.default_rng(0).normal(0, 0.03, (48, 53))):
        series[f"B{i}"] = {
            i + offset: r for offset, r in enumerate(log_returns) if offset != 26
        }
        series[f"A{i}"] = series[f"B{i}"] | {i + 26: 4.6}
    assert values(find_correlated_pairs(returns(spark, series)), "n_days") == [52] * 48
