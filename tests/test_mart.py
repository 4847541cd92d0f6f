"""Tests for indicators and signals, using series that can be verified by hand."""

from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

import pandas as pd
import pytest
from pytest import approx

from candlewick.prices import signals
from candlewick.prices.audits import price_spikes
from candlewick.prices.closes import (
    calendar_indicators,
    daily_closes,
    exponential_averages,
)
from candlewick.prices.dashboard import (
    compare_raw_to_features,
    filter_prices,
    symbol_trend,
)
from candlewick.prices.mart import (
    SMA_WINDOWS,
    get_latest_mart_rows,
    price_mart,
    build_price_series,
)
from candlewick.schemas import BAR
from candlewick.sources.inputs import create_ticker_list
from tests.rows import bar, make_bars_from_closes, day, make_df, values

RISING_CLOSES = list(range(1, 61))


def collect_sorted_by_date(df) -> list:
    return sorted(df.collect(), key=lambda row: row.price_date)


@pytest.mark.parametrize("days_apart", [1, 3])
def test_indicators_use_row_based_windows_and_allow_partial_frames(
    either_spark, days_apart
):
    rows = collect_sorted_by_date(
        price_mart(make_bars_from_closes(either_spark, RISING_CLOSES, step=days_apart))
    )
    assert {row_no: tuple(rows[row_no - 1][3:]) for row_no in (1, 5, 6, 21, 60)} == {
        1: (1, 1, 1, None, 0),
        5: (3, 3, 3, None, 0),
        6: (4, 3.5, 3.5, 500, 1),
        21: (19, 11.5, 11, 31.25, 1),
        60: (58, 50.5, 35.5, approx(100 / 11), 1),
    }


def test_averages_skip_nulls_and_momentum_requires_nonzero_base(spark):
    rows = collect_sorted_by_date(
        price_mart(
            make_bars_from_closes(spark, [None, 0, 10, None, 20, 30, 40, 50, 60, None])
        )
    )
    assert [row.sma_5 for row in rows] == [None, 0, 5, 5, 10, 15, 25, 35, 40, 45]
    assert [row.momentum_5d_pct for row in rows] == [*[None] * 7, 400, None, None]


def test_flat_series_is_never_bullish(spark):
    assert (
        values(
            price_mart(make_bars_from_closes(spark, [0.1] * 30)), "bull_signal_cross"
        )
        == [0] * 30
    )


def test_averages_are_exact_at_any_magnitude(either_spark):
    rng = Random(0)
    unscaled_prices = [
        rng.randint(-(10**digits), 10**digits)
        for digits in range(1, 29)
        for _ in range(6)
    ]
    prices = [Decimal(unscaled).scaleb(-8) for unscaled in unscaled_prices]
    rows = collect_sorted_by_date(
        price_mart(make_bars_from_closes(either_spark, prices))
    )
    with localcontext(prec=60, rounding=ROUND_HALF_UP):
        for name, window_size in SMA_WINDOWS.items():
            frames = [prices[:end][-window_size:] for end in range(1, len(prices) + 1)]
            assert [row[name] for row in rows] == [
                round(sum(f) / len(f), 12) for f in frames
            ]


@pytest.mark.parametrize("absurd", [10**28, 10**29, 9 * 10**29])
def test_overflowing_close_nulls_only_averages_that_include_it(spark, absurd):
    raw = make_bars_from_closes(spark, [1, absurd, *RISING_CLOSES])
    rows = collect_sorted_by_date(price_mart(raw))
    assert [row.sma_5 for row in rows] == [1, *[None] * 5, *range(3, 59)]
    assert (
        get_latest_mart_rows(raw).collect() == rows[-1:]
        and rows[-1].bull_signal_cross == 1
    )


def test_large_intermediate_sum_does_not_overflow_average(spark):
    assert (
        values(price_mart(make_bars_from_closes(spark, [3 * 10**24] * 60)), "sma_50")
        == [3 * 10**24] * 60
    )


def test_symbols_are_case_normalized_but_not_trimmed(spark):
    raw = make_df(spark, BAR, [bar("élm", 0, 4), bar("ÉLM", 0, 2), bar(" ÉLM", 1, 9)])
    assert values(price_mart(raw), "symbol", "sma_5") == [
        (" ÉLM", 9),
        ("ÉLM", 2),
        ("ÉLM", 3),
    ]


def test_latest_mart_row_matches_last_row_of_full_mart(spark):
    raw = make_bars_from_closes(spark, [*RISING_CLOSES, None])
    assert (
        get_latest_mart_rows(raw).collect()
        == collect_sorted_by_date(price_mart(raw))[-1:]
    )


def test_filter_prices_uses_inclusive_bounds_and_preserves_values(spark):
    mart = price_mart(
        make_bars_from_closes(spark, RISING_CLOSES).union(
            make_bars_from_closes(spark, RISING_CLOSES, "B")
        )
    )
    filtered = filter_prices(
        mart, create_ticker_list(spark, " a,,unknown"), day(20), day(22)
    )
    assert (
        collect_sorted_by_date(filtered)
        == collect_sorted_by_date(mart.where("symbol = 'A'"))[20:23]
    )
    assert filter_prices(mart).count() == 120


def test_symbol_trend_is_sorted_by_date_descending(either_spark):
    raw = make_bars_from_closes(either_spark, RISING_CLOSES).union(
        make_bars_from_closes(either_spark, RISING_CLOSES, "B")
    )
    rows = symbol_trend(raw, "A").collect()
    assert [(row.row_no, row.close) for row in rows] == list(
        zip(RISING_CLOSES, reversed(RISING_CLOSES))
    )
    assert symbol_trend(raw, "UNKNOWN").collect() == []


def test_raw_rows_join_all_matching_feature_rows_in_descending_date_order(either_spark):
    bars = [bar("A", 0, 1), bar("A", 0, 2), bar("a", 0, 3), bar("A", 1, 4)]
    rows = compare_raw_to_features(make_df(either_spark, BAR, bars)).collect()
    assert [row.price_date for row in rows] == [day(1)] + [day(0)] * 6
    assert sorted(row.raw_close for row in rows) == [1, 1, 1, 2, 2, 2, 4]


def test_hot_join_key_in_non_skewed_symbol_produces_all_pairs(spark):
    raw = make_df(spark, BAR, [bar("A", 0, 1)] * 2000 + [bar("A", 1, None)] * 2)
    counts_by_close = compare_raw_to_features(raw).groupBy("raw_close").count()
    assert dict(counts_by_close.collect()) == {1: 2000 * 2000, None: 4}


def test_crossings_streaks_and_latest_signals_are_consistent(either_spark):
    series = build_price_series(
        make_bars_from_closes(either_spark, [10] * 5 + [11, 22, 1, 1, 1, 90, 99])
    )
    crossings = values(
        signals.find_signal_crossings(series), "crossing_no", "price_date", "direction"
    )
    assert crossings == [(1, day(5), "up"), (2, day(8), "down"), (3, day(10), "up")]
    streaks = values(
        signals.find_bullish_streaks(series), "streak_no", "n_rows", "ongoing"
    )
    assert streaks == [(1, 3, False), (2, 2, True)]
    assert values(signals.latest_signals(series), "signal_since", "signal_rows") == [
        (day(10), 2)
    ]


def test_calendar_indicators_forward_fill_missing_days(spark):
    rows = collect_sorted_by_date(
        calendar_indicators(daily_closes(make_bars_from_closes(spark, [2, 6], step=3)))
    )
    expected = [(False, 2), (True, 2), (True, 2), (False, 3)]
    assert [(row.carried, row.sma_5d) for row in rows] == expected


def test_exponential_averages_match_pandas_ewm_on_long_series(spark):
    rng = Random(0)
    prices = [
        round(rng.uniform(1, 9) * rng.choice([1] * 99 + [1e4]), 4) for _ in range(1700)
    ]
    rows = collect_sorted_by_date(
        exponential_averages(
            daily_closes(make_bars_from_closes(spark, prices)), spans=(2, 50, 900)
        )
    )
    for span in (2, 50, 900):
        expected = pd.Series(prices).ewm(span=span, adjust=False).mean().tolist()
        assert [row[f"ema_{span}"] for row in rows] == approx(expected, rel=1e-10)


def test_price_spikes_flags_only_transient_jumps(spark):
    prices = [900, 5, 5, 500, 5, 5, 0.05, 5, 5, 600, 600, 1]
    spikes = price_spikes(daily_closes(make_bars_from_closes(spark, prices)))
    assert values(spikes, "price_date", "direction") == [
        (day(3), "up"),
        (day(6), "down"),
    ]


@pytest.mark.parametrize("usual", ["0.07", "0.00000003", "1234567890123456.7"])
def test_10x_spike_threshold_is_exact_and_inclusive(spark, usual):
    low, high = Decimal(usual), Decimal(usual) * 10
    prices = [low, high, low, low, high - Decimal("1e-8"), low, low, 10**29, low]
    spikes = price_spikes(daily_closes(make_bars_from_closes(spark, prices)))
    assert values(spikes, "price_date") == [day(1), day(7)]
