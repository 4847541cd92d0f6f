"""Tests that moving averages are exact and their per-row cost is independent of window size."""

import re
from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

from candlewick.prices.mart import SMA_WINDOWS, price_mart
from tests.rows import make_bars_from_closes, values


def exact_mean(prices: list) -> Decimal | None:
    non_null = [Decimal(price) for price in prices if price is not None]
    with localcontext(prec=80, rounding=ROUND_HALF_UP):
        mean = round(sum(non_null) / len(non_null), 12) if non_null else None
        return mean if non_null and abs(mean) < 10**26 else None


def test_moving_averages_use_cumulative_frames_instead_of_sliding_frames(spark, capsys):
    price_mart(make_bars_from_closes(spark, [1, 2, 3])).explain()
    frame_start_pattern = (
        r"(?:sum|avg)\([^()]*\) windowspecdefinition\(.*?RowFrame, ([^,]*),"
    )
    assert set(re.findall(frame_start_pattern, capsys.readouterr().out)) == {
        "unboundedpreceding$()"
    }


def test_moving_averages_are_exact_at_rounding_ties_at_limits_and_after_overflow(
    either_spark,
):
    rng, prices = Random(0), []
    boundaries = [
        "79999.99999999",
        "80000",
        "999999999.99999999",
        "1000000000",
        f"{10**34 - 1}e-8",
    ]
    for sign in "+-":
        rounding_tie = [f"{sign}0.00000001", *["0"] * 31]
        prices += [
            *[None] * 50,
            *rounding_tie,
            *(sign + boundary for boundary in boundaries for _ in range(50)),
        ]
    prices += [f"{10**38 - 1}e-8"] * 3 + [f"{1 - 10**38}e-8"] * 3
    for digits in (34, 25, 18, 17, 15, 14, 13, 9, 2):
        samples = (f"{rng.randint(-(10**digits), 10**digits)}e-8" for _ in range(60))
        prices += [price if rng.random() < 0.9 else None for price in samples]

    rows = values(
        price_mart(make_bars_from_closes(either_spark, prices)),
        "price_date",
        *SMA_WINDOWS,
    )
    assert [row[1:] for row in rows] == [
        tuple(
            exact_mean(prices[:end][-window_size:])
            for window_size in SMA_WINDOWS.values()
        )
        for end in range(1, len(prices) + 1)
    ]
