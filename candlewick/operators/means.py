"""Exact moving averages of a measure, at a per-row cost independent of the window size.

Spark recomputes a sliding window's sum for every row, and high-precision decimals are slow to add.
This module computes each window sum as the difference of two cumulative sums. Integer and
fractional parts are summed separately as exact integers, so a very large value causes no precision
loss in later windows.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from candlewick.operators.ordered import earlier_rows

# Measures have 8 decimal places and means have 12.
_FRACTION_SCALE = 10**8
_EXTRA_PRECISION_SCALE = 10**4
# Below this threshold, twice the sum scaled by 10^12 fits in a long.
_SMALL_SUM = 4_000_000

_SUMMANDS = ("_filled", "_fraction", "_whole", "_huge")


def with_summands(df: DataFrame, measure: str) -> DataFrame:
    """Add the helper columns that :func:`moving_means` sums, unless they already exist.

    Adding them before other calculations over the same window lets Spark evaluate all in one pass.
    Integer parts with more than nine digits are kept as decimals in ``_huge`` to avoid overflow.
    """
    if set(_SUMMANDS) <= set(df.columns):
        return df
    unscaled_value = (
        f"bigint(try_cast({measure} AS DECIMAL(17, 8)) * {_FRACTION_SCALE})"
    )
    summand_exprs = (
        f"nvl2({measure}, 1L, 0L)",
        f"coalesce(_units % {_FRACTION_SCALE}, bigint({measure} % 1 * {_FRACTION_SCALE}))",
        f"_units div {_FRACTION_SCALE}",
        f"if(_units IS NULL, CAST({measure} - {measure} % 1 AS DECIMAL(30, 0)), NULL)",
    )
    summands = dict(zip(_SUMMANDS, map(F.expr, summand_exprs)))
    return (
        df.withColumn("_units", F.expr(unscaled_value))
        .withColumns(summands)
        .drop("_units")
    )


def moving_means(
    df: DataFrame, measure: str, window: WindowSpec, window_sizes: Mapping[str, int]
) -> DataFrame:
    """Add a trailing mean of ``measure`` per window size, including the current row.

    Nulls are ignored. Means are rounded half up to 12 decimal places, and are null if they have
    more than 26 integer digits.
    """
    cumulative_sums = {
        f"{part}_back_{size}": F.sum(part).over(earlier_rows(window, size))
        for size in (0, *window_sizes.values())
        for part in _SUMMANDS
    }
    window_sums = {
        f"{part}_of_{size}": F.expr(
            f"coalesce({part}_back_0 - {part}_back_{size}, {part}_back_0)"
        )
        for size in window_sizes.values()
        for part in _SUMMANDS
    }
    means = {
        name: _mean(*(f"{part}_of_{size}" for part in _SUMMANDS))
        for name, size in window_sizes.items()
    }
    with_sums = (
        with_summands(df, measure).withColumns(cumulative_sums).withColumns(window_sums)
    )
    return with_sums.withColumns(means).drop(*_SUMMANDS, *cumulative_sums, *window_sums)


def _mean(n: str, fraction_sum: str, integer_sum: str, overflow_sum: str) -> Column:
    """Compute the mean of ``n`` values from their summed parts, using longs where the sum fits."""
    unscaled_sum = f"({integer_sum} * {_FRACTION_SCALE} + {fraction_sum})"
    rounded = f"({unscaled_sum} * {2 * _EXTRA_PRECISION_SCALE} + if({unscaled_sum} < 0, -{n}, {n})) div (2 * {n})"

    integer_total = f"try_cast(coalesce({overflow_sum}, 0) + coalesce({integer_sum}, 0) AS DECIMAL(29, 0))"
    total = f"{integer_total} + {fraction_sum} * 1e-8BD"
    # Adding 38-digit decimals would lose the last decimal place, so concatenate the parts as text.
    digits = f"""concat(
        if(total < 0, '-', ''),
        string(CAST(abs(total - total % int({n})) / int({n}) AS DECIMAL(38, 0))),
        substring(string(round(abs(total % int({n})) / int({n}), 12) + 1), 2))"""
    return F.expr(
        f"""CASE
        WHEN {n} = 0 THEN NULL
        WHEN ({overflow_sum} IS NULL OR {overflow_sum} = 0) AND abs({integer_sum}) < {_SMALL_SUM}
            THEN ({rounded}) * 1e-12BD
        ELSE try_cast(transform(array({total}), total -> {digits})[0] AS DECIMAL(38, 12)) END"""
    )
