"""Approximate percentiles from mergeable sketches, which avoid sorting a group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The maximum rank error of a percentile is the group size divided by this value.
ACCURACY = 1000


def approximate_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return approximate percentiles of ``value_col``, one row per group and ``percentile``.

    Each result is an observed value, and ``n_rows`` is the group's exact non-null count.
    """
    estimates = F.percentile_approx(
        value_col, [percentile / 100 for percentile in percentiles], ACCURACY
    )
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "found")
    return (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*keys)
        .agg(F.count("*").alias("n_rows"), estimates.alias("found"))
        .select(
            *keys, "n_rows", F.explode(by_percentile).alias("percentile", value_col)
        )
        .select(*keys, "percentile", "n_rows", value_col)
    )
