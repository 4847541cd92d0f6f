"""Approximate heavy-hitter detection in a single scan, without shuffling the input rows."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_values(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return the values that occur in at least a ``min_support`` fraction of non-null rows.

    Each task builds a mergeable sketch of ``column`` with ``10 / min_support`` counters.
    ``estimated_rows`` never underestimates, and overestimates by less than ``min_support / 3`` of
    the rows. Values within that margin of the threshold may be returned as false positives.
    """
    max_items = ceil(2 / min_support)
    n_counters = ceil(10 / min_support)
    sketch = F.call_function(
        "approx_top_k", F.col(column), F.lit(max_items), F.lit(n_counters)
    )
    return (
        df.where(F.col(column).isNotNull())
        .agg(sketch.alias("_top"), F.count("*").alias("_total"))
        .select("_total", F.inline("_top").alias(column, "estimated_rows"))
        .where(F.col("estimated_rows") / F.col("_total") >= min_support)
        .drop("_total")
    )
