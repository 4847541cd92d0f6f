"""Price returns, computed as doubles because dividing measures keeps only six decimal places."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def growth_ratio(previous: Column, current: Column) -> Column:
    """Return ``current / previous``, or null if either is null or ``previous`` is zero."""
    return F.try_divide(current.cast("double"), previous.cast("double"))


def percent_change(previous: Column, current: Column) -> Column:
    """Return the percentage change from ``previous`` to ``current``."""
    return (growth_ratio(previous, current) - 1) * 100


def log_change(previous: Column, current: Column) -> Column:
    """Compute the log return, ``ln(current / previous)``."""
    return F.log(growth_ratio(previous, current))


def clip(value: Column, limit: Column | float) -> Column:
    """Clip ``value`` to ``[-limit, limit]``, preserving nulls."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def has_variation(column: str) -> Column:
    """Check whether a group's values differ. Rounding makes variance unreliable for this."""
    return F.min(column) < F.max(column)


def correlation(x: str, y: str) -> Column:
    """Compute the Pearson correlation over a group, or null if either column is constant."""
    return F.when(
        has_variation(x) & has_variation(y),
        F.covar_pop(x, y) / (F.stddev_pop(x) * F.stddev_pop(y)),
    )
