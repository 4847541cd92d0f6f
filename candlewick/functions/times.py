"""Date and time arithmetic that is independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlewick.schemas import TIMESTAMP

# Number of days before the run date that a daily run fetches.
LOOKBACK_DAYS = 365


def utc_now() -> datetime:
    """Return the current time as a naive UTC ``datetime``."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a naive UTC ``datetime`` to a timestamp literal."""
    return F.lit(timestamp.isoformat()).cast(TIMESTAMP)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing ``timestamp``."""
    return F.floor(
        (timestamp - timestamp_literal(datetime.min)).cast("long") / bucket_seconds
    )


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return timestamp.cast("date").cast(TIMESTAMP) + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day.cast("date"), "week")


def in_lookback(
    day: Column, run_date: Column | date, lookback_days: int = LOOKBACK_DAYS
) -> Column:
    """Check whether ``day`` is in the lookback window, which excludes ``run_date`` itself."""
    return F.datediff(F.lit(run_date), day).between(1, lookback_days)
