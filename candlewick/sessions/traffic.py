"""Traffic metrics over time and by channel."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.times import seconds_between, time_bucket
from candlewick.operators.ordered import earlier_rows, rows_so_far
from candlewick.operators.quantiles import approximate_percentiles
from candlewick.sessions.summary import deduplicate_events

HAS_START = "session_start IS NOT NULL"


def compute_channel_daily_stats(summary: DataFrame) -> DataFrame:
    """Aggregate sessions, users, bounces, events and mean duration by channel and start date."""
    return (
        summary.where(HAS_START)
        .groupBy(F.col("session_start").cast("date").alias("session_date"), "channel")
        .agg(
            F.count("*").alias("n_sessions"),
            F.count_distinct("userid").alias("n_users"),
            F.count_if(F.col("event_count") == 1).alias("n_bounces"),
            F.sum("event_count").alias("n_events"),
            F.avg(_session_duration_seconds()).alias("mean_seconds"),
        )
    )


def compute_session_quantiles(
    summary: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of session duration (seconds) and event count per channel."""
    metrics_df = summary.where(HAS_START).select(
        "channel",
        _session_duration_seconds().alias("seconds"),
        F.col("event_count").cast("double").alias("events"),
    )
    unpivoted_df = metrics_df.unpivot("channel", None, "measure", "value")
    quantiles_df = approximate_percentiles(
        unpivoted_df, ["channel", "measure"], "value", percentiles
    )
    return quantiles_df.withColumnRenamed("n_rows", "n_sessions")


def split_into_visits(events: DataFrame, idle_seconds: int = 30 * 60) -> DataFrame:
    """Split sessions into numbered visits at inactivity gaps longer than ``idle_seconds``.

    Events are pre-aggregated into time buckets of that length, since such a gap cannot fit within
    one. This bounds each window partition by session duration, not event count, even for robots.
    """
    buckets = (
        deduplicate_events(events.where("ts IS NOT NULL"))
        .rows()
        .groupBy("sessionid", time_bucket(F.col("ts"), idle_seconds).alias("slot"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("n"),
        )
    )
    window = Window.partitionBy("sessionid").orderBy("slot")
    gap_seconds = seconds_between(F.lag("last_ts").over(window), F.col("first_ts"))
    return (
        buckets.withColumn("opens", F.when(gap_seconds <= idle_seconds, 0).otherwise(1))
        .withColumn("visit_no", F.sum("opens").over(rows_so_far(window)))
        .groupBy("sessionid", "visit_no")
        .agg(
            F.min("first_ts").alias("visit_start"),
            F.max("last_ts").alias("visit_end"),
            F.sum("n").alias("event_count"),
        )
    )


def compute_peak_concurrency(sessions: DataFrame) -> DataFrame:
    """Compute the daily peak of concurrent sessions and the time it was first reached.

    Concurrency is measured at session starts, so days without a start are omitted. It is a global
    running sum, rolled up from timestamps to minutes to days. Each level keeps only its net change
    and local peak, so the only unpartitioned window processes one row per day.
    """
    boundary_events = F.array(
        F.struct(F.col("session_start").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("session_end").alias("at"), F.lit(-1).alias("change")),
    )
    n_starts = F.nullifzero(F.count_if(F.col("change") > 0))
    # Session ends are inclusive, so starts are counted before ends at the same timestamp.
    spans = (
        sessions.where(HAS_START)
        .select(F.inline(boundary_events))
        .groupBy("at")
        .agg(F.sum("change").alias("net"), n_starts.alias("peak"))
    )
    spans = _combine_spans(spans, time_bucket(F.col("at"), 60))
    daily_spans = _combine_spans(spans, F.col("at").cast("date"))
    prior_net_change = F.zeroifnull(
        F.sum("net").over(earlier_rows(Window.orderBy("at")))
    )
    return daily_spans.select(
        F.col("at").cast("date").alias("session_date"),
        (F.col("peak") + prior_net_change).alias("peak_sessions"),
        F.col("at").alias("peak_at"),
    ).where("peak_sessions IS NOT NULL")


def _combine_spans(spans: DataFrame, period: Column) -> DataFrame:
    """Roll up spans to one row per period, with ``at`` set to the earliest time of its peak."""
    prior_net_change = F.sum("net").over(
        earlier_rows(Window.partitionBy("period").orderBy("at"))
    )
    earliest_peak = F.min(F.struct(F.col("peak").isNull(), -F.col("peak"), "at"))
    return (
        spans.withColumn("period", period)
        .withColumn("peak", F.col("peak") + F.zeroifnull(prior_net_change))
        .groupBy("period")
        .agg(
            earliest_peak["at"].alias("at"),
            F.sum("net").alias("net"),
            F.max("peak").alias("peak"),
        )
    )


def _session_duration_seconds() -> Column:
    return seconds_between(F.col("session_start"), F.col("session_end"))
