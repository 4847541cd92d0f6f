"""User-level session aggregations. A user's sessions are ordered by start time, then session id."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.times import week_start
from candlewick.operators.components import connected_components
from candlewick.operators.ordered import with_row_numbers
from candlewick.operators.skew import lookup_join, split_hot_groups
from candlewick.sessions.summary import HAS_SESSION_ID, resolve_session_owners
from candlewick.sources.scratch import materialize

HAS_USER = "userid IS NOT NULL"

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
_SKETCH_BITS = 14


def filter_identified_sessions(sessions: DataFrame) -> DataFrame:
    """Return sessions with a non-null user id and start time."""
    return sessions.where(HAS_USER).where("session_start IS NOT NULL")


def compute_channel_attribution(summary: DataFrame) -> DataFrame:
    """Compute each user's first- and last-touch channel and time, plus session and event counts."""
    return (
        filter_identified_sessions(summary)
        .groupBy("userid")
        .agg(
            F.min(_visit_struct())["channel"].alias("first_channel"),
            F.max(_visit_struct())["channel"].alias("last_channel"),
            F.min("session_start").alias("first_seen"),
            F.max("session_end").alias("last_seen"),
            F.count("*").alias("n_sessions"),
            F.sum("event_count").alias("n_events"),
        )
    )


def compute_cohort_retention(sessions: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by the week and channel of the first session.

    Both window functions run on pre-aggregated data, with one row per week in each partition.
    """
    cohort_keys = ["cohort_week", "first_channel"]
    active_weeks = (
        filter_identified_sessions(sessions)
        .groupBy("userid", week_start(F.col("session_start")).alias("week"))
        .agg(F.min(_visit_struct()).alias("visit"))
        .withColumn("first", F.min("visit").over(Window.partitionBy("userid")))
    )
    cohort_week = week_start(F.col("first.session_start"))
    return (
        active_weeks.groupBy(
            cohort_week.alias("cohort_week"),
            F.col("first.channel").alias("first_channel"),
            (F.datediff("week", cohort_week) / 7).cast("int").alias("weeks_later"),
        )
        .agg(F.count("*").alias("active_users"))
        # Every member is active in week 0, so the maximum equals the cohort size.
        .withColumn(
            "cohort_users", F.max("active_users").over(Window.partitionBy(*cohort_keys))
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def count_channel_transitions(sessions: DataFrame) -> DataFrame:
    """Count channel transitions between users' consecutive sessions, including self-transitions."""
    # Materialize to avoid recomputing the sessions when sampling and sorting hot users.
    visits = materialize(
        filter_identified_sessions(sessions).select(
            "userid", _visit_struct().alias("visit")
        )
    )
    transitions = (
        with_row_numbers(split_hot_groups(visits, ["userid"]), ["visit"])
        .with_neighbours("visit", previous=-1)
        .rows()
        .where("previous IS NOT NULL")
        .groupBy(
            F.col("previous.channel").alias("from_channel"),
            F.col("visit.channel").alias("to_channel"),
        )
        .agg(F.count("*").alias("n_transitions"))
    )
    total_outgoing = F.sum("n_transitions").over(Window.partitionBy("from_channel"))
    return transitions.withColumn("share", F.col("n_transitions") / total_outgoing)


def active_users(
    channels: DataFrame, events: DataFrame, window_days: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct users over trailing windows ending on each day with user activity.

    One HyperLogLog sketch is built per day. Longer windows are unions of those sketches, so their
    cost doesn't grow with the number of users.
    """
    daily_sketches = (
        events.where("ts IS NOT NULL")
        .select("sessionid", F.col("ts").cast("date").alias("day"))
        .distinct()
        .join(resolve_session_owners(channels).where(HAS_USER), "sessionid")
        .groupBy("day")
        .agg(F.hll_sketch_agg("userid", _SKETCH_BITS).alias("users"))
    )
    return (
        daily_sketches.withColumn("window_days", F.explode(F.lit(list(window_days))))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("window_days") - 1)))
        .groupBy(F.date_add("day", "age").alias("activity_date"), "window_days")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("active_users"),
            F.min("age").alias("days_idle"),
        )
        .where("days_idle = 0")
        .drop("days_idle")
    )


def group_linked_users(channels: DataFrame) -> DataFrame:
    """Group users into connected components linked by shared session ids.

    Each user is linked to the session's minimum user id, which avoids generating all user pairs.
    """
    user_sessions = channels.where(HAS_USER).select("userid", "sessionid")
    valid_sessions = user_sessions.where(HAS_SESSION_ID)
    hubs = (
        valid_sessions.groupBy("sessionid")
        .agg(F.min("userid").alias("hub"), F.max("userid").alias("greatest"))
        .where("hub < greatest")
    )
    edges = lookup_join(valid_sessions, hubs, ["sessionid"], "inner")
    components = connected_components(edges.select("userid", "hub")).toDF(
        "userid", "group_id"
    )
    group_sizes = components.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return (
        user_sessions.select("userid")
        .distinct()
        .join(
            lookup_join(components, group_sizes, ["group_id"], "inner"),
            "userid",
            "left",
        )
        .select(
            "userid",
            F.coalesce("group_id", "userid").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def _visit_struct() -> Column:
    return F.struct("session_start", "sessionid", "channel")
