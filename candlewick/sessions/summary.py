"""Session summaries with deduplicated events and one owner (user and channel) per session.

Both inputs are deduplicated or aggregated before the join, which avoids fan-out for sessions with
many channel rows and many events.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.skew import Split, split_hot_groups
from candlewick.schemas import SESSION_SUMMARY

HAS_SESSION_ID = "sessionid IS NOT NULL"
# A session's owner is its first channel row when sorted by user, then channel, nulls last.
OWNER_SORT_KEY = "struct(userid IS NULL AS anonymous, userid, channel IS NULL AS unattributed, channel)"


def resolve_session_owners(channels: DataFrame) -> DataFrame:
    """Return one ``sessionid, userid, channel`` row per session, by lowest ``OWNER_SORT_KEY``."""
    owners = (
        channels.where(HAS_SESSION_ID)
        .groupBy("sessionid")
        .agg(F.min(F.expr(OWNER_SORT_KEY)).alias("owner"))
    )
    return owners.select("sessionid", "owner.userid", "owner.channel")


def deduplicate_events(events: DataFrame) -> Split:
    """Deduplicate events by session id and timestamp, treating null timestamps as equal.

    Regular sessions are partitioned by id, so downstream per-session steps can reuse the shuffle.
    Hot sessions, typically robots, are deduplicated map-side and then shuffled by id and timestamp.
    """
    window = Window.partitionBy("sessionid").orderBy("ts")
    is_first_occurrence = F.row_number().over(window) == F.rank().over(window)
    return split_hot_groups(
        events.where(HAS_SESSION_ID).select("sessionid", "ts"), ["sessionid"]
    ).map(
        lambda df: df.withColumn("keep", is_first_occurrence)
        .where("keep")
        .drop("keep"),
        lambda df: df.distinct(),
    )


def session_spans(events: DataFrame) -> DataFrame:
    """Return the first timestamp, last timestamp and row count of each session."""
    return events.groupBy("sessionid").agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.count("*").alias("event_count"),
    )


def summarize_sessions(channels: DataFrame, events: DataFrame) -> DataFrame:
    """Return the owner, start, end and event count of each session present in both tables."""
    joined = (
        deduplicate_events(events)
        .map(session_spans)
        .lookup(resolve_session_owners(channels), "inner")
    )
    return joined.rows().select(SESSION_SUMMARY.names)


def compute_session_times(channels: DataFrame, events: DataFrame) -> DataFrame:
    """Return the session summary without event counts, which avoids deduplicating events."""
    return resolve_session_owners(channels).join(
        session_spans(events).drop("event_count"), "sessionid"
    )


def attribute_events(channels: DataFrame, events: DataFrame) -> DataFrame:
    """Join deduplicated events to their session's user and channel, dropping unmatched events."""
    joined = deduplicate_events(events).lookup(
        resolve_session_owners(channels), "inner"
    )
    return joined.rows().select("userid", "sessionid", "channel", "ts")
