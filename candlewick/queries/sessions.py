"""Queries for the session summary, its data quality checks, and traffic and user reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators.frequent import frequent_values
from candlewick.plans import sessions, tables
from candlewick.sessions import audits, reviews, scoring, summary, traffic, users
from candlewick.sources.inputs import Inputs
from candlewick.sources.warehouse import Warehouse

SESSION_TABLES = ("user_session_channel", "session_timestamp")
HEAVY_SESSION_SHARE = 0.001
RETURN_CUTOFF = date(2025, 6, 1)

_OWNERS_SQL = """(
    FROM user_session_channel
    QUALIFY row_number() OVER (
        PARTITION BY sessionid ORDER BY userid NULLS LAST, channel NULLS LAST) = 1)"""


def session_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated events enriched with their user and channel."""
    return summary.attribute_events(*_read_session_inputs(spark, data_dir))


SESSION_EVENTS_SQL = f"""
SELECT DISTINCT userid, sessionid, channel, ts
FROM {_OWNERS_SQL} JOIN session_timestamp USING (sessionid)"""


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, count and validate the session summary, then return the stored table."""
    warehouse = Warehouse.scratch(spark)
    sessions.build_session_summary(warehouse, *_read_session_inputs(spark, data_dir))
    return warehouse.table(tables.SESSION_SUMMARY).read()


SESSION_SUMMARY_SQL = f"""
SELECT userid, sessionid, channel,
    min(ts) AS session_start, max(ts) AS session_end, count(*) AS event_count
FROM ({SESSION_EVENTS_SQL}) GROUP BY ALL"""

_USER_SESSIONS_SQL = f"""(
    SELECT *, row_number() OVER (PARTITION BY userid ORDER BY session_start, sessionid) AS nth
    FROM ({SESSION_SUMMARY_SQL}) WHERE userid IS NOT NULL AND session_start IS NOT NULL)"""


def duplicate_session_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the channel input and the published summary for duplicate session IDs."""
    channels, events = _read_session_inputs(spark, data_dir)
    summary_df = sessions.publish_session_summary(
        Warehouse.scratch(spark), channels, events
    )
    return audits.count_duplicate_sessions(
        {"user_session_channel": channels, "session_summary": summary_df}
    )


_GATE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS dup_sessions, count(*) = 0 AS passed
    FROM (SELECT sessionid FROM {table} GROUP BY sessionid HAVING count(*) > 1)"""
    for table in ("user_session_channel", "session_summary")
)
DUPLICATE_SESSION_GATE_SQL = (
    f"WITH session_summary AS ({SESSION_SUMMARY_SQL}) {_GATE_SQL}"
)


def session_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions with conflicting users or channels that the summary must resolve."""
    return audits.find_session_conflicts(*_read_session_inputs(spark, data_dir))


SESSION_CONFLICTS_SQL = """
SELECT sessionid, count(DISTINCT (userid, channel)) AS n_pairs,
    count(DISTINCT [userid]) AS n_users, count(DISTINCT [channel]) AS n_channels,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM session_timestamp) e
        WHERE e.sessionid = c.sessionid) AS event_count
FROM user_session_channel c WHERE sessionid IS NOT NULL GROUP BY sessionid HAVING n_pairs > 1"""


def unmatched_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows dropped from the summary because their join key is null or unmatched."""
    return audits.find_unmatched_sessions(
        dict(zip(SESSION_TABLES, _read_session_inputs(spark, data_dir)))
    )


UNMATCHED_SESSIONS_SQL = """
SELECT 'user_session_channel' AS table_name, sessionid, count(*) AS n_rows
FROM user_session_channel ANTI JOIN session_timestamp USING (sessionid) GROUP BY sessionid
UNION ALL
SELECT 'session_timestamp', sessionid, count(*)
FROM session_timestamp ANTI JOIN user_session_channel USING (sessionid) GROUP BY sessionid"""


def channel_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily traffic per channel: sessions, users, events, bounces and mean duration."""
    return traffic.compute_channel_daily_stats(_load_session_summary(spark, data_dir))


CHANNEL_DAILY_STATS_SQL = f"""
SELECT session_start::DATE AS session_date, channel, count(*) AS n_sessions,
    count(DISTINCT userid) AS n_users, count(*) FILTER (event_count = 1) AS n_bounces,
    sum(event_count)::BIGINT AS n_events,
    avg(epoch_us(session_end) - epoch_us(session_start)) / 1e6 AS mean_seconds
FROM ({SESSION_SUMMARY_SQL}) WHERE session_start IS NOT NULL GROUP BY ALL"""


def split_idle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sessions into visits at inactivity gaps longer than 30 minutes."""
    return traffic.split_into_visits(Inputs(spark, data_dir).read("session_timestamp"))


SPLIT_IDLE_SESSIONS_SQL = """
WITH marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER w + INTERVAL 30 MINUTE, true) AS opens
    FROM (SELECT DISTINCT * FROM session_timestamp WHERE sessionid IS NOT NULL AND ts IS NOT NULL)
    WINDOW w AS (PARTITION BY sessionid ORDER BY ts))
SELECT sessionid, visit_no, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS event_count
FROM (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY sessionid ORDER BY ts))::BIGINT AS visit_no
    FROM marked)
GROUP BY ALL"""


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent sessions per day."""
    return traffic.compute_peak_concurrency(_load_session_times(spark, data_dir))


PEAK_CONCURRENT_SESSIONS_SQL = f"""
WITH sessions AS ({SESSION_SUMMARY_SQL})
SELECT peak_at::DATE AS session_date, count(*) AS peak_sessions, peak_at
FROM (SELECT DISTINCT session_start AS peak_at FROM sessions)
JOIN sessions ON peak_at BETWEEN session_start AND session_end
GROUP BY peak_at
QUALIFY row_number() OVER (PARTITION BY session_date ORDER BY peak_sessions DESC, peak_at) = 1"""


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of session duration and event count per channel."""
    return traffic.compute_session_quantiles(_load_session_summary(spark, data_dir))


SORTED_SESSION_SIZES_SQL = f"""
SELECT channel, struct_pack(
    seconds := list_sort(list((epoch_us(session_end) - epoch_us(session_start)) / 1e6)),
    events := list_sort(list(event_count)))
FROM ({SESSION_SUMMARY_SQL}) WHERE session_start IS NOT NULL GROUP BY channel"""


def approx_heavy_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter session IDs, typically bots, with at least 0.1% of all events."""
    events = Inputs(spark, data_dir).read("session_timestamp")
    return frequent_values(events, "sessionid", HEAVY_SESSION_SHARE)


ROWS_PER_SESSION_SQL = """
SELECT sessionid, count(*) FROM session_timestamp WHERE sessionid IS NOT NULL GROUP BY sessionid"""


def robot_session_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute timing features and a bot score for each session."""
    return scoring.compute_robot_scores(*_read_session_inputs(spark, data_dir))


def learned_robot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the bot probability of each live or holdout session, using past reviews as labels."""
    inputs = Inputs(spark, data_dir)
    events = inputs.read("session_timestamp").union(inputs.read("audit_events"))
    return reviews.predict_robot_scores(events, inputs.read("session_reviews"))


def human_channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily traffic per channel, excluding sessions flagged as bots."""
    return traffic.compute_channel_daily_stats(
        robot_session_scores(spark, data_dir).where("NOT is_robot")
    )


def user_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions per user with first-touch and last-touch channel attribution."""
    return users.compute_channel_attribution(_load_session_summary(spark, data_dir))


USER_CHANNEL_ATTRIBUTION_SQL = f"""
SELECT userid, first(channel ORDER BY nth) AS first_channel,
    last(channel ORDER BY nth) AS last_channel, min(session_start) AS first_seen,
    max(session_end) AS last_seen, count(*) AS n_sessions, sum(event_count)::BIGINT AS n_events
FROM {_USER_SESSIONS_SQL} GROUP BY userid"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly user retention for cohorts defined by first-session week and channel."""
    return users.compute_cohort_retention(_load_session_times(spark, data_dir))


COHORT_RETENTION_SQL = f"""
WITH visits AS (
    SELECT *, date_trunc('week', session_start)::DATE AS week FROM {_USER_SESSIONS_SQL}),
members AS (
    SELECT userid, week AS cohort_week, channel AS first_channel,
        count(*) OVER (PARTITION BY week, channel) AS cohort_users
    FROM visits WHERE nth = 1)
SELECT cohort_week, first_channel, ((week - cohort_week) // 7)::INT AS weeks_later,
    count(DISTINCT userid) AS active_users, cohort_users, active_users / cohort_users AS retention
FROM visits JOIN members USING (userid)
GROUP BY cohort_week, first_channel, weeks_later, cohort_users"""


def channel_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count channel transitions between each user's consecutive sessions."""
    return users.count_channel_transitions(_load_session_times(spark, data_dir))


CHANNEL_TRANSITIONS_SQL = f"""
WITH visits AS {_USER_SESSIONS_SQL}
SELECT a.channel AS from_channel, b.channel AS to_channel, count(*) AS n_transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY a.channel) AS share
FROM visits a JOIN visits b ON a.userid = b.userid AND a.nth + 1 = b.nth
GROUP BY a.channel, b.channel"""


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users for each day."""
    return users.active_users(*_read_session_inputs(spark, data_dir))


EXACT_ACTIVE_USERS_SQL = f"""
WITH active AS (
    SELECT DISTINCT userid, ts::DATE AS day FROM ({SESSION_EVENTS_SQL})
    WHERE userid IS NOT NULL AND ts IS NOT NULL)
SELECT activity_date, window_days, count(DISTINCT userid) AS active_users
FROM (SELECT DISTINCT day AS activity_date, unnest([1, 7, 30]) AS window_days FROM active)
JOIN active ON day > activity_date - window_days AND day <= activity_date GROUP BY ALL"""


def linked_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user IDs into connected components linked by shared session IDs."""
    return users.group_linked_users(
        Inputs(spark, data_dir).read("user_session_channel")
    )


LINKED_USERS_SQL = """
WITH RECURSIVE links AS (
    SELECT DISTINCT a.userid AS one, b.userid AS other
    FROM user_session_channel a JOIN user_session_channel b USING (sessionid) WHERE one <> other),
reach AS (
    SELECT userid, userid AS reached FROM user_session_channel WHERE userid IS NOT NULL
    UNION SELECT userid, other FROM reach JOIN links ON reached = one)
SELECT userid, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY userid"""


def user_return_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = RETURN_CUTOFF
) -> DataFrame:
    """Predict each known user's 30-day return probability and include the actual outcome."""
    return scoring.predict_user_returns(_load_session_times(spark, data_dir), cutoff)


def _read_session_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [Inputs(spark, data_dir).read(table) for table in SESSION_TABLES]


def _load_session_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.compute_session_times(*_read_session_inputs(spark, data_dir))


def _load_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.summarize_sessions(*_read_session_inputs(spark, data_dir))
