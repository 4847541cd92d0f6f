"""Tests for session, visit and user transformations on hand-verifiable data."""

from datetime import timedelta
from itertools import accumulate
from random import Random

import pytest

from candlewick.operators.components import connected_components
from candlewick.operators.quality import DataQualityError
from candlewick.plans import sessions, tables
from candlewick.schemas import SESSION_CHANNEL, SESSION_EVENT, SESSION_SUMMARY
from candlewick.sessions.reviews import get_majority_labels
from candlewick.sessions.scoring import compute_robot_scores
from candlewick.sessions.summary import summarize_sessions
from candlewick.sessions.traffic import compute_peak_concurrency, split_into_visits
from candlewick.sessions.users import group_linked_users
from tests.rows import day, make_df, hour, values

CHANNEL_ROWS_BY_SESSION = {
    "repeated": [(1, "web"), (1, "web")],
    "contested": [(None, "ads"), (2, None), (2, "web"), (3, "ads")],
    "eventless": [(3, "web")],
    "untimed": [(None, None)],
    None: [(6, "web")],
}
EVENT_HOURS = {
    "repeated": [10, 10, 10, 11, 11],
    "contested": [None, None, 13, 12, 12],
    "unclaimed": [12],
    "untimed": [None, None],
    None: [14],
}


def make_session_tables(spark) -> tuple:
    channel_rows = [
        (user, key, channel)
        for key in CHANNEL_ROWS_BY_SESSION
        for user, channel in CHANNEL_ROWS_BY_SESSION[key]
    ]
    event_rows = [
        (key, offset and hour(offset))
        for key in EVENT_HOURS
        for offset in EVENT_HOURS[key]
    ]
    return make_df(spark, SESSION_CHANNEL, channel_rows), make_df(
        spark, SESSION_EVENT, event_rows
    )


def test_summary_counts_distinct_events_and_selects_one_user_per_session(either_spark):
    summary_df = summarize_sessions(*make_session_tables(either_spark))
    assert values(summary_df, *SESSION_SUMMARY.names) == [
        (None, "untimed", None, None, None, 1),
        (1, "repeated", "web", hour(10), hour(11), 2),
        (2, "contested", "web", hour(12), hour(13), 3),
    ]


def test_rerun_overwrites_stored_summary(spark, warehouse):
    for _ in range(2):
        assert (
            sessions.build_session_summary(warehouse, *make_session_tables(spark)) == 3
        )


def test_uniqueness_check_fails_job_after_publishing(spark, warehouse, monkeypatch):
    monkeypatch.setattr(
        sessions, "summarize_sessions", lambda channels, events: channels
    )
    with pytest.raises(DataQualityError, match="2 session ids"):
        sessions.build_session_summary(warehouse, *make_session_tables(spark))
    assert warehouse.table(tables.SESSION_SUMMARY).exists()


def test_gap_of_exactly_thirty_minutes_does_not_split_visit(either_spark):
    timestamps = [
        hour(0),
        hour(0.5),
        hour(0.5),
        hour(1),
        hour(1.5) + timedelta(microseconds=1),
        None,
    ]
    visits_df = split_into_visits(
        make_df(either_spark, SESSION_EVENT, [("", ts) for ts in timestamps])
    )
    expected = [(1, hour(0), 3), (2, timestamps[4], 1)]
    assert values(visits_df, "visit_no", "visit_start", "event_count") == expected


def test_peak_concurrency_handles_inclusive_end_times_and_multiday_sessions(spark):
    intervals = [(1, 60), (2, 3), (3, 4), (5, 5), (50, 51)]
    rows = [
        {"session_start": hour(start), "session_end": hour(end)}
        for start, end in intervals
    ]
    peaks_df = compute_peak_concurrency(make_df(spark, SESSION_SUMMARY, rows))
    assert values(peaks_df, *peaks_df.columns) == [
        (day(0), 3, hour(3)),
        (day(2), 2, hour(50)),
    ]


def test_users_are_linked_transitively_ignoring_null_session_ids(spark):
    channel_rows = [
        (3, "x"),
        (2, "x"),
        (2, "y"),
        (-1, "y"),
        (None, "y"),
        (7, None),
        (8, None),
        (9, "X"),
    ]
    groups_df = group_linked_users(make_df(spark, SESSION_CHANNEL, channel_rows))
    expected = [(-1, -1, 3), (2, -1, 3), (3, -1, 3), (7, 7, 1), (8, 8, 1), (9, 9, 1)]
    assert values(groups_df, *groups_df.columns) == expected


def test_finds_connected_components_spanning_multiple_partitions(spark):
    nodes = Random(0).sample(range(-2000, 2000), 1500)
    chain = nodes[:900]
    star = nodes[900:1400]
    pairs = nodes[1400:]
    components = [chain, star, *zip(pairs[::2], pairs[1::2])]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        *components[2:],
    ]
    components_df = connected_components(
        make_df(spark, "a bigint, b bigint", edges), links_per_task=300
    )
    expected = sorted(
        (node, min(component)) for component in components for node in component
    )
    assert values(components_df, "node", "component") == expected


def test_detects_each_robot_pattern_without_flagging_humans(spark):
    rng = Random(0)
    gap_seconds = {
        "robot by volume": [rng.expovariate(1 / 5) for _ in range(3000)],
        "robot around the clock": [rng.expovariate(1 / 2000) for _ in range(200)],
        "robot like a metronome": [60] * 30,
        "robot too fast to read": [rng.expovariate(20) for _ in range(30)],
        "person who bounces": [],
        "person who double-clicks": [0.1],
        "person who reads on": [rng.expovariate(1 / 40) for _ in range(60)],
    }
    event_rows = [
        (key, hour(seconds / 3600))
        for key, gaps in gap_seconds.items()
        for seconds in accumulate(gaps, initial=0)
    ]
    channels_df = make_df(
        spark, SESSION_CHANNEL, [(1, key, "web") for key in gap_seconds]
    )
    scores = compute_robot_scores(
        channels_df, make_df(spark, SESSION_EVENT, event_rows)
    ).collect()
    assert all(0 <= row.robot_score <= 1 for row in scores)
    predictions = {row.sessionid: row.is_robot for row in scores}
    assert predictions == {key: key.startswith("robot") for key in gap_seconds}


def test_session_label_requires_majority_of_valid_votes(spark):
    votes = {
        "a": ["Robot", "unsure"],
        "b": ["robot", "human"],
        "c": ["human", None],
        "d": [""],
    }
    rows = [
        {"sessionid": key, "verdict": verdict}
        for key in votes
        for verdict in votes[key]
    ]
    labels_df = get_majority_labels(make_df(spark, "session_reviews", rows))
    assert dict(labels_df.collect()) == {"a": True, "c": False}
