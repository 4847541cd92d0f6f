"""Test session reports on synthetic rows, with hand-computed results for ties, nulls and duplicates."""

from datetime import date

from candlewick.queries import sessions
from tests.rows import day, hour

CHANNELS = [
    *[(1, "a", "web")] * 2,
    *((2, "a", "ads"), (None, "a", "ads"), (1, "a", None)),
    *((1, "b", None), (1, "c", "mail"), (1, "d", "mail"), (1, "untimed", "ads")),
    *((3, "e", "web"), (3, "f", "web"), (None, "anonymous", "web")),
    *[(4, "A", "web"), (5, None, "web")] * 2,
]
EVENT_HOURS = {
    "a": [1, 1, 25, None, None],
    "b": [1],
    "c": [120],
    "d": [130, 130.5],
    "e": [2, 2],
    "f": [119],
    "untimed": [None],
    "anonymous": [3, 6],
    "": [1, 1],
    None: [1],
}
EVENTS = [
    (key, offset and hour(offset))
    for key, hours in EVENT_HOURS.items()
    for offset in hours
]
INPUTS = {"user_session_channel": CHANNELS, "session_timestamp": EVENTS}


def test_session_events(check):
    owners = dict(
        a=(1, "web"), b=(1, None), c=(1, "mail"), d=(1, "mail"), untimed=(1, "ads")
    )
    owners |= dict(e=(3, "web"), f=(3, "web"), anonymous=(None, "web"))
    expected = [
        (owners[key][0], key, owners[key][1], ts) for key, ts in set(EVENTS) if key
    ]
    check(sessions.session_events, expected, **INPUTS)


def test_session_conflicts(check):
    inputs = INPUTS | {"user_session_channel": [*CHANNELS, (4, "A", "Web")]}
    check(sessions.session_conflicts, [("a", 4, 3, 3, 3), ("A", 2, 1, 2, 0)], **inputs)


def test_unmatched_sessions(check):
    channel_table, event_table = INPUTS
    expected = [
        (channel_table, "A", 2),
        (channel_table, None, 2),
        (event_table, "", 2),
        (event_table, None, 1),
    ]
    check(sessions.unmatched_sessions, expected, **INPUTS)


def test_channel_daily_stats(check):
    expected = [
        (day(0), "web", 3, 2, 1, 6, 9 * 3600.0),
        (day(0), None, 1, 1, 1, 1, 0.0),
        (day(4), "web", 1, 1, 1, 1, 0.0),
        (day(5), "mail", 2, 1, 1, 3, 900.0),
    ]
    check(sessions.channel_daily_stats, expected, **INPUTS)


def test_human_channel_stats_excludes_robot_sessions(check):
    robot_events = [("robot", hour(minute / 60)) for minute in range(60)]
    check(
        sessions.human_channel_stats,
        [(day(0), "web", 1, 1, 0, 2, 1800.0)],
        user_session_channel=[(1, "person", "web"), (2, "robot", "web")],
        session_timestamp=[("person", hour(1)), ("person", hour(1.5)), *robot_events],
    )


def test_user_channel_attribution(check):
    expected = [(1, "web", "mail", hour(1), hour(130.5), 4, 7)]
    expected += [(3, "web", "web", hour(2), hour(119), 2, 2)]
    check(sessions.user_channel_attribution, expected, **INPUTS)


def test_cohort_retention(check):
    # Week boundary: hour 119 is the last hour of Sunday and hour 120 is the first hour of Monday.
    cohort = (date(2024, 12, 30), "web")
    check(
        sessions.cohort_retention,
        [(*cohort, 0, 2, 2, 1.0), (*cohort, 1, 1, 2, 0.5)],
        **INPUTS
    )


def test_channel_transitions(check):
    expected = [("web", None, 1, 0.5), ("web", "web", 1, 0.5)]
    expected += [(None, "mail", 1, 1.0), ("mail", "mail", 1, 1.0)]
    check(sessions.channel_transitions, expected, **INPUTS)
