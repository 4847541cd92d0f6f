"""Tests for snapshots, edits and audits of the SCD Type 2 price history."""

from hypothesis import given, settings
from hypothesis import strategies as st

from candlewick.history import audits
from candlewick.history.versions import IS_OPEN, snapshot_changes
from candlewick.plans import tables
from candlewick.plans.history import (
    backfill_history,
    compact_history,
    edit_history,
    snapshot,
)
from candlewick.plans.load import upsert_bars
from candlewick.queries.history import prices_as_of
from candlewick.schemas import BAR, VERSION
from candlewick.sources.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.reads import folders_read
from tests.rows import bar, batch_row, make_df, hour, values


def version(
    symbol: str, close, start: float | None, end: float | None, **overrides
) -> dict:
    bounds = {"valid_from": start, "valid_to": end}
    interval = {
        name: None if offset is None else hour(offset)
        for name, offset in bounds.items()
    }
    return {
        **bar(symbol, 0, close, start),
        **interval,
        "scd_id": f"{symbol}{start}",
        **overrides,
    }


def load_and_snapshot(warehouse, bars: list[dict]) -> None:
    upsert_bars(warehouse.table(tables.RAW_PRICES), make_df(warehouse.spark, BAR, bars))
    snapshot(warehouse)


def read_history(warehouse, spec=tables.HISTORY) -> list:
    return values(
        warehouse.table(spec).read(), "symbol", "valid_from", "valid_to", "close"
    )


def test_snapshot_detects_changes_by_load_time_not_values(warehouse):
    load_and_snapshot(warehouse, [bar(symbol, 0, 10, at=1) for symbol in "abcde"])
    reloaded = [("b", None, 2), ("c", 10, 2), ("d", 41, 0), ("e", 51, 1), ("f", 60, 2)]
    load_and_snapshot(
        warehouse,
        [bar(symbol, 0, close, load_hour) for symbol, close, load_hour in reloaded],
    )
    assert read_history(warehouse) == [
        ("a", hour(1), None, 10),
        ("b", hour(1), hour(2), 10),
        ("b", hour(2), None, None),
        ("c", hour(1), hour(2), 10),
        ("c", hour(2), None, 10),
        ("d", hour(1), None, 10),
        ("e", hour(1), None, 10),
        ("f", hour(2), None, 60),
    ]


CLOSE_AND_HOUR = st.tuples(st.none() | st.integers(0, 2), st.integers(0, 4))
LOADS = st.lists(
    st.dictionaries(st.sampled_from("AaBC"), CLOSE_AND_HOUR), min_size=3, max_size=3
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(loads=LOADS)
def test_any_load_sequence_keeps_last_write_and_contiguous_history(spark, loads):
    warehouse = Warehouse.scratch(spark)
    for load in loads:
        load_and_snapshot(warehouse, [bar(symbol, 0, *load[symbol]) for symbol in load])
    raw, history = (
        warehouse.table(spec).read() for spec in (tables.RAW_PRICES, tables.HISTORY)
    )

    loaded = [(symbol, *load[symbol]) for load in loads for symbol in load]
    last_closes = {symbol: close for symbol, close, _ in loaded}
    latest_times = {
        symbol: hour(load_hour)
        for symbol, _, load_hour in sorted(loaded, key=lambda row: row[2])
    }
    assert values(raw, "symbol", "close") == sorted(last_closes.items())
    assert values(history.where(IS_OPEN), "symbol", "valid_from") == sorted(
        latest_times.items()
    )
    assert audits.timeline_problems(history).collect() == []


def test_reloading_year_shifted_by_one_day_yields_expected_change_counts(
    spark, warehouse
):
    def make_year_of_bars(start: int) -> list[dict]:
        return [
            bar(symbol, start + offset, 1, at=start)
            for symbol in "AB"
            for offset in range(365)
        ]

    raw = warehouse.table(tables.RAW_PRICES)
    history = warehouse.table(tables.HISTORY)
    load_and_snapshot(warehouse, make_year_of_bars(0))
    upsert_bars(raw, make_df(spark, BAR, make_year_of_bars(1)))
    change_counts = (
        snapshot_changes(history.read(), raw.read()).groupBy("change_type").count()
    )
    assert dict(change_counts.collect()) == {"update": 728, "insert": 730}

    snapshot(warehouse)
    assert (raw.read().count(), history.read().count()) == (732, 1460)
    assert audits.timeline_problems(history.read()).collect() == []


def test_snapshot_is_idempotent_and_does_not_rewrite_closed_versions(warehouse):
    history = warehouse.table(tables.HISTORY)
    for load_hour in (1, 2):
        load_and_snapshot(
            warehouse, [bar("A", 0, 1, load_hour), bar("unstamped", 0, 1, None)]
        )
    before = history.read()
    closed_files = set(before.inputFiles()) - set(
        history.read(tables.OPEN_PARTITIONS).inputFiles()
    )

    snapshot(warehouse)
    assert_same_rows(history.read().collect(), before.collect())
    assert closed_files and closed_files < set(history.read().inputFiles())


def test_deleted_then_reopened_bar_gets_new_scd_id(spark, warehouse):
    history = warehouse.table(tables.HISTORY)
    load_and_snapshot(warehouse, [bar("A", 0, 1, at=1)])
    deletion = {"change_type": "delete", "scd_id": history.read().first().scd_id}
    edit_history(
        warehouse, make_df(spark, "history_edits", [{**deletion, "valid_to": hour(2)}])
    )
    snapshot(warehouse)
    assert len(set(values(history.read(), "scd_id"))) == 2


def test_edits_close_open_versions_and_insert_only_new_ids(spark, warehouse):
    existing = [
        version("A", 1, 0, 1),
        version("A", 2, 1, None),
        version("B", 3, 0, None),
    ]
    warehouse.table(tables.HISTORY).replace(make_df(spark, VERSION, existing))
    edits = [
        version("A", 9, 0, 5, change_type="update"),
        version("A", 9, 0, None, change_type="insert"),
        version("A", 9, 1, 7, change_type="update"),
        version("A", 9, 1, 6, change_type="delete"),
        version("B", 9, 0, 6, change_type="UPDATE"),
        version("C", 4, 0, None, change_type="insert"),
    ]
    edit_history(warehouse, make_df(spark, "history_edits", edits))
    assert read_history(warehouse) == [
        ("A", hour(0), hour(1), 1),
        ("A", hour(1), hour(6), 2),
        ("B", hour(0), None, 3),
        ("C", hour(0), None, 4),
    ]


def test_snapshot_extends_backfilled_history(spark, warehouse):
    load_hours = {10: 5, 11: 3, 12: 7}
    runs = [
        batch_row(run, run, "A", 0, run, load_hour)
        for run, load_hour in load_hours.items()
    ]
    for _ in range(2):
        backfill_history(warehouse, make_df(spark, "price_batches", runs))
    load_and_snapshot(warehouse, [bar("A", 0, 13, at=9)])
    expected = [
        ("A", hour(5), hour(7), 10),
        ("A", hour(7), hour(9), 12),
        ("A", hour(9), None, 13),
    ]
    assert read_history(warehouse) == expected


def test_compaction_merges_unchanged_versions_and_quarantines_invalid_ones(
    spark, warehouse
):
    spans = [
        (1, 0, 1),
        (1, 1, 4),
        (1, 2, 3),
        (2, 4, 5),
        (1, 5, 6),
        (1, 6, None),
        (1, 9, 8),
    ]
    existing = make_df(spark, VERSION, [version("A", *span) for span in spans])
    warehouse.table(tables.HISTORY).replace(existing)
    compact_history(warehouse)
    expected = [
        ("A", hour(0), hour(4), 1),
        ("A", hour(4), hour(5), 2),
        ("A", hour(5), None, 1),
    ]
    assert read_history(warehouse, tables.COMPACT_HISTORY) == expected
    assert read_history(warehouse, tables.INVALID_VERSIONS) == [
        ("A", hour(9), hour(8), 1)
    ]


def test_validity_interval_includes_start_and_excludes_end(spark):
    history = make_df(spark, VERSION, [version("A", 1, 1, 2), version("A", 2, 2, None)])
    closes_as_of = [
        values(audits.prices_as_of(history, hour(offset)), "close")
        for offset in (0, 1, 2)
    ]
    assert closes_as_of == [[], [1], [2]]


def test_as_of_query_prunes_partitions_closed_in_earlier_months(spark, warehouse):
    spans = [(1, 0, 24), (2, 24, 24 * 40), (3, 24 * 40, 24 * 70), (4, 24 * 70, None)]
    existing = make_df(spark, VERSION, [version("A", *span) for span in spans])
    warehouse.table(tables.HISTORY).replace(existing)
    with folders_read() as folders:
        assert values(prices_as_of(spark, warehouse.root, hour(24 * 65)), "close") == [
            3
        ]
    assert [path.rpartition("=")[2] for path in folders] == ["202503", "open"]


def test_timeline_audit_reports_each_problem_type(either_spark):
    intervals = {
        "healthy": [(0, 1), (1, 2), (2, 3), (3, None)],
        "no_open": [(0, 1)],
        "bad_interval": [(2, 2), (None, 1), (0, None)],
        "overlap": [(0, 9), (1, 2), (4, 5), (9, None)],
        "gap": [(0, 1), (1, 2), (3, 4), (4, None)],
    }
    rows = [
        version(name, 1, *span) for name, spans in intervals.items() for span in spans
    ]
    problems = audits.timeline_problems(make_df(either_spark, VERSION, rows))
    problem_types = sorted(set(intervals) - {"healthy"})
    assert values(problems, "symbol", "problem") == list(
        zip(problem_types, problem_types)
    )
