"""Tests for the failure conditions of each data quality check."""

import pytest

from candlewick.operators import quality
from candlewick.prices.audits import implausible_bars, price_gaps, recent_row_count
from candlewick.schemas import BAR
from candlewick.sessions.audits import require_unique_sessions
from tests.rows import bar, day, make_df, values

CHECK_RESULT_COLUMNS = ("failures", "should_warn", "should_error")


@pytest.fixture
def ids(spark):
    return make_df(
        spark, "sessionid string", [(key,) for key in ("1", "1", "1", "2", None, None)]
    )


def test_not_null_check_counts_null_rows(ids):
    results_df = quality.check_not_null(ids)
    assert values(results_df, *CHECK_RESULT_COLUMNS) == [(2, True, True)]
    with pytest.raises(quality.DataQualityError, match="sessionid"):
        quality.require_checks_passed(results_df)


def test_uniqueness_check_counts_duplicate_values_and_ignores_nulls(ids):
    duplicates_df = quality.duplicate_values(ids, "sessionid")
    assert values(duplicates_df, "unique_field", "n_records") == [("1", 3)]
    assert values(quality.summarize_failures(duplicates_df), *CHECK_RESULT_COLUMNS) == [
        (1, True, True)
    ]


def test_require_unique_sessions_counts_null_as_session_id(ids):
    with pytest.raises(
        quality.DataQualityError, match="2 session ids are repeated in visits"
    ):
        require_unique_sessions("visits", ids)


def test_empty_table_passes_all_checks(ids):
    empty_df = ids.limit(0)
    quality.require_checks_passed(quality.check_not_null(empty_df))
    quality.require_checks_passed(
        quality.summarize_failures(quality.duplicate_values(empty_df, "sessionid"))
    )
    require_unique_sessions("visits", empty_df)
    assert values(quality.row_counts({"visits": empty_df}), "n_rows") == [0]


def test_key_violations_distinguish_exact_duplicates_from_conflicting_rows(spark):
    rows = [("a", 1), ("a", 1), ("a", None), ("b", 1), (None, 1)]
    violations_df = quality.key_violations(
        make_df(spark, "key string, n int", rows), ["key"], ["n"]
    )
    assert values(violations_df, *violations_df.columns) == [
        (None, "null_key", 1, 1),
        ("a", "repeated_key", 3, 2),
    ]


def test_recent_row_count_includes_future_dates(spark):
    raw_df = make_df(spark, BAR, [bar("A", offset) for offset in (6, 7, 10, 99)])
    assert tuple(recent_row_count(raw_df, day(10), lookback_days=3).first()) == (
        day(7),
        3,
    )


def test_implausible_bars_reports_each_violated_rule_and_ignores_nulls(spark):
    raw_df = make_df(
        spark, BAR, [bar("A", 0, 5, high=1, low=2, volume=-1), bar("B", 0, 5)]
    )
    violated_rules = values(implausible_bars(raw_df), "rule")
    assert violated_rules == ["high_below_low", "negative_volume", "outside_range"]


def test_price_gaps_include_days_with_null_close(spark):
    raw_df = make_df(
        spark, BAR, [bar("A", 0, 1), bar("A", 1, 1), bar("A", 2), bar("a", 4, 1)]
    )
    assert values(price_gaps(raw_df), "gap_start", "gap_end", "n_days") == [
        (day(2), day(3), 2)
    ]
