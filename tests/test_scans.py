"""Tests that jobs avoid redundant table scans, even with null keys and duplicate rows."""

from unittest.mock import patch

from candlewick.plans import history, load, models, tables
from candlewick.queries.models import (
    INCREMENTAL_MART_REFRESH_SQL,
    incremental_mart_refresh,
)
from candlewick.queries.trial import create_scratch_warehouse
from candlewick.schemas import BAR
from candlewick.sources.inputs import Inputs
from candlewick.sources.warehouse import Warehouse
from candlewick.streaming.sessions import stream_hourly_traffic
from tests.compare import Result, assert_matches_sql, assert_same_rows, connect_duckdb
from tests.rows import (
    bar,
    batch_row,
    make_bars_from_closes,
    make_df,
    hour,
    append_input_file,
    values,
)
from tests.writes import plans_written


def test_model_checks_push_down_null_key_filters(spark, warehouse, capsys):
    bars = [bar("A", 0, 1), bar("A", 0, 1), bar(None, 0), bar(None, 0), bar(None, None)]
    warehouse.table(tables.RAW_PRICES).replace(make_df(spark, BAR, bars))
    models.build_models(warehouse)
    checks_df = models.model_checks(warehouse)
    checks_df.explain()
    assert capsys.readouterr().out.count("[Or(IsNull(symbol),IsNull(price_date))]") == 2
    assert values(checks_df, "model", "column_name", "failures") == [
        (model, *check_result)
        for model in ("features", "mart", "staging")
        for check_result in (("price_date", 1), ("symbol", 3))
    ]


def test_snapshot_scans_for_closed_versions_only_in_imported_history(
    either_spark, tmp_path
):
    closed_row = bar("A", 0, 1, valid_from=hour(0), valid_to=hour(1))
    open_row = bar("A", 0, 2, valid_from=hour(1))
    append_input_file(
        tmp_path,
        "price_history",
        [closed_row, closed_row, open_row, open_row, bar(None, None, 9)],
    )
    append_input_file(tmp_path, "raw_prices", [bar("A", 0, 2, at=1)])
    warehouse = create_scratch_warehouse(
        Inputs(either_spark, str(tmp_path)), "raw_prices", "price_history"
    )
    history.snapshot(warehouse)

    warehouse.table(tables.RAW_PRICES).replace(
        make_df(either_spark, BAR, [bar("A", 0, 3, at=2)])
    )
    with plans_written() as plans:
        history.snapshot(warehouse)
    (plan,) = plans.values()
    assert plan.count("FileScan") == 2
    assert values(warehouse.table(tables.HISTORY).read(), "close", "valid_to") == [
        *[(1, hour(1))] * 2,
        *[(2, hour(2))] * 2,
        (3, None),
        (9, None),
    ]


def test_backlog_is_scanned_once_for_run_summaries_and_once_per_refresh(
    spark, tmp_path
):
    batch_rows = [batch_row(run, run, "A", 100 + run, run) for run in range(3)]
    append_input_file(tmp_path, "price_batches", batch_rows)
    append_input_file(tmp_path, "raw_prices", [bar("A", 0, 1)])
    batches_df = Inputs(spark, str(tmp_path)).read("price_batches")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(record_batches):
        for record_batch in record_batches:
            rows_read.add(record_batch.num_rows)
            yield record_batch

    with patch.object(
        Inputs,
        "read",
        return_value=batches_df.mapInArrow(count_rows, batches_df.schema),
    ):
        mart = Result.of(incremental_mart_refresh(spark, str(tmp_path)))
    assert rows_read.value == (1 + 3) * len(batch_rows)
    assert_matches_sql(mart, connect_duckdb(tmp_path), INCREMENTAL_MART_REFRESH_SQL)


def test_run_summaries_preserve_results_with_null_keys_and_duplicates(spark):
    rows = [
        *[batch_row(1, 300, "a", 100, 7), batch_row(2, 300, None, 0, 8)] * 2,
        batch_row(3, 300, "B", None, 9),
        batch_row(4, 301, None, None),
        batch_row(5, 302, "", 200),
    ]
    batches_df = make_df(spark, "price_batches", rows)
    assert load.summarize_runs(batches_df.limit(0)) == {}

    baseline = Warehouse.scratch(spark)
    optimized = Warehouse.scratch(spark)
    for warehouse, run_summaries in (
        (baseline, {}),
        (optimized, load.summarize_runs(batches_df)),
    ):
        raw_table = warehouse.table(tables.RAW_PRICES)
        raw_table.replace(make_bars_from_closes(spark, range(30), step=5))
        models.build_models(warehouse)
        first_quarter_files = raw_table.read(["20251"]).inputFiles()
        for run_date, run_df in load.runs_in_order(batches_df):
            models.load_and_refresh_mart(warehouse, run_df, run_summaries.get(run_date))
        assert raw_table.read(["20251"]).inputFiles() == first_quarter_files
        assert values(warehouse.table(tables.KEYLESS_BARS).read(), "row_id") == [
            2,
            3,
            4,
        ]
    for spec in (tables.RAW_PRICES, tables.MART):
        assert_same_rows(
            optimized.table(spec).read().collect(),
            baseline.table(spec).read().collect(),
        )


def test_hourly_traffic_scans_new_events_once(either_spark, tmp_path):
    inputs = Inputs(either_spark, str(tmp_path))
    warehouse = Warehouse.scratch(either_spark)
    channel_rows = [(1, "s", "web"), (2, "s", "ad"), (None, "", None), (3, None, "ad")]
    append_input_file(tmp_path, "user_session_channel", channel_rows * 2)
    edge_cases = [("s", None), (None, hour(1)), ("unclaimed", hour(1)), ("", hour(1))]
    for hours in ([1, 1.25, 2], [1.25, 1.5, 0]):
        append_input_file(
            tmp_path,
            "session_timestamp",
            [*edge_cases, *(("s", hour(offset)) for offset in hours)] * 2,
        )
        channels_df = inputs.read("user_session_channel")
        events_df = inputs.stream("session_timestamp")
        with plans_written() as plans:
            stream_hourly_traffic(warehouse, channels_df, events_df)
        # Expect one scan of the stored events and one of the stored hours.
        assert sum(plan.count("EqualTo(increment,") for plan in plans.values()) == 2
    traffic_df = warehouse.table(tables.HOURLY_TRAFFIC).read()
    assert values(traffic_df, *traffic_df.columns) == [
        (hour(0), "web", 1, 1),
        (hour(1), None, 1, 1),
        (hour(1), "web", 3, 1),
        (hour(2), "web", 1, 1),
    ]
