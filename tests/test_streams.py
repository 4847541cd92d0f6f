"""Tests that streaming results match batch results regardless of batching, order or failures."""

from shutil import copytree, ignore_patterns

import pytest
from pyspark.errors import StreamingQueryException

from candlewick.plans import tables
from candlewick.plans.load import load_batches
from candlewick.queries import loads, streams
from candlewick.queries.trial import create_scratch_warehouse
from candlewick.sources.inputs import Inputs
from candlewick.sources.warehouse import Table, Warehouse
from candlewick.streaming import prices, sessions
from tests.compare import Result, assert_matches_sql, connect_duckdb
from tests.messy import generate_messy_tables
from tests.outages import fail_after
from tests.reads import folders_read
from tests.rows import (
    batch_row,
    make_bars_from_closes,
    make_df,
    hour,
    append_input_file,
    values,
)

CHANNELS = "user_session_channel"
EVENTS = "session_timestamp"


class StreamingJobHarness:
    """Runs a job on messy test data, delivering streamed tables in three out-of-order chunks."""

    def __init__(
        self, spark, folder, job, streamed: list[str], fixed: tuple[str, ...] = ()
    ):
        self.folder = folder
        self.job = job
        self.streamed = streamed
        self.fixed = fixed
        self.rows = generate_messy_tables(seed=2)
        for table in self.rows.keys() - streamed:
            append_input_file(folder, table, self.rows[table])
        self.inputs = Inputs(spark, str(folder))
        self.warehouse = create_scratch_warehouse(self.inputs, raw="raw_prices")

    def deliver(self, chunk_index: int) -> None:
        for table in self.streamed:
            append_input_file(self.folder, table, self.rows[table][chunk_index::3])

    def run(self) -> None:
        static_dfs = map(self.inputs.read, self.fixed)
        stream_dfs = (
            self.inputs.stream(table, files_per_increment=1) for table in self.streamed
        )
        self.job(self.warehouse, *static_dfs, *stream_dfs)

    def consume(self, outages: int = 1) -> None:
        """Process one chunk, fail after a table commit on the next, then resume with all three."""
        self.deliver(2)
        self.run()
        self.deliver(1)
        for _ in range(outages):
            with fail_after(Table, "rewrite"), pytest.raises(StreamingQueryException):
                self.run()
        self.deliver(0)
        self.run()

    def assert_stored(self, name: str, sql: str) -> None:
        duckdb_conn = connect_duckdb(self.folder)
        actual_df = self.warehouse.view(name).select(duckdb_conn.sql(sql).columns)
        assert_matches_sql(Result.of(actual_df), duckdb_conn, sql)


def test_stream_upserts_matches_batch(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, prices.stream_upserts, ["price_batches"]
    )
    harness.consume()
    harness.assert_stored(tables.RAW_PRICES.name, streams.STREAM_PRICE_UPSERT_SQL)
    null_key_sql = "SELECT DISTINCT * FROM price_batches WHERE symbol IS NULL OR price_date IS NULL"
    harness.assert_stored(tables.KEYLESS_BARS.name, null_key_sql)


def test_stream_files_matches_batch(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, prices.stream_files, ["price_files"])
    harness.consume()
    harness.assert_stored(tables.FILE_LEDGER.name, streams.STREAM_FILE_LOADS_SQL)
    harness.assert_stored(tables.RAW_PRICES.name, loads.LOAD_PRICE_FILES_SQL)
    rejected_sql = f"SELECT file_id FROM ({streams.STREAM_FILE_LOADS_SQL}) WHERE status = 'rejected'"
    harness.assert_stored(tables.REJECTED_FILES.name, rejected_sql)


def test_late_arriving_csv_does_not_overwrite_newer_data(spark, warehouse, tmp_path):
    files = {
        "bars_20250102.csv": "symbol,price_date,close\nA,2025-01-01,2\n",
        "bars_20250101.csv": "symbol,price_date,close\nA,2025-01-01,1\nB,2025-01-01,1\n",
        "by hand.csv": "symbol,price_date,close\nB,2025-01-01,3\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
        prices.stream_csv(warehouse, str(tmp_path))
    assert values(warehouse.view(tables.RAW_PRICES.name), "symbol", "close") == [
        ("A", 2),
        ("B", 3),
    ]
    assert values(warehouse.view(tables.FILE_LEDGER.name), "status") == ["loaded"] * 3


def test_batch_load_preserves_ranks_so_stale_rows_are_ignored(
    spark, warehouse, tmp_path
):
    def stream_rows(*rows: dict) -> None:
        append_input_file(tmp_path, "price_batches", list(rows))
        prices.stream_upserts(
            warehouse, Inputs(spark, str(tmp_path)).stream("price_batches")
        )

    stream_rows(batch_row(1, 12, "A", 5, 200))
    load_batches(
        warehouse, make_df(spark, "price_batches", [batch_row(2, 12, "B", 5, 300)])
    )
    stream_rows(batch_row(3, 11, "A", 5, 100), batch_row(4, 11, "B", 5, 100))
    assert values(warehouse.view(tables.RAW_PRICES.name), "close") == [200, 300]


def test_stream_timeline_matches_batch(either_spark, tmp_path):
    harness = StreamingJobHarness(
        either_spark, tmp_path, prices.stream_timeline, ["price_batches"]
    )
    harness.consume()
    harness.assert_stored(tables.PRICE_TIMELINE.name, streams.STREAM_PRICE_HISTORY_SQL)


def test_stream_signals_matches_batch(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, prices.stream_signals, ["price_batches"]
    )
    harness.consume()
    harness.assert_stored(tables.LATEST_SIGNALS.name, streams.STREAM_LATEST_SIGNALS_SQL)


def test_session_summary_recovers_from_failure_after_each_commit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sessions, "INCREMENTS_PER_COMPACTION", 2)
    harness = StreamingJobHarness(
        spark, tmp_path, sessions.stream_summary, [CHANNELS, EVENTS]
    )
    harness.consume(outages=2)
    harness.deliver(2)
    harness.run()
    harness.assert_stored(tables.LIVE_SUMMARY_VIEW, streams.STREAM_SESSION_SUMMARY_SQL)
    assert harness.warehouse.table(tables.LIVE_SESSIONS).n_folders() == 2


def test_restart_without_checkpoint_does_not_double_count(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, sessions.stream_hourly_traffic, [EVENTS], (CHANNELS,)
    )
    harness.warehouse = Warehouse(spark, str(tmp_path / "original"), "original")
    harness.deliver(0)
    harness.deliver(1)
    harness.run()

    copytree(
        tmp_path / "original",
        tmp_path / "restored",
        ignore=ignore_patterns("checkpoints"),
    )
    harness.warehouse = Warehouse(spark, str(tmp_path / "restored"), "restored")
    harness.run()
    harness.assert_stored(tables.HOURLY_TRAFFIC.name, streams.STREAM_CHANNEL_HOURLY_SQL)


def test_hourly_traffic_recovers_from_failure_after_each_commit(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, sessions.stream_hourly_traffic, [EVENTS], (CHANNELS,)
    )
    harness.consume(outages=3)
    harness.deliver(2)
    harness.run()
    harness.assert_stored(tables.HOURLY_TRAFFIC.name, streams.STREAM_CHANNEL_HOURLY_SQL)


def test_events_read_and_rewrite_only_their_date_partition(spark, warehouse, tmp_path):
    inputs = Inputs(spark, str(tmp_path))

    def stream_events(*hours: int) -> None:
        append_input_file(tmp_path, EVENTS, [("s", hour(offset)) for offset in hours])
        sessions.stream_summary(
            warehouse, inputs.stream(CHANNELS), inputs.stream(EVENTS)
        )
        sessions.stream_hourly_traffic(
            warehouse, inputs.read(CHANNELS), inputs.stream(EVENTS)
        )

    append_input_file(tmp_path, CHANNELS, [(1, "s", "web")])
    stream_events(1, 25, 49)
    with folders_read() as folders:
        stream_events(25, 26)
    all_tables = map(warehouse.table, tables.ALL)
    superseded = [path for table in all_tables for path in table.superseded_folders()]
    assert {path.rpartition("=")[2] for path in folders + superseded} == {"2025-01-02"}
    assert values(warehouse.view(tables.LIVE_SUMMARY_VIEW), "event_count") == [4]


def test_signal_for_new_bar_reads_only_recent_quarters(spark, warehouse, tmp_path):
    warehouse.table(tables.RAW_PRICES).replace(make_bars_from_closes(spark, range(300)))
    for day_num in (300, 301):
        append_input_file(
            tmp_path,
            "price_batches",
            [batch_row(day_num, day_num + 1, "A", day_num, day_num)],
        )
        with folders_read() as folders:
            prices.stream_signals(
                warehouse, Inputs(spark, str(tmp_path)).stream("price_batches")
            )
    assert {path[-5:] for path in folders if "/raw_prices/" in path} == {
        "20253",
        "20254",
    }
    assert values(warehouse.view(tables.LATEST_SIGNALS.name), "sma_50") == [276.5]
