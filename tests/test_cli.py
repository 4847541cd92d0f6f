"""Test the CLI using the test suite's Spark session."""

from datetime import timedelta
from inspect import Parameter, signature

import pytest

from candlewick.cli import TABLE_JOBS, main
from candlewick.functions.times import utc_now
from tests.rows import bar, day, append_input_file, values


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command against a per-test warehouse."""

    def run_command(command: str, *args) -> int:
        warehouse_args = [
            "--warehouse",
            tmp_path / "warehouse",
            "--namespace",
            tmp_path.name,
        ]
        return main([command, *map(str, [*warehouse_args, *args])], spark.newSession())

    return run_command


def test_ingests_transforms_and_queries_export(spark, run, tmp_path, capsys):
    export_path = tmp_path / "export.csv"
    export_path.write_text(
        "Ticker,Date,Open,High,Low,Close\nA,2025-01-01,,,,2\nA,2025-01-02,,,,4\n"
    )
    assert (
        run("ingest-exports", "--tickers", "a", "--run-date", "2025-01-03", export_path)
        == 0
    )
    assert run("transform") == 0

    statement = """
        SELECT max(sma_5) FROM price_mart JOIN price_staging USING (symbol, price_date)
        JOIN price_history USING (symbol, price_date)"""
    assert run("sql", statement) == 0
    assert "3.000000000000" in capsys.readouterr().out

    trend_args = [
        "query",
        "symbol_trend",
        "--symbol",
        "A",
        "--inputs",
        str(tmp_path / "warehouse"),
    ]
    assert main(trend_args, spark) == 0
    assert "3.000000000000" in capsys.readouterr().out

    assert run("snapshot") == run("consolidate") == run("superseded") == 0
    (superseded_dir,) = capsys.readouterr().out.split()
    assert "/price_history/data/" in superseded_dir


def test_extract_and_load_run_as_separate_commands(run, small_data, capsys):
    def has_bars() -> bool:
        assert run("sql", "SELECT count(*) > 0 FROM raw_prices") == 0
        return "true" in capsys.readouterr().out

    assert run("extract", "--inputs", small_data, "--run-date", "2025-07-01") == 0
    assert run("load", "--run-date", "2025-06-30") == 0 and not has_bars()
    assert run("load", "--run-date", "2025-07-01") == 0 and has_bars()


def test_recent_row_count_defaults_to_today(spark, small_data, capsys):
    assert main(["query", "recent_row_count", "--inputs", small_data], spark) == 0
    assert str(utc_now().date() - timedelta(days=365)) in capsys.readouterr().out


def test_failed_check_returns_nonzero_exit_code(run, tmp_path, caplog):
    append_input_file(tmp_path, "raw_prices", [bar("A", None, 1)])
    append_input_file(tmp_path, "price_history", [])
    assert run("adopt", "--inputs", tmp_path) == 0
    assert run("transform") == 1
    assert "3 checks failed" in caplog.text


def test_report_accepts_options_and_writes_to_new_directory(
    spark, small_data, tmp_path
):
    output_dir = str(tmp_path / "count")
    options = ["--today", str(day(365)), "--inputs", small_data, "--output", output_dir]
    assert main(["query", "recent_row_count", *options], spark) == 0
    assert values(spark.read.parquet(output_dir), "since_date") == [day(0)]


@pytest.mark.parametrize("command", [[], ["query"], ["query", "close_forecast"]])
def test_help_prints_usage(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([*command, "--help"])
    assert "usage: candlewick" in capsys.readouterr().out


def test_unknown_report_error_lists_available_reports(capsys):
    with pytest.raises(SystemExit):
        main(["query", "fortune", "--inputs", "anywhere"])
    assert "latest_signals" in capsys.readouterr().err


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_job_signature_matches_declared_input_count(name):
    job = TABLE_JOBS[name]
    required = [
        p
        for p in signature(job.run).parameters.values()
        if p.default is Parameter.empty
    ]
    assert len(required) == 1 + len(job.reads) + len(job.streams)
