"""Tests for ingesting downloads and exports into the raw table, with synthetic tickers and errors."""

from decimal import Decimal
from pathlib import Path

import pytest

from candlewick.plans import tables
from candlewick.plans.ingest import (
    Feed,
    audit_downloads,
    extract,
    handoff_folder,
    ingest,
    load_handoff,
)
from candlewick.plans.load import load_delivery
from candlewick.prices.bars import LoadStats
from candlewick.schemas import BAR
from candlewick.sources.exports import exports_to_downloads, read_export
from candlewick.sources.handoff import read_handoff, write_handoff
from candlewick.sources.inputs import create_ticker_list
from candlewick.sources.price_files import read_landed_files
from candlewick.sources.warehouse import Table, Warehouse
from tests.compare import assert_same_rows
from tests.outages import SimulatedOutage, fail_after
from tests.rows import bar, day, make_df, hour, values

RUN = day(9)
PRICE_COLUMNS = ["Open", "High", "Low", "Close"]
HEADER = "SYMBOL,PRICE_DATE,OPEN,HIGH,LOW,CLOSE,ADJ_CLOSE,VOLUME,INGESTED_AT\n"


def make_download(ticker: str, *lines: tuple, **overrides) -> dict:
    """Build a download record from lines given as (date, cells) tuples."""
    defaults = {
        "ticker": ticker,
        "run_date": RUN,
        "fetched_at": hour(1),
        "header_names": PRICE_COLUMNS,
    }
    return {**defaults, **overrides, "lines": lines}


def line(price_date, close="1") -> tuple:
    return str(day(price_date)) if isinstance(price_date, int) else price_date, [
        "1",
        "1",
        "1",
        close,
    ]


def make_feed(
    spark, *downloads: dict, tickers: str = "A,B,C,D,E", lookback_days: int = 3
) -> Feed:
    download_rows = [
        {**download, "download_id": index} for index, download in enumerate(downloads)
    ]
    lines = [
        (download["download_id"], line_no, *line)
        for download in download_rows
        for line_no, line in enumerate(download["lines"], 1)
    ]
    feed_dfs = make_df(spark, "feed_downloads", download_rows), make_df(
        spark, "feed_rows", lines
    )
    return Feed(*feed_dfs, create_ticker_list(spark, tickers), lookback_days)


def make_export_feed(spark, *exports) -> Feed:
    return Feed(
        *exports_to_downloads(spark, exports, RUN, hour(1)),
        create_ticker_list(spark, "A,B,C"),
    )


def test_extract_filters_to_listed_tickers_and_lookback_window(spark, warehouse):
    week = [line(offset) for offset in range(4, 11)]
    other_run = make_download("A", *week, run_date=day(8))
    feed = make_feed(
        spark,
        make_download(" a\t", *week),
        make_download("B", *week),
        other_run,
        tickers=" a, ,",
    )
    bars = extract(warehouse, feed, RUN)
    assert values(bars, "symbol", "price_date") == [
        ("A", day(6)),
        ("A", day(7)),
        ("A", day(8)),
    ]


def test_defaults_apply_to_missing_columns_but_not_null_cells(spark, warehouse):
    with_all_columns = make_download(
        "B", line(8, "5"), header_names=[*PRICE_COLUMNS, " Adj Close ", "VOLUME"]
    )
    bars = extract(
        warehouse,
        make_feed(spark, make_download("A", line(8, "5")), with_all_columns),
        RUN,
    )
    assert values(bars, "symbol", "adj_close", "volume") == [
        ("A", 5, 0),
        ("B", None, None),
    ]


def test_two_level_header_selects_columns_for_requested_ticker(spark, warehouse):
    wide_line = (str(day(8)), list("12345678"))
    header = {"header_names": PRICE_COLUMNS * 2, "header_top": ["B"] * 4 + ["A"] * 4}
    feed = make_feed(
        spark,
        make_download("a", wide_line, **header),
        make_download("C", wide_line, **header),
    )
    assert values(extract(warehouse, feed, RUN), "symbol", "close") == [
        ("A", 8),
        ("C", 4),
    ]


def test_invalid_downloads_are_skipped_entirely_and_valid_ones_load(
    spark, warehouse, caplog
):
    feed = make_feed(
        spark,
        make_download("A", line(7, "junk"), line(None), line(" "), line(8)),
        make_download("B", line(7), line("soon")),
        make_download("C", line(7), error_text="timed out"),
        make_download("D"),
        make_download("E", line(7), header_names=PRICE_COLUMNS[1:]),
    )
    assert values(extract(warehouse, feed, RUN), "symbol", "close") == [
        ("A", None),
        ("A", 1),
    ]
    assert "4 downloads are skipped" in caplog.text
    statuses = dict(
        values(warehouse.table(tables.DOWNLOAD_LOG).read(), "symbol", "status")
    )
    assert statuses == dict(
        A="ok", B="bad_date", C="failed", D="empty", E="missing_column"
    )

    audit_downloads(warehouse, feed.downloads, feed.lines)
    skipped_statuses = values(warehouse.table(tables.SKIPPED_LINES).read(), "status")
    assert skipped_statuses == ["bad_date", "bad_date", "failed", "missing_column"]


def test_ingest_keeps_last_line_of_latest_fetch_and_is_idempotent(spark, warehouse):
    raw = warehouse.table(tables.RAW_PRICES)
    raw.replace(make_df(spark, BAR, [bar("A", -400, 1), bar("A", 8, 1, at=99)]))
    latest_download = make_download("A", line(8, "2"), line(8, "3"), fetched_at=hour(2))
    feed = make_feed(
        spark, latest_download, make_download("A", line(8, "4"), line(7, "5"))
    )
    expected = [(day(-400), 1), (day(7), 5), (day(8), 3)]
    for _ in range(2):
        assert ingest(warehouse, feed, RUN) == 2
        assert values(raw.read(), "price_date", "close") == expected


def test_ingest_without_tickers_creates_empty_table(spark, warehouse):
    assert (
        ingest(
            warehouse, make_feed(spark, make_download("A", line(8)), tickers=""), RUN
        )
        == 0
    )
    assert warehouse.view(tables.RAW_PRICES.name).columns == BAR.names


def test_handoff_round_trips_except_empty_strings_become_null(spark, tmp_path):
    symbols = [
        " padded ",
        'with "quotes", commas',
        "two\nlines",
        "back\\slash",
        "ÉLM",
        "#1",
        "",
    ]
    extremes = {
        "open": Decimal("1e-8"),
        "volume": Decimal("-" + "9" * 30 + ".99999999"),
    }
    bars = make_df(
        spark, BAR, [bar(symbol, 1, at=1610.5000001, **extremes) for symbol in symbols]
    )
    write_handoff(bars, str(tmp_path), RUN)
    expected = bars.replace("", None)
    actual = read_handoff(spark, str(tmp_path), RUN).bars.select(BAR.names)
    assert_same_rows(actual.collect(), expected.collect())


def test_empty_rerun_overwrites_handoff_with_header_only(spark, tmp_path):
    assert read_handoff(spark, str(tmp_path), RUN).bars.collect() == []
    write_handoff(make_df(spark, BAR, [bar("A", 1, 1)]), str(tmp_path), RUN)
    path = Path(write_handoff(make_df(spark, BAR, []), str(tmp_path), RUN))
    assert path.name == "prices_20250110"
    assert {file.read_text() for file in path.rglob("*.csv")} == {HEADER}
    assert read_handoff(spark, str(tmp_path), RUN).bars.collect() == []


def test_failed_load_can_be_retried_from_handoff_alone(skewed_spark):
    spark = skewed_spark
    warehouse = Warehouse.scratch(skewed_spark)
    raw = warehouse.table(tables.RAW_PRICES)
    earlier_fetch = {"fetched_at": hour(0)}
    duplicates = [
        make_download("A", *(line(8, f"{n}{m}") for m in range(9))) for n in range(1, 6)
    ]
    feed = make_feed(
        spark,
        *duplicates,
        make_download("A", line(8, "1"), line(7, "2"), **earlier_fetch),
    )
    assert extract(warehouse, feed, RUN).count() == 47 and not raw.exists()

    with fail_after(Table, "_write"), pytest.raises(SimulatedOutage):
        load_handoff(warehouse, RUN)
    assert not raw.exists()
    assert load_handoff(warehouse, RUN, today=day(373)) == 1
    assert load_handoff(warehouse, day(10)) == 0
    assert values(raw.read(), "close") == [2, 58]

    other_warehouse = Warehouse.scratch(spark)
    load_delivery(other_warehouse, read_landed_files(spark, handoff_folder(warehouse)))
    assert values(other_warehouse.table(tables.RAW_PRICES).read(), "close") == [2, 58]


def test_handoff_exposes_load_stats_without_parsing(spark, tmp_path):
    write_handoff(
        make_df(spark, BAR, [bar("A", 1), bar(None, 100)]), str(tmp_path), RUN
    )
    assert read_handoff(spark, str(tmp_path), RUN).extent == LoadStats(
        [20251, 20252], 1
    )


def test_deduplication_prefers_last_export_then_file_then_line(
    spark, warehouse, tmp_path
):
    files = {
        "first/z.csv": ["A,1", "B,1", "C,1"],
        "second/a.csv": ["A,2", "B,2"],
        "second/b.csv": ["A,3"] * 50 + ["a,4"],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        rows = "".join(f"{line},2025-01-08\n" for line in lines)
        (tmp_path / name).write_text(f"Ticker,Close,Date,Open,High,Low\n{rows}")
    exports = [read_export(spark, str(tmp_path / name)) for name in ("first", "second")]
    ingest(warehouse, make_export_feed(spark, *exports), RUN)
    actual = values(warehouse.table(tables.RAW_PRICES).read(), "symbol", "close")
    assert actual == [("A", 4), ("B", 2), ("C", 1)]


def test_exports_with_different_layouts_are_cleaned_like_feed_downloads(
    spark, warehouse, tmp_path
):
    files = {
        "foldered/symbol=A/prices.csv": "Date,Open,High,Low,Close,Volume\n2025-01-08,1,2,3,4,\n",
        "foldered/symbol=B/prices.csv": "Date,Open,High,Low,Close,Volume\nsoon,1,2,3,4,5\n",
        "flat/prices.csv": "Close,Low,High,Open,Ticker,Date\n4,3,2,NaN,c,2025-01-08 23:00\n",
        "undated/prices.csv": "Close,Low,High,Open,Ticker\n4,3,2,1,C\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text(text)
    exports = [read_export(spark, str(folder)) for folder in tmp_path.iterdir()]

    bars = extract(warehouse, make_export_feed(spark, *exports), RUN)
    expected = [("A", 1, 4, None), ("C", None, 4, 0)]
    assert values(bars, "symbol", "open", "adj_close", "volume") == expected
    log = warehouse.table(tables.DOWNLOAD_LOG).read()
    assert values(log, "status") == ["bad_date", "failed", "ok", "ok"]


def test_export_with_struct_column_per_ticker_is_flattened(spark, warehouse):
    ohlc_type = "struct<Open: double, High: double, Low: double, Close: double>"
    row = (day(8), (1.0, 1.0, 1.0, 1.5), (2.0, 2.0, 2.0, 2e-7))
    export = make_df(spark, f"Date date, A {ohlc_type}, B {ohlc_type}", [row])
    bars = extract(warehouse, make_export_feed(spark, export), RUN)
    assert values(bars, "symbol", "close") == [
        ("A", Decimal("1.5")),
        ("B", Decimal("2e-7")),
    ]


def test_export_with_mismatched_headers_fails_instead_of_swapping_values(
    spark, tmp_path
):
    (tmp_path / "one.csv").write_text("Ticker,Open,Close\nA,1,2\n")
    (tmp_path / "two.csv").write_text("Ticker,Close,Open\nB,2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_export(spark, str(tmp_path)).collect()
