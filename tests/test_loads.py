"""Tests for loading batches and handoff files, with synthetic symbols and corrupt lines."""

import pytest
from pyspark.sql import functions as F

from candlewick.operators.quality import DataQualityError
from candlewick.plans import load, tables
from candlewick.schemas import BAR
from candlewick.sources.price_files import read_landed_files, parse_price_files
from candlewick.sources.warehouse import Warehouse
from tests.rows import bar, batch_row, day, make_df, values


@pytest.fixture
def raw(spark, warehouse):
    table = warehouse.table(tables.RAW_PRICES)
    table.replace(make_df(spark, BAR, [bar("A", -400, 1), bar("A", 5, 2)]))
    return table


def test_upsert_rejects_null_keys_before_writing(spark, raw):
    with pytest.raises(DataQualityError, match="2 bars"):
        load.upsert_bars(
            raw, make_df(spark, BAR, [bar("A", 5, 9), bar(None, 5), bar("A", None)])
        )
    assert values(raw.read(), "close") == [1, 2]
    assert raw.superseded_folders() == []


def test_upsert_rewrites_only_affected_partitions(spark, raw):
    old_quarter_files = raw.read(["20234"]).inputFiles()
    assert load.upsert_bars(raw, make_df(spark, BAR, [])) == []
    assert load.upsert_bars(raw, make_df(spark, BAR, [bar("A", 5, 9)])) == ["20251"]
    assert old_quarter_files and raw.read(["20234"]).inputFiles() == old_quarter_files
    assert values(raw.read(), "close") == [1, 9]


def test_replayed_batches_quarantine_each_null_key_row_once(spark, warehouse, raw):
    null_key_row = batch_row(1, 10, None, 5, 3)
    rows = [
        null_key_row,
        null_key_row,
        batch_row(9, 10, "A", 5, 4),
        batch_row(2, 11, "A", 5, 5),
    ]
    for _ in range(2):
        load.load_batches(warehouse, make_df(spark, "price_batches", rows))
        assert values(raw.read(), "close") == [1, 5]
        assert values(warehouse.table(tables.KEYLESS_BARS).read(), "row_id") == [1]


def test_rolled_back_run_changes_nothing_and_later_runs_load(spark, warehouse, raw):
    invalid_batch = [batch_row(1, 10, "A", 5, 3), batch_row(2, 10, "A", None, 4)]
    batches = make_df(
        spark, "price_batches", [*invalid_batch, batch_row(3, 11, "B", 5, 5)]
    )
    load.load_runs_strictly(warehouse, batches)
    assert values(raw.read(), "close") == [1, 2, 5]
    assert values(
        warehouse.table(tables.LOAD_LOG).read(), "table_rows", "status", "error"
    ) == [
        (2, "rolled_back", "1 bars have no symbol or no price_date"),
        (3, "committed", None),
    ]


def test_corrections_outside_lookback_window_are_not_loaded(spark, warehouse, raw):
    rows = [
        batch_row(row_id, 10, "A", offset, 7)
        for row_id, offset in enumerate([-400, 4, 5, 6, 10])
    ]
    outcomes = load.reload_lookback(warehouse, make_df(spark, "price_batches", rows))
    outcomes_by_date = [
        outcome for _, outcome in values(outcomes, "price_date", "outcome")
    ]
    assert outcomes_by_date == [
        "out_of_reach",
        "late",
        "revised",
        "new",
        "out_of_reach",
    ]
    assert values(raw.read(), "close") == [1, 7, 7, 7]


def test_columns_are_resolved_by_name_and_missing_volume_is_null(spark):
    body = 'remark, Close ,PRICE_DATE,symbol,close\r\n"a, b",1.5,2025-01-02,A ,9\r\n\r\nshort\r\n'
    lines = parse_price_files(make_df(spark, "price_files", [(1, day(9), body)]))
    assert values(lines, "line_no", "symbol", "price_date", "close", "volume") == [
        (1, "A ", day(1), 1.5, None),
        (2, None, None, None, None),
    ]


def test_landed_files_load_in_run_order_and_files_with_null_keys_are_rejected(
    spark, warehouse, raw, tmp_path
):
    files = {
        "prices_20250111_1.csv": "CLOSE,PRICE_DATE,SYMBOL\n3,2025-01-06,A\n4,2025-01-06,A\n",
        "prices_20250110_2.csv": "SYMBOL,PRICE_DATE,CLOSE\nA,2025-01-06,5\nB,2025-01-06,6\n",
        "prices_20250112_1.csv": "SYMBOL,PRICE_DATE,CLOSE\nA,2025-01-06,7\n,2025-01-06,8\n",
        "prices_20250112_4.csv": "SYMBOL,PRICE_DATE,CLOSE\n",
        "prices_20250113_1.csv": 'PRICE_DATE,SYMBOL\n2025-01-06,"C\n2025-01-06,D"\n',
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    load.load_delivery(warehouse, read_landed_files(spark, str(tmp_path)))

    assert values(raw.read(), "close") == [1, 4, 6]
    paths = [f"file:{tmp_path}/{name}" for name in files]
    status_by_path = dict(
        values(warehouse.table(tables.FILE_LEDGER).read(), "path", "status")
    )
    assert status_by_path == dict(
        zip(paths, ["loaded", "loaded", "rejected", "empty", "rejected"])
    )
    assert values(warehouse.table(tables.REJECTED_FILES).read(), "path") == [
        paths[2],
        paths[4],
    ]


def test_rejected_file_body_is_retained(spark, warehouse):
    body = "SYMBOL,PRICE_DATE\n,2025-01-06\n"
    load.load_files(warehouse, make_df(spark, "price_files", [(1, day(9), body)]))
    assert values(warehouse.table(tables.REJECTED_FILES).read(), "body") == [body]


def test_large_landed_file_is_read_in_splits_and_preserves_line_numbers(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    lines = "".join(f"A,2025-01-06,{line_no}\r\n\r\n" for line_no in range(1, 2001))
    (tmp_path / "prices_20250110.csv").write_text(
        f"\ufeffsymbol,price_date,close\r\n{lines}"
    )
    parsed = read_landed_files(session, str(tmp_path)).lines
    assert len(parsed.inputFiles()) > 5
    assert values(parsed, "symbol", "line_no", "close") == [
        ("A", n, n) for n in range(1, 2001)
    ]


def test_parallel_load_clusters_output_files_by_symbol(skewed_spark):
    session = skewed_spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    raw = Warehouse.scratch(session).table(tables.RAW_PRICES)
    bars = [
        bar(f"S{index}", offset, 1) for index in range(100) for offset in range(180)
    ]
    load.upsert_bars(raw, make_df(session, BAR, bars).repartition(32))
    symbol_files = (
        raw.read().where("symbol = 'S50'").select(F.input_file_name()).distinct()
    )
    assert len(raw.read().inputFiles()) in (32, 33) and symbol_files.count() <= 4


def test_missing_folder_loads_nothing(spark, warehouse, raw, tmp_path):
    load.load_delivery(warehouse, read_landed_files(spark, str(tmp_path / "absent")))
    assert values(raw.read(), "close") == [1, 2]
