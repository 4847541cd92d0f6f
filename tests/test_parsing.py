"""Tests for parsing numbers, dates, timestamps and CSV text. All malformed values are synthetic."""

import csv
import io
from datetime import date, datetime
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlewick.functions.csv_text import csv_fields, csv_records
from candlewick.functions.parsing import parse_date, parse_measure, parse_utc_time
from candlewick.functions.text import WHITE_SPACE, header_name, is_blank, ticker_symbol
from tests.rows import make_df


def apply_to_texts(spark, transform, texts) -> dict:
    df = make_df(spark, "text string", [(text,) for text in texts])
    return dict(df.select("text", transform(F.col("text"))).collect())


def split_csv(body):
    return F.transform(csv_records(body), csv_fields)


def test_numbers_are_rounded_half_up_to_eight_places(spark):
    expected = {
        "1e3": "1000",
        " 1.5\t": "1.5",
        " +2.\n": "2",
        ".5": "0.5",
        "0.123456785": "0.12345679",
        "-0.123456785": "-0.12345679",
        "0.123456784999": "0.12345678",
        "4E-9": "0",
        "0e99": "0",
        "1e-999999999": "0",
        "9" * 30: "9" * 30,
    }
    expected_decimals = {text: Decimal(number) for text, number in expected.items()}
    assert apply_to_texts(spark, parse_measure, expected) == expected_decimals


def test_invalid_numbers_parse_to_null(spark):
    invalid = [
        None,
        "",
        " ",
        ".",
        "1.2.3",
        "abc",
        "NaN",
        "inf",
        "1,000",
        "1 0",
        "0x1F",
        "1d",
        "١٢",
    ]
    too_large = ["1e31", "1e999999999", "9" * 30 + ".999999999"]
    assert apply_to_texts(spark, parse_measure, invalid + too_large) == dict.fromkeys(
        invalid + too_large
    )


def test_parse_date_ignores_time_and_utc_offset(spark):
    texts = [
        "2024-02-29",
        " 2024-02-29\n",
        "2024-02-29 23:00:00-05:00",
        "2024-02-29T00:30+09:00",
    ]
    assert apply_to_texts(spark, parse_date, texts) == dict.fromkeys(
        texts, date(2024, 2, 29)
    )


def test_invalid_dates_parse_to_null(spark):
    invalid = [
        None,
        "",
        "2025-02-29",
        "2024-13-01",
        "2024",
        "2024-1-2",
        "01/02/2024",
        "0000-01-01",
    ]
    assert apply_to_texts(spark, parse_date, invalid) == dict.fromkeys(invalid)


def test_timestamps_are_converted_to_utc(spark):
    expected = {
        "2024-01-02 01:15:00.123456+00:00": datetime(2024, 1, 2, 1, 15, 0, 123456),
        "2024-01-02T01:15:00Z": datetime(2024, 1, 2, 1, 15),
        " 2024-01-02 01:15 ": datetime(2024, 1, 2, 1, 15),
        "2024-01-02 01:15:00+05:30": datetime(2024, 1, 1, 19, 45),
        "2024-01-02 23:15:00-0330": datetime(2024, 1, 3, 2, 45),
        "2024-01-02 01:15:00-00:30": datetime(2024, 1, 2, 1, 45),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        **dict.fromkeys(
            [None, "", "early", "2024-01-02", "2024-01-02 25:00:00", "x+00:00"]
        ),
    }
    assert apply_to_texts(spark, parse_utc_time, expected) == expected


def test_tickers_and_headers_are_trimmed_and_case_normalized(spark):
    assert apply_to_texts(spark, ticker_symbol, ["\télm-eur \r\n"]) == {
        "\télm-eur \r\n": "ÉLM-EUR"
    }
    assert apply_to_texts(spark, header_name, [" Adj Close "]) == {
        " Adj Close ": "adj_close"
    }


def test_null_empty_and_whitespace_values_are_blank(spark):
    expected = {None: True, "": True, WHITE_SPACE: True, " . ": False}
    assert apply_to_texts(spark, is_blank, expected) == expected


def test_csv_skips_empty_lines_and_byte_order_mark(spark):
    body = '﻿a,b\r\n\r\n"x\ny","say ""hi"", twice"\n\n,\nlast'
    records = [["a", "b"], ["x\ny", 'say "hi", twice'], ["", ""], ["last"]]
    assert apply_to_texts(spark, split_csv, [body, "", None]) == {
        body: records,
        "": [],
        None: None,
    }


def test_long_quoted_field_is_not_truncated(spark):
    body = '"' + 'a,""\n' * 100_000 + '",end'
    assert apply_to_texts(spark, split_csv, [body]) == {
        body: [['a,"\n' * 100_000, "end"]]
    }


RECORDS = st.lists(
    st.lists(st.text('aé ,"\n\\$', max_size=5), min_size=1, max_size=4), max_size=30
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(records=RECORDS, ending=st.sampled_from(["\n", "\r\n"]))
def test_python_csv_writer_output_round_trips(spark, records, ending):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=ending).writerows(records)
    assert apply_to_texts(spark, split_csv, [buffer.getvalue()]) == {
        buffer.getvalue(): records
    }
