"""Column names and types shared by the input and warehouse tables.

All timestamps are ``timestamp_ntz`` in UTC, so results don't depend on the session time zone.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MEASURE = DecimalType(38, 8)
MEAN = DecimalType(38, 12)

BAR_KEY = ("symbol", "price_date")
MEASURES = ("open", "high", "low", "close", "adj_close", "volume")


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns`` as nullable fields."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


BAR_WITHOUT_TIMESTAMP = schema(
    symbol=TEXT, price_date=DATE, **dict.fromkeys(MEASURES, MEASURE)
)
BAR = schema(BAR_WITHOUT_TIMESTAMP, ingested_at=TIMESTAMP)
BATCH_BAR = schema(schema(row_id=LONG, run_date=DATE), BAR)
VERSION = schema(
    BAR, updated_at=TIMESTAMP, valid_from=TIMESTAMP, valid_to=TIMESTAMP, scd_id=TEXT
)
TIMELINE = schema(BAR_WITHOUT_TIMESTAMP, valid_from=TIMESTAMP, valid_to=TIMESTAMP)

# Orders loaded records with the same key: by run date, then batch row or file id, then line number.
LOAD_RANK = "_load_rank"
RANK = schema(run_date=DATE, source_id=LONG, file_id=LONG, line_no=LONG)
RANKED_BAR = schema(BAR, **{LOAD_RANK: RANK})

# Encodes the year and quarter, e.g. 20252 for Q2 2025. A null date maps to 0.
QUARTER = "coalesce(year(price_date) * 10 + quarter(price_date), 0)"

FEATURES = schema(
    symbol=TEXT,
    price_date=DATE,
    close=MEASURE,
    sma_5=MEAN,
    sma_20=MEAN,
    sma_50=MEAN,
    momentum_5d_pct=DOUBLE,
)
MART = schema(FEATURES, bull_signal_cross=INT)

PRICE_FILE = schema(file_id=LONG, run_date=DATE, body=TEXT)

SESSION_CHANNEL = schema(userid=LONG, sessionid=TEXT, channel=TEXT)
SESSION_EVENT = schema(sessionid=TEXT, ts=TIMESTAMP)
SESSION_SUMMARY = schema(
    SESSION_CHANNEL, session_start=TIMESTAMP, session_end=TIMESTAMP, event_count=LONG
)

INPUTS = {
    "ticker_lists": schema(list_id=LONG, tickers=TEXT),
    "feed_downloads": schema(
        download_id=LONG,
        ticker=TEXT,
        run_date=DATE,
        fetched_at=TIMESTAMP,
        error_text=TEXT,
        header_top=ArrayType(TEXT),
        header_names=ArrayType(TEXT),
    ),
    "feed_rows": schema(
        download_id=LONG, line_no=LONG, date_text=TEXT, cells=ArrayType(TEXT)
    ),
    "price_files": PRICE_FILE,
    "price_batches": BATCH_BAR,
    "raw_prices": BAR,
    "price_history": VERSION,
    "history_edits": schema(schema(change_type=TEXT), VERSION),
    "user_session_channel": SESSION_CHANNEL,
    "session_timestamp": SESSION_EVENT,
    "audit_events": SESSION_EVENT,
    "session_reviews": schema(
        review_id=LONG, sessionid=TEXT, reviewed_on=DATE, verdict=TEXT
    ),
}
MODELS = {"price_features": FEATURES, "price_mart": MART}
