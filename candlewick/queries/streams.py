"""Streaming queries that run until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from candlewick.plans import tables
from candlewick.queries.history import DATED_BATCHES_SQL
from candlewick.queries.loads import FILE_LINES_SQL, UPSERT_PRICE_BATCHES_SQL
from candlewick.queries.sessions import SESSION_EVENTS_SQL, SESSION_SUMMARY_SQL
from candlewick.queries.sql_parts import (
    MART_LIST,
    MEASURE_LIST,
    MERGED_BATCHES_SQL,
    series_sql,
)
from candlewick.queries.trial import create_scratch_warehouse
from candlewick.schemas import TIMELINE
from candlewick.sources.inputs import Inputs
from candlewick.sources.warehouse import Warehouse
from candlewick.streaming import prices, sessions


def stream_price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of daily batches and return the raw table."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs, raw="raw_prices")
    prices.stream_upserts(warehouse, inputs.stream("price_batches"))
    return warehouse.table(tables.RAW_PRICES).read()


STREAM_PRICE_UPSERT_SQL = UPSERT_PRICE_BATCHES_SQL


def stream_file_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load price files as they arrive and return each file's load status."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs, raw="raw_prices")
    prices.stream_files(warehouse, inputs.stream("price_files"))
    return warehouse.table(tables.FILE_LEDGER).read().drop("path")


STREAM_FILE_LOADS_SQL = f"""
SELECT file_id, run_date, CASE
        WHEN body IS NULL THEN 'missing' WHEN n IS NULL THEN 'empty'
        WHEN bad > 0 THEN 'rejected' ELSE 'loaded' END AS status,
    coalesce(n, 0) AS n_lines, coalesce(bad, 0) AS n_bad_keys
FROM price_files LEFT JOIN (
    SELECT file_id, count(*) AS n, count(*) FILTER (symbol IS NULL OR price_date IS NULL) AS bad
    FROM {FILE_LINES_SQL} GROUP BY file_id) USING (file_id)"""


def stream_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain SCD Type 2 history from the batch stream, ordering late versions by event time."""
    warehouse = Warehouse.scratch(spark)
    prices.stream_timeline(warehouse, Inputs(spark, data_dir).stream("price_batches"))
    return warehouse.table(tables.PRICE_TIMELINE).read().select(TIMELINE.names)


STREAM_PRICE_HISTORY_SQL = f"""
SELECT symbol, price_date, {MEASURE_LIST}, valid_from,
    lead(valid_from) OVER (PARTITION BY symbol, price_date ORDER BY valid_from) AS valid_to
FROM (
    FROM {DATED_BATCHES_SQL} QUALIFY row_number() OVER (
        PARTITION BY symbol, price_date, valid_from ORDER BY row_id DESC) = 1)"""


def stream_latest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each symbol's latest indicators and bullish flag from new, late and revised bars."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs, raw="raw_prices")
    prices.stream_signals(warehouse, inputs.stream("price_batches"))
    return warehouse.table(tables.LATEST_SIGNALS).read()


STREAM_LATEST_SIGNALS_SQL = f"""
SELECT {MART_LIST} FROM {series_sql(MERGED_BATCHES_SQL)}
QUALIFY row_no = max(row_no) OVER (PARTITION BY symbol)"""


def stream_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the session summary from the channel and event streams."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    channels = inputs.stream("user_session_channel")
    events = inputs.stream("session_timestamp")
    sessions.stream_summary(warehouse, channels, events)
    return warehouse.view(tables.LIVE_SUMMARY_VIEW)


STREAM_SESSION_SUMMARY_SQL = SESSION_SUMMARY_SQL


def stream_channel_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly event and session counts per channel from the event stream."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    channels = inputs.read("user_session_channel")
    events = inputs.stream("session_timestamp")
    sessions.stream_hourly_traffic(warehouse, channels, events)
    return warehouse.table(tables.HOURLY_TRAFFIC).read()


STREAM_CHANNEL_HOURLY_SQL = f"""
SELECT date_trunc('hour', ts) AS hour_start, channel,
    count(*) AS n_events, count(DISTINCT sessionid) AS n_sessions
FROM ({SESSION_EVENTS_SQL}) WHERE ts IS NOT NULL GROUP BY ALL"""
