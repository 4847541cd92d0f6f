"""Queries for ingesting provider downloads of the configured tickers into the raw price table."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from candlewick.functions.times import LOOKBACK_DAYS
from candlewick.plans import ingest, tables
from candlewick.prices import tickers
from candlewick.queries.sql_parts import (
    BAR_LIST,
    TICKER_MENTIONS_SQL,
    date_sql,
    measure_sql,
    strip_sql,
    upserted_sql,
)
from candlewick.queries.trial import RUN_DATE, create_scratch_warehouse
from candlewick.schemas import MEASURES
from candlewick.sources import feed
from candlewick.sources.inputs import Inputs
from candlewick.sources.warehouse import Warehouse


def ticker_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the configured symbols, showing duplicate entries and tickers never requested."""
    inputs = Inputs(spark, data_dir)
    return tickers.summarize_ticker_selection(
        inputs.read("ticker_lists"), inputs.read("feed_downloads")
    )


TICKER_SELECTION_SQL = f"""
SELECT symbol, count(DISTINCT list_id) AS n_lists, count(*) AS n_mentions,
    (SELECT count(*) FROM feed_downloads WHERE upper({strip_sql("ticker")}) = symbol) AS n_downloads
FROM {TICKER_MENTIONS_SQL} GROUP BY symbol"""


def feed_download_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each download's validation status: ``ok`` or the reason it is skipped."""
    inputs = Inputs(spark, data_dir)
    audited_downloads = ingest.audit_downloads(
        Warehouse.scratch(spark),
        inputs.read("feed_downloads"),
        inputs.read("feed_rows"),
    )
    return audited_downloads.select(
        "download_id", "symbol", "run_date", "status", "n_rows"
    )


_LAYOUTS_SQL = f"""(
    SELECT *, list_transform(header_names, lambda title, i:
        CASE WHEN header_top[i] = symbol OR NOT coalesce(list_contains(header_top, symbol), false)
        THEN replace(lower({strip_sql("title")}), ' ', '_') END) AS titles
    FROM (SELECT *, upper({strip_sql("ticker")}) AS symbol FROM feed_downloads))"""

_JUDGED_DOWNLOADS_SQL = f"""(
    SELECT * EXCLUDE (n), coalesce(n, 0) AS n_rows, CASE
        WHEN error_text IS NOT NULL THEN 'failed'
        WHEN n IS NULL THEN 'empty'
        WHEN NOT coalesce(list_has_all(titles, ['open', 'high', 'low', 'close']), false)
            THEN 'missing_column'
        WHEN n_bad > 0 THEN 'bad_date' ELSE 'ok' END AS status
    FROM {_LAYOUTS_SQL} LEFT JOIN (
        SELECT download_id, count(*) AS n,
            count_if({strip_sql("date_text")} <> '' AND {date_sql("date_text")} IS NULL) AS n_bad
        FROM feed_rows GROUP BY download_id) USING (download_id))"""

FEED_DOWNLOAD_REPORT_SQL = f"""
SELECT download_id, symbol, run_date, status, n_rows FROM {_JUDGED_DOWNLOADS_SQL}"""


def feed_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed values that lenient parsing would coerce to null, by symbol and measure."""
    inputs = Inputs(spark, data_dir)
    return feed.build_value_report(
        inputs.read("feed_downloads"), inputs.read("feed_rows")
    )


FEED_VALUE_REPORT_SQL = f"""
SELECT symbol, measure,
    count(*) FILTER (kind = 'valid') AS n_valid, count(*) FILTER (kind = 'blank') AS n_blank,
    count(*) FILTER (kind = 'junk') AS n_junk, count(*) FILTER (kind = 'absent') AS n_absent
FROM (
    SELECT symbol, measure, list_position(titles, measure) AS i, CASE
        WHEN i IS NULL THEN 'absent'
        WHEN coalesce({strip_sql("cells[i]")}, '') = '' THEN 'blank'
        WHEN {measure_sql("cells[i]")} IS NOT NULL THEN 'valid' ELSE 'junk' END AS kind
    FROM (
        SELECT *, unnest({list(MEASURES)}) AS measure
        FROM feed_rows JOIN {_LAYOUTS_SQL} USING (download_id)))
GROUP BY symbol, measure"""


def extract_prices(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    lookback_days: int = LOOKBACK_DAYS,
    tickers: str | None = None,
) -> DataFrame:
    """Extract one run's downloads and return the cleaned rows from the staging CSV."""
    landed_feed = ingest.Feed.landed(Inputs(spark, data_dir), tickers, lookback_days)
    return ingest.extract(Warehouse.scratch(spark), landed_feed, run_date)


def _extracted_sql(run_date: date) -> str:
    def parse_cell_sql(measure: str) -> str:
        return measure_sql(f"cells[list_position(titles, '{measure}')]")

    return f"""(
    SELECT symbol, {date_sql("date_text")} AS price_date, download_id, line_no,
        {parse_cell_sql("open")} AS open, {parse_cell_sql("high")} AS high,
        {parse_cell_sql("low")} AS low, {parse_cell_sql("close")} AS close,
        if(list_contains(titles, 'adj_close'), {parse_cell_sql("adj_close")}, close) AS adj_close,
        if(list_contains(titles, 'volume'), {parse_cell_sql("volume")}, 0) AS volume,
        fetched_at AS ingested_at
    FROM feed_rows JOIN {_JUDGED_DOWNLOADS_SQL} USING (download_id)
    WHERE run_date = DATE '{run_date}' AND status = 'ok'
        AND symbol IN (SELECT symbol FROM {TICKER_MENTIONS_SQL})
        AND price_date >= run_date - 365 AND price_date < run_date)"""


EXTRACT_PRICES_SQL = f"SELECT {BAR_LIST} FROM {_extracted_sql(RUN_DATE)}"


def ingest_prices(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    lookback_days: int = LOOKBACK_DAYS,
    tickers: str | None = None,
) -> DataFrame:
    """Run one daily ingest for ``tickers`` (default: all configured) and return the raw table."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs, raw="raw_prices")
    ingest.ingest(
        warehouse, ingest.Feed.landed(inputs, tickers, lookback_days), run_date
    )
    return warehouse.table(tables.RAW_PRICES).read()


def ingested_sql(target_table: str, run_date: date) -> str:
    """Build the SQL for ``target_table`` after upserting one run's bars."""
    order_by = "ingested_at DESC, download_id DESC, line_no DESC"
    return upserted_sql(target_table, _extracted_sql(run_date), order_by)


INGEST_PRICES_SQL = f"SELECT * FROM {ingested_sql('raw_prices', RUN_DATE)}"


def load_pending_handoffs(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Stage two days' extracts, then load those days and the next, and return the raw table."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs, raw="raw_prices")
    days = [run_date + timedelta(days=offset) for offset in (-1, 0, 1)]
    for day in days[:2]:
        ingest.extract(warehouse, ingest.Feed.landed(inputs), day)
    for day in days:
        ingest.load_handoff(warehouse, day)
    return warehouse.table(tables.RAW_PRICES).read()


LOAD_PENDING_HANDOFFS_SQL = f"""
WITH first_raw AS {ingested_sql("raw_prices", RUN_DATE - timedelta(days=1))}
SELECT * FROM {ingested_sql("first_raw", RUN_DATE)}"""
