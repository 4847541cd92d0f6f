"""Daily ingestion of landed provider downloads into the raw table via a hand-off file."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.times import LOOKBACK_DAYS, utc_now
from candlewick.operators.merge import greatest_per_key
from candlewick.operators.ordered import sort_evenly
from candlewick.plans import tables
from candlewick.plans.load import upsert_bars
from candlewick.prices.audits import recent_row_count
from candlewick.prices.tickers import filter_listed_downloads
from candlewick.schemas import BAR_KEY, LOAD_RANK
from candlewick.sources.feed import (
    parse_bars,
    get_skipped_lines,
    classify_downloads,
    get_usable_lines,
)
from candlewick.sources.handoff import read_handoff, write_handoff
from candlewick.sources.inputs import Inputs
from candlewick.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Deduplication order: for each key, keep the last line of the most recently fetched download.
FETCH_ORDER = ("ingested_at", "download_id", "line_no")


@dataclass(frozen=True)
class Feed:
    """Landed downloads and their lines, with the tickers and lookback window to ingest."""

    downloads: DataFrame
    lines: DataFrame
    tickers: DataFrame
    lookback_days: int = LOOKBACK_DAYS

    @classmethod
    def landed(
        cls,
        inputs: Inputs,
        tickers: str | None = None,
        lookback_days: int = LOOKBACK_DAYS,
    ) -> "Feed":
        """Read a feed from an input folder. Comma-separated ``tickers`` override its lists."""
        tickers_df = inputs.ticker_lists(tickers)
        return cls(
            inputs.read("feed_downloads"),
            inputs.read("feed_rows"),
            tickers_df,
            lookback_days,
        )


def handoff_folder(warehouse: Warehouse) -> str:
    """Return the directory that holds the hand-off files for each run date."""
    return f"{warehouse.root}/handoff"


def extract(warehouse: Warehouse, feed: Feed, run_date: date) -> DataFrame:
    """Write a run's usable lines to its hand-off file and return the written bars.

    Duplicates are preserved in fetch order, so the last line for each key takes precedence on load.
    """
    sorted_df = sort_evenly(_clean_downloads(warehouse, feed, run_date), FETCH_ORDER)
    write_handoff(parse_bars(sorted_df), handoff_folder(warehouse), run_date)
    return read_handoff(warehouse.spark, handoff_folder(warehouse), run_date).bars.drop(
        LOAD_RANK
    )


def load_handoff(
    warehouse: Warehouse,
    run_date: date,
    today: date | None = None,
    lookback_days: int = LOOKBACK_DAYS,
    unique_keys: bool = False,
) -> int:
    """Upsert a run's hand-off file, if any. This needs no feed, so it can be retried independently.

    Returns the number of stored bars within the lookback window from ``today``, which defaults to
    the current UTC date. Set ``unique_keys`` to skip deduplication if keys are known to be unique.
    """
    raw_table = warehouse.table(tables.RAW_PRICES)
    handoff = read_handoff(warehouse.spark, handoff_folder(warehouse), run_date)
    upsert_bars(
        raw_table,
        handoff.bars,
        None if unique_keys else F.col(LOAD_RANK),
        extent=handoff.extent,
    )

    start_date, n_recent = recent_row_count(
        raw_table.read(), today or utc_now().date(), lookback_days
    ).first()
    log.info(
        "run %s: %d stored bars are dated %s or later", run_date, n_recent, start_date
    )
    return n_recent


def ingest(warehouse: Warehouse, feed: Feed, run_date: date) -> int:
    """Extract a run and upsert it into the raw table. Returns the number of recent stored bars."""
    # Deduplicate first to avoid casting, writing and parsing superseded lines.
    latest_df = greatest_per_key(
        _clean_downloads(warehouse, feed, run_date), BAR_KEY, FETCH_ORDER
    )
    write_handoff(parse_bars(latest_df), handoff_folder(warehouse), run_date)
    return load_handoff(
        warehouse, run_date, run_date, feed.lookback_days, unique_keys=True
    )


def audit_downloads(
    warehouse: Warehouse, downloads: DataFrame, lines: DataFrame
) -> DataFrame:
    """Validate the downloads of all runs and quarantine the lines of unusable downloads.

    Includes downloads for unlisted tickers. Returns the download log.
    """
    download_log = warehouse.table(tables.DOWNLOAD_LOG)
    download_log.replace(classify_downloads(downloads, lines))
    warehouse.table(tables.SKIPPED_LINES).replace(
        get_skipped_lines(download_log.read(), lines)
    )
    return download_log.read()


def _clean_downloads(warehouse: Warehouse, feed: Feed, run_date: date) -> DataFrame:
    """Return the run's usable lines and log the status of each download considered."""
    downloads = feed.downloads.where(F.col("run_date") == run_date)
    # Lines have no run date. Filtering on the run's ID range lets the scan skip other runs' files.
    id_range = downloads.agg(F.min("download_id"), F.max("download_id")).first()
    lines = feed.lines.where(F.col("download_id").between(*id_range))

    download_log = warehouse.table(tables.DOWNLOAD_LOG)
    run_partitions = [str(run_date)]
    download_log.replace(
        classify_downloads(filter_listed_downloads(downloads, feed.tickers), lines),
        run_partitions,
    )
    classified_df = download_log.read(run_partitions)
    if n_skipped := classified_df.where("status <> 'ok'").count():
        table_name = tables.DOWNLOAD_LOG.name
        log.warning(
            "run %s: %d downloads are skipped; see %s", run_date, n_skipped, table_name
        )
    return get_usable_lines(classified_df, lines, feed.lookback_days)
