"""Jobs that load bars into the raw price table."""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.times import LOOKBACK_DAYS
from candlewick.operators.columns import conform_to_schema
from candlewick.operators.merge import upsert
from candlewick.operators.quality import DataQualityError, has_null
from candlewick.operators.skew import lookup_join
from candlewick.plans import tables
from candlewick.prices.bars import (
    LoadStats,
    load_rank,
    latest_bars_in_lookback,
    reload_outcomes,
)
from candlewick.runtime import run_concurrently
from candlewick.schemas import BAR_KEY, LOAD_RANK, QUARTER, RANKED_BAR
from candlewick.sources.price_files import Delivery
from candlewick.sources.scratch import materialize
from candlewick.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunSummary:
    """Summary of a run: one key per symbol and quarter, and load stats for rows with valid keys."""

    keys: DataFrame
    extent: LoadStats
    has_keyless: bool


def batch_rank() -> Column:
    """Return a deduplication rank that prefers the last row of the latest run."""
    return load_rank(F.col("run_date"), F.col("row_id"))


def file_rank() -> Column:
    """Return a deduplication rank that prefers the last line of the latest run's last file."""
    return load_rank(*map(F.col, ("run_date", "file_no", "file_id", "line_no")))


def upsert_bars(
    raw_table: Table,
    bars: DataFrame,
    rank: Column | None = None,
    overrule: bool = True,
    extent: LoadStats | None = None,
) -> list[str]:
    """Atomically upsert bars into a raw table and return the affected partitions.

    Bars are deduplicated by key, keeping the highest ``rank``. Without a rank, keys must be unique.
    If ``overrule`` is false, existing bars with a higher rank are not overwritten.

    Any null key fails the load before anything is written. An empty load only creates the table if
    it is missing. Pass precomputed stats as ``extent`` to avoid an extra scan.
    """
    staged_df = conform_to_schema(
        bars if rank is None else bars.withColumn(LOAD_RANK, rank), RANKED_BAR
    )
    extent = extent or LoadStats(*staged_df.agg(*LoadStats.aggregates()).first())
    if extent.n_keyless:
        raise DataQualityError(extent.n_keyless, "bars have no symbol or no price_date")

    affected_partitions = list(map(str, extent.quarters))
    rank_col = None if rank is None else LOAD_RANK
    if affected_partitions:
        raw_table.rewrite(
            lambda existing_df: upsert(
                existing_df, staged_df, BAR_KEY, rank_col, overrule, keep_packed=True
            ),
            affected_partitions,
        )
    else:
        raw_table.create_if_absent()
    return affected_partitions


def load_batches(
    warehouse: Warehouse,
    batches: DataFrame,
    overrule: bool = True,
    outline: RunSummary | None = None,
) -> list[str]:
    """Merge a backlog of runs into the raw table in one pass, keeping the latest row per key.

    Rows with null keys are quarantined for inspection, without duplicates on redelivery. Pass a
    precomputed summary as ``outline`` to avoid scanning for quarters and null keys.
    """
    raw_table, quarantine_table = map(
        warehouse.table, (tables.RAW_PRICES, tables.KEYLESS_BARS)
    )
    has_null_key = has_null(BAR_KEY)
    stats = outline.extent if outline else None
    rejected_df = (
        batches.limit(0)
        if outline and not outline.has_keyless
        else batches.where(has_null_key)
    )
    affected_partitions, _ = run_concurrently(
        warehouse.spark,
        lambda: upsert_bars(
            raw_table, batches.where(~has_null_key), batch_rank(), overrule, stats
        ),
        lambda: quarantine_table.upsert(rejected_df.distinct(), ["row_id"]),
    )
    return affected_partitions


def summarize_runs(batches: DataFrame) -> dict[date, RunSummary]:
    """Return a summary for each run date in a backlog, using a single pass over the keys."""
    by_quarter = batches.groupBy("run_date", "symbol", F.expr(QUARTER).alias("quarter"))
    keys_df = materialize(
        by_quarter.agg(F.min("price_date").alias("price_date")).drop("quarter")
    )
    run_stats = (
        keys_df.groupBy("run_date", has_null(BAR_KEY))
        .agg(*LoadStats.aggregates())
        .collect()
    )
    quarters_by_run = {
        row.run_date: row.quarters for row in run_stats if not row.n_keyless
    }
    runs_with_null_keys = {row.run_date for row in run_stats if row.n_keyless}
    return {
        run_date: RunSummary(
            keys=keys_df.where(F.col("run_date") == run_date),
            extent=LoadStats(quarters_by_run.get(run_date, []), n_keyless=0),
            has_keyless=run_date in runs_with_null_keys,
        )
        for run_date in {*quarters_by_run, *runs_with_null_keys}
    }


def runs_in_order(
    batches: DataFrame, run_dates: Iterable[date] | None = None
) -> Iterator[tuple[date, DataFrame]]:
    """Yield each run date with its rows, oldest first. Pass ``run_dates`` to save a scan."""
    if run_dates is None:
        run_dates = (
            row.run_date for row in batches.select("run_date").distinct().collect()
        )
    for run_date in sorted(run_dates):
        yield run_date, batches.where(F.col("run_date") == run_date)


def load_runs_strictly(warehouse: Warehouse, batches: DataFrame) -> None:
    """Merge runs sequentially, rolling back any run that has a null key.

    Later runs still load. The outcome of every run is recorded in the load log.
    """
    raw_table = warehouse.table(tables.RAW_PRICES)
    load_log = warehouse.table(tables.LOAD_LOG)
    table_rows = raw_table.read().count()
    for run_date, run_df in runs_in_order(batches):
        try:
            upsert_bars(raw_table, run_df, batch_rank())
        except DataQualityError as error:
            log.error("run %s is rolled back: %s", run_date, error)
            outcome = dict(
                status="rolled_back", keys_inserted=0, keys_updated=0, error=str(error)
            )
        else:
            n_inserted = raw_table.read().count() - table_rows
            n_updated = F.count_distinct(*BAR_KEY) - n_inserted
            outcome = dict(
                status="committed", keys_inserted=n_inserted, keys_updated=n_updated
            )
            table_rows += n_inserted
        outcome.update(
            run_date=run_date, batch_rows=F.count("*"), table_rows=table_rows
        )
        log_entry_df = run_df.agg(
            *(F.lit(value).alias(name) for name, value in outcome.items())
        )
        load_log.replace(log_entry_df, [str(run_date)])


def reload_lookback(
    warehouse: Warehouse, batches: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Merge the bars within each run's lookback window and return the outcome for each key.

    Reloading the full window picks up late-arriving and revised bars. Older bars are never loaded.
    """
    raw_table = warehouse.table(tables.RAW_PRICES)
    previous_df = raw_table.read()
    latest_df = materialize(latest_bars_in_lookback(batches, lookback_days))
    upsert_bars(raw_table, latest_df.where("run_date IS NOT NULL"), batch_rank())
    return reload_outcomes(latest_df, previous_df)


def load_delivery(
    warehouse: Warehouse, delivery: Delivery, overrule: bool = True
) -> None:
    """Merge valid files into the raw table, quarantine the rest, and record all in the ledger.

    The ledger is written last, so a file is never marked as loaded before its data is committed.
    """
    raw_table, quarantine_table = map(
        warehouse.table, (tables.RAW_PRICES, tables.REJECTED_FILES)
    )
    rejected_ids_df = materialize(
        delivery.lines.where(has_null(BAR_KEY)).select("file_id").distinct()
    )
    valid_df = lookup_join(delivery.lines, rejected_ids_df, ["file_id"], "left_anti")
    n_rejected, *_ = run_concurrently(
        warehouse.spark,
        rejected_ids_df.count,
        lambda: upsert_bars(raw_table, valid_df, file_rank(), overrule),
        lambda: quarantine_table.upsert(
            delivery.files.join(rejected_ids_df, "file_id"), ["file_id"]
        ),
    )
    warehouse.table(tables.FILE_LEDGER).upsert(delivery.ledger(), ["file_id"])
    if n_rejected:
        log.warning(
            "%d files have lines without a key; see %s",
            n_rejected,
            quarantine_table.spec.name,
        )


def load_files(warehouse: Warehouse, files: DataFrame) -> None:
    """Merge hand-off CSV files of any layout, skipping rejected files and loading the rest."""
    load_delivery(warehouse, Delivery.of_bodies(files))
