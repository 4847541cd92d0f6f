"""Jobs that maintain the SCD Type 2 history of price bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.history.audits import IS_VALID_INTERVAL, compact_versions
from candlewick.history.versions import (
    apply_edits,
    replay_batches,
    take_snapshot,
    version_id,
)
from candlewick.plans import tables
from candlewick.runtime import run_concurrently
from candlewick.sources.warehouse import Warehouse


def snapshot(warehouse: Warehouse) -> None:
    """Update the history table from the raw table, creating it on the first run.

    Old versions are closed and new versions inserted in one atomic write.
    """
    history_table = warehouse.table(tables.HISTORY)
    raw_df = warehouse.table(tables.RAW_PRICES).read()
    # Versions are never deleted, so the row count uniquely identifies each snapshot that adds one.
    generation = history_table.read().count()
    # An adopted history table is unpartitioned until its first change, so reading it also returns
    # closed versions.
    all_open = bool(history_table.partitions())
    history_table.rewrite(
        lambda existing_df: take_snapshot(existing_df, raw_df, generation, all_open),
        tables.OPEN_PARTITIONS,
    )


def edit_history(warehouse: Warehouse, edits: DataFrame) -> None:
    """Atomically apply manual corrections to the history table."""
    history_table = warehouse.table(tables.HISTORY)
    history_df = history_table.read()
    history_table.rewrite(
        lambda existing_df: apply_edits(existing_df, edits, history_df),
        tables.OPEN_PARTITIONS,
    )


def backfill_history(warehouse: Warehouse, batches: DataFrame) -> None:
    """Rebuild the history table from daily batches. Later snapshots can extend the result."""
    timestamp_cols = dict.fromkeys(["ingested_at", "updated_at"], F.col("valid_from"))
    replayed_df = replay_batches(batches).withColumns(timestamp_cols)
    warehouse.table(tables.HISTORY).replace(
        replayed_df.withColumn("scd_id", version_id(0))
    )


def compact_history(warehouse: Warehouse) -> None:
    """Merge versions with timestamp-only changes and write the result to a separate table.

    Versions with an invalid validity interval can't be merged and are quarantined.
    """
    history_df = warehouse.table(tables.HISTORY).read()
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(tables.COMPACT_HISTORY).replace(
            compact_versions(history_df)
        ),
        lambda: warehouse.table(tables.INVALID_VERSIONS).replace(
            history_df.where(~F.expr(IS_VALID_INTERVAL))
        ),
    )
