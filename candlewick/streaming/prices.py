"""Streaming jobs for price bars. All state is kept in warehouse tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from candlewick.history.versions import backfill_versions
from candlewick.plans import tables
from candlewick.plans.load import load_batches, load_delivery
from candlewick.plans.models import last_stored_closes, affected_symbols
from candlewick.prices.mart import WARMUP_ROWS, get_latest_mart_rows
from candlewick.sources.price_files import Delivery, stream_landed_lines
from candlewick.sources.scratch import materialize
from candlewick.sources.warehouse import Warehouse
from candlewick.streaming.increments import process_available_batches


def stream_upserts(warehouse: Warehouse, batches: DataFrame) -> None:
    """Upsert a stream of batch rows into the raw table, keeping the latest load for each key."""

    def upsert_batch(batch_df: DataFrame, _: str) -> None:
        load_batches(warehouse, batch_df, overrule=False)

    process_available_batches(warehouse, "price_upserts", batches, upsert_batch)


def stream_files(warehouse: Warehouse, files: DataFrame) -> None:
    """Load hand-off files on arrival. Rejected files are quarantined without failing the stream."""
    _stream_ingest(warehouse, "file_loads", files, Delivery.of_bodies)


def stream_csv(warehouse: Warehouse, path: str) -> None:
    """Load CSV files from a landing folder, with the same behavior as :func:`stream_files`."""
    text_df = stream_landed_lines(warehouse.spark, path)
    _stream_ingest(warehouse, "csv_loads", text_df, Delivery.of_text)


def stream_timeline(warehouse: Warehouse, batches: DataFrame) -> None:
    """Maintain one version of each bar per load time, backfilling late-arriving versions."""
    timeline = warehouse.table(tables.PRICE_TIMELINE)

    def backfill_batch(batch_df: DataFrame, _: str) -> None:
        timeline.rewrite(
            lambda existing: backfill_versions(existing, batch_df),
            timeline.partitions_of(batch_df),
        )

    process_available_batches(warehouse, "price_timeline", batches, backfill_batch)


def stream_signals(warehouse: Warehouse, batches: DataFrame) -> None:
    """Update the raw table and maintain the latest mart row for each symbol.

    The signal table is initialized from all stored symbols. After that, only the symbols in each
    micro-batch are recomputed.
    """
    raw = warehouse.table(tables.RAW_PRICES)
    signals = warehouse.table(tables.LATEST_SIGNALS)

    def create_signals() -> None:
        signals.replace(get_latest_mart_rows(raw.read()))

    def refresh_signals(batch_df: DataFrame, _: str) -> None:
        load_batches(warehouse, batch_df, overrule=False)
        if signals.exists():
            closes = last_stored_closes(
                raw, raw.partitions(), affected_symbols(batch_df), WARMUP_ROWS + 1
            )
            signals.upsert(materialize(get_latest_mart_rows(closes)), ["symbol"])
        else:
            create_signals()

    process_available_batches(warehouse, "latest_signals", batches, refresh_signals)
    if not signals.exists():
        create_signals()


def _stream_ingest(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    parse: Callable[[DataFrame], Delivery],
) -> None:
    def ingest_batch(batch_df: DataFrame, _: str) -> None:
        load_delivery(warehouse, parse(batch_df), overrule=False)

    process_available_batches(warehouse, name, stream, ingest_batch)
