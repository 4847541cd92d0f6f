"""End-to-end daily price pipeline: ingest, build models, test and snapshot."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.history.versions import IS_OPEN
from candlewick.operators.skew import lookup_join
from candlewick.plans import tables
from candlewick.plans.history import snapshot
from candlewick.plans.ingest import Feed, ingest
from candlewick.plans.models import build_tested_models
from candlewick.schemas import BAR_KEY
from candlewick.sources.folder import Folder
from candlewick.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class RunOrderError(Exception):
    """Raised when a daily run is requested out of order."""


def run_day(warehouse: Warehouse, feed: Feed, run_date: date) -> None:
    """Run the pipeline steps that have not yet completed for ``run_date``.

    Each step writes a completion marker, so a restart resumes where the run stopped and rerunning a
    completed day is a no-op. A step interrupted before writing its marker is rerun. Days must run
    sequentially in date order, because an older run would overwrite newer bars.
    """
    runs_dir = Folder(warehouse.spark, f"{warehouse.root}/daily_runs")
    steps = {
        "start": lambda: _validate_run_order(runs_dir, run_date),
        "ingest": lambda: ingest(warehouse, feed, run_date),
        "models": lambda: build_tested_models(warehouse),
        "snapshot": lambda: snapshot(warehouse),
    }
    markers_dir = Folder(warehouse.spark, f"{runs_dir.path}/{run_date}")
    for name, step in steps.items():
        if markers_dir.holds(f"{name}.json"):
            log.info("run %s: %s is already done", run_date, name)
        else:
            markers_dir.add_note(f"{name}.json", {"result": step()})


def mart_with_version_counts(warehouse: Warehouse) -> DataFrame:
    """Return the stored mart with each bar's total and open version counts from the history."""
    mart_df, history_df = (
        warehouse.table(spec).read() for spec in (tables.MART, tables.HISTORY)
    )
    counts_df = history_df.groupBy(F.upper("symbol").alias("symbol"), "price_date").agg(
        F.count("*").alias("n_versions"), F.count_if(F.expr(IS_OPEN)).alias("n_open")
    )
    return lookup_join(mart_df, counts_df, BAR_KEY, "left").fillna(
        0, ["n_versions", "n_open"]
    )


def _validate_run_order(runs_dir: Folder, run_date: date) -> None:
    latest = max(
        (day for day in runs_dir.names() if day != str(run_date)), default=None
    )
    if latest and latest > str(run_date):
        raise RunOrderError(f"run {run_date} can't follow run {latest}")
    if latest and not runs_dir.holds(f"{latest}/snapshot.json"):
        raise RunOrderError(f"run {latest} has to finish before run {run_date}")
