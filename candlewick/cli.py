"""Command-line interface with one subcommand per job, for use with cron or any scheduler."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from candlewick.functions.times import LOOKBACK_DAYS, utc_now
from candlewick.operators.quality import DataQualityError
from candlewick.plans import daily, history, ingest, load, models, sessions, tables
from candlewick.queries.registry import all_queries, options_of
from candlewick.runtime import start_spark
from candlewick.sources.exports import exports_to_downloads, read_export
from candlewick.sources.handoff import list_superseded_handoffs
from candlewick.sources.inputs import Inputs, create_ticker_list
from candlewick.sources.price_files import read_landed_files
from candlewick.sources.warehouse import Warehouse
from candlewick.streaming import prices as price_streams
from candlewick.streaming import sessions as session_streams

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableJob:
    """A job called with a warehouse, followed by its batch inputs and its streaming inputs."""

    run: Callable
    reads: Sequence[str] = ()
    streams: Sequence[str] = ()


_ARG_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat, int: int}
_CHANNELS = "user_session_channel"
_EVENTS = "session_timestamp"

TABLE_JOBS = {
    "load-files": TableJob(load.load_files, ["price_files"]),
    "load-batches": TableJob(load.load_batches, ["price_batches"]),
    "load-runs": TableJob(load.load_runs_strictly, ["price_batches"]),
    "reload-lookback": TableJob(load.reload_lookback, ["price_batches"]),
    "refresh-mart": TableJob(models.load_and_refresh_mart, ["price_batches"]),
    "build-models": TableJob(models.build_models),
    "transform": TableJob(models.transform),
    "snapshot": TableJob(history.snapshot),
    "edit-history": TableJob(history.edit_history, ["history_edits"]),
    "backfill-history": TableJob(history.backfill_history, ["price_batches"]),
    "compact-history": TableJob(history.compact_history),
    "sessions": TableJob(sessions.build_session_summary, [_CHANNELS, _EVENTS]),
    "stream-upserts": TableJob(price_streams.stream_upserts, streams=["price_batches"]),
    "stream-files": TableJob(price_streams.stream_files, streams=["price_files"]),
    "stream-timeline": TableJob(
        price_streams.stream_timeline, streams=["price_batches"]
    ),
    "stream-signals": TableJob(price_streams.stream_signals, streams=["price_batches"]),
    "stream-sessions": TableJob(
        session_streams.stream_summary, streams=[_CHANNELS, _EVENTS]
    ),
    "stream-traffic": TableJob(
        session_streams.stream_hourly_traffic, [_CHANNELS], [_EVENTS]
    ),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a subcommand. Return exit status 1 on a data quality or run order error."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("candlewick").setLevel(logging.INFO)
    try:
        args.run(spark or start_spark(args.master, dict(args.conf)), args)
    except (DataQualityError, daily.RunOrderError) as error:
        log.error("%s failed: %s", args.command, error)
        return 1
    return 0


def _bootstrap_tables(spark: SparkSession, args: Namespace) -> None:
    """Bootstrap the raw and history tables from existing Parquet tables without modifying them."""
    warehouse = _warehouse(spark, args)
    inputs = Inputs(spark, args.inputs)
    for spec in (tables.RAW_PRICES, tables.HISTORY):
        warehouse.table(spec).create_if_absent(inputs.paths(spec.name))


def _run_daily(spark: SparkSession, args: Namespace) -> None:
    """Ingest, build and test the models, then take a snapshot. Resumes an interrupted run."""
    daily.run_day(_warehouse(spark, args), _build_feed(spark, args), args.run_date)


def _run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Clean one run's downloads and upsert them into the raw table."""
    ingest.ingest(_warehouse(spark, args), _build_feed(spark, args), args.run_date)


def _run_extract(spark: SparkSession, args: Namespace) -> None:
    """Clean one run's downloads and write its handoff CSV (the first stage of ingest)."""
    ingest.extract(_warehouse(spark, args), _build_feed(spark, args), args.run_date)


def _run_load(spark: SparkSession, args: Namespace) -> None:
    """Upsert the handoff CSV that extract wrote for a run (the second stage of ingest)."""
    ingest.load_handoff(
        _warehouse(spark, args), args.run_date, lookback_days=args.lookback_days
    )


def _ingest_exports(spark: SparkSession, args: Namespace) -> None:
    """Ingest provider exports stored as CSV or Parquet files."""
    exports = [read_export(spark, path, args.format) for path in args.paths]
    downloads, lines = exports_to_downloads(spark, exports, args.run_date, utc_now())
    feed = ingest.Feed(
        downloads, lines, create_ticker_list(spark, args.tickers), args.lookback_days
    )
    ingest.ingest(_warehouse(spark, args), feed, args.run_date)


def _load_csv(spark: SparkSession, args: Namespace) -> None:
    """Like load-files, but read a directory of CSV files whose names end in their run date."""
    load.load_delivery(_warehouse(spark, args), read_landed_files(spark, args.path))


def _stream_csv(spark: SparkSession, args: Namespace) -> None:
    """Like load-csv, but load only the files that have landed since the last run."""
    price_streams.stream_csv(_warehouse(spark, args), args.path)


def _run_table_job(spark: SparkSession, args: Namespace) -> None:
    job = TABLE_JOBS[args.command]
    inputs = Inputs(spark, args.inputs)
    job.run(
        _warehouse(spark, args),
        *map(inputs.read, job.reads),
        *map(inputs.stream, job.streams),
    )


def _run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL statement against the warehouse tables."""
    warehouse = _warehouse(spark, args)
    for table in map(warehouse.table, tables.ALL):
        if table.exists():
            table.create_if_absent()
    if warehouse.table(tables.RAW_PRICES).exists():
        models.create_staging_view(warehouse)
    if warehouse.table(tables.LIVE_SESSIONS).exists():
        session_streams.create_summary_view(warehouse)
    spark.catalog.setCurrentDatabase(f"`{warehouse.namespace}`")
    _output_result(spark.sql(args.statement), args)


def _run_report(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in report, such as latest_signals, on input tables or a warehouse."""
    query_kwargs = {
        option.name: getattr(args, option.name) for option in options_of(args.query)
    }
    _output_result(args.query(spark, args.inputs, **query_kwargs), args)


def _compact_tables(spark: SparkSession, args: Namespace) -> None:
    """Compact the small data directories that snapshots and streaming jobs accumulate."""
    for table in map(_warehouse(spark, args).table, tables.ALL):
        table.consolidate()


def _superseded(spark: SparkSession, args: Namespace) -> None:
    """List directories no longer referenced by any table. Run only while no job is writing."""
    warehouse = _warehouse(spark, args)
    folders = list_superseded_handoffs(spark, ingest.handoff_folder(warehouse))
    for table in map(warehouse.table, tables.ALL):
        folders += table.superseded_folders()
    for folder in folders:
        print(folder)


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.namespace)


def _build_feed(spark: SparkSession, args: Namespace) -> ingest.Feed:
    return ingest.Feed.landed(
        Inputs(spark, args.inputs), args.tickers, args.lookback_days
    )


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _add_command(
    subparsers, name: str, doc_source: Callable, *parents
) -> ArgumentParser:
    summary = doc_source.__doc__.splitlines()[0]
    help_text = summary.replace("%", "%%")
    return subparsers.add_parser(
        name, parents=parents, help=help_text, description=summary
    )


def _add_reports(parser: ArgumentParser, *parents: ArgumentParser) -> None:
    """Add one subcommand per report, with an option for each extra parameter of its function.

    ``now``, ``today`` and ``run_date`` default to the current UTC time or date.
    """
    time_defaults = {
        "now": utc_now(),
        **dict.fromkeys(("today", "run_date"), utc_now().date()),
    }
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for name, query in sorted(all_queries().items()):
        report_parser = _add_command(subparsers, name, query, *parents)
        report_parser.set_defaults(run=_run_report, query=query)
        for option in options_of(query):
            report_parser.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=_ARG_PARSERS.get(type(option.default), str),
                default=time_defaults.get(option.name, option.default),
                help="default: %(default)s",
            )


def _parser() -> ArgumentParser:
    spark, inputs, warehouse, run, output = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    spark.add_argument("--master", help="Spark master, if spark-submit doesn't set one")
    spark.add_argument(
        "--conf", type=_parse_setting, action="append", default=[], metavar="KEY=VALUE"
    )
    inputs.add_argument("--inputs", required=True, help="folder of the input tables")
    warehouse.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    warehouse.add_argument(
        "--namespace", default="candlewick", help="where SQL finds them"
    )
    today = utc_now().date()
    run.add_argument(
        "--run-date", type=date.fromisoformat, default=today, help="default: today"
    )
    run.add_argument("--lookback-days", type=int, default=LOOKBACK_DAYS)
    output.add_argument(
        "--output", help="a new Parquet folder; otherwise the first rows are shown"
    )

    parser = ArgumentParser(
        prog="candlewick", description="Price and session jobs on Spark."
    )
    parser.set_defaults(inputs=None)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def register_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        doc_source = TABLE_JOBS[name].run if name in TABLE_JOBS else handler
        subparser = _add_command(subparsers, name, doc_source, spark, *parents)
        subparser.set_defaults(run=handler)
        return subparser

    register_command("adopt", _bootstrap_tables, inputs, warehouse)
    for name, handler in (
        ("daily", _run_daily),
        ("ingest", _run_ingest),
        ("extract", _run_extract),
    ):
        subparser = register_command(name, handler, inputs, warehouse, run)
        subparser.add_argument(
            "--tickers", help="separated by commas; default: the ticker lists"
        )
    register_command("load", _run_load, warehouse, run)
    exports_parser = register_command("ingest-exports", _ingest_exports, warehouse, run)
    exports_parser.add_argument("--tickers", required=True, help="separated by commas")
    exports_parser.add_argument("--format", choices=("csv", "parquet"), default="csv")
    exports_parser.add_argument("paths", nargs="+", help="one path per layout")
    register_command("load-csv", _load_csv, warehouse).add_argument("path")
    register_command("stream-csv", _stream_csv, warehouse).add_argument("path")
    for name, job in TABLE_JOBS.items():
        path_parsers = [inputs, warehouse] if job.reads or job.streams else [warehouse]
        register_command(name, _run_table_job, *path_parsers)
    register_command("sql", _run_sql, warehouse, output).add_argument("statement")
    _add_reports(_add_command(subparsers, "query", _run_report), spark, inputs, output)
    register_command("consolidate", _compact_tables, warehouse)
    register_command("superseded", _superseded, warehouse)
    return parser
