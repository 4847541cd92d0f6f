"""Readers for the landed input tables, using their declared schemas."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from candlewick.operators.columns import empty_frame
from candlewick.schemas import INPUTS, MODELS
from candlewick.sources.table_files import TableFiles

# Prevents the first micro-batch after extended downtime from processing the entire backlog.
DEFAULT_BYTES_PER_INCREMENT = 256 * 2**30


def create_file_stream_reader(
    spark: SparkSession, files_per_increment: int | None = None
) -> DataStreamReader:
    """Create a stream reader for new files, including those copied in with an old modification time."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_increment:
        return reader.option("maxFilesPerTrigger", files_per_increment)
    return reader.option("maxBytesPerTrigger", DEFAULT_BYTES_PER_INCREMENT)


def create_ticker_list(spark: SparkSession, tickers: str) -> DataFrame:
    """Create a single-row ``ticker_lists`` DataFrame from a comma-separated string."""
    return spark.range(1).select(
        F.col("id").alias("list_id"), F.lit(tickers).alias("tickers")
    )


@dataclass(frozen=True)
class Inputs:
    """A folder with one Parquet file or folder ``<table>.parquet`` per input table.

    The folder may also be a warehouse, in which case its versioned tables take precedence.
    """

    spark: SparkSession
    folder: str

    def keeps(self, table: str) -> bool:
        """Return whether the table has a committed warehouse version in this folder."""
        return self._files(table).current().number > 0

    def paths(
        self, table: str, partition_filter: Callable[[str], bool] | None = None
    ) -> list[str]:
        """Return a table's paths. For warehouse tables, ``partition_filter`` selects partitions by name."""
        files = self._files(table)
        version = files.current()
        if not version.number:
            return [f"{self.folder}/{table}.parquet"]
        return files.paths(version, list(filter(partition_filter, version.partitions)))

    def read(
        self, table: str, partition_filter: Callable[[str], bool] | None = None
    ) -> DataFrame:
        """Read an input table or stored model. Only warehouse tables are pruned by ``partition_filter``."""
        schema = (INPUTS | MODELS)[table]
        if paths := self.paths(table, partition_filter):
            return self.spark.read.schema(schema).parquet(*paths)
        return empty_frame(self.spark, schema)

    def ticker_lists(self, tickers: str | None = None) -> DataFrame:
        """Return the configured ticker lists, or the comma-separated ``tickers`` override if given."""
        return (
            self.read("ticker_lists")
            if tickers is None
            else create_ticker_list(self.spark, tickers)
        )

    def stream(self, table: str, files_per_increment: int | None = None) -> DataFrame:
        """Read a table's files as a stream, in arrival order."""
        reader = create_file_stream_reader(self.spark, files_per_increment).schema(
            INPUTS[table]
        )
        # The streaming file source rejects a single file path, but accepts a glob that matches one.
        return reader.parquet(f"{self.folder}/{{{table}.parquet}}")

    def _files(self, table: str) -> TableFiles:
        return TableFiles(self.spark, f"{self.folder}/{table}")
