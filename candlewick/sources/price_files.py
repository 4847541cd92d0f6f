"""Read CSV price bar files delivered by upstream extracts, each with its own header."""

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.csv_text import csv_fields, csv_records, ends_inside_quotes
from candlewick.functions.parsing import parse_date, parse_measure, parse_utc_time
from candlewick.functions.text import position_of, strip
from candlewick.operators.columns import empty_frame
from candlewick.operators.quality import has_null
from candlewick.operators.skew import lookup_join
from candlewick.schemas import BAR, BAR_KEY, MEASURES, PRICE_FILE
from candlewick.sources.file_order import (
    FILE,
    POSITION,
    with_file_metadata,
    with_positions,
)
from candlewick.sources.inputs import create_file_stream_reader
from candlewick.sources.scratch import materialize

_FILE_NAME_PATTERN = r"(\d{8})(?:_(\d+)|/part-(\d+)[^/]*)?\.csv$"
_CSV_SCAN_OPTIONS = {"pathGlobFilter": "*.csv", "recursiveFileLookup": True}
_SOURCE_FILE_COLUMNS = ("file_id", "run_date", "file_no")


@dataclass(frozen=True)
class Delivery:
    """A batch of files and their parsed, materialized ``lines``.

    In both DataFrames, ``file_id`` identifies a file, and ``run_date`` and ``file_no`` define file
    order. ``files`` also has a ``path`` or a ``body``; a file with neither is considered missing.
    """

    files: DataFrame
    lines: DataFrame

    @classmethod
    def of_bodies(cls, files: DataFrame) -> "Delivery":
        """Build a delivery from a DataFrame containing each file's full text."""
        file_no = F.col("file_id")
        files_df = files.withColumns(
            {"file_no": file_no, "path": F.lit(None).cast("string")}
        )
        return cls(
            files_df,
            materialize(parse_price_files(files)).withColumn("file_no", file_no),
        )

    @classmethod
    def of_text(cls, text_df: DataFrame) -> "Delivery":
        """Build a delivery from text lines, which are read in splits to support any file size.

        The run date is parsed from paths ending in ``<yyyymmdd>.csv``, ``<yyyymmdd>_<file no>.csv``
        or ``<yyyymmdd>/part-<file no>...csv`` (the hand-off layout), and falls back to the file's
        modification date. Quoted line breaks can't be handled when reading in splits, so a line
        that ends inside quotes gets a null key.
        """
        record = F.regexp_replace("value", "^\ufeff", "")
        records = (
            text_df.withColumn("record", record).drop("value").where("record != ''")
        )
        date_str, *file_nos = (
            F.regexp_extract(FILE, _FILE_NAME_PATTERN, group) for group in (1, 2, 3)
        )
        indexed_df = with_positions(records, [FILE]).withColumn(
            "file_id", F.xxhash64(FILE)
        )
        files = materialize(
            indexed_df.where(F.col(POSITION) == 0).select(
                "file_id",
                F.coalesce(F.try_to_date(date_str, "yyyyMMdd"), "written_on").alias(
                    "run_date"
                ),
                F.concat(*file_nos).try_cast("long").alias("file_no"),
                F.col(FILE).alias("path"),
                F.lit(None).cast("string").alias("body"),
                _field_positions(_parse_header(F.col("record"))).alias("positions"),
            )
        )
        valid_record = F.when(
            ~ends_inside_quotes(F.col("record")), F.col("record")
        ).alias("record")
        data_df = indexed_df.select(
            "file_id", F.col(POSITION).alias("line_no"), valid_record
        )
        lines = lookup_join(data_df.where("line_no > 0"), files, ["file_id"], "inner")
        return cls(files, materialize(_parse_lines(lines, _SOURCE_FILE_COLUMNS)))

    def ledger(self) -> DataFrame:
        """Return each file's load status. A single line with a null key rejects the whole file."""
        line_counts = self.lines.groupBy("file_id").agg(
            F.count("*").alias("n_lines"),
            F.count_if(has_null(BAR_KEY)).alias("n_bad_keys"),
        )
        status = (
            F.when(F.col("missing"), "missing")
            .when(F.col("n_lines").isNull(), "empty")
            .when(F.col("n_bad_keys") > 0, "rejected")
            .otherwise("loaded")
        )
        is_missing = F.coalesce("path", "body").isNull().alias("missing")
        return (
            self.files.select("file_id", "run_date", "path", is_missing)
            .join(line_counts, "file_id", "left")
            .select(
                "file_id",
                "run_date",
                status.alias("status"),
                "n_lines",
                "n_bad_keys",
                "path",
            )
            .fillna(0, ["n_lines", "n_bad_keys"])
        )


def read_landed_files(spark: SparkSession, path: str) -> Delivery:
    """Recursively read the CSV files in a folder. A missing path yields an empty delivery."""
    try:
        return Delivery.of_text(
            _with_file_details(spark.read.text(path, **_CSV_SCAN_OPTIONS))
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return Delivery.of_bodies(empty_frame(spark, PRICE_FILE))


def stream_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream lines from the CSV files in a landing folder, for :meth:`Delivery.of_text`."""
    return _with_file_details(
        create_file_stream_reader(spark).text(path, **_CSV_SCAN_OPTIONS)
    )


def parse_price_files(files: DataFrame) -> DataFrame:
    """Parse each data line into a typed bar with its ``file_id``, ``run_date`` and ``line_no``.

    Each file is parsed using its own header: columns are matched by name, ignoring order, case and
    padding. Missing columns, missing fields and malformed values become null; extra columns are
    dropped.
    """
    source_columns = ("file_id", "run_date")
    lines = (
        files.select(*source_columns, csv_records(F.col("body")).alias("records"))
        .withColumn("names", _parse_header(F.get("records", 0)))
        .withColumn("positions", _field_positions(F.col("names")))
        .select(
            *source_columns,
            "positions",
            F.posexplode_outer("records").alias("line_no", "record"),
        )
        .where("line_no > 0")
        # Type conversion dominates the cost, so repartition to parallelize it for very large files.
        .repartition("file_id", "line_no")
    )
    return _parse_lines(lines, source_columns)


def _with_file_details(text_df: DataFrame) -> DataFrame:
    modification_date = F.col("_metadata.file_modification_time").cast("date")
    return with_file_metadata(text_df.withColumn("written_on", modification_date))


def _parse_header(header: Column) -> Column:
    return F.transform(csv_fields(header), lambda name: F.lower(strip(name)))


def _field_positions(header_names: Column) -> Column:
    return F.struct(
        *(position_of(header_names, name).alias(name) for name in BAR.names)
    )


def _parse_lines(lines: DataFrame, source_columns: tuple[str, ...]) -> DataFrame:
    def get_field(name: str) -> Column:
        return F.try_element_at("fields", f"positions.{name}")

    return lines.withColumn("fields", csv_fields(F.col("record"))).select(
        *source_columns,
        "line_no",
        F.nullif(get_field("symbol"), F.lit("")).alias("symbol"),
        parse_date(get_field("price_date")).alias("price_date"),
        *(parse_measure(get_field(measure)).alias(measure) for measure in MEASURES),
        parse_utc_time(get_field("ingested_at")).alias("ingested_at"),
    )
