"""Readers for provider price exports delivered as CSV or Parquet files.

Each export is converted to one download per ticker, so it shares the feed's validation and cleaning.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlewick.functions.text import ticker_symbol
from candlewick.functions.times import timestamp_literal
from candlewick.operators.columns import flatten_groups, normalize_columns, union_as
from candlewick.schemas import INPUTS
from candlewick.sources.file_order import (
    FILE,
    POSITION,
    with_file_metadata,
    with_positions,
)
from candlewick.sources.scratch import materialize

_COLUMN_ALIASES = {"date": "price_date", "ticker": "symbol"}


def read_export(spark: SparkSession, path: str, file_format: str = "csv") -> DataFrame:
    """Read files with the same layout. The ticker is a column or a ``symbol=<ticker>`` partition.

    Spark binds CSV fields by position, so a mismatched header fails the read rather than silently
    swapping values. Read each layout separately.
    """
    raw_df = spark.read.load(
        path, file_format, header=True, enforceSchema=False, escape='"'
    )
    return with_positions(with_file_metadata(raw_df)).drop(FILE)


def exports_to_downloads(
    spark: SparkSession,
    exports: Sequence[DataFrame],
    run_date: date,
    fetched_at: datetime,
) -> tuple[DataFrame, DataFrame]:
    """Convert exports with varying layouts to ``feed_downloads`` and ``feed_rows`` DataFrames.

    A two-level header is represented as one struct column per ticker. An export without a date
    column is marked as failed. For duplicate bars, the last export takes precedence, then the last
    file by name, then the last row in the file.
    """
    downloads, lines = [], []
    hash_bits = 63 - len(exports).bit_length()
    for export_index, export in enumerate(exports):
        if POSITION not in export.columns:
            export = materialize(
                export.withColumn(POSITION, F.monotonically_increasing_id())
            )
        df = normalize_columns(_flatten_header(export), _COLUMN_ALIASES)
        value_columns = [
            name
            for name in df.columns
            if name not in (*_COLUMN_ALIASES.values(), POSITION)
        ]
        has_date = "price_date" in df.columns
        # Higher ids take precedence, so the export index goes in the bits above the symbol hash.
        symbol_hash = F.shiftrightunsigned(
            F.xxhash64(ticker_symbol("symbol")), 64 - hash_bits
        )
        download_id = (symbol_hash + (export_index << hash_bits)).alias("download_id")
        downloads.append(
            df.select(
                download_id,
                ticker_symbol("symbol").alias("ticker"),
                F.lit(run_date).alias("run_date"),
                timestamp_literal(fetched_at).alias("fetched_at"),
                F.lit(None if has_date else "no date column").alias("error_text"),
                F.lit(value_columns).alias("header_names"),
            ).distinct()
        )
        lines.append(
            df.select(
                download_id,
                F.col(POSITION).alias("line_no"),
                (F.col("price_date") if has_date else F.lit(None)).alias("date_text"),
                F.array(
                    *(F.col(f"`{name}`").cast("string") for name in value_columns)
                ).alias("cells"),
            )
        )
    return (
        union_as(spark, downloads, INPUTS["feed_downloads"]),
        union_as(spark, lines, INPUTS["feed_rows"]),
    )


def _flatten_header(export: DataFrame) -> DataFrame:
    flat_columns = [
        field.name
        for field in export.schema
        if not isinstance(field.dataType, StructType)
    ]
    return (
        export
        if flat_columns == export.columns
        else flatten_groups(export, flat_columns, "symbol")
    )
