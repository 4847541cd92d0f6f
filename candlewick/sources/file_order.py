"""Utilities for recovering the original row order of files read in splits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.ordered import earlier_rows
from candlewick.sources.scratch import materialize

FILE, POSITION = "_file", "_position"
_SPLIT_KEY = [FILE, "_split_start"]


def with_file_metadata(df: DataFrame) -> DataFrame:
    """Add each row's source file path and split offset to a batch or streaming file scan."""
    metadata_columns = (
        F.col("_metadata.file_path"),
        F.col("_metadata.file_block_start"),
    )
    return df.withColumns(dict(zip(_SPLIT_KEY, metadata_columns)))


def with_positions(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``df`` and add a zero-based ``POSITION``, ordered by file name, then row order.

    Requires the columns from :func:`with_file_metadata`. Numbering restarts for each
    ``partition_by`` group. Each task numbers the rows of its own splits, so only one summary row
    per split is sorted.
    """
    indexed_df = materialize(df.withColumn("_place", F.monotonically_increasing_id()))
    preceding_splits = earlier_rows(
        Window.partitionBy(*partition_by).orderBy(_SPLIT_KEY)
    )
    n_preceding_rows = F.zeroifnull(F.sum("n_rows").over(preceding_splits))
    offsets = (
        indexed_df.groupBy(_SPLIT_KEY)
        .agg(F.count("*").alias("n_rows"), F.min("_place").alias("first_place"))
        .select(*_SPLIT_KEY, (n_preceding_rows - F.col("first_place")).alias("_shift"))
    )
    result_df = indexed_df.join(offsets, _SPLIT_KEY).withColumn(
        POSITION, F.col("_place") + F.col("_shift")
    )
    return result_df.drop("_split_start", "_place", "_shift")
