"""Data quality checks. Each aggregates a table to a few result rows without moving its data."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.operators.columns import union_with_label

_CHECK_FLAGS = ("should_warn", "should_error")


class DataQualityError(Exception):
    """Raised when a blocking data quality check fails. ``failures`` holds the failure count."""

    def __init__(self, failures: int, description: str):
        super().__init__(f"{failures} {description}")
        self.failures = failures


def require_checks_passed(results_df: DataFrame) -> None:
    """Evaluate ``results_df``, which has one row per check, and raise if any check failed."""
    if failed := results_df.where("should_error").drop(*_CHECK_FLAGS).collect():
        raise DataQualityError(
            len(failed), f"checks failed: {[row.asDict() for row in failed]}"
        )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name, n_rows`` for each table."""
    counts = {name: df.agg(F.count("*").alias("n_rows")) for name, df in tables.items()}
    return union_with_label(counts, "table_name")


def with_check_flags(results_df: DataFrame) -> DataFrame:
    """Add ``should_warn`` and ``should_error``; a single failure sets both."""
    return results_df.withColumns(dict.fromkeys(_CHECK_FLAGS, F.col("failures") != 0))


def check_not_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return one check result per column from a single scan. Each null counts as a failure."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(F.col(name).isNull()).alias("failures"),
        )
        for name in columns or df.columns
    ]
    return with_check_flags(
        df.agg(F.array(*column_stats).alias("tallies")).select(F.inline("tallies"))
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``n_records``. Null is treated as a regular key value."""
    return df.groupBy(*keys).agg(F.count("*").alias("n_records")).where("n_records > 1")


def duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return ``unique_field, n_records`` for each non-null value that violates uniqueness."""
    values_df = df.select(F.col(column).alias("unique_field")).where(
        "unique_field IS NOT NULL"
    )
    return duplicate_keys(values_df, ["unique_field"])


def summarize_failures(failures_df: DataFrame) -> DataFrame:
    """Aggregate a test's failing rows into a single check result."""
    return with_check_flags(failures_df.agg(F.count("*").alias("failures")))


def key_violations(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return primary key violations, labelled ``null_key`` or, otherwise, ``repeated_key``.

    For each key, ``n_records`` counts rows and ``n_variants`` distinct ``value_cols`` combinations.
    """
    counts_df = df.groupBy(*keys).agg(
        F.count("*").alias("n_records"),
        F.count_distinct(F.struct(*value_cols)).alias("n_variants"),
    )
    violation = F.when(has_null(keys), "null_key").when(
        F.col("n_records") > 1, "repeated_key"
    )
    return counts_df.select(
        *keys, violation.alias("problem"), "n_records", "n_variants"
    ).where("problem IS NOT NULL")


def has_null(columns: Sequence[str]) -> Column:
    """Test whether any of ``columns`` is null. Unlike ``dropna``, this pushes down to the scan."""
    return reduce(or_, (F.col(name).isNull() for name in columns))
