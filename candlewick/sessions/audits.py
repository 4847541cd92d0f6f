"""Data quality checks for conflicting, unmatched and duplicate sessions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.columns import union_with_label
from candlewick.operators.quality import DataQualityError, duplicate_keys
from candlewick.operators.skew import lookup_join
from candlewick.sessions.summary import HAS_SESSION_ID
from candlewick.sources.scratch import materialize


def count_duplicate_sessions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the session ids, including null, that appear more than once in each table."""
    counts = {
        name: duplicate_keys(df, ["sessionid"]).agg(F.count("*").alias("dup_sessions"))
        for name, df in tables.items()
    }
    return union_with_label(counts, "table_name").withColumn(
        "passed", F.col("dup_sessions") == 0
    )


def require_unique_sessions(table_name: str, df: DataFrame) -> None:
    """Raise :class:`DataQualityError` if the table contains duplicate session ids."""
    result = count_duplicate_sessions({table_name: df}).first()
    if not result.passed:
        raise DataQualityError(
            result.dup_sessions, f"session ids are repeated in {table_name}"
        )


def find_session_conflicts(channels: DataFrame, events: DataFrame) -> DataFrame:
    """Return sessions with multiple users or channels (including null) and their event counts."""
    # Materialize so Spark has size statistics and can avoid shuffling events if conflicts are few.
    conflicts = materialize(
        channels.where(HAS_SESSION_ID)
        .distinct()
        .groupBy("sessionid")
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_distinct(F.struct("userid")).alias("n_users"),
            F.count_distinct(F.struct("channel")).alias("n_channels"),
        )
        .where("n_pairs > 1")
    )
    event_counts = (
        lookup_join(events.where(HAS_SESSION_ID), conflicts, ["sessionid"], "left_semi")
        .distinct()
        .groupBy("sessionid")
        .agg(F.count("*").alias("event_count"))
    )
    return conflicts.join(event_counts, "sessionid", "left").fillna(0, ["event_count"])


def find_unmatched_sessions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per table for each session id that is null or missing from all other tables."""
    ids = union_with_label(
        {name: df.select("sessionid") for name, df in tables.items()}, "table_name"
    )
    # Null ids never match, so they are grouped per table.
    null_group_key = F.when(F.col("sessionid").isNull(), F.col("table_name"))
    counts = [F.count_if(F.col("table_name") == name).alias(name) for name in tables]
    sole_source_table = F.coalesce(
        *(F.when(F.col(name) == F.col("n_rows"), name) for name in tables)
    )
    return (
        ids.groupBy("sessionid", null_group_key)
        .agg(F.count("*").alias("n_rows"), *counts)
        .select(sole_source_table.alias("table_name"), "sessionid", "n_rows")
        .where("table_name IS NOT NULL")
    )
