"""Join lookup tables to documents, avoiding a shuffle of the texts where possible."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.skew import lookup_join

BROADCAST_ROWS_SETTING = "spark.candlewick.llm.broadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000


def join_lookup_table(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    size: int | None = None,
) -> DataFrame:
    """Join a narrow, materialized lookup table that has at most one row per key.

    The table is broadcast if ``size`` (its row count by default) is within the session's broadcast
    threshold. Otherwise both sides are shuffled, with hot keys handled separately.
    """
    broadcast_threshold = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )
    if (lookup_df.count() if size is None else size) <= broadcast_threshold:
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return lookup_join(df, lookup_df, keys, how)
