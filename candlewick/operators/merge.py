"""Deduplication by key and upserts into an existing table.

Rows are packed into a struct, which Spark copies as raw bytes. A top-level high-precision decimal
column would instead be decoded and re-encoded at every sort, shuffle and join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.skew import lookup_join

PACKED_COLUMN = "_row"


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the greatest row by ``order_cols``, with nulls lowest.

    The remaining columns break ties, so the result is deterministic. Partial aggregation reduces a
    hot key to one row per task before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    packed = df.select(*keys, F.struct(*order_cols, *other_cols).alias(PACKED_COLUMN))
    return unpack(
        packed.groupBy(*keys).agg(F.max(PACKED_COLUMN).alias(PACKED_COLUMN)), df.columns
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    rank_col: str | None = None,
    force_overwrite: bool = False,
    keep_packed: bool = False,
) -> DataFrame:
    """Return ``target`` with ``source`` upserted into it. ``source`` must have no null keys.

    A source row overwrites all non-key columns of every matching target row, even with nulls.
    Unmatched source rows are inserted, and unmatched target rows are kept, including duplicates.

    Without ``rank_col``, source keys must be unique. With it, the highest-ranked source row per key
    is used. If ``target`` also has that column, higher-ranked target rows are preserved, which
    makes merges order-independent. Set ``force_overwrite`` to overwrite them regardless of rank.

    If the result will be shuffled again, set ``keep_packed`` and call :func:`unpack` afterwards.
    """
    value_cols = [name for name in target.columns if name not in keys]
    old, new = F.col("_old"), F.col("_new")
    updates = source.withColumn("_new", F.struct(*value_cols))
    if rank_col:
        updates = updates.groupBy(*keys).agg(F.max_by(new, rank_col).alias("_new"))
    if rank_col in value_cols and not force_overwrite:
        new = F.when(old[rank_col].isNull() | (new[rank_col] >= old[rank_col]), new)

    packed = target.select(*keys, F.struct(*value_cols).alias("_old"))
    joined = lookup_join(packed, updates.select(*keys, "_new"), keys, "full")
    merged = joined.select(*keys, F.coalesce(new, old).alias(PACKED_COLUMN))
    return merged if keep_packed else unpack(merged, target.columns)


def unpack(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns``, reading any that aren't top-level from the ``PACKED_COLUMN`` struct."""
    return df.select(
        [name if name in df.columns else f"{PACKED_COLUMN}.{name}" for name in columns]
    )
