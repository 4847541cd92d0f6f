"""Hot key detection and skew-tolerant joins.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a
shuffle, which excludes joins against an aggregate, and it never splits a window. These operators
therefore sample the key columns first. Ordinary groups use the standard, cheapest plan, while *hot*
groups, which are too large for one task, are distributed across many. Sampling affects only the
choice of plan; results are exact either way.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from math import ceil, isqrt
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.operators.columns import union_all
from candlewick.operators.quality import has_null
from candlewick.sources.scratch import materialize

HOT_ROWS_SETTING = "spark.candlewick.hotGroupRows"
DEFAULT_HOT_ROWS = 100_000

# Caps the size of every hot key broadcast. Only the largest groups are selected, so any group past
# the cap holds at most 1/50,000 of the rows and uses the standard plan.
MAX_HOT_KEYS = 50_000

_SAMPLED_ROWS_PER_HOT_GROUP = 25
_PIECES_PER_HOT_GROUP = 10

Transform = Callable[[DataFrame], DataFrame]


def hot_group_threshold(spark: SparkSession) -> int:
    """Return the row count above which a group is distributed across multiple tasks."""
    return int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))


def min_rows_per_task(spark: SparkSession) -> int:
    """Return the minimum number of hot-group rows that justifies a separate task."""
    return max(hot_group_threshold(spark) // _PIECES_PER_HOT_GROUP, 1)


@dataclass(frozen=True)
class HotGroups:
    """A table's hot keys and the number of tasks to distribute their rows across."""

    keys: DataFrame
    tasks: int

    def divide(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` by these hot keys, returning the ordinary rows and then the hot rows."""
        return (
            broadcast_join(df, self.keys, self.keys.columns, "left_anti"),
            broadcast_join(df, self.keys, self.keys.columns, "left_semi"),
        )


@dataclass(frozen=True)
class Split:
    """A DataFrame split into its ordinary groups and its hot groups, if any."""

    keys: Sequence[str]
    ordinary: DataFrame
    hot: DataFrame | None = None
    hot_groups: HotGroups | None = None

    def map(self, step: Transform, hot_step: Transform | None = None) -> "Split":
        """Apply ``step`` to both parts, or ``hot_step`` to the hot part. Keys must be preserved."""
        hot_df = None if self.hot is None else (hot_step or step)(self.hot)
        return replace(self, ordinary=step(self.ordinary), hot=hot_df)

    def lookup(self, lookup_df: DataFrame, how: str) -> "Split":
        """Join to a lookup table that has at most one row per key.

        Lookup rows for hot keys are broadcast to avoid shuffling the hot rows.
        """
        keys = list(self.keys)
        if self.hot is None:
            return self.map(lambda df: df.join(lookup_df, keys, how))
        # Every non-null hot key has matching rows on the left, so no hot lookup row is unmatched.
        non_null_groups = replace(
            self.hot_groups, keys=self.hot_groups.keys.where(~has_null(keys))
        )
        ordinary_lookup_df, hot_lookup_df = non_null_groups.divide(lookup_df)
        hot_join_type = "left" if how == "full" else how
        return self.map(
            lambda df: df.join(ordinary_lookup_df, keys, how),
            lambda df: df.join(F.broadcast(hot_lookup_df), keys, hot_join_type),
        )

    def rows(self) -> DataFrame:
        """Return the union of the ordinary and hot rows."""
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )


def split_hot_groups(
    df: DataFrame, keys: Sequence[str], like: DataFrame | None = None
) -> Split:
    """Split ``df`` into ordinary and hot groups. Null is treated as a regular key value.

    If ``df`` is expensive to compute, pass a table with a similar key distribution as ``like`` to
    sample that instead.
    """
    keys_df = (df if like is None else like).select(*keys)
    return _split(
        df, keys, _find_hot_groups(keys_df, hot_group_threshold(df.sparkSession))
    )


def split_by_counts(df: DataFrame, keys: Sequence[str], counts_df: DataFrame) -> Split:
    """Split like :func:`split_hot_groups`, using known ``n_rows`` per key instead of a sample."""
    counts_df = counts_df.select(*keys, F.col("n_rows").alias("_size"))
    return _split(
        df, keys, _largest_groups(counts_df, hot_group_threshold(df.sparkSession))
    )


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join a possibly skewed ``fact_df`` to a lookup table that has at most one row per key."""
    return split_hot_groups(fact_df, keys).lookup(lookup_df, how).rows()


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], copies_matter: bool = True
) -> DataFrame:
    """Perform a many-to-many inner join, salting the hot keys.

    For keys with too many matches for one task, each side is hashed into salt buckets by row
    content and each pair of buckets is joined separately. If ``copies_matter`` is false, the rows
    of those keys are deduplicated first.
    """
    keys = list(keys)
    rows_per_bucket = _rows_per_salt_bucket(left.sparkSession)
    hot_groups = _find_hot_groups(
        left.select(keys).union(right.select(keys)), rows_per_bucket
    )
    if not hot_groups:
        return left.join(right, keys)
    (left, hot_left), (right, hot_right) = hot_groups.divide(left), hot_groups.divide(
        right
    )
    if not copies_matter:
        hot_left = hot_left.distinct()
        hot_right = hot_right.distinct()
    return left.join(right, keys).unionByName(
        _join_salted_buckets(hot_left, hot_right, keys, rows_per_bucket)
    )


def self_join_within_groups(
    split: Split, keys: Sequence[str], value: Column, like: DataFrame
) -> DataFrame:
    """Pair each row with every non-null ``value`` that shares its ``keys``, added as ``partner``.

    ``keys`` must include the split's keys, so ordinary groups need no extra shuffle. Hot groups use
    :func:`salted_join`, as do keys with too many pairs for one task based on a sample of ``like``.
    """
    keys, spark = list(keys), like.sparkSession
    split = split.map(lambda df: df.where(~has_null(keys)))
    ordinary_df = split.ordinary
    skewed_parts = [] if split.hot is None else [split.hot]
    if high_fanout_groups := _find_hot_groups(
        like.select(keys), _rows_per_salt_bucket(spark)
    ):
        ordinary_df, high_fanout_df = high_fanout_groups.divide(ordinary_df)
        skewed_parts.append(high_fanout_df)
    collected_df = ordinary_df.withColumn(
        "partner", F.collect_list(value).over(Window.partitionBy(keys))
    )
    pairs_df = collected_df.withColumn("partner", F.explode("partner"))
    if not skewed_parts:
        return pairs_df
    skewed_df = materialize(union_all(skewed_parts))
    values_df = skewed_df.select(*keys, value.alias("partner")).where(
        "partner IS NOT NULL"
    )
    return pairs_df.unionByName(salted_join(skewed_df, values_df, keys))


def broadcast_join(
    df: DataFrame, small_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe broadcast join. The caller must bound the size of ``small_df``."""
    aliases = {key: f"_twin_{key}" for key in keys}
    join_condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items())
    )
    broadcast_df = F.broadcast(small_df.withColumnsRenamed(aliases))
    return df.join(broadcast_df, join_condition, how).drop(*aliases.values())


def _split(df: DataFrame, keys: Sequence[str], hot_groups: HotGroups | None) -> Split:
    return (
        Split(keys, *hot_groups.divide(df), hot_groups)
        if hot_groups
        else Split(keys, df)
    )


def _join_salted_buckets(
    left: DataFrame, right: DataFrame, keys: list[str], rows_per_bucket: int
) -> DataFrame:
    n_partitions = _shuffle_partitions(left.sparkSession)

    def count_buckets(df: DataFrame, name: str) -> DataFrame:
        n_buckets = F.least(F.ceil(F.count("*") / rows_per_bucket), F.lit(n_partitions))
        return df.groupBy(keys).agg(n_buckets.alias(name))

    # Small enough to broadcast: one row per hot key.
    bucket_counts_df = F.broadcast(
        count_buckets(left, "_left").join(count_buckets(right, "_right"), keys)
    )
    salted_keys = [*keys, "_left", "_right"]

    def add_salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        return (
            df.join(bucket_counts_df, keys)
            .withColumn(salt_col, F.pmod(F.xxhash64(*df.columns), salt_col))
            .withColumn(
                other_salt_col,
                F.explode(F.sequence(F.lit(0), F.col(other_salt_col) - 1)),
            )
            .repartition(n_partitions, *salted_keys)
            .hint("merge")
        )

    joined_df = add_salt(left, "_left", "_right").join(
        add_salt(right, "_right", "_left"), salted_keys
    )
    return joined_df.drop("_left", "_right")


def _find_hot_groups(keys: DataFrame, threshold: int) -> HotGroups | None:
    """Find keys estimated to occur more than ``threshold`` times, or return None if there are none.

    Triggers one Spark job, which reads the key columns and shuffles a small sample of them.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_GROUP / threshold)
    grouped_sample = keys.sample(fraction, seed=0).groupBy(keys.columns)
    return _largest_groups(
        grouped_sample.agg((F.count("*") / fraction).alias("_size")), threshold
    )


def _largest_groups(counts_df: DataFrame, threshold: int) -> HotGroups | None:
    # Resampling could give different keys, so collect them once for the ordinary and hot plans.
    largest_df = (
        counts_df.where(F.col("_size") > threshold)
        .orderBy(F.desc("_size"))
        .limit(MAX_HOT_KEYS)
    )
    spark = counts_df.sparkSession
    counts_arrow = largest_df.toArrow()
    if not counts_arrow.num_rows:
        return None
    n_hot_rows = sum(counts_arrow["_size"].to_pylist())
    return HotGroups(
        keys=spark.createDataFrame(
            counts_arrow.drop_columns("_size"), counts_df.drop("_size").schema
        ),
        tasks=min(
            ceil(n_hot_rows / min_rows_per_task(spark)), _shuffle_partitions(spark)
        ),
    )


def _rows_per_salt_bucket(spark: SparkSession) -> int:
    """Return how many rows per side one task can cross join for a single key."""
    return isqrt(10 * hot_group_threshold(spark))


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
