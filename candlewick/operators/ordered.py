"""Skew-tolerant window calculations over ordered groups.

A standard window processes each group in a single task. Ordinary groups use that plan, while hot
groups are range-partitioned, processed in parallel and combined into an exact result. Hot-group
shuffles set an explicit partition count: rows with the same key compress so well that adaptive
query execution (AQE) would otherwise coalesce the ranges.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlewick.operators.skew import (
    Split,
    broadcast_join,
    hot_group_threshold,
    min_rows_per_task,
)
from candlewick.sources.scratch import materialize

ROW_NO = "row_no"

# Caps the number of groups that sort_by_group_counts collects and broadcasts.
_MAX_COUNTED_GROUPS = 50_000
_ROWS_PER_SORT_TASK = 1_000_000

Order = Sequence[Column | str]


def earlier_rows(window: WindowSpec, back: int = 1) -> WindowSpec:
    """Return a window frame from the first row to ``back`` rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -back)


def rows_so_far(window: WindowSpec) -> WindowSpec:
    """Return a window frame from the first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def sort_evenly(df: DataFrame, order: Order, tasks: int | None = None) -> DataFrame:
    """Sort globally like ``orderBy``, but without sending all tied rows to one task.

    Ties are broken by source partition ID, which is stable across task retries.
    """
    tagged_df = df.withColumn("_origin", F.spark_partition_id())
    partitioned_df = tagged_df.repartitionByRange(
        *([tasks] if tasks else []), *order, "_origin"
    )
    return partitioned_df.drop("_origin").sortWithinPartitions(*order)


def sort_by_group_counts(
    df: DataFrame, group_cols: Sequence[str], sort_cols: Order
) -> DataFrame:
    """Sort globally by low-cardinality ``group_cols``, such as dates, and then by ``sort_cols``.

    :func:`sort_evenly` evaluates the entire input a second time to sample its range bounds, whereas
    counting groups reads only the grouping columns. Falls back to :func:`sort_evenly` if there are
    too many groups to collect or a group is too large for one task.
    """
    spark = df.sparkSession
    order = [*group_cols, *sort_cols]
    counts_df = df.groupBy(*group_cols).agg(F.count("*").alias("_size"))
    counts_arrow = (
        counts_df.orderBy(*group_cols).limit(_MAX_COUNTED_GROUPS + 1).toArrow()
    )
    sizes = counts_arrow["_size"].to_pylist()
    cores = spark.sparkContext.defaultParallelism
    n_rows = sum(sizes)
    max_group_rows = max(hot_group_threshold(spark), n_rows / cores)
    if not 0 < len(sizes) <= _MAX_COUNTED_GROUPS or max(sizes) > max_group_rows:
        return sort_evenly(df, order)

    tasks_per_core = ceil(n_rows / (cores * _ROWS_PER_SORT_TASK))
    tasks = min(cores * tasks_per_core, ceil(n_rows / min_rows_per_task(spark)))
    partition_ids = [
        offset * tasks // n_rows for offset in accumulate(sizes[:-1], initial=0)
    ]
    ranges_df = spark.createDataFrame(
        counts_arrow.drop_columns("_size").append_column("_range", [partition_ids])
    )
    tagged_df = broadcast_join(df, ranges_df, group_cols, "left")
    partitioned_df = tagged_df.repartitionById(
        tasks, F.zeroifnull("_range").cast("int")
    )
    return partitioned_df.drop("_range").sortWithinPartitions(*order)


def with_row_numbers(split: Split, order: Order) -> "Series":
    """Sort each group and add a 1-based ``row_no``. Ties are broken arbitrarily."""
    window = Window.partitionBy(*split.keys).orderBy(*order)
    numbered = split.map(
        lambda df: df.withColumn(ROW_NO, F.row_number().over(window).cast("long")),
        lambda df: _number_by_ranges(df, split.keys, order, split.hot_groups.tasks),
    )
    return Series(numbered, order)


@dataclass(frozen=True)
class Series:
    """Ordered groups created by :func:`with_row_numbers`, with chainable window calculations.

    Ordinary groups are shuffled once, however many calculations are chained. The first runs in the
    same pass as the row numbering and the rest sort by ``row_no``, so all break ties consistently.
    """

    split: Split
    order: Order
    has_gaps: bool = False

    def rows(self) -> DataFrame:
        """Return all groups as a single DataFrame."""
        return self.groups().rows()

    def groups(self) -> Split:
        """Return the rows still split into ordinary and hot groups, for a join on the same keys."""
        return self.split.map(lambda df: df.drop("_range"))

    def with_columns(self, columns: Mapping[str, Column]) -> "Series":
        """Add columns that depend only on the current row."""
        return replace(self, split=self.split.map(lambda df: df.withColumns(columns)))

    def where(self, condition: Column | str) -> "Series":
        """Filter rows without renumbering ``row_no``."""
        filtered = self.split.map(lambda df: df.where(condition))
        return replace(self, split=filtered, has_gaps=True)

    def running_sum(self, value: Column, name: str) -> "Series":
        """Add the cumulative sum of the non-null ``value``, including the current row."""
        return self._accumulate(
            value,
            name,
            F.sum,
            rows_so_far,
            lambda local_sum, prefix_sum: local_sum + F.zeroifnull(prefix_sum),
        )

    def max_before(self, value: Column, name: str) -> "Series":
        """Add the maximum ``value`` over the preceding rows, or null if there are none."""
        return self._accumulate(value, name, F.max, earlier_rows, F.greatest)

    def min_before(self, value: Column, name: str) -> "Series":
        """Add the minimum ``value`` over the preceding rows, or null if there are none."""
        return self._accumulate(value, name, F.min, earlier_rows, F.least)

    def with_neighbours(self, column: str, **offsets: int) -> "Series":
        """Add lead or lag values of ``column``; for example, ``previous=-1`` lags by one row."""

        def add_offset_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
            return df.withColumns(
                {
                    name: F.lead(column, offset).over(window)
                    for name, offset in offsets.items()
                }
            )

        frame_offsets = [0, *offsets.values()]
        return self.sliding(
            add_offset_columns, before=-min(frame_offsets), after=max(frame_offsets)
        )

    def sliding(
        self,
        window_fn: Callable[[DataFrame, WindowSpec], DataFrame],
        before: int = 0,
        after: int = 0,
    ) -> "Series":
        """Add window columns that use at most ``before`` preceding and ``after`` following rows.

        Hot groups are split into blocks by row number, and boundary rows are replicated to adjacent
        blocks. This limits each window partition to one block plus its overlap.
        """
        if self.has_gaps:
            raise ValueError(
                "a sliding calculation needs every row, so filter after it"
            )
        block_size = max(
            min_rows_per_task(self.split.ordinary.sparkSession), before + after
        )
        partition_cols = [*self.split.keys, "_block"]

        def get_block_id(offset: int) -> Column:
            return F.floor(F.greatest(F.col(ROW_NO) + offset, F.lit(0)) / block_size)

        def apply_by_block(df: DataFrame) -> DataFrame:
            replicated_df = df.withColumn(
                "_block",
                F.explode(F.sequence(get_block_id(-after), get_block_id(before))),
            )
            partitioned_df = replicated_df.repartition(
                self.split.hot_groups.tasks, *partition_cols
            )
            result_df = window_fn(
                partitioned_df, Window.partitionBy(partition_cols).orderBy(ROW_NO)
            )
            return result_df.where(F.col("_block") == get_block_id(0)).drop("_block")

        return self._then(window_fn, apply_by_block)

    def _accumulate(
        self,
        value: Column,
        name: str,
        agg_fn: Callable[[Column], Column],
        frame_fn: Callable[[WindowSpec], WindowSpec],
        combine_fn: Callable[[Column, Column], Column],
    ) -> "Series":
        """Add a running aggregate, combining each hot-group range with its prefix aggregate."""
        keys = self.split.keys
        partition_cols = [*keys, "_range"]

        def add_running_aggregate(df: DataFrame, window: WindowSpec) -> DataFrame:
            return df.withColumn(name, agg_fn(value).over(frame_fn(window)))

        def aggregate_by_range(df: DataFrame) -> DataFrame:
            prefix_df = _with_prefix_aggregates(
                df.groupBy(partition_cols).agg(agg_fn(value).alias("_own")), agg_fn
            )
            partitioned_df = df.repartitionById(self.split.hot_groups.tasks, "_range")
            joined_df = broadcast_join(
                partitioned_df, prefix_df, partition_cols, "inner"
            )
            return (
                add_running_aggregate(
                    joined_df, Window.partitionBy(partition_cols).orderBy(ROW_NO)
                )
                .withColumn(name, combine_fn(F.col(name), F.col("_carry")))
                .drop("_own", "_carry")
            )

        return self._then(add_running_aggregate, aggregate_by_range)

    def _then(
        self,
        window_fn: Callable[[DataFrame, WindowSpec], DataFrame],
        hot_step: Callable[[DataFrame], DataFrame],
    ) -> "Series":
        window = Window.partitionBy(*self.split.keys).orderBy(*self.order)
        transformed = self.split.map(lambda df: window_fn(df, window), hot_step)
        return replace(self, split=transformed, order=[ROW_NO])


def _number_by_ranges(
    df: DataFrame, keys: Sequence[str], order: Order, tasks: int
) -> DataFrame:
    """Number hot-group rows with a distributed sort, recording the partition ID in ``_range``.

    Range bounds are sampled, so the sorted rows are materialized before anything depends on them.
    """
    position_cols = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(
        sort_evenly(df, [*keys, *order], tasks).withColumns(position_cols)
    )
    partition_cols = [*keys, "_range"]
    range_stats = F.struct(
        F.count("*").alias("size"), F.min("_place").alias("start")
    ).alias("_own")
    offsets_df = _with_prefix_aggregates(
        sorted_df.groupBy(partition_cols).agg(range_stats),
        lambda stats: F.sum(stats["size"]),
    )
    row_no = F.zeroifnull("_carry") + F.col("_place") - F.col("_own.start") + 1
    return broadcast_join(sorted_df, offsets_df, partition_cols, "inner").select(
        *df.columns, "_range", row_no.alias(ROW_NO)
    )


def _with_prefix_aggregates(
    partials_df: DataFrame, agg_fn: Callable[[Column], Column]
) -> DataFrame:
    """Add ``_carry``, the aggregate of ``_own`` over the preceding ranges of the same group.

    Ranges follow the key order, so the row count is at most the number of hot keys plus the number
    of ranges. This bounds the size of both the window and the broadcast of its result.
    """
    keys = [name for name in partials_df.columns if name not in ("_range", "_own")]
    preceding_ranges = earlier_rows(Window.partitionBy(keys).orderBy("_range"))
    return partials_df.withColumn(
        "_carry", agg_fn(F.col("_own")).over(preceding_ranges)
    )
