"""Generalized suffix arrays and longest common prefix (LCP) lengths over sequences of ids.

Suffixes are sorted by prefix doubling (Manber and Myers, "Suffix Arrays", 1993). Level 0 ranks
single ids. Level k ranks the first 2^k ids of every suffix by the pair of level k - 1 ranks of its
two halves. A sequence is excluded from later levels once the prefix length covers it, so a few long
sequences don't force extra iterations over the rest.

Only distinct pairs are sorted, and both sides of every join are plain tables, which lets adaptive
query execution split skewed keys.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.ordered import with_row_numbers
from candlewick.operators.skew import split_hot_groups
from candlewick.sources.scratch import materialize

# Sentinel rank for positions past the end of a sequence; it sorts first.
_END = -1


def with_rank(keys: DataFrame) -> DataFrame:
    """Materialize distinct rows with a ``rank`` that increases in sort order but may have gaps."""
    sorted_keys = keys.orderBy(keys.columns)
    return materialize(sorted_keys.withColumn("rank", F.monotonically_increasing_id()))


@dataclass(frozen=True)
class SortedSuffixes:
    """Prefix doubling result: ``ranks`` per suffix, and ``left, right, rank`` per level from 1.

    ``ranks`` lists a suffix's ranks from level 0 to the first level that covers it. Equal suffixes
    have equal lists, and the lists sort in the same order as the suffixes.
    """

    suffixes: DataFrame
    levels: list[DataFrame]

    def suffix_array(self, distinct_suffixes: DataFrame) -> DataFrame:
        """Add ``head``, ``row_no`` and ``lcp`` to a table with one row per distinct ``ranks``.

        Sorting by ``head`` (the first id) and ``row_no`` gives the suffix array. ``lcp`` is the
        length, in ids, of the longest common prefix with the previous suffix.
        """
        with_head = materialize(distinct_suffixes.withColumn("head", F.col("ranks")[0]))
        ordered = with_row_numbers(split_hot_groups(with_head, ["head"]), ["ranks"])
        n_matching_levels = F.size(
            F.filter(F.zip_with("ranks", "before", lambda a, b: a == b), lambda x: x)
        )
        level = F.col("level")
        adjacent_pairs = materialize(
            ordered.with_neighbours("ranks", before=-1)
            .rows()
            .withColumn("level", F.greatest(n_matching_levels, F.lit(0)))
            .withColumns(
                {"own": F.get("ranks", level), "other": F.get("before", level)}
            )
            .drop("before")
        )
        # LCP when the previous suffix has a different head or ends at the last matching level.
        matched_length = F.expr("IF(level = 0, 0, shiftleft(1, level - 1))")
        resolved = adjacent_pairs.where("other IS NULL").withColumn(
            "lcp", matched_length
        )
        unresolved = adjacent_pairs.where("other IS NOT NULL").withColumn(
            "lcp", F.lit(0)
        )
        active_pairs = unresolved.where(F.lit(False))
        for level_no, rank_table in reversed(list(enumerate(self.levels, 1))):
            level_pairs = unresolved.where(level == level_no)
            active_pairs = _descend_to_mismatch(
                active_pairs.unionByName(level_pairs), rank_table, 2 ** (level_no - 1)
            )
        return materialize(
            resolved.unionByName(active_pairs).drop("level", "own", "other")
        )


def sort_suffixes(items: DataFrame, sequence_keys: Sequence[str]) -> SortedSuffixes:
    """Rank the suffixes of the sequences identified by the ``sequence_keys`` columns.

    ``items`` has one row per element, with ``rank`` (a non-negative id), ``length`` (the sequence
    length) and ``remaining`` (the length of the suffix starting there). Other columns pass through.
    """
    sequence_window = Window.partitionBy(*sequence_keys).orderBy(F.desc("remaining"))

    def with_rank_pairs(df: DataFrame, prefix_length: int) -> DataFrame:
        right = F.lead("rank", prefix_length, _END).over(sequence_window)
        return materialize(
            df.withColumn("right", right).withColumnRenamed("rank", "left")
        )

    prefix_length, levels, completed = 1, [], []
    suffixes = with_rank_pairs(
        items.withColumn("ranks", F.array("rank")), prefix_length
    )
    max_length = suffixes.agg(F.max("length")).first()[0] or 0
    while prefix_length < max_length:
        completed.append(suffixes.where(F.col("length") <= prefix_length))
        active = suffixes.where(F.col("length") > prefix_length)
        levels.append(with_rank(active.select("left", "right").distinct()))
        extended_ranks = F.when(
            F.col("remaining") > prefix_length, F.concat("ranks", F.array("rank"))
        )
        reranked = active.join(levels[-1], ["left", "right"]).drop("left", "right")
        prefix_length *= 2
        suffixes = with_rank_pairs(
            reranked.withColumn("ranks", F.coalesce(extended_ranks, "ranks")),
            prefix_length,
        )
    all_suffixes = reduce(lambda a, b: a.unionByName(b), completed, suffixes)
    return SortedSuffixes(all_suffixes.drop("left", "right"), levels)


def _descend_to_mismatch(
    pairs: DataFrame, rank_table: DataFrame, half_length: int
) -> DataFrame:
    """Replace each pair of unequal ranks with the ranks of their first mismatching halves."""
    for side in ("own", "other"):
        halves = rank_table.select("rank", F.struct("left", "right")).toDF(
            side, f"{side}s"
        )
        pairs = pairs.join(halves, side, "left")
    left_matches = F.col("owns.left") == F.col("others.left")
    updates = {
        side: F.when(left_matches, F.col(f"{side}s.right")).otherwise(
            F.col(f"{side}s.left")
        )
        for side in ("own", "other")
    }
    updates["lcp"] = F.col("lcp") + F.when(left_matches, half_length).otherwise(0)
    return pairs.withColumns(updates).drop("owns", "others")
