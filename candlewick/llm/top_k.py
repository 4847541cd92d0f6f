"""Exact top-k inner product search using distributed histogram selection.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks (a tile) is scored
by matrix multiplication. Tasks emit histograms instead of shuffling raw scores. The merged
histogram identifies the bin containing a query's kth score, and each pass subdivides that bin until
it is one value wide. A final pass emits the scores at or above that value.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from candlewick.operators.ordered import earlier_rows
from candlewick.sources.scratch import materialize

BLOCK_ROWS = 16_384

# Scores are capped so that the difference between any two fits in a bigint.
MAX_SCORE = 2**61 - 1

_BIN_BITS = 10
_SCORES_PER_BATCH = 2**21
_MAX_EXACT_DOUBLE = 2**52
_NO_SCORE = -(2**62)

# Maps a query batch's (scores, lower bounds, candidate ids) to (row indices, ids or bins, values).
Reduction = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, ...]]


def quantize(vector: Column, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or non-finite.

    Results outside the bigint range are clamped to that range.
    """
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and an integer array ``vector``. A query is never matched with its
    own id. Ranks start at 1, and ties are broken by ascending ``vec_id``.

    Rows with a null id, vector or component are dropped. Components may have any magnitude, and
    scores are clamped to ``[-MAX_SCORE, MAX_SCORE]``. Shorter vectors are zero-padded. Rows are
    deduplicated by id, keeping the greatest vector. Other columns are ignored, and the result is
    empty if either input is empty.
    """
    queries = _Vectors.of(queries)
    candidates = _Vectors.of(candidates)
    n_tasks = min(
        queries.rows.sparkSession.sparkContext.defaultParallelism, candidates.count
    )
    score_bound = min(ceil(queries.max_norm * candidates.max_norm * 1.001), MAX_SCORE)
    tiles = _Tiles(
        candidates.rows,
        query_blocks=max(ceil(queries.count / block_rows), 1),
        candidate_blocks=max(ceil(candidates.count / block_rows), n_tasks, 1),
    )

    # Invariant: each query's kth score is in [low, low + 2^range_bits).
    range_bits = score_bound.bit_length() + 1
    ranges = queries.rows.withColumn(
        "low", F.lit(-(1 << score_bound.bit_length())).cast("long")
    )
    while range_bits:
        range_bits = max(range_bits - _BIN_BITS, 0)
        ranges = materialize(_narrow_score_ranges(tiles, ranges, k, range_bits))

    top_scores = tiles.reduce(
        ranges, partial(_select_top_scores, k=k), "vec_id", "score"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return top_scores.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


@dataclass(frozen=True)
class _Vectors:
    """Materialized valid, deduplicated vectors, with their count and maximum norm."""

    rows: DataFrame
    count: int
    max_norm: float

    @classmethod
    def of(cls, df: DataFrame) -> "_Vectors":
        squared_norm = F.aggregate(
            "vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
        )
        typed_df = df.select(
            F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
        )
        valid_vector = F.when(
            F.forall("vector", lambda x: x.isNotNull()), F.col("vector")
        )
        valid_df = materialize(
            typed_df.groupBy("vec_id").agg(F.max(valid_vector).alias("vector"))
        ).dropna()
        count, max_squared_norm = valid_df.agg(
            F.count("*"), F.max(squared_norm)
        ).first()
        return cls(valid_df, count, sqrt(max_squared_norm or 0))


@dataclass(frozen=True)
class _Tiles:
    """The Cartesian product of query blocks and candidate blocks."""

    candidates: DataFrame
    query_blocks: int
    candidate_blocks: int

    def reduce(
        self, queries: DataFrame, reduction: Reduction, key: str, value: str
    ) -> DataFrame:
        """Score all tiles, apply ``reduction``, and return ``query_id``, ``key`` and ``value``."""
        block_counts = {
            "query_block": self.query_blocks,
            "candidate_block": self.candidate_blocks,
        }

        def group_by_tile(
            df: DataFrame, id_col: str, block_col: str, other_block_col: str
        ) -> GroupedData:
            with_block = df.withColumn(
                block_col, F.pmod(F.hash(id_col), F.lit(block_counts[block_col]))
            )
            other_block_ids = F.explode(
                F.sequence(F.lit(0), F.lit(block_counts[other_block_col] - 1))
            )
            return with_block.withColumn(other_block_col, other_block_ids).groupBy(
                *block_counts
            )

        def reduce_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
            results = [np.empty((3, 0), np.int64)]
            results += _reduced_scores(
                query_block, candidate_block.sort_by("vec_id"), reduction
            )
            return pa.table(list(np.hstack(results)), ["query_id", key, value])

        renamed_queries = queries.withColumnsRenamed(
            {"vec_id": "query_id", "vector": "query"}
        )
        return (
            group_by_tile(renamed_queries, "query_id", "query_block", "candidate_block")
            .cogroup(
                group_by_tile(
                    self.candidates, "vec_id", "candidate_block", "query_block"
                )
            )
            .applyInArrow(reduce_tile, f"query_id long, {key} long, {value} long")
        )


def _narrow_score_ranges(
    tiles: _Tiles, ranges: DataFrame, k: int, bin_bits: int
) -> DataFrame:
    """Advance each query's ``low`` to its lowest bin with fewer than ``k`` scores above it."""
    partial_counts = tiles.reduce(
        ranges, partial(_histograms, k=k, bin_bits=bin_bits), "bin", "n"
    )
    higher_bins = earlier_rows(Window.partitionBy("query_id").orderBy(F.desc("bin")))
    kth_bins = (
        partial_counts.groupBy("query_id", "bin")
        .agg(F.sum("n").alias("n"))
        .withColumn("above", F.zeroifnull(F.sum("n").over(higher_bins)))
        .where(F.col("above") < k)
        .groupBy(F.col("query_id").alias("vec_id"))
        .agg(F.min("bin").alias("bin"))
    )
    low = F.col("low") + F.shiftleft("bin", bin_bits)
    return ranges.join(kth_bins, "vec_id").select("vec_id", "vector", low.alias("low"))


def _reduced_scores(
    query_block: pa.Table, candidate_block: pa.Table, reduction: Reduction
) -> Iterator[np.ndarray]:
    if not (query_block.num_rows and candidate_block.num_rows):
        return
    queries = _to_matrix(query_block["query"])
    candidates = _to_matrix(candidate_block["vector"])
    n_dims = min(queries.shape[1], candidates.shape[1])
    scorer = _make_scorer(candidates[:, :n_dims])
    query_ids = query_block["query_id"].to_numpy()
    lows = query_block["low"].to_numpy()
    candidate_ids = candidate_block["vec_id"].to_numpy()
    batch_size = ceil(_SCORES_PER_BATCH / (len(candidates) + 2**_BIN_BITS))
    for start in range(0, len(queries), batch_size):
        batch = slice(start, start + batch_size)
        scores = scorer(queries[batch, :n_dims])
        scores[query_ids[batch, None] == candidate_ids] = _NO_SCORE
        rows, keys, values = reduction(scores, lows[batch, None], candidate_ids)
        yield np.stack([query_ids[batch][rows], keys, values])


def _make_scorer(candidates: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that computes exact scores for a query batch against ``candidates``.

    The product of two norms bounds every partial sum, so it determines when doubles are exact, when
    bigints are needed, and which individual pairs need Python's arbitrary-precision integers.
    """
    float_candidates = candidates.astype(float)
    candidate_norms = np.linalg.norm(candidates, axis=1)

    def score(queries: np.ndarray) -> np.ndarray:
        query_norms = np.linalg.norm(queries, axis=1)
        if query_norms.max() * candidate_norms.max() < _MAX_EXACT_DOUBLE:
            return (queries.astype(float) @ float_candidates.T).astype(np.int64)
        scores = queries @ candidates.T
        for row, column in np.argwhere(
            np.outer(query_norms, candidate_norms) > MAX_SCORE / 2
        ):
            exact_score = queries[row].astype(object) @ candidates[column].astype(
                object
            )
            scores[row, column] = min(max(exact_score, -MAX_SCORE), MAX_SCORE)
        return scores

    return score


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _histograms(
    scores: np.ndarray, lows: np.ndarray, _: np.ndarray, k: int, bin_bits: int
):
    """Count scores per bin, with an overflow bin for scores above the range.

    A bin with at least ``k`` higher scores in this tile can't contain the kth score and is omitted.
    """
    n_bins = 2**_BIN_BITS + 2
    bin_indices = np.clip((scores - lows) >> bin_bits, -1, 2**_BIN_BITS)
    bin_indices += 1 + n_bins * np.arange(len(scores))[:, None]
    counts = np.bincount(bin_indices.ravel(), minlength=n_bins * len(scores)).reshape(
        -1, n_bins
    )[:, 1:]
    counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    rows, bins = np.nonzero((counts > 0) & (counts_above < k))
    return rows, bins, counts[rows, bins]


def _select_top_scores(
    scores: np.ndarray, kth_scores: np.ndarray, ids: np.ndarray, k: int
):
    """Select all scores above the kth score, plus up to ``k`` ties with the smallest ids."""
    ties = scores == kth_scores
    rows, columns = np.nonzero(
        (scores > kth_scores) | (ties & (ties.cumsum(axis=1) <= k))
    )
    return rows, ids[columns], scores[rows, columns]
