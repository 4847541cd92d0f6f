"""Find pairs of symbols with correlated returns, without an all-pairs comparison.

Symbols trade over different date ranges, so their full series can't be hashed. However, two series
that correlate over their common dates also correlate within some short sliding window (identified
by the ``stretch`` column). The search has three steps:

1. Bucket each symbol's returns in each window using random-hyperplane locality-sensitive hashing
   (LSH; Charikar, 2002). The number of buckets is roughly the number of symbols per bucket.
2. Screen each bucket with a matrix product, keeping only pairs that correlate in the window.
3. Compute the exact correlation of the remaining candidates over all their common dates.

Reported values are exact and there are no false positives, but false negatives are possible. They
become more likely as the fraction of dates that two symbols share decreases.
"""

from collections.abc import Iterator
from math import ceil, log, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.returns import correlation
from candlewick.operators.skew import lookup_join
from candlewick.prices.closes import symbol_date_window
from candlewick.sources.scratch import materialize

WINDOW_DAYS = 48
WINDOW_STEP_DAYS = 16
MAX_TILE_SYMBOLS = 1024

# The worst-case pair has 50 consecutive common days and a correlation of 0.9. These are its per-bit
# collision probabilities in the four windows with the most overlap. The number of hash tables is
# chosen so that even this pair is rarely missed in all four.
_BIT_COLLISION_PROBS = (0.8, 0.8, 0.72, 0.72)
_PAIR_MISS_RATE = 0.03
# A return more than this many median absolute deviations from the window median is a jump.
_JUMP_THRESHOLD = 5
# How far the correlation in a pair's best window may fall below the overall threshold.
_SCREEN_MARGIN = 0.05

_BUCKET_KEY = ["stretch", "table", "bucket"]
_CALENDAR_COLUMNS = ["first_day", "end_day", "n_missing"]


def find_correlated_pairs(
    returns: DataFrame,
    threshold: float = 0.9,
    min_days: int = 50,
    hash_bits: int | None = None,
    tile_symbols: int = MAX_TILE_SYMBOLS,
) -> DataFrame:
    """Return pairs with at least ``min_days`` common dates and correlation >= ``threshold``.

    ``returns`` has one ``log_return`` per ``symbol`` and ``price_date``. Increasing ``hash_bits``
    gives smaller buckets but requires more hash tables.
    """
    series = materialize(_build_return_arrays(returns, min_days))
    n_bits = hash_bits or ceil(log2(series.count() + 2) / 2)
    tiles = _split_skewed_buckets(
        _assign_lsh_buckets(_split_into_windows(series), n_bits), tile_symbols
    )
    candidates = _screen_candidate_pairs(tiles, threshold - _SCREEN_MARGIN, min_days)
    correlations = _compute_correlations(materialize(candidates.distinct()), series)
    return correlations.where(
        (F.col("n_days") >= min_days) & (F.col("correlation") >= threshold)
    )


def _build_return_arrays(returns: DataFrame, min_days: int) -> DataFrame:
    """Build a daily return array for each symbol with at least ``min_days`` returns.

    Each array starts at ``first_day`` and has nulls for missing days. Its length is bounded by the
    date range, regardless of how many raw rows the symbol has.
    """
    day = F.unix_date("price_date")
    gap_days = F.zeroifnull(day - F.lag(day).over(symbol_date_window()) - 1)
    segments = F.sort_array(F.collect_list(F.struct(day, "piece")))["piece"]
    return (
        returns.withColumn(
            "piece", F.array_append(_null_array(gap_days), F.col("log_return"))
        )
        .groupBy("symbol")
        .agg(
            F.min(day).alias("first_day"),
            F.count("*").alias("n_returns"),
            F.flatten(segments).alias("returns"),
        )
        .where(F.col("n_returns") >= min_days)
    )


def _split_into_windows(series: DataFrame) -> DataFrame:
    """Split returns into sliding windows with calendar columns, dropping constant windows."""
    first_day = F.col("first_day")
    length = F.size("returns")
    window_ids = F.sequence(
        F.floor((first_day - WINDOW_DAYS) / WINDOW_STEP_DAYS) + 1,
        F.floor((first_day + length - 1) / WINDOW_STEP_DAYS),
    )
    start = (F.col("stretch") * WINDOW_STEP_DAYS - first_day + WINDOW_DAYS + 1).cast(
        "int"
    )
    return (
        series.withColumn("end_day", first_day + length)
        .withColumn("n_missing", length - F.col("n_returns"))
        .withColumn(
            "padded",
            F.concat(_null_array(WINDOW_DAYS), "returns", _null_array(WINDOW_DAYS)),
        )
        .withColumn("stretch", F.explode(window_ids))
        .withColumn("raw", F.slice("padded", start, WINDOW_DAYS))
        .select("symbol", *_CALENDAR_COLUMNS, "stretch", "raw")
        .where(F.array_min("raw") < F.array_max("raw"))
    )


def _assign_lsh_buckets(windows: DataFrame, n_bits: int) -> DataFrame:
    """Assign each window's return vector to a ``bucket`` in every hash table.

    A jump drives the correlation if both symbols have it, but is irrelevant if one lacks that day.
    Each window is therefore hashed both with and without clipping, and may map to two buckets per
    table. ``point`` holds the returns, median-centred and packed as float32, with NaN if missing.
    """
    n_tables = ceil(
        log(_PAIR_MISS_RATE)
        / sum(log(1 - prob**n_bits) for prob in _BIT_COLLISION_PROBS)
    )
    hyperplanes = np.random.default_rng(0).standard_normal(
        (WINDOW_DAYS, n_tables * n_bits), np.float32
    )

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = (
                batch["raw"]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, WINDOW_DAYS)
            )
            vectors = (raw - np.nanmedian(raw, axis=1, keepdims=True)).astype(
                np.float32
            )
            clip_limit = _JUMP_THRESHOLD * np.nanmedian(
                np.abs(vectors), axis=1, keepdims=True
            )
            packed = pa.array([vector.tobytes() for vector in vectors], pa.binary())
            hashed = batch.drop_columns("raw").append_column("point", packed)
            for name, values in (
                ("whole", vectors),
                ("clipped", vectors.clip(-clip_limit, clip_limit)),
            ):
                sign_bits = (np.nan_to_num(values) @ hyperplanes > 0).reshape(
                    len(values), n_tables, n_bits
                )
                buckets = pa.array(
                    list(sign_bits @ (1 << np.arange(n_bits))), pa.list_(pa.int64())
                )
                hashed = hashed.append_column(name, buckets)
            yield hashed

    metadata = windows.drop("raw")
    schema = f"{metadata.schema.toDDL()}, point binary, whole array<bigint>, clipped array<bigint>"
    buckets = F.array_distinct(F.array("bucket", F.get("clipped", "table")))
    return (
        materialize(windows.mapInArrow(hash_batches, schema))
        .select("*", F.posexplode("whole").alias("table", "bucket"))
        .select(*metadata.columns, "point", "table", F.explode(buckets).alias("bucket"))
    )


def _split_skewed_buckets(buckets: DataFrame, max_symbols: int) -> DataFrame:
    """Shard buckets larger than ``max_symbols``, creating one tile per pair of shards."""
    skewed_buckets = (
        buckets.groupBy(*_BUCKET_KEY)
        .agg(F.ceil(F.count("*") / max_symbols).alias("shards"))
        .where("shards > 1")
    )
    n_shards = F.coalesce("shards", F.lit(1))
    return (
        lookup_join(buckets, materialize(skewed_buckets), _BUCKET_KEY, "left")
        .withColumn("shard", F.pmod(F.xxhash64("symbol"), n_shards))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_shards - 1)))
        .withColumns(
            {"low": F.least("shard", "other"), "high": F.greatest("shard", "other")}
        )
    )


def _screen_candidate_pairs(
    tiles: DataFrame, threshold: float, min_days: int
) -> DataFrame:
    """Return the pairs in each tile that correlate over their common days in the window."""

    def screen_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        packed = b"".join(tile["point"].to_numpy())
        vectors = np.frombuffer(packed, np.float32).reshape(-1, WINDOW_DAYS)
        valid_mask = np.isfinite(vectors)
        vectors = np.where(valid_mask, vectors, 0).astype(float)
        valid_mask = valid_mask.astype(float)
        shard, first_day, end_day, n_missing = (
            tile[name].to_numpy() for name in ("shard", *_CALENDAR_COLUMNS)
        )
        low_shard, high_shard = (scalar.as_py() for scalar in key[-2:])
        a, b = np.flatnonzero(shard == low_shard), np.flatnonzero(shard == high_shard)

        x = vectors[a]
        y = vectors[b].T
        has_x = valid_mask[a]
        has_y = valid_mask[b].T
        n = has_x @ has_y
        sum_x = x @ has_y
        sum_y = has_x @ y
        variance_product = (n * (x**2 @ has_y) - sum_x**2) * (
            n * (has_x @ y**2) - sum_y**2
        )
        covariance = n * (x @ y) - sum_x * sum_y
        rows, columns = np.nonzero(
            covariance > threshold * np.sqrt(np.abs(variance_product))
        )
        a, b = a[rows], b[columns]

        # Small overlaps can correlate by chance. A qualifying pair has at least ``n_common`` days
        # across ``n_windows``, so most of them fall in windows with at least half the average count.
        span = np.minimum(end_day[a], end_day[b]) - np.maximum(
            first_day[a], first_day[b]
        )
        n_common = np.maximum(span - n_missing[a] - n_missing[b], min_days)
        n_windows = (span + WINDOW_DAYS + WINDOW_STEP_DAYS) / WINDOW_DAYS
        has_min_overlap = (span >= min_days) & (
            n[rows, columns] >= n_common / n_windows / 2
        )
        is_unique_pair = (a < b) | (low_shard < high_shard)
        symbols_a, symbols_b = (
            tile["symbol"].take(idx[has_min_overlap & is_unique_pair]) for idx in (a, b)
        )
        return pa.table({"one": symbols_a, "other": symbols_b})

    tile_key = [*_BUCKET_KEY, "low", "high"]
    return (
        tiles.select(*tile_key, "shard", "symbol", *_CALENDAR_COLUMNS, "point")
        # Otherwise groupBy could reuse the join's partitioning and run a bucket's tiles in one task.
        .repartition(*tile_key)
        .groupBy(*tile_key)
        .applyInArrow(screen_tile, "one string, other string")
        .select(F.least("one", "other"), F.greatest("one", "other"))
        .toDF("symbol_a", "symbol_b")
    )


def _compute_correlations(candidates: DataFrame, series: DataFrame) -> DataFrame:
    """Count each candidate pair's common dates and compute its exact correlation over them."""
    paired = candidates
    for side in ("a", "b"):
        side_returns = series.select("symbol", "first_day", "returns")
        side_returns = side_returns.toDF(f"symbol_{side}", f"first_day_{side}", side)
        paired = paired.join(side_returns, f"symbol_{side}")

    def align_to_common_start(side: str) -> Column:
        offset = F.greatest("first_day_a", "first_day_b") - F.col(f"first_day_{side}")
        return F.slice(side, offset + 1, F.size(side))

    return (
        paired.withColumns({side: align_to_common_start(side) for side in ("a", "b")})
        .select("symbol_a", "symbol_b", "b", F.posexplode("a").alias("day", "x"))
        .withColumn("y", F.get("b", "day"))
        .where("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("symbol_a", "symbol_b")
        .agg(F.count("*").alias("n_days"), correlation("x", "y").alias("correlation"))
    )


def _null_array(length: Column | int) -> Column:
    return F.array_repeat(F.lit(None).cast("double"), length)
