"""An exact self-join of documents by the Jaccard similarity of their word shingles.

1. Documents with equal sets form a class, and only its least id goes on.
2. Classes are seated in tiles. A tile belongs to one size band and holds the sets that share one of
   its keys, so a band is never compared all against all, yet every similar pair shares a tile.
3. In a tile, the bit counts of bitmap signatures bound each pair's overlap from above.
4. The pairs that may still reach the threshold have their sorted sets intersected.

No step loses a pair. A crowded tile is cut into blocks that are compared in tasks of their own.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from candlewick.llm.batches import configure_arrow_batch_size
from candlewick.llm.columns import uniform_draw, sanitized_text
from candlewick.llm.joins import join_lookup_table
from candlewick.llm.shingles import (
    BAND_MASK,
    Similarity,
    aligned_bitmaps,
    bitmap,
    overlap,
)
from candlewick.operators.components import connected_components
from candlewick.operators.quality import duplicate_keys
from candlewick.operators.skew import split_hot_groups
from candlewick.sources.scratch import materialize, materialize_step

BLOCK_ROWS = 1_000

# Boilerplate makes poor tile keys. A sample finds it, which steers the cost but not the result.
_SAMPLE_FRACTION = 0.02
_MAX_COMMON_SHINGLES = 200_000
_COMMON_TABLE_MASK = 2**24 - 1

_TILE = ["band", "tile"]
_CELL = [*_TILE, "low", "high"]


def similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity(), block_rows: int = BLOCK_ROWS
) -> tuple[DataFrame, DataFrame]:
    """All links between classes of equal sets, and the classes' members.

    Links are ``left_id, right_id, n_shared, jaccard``, the smaller class id on the left. Members
    are ``doc_id, n_shingles, class_id``, one per row of ``docs``. Odd rows are treated as
    :func:`similar_groups` says. Many near copies have quadratically many links, which that avoids.
    """
    tiles = _Tiles.of(docs, similarity, block_rows)
    return tiles.links(), tiles.members


def similar_groups(
    docs: DataFrame, similarity: Similarity = Similarity(), block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """``doc_id, n_shingles, component_id`` per row: the least id that links lead to from it.

    A text that is null or has no word has the empty set and no link. A row without an id has no
    link and no component. Rows with one id are one document, with the links of all their texts.
    """

    def find_groups(rows: DataFrame) -> DataFrame:
        tiles = _Tiles.of(rows, similarity, block_rows)
        grouped = join_lookup_table(
            tiles.members, materialize(tiles.components()), ["doc_id"], "left"
        )
        component_id = F.coalesce("component", "doc_id").alias("component_id")
        return grouped.select("doc_id", "n_shingles", component_id)

    return materialize_step(find_groups, docs)


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """The rows of ``docs`` without those that :func:`similar_groups` links to a smaller id.

    Of rows equal in id and text, one stays.
    """

    def find_copies(rows: DataFrame) -> DataFrame:
        components = _Tiles.of(rows, similarity, BLOCK_ROWS).components()
        return components.where("doc_id != component").select("doc_id")

    rows = docs.select(F.struct("*").alias("row"), "doc_id")
    kept = join_lookup_table(
        rows, materialize_step(find_copies, docs), ["doc_id"], "left_anti"
    )
    if duplicate_keys(docs, ["doc_id"]).isEmpty():
        return kept.select("row.*")
    return kept.select("row.*").dropDuplicates(["doc_id", "text"])


@dataclass(frozen=True)
class _Tiles:
    """The classes of a corpus, their ``seats`` in tiles, and the ``sets`` of those with a seat."""

    members: DataFrame
    seats: DataFrame
    sets: DataFrame
    similarity: Similarity
    block_rows: int

    @classmethod
    def of(cls, docs: DataFrame, similarity: Similarity, block_rows: int) -> "_Tiles":
        configure_arrow_batch_size(docs.sparkSession)
        texts = docs.select(F.col("doc_id").cast("long"), "text")
        classed = _with_classes(materialize(_signatures(texts, similarity)))
        seats = materialize(_assign_tiles(classed.where("doc_id = class_id")))
        seated_ids = seats.select("doc_id").distinct()
        seated = join_lookup_table(
            texts, seated_ids, ["doc_id"], "left_semi", size=seats.count()
        )
        sets = materialize(_shingle_sets(seated.distinct(), similarity))
        members = classed.select("doc_id", "n_shingles", "class_id")
        return cls(members, seats, sets, similarity, block_rows)

    def components(self) -> DataFrame:
        """``doc_id, component`` for the documents that have a link or a copy.

        First each class is tried with its most promising neighbours only, which connects most near
        copies at linear cost. Then all pairs are tried that are not connected yet.
        """
        ends = ("left_id", "right_id")
        first_links = self.links(nearest_only=True).select(*ends)
        connected = materialize(
            connected_components(first_links).toDF("doc_id", "component")
        )
        copies = self.members.select("doc_id", "class_id").where("doc_id != class_id")
        edges = connected.union(self.links(connected).select(*ends)).union(copies)
        return connected_components(edges).toDF("doc_id", "component")

    def links(
        self, connected: DataFrame | None = None, nearest_only: bool = False
    ) -> DataFrame:
        """The similar pairs, but for those that ``connected`` puts into one component."""
        seats = self.seats.join(self.sets.drop("shingles"), "doc_id")
        if connected is None:
            seats = seats.withColumn("component", F.col("doc_id"))
        else:
            seats = seats.join(connected, "doc_id", "left")
            seats = seats.withColumn("component", F.coalesce("component", "doc_id"))
        cells = _replicate_to_block_pairs(
            materialize(seats), self.block_rows, nearest_only
        )
        candidates = _filter_candidate_pairs(cells, self.similarity, nearest_only)
        return _verify_candidate_pairs(
            materialize(candidates), self.sets, self.similarity
        )


def _common_shingles(texts: DataFrame, similarity: Similarity) -> np.ndarray:
    @F.arrow_udf("array<long>")
    def shingles_of(batch: pa.Array) -> pa.Array:
        sets = [own.view(np.int64) for own in similarity.sets(batch)]
        return pa.array(sets, pa.list_(pa.int64()))

    sampled = texts.where(uniform_draw("doc_id") < _SAMPLE_FRACTION)
    shingles = sampled.select(F.explode(shingles_of(sanitized_text())).alias("shingle"))
    frequent = shingles.groupBy("shingle").count().where("count > 2")
    commonest = frequent.orderBy(F.desc("count"), "shingle").limit(_MAX_COMMON_SHINGLES)
    return commonest.toArrow()["shingle"].to_numpy()


def _signatures(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """``doc_id, n_shingles, digest, keys``. An empty set has no digest and no keys."""
    common = _common_shingles(texts, similarity)
    fields = {
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "keys": pa.list_(pa.int64()),
    }

    @F.arrow_udf("n_shingles long, digest binary, keys array<long>")
    def sign(batch: pa.Array) -> pa.Array:
        is_common = np.zeros(_COMMON_TABLE_MASK + 1, bool)
        is_common[common & _COMMON_TABLE_MASK] = True
        signatures = [
            (
                len(own),
                xxh3_128_digest(own) if len(own) else None,
                similarity.tile_keys(own, is_common[own & _COMMON_TABLE_MASK]),
            )
            for own in similarity.sets(batch)
        ]
        return pa.array(signatures, pa.struct(fields))

    return texts.select("doc_id", sign(sanitized_text()).alias("signed")).select(
        "doc_id", "signed.*"
    )


def _with_classes(signatures: DataFrame) -> DataFrame:
    copied = signatures.where("digest IS NOT NULL").groupBy("digest")
    classes = copied.agg(
        F.min("doc_id").alias("least"), F.max("doc_id").alias("greatest")
    )
    classes = materialize(classes.where("least < greatest").drop("greatest"))
    class_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("least", "doc_id"))
    return join_lookup_table(signatures, classes, ["digest"], "left").withColumn(
        "class_id", class_id
    )


def _assign_tiles(classes: DataFrame) -> DataFrame:
    """``band, tile, doc_id`` for the classes that share a key.

    Near copies share hundreds of keys. A key's tile is named after the least id that has it, so all
    those keys fall into a few tiles, and a pair is screened a few times instead of hundreds.
    """
    extremes = {"tile": F.min("doc_id"), "greatest": F.max("doc_id")}

    def by_window(rows: DataFrame) -> DataFrame:
        holders = Window.partitionBy("key")
        return rows.withColumns(
            {name: value.over(holders) for name, value in extremes.items()}
        )

    def by_broadcast(rows: DataFrame) -> DataFrame:
        per_hot_key = rows.groupBy("key").agg(
            *(v.alias(name) for name, v in extremes.items())
        )
        return rows.join(F.broadcast(per_hot_key), "key")

    keys = classes.select("doc_id", F.explode("keys").alias("key"))
    shared = (
        split_hot_groups(keys, ["key"])
        .map(by_window, by_broadcast)
        .rows()
        .where("tile < greatest")
    )
    band = F.col("key").bitwiseAND(BAND_MASK).alias("band")
    return shared.select(band, "tile", "doc_id").distinct()


def _shingle_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """``doc_id, n_shingles, bitmap, shingles``. Sets outweigh texts, so only seated ones stay."""
    fields = {"n_shingles": pa.int64(), "bitmap": pa.binary(), "shingles": pa.binary()}

    @F.arrow_udf("n_shingles long, bitmap binary, shingles binary")
    def describe(batch: pa.Array) -> pa.Array:
        sets = [
            (len(own), bitmap(own), own.tobytes()) for own in similarity.sets(batch)
        ]
        return pa.array(sets, pa.struct(fields))

    return texts.select("doc_id", describe(sanitized_text()).alias("set")).select(
        "doc_id", "set.*"
    )


def _replicate_to_block_pairs(
    seats: DataFrame, block_rows: int, nearest_only: bool
) -> DataFrame:
    """Give each seat a ``block``, and send it to every ``low, high`` pair of blocks that it is in.

    A component that fills a block gets blocks of its own, after the mixed ones. Those never meet
    each other, so a crowd of near copies that is already connected costs no quadratic work.
    """
    n_seats = F.col("n_seats")
    n_largest = F.col("largest.n")
    n_crowd = F.when(n_largest >= block_rows, n_largest).otherwise(0)
    layouts = (
        seats.groupBy(*_TILE, "component")
        .agg(F.count("*").alias("n"))
        .groupBy(_TILE)
        .agg(
            F.sum("n").alias("n_seats"),
            F.max(F.struct("n", "component")).alias("largest"),
        )
        .where(n_largest < n_seats)
        .select(
            *_TILE,
            F.when(n_crowd > 0, F.col("largest.component")).alias("crowd"),
            F.ceil((n_seats - n_crowd) / block_rows).alias("mixed_blocks"),
            F.ceil(n_crowd / block_rows).alias("crowd_blocks"),
        )
    )
    mixed = F.col("mixed_blocks")
    crowded = F.col("crowd_blocks")
    block = F.col("block")
    lot = F.xxhash64("doc_id", "tile")
    in_crowd = F.col("component") == F.col("crowd")
    first = F.lit(0)
    last = F.when(in_crowd, mixed).otherwise(mixed + crowded) - 1
    if nearest_only:
        first = F.greatest(first, F.least(block - 1, last))
        last = F.least(last, block + 1)
    own_block = F.when(in_crowd, mixed + F.pmod(lot, crowded)).otherwise(
        F.pmod(lot, mixed)
    )
    return (
        split_hot_groups(seats, _TILE)
        .lookup(layouts, "inner")
        .rows()
        .withColumn("block", own_block)
        .select(
            *seats.columns, "block", F.explode(F.sequence(first, last)).alias("other")
        )
        .withColumns(
            {"low": F.least(block, "other"), "high": F.greatest(block, "other")}
        )
    )


def _filter_candidate_pairs(
    cells: DataFrame, similarity: Similarity, nearest_only: bool
) -> DataFrame:
    """``left_id, right_id``: the pairs of different components that bitmaps can't rule out."""

    def screen_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by([("block", "ascending"), ("doc_id", "ascending")])
        columns = ("doc_id", "n_shingles", "component", "block")
        ids, sizes, components, blocks = (cell[name].to_numpy() for name in columns)
        bitmaps = aligned_bitmaps(cell["bitmap"].to_pylist())
        n_low = np.count_nonzero(blocks == cell["low"][0].as_py())
        pairs = [np.empty((2, 0), np.int64)]
        for row in np.flatnonzero(blocks == cell["high"][0].as_py()):
            others = slice(min(row, n_low))
            differing = np.bitwise_count(bitmaps[others] ^ bitmaps[row]).sum(
                axis=1, dtype=np.int64
            )
            size_sums = sizes[others] + sizes[row]
            smaller_sizes = np.minimum(sizes[others], sizes[row])
            most_shared = np.minimum((size_sums - differing) // 2, smaller_sizes)
            is_apart = components[others] != components[row]
            partners = np.flatnonzero(
                is_apart & similarity.is_reached(most_shared, size_sums)
            )
            if nearest_only and len(partners):
                partners = partners[[differing[partners].argmin()]]
            pairs.append(np.stack([ids[partners], np.full(len(partners), ids[row])]))
        pairs = np.hstack(pairs)
        return pa.table({"left_id": pairs.min(axis=0), "right_id": pairs.max(axis=0)})

    # The join by tile would satisfy the grouping, and leave all cells of a tile to one task.
    by_cell = cells.repartition(*_CELL).groupBy(_CELL)
    return by_cell.applyInArrow(screen_cell, "left_id long, right_id long").distinct()


def _verify_candidate_pairs(
    candidates: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    @F.arrow_udf("long")
    def count_shared(lefts: pa.Array, rights: pa.Array) -> pa.Array:
        counts = [overlap(a.as_buffer(), b.as_buffer()) for a, b in zip(lefts, rights)]
        return pa.array(counts, pa.int64())

    pairs = candidates
    n_candidates = candidates.count()
    for side in ("left", "right"):
        key = f"{side}_id"
        named = sets.select("doc_id", "n_shingles", "shingles").toDF(
            key, f"{side}_size", side
        )
        needed = join_lookup_table(
            named, candidates.select(key).distinct(), [key], "left_semi", n_candidates
        )
        pairs = pairs.join(needed, key)
    n_shared = F.col("n_shared")
    size_sum = F.col("left_size") + F.col("right_size")
    # The mark keeps the optimizer from intersecting once for the filter and again for the result.
    count_once = count_shared.asNondeterministic()
    return (
        pairs.withColumn("n_shared", count_once("left", "right"))
        .where(similarity.is_reached(n_shared, size_sum))
        .withColumn("jaccard", n_shared / (size_sum - n_shared))
        .select("left_id", "right_id", "n_shared", "jaccard")
    )
