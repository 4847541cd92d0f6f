"""Mix sources to target weights by upsampling or downsampling their documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.columns import uniform_draw, sanitized_text, split_words
from candlewick.llm.joins import join_lookup_table
from candlewick.operators.ordered import ROW_NO, with_row_numbers
from candlewick.operators.skew import split_hot_groups
from candlewick.sources.scratch import materialize


def word_sizes(docs: DataFrame) -> DataFrame:
    """Return a materialized table of ``doc_id, source, size``, where size is the word count."""
    size = F.size(split_words(sanitized_text())).cast("long")
    return materialize(docs.select("doc_id", "source", size.alias("size")))


def cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigning weights round-robin in code point order, nulls last."""
    sources = sizes.select("source").distinct().withColumn("everything", F.lit(True))
    numbered = with_row_numbers(
        split_hot_groups(sources, ["everything"]), [F.asc_nulls_last("source")]
    ).rows()
    weight_idx = ((F.col(ROW_NO) - 1) % len(weights)).cast("int")
    return numbered.select(
        "source", F.lit(list(map(float, weights)))[weight_idx].alias("weight")
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    total: float = 1.5,
    max_rate: float = 2.0,
    seed: int = 0,
    trials: int = 16,
) -> DataFrame:
    """Return a materialized plan of ``source, source_size, target, rate, source_seed`` per source.

    ``sizes`` has ``doc_id, source, size``, in words or tokens. A budget of ``total`` times the sum
    of all sizes is allocated in proportion to ``weights``. Each target is capped at ``max_rate``
    times its source's size, and the excess is redistributed to the other sources by weight.
    ``rate`` is the sampling rate: target divided by size.

    A few long documents can make a small source deviate far from its target, so each source tries
    ``trials`` seeds and uses the one whose sample size is closest to the target.

    A null source is treated like any other, and a null size as 0. A source with no size or no
    positive weight gets a target of 0; if it has several weights, the maximum is used. Sources are
    never collected to the driver, so there may be any number of them.
    """
    sizes = sizes.select("doc_id", "source", F.zeroifnull("size").alias("size"))
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    max_weights = weights.groupBy(_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    joined = source_sizes.select("*", _source_key()).join(
        max_weights, "source_key", "left"
    )
    sources = materialize(joined.withColumn("weight", F.greatest("weight", F.lit(0.0))))

    size_cap = F.col("source_size") * float(max_rate)
    target = F.least(
        size_cap, F.col("weight") * _size_per_weight(sources, size_cap, total)
    )
    rate = F.zeroifnull(F.try_divide(target, "source_size"))
    plan = sources.withColumns({"target": target, "rate": rate})
    seeds = _select_best_seeds(sizes, plan, range(seed * trials, (seed + 1) * trials))
    return materialize(plan.join(seeds, "source_key").drop("source_key", "weight"))


def with_copy_counts(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row as a ``document`` struct, with its source's plan columns and ``n_copies``.

    A document gets ``floor(rate)`` copies, plus one with probability equal to the fractional part.
    Sampling uses a hash of ``doc_id`` (including null), so reruns are deterministic and duplicate
    rows get the same count. Sources missing from the plan get no copies.
    """
    rows = docs.select(F.struct("*").alias("document"), "doc_id", _source_key())
    joined = join_lookup_table(
        rows, plan.select("*", _source_key()), ["source_key"], "left"
    )
    n_copies = F.zeroifnull(_copy_count(F.col("source_seed"))).alias("n_copies")
    return joined.select("document", "source_size", "target", "rate", n_copies)


def mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` by its count from :func:`with_copy_counts`.

    All columns are preserved, regardless of their names. Null and empty texts are sampled like any
    other in their source, and empty input returns no rows.
    """
    repeats = F.explode(F.array_repeat(F.lit(True), F.col("n_copies").cast("int")))
    return with_copy_counts(docs, plan).select("document", repeats).select("document.*")


def _source_key() -> Column:
    """Return a non-null hash of the source, for use as a null-safe join key.

    The key's length is bounded, so a row limit on a broadcast also bounds its size in bytes.
    """
    return F.coalesce(F.sha2(F.col("source").cast("string"), 256), F.lit("")).alias(
        "source_key"
    )


def _copy_count(seed: Column) -> Column:
    base_copies = F.floor("rate")
    return base_copies + (
        uniform_draw(seed, "doc_id") < F.col("rate") - base_copies
    ).cast("long")


def _size_per_weight(sources: DataFrame, size_cap: Column, total: float) -> float:
    """Compute the target size per unit of weight after redistributing capped sources' excess.

    Every iteration except the last caps more sources, and the scale factor never decreases.
    """
    scale, n_capped = 0.0, -1
    while True:
        is_capped = (F.col("weight") > 0) & (size_cap <= F.col("weight") * scale)
        stats = sources.agg(
            F.count_if(is_capped).alias("n_full"),
            F.sum("source_size").alias("size"),
            F.zeroifnull(F.sum(F.when(is_capped, size_cap))).alias("taken"),
            F.sum(F.when(~is_capped, F.col("weight"))).alias("open_weight"),
        ).first()
        if stats.n_full <= n_capped or not stats.open_weight:
            return scale
        scale = (total * stats.size - stats.taken) / stats.open_weight
        n_capped = stats.n_full


def _select_best_seeds(
    sizes: DataFrame, plan: DataFrame, seeds: Sequence[int]
) -> DataFrame:
    rates = plan.select("source_key", "target", "rate")
    rows = join_lookup_table(
        sizes.select("doc_id", "size", _source_key()), rates, ["source_key"], "inner"
    )

    def score_seed(seed: Column) -> Column:
        abs_error = F.abs(F.sum(F.col("size") * _copy_count(seed)) - F.max("target"))
        return F.struct(abs_error.alias("miss"), seed.alias("seed"))

    seed_scores = F.array(*(score_seed(F.lit(seed).cast("long")) for seed in seeds))
    return rows.groupBy("source_key").agg(
        F.array_min(seed_scores)["seed"].alias("source_seed")
    )
