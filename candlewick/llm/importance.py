"""Select high-quality documents by importance resampling.

Implements Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Two
hashed bag-of-n-grams models are fitted, one on the target text and one on the raw corpus. A
document's importance weight is its likelihood ratio under the two models. Adding Gumbel noise to
the log weights and taking the top k samples k documents without replacement, in proportion to their
weights.
"""

from collections.abc import Callable, Iterator
from math import inf
from string import ascii_letters, digits

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.batches import (
    configure_arrow_batch_size,
    ngram_hashes,
    chunk_slices,
    token_hashes,
)
from candlewick.llm.columns import WHITE_SPACE, uniform_draw, sanitized_text
from candlewick.llm.joins import join_lookup_table
from candlewick.sources.scratch import materialize

MAX_LABELS = 200_000

_BUCKET_BITS = 16
_BUCKETS = 2**_BUCKET_BITS + 1

# A bag of n-grams cannot detect repetition. A token that starts an n-gram of this size already seen
# in the same text is therefore counted in a dedicated bucket instead of its usual n-gram buckets.
_REPEAT_NGRAM_SIZE = 4
_REPEAT_BUCKET = _BUCKETS - 1

# Additive smoothing for every bucket of both models, to suppress sampling noise in rare n-grams.
_SMOOTHING = 100

# Tokens are runs of alphanumerics or of punctuation. Case is preserved as a quality signal.
_BYTE_CLASSES = np.full(256, 2, np.uint8)
_BYTE_CLASSES[[*(ascii_letters + digits).encode(), *range(128, 256)]] = 1
_BYTE_CLASSES[list(WHITE_SPACE.encode())] = 0

_SELECTION_BINS = 4096


def classify_quality(
    docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS, seed: int = 0
) -> DataFrame:
    """Return ``doc_id, log_weight, kept`` per row, resampling towards documents labelled as good.

    ``labels`` has ``doc_id`` and ``quality`` (1 or 0). At most ``max_labels`` labels are sampled by
    hash: the positives define the target text, and both classes determine how many documents to
    select. That is the number of documents above the weight threshold that best separates the two
    classes, so a clean corpus is kept in full. The raw model, scoring and resampling cover every
    document.

    Labels containing a null are ignored, and conflicting labels resolve to the lower value. Unless
    both classes are present, all documents are kept. See :func:`gumbel_top_k` for ties and
    duplicate rows. Texts are scored without truncation, and a null or empty text has log weight 0.
    Other columns are ignored, and empty input returns no rows.
    """
    _, weights, is_selected = _fit_and_sample(docs, labels, max_labels, seed)
    return weights.withColumn("kept", is_selected(F.col("log_weight")))


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS, seed: int = 0
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`classify_quality` keeps, unchanged.

    Weights are recomputed map-side to avoid shuffling the texts in a join with the results.
    """
    weight, _, is_selected = _fit_and_sample(docs, labels, max_labels, seed)
    return docs.where(is_selected(weight))


def fit_log_ratios(target: DataFrame, raw: DataFrame) -> np.ndarray:
    """Return each bucket's log probability ratio of ``target`` to ``raw``, using both in full.

    If either input has no tokens, all ratios are 1 (log ratio 0).
    """
    configure_arrow_batch_size(raw.sparkSession)
    target_counts = _bucket_counts(target)
    raw_counts = _bucket_counts(raw)
    if not raw_counts.any():
        return np.zeros(_BUCKETS)
    expected_counts = raw_counts * (target_counts.sum() / raw_counts.sum())
    return np.log((target_counts + _SMOOTHING) / (expected_counts + _SMOOTHING))


def log_weight(log_ratios: np.ndarray) -> Column:
    """Return the sum of the log ratios of the n-grams in ``text``, or 0 if there are none."""

    @F.arrow_udf("double")
    def compute_log_weights(texts: pa.Array) -> pa.Array:
        weights = np.zeros(len(texts))
        for chunk in chunk_slices(texts):
            buckets, row_indices = _hash_features(texts[chunk])
            weights[chunk] = np.bincount(
                row_indices, log_ratios[buckets], chunk.stop - chunk.start
            )
        return pa.array(weights)

    return compute_log_weights(sanitized_text())


def gumbel_top_k(
    weights: DataFrame, k: int, seed: int = 0
) -> Callable[[Column], Column]:
    """Sample ``k`` rows from a materialized ``doc_id, log_weight`` table, or all if it has fewer.

    Returns a predicate that uses a row's log weight and ``doc_id`` to test whether it was selected.
    Only the kth largest key is needed, which avoids a global sort. The noise is a hash of the seed
    and the id, including null ids. All rows tied with the kth, such as duplicates, are selected.
    """
    noise = -F.log(-F.log(uniform_draw(F.lit(seed), "doc_id")))
    kth_key = _kth_largest(weights, F.col("log_weight") + noise, k)
    return lambda weight: weight + noise >= kth_key


def _fit_and_sample(
    docs: DataFrame, labels: DataFrame, max_labels: int, seed: int
) -> tuple[Column, DataFrame, Callable[[Column], Column]]:
    """Return the fitted log weight column, its materialized values and the selection predicate."""
    labels_by_doc = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id")
    resolved_labels = labels_by_doc.agg((F.min("quality") > 0).alias("is_good"))
    label_sample = materialize(_bounded_sample(resolved_labels, max_labels))
    texts = docs.select("doc_id", "text")
    target = join_lookup_table(
        texts, label_sample.where("is_good"), ["doc_id"], "left_semi"
    )
    weight = log_weight(fit_log_ratios(target, texts))

    weights = materialize(texts.select("doc_id", weight.alias("log_weight")))
    threshold = _best_threshold(
        join_lookup_table(weights, label_sample, ["doc_id"], "inner")
    )
    k = weights.where(F.col("log_weight") > threshold).count()
    return weight, weights, gumbel_top_k(weights, k, seed)


def _hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket and source row index of every unigram, bigram and repeated n-gram."""
    tokens, row_indices = token_hashes(texts, _BYTE_CLASSES)
    ngram_keys = ngram_hashes(
        tokens, row_indices, _REPEAT_NGRAM_SIZE
    ) + row_indices.view(np.uint64)
    is_new = ~pd.Series(ngram_keys).duplicated().to_numpy()
    unigrams = np.where(is_new, tokens >> (64 - _BUCKET_BITS), _REPEAT_BUCKET)
    bigrams = ngram_hashes(tokens, row_indices, 2)[is_new] >> (64 - _BUCKET_BITS)
    return np.append(unigrams, bigrams).view(np.int64), np.append(
        row_indices, row_indices[is_new]
    )


def _bucket_counts(docs: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_BUCKETS, np.int64)
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                counts += np.bincount(
                    _hash_features(batch["text"][chunk])[0], minlength=_BUCKETS
                )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    texts = docs.select(sanitized_text().alias("text"))
    partial_counts = texts.mapInArrow(count_partition, "bucket long, n long")
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), _BUCKETS)


def _bounded_sample(labels: DataFrame, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows by lowest hash, prefiltering to about twice that many."""
    sample_key = uniform_draw("doc_id")
    prefiltered = labels.where(sample_key * labels.count() < 2 * max_rows)
    return prefiltered.orderBy(sample_key, "doc_id").limit(max_rows)


def _best_threshold(labelled: DataFrame) -> float:
    """Return the lowest log weight threshold that misclassifies the fewest labelled documents."""
    deduplicated = labelled.groupBy("doc_id", "is_good").agg(
        F.min("log_weight").alias("log_weight")
    )
    table = deduplicated.toArrow()
    is_good = table["is_good"].to_numpy()
    if not is_good.any():
        return -inf
    weights, weight_indices = np.unique(
        table["log_weight"].to_numpy(), return_inverse=True
    )
    extra_errors = np.cumsum(np.bincount(weight_indices, np.where(is_good, 1, -1)))
    thresholds = np.append(-inf, (weights[:-1] + weights[1:]) / 2)
    return float(thresholds[np.append(0, extra_errors[:-1]).argmin()])


def _kth_largest(df: DataFrame, key: Column, k: int) -> float:
    """Find the kth largest key by histogram refinement, or the minimum if under ``k`` rows."""
    low, high, n_rows = df.agg(F.min(key), F.max(key), F.count(key)).first()
    if (k := min(k, n_rows)) <= 0:
        return inf
    while low < high:
        in_range = df.where(key.between(low, high))
        histogram = in_range.groupBy(
            F.floor((key - low) / (high - low) * _SELECTION_BINS)
        )
        bins = histogram.agg(F.min(key), F.max(key), F.count("*")).collect()
        for _, low, high, n_rows in sorted(bins, reverse=True):
            if k <= n_rows:
                break
            k -= n_rows
    return low
