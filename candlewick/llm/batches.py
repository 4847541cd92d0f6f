"""Helpers for processing Arrow batches within a task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from xxhash import xxh3_64_intdigest

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**21

# Intermediate arrays use tens of bytes per byte of text, so process batches in chunks of this size.
CHUNK_BYTES = 2**19

_LOW_64_BITS = 2**64 - 1


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size unless it is already configured.

    With Spark's 64 MB default, the executor and its Python worker hold several off-heap copies of
    each batch, and their allocators retain much of that memory afterwards.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive slices of whole texts, each at most ``CHUNK_BYTES`` plus one text."""
    sizes = pc.binary_length(texts).to_numpy()
    chunk_ids = (np.cumsum(sizes) - sizes) // CHUNK_BYTES
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def splitmix64_mix(value):
    """Apply the SplitMix64 finalizer to a Python integer or a ``uint64`` array."""
    value = value & _LOW_64_BITS
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 & _LOW_64_BITS
    value = (value ^ value >> 27) * 0x94D049BB133111EB & _LOW_64_BITS
    return value ^ value >> 31


def token_hashes(
    texts: pa.Array, byte_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash and source row index of every token, in order.

    A token is a maximal run of UTF-8 bytes of the same class. Class 0 bytes are delimiters.
    """
    texts = texts.cast(pa.large_binary())
    _, offsets, content = texts.buffers()
    row_offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    content = content[row_offsets[0] : row_offsets[-1]]
    row_offsets = row_offsets - row_offsets[0]
    classes = byte_classes[np.frombuffer(content, np.uint8)]

    is_boundary = np.ones(len(classes) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[row_offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    runs = pa.Array.from_buffers(
        texts.type, len(run_offsets) - 1, [None, pa.py_buffer(run_offsets), content]
    )
    is_token = classes[run_offsets[:-1]] != 0

    tokens = runs.filter(is_token).dictionary_encode()
    vocabulary = tokens.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    counts = np.diff(np.searchsorted(run_offsets[:-1][is_token], row_offsets))
    return hashes[tokens.indices.to_numpy()], np.repeat(np.arange(len(texts)), counts)


def ngram_hashes(tokens: np.ndarray, row_indices: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each token, padding at the end of each document."""
    hashes = tokens
    for step in range(1, n):
        hashes = splitmix64_mix(hashes)
        hashes[:-step] += tokens[step:] * (row_indices[step:] == row_indices[:-step])
    return splitmix64_mix(hashes)
