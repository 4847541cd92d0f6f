"""Word shingle sets and the signatures used to bound their Jaccard similarity."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candlewick.llm.batches import (
    ngram_hashes,
    chunk_slices,
    splitmix64_mix,
    token_hashes,
)
from candlewick.llm.columns import WHITE_SPACE

# The low bits of a tile key encode its size band: band b covers set sizes with bit length b.
BAND_MASK = 63

_BYTE_CLASSES = np.ones(256, np.uint8)
_BYTE_CLASSES[list(WHITE_SPACE.encode())] = 0


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle set holds the 64-bit hashes of a text's distinct n-grams of ``words`` words, with A-Z
    lower-cased. A shorter text forms a single shingle, and a text with no words has an empty set.
    """

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be in (0, 1]"
            )

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's shingle set as a sorted array."""
        for chunk in chunk_slices(texts):
            word_hashes, row_indices = token_hashes(
                pc.ascii_lower(texts[chunk]), _BYTE_CLASSES
            )
            shingles = ngram_hashes(word_hashes, row_indices, self.words)
            offsets = np.searchsorted(
                row_indices, np.arange(chunk.stop - chunk.start + 1)
            )
            for start, end in pairwise(offsets.tolist()):
                hashes = np.sort(
                    shingles[start:end][: max(end - start - self.words + 1, 1)]
                )
                yield np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])

    def is_reached(self, overlap, size_sum):
        """Check the similarity threshold using integer arithmetic. Accepts arrays or columns."""
        numerator, denominator = self._ratio
        return overlap * denominator >= (size_sum - overlap) * numerator

    def tile_keys(self, shingles: np.ndarray, is_common: np.ndarray) -> np.ndarray:
        """Return blocking keys such that any two similar sets share at least one.

        Similar sets are matched in the size band of the smaller set. If they can differ in at most
        d shingles, the band splits the hash range into more than d buckets. Most buckets then hold
        the same shingles in both sets, and under any fixed ordering of bucket contents, one of them
        is among the first d + 1 of each set (prefix filtering). A key is the hash of a bucket's
        contents. Buckets with the most rare shingles sort first, since unrelated texts seldom
        share them.
        """
        size, (numerator, denominator) = len(shingles), self._ratio
        min_match_size = -(-size * numerator // denominator)
        weights = np.where(is_common, 1, 1024)
        keys = [np.empty(0, np.uint64)]
        for band in range(max(min_match_size.bit_length(), 1), size.bit_length() + 1):
            max_size = 2**band - 1
            n_buckets = self._most_differences(max_size) * 3 // 2 + 1
            bucket_ids = ((shingles >> 32) * n_buckets >> 32).view(np.int64)
            bucket_hashes = splitmix64_mix(np.arange(1, n_buckets + 1, dtype=np.uint64))
            np.add.at(bucket_hashes, bucket_ids, shingles)
            order = np.lexsort(
                (bucket_hashes, -np.bincount(bucket_ids, weights, n_buckets))
            )
            prefix = bucket_hashes[
                order[: self._most_differences(min(size, max_size)) + 1]
            ]
            keys.append(prefix - (prefix & BAND_MASK) + band)
        return np.concatenate(keys).view(np.int64)

    def _most_differences(self, smaller_size: int) -> int:
        numerator, denominator = self._ratio
        return smaller_size * (denominator - numerator) // numerator

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def bitmap(shingles: np.ndarray) -> bytes:
    """Build an XOR signature with two to four bits per shingle, where each shingle flips one bit.

    Shared shingles cancel out, so the Hamming distance between two bitmaps is a lower bound on the
    size of the sets' symmetric difference (Sandes et al., "Bitmap Filter", 2017).
    """
    n_bits = 2 ** max(len(shingles).bit_length() + 1, 8)
    flip_counts = np.bincount(
        (shingles & (n_bits - 1)).view(np.int64), minlength=n_bits
    )
    return np.packbits(flip_counts & 1).tobytes()


def aligned_bitmaps(bitmaps: list[bytes]) -> np.ndarray:
    """Stack bitmaps as rows of 64-bit words, XOR-folding wider ones to the narrowest width."""
    width = min(map(len, bitmaps)) // 8
    chunked_bitmaps = (
        np.frombuffer(bits, np.uint64).reshape(-1, width) for bits in bitmaps
    )
    return np.stack([np.bitwise_xor.reduce(chunks) for chunks in chunked_bitmaps])


def overlap(left: bytes, right: bytes) -> int:
    """Return the exact intersection size of two sorted, non-empty sets."""
    left = np.frombuffer(left, np.uint64)
    right = np.frombuffer(right, np.uint64)
    return np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )
