"""SentencePiece encoding with seeded merge-dropout, and decoding.

Dropout follows Provilkov et al., "BPE-Dropout" (2020): a candidate merge popped from the priority
queue may be skipped, so a model sees many segmentations of the same word. A keyed hash replaces the
random number generator, so results are deterministic across partitionings and task retries.
"""

from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.batches import (
    configure_arrow_batch_size,
    chunk_slices,
    splitmix64_mix,
)
from candlewick.llm.columns import sanitized_text
from candlewick.llm.pieces import Vocabulary

_NO_PIECE, _ABSORBED = -1, -2

# A candidate merge is packed into one integer, from high to low bits: rank, cell index of the left
# symbol, piece id. The smallest value is popped first.
_FIELD_BITS = 20
_FIELD_MASK = 2**_FIELD_BITS - 1
_NO_CANDIDATE = np.iinfo(np.int64).max
_CELLS_AT_ONCE = 2**16

# Segment length bucket boundaries for vectorized merging. Longer segments each use a heap.
_AGENDA_WIDTHS = (1, 4, 8, 16, 64)
_WIDEST = _AGENDA_WIDTHS[-1]


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    dropout: float = 0.1,
    seed: int = 0,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add ``token_ids``, without BOS or EOS tokens. Requires no shuffle.

    Each candidate merge is skipped with probability ``dropout``, based on a hash of the seed, the
    row's ``keys``, the position and the piece. Rows with the same keys (including nulls) and text
    get the same tokens. Null and empty texts produce no tokens.

    Without dropout the ids match SentencePiece's, with one exception for lossless decoding:
    the character U+2581, which SentencePiece treats as a space, is encoded as byte tokens.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout is a probability")
    configure_arrow_batch_size(docs.sparkSession)
    encoder = _Encoder(vocabulary, dropout)

    @F.arrow_udf("array<int>")
    def encode_texts(texts: pa.Array, row_keys: pa.Array) -> pa.Array:
        row_keys = row_keys.to_numpy().view(np.uint64)
        chunks = (
            (texts[rows].to_pylist(), row_keys[rows]) for rows in chunk_slices(texts)
        )
        return pa.concat_arrays([encoder.encode(*chunk) for chunk in chunks])

    return docs.withColumn(
        "token_ids", encode_texts(sanitized_text(), F.xxhash64(F.lit(seed), *keys))
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into ``decoded_text``, regardless of how the text was segmented.

    A null or empty list decodes to an empty string. BOS and EOS tokens are skipped. Null ids,
    unknown ids and invalid UTF-8 bytes decode to the replacement character U+FFFD.
    """
    configure_arrow_batch_size(encoded.sparkSession)
    token_bytes = ["�".encode()] * (vocabulary.size + 1)
    for piece, id_ in vocabulary.ids.items():
        token_bytes[id_] = piece.encode()
    for byte, id_ in enumerate(vocabulary.byte_ids):
        token_bytes[id_] = bytes([byte])
    for id_ in vocabulary.control_ids:
        token_bytes[id_] = b""
    token_bytes, unknown_id = pa.array(token_bytes), vocabulary.size

    @F.arrow_udf("binary")
    def decode_tokens(token_ids: pa.Array) -> pa.Array:
        texts = []
        for row in token_ids:
            ids = row.values.fill_null(unknown_id).to_numpy()
            pieces = token_bytes.take(np.minimum(ids.view(np.uint32), unknown_id))
            joined = pc.binary_join(
                pa.ListArray.from_arrays([0, len(ids)], pieces), b""
            )
            texts.append(joined[0].as_py().removeprefix(b" "))
        return pa.array(texts, pa.binary())

    decoded_bytes = decode_tokens(F.coalesce("token_ids", F.array()).cast("array<int>"))
    return encoded.withColumn(
        "decoded_text", F.make_valid_utf8(decoded_bytes.cast("string"))
    )


class _PairLookup:
    """A vectorized lookup table keyed by pairs of ids."""

    def __init__(self, entries: dict[tuple[int, int], int], default: int):
        self._pairs = pd.Index(
            [(left << 32) + right for left, right in entries], np.int64
        )
        self._values = np.array([*entries.values(), default])

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._values[self._pairs.get_indexer((left << 32) + right)]


class _Encoder:
    """Encodes texts in batches. Lookup tables are built lazily inside the task."""

    def __init__(self, vocabulary: Vocabulary, dropout: float):
        self._vocabulary = vocabulary
        self._skip_below = round(dropout * 2**32)

    def encode(self, texts: list[str], row_keys: np.ndarray) -> pa.Array:
        texts = [text and " " + text for text in texts]
        sizes = np.array([len(text) for text in texts], np.int64)
        bounds = np.append(0, np.cumsum(sizes))
        chars = "".join(texts)
        code_points = np.frombuffer(chars.encode("utf-32-le"), np.uint32)
        symbols = np.append(self._char_ids[code_points], _NO_PIECE).astype(np.int64)
        position_keys = np.arange(len(code_points), dtype=np.uint64)
        position_keys += np.repeat(row_keys - bounds[:-1].astype(np.uint64), sizes)

        # Two characters that are not adjacent in any piece are never merged, so the text splits
        # into independent segments, mostly words, each with its own merge queue.
        is_boundary = np.append(True, ~self._may_join(symbols[:-1], symbols[1:]))
        is_boundary[bounds] = True
        segment_bounds = np.flatnonzero(is_boundary)
        starts = segment_bounds[:-1]
        ends = segment_bounds[1:]
        lengths = np.diff(segment_bounds)
        for prev_width, width in pairwise(_AGENDA_WIDTHS):
            bucket = np.flatnonzero((prev_width < lengths) & (lengths <= width))
            for batch in np.array_split(
                bucket, len(bucket) * width // _CELLS_AT_ONCE + 1
            ):
                self._merge_side_by_side(
                    symbols, position_keys, starts[batch], lengths[batch]
                )
        for segment_idx in np.flatnonzero(lengths > _WIDEST):
            segment = slice(starts[segment_idx], ends[segment_idx])
            self._merge_by_heap(
                symbols[segment], position_keys[segment], chars[segment]
            )
        return self._token_lists(symbols[:-1], code_points, bounds)

    def _is_skipped(self, position_key, piece):
        return splitmix64_mix(position_key + (piece << 40)) >> 32 < self._skip_below

    def _merge_side_by_side(self, symbols, position_keys, starts, lengths) -> None:
        """Merge a batch of segments, popping the best candidate from every queue on each iteration.

        Each segment is a column of a 2D array, padded with an empty cell at both ends.
        """
        offsets = np.arange(-1, lengths.max(initial=0) + 1)[:, None]
        occupied = np.flatnonzero((offsets >= 0) & (offsets < lengths))
        source_idx = (starts + offsets).ravel()
        cells = np.full(len(source_idx), _NO_PIECE)
        cell_keys = position_keys.take(source_idx, mode="clip")
        cells[occupied] = symbols[source_idx[occupied]]
        next_idx = np.arange(len(cells)) + len(starts)
        prev_idx = next_idx - 2 * len(starts)
        queues = np.full(len(cells), _NO_CANDIDATE)
        by_column = queues.reshape(len(offsets), len(starts))

        def update_candidates(left: np.ndarray, right: np.ndarray) -> None:
            queues[left] = self._candidates(cells[left], cells[right]) | (
                left << _FIELD_BITS
            )

        pair_starts = occupied[cells[next_idx[occupied]] != _NO_PIECE]
        update_candidates(pair_starts, next_idx[pair_starts])
        while len(popped := (best := by_column.min(axis=0))[best != _NO_CANDIDATE]):
            piece, left = popped & _FIELD_MASK, (popped >> _FIELD_BITS) & _FIELD_MASK
            queues[left] = _NO_CANDIDATE
            accepted = np.flatnonzero(
                ~self._is_skipped(cell_keys[left], piece.view(np.uint64))
            )
            piece, left = piece[accepted], left[accepted]

            right = next_idx[left]
            successor = next_idx[right]
            cells[left], cells[right], queues[right] = piece, _ABSORBED, _NO_CANDIDATE
            next_idx[left], prev_idx[successor] = successor, left
            update_candidates(
                np.append(prev_idx[left], left), np.append(left, successor)
            )
        symbols[source_idx[occupied]] = cells[occupied]

    def _merge_by_heap(
        self, symbols: np.ndarray, position_keys: np.ndarray, chars: str
    ) -> None:
        ids = self._vocabulary.ids

        def is_skipped(start: int, end: int) -> bool:
            return self._is_skipped(int(position_keys[start]), ids[chars[start:end]])

        for start, mid, end in self._vocabulary.merges(chars, is_skipped):
            symbols[start], symbols[mid] = ids[chars[start:end]], _ABSORBED

    def _token_lists(
        self, symbols: np.ndarray, code_points: np.ndarray, bounds: np.ndarray
    ) -> pa.Array:
        """Return each text's token ids, using byte fallback for out-of-vocabulary characters."""
        oov_code_points = code_points[symbols == _NO_PIECE]
        n_tokens = (symbols >= 0).astype(np.int64)
        n_tokens[symbols == _NO_PIECE] = np.digitize(
            oov_code_points, [0, 0x80, 0x800, 0x10000]
        )
        utf8 = np.frombuffer(
            oov_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids = np.repeat(symbols.astype(np.int32), n_tokens)
        ids[ids == _NO_PIECE] = np.array(self._vocabulary.byte_ids)[utf8]
        return pa.ListArray.from_arrays(np.append(0, np.cumsum(n_tokens))[bounds], ids)

    @cached_property
    def _char_ids(self) -> np.ndarray:
        char_to_id = {
            ord(char): id_
            for char, id_ in self._vocabulary.ids.items()
            if len(char) == 1
        }
        table = np.full(0x110000, _NO_PIECE, np.int32)
        table[list(char_to_id)] = list(char_to_id.values())
        return table

    @cached_property
    def _candidates(self) -> _PairLookup:
        ids, entries = self._vocabulary.ids, {}
        for piece, rank in self._vocabulary.ranks.items():
            for left, right in ((piece[:i], piece[i:]) for i in range(1, len(piece))):
                if left in ids and right in ids:
                    entries[ids[left], ids[right]] = (rank << 2 * _FIELD_BITS) | ids[
                        piece
                    ]
        return _PairLookup(entries, _NO_CANDIDATE)

    @cached_property
    def _may_join(self) -> _PairLookup:
        ids = self._vocabulary.ids
        bigrams = {pair for piece in ids for pair in pairwise(piece)}
        return _PairLookup(
            {(ids[left], ids[right]): True for left, right in bigrams}, False
        )
