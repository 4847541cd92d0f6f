"""SentencePiece byte-pair encoding (BPE) vocabularies and their merge algorithm."""

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

from sentencepiece import SentencePieceProcessor

DEFAULT_MODEL = "piece_bpe_32k.model"

# The character SentencePiece uses to represent a space.
SPACE_MARK = "▁"

# Pre-tokenization pattern. No piece spans two matches, so each can be merged independently.
MERGE_UNIT = re.compile(r" *[^ \n]+| +|\n")


@dataclass(frozen=True)
class Vocabulary:
    """A model's pieces, with space markers replaced by spaces. Lower ranks merge first."""

    size: int
    ids: dict[str, int]
    ranks: dict[str, int]
    byte_ids: list[int]
    control_ids: list[int]

    @classmethod
    def load(cls, model_path: str | None = None) -> "Vocabulary":
        """Load a model file, by default ``DEFAULT_MODEL`` in the ``$TOKENIZER_DIR`` directory.

        Only the calling process opens the file. Raises ``ValueError`` if the model is not BPE,
        normalizes its input, lacks byte fallback or has pieces that span words.
        """
        path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = SentencePieceProcessor(model_file=path)
        all_ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = {
            model.id_to_piece(id_).replace(SPACE_MARK, " "): id_
            for id_ in all_ids
            if not any(is_special(id_) for is_special in special_checks)
        }
        scores = sorted({model.get_score(id_) for id_ in ids.values()}, reverse=True)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        probe = "ﬁ  A "
        if not (
            all(score.is_integer() for score in scores)
            and model.normalize(probe) == f" {probe}".replace(" ", SPACE_MARK)
            and all(map(model.is_byte, byte_ids))
            and all(map(MERGE_UNIT.fullmatch, ids))
            and set("".join(ids)) <= ids.keys()
        ):
            raise ValueError(
                f"{path} is not a lossless byte-pair model with pieces inside words"
            )
        score_to_rank = {score: rank for rank, score in enumerate(scores)}
        ranks = {
            piece: score_to_rank[model.get_score(id_)] for piece, id_ in ids.items()
        }
        return cls(
            len(all_ids), ids, ranks, byte_ids, list(filter(model.is_control, all_ids))
        )

    def merges(
        self, segment: str, is_skipped: Callable[[int, int], bool] | None = None
    ) -> Iterator[tuple[int, int, int]]:
        """Yield each BPE merge in ``segment`` as the new symbol's start, split point and end.

        The symbols form a doubly linked list over character positions. A heap holds the adjacent
        pairs that form a piece; the lowest rank is popped first, with ties going to the leftmost.
        A popped pair is dropped if either symbol has changed or ``is_skipped(start, end)`` is true.
        """
        get_rank, length = self.ranks.get, len(segment)
        next_idx = list(range(1, length + 2))
        prev_idx = list(range(-1, length))
        heap = [
            (rank, i, i + 1, i + 2)
            for i in range(length - 1)
            if (rank := get_rank(segment[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, mid, end = heappop(heap)
            if next_idx[start] != mid or next_idx[mid] != end:
                continue
            if is_skipped and is_skipped(start, end):
                continue
            next_idx[start], next_idx[mid], prev_idx[end] = end, -1, start
            yield start, mid, end
            prev_start = prev_idx[start]
            next_end = next_idx[end]
            if (
                prev_start >= 0
                and (rank := get_rank(segment[prev_start:end])) is not None
            ):
                heappush(heap, (rank, prev_start, start, end))
            if end < length and (rank := get_rank(segment[start:next_end])) is not None:
                heappush(heap, (rank, start, end, next_end))
