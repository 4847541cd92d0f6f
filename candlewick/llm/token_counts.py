"""Byte-pair encoding (BPE) token counts, computed without materializing the tokens."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.batches import configure_arrow_batch_size
from candlewick.llm.columns import sanitized_text
from candlewick.llm.pieces import MERGE_UNIT, SPACE_MARK, Vocabulary

# Together these limit each task's cache to about 100 MB.
_MAX_CACHED_UNITS = 600_000
_MAX_CACHED_UNIT_LENGTH = 40


def with_token_counts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``: the text's SentencePiece token count, excluding BOS and EOS tokens.

    The count is the number of initial symbols minus the number of merges. An out-of-vocabulary
    character starts as one symbol per UTF-8 byte. Strings such as ``<s>`` are treated as plain text.

    Each row is counted independently and in full, including duplicates, without a shuffle. Null and
    empty texts have zero tokens, and empty input gives empty output. Other columns pass through.
    """
    configure_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = _TokenCountCache(vocabulary)
        for texts in batches:
            yield pa.array([cache.total(text.as_py()) for text in texts], pa.int64())

    return docs.withColumn("n_tokens", count_tokens(sanitized_text()))


class _TokenCountCache(dict):
    """Per-task cache of token counts by merge unit, since most units occur repeatedly."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self._vocabulary = vocabulary

    def total(self, text: str) -> int:
        units = MERGE_UNIT.findall(" " + text.replace(SPACE_MARK, " ")) if text else []
        return sum(map(self.__getitem__, units))

    def __missing__(self, unit: str) -> int:
        pieces = self._vocabulary.ranks
        n_symbols = len(unit)
        if not unit.isascii():
            n_symbols += sum(
                len(char.encode()) - 1 for char in unit if char not in pieces
            )
        count = n_symbols - sum(1 for _ in self._vocabulary.merges(unit))
        if len(self) >= _MAX_CACHED_UNITS:
            self.clear()
        if len(unit) <= _MAX_CACHED_UNIT_LENGTH:
            self[unit] = count
        return count
