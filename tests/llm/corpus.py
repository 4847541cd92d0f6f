"""Helpers for building small synthetic corpora."""

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.rows import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "document",
        "rank",
        "size",
        "rate",
        "target",
        "key",
        "lines",
        "words",
        "cuts",
        "col",
    ),
    *(
        "version",
        "component",
        "log_weight",
        "kept",
        "n_tokens",
        "token_ids",
        "secrets",
        "n_copies",
    ),
)

_SYLLABLES = (
    "an be co da el fi go ha in jo ka le mi no or pu qua re si to un ve wa".split()
)
_STOP_WORDS = "the of and to in is that for with".split()


def documents(spark: SparkSession, rows: list, num_partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from texts (numbered from 0) or ``(doc_id, text)`` pairs.

    Adds a column for each of ``CONFLICTING_COLUMN_NAMES`` to expose name collisions.
    """
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    df = make_df(spark, "doc_id long, text string", pairs).coalesce(num_partitions)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine")))


def generate_words(rng: Random, num_words: int) -> list[str]:
    """Generate synthetic words, about a third of which are stop words."""
    return [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.35
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        )
        for _ in range(num_words)
    ]


def generate_text(rng: Random, num_words: int) -> str:
    """Generate ``num_words`` synthetic words, grouped into sentences."""
    words = generate_words(rng, num_words)
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
