"""A five-stage pipeline that converts raw documents into training tokens.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder of the input
tables. All stages but the last preserve their input columns, including any extra ones. Every stage
processes texts in full and returns an empty DataFrame for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import merge_dropout, mixing
from candlewick.llm.importance import filter_by_quality
from candlewick.llm.jaccard import drop_near_duplicates
from candlewick.llm.line_dedup import drop_repeated_lines
from candlewick.llm.pieces import Vocabulary
from candlewick.llm.queries import SOURCE_WEIGHTS, read_table
from candlewick.llm.shingles import Similarity
from candlewick.sources.scratch import RollingTable


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling towards those labelled as high quality.

    Null or empty texts get a neutral weight, and duplicate rows are kept or dropped together.
    """
    return filter_by_quality(docs, read_table(spark, sf_dir, "labels"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and drop documents this empties.

    Texts that were already null or empty are kept, and duplicate rows are edited identically.
    ``n_chars`` is recomputed from the new text.
    """
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of near-duplicates.

    Clusters use an 80% Jaccard similarity threshold on five-word shingles. Rows with no words or a
    null ID never match and are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, Similarity(words=5, threshold=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its weighted share of the total word count.

    Copies keep their ``doc_id``. Null counts as its own source; sources with no words are dropped.
    """
    sizes = mixing.word_sizes(docs)
    return mixing.mix(
        docs, mixing.plan_mix(sizes, mixing.cyclic_weights(sizes, SOURCE_WEIGHTS))
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id, source, copy_no, token_ids, n_tokens``.

    Copies of a document are numbered from 1 and segmented independently. Null or empty texts
    produce no tokens.
    """
    copy_counts = docs.groupBy("doc_id", "source", "text").agg(
        F.count("*").alias("n_copies")
    )
    copies = copy_counts.withColumn(
        "copy_no", F.explode(F.sequence(F.lit(1), "n_copies"))
    )
    encoded_df = merge_dropout.encode(
        copies, Vocabulary.load(), keys=("doc_id", "copy_no")
    )
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", "source", "copy_no", "token_ids", n_tokens)


STAGES = [
    ("quality_classifier", select_by_quality),
    ("line_dedup", cut_repeated_lines),
    ("jaccard_join", keep_one_per_group),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table.

    Each stage reads the previous stage's materialized output, which is deleted once its own output
    has been written.
    """
    docs = RollingTable(read_table(spark, sf_dir))
    for _, stage in STAGES:
        docs.advance(partial(stage, spark, sf_dir=sf_dir))
    return docs.rows
