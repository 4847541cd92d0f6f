"""Queries that apply each corpus operator to a full input table with production settings.

Each query takes ``(spark, data_dir)``, where ``data_dir`` contains ``documents.parquet``,
``labels.parquet`` and ``embeddings.parquet``. ``_SQL`` constants hold the equivalent DuckDB SQL.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import merge_dropout, mixing, quality_rules, secret_scan
from candlewick.llm.columns import sanitized_text
from candlewick.llm.importance import classify_quality
from candlewick.llm.jaccard import similar_groups
from candlewick.llm.license_scan import scan_licenses
from candlewick.llm.line_dedup import dedup_lines
from candlewick.llm.pieces import Vocabulary
from candlewick.llm.shingles import Similarity
from candlewick.llm.token_counts import with_token_counts
from candlewick.llm.top_k import quantize, top_k
from candlewick.sources.scratch import materialize

SOURCE_WEIGHTS = (3, 1, 2)
CONTEXT_TOKENS = 4096

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read an input table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences that each document consists of or contains, and what they permit."""
    return scan_licenses(read_table(spark, data_dir))


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return importance weights and sampling flags, targeting documents labelled high quality."""
    return classify_quality(
        read_table(spark, data_dir), read_table(spark, data_dir, "labels")
    )


def dropout_encodings(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenize each document with merge-dropout and flag whether the round trip is lossless."""
    vocabulary = Vocabulary.load(model_path)
    encoded = merge_dropout.encode(read_table(spark, data_dir), vocabulary)
    return merge_dropout.decode(encoded, vocabulary).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded_text") == sanitized_text()).alias("is_lossless"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates linked by at least 90% Jaccard similarity of three-word shingles."""
    return similar_groups(
        read_table(spark, data_dir), Similarity(words=3, threshold=0.9)
    )


NEAR_COPY_GROUPS_SQL = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), worded AS (
    SELECT doc_id, {_WORDS_SQL} AS w FROM lowered
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(w[i:i + 2], ' ') FOR i IN range(1, greatest(len(w) - 1, 2))])
            AS shingle
    FROM worded WHERE len(w) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles
), links AS (
    SELECT a.doc_id AS here, b.doc_id AS there
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 90 * (a.n + b.n - count(*))
), reached AS (
    SELECT doc_id, doc_id AS here FROM documents
    UNION SELECT doc_id, there FROM reached JOIN links USING (here)
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles,
    min(here) AS component_id
FROM reached r GROUP BY doc_id
"""


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen runs of lines removed."""
    n_removed = F.aggregate(
        "cuts", F.lit(0).cast("long"), lambda acc, cut: acc + cut.n_lines
    )
    deduped = dedup_lines(read_table(spark, data_dir))
    return deduped.select("doc_id", "text", n_removed.alias("n_lines_removed"), "cuts")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List secrets per document as ``kind:start:end``, with counts and a hash of pattern spans."""
    docs = read_table(spark, data_dir)
    log_ratios = secret_scan.fit_markov_models(secret_scan.labelled_samples(docs))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def count_spans(kind: str) -> Column:
        return F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(*kinds: str) -> Column:
        spans = F.transform(
            filter_spans(*kinds), lambda x: F.concat_ws(":", x.kind, x.start, x.end)
        )
        return F.concat_ws(",", spans)

    return secret_scan.with_secrets(docs, log_ratios).select(
        "doc_id",
        *map(count_spans, secret_scan.PATTERN_KINDS),
        F.sha2(format_spans(*secret_scan.PATTERN_KINDS), 256).alias("base_sha256"),
        format_spans(*secret_scan.KINDS).alias("spans"),
        count_spans("random"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a 150% mix, with upsampling capped at 2x."""
    sizes = mixing.word_sizes(read_table(spark, data_dir))
    plan = mixing.plan_mix(sizes, mixing.cyclic_weights(sizes, SOURCE_WEIGHTS))
    sampled_words = (F.col("document.size") * F.col("n_copies")).alias("taken")
    return mixing.with_copy_counts(sizes, plan).select(
        "document.doc_id",
        "document.size",
        "source_size",
        "target",
        sampled_words,
        "n_copies",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, failed rules, and base and current policy results."""
    rule_results = materialize(
        quality_rules.evaluate_rules(read_table(spark, data_dir))
    )
    base_failed = ~quality_rules.BASE_POLICY.keeps(F.col("failed_bits"))
    return quality_rules.apply_policy(rule_results).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        *("kept", "failed_bits", "policy_version"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th embedding, quantized to 1/256."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(F.col("embedding")).alias("vector"))
    return top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5
"""


def document_token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    return with_token_counts(
        read_table(spark, data_dir), Vocabulary.load(model_path)
    ).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
