"""Secret detection in text.

Regular expressions match secrets with a known format. Other secrets are detected by scoring each
long token with the log-likelihood ratio of two character-level Markov models, one trained on random
strings and the other on ordinary identifiers.
"""

import re
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.batches import configure_arrow_batch_size
from candlewick.llm.columns import uniform_draw, sanitized_text

# Listed in tie-break order for spans with the same start offset.
KINDS = ("assign", "access", "hex", "random")
PATTERN_KINDS = KINDS[:3]

MIN_LOG_RATIO = 15.0

_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_SHORTEST_ASSIGNED_VALUE = 12
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_LONG_TOKEN = re.compile(r"[A-Za-z0-9+/_-]{16,}")

_ALPHABET = ascii_letters + digits + "+/_-"
_START = "^"
_SMOOTHING = 0.5

# Common key encodings: hex, base32, base36, base62, base64 and URL-safe base64.
_KEY_ALPHABETS = (
    digits + "abcdef",
    digits + "ABCDEF",
    ascii_uppercase + "234567",
    ascii_lowercase + digits,
    ascii_letters + digits,
    ascii_letters + digits + "+/",
    ascii_letters + digits + "-_",
)

# Words that are common in identifiers, for corpora that contain little source code.
_CODE_WORDS = """
    abstract access account adapter address application array async buffer builder cache callback
    check class client config connection context controller count create data default delete error
    event exception factory field file filter format function get handler header http image index
    input instance item json key length list load manager map max message method model module name
    number object option output parse path query queue read request response result server service
    session set size source state stream string system table test thread time type update url user
    util value version view window worker write xml
"""

_SPANS = pa.list_(
    pa.struct(
        dict(kind=pa.string(), start=pa.int64(), end=pa.int64(), log_ratio=pa.float64())
    )
)


def labelled_samples(
    docs: DataFrame, per_class: int = 20_000, n_docs: int = 500
) -> DataFrame:
    """Generate ``token, is_secret`` training samples for an unlabelled corpus.

    Positive samples are ``per_class`` random strings drawn from common key alphabets. Negative
    samples are up to ``per_class`` identifiers in several naming styles, built from common code
    words and words from about ``n_docs`` documents. Sampling is hash-based, so it is deterministic.
    """
    spark = docs.sparkSession
    sampled_docs = docs.where(uniform_draw("doc_id", "text") * docs.count() < n_docs)
    word_pattern = r"\b[A-Za-z][a-z]{0,23}\b"
    corpus_phrases = F.regexp_extract_all(
        sanitized_text(), F.lit(rf"{word_pattern}(?: {word_pattern}){{1,2}}"), 0
    )
    code_phrase = F.concat_ws(
        " ", *(_pick_by_hash(_CODE_WORDS.split(), "id", F.lit(i)) for i in range(3))
    )
    n_code_phrases = per_class // 4
    phrases = (
        sampled_docs.select(F.explode(corpus_phrases).alias("phrase"))
        .orderBy(F.xxhash64("phrase"), "phrase")
        .limit(per_class - n_code_phrases)
        .union(spark.range(n_code_phrases).select(code_phrase))
    )
    identifiers = phrases.select(
        _synthetic_identifier(F.lower("phrase")).alias("token")
    )
    return identifiers.withColumn("is_secret", F.lit(False)).union(
        _random_strings(spark, per_class)
    )


def fit_markov_models(samples: DataFrame) -> np.ndarray:
    """Train both models on ``token, is_secret`` and return each transition's log-likelihood ratio.

    The result is indexed by the ASCII codes of a character and its successor. Rows with a null and
    transitions with a character outside the token alphabet are ignored. A class with no samples
    falls back to a uniform model.
    """
    chars = F.split(F.concat(F.lit(_START), F.col("token")), "")
    bigrams = F.arrays_zip(
        chars.alias("before"), F.slice(chars, 2, F.size(chars)).alias("after")
    )
    transitions = (
        samples.dropna(subset=["token", "is_secret"])
        .select("is_secret", F.inline(bigrams))
        .where(
            F.col("before").isin(*_START, *_ALPHABET) & F.col("after").isin(*_ALPHABET)
        )
    )
    counts = np.zeros((2, 128, 128))
    for is_secret, prev_char, next_char, n in (
        transitions.groupBy(transitions.columns).count().collect()
    ):
        counts[int(is_secret), ord(prev_char), ord(next_char)] = n
    totals = counts.sum(axis=2, keepdims=True) + _SMOOTHING * len(_ALPHABET)
    identifier_log_probs, secret_log_probs = np.log((counts + _SMOOTHING) / totals)
    return secret_log_probs - identifier_log_probs


def with_secrets(
    docs: DataFrame, log_ratios: np.ndarray, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add ``secrets``: ``kind, start, end, log_ratio`` spans, sorted by start and then ``KINDS``.

    - ``assign``: a keyword such as ``password`` assigned a value of 12 or more characters;
    - ``access``: an access key id, ``AKIA`` followed by 14 or more upper-case letters or digits;
    - ``hex``: 16 or more lower-case hexadecimal digits;
    - ``random``: a token of 16 or more characters with ``log_ratio >= min_log_ratio``.

    Spans of the same kind never overlap, but spans of different kinds may. Offsets are zero-based
    code point positions, and ``end`` is exclusive. Each row is scanned independently and in full,
    including duplicates. Null and empty texts have no spans, and empty input gives empty output.
    Other columns pass through.
    """
    configure_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf(
        "array<struct<kind: string, start: long, end: long, log_ratio: double>>"
    )
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _find_secret_spans(text.as_py(), log_ratios, min_log_ratio)
                for text in texts
            ],
            _SPANS,
        )

    return docs.withColumn("secrets", scan(sanitized_text()))


def _find_secret_spans(
    text: str, log_ratios: np.ndarray, min_log_ratio: float
) -> list[tuple]:
    assignments = _ASSIGNMENT.finditer(text)
    long_assignments = (
        match for match in assignments if len(match[2]) >= _SHORTEST_ASSIGNED_VALUE
    )
    matches_by_kind = zip(
        PATTERN_KINDS,
        (long_assignments, _ACCESS_KEY.finditer(text), _HEX.finditer(text)),
    )
    spans = [
        (kind, *match.span(), None)
        for kind, matches in matches_by_kind
        for match in matches
    ]
    for match in _LONG_TOKEN.finditer(text):
        codes = np.frombuffer((_START + match[0]).encode(), np.uint8)
        if (log_ratio := log_ratios[codes[:-1], codes[1:]].sum()) >= min_log_ratio:
            spans.append(("random", *match.span(), log_ratio))
    return sorted(spans, key=lambda span: span[1])


def _pick_by_hash(choices: list, *keys: Column | str) -> Column:
    return F.array(*map(F.lit, choices))[F.pmod(F.hash(*keys), F.lit(len(choices)))]


def _synthetic_identifier(phrase: Column) -> Column:
    """Build an identifier from a lower-case phrase, sometimes adding a number or date suffix."""

    def join_words(words: Column, separator: str) -> Column:
        return F.replace(words, F.lit(" "), F.lit(separator))

    styles = [join_words(phrase, separator) for separator in ("_", "-", "/", "")]
    styles += [join_words(F.initcap(phrase), ""), join_words(F.upper(phrase), "_")]
    number = F.pmod(F.hash(phrase, F.lit("number")), F.lit(20_000))
    suffixes = [
        (number % 100).cast("string"),
        F.concat(F.lit("_"), number.cast("string")),
    ]
    suffixes += [
        F.concat(F.lit("-"), F.date_from_unix_date(number).cast("string")),
        *[""] * 9,
    ]
    return F.concat(
        _pick_by_hash(styles, phrase), _pick_by_hash(suffixes, phrase, F.lit("ending"))
    )


def _random_strings(spark: SparkSession, count: int, length: int = 32) -> DataFrame:
    def sample_char(index: Column) -> Column:
        position = F.pmod(F.xxhash64("id", index), F.length("alphabet")).cast("int") + 1
        return F.substring("alphabet", position, 1)

    token = F.concat_ws(
        "", F.transform(F.sequence(F.lit(1), F.lit(length)), sample_char)
    )
    alphabets = spark.range(count).withColumn(
        "alphabet", _pick_by_hash(list(_KEY_ALPHABETS), "id")
    )
    return alphabets.select(token.alias("token"), F.lit(True).alias("is_secret"))
