"""Heuristic quality rules, with failures recorded as a bitmask per document.

Texts are scanned once to compute metrics and set one bit per failed rule. Policies and ablations
are then bitwise operations on that small table, so trying another policy does not rescan the
corpus. The rules are inspired by Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.columns import WORD, sanitized_text, split_words

# Failure condition per rule. A rule's position is its bit in stored results, so append new rules.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "100 * n_symbols > 20 * n_words",
    "shouting": "100 * n_capitals > 40 * word_chars",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "letterless_words": "100 * n_letterless_words > 25 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "bullet_lines": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_off": "100 * n_ellipsis_lines > 30 * n_lines",
}

_WINDOW_WORDS = 3


def rule_mask(*rules: str) -> int:
    """Return the bitmask for the given rules. Raises ``ValueError`` for an unknown rule."""
    return sum({1 << list(RULES).index(rule) for rule in rules})


@dataclass(frozen=True)
class Policy:
    """Rejects documents failing a ``blocking`` rule or over ``tolerated`` ``advisory`` rules."""

    version: int
    blocking: int
    advisory: int = 0
    tolerated: int = 0

    def keeps(self, failed_bits: Column) -> Column:
        """Return whether a document with this failure bitmask passes the policy."""
        n_warnings = F.bit_count(failed_bits.bitwiseAND(self.advisory))
        return (failed_bits.bitwiseAND(self.blocking) == 0) & (
            n_warnings <= self.tolerated
        )


BASE_POLICY = Policy(version=1, blocking=rule_mask("too_short", "repetitive"))
CURRENT_POLICY = Policy(
    version=2,
    blocking=BASE_POLICY.blocking
    | rule_mask("symbol_heavy", "shouting", "odd_word_length", "letterless_words"),
    advisory=rule_mask("duplicate_lines", "bullet_lines", "trailing_off"),
    tolerated=1,
)


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the rule metrics and ``failed_bits``. Persist the result for reuse.

    Returns one row per input row, including duplicates and null ids, and requires no shuffle.
    A null or empty text has all metrics 0 and fails only ``too_short``. Only lines containing a
    word are counted. ``n_repeat_words`` counts the words covered by trigrams that occur more than
    once in the text, including their first occurrence, regardless of text length. Other columns
    are ignored, and empty input returns no rows.
    """
    bits = (
        F.when(F.expr(condition), rule_mask(rule)).otherwise(0)
        for rule, condition in RULES.items()
    )
    return _compute_metrics(docs).withColumn("failed_bits", sum(bits).cast("long"))


def apply_policy(rule_results: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add ``kept`` and ``policy_version`` to the output of :func:`evaluate_rules`."""
    passes_policy = policy.keeps(F.col("failed_bits"))
    return rule_results.withColumns(
        {"kept": passes_policy, "policy_version": F.lit(policy.version)}
    )


def ablations(rule_results: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Count each rule's failing documents, and the documents and words recovered by disabling it.

    The input is first aggregated to one row per failure bitmask. Empty input returns no rows.
    """
    failure_counts = rule_results.groupBy("failed_bits").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    masks = F.create_map(
        *(F.lit(item) for rule in RULES for item in (rule, rule_mask(rule)))
    )
    failed, mask = F.col("failed_bits"), F.col("mask")
    is_recovered = policy.keeps(failed.bitwiseAND(F.bitwise_not(mask))) & ~policy.keeps(
        failed
    )

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return (
        failure_counts.select("*", F.explode(masks).alias("rule", "mask"))
        .groupBy("rule")
        .agg(
            sum_if("n_docs", failed.bitwiseAND(mask) != 0).alias("n_failed"),
            sum_if("n_docs", is_recovered).alias("n_regained"),
            sum_if("n_words", is_recovered).alias("n_regained_words"),
        )
    )


def _compute_metrics(docs: DataFrame) -> DataFrame:
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized = docs.select("doc_id", sanitized_text().alias("text")).withColumns(
        {
            "words": split_words(text),
            "lines": F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD)),
        }
    )

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_letterless_words": count_matches(r"(?:^|\s)[^\s\p{L}]++(?!\S)"),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": count_matching_lines(r"^\s*[-*•‣◦]\s"),
        "n_ellipsis_lines": count_matching_lines(r"[.…](?<=\.\.\.|…)\s*+$"),
    }
    return tokenized.withColumn("windows", _sorted_windows(words)).select(
        "doc_id", *(value.cast("long").alias(name) for name, value in metrics.items())
    )


def _sorted_windows(words: Column) -> Column:
    """Return all word n-grams with their positions, sorted so that duplicates are adjacent."""

    def build_ngram(_: Column, index: Column) -> Column:
        content = F.concat_ws(
            " ", *(words[index + offset] for offset in range(_WINDOW_WORDS))
        )
        return F.struct(content.alias("content"), index.alias("at"))

    placeholders = F.array_repeat(F.lit(0), F.size(words) - _WINDOW_WORDS + 1)
    return F.sort_array(F.transform(placeholders, build_ngram))


def _count_repeated_words(ngrams: Column) -> Column:
    def is_duplicate(ngram: Column, index: Column) -> Column:
        prev_content, next_content = (
            F.get(ngrams, index + offset)["content"] for offset in (-1, 1)
        )
        return (ngram["content"] == prev_content) | (ngram["content"] == next_content)

    def get_positions(ngram: Column) -> Column:
        return F.array(*(ngram["at"] + offset for offset in range(_WINDOW_WORDS)))

    return F.size(
        F.array_distinct(
            F.flatten(F.transform(F.filter(ngrams, is_duplicate), get_positions))
        )
    )
