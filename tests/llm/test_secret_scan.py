"""Test secret detection with patterns and Markov models. All credentials here are fake."""

from base64 import b64encode
from math import log
from random import Random

import pytest

from candlewick.llm.queries import read_table
from candlewick.llm.secret_scan import fit_markov_models, labelled_samples, with_secrets
from tests.llm.corpus import documents
from tests.rows import make_df, values

IDENTIFIERS = """
    AbstractSingletonProxyFactoryBean getElementsByTagName MAX_RETRY_ATTEMPTS internationalization
    convert_to_utf8_string src/main/java/org/example release-notes-2024-05-17 NullPointerException
    background-color-primary test_empty_table_42 Donaudampfschifffahrt addEventListenerOnce
""".split()


@pytest.fixture(scope="module")
def log_ratios(spark, medium_data):
    return fit_markov_models(labelled_samples(read_table(spark, medium_data)))


def spans(spark, log_ratios, texts: list, **options) -> list[list[tuple]]:
    scanned = with_secrets(documents(spark, texts), log_ratios, **options)
    return [
        [tuple(span)[:3] for span in doc_spans]
        for _, doc_spans in values(scanned, "doc_id", "secrets")
    ]


def test_detects_secrets_by_pattern(spark, log_ratios):
    expected = {
        '😀 API_Key" :  "0123456789abcdef"': [("assign", 2, 31), ("hex", 15, 31)],
        "token=elevenchars passwd:twelve.chars": [("assign", 18, 37)],
        "secret=token =abcdefghijklmno": [],
        "to\N{KELVIN SIGN}en=ghijklmnopqrst token\t=ghijklmnopqrst": [],
        "AKIA" + "Z" * 13 + " xAKIA" + "Z" * 14: [("access", 19, 37)],
        "f" * 15 + " " + "f" * 16 + "F": [("hex", 16, 32)],
    }
    assert spans(spark, log_ratios, list(expected), min_log_ratio=1e9) == list(
        expected.values()
    )


def test_distinguishes_unseen_random_strings_from_identifiers(spark, log_ratios):
    random = Random(1)
    keys = [b64encode(random.randbytes(size)).decode() for size in [18, 24, 30] * 100]
    keys += [random.randbytes(16).hex().upper() for _ in range(100)]
    findings = spans(
        spark, log_ratios, [f"use {token} here" for token in keys + IDENTIFIERS]
    )
    detected = [
        ("random", 4, 4 + len(key)) in doc_spans
        for key, doc_spans in zip(keys, findings)
    ]
    assert sum(detected) >= 0.98 * len(keys)
    assert [
        name for name, doc_spans in zip(IDENTIFIERS, findings[len(keys) :]) if doc_spans
    ] == []


def test_markov_models_use_smoothed_transition_counts(spark):
    samples = [("abab", True), ("ac", False), ("aé", False), (None, True), ("ab", None)]
    ratios = fit_markov_models(
        make_df(spark, "token string, is_secret boolean", samples)
    )
    assert ratios[ord("a"), ord("b")] == pytest.approx(log(2.5 / 35) - log(0.5 / 34))


def test_edge_case_rows_and_empty_corpus(spark):
    log_ratios = fit_markov_models(labelled_samples(documents(spark, [])))
    key = "q8Zr3LwX0vKj7TbN5mYc2HsD"
    rows = [(None, key), (1, None), (2, ""), (2, ""), (3, "word " * 400_000 + key)]
    findings = spans(spark, log_ratios, rows)
    assert findings == [
        [("random", 0, 24)],
        [],
        [],
        [],
        [("random", 2_000_000, 2_000_024)],
    ]
    assert spans(spark, log_ratios, []) == []
