"""Test token counts, encoding and decoding against the SentencePiece library."""

from random import Random

import pytest
from pyspark.sql import functions as F

from candlewick.llm import merge_dropout
from candlewick.llm.merge_dropout import decode, encode
from candlewick.llm.token_counts import with_token_counts
from tests.llm.corpus import documents, generate_text
from tests.rows import make_df, values

RANDOM = Random(1)
TEXTS = [
    *(None, "", " ", "   ", "a", " a  b ", "\n", "x;\r\n}\r\r\n\ty", "nul\0 and �"),
    *(
        "<s>hi</s> <unk> <0x41>",
        "naïve ﬁ 東京 🦀 𝔘 ẞ",
        " " * 100 + "deep",
        "=" * 333,
        "ab" * 500,
    ),
    *("".join(RANDOM.choices("aeinst  \n\r.;)é梦🦀", k=80)) for _ in range(200)),
    generate_text(RANDOM, 200_000),
    "after the long one",
]
TEXT_WITH_SPACE_MARKER = "a▁b ▁"


def test_token_counts_match_sentencepiece(spark, vocabulary, sentencepiece):
    texts = [*TEXTS, TEXT_WITH_SPACE_MARKER]
    token_counts = with_token_counts(documents(spark, texts), vocabulary)
    expected = [len(sentencepiece.encode(text or "")) for text in texts]
    assert values(token_counts, "doc_id", "n_tokens") == list(enumerate(expected))


def test_token_ids_match_sentencepiece_without_dropout(
    spark, vocabulary, sentencepiece
):
    encoded = encode(documents(spark, TEXTS), vocabulary, dropout=0)
    expected = [sentencepiece.encode(text or "") for text in TEXTS]
    assert values(encoded, "doc_id", "token_ids") == list(enumerate(expected))


@pytest.mark.parametrize("dropout", [0.1, 0.6, 1])
def test_encoding_round_trips_with_dropout(spark, vocabulary, sentencepiece, dropout):
    encoded = encode(
        documents(spark, [*TEXTS, TEXT_WITH_SPACE_MARKER]), vocabulary, dropout
    )
    for row in decode(encoded, vocabulary).collect():
        assert (
            row.decoded_text == (row.text or "") == sentencepiece.decode(row.token_ids)
        )


def test_dropout_skips_expected_fraction_of_merges(spark, vocabulary):
    docs = documents(spark, [" ".join("a" * 20_000)])
    (ids,) = values(encode(docs, vocabulary, 0.25), "token_ids")
    assert len(ids) == pytest.approx(25_000, rel=0.01)


def test_segmentation_varies_only_with_seed_and_keys(spark, vocabulary):
    text = generate_text(Random(2), 300)
    rows = [(None, text), (None, text), (1, text), (1, text), (2, text)]

    def collect_token_ids(num_partitions: int, seed: int) -> list:
        encoded = encode(documents(spark, rows, num_partitions), vocabulary, seed=seed)
        return [ids for _, ids in values(encoded, "doc_id", "token_ids")]

    baseline = collect_token_ids(1, seed=0)
    assert baseline[0] == baseline[1] != baseline[2] == baseline[3] != baseline[4]
    assert baseline == collect_token_ids(5, seed=0) != collect_token_ids(1, seed=1)


def test_batched_merges_match_heap_based_merges(spark, vocabulary, monkeypatch):
    docs = documents(spark, [*TEXTS[:-2], generate_text(Random(3), 3000)])
    batched = values(encode(docs, vocabulary, 0.3), "doc_id", "token_ids")
    monkeypatch.setattr(merge_dropout, "_AGENDA_WIDTHS", (1,))
    monkeypatch.setattr(merge_dropout, "_WIDEST", 1)
    assert values(encode(docs, vocabulary, 0.3), "doc_id", "token_ids") == batched


def test_decodes_null_special_and_invalid_token_ids(spark, vocabulary):
    hello_id = vocabulary.ids[" Hello"]
    id_lists = [
        None,
        [],
        [1, hello_id, 2],
        [0, None, -1, 32_000],
        [vocabulary.byte_ids[0xFF]],
    ]
    encoded = make_df(spark, "n int, token_ids array<int>", list(enumerate(id_lists)))
    decoded = decode(encoded, vocabulary)
    texts = [text for _, text in values(decoded, "n", "decoded_text")]
    assert texts == ["", "", "Hello", "�" * 4, "�"]


def test_counts_tokens_for_invalid_utf8_and_duplicate_rows(
    spark, vocabulary, sentencepiece
):
    # The 0xFF byte is deliberately invalid UTF-8.
    docs = documents(spark, [(None, ""), (None, "")]).withColumn(
        "text", F.expr("string(X'61FF')")
    )
    expected = len(sentencepiece.encode("a�"))
    assert values(with_token_counts(docs, vocabulary), "n_tokens") == [expected] * 2


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_table_and_null_or_empty_text(spark, vocabulary, texts):
    encoded = encode(with_token_counts(documents(spark, texts), vocabulary), vocabulary)
    actual = values(
        decode(encoded, vocabulary), "n_tokens", "token_ids", "decoded_text"
    )
    assert actual == [(0, [], "")] * len(texts)
