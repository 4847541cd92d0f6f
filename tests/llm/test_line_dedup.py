"""Test suffix arrays and line deduplication against brute-force implementations."""

from os.path import commonprefix
from random import Random

import pytest
from pyspark.sql import functions as F

from candlewick.llm.line_dedup import dedup_lines, drop_repeated_lines
from candlewick.llm.suffix_array import sort_suffixes
from tests.llm.corpus import documents, generate_text
from tests.rows import make_df, values

LONG_LINE = "a line that is long enough by itself"


def brute_force_line_dedup(
    texts: list[str], min_chars: int, min_lines: int
) -> list[str]:
    seen, results = set(), []
    for lines in (text.split("\n") for text in texts):
        duplicate_indices = set()
        for start in range(len(lines)):
            for end in range(start + min_lines, len(lines) + 1):
                run = tuple(lines[start:end])
                if run in seen and len("".join(run)) >= min_chars:
                    duplicate_indices.update(range(start, end))
                seen.add(run)
        results.append(
            "\n".join(
                line for i, line in enumerate(lines) if i not in duplicate_indices
            )
        )
    return results


def test_suffix_array_is_sorted_with_correct_lcp(spark):
    random = Random(1)
    sequences = [
        random.choices([0, 1, 2], [6, 3, 1], k=random.randint(1, 14)) for _ in range(40)
    ]
    rows = [
        (sequence_id, id_, len(ids), len(ids) - offset, ids[offset:])
        for sequence_id, ids in enumerate([*sequences, [0] * 16, [0] * 16, [0, 1] * 8])
        for offset, id_ in enumerate(ids)
    ]
    df = make_df(
        spark, "number int, rank long, length int, remaining int, ids array<int>", rows
    )
    sort_result = sort_suffixes(df, ["number"])
    suffix_array = sort_result.suffix_array(
        sort_result.suffixes.select("ranks", "ids").distinct()
    )

    suffixes = sorted(map(list, {tuple(row[-1]) for row in rows}))
    lcp_lengths = [len(commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)]
    actual = [row[2:] for row in values(suffix_array, "head", "row_no", "ids", "lcp")]
    assert actual == list(zip(suffixes, lcp_lengths))


@pytest.mark.parametrize(
    "session, min_chars, min_lines", [("spark", 7, 1), ("crowded_spark", 5, 3)]
)
def test_matches_brute_force(request, session, min_chars, min_lines):
    random = Random(min_chars)
    lines = ["a", "b", "c", "d", "ee", "fff", "long one", "long two"]
    texts = [
        "\n".join(random.choices(lines, k=random.randint(1, 8))) for _ in range(150)
    ]
    texts += [f"{text}\nonly in {i}\n{text}" for i, text in enumerate(texts[:20])]
    texts.append("\n".join("z" * 15))
    deduped = dedup_lines(
        documents(request.getfixturevalue(session), texts), min_chars, min_lines
    )
    expected = brute_force_line_dedup(texts, min_chars, min_lines)
    assert values(deduped, "doc_id", "text") == list(enumerate(expected))


def test_handles_edge_case_rows_and_reports_removed_spans(spark):
    long_text = "\n".join(f"line {number}" for number in range(50_000))
    rows = [
        *[(1, f"{LONG_LINE}\n}}\nfirst\n\n")] * 2,
        (2, f"\nsecond\n  {LONG_LINE}\r\n\n \n}}\nend"),
        (3, "third\n}"),
        (4, None),
        (5, ""),
        (6, f"{long_text}\n{LONG_LINE}"),
        (None, LONG_LINE),
    ]
    deduped = dedup_lines(documents(spark, rows))
    actual = [
        (*row[:2], list(map(tuple, row[2])))
        for row in values(deduped, *deduped.columns)
    ]
    assert actual == [
        (None, "", [(0, 1, 1)]),
        *[(*rows[0], [])] * 2,
        (2, "\nsecond\nend", [(2, 2, 1)]),
        (3, "third\n}", []),
        (4, None, []),
        (5, "", []),
        (6, long_text, [(50_000, 1, 1)]),
    ]


def test_keeps_first_occurrence_of_passage_and_drops_duplicate_document(spark):
    passage = generate_text(Random(2), 60)
    docs = documents(
        spark, [f"one\n{passage}", f"{passage}\ntwo", f"\none\n{passage}\n", None, ""]
    )
    deduped = drop_repeated_lines(docs)
    assert (
        deduped.columns == docs.columns
        and deduped.where(F.col("cuts") != "mine").isEmpty()
    )
    expected = [(0, f"one\n{passage}"), (1, "two"), (3, None), (4, "")]
    assert values(deduped, "doc_id", "text") == expected


def test_empty_table(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
