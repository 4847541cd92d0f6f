"""Test the pipeline stages from documents to tokens on synthetic cases."""

from pathlib import Path
from random import Random

import corpus_pipeline
from candlewick.sources.scratch import CHECKPOINT_SETTING
from tests.llm.corpus import documents, generate_text
from tests.rows import make_df, values


def test_each_stage_produces_expected_output(spark, tmp_path, sentencepiece):
    random = Random(1)
    texts = [generate_text(random, 150) for _ in range(40)]
    passage = generate_text(random, 60)
    rows = dict(enumerate(texts)) | {
        1: f"{texts[1]}\n{passage}",
        2: f"{passage}\n{texts[2]}",
    }
    rows |= {
        50: texts[3],
        51: f"{texts[4]} Nearly.",
        60: None,
        61: "",
        None: generate_text(random, 150),
    }
    # Deliberately corrupted text.
    corrupted = {
        doc_id: generate_text(random, 150).replace(" ", "!! ").upper()
        for doc_id in range(70, 80)
    }
    labels = [
        (doc_id, int(doc_id < 70)) for doc_id in (*range(0, 40, 2), *range(70, 80, 2))
    ]
    make_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = documents(
        spark, [*rows.items(), *corrupted.items(), (5, texts[5])]
    ).selectExpr(
        "*", "nullif(string(doc_id % 3), '0') AS source", "bigint(NULL) AS n_chars"
    )

    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, results[-1], str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        results.append(spark.read.parquet(f"{tmp_path}/{name}"))
    _, filtered, line_deduped, near_deduped, mixed, encoded = results

    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    clean_ids = [None, *range(40), 60, 61]
    assert set(values(filtered, "doc_id")) == {*clean_ids, 50, 51}
    expected_texts = {doc_id: text for doc_id, text in rows.items() if doc_id != 50} | {
        2: texts[2]
    }
    assert dict(values(line_deduped, "doc_id", "text")) == expected_texts
    assert line_deduped.where("NOT n_chars <=> length(text)").isEmpty()
    assert values(near_deduped, "doc_id") == clean_ids
    assert 1.4 * 41 < mixed.where("n_chars > 0").count() < 1.6 * 41

    tokens = values(encoded, "doc_id", "token_ids")
    assert [doc_id for doc_id, _ in tokens] == values(mixed, "doc_id")
    assert all(
        sentencepiece.decode(ids) == (expected_texts[doc_id] or "")
        for doc_id, ids in tokens
    )
    assert len({tuple(ids) for _, ids in tokens if ids}) == sum(
        bool(ids) for _, ids in tokens
    )


def test_empty_corpus_yields_no_tokens_and_keeps_only_final_checkpoint(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    make_df(spark, schema, []).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, "doc_id long, quality int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_paths = set(checkpoint_dir.iterdir())
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert len(set(checkpoint_dir.iterdir()) ^ existing_paths) == 1
