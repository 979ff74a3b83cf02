"""Tests for the corpus pipeline stages, run in sequence and individually."""

import pytest

import corpus_pipeline
from tests.llm.corpora import documents, generate_words
from trainyard.execution import lookup_table

BENCHMARK_ITEM = " ".join(generate_words("item", 20))


def write_tables(spark, data_dir, texts, duplicate_ids=()):
    docs = documents(spark, texts, duplicate_ids).selectExpr(
        "*", "if(doc_id IN (3, 15, 16), NULL, 'aa') AS lang", "length(text) AS n_chars"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.createDataFrame(
        [(0, BENCHMARK_ITEM), (1, generate_words(0, 1)[0])], "item_id long, text string"
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return docs


def test_every_stage_takes_effect(spark, tmp_path):
    clean_texts = [" ".join(generate_words(i, 80 if i else 20_000)) for i in range(10)]
    texts = [f"{text}\nShare this page" for text in clean_texts]
    texts += [
        None,
        "",
        "123 456",
        clean_texts[1] + " more",
        " ".join([*generate_words("leak", 40), BENCHMARK_ITEM]),
    ]
    texts += ["привет мир как дела", "qzxq " * 20]
    docs = write_tables(spark, tmp_path, texts, [2])
    remaining_dirty_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = lookup_table(stage(spark, docs, str(tmp_path)))
        assert output_df.dtypes == docs.dtypes
        docs = output_df
        remaining_dirty_ids.append(
            {row.doc_id for row in docs.collect()} - set(range(10))
        )
    assert remaining_dirty_ids == [{13, 14}, {13, 14}, {14}, set()]
    assert {(row.text, row.n_chars) for row in docs.collect()} == {
        (t, len(t)) for t in clean_texts
    }
    encoded = corpus_pipeline.encode_tokens(spark, docs, str(tmp_path)).collect()
    assert len(encoded) == 11 and all(
        row.n_tokens == len(row.token_ids) > 80 for row in encoded
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_preserves_null_texts_in_unlabelled_corpus(
    spark, tmp_path, name, stage
):
    docs = write_tables(spark, tmp_path, [None, "", None, "some words"], [0])
    assert sorted(
        row.doc_id for row in stage(spark, docs, str(tmp_path)).collect()
    ) == [0, 0, 1, 2, 3]
