"""Test that each pipeline stage is applied and clean documents are retained. All PII is synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedloom.llm import queries
from feedloom.sources.locations import materialize
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents,
    replace_words,
    insert_passage,
    generate_text,
)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    directory = tmp_path_factory.mktemp("corpus")
    make_documents(spark, [generate_text(40, 77)]).toDF(
        "item_id", "text"
    ).write.parquet(f"{directory}/benchmark.parquet")
    make_documents(spark, [], lang="xx").write.parquet(f"{directory}/documents.parquet")
    return str(directory)


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    clean_text = generate_text(200, 1)
    long_text = generate_text(100_000, 2)
    texts = [
        clean_text,
        long_text,
        None,
        "",
        "123 !",
        replace_words(clean_text, 2, 1),
        insert_passage(generate_text(200, 3), generate_text(40, 77), 1),
    ]
    texts += [f"{generate_text(30, 4)} a@b.example", "текст на другом языке"]
    docs_df = make_documents(
        spark, texts, lang="xx", score="mine", spans="mine", row="mine"
    )
    docs_df = docs_df.union(docs_df.where("doc_id = 0")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    docs_df = docs_df.withColumn("lang", F.when(F.col("doc_id") < 7, F.col("lang")))
    input_dtypes = docs_df.dtypes
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        doc_ids_by_stage.append(
            [row.doc_id for row in collect_sorted_by_id(docs_df.select("doc_id"))]
        )
    assert doc_ids_by_stage == [
        [0, 0, 1, 5, 6, 7],
        [0, 1, 6, 7],
        [0, 1, 7],
        [0, 1, 7],
        [0, 1, 7],
    ]

    id_to_token = {
        rank: token for token, rank in queries.load_byte_pair_vocabulary().ranks.items()
    }
    for row, text in zip(
        collect_sorted_by_id(docs_df),
        [clean_text, long_text, f"{generate_text(30, 4)} [EMAIL]"],
    ):
        assert (
            b"".join(map(id_to_token.get, row.token_ids)).decode() == row.text == text
        )
        assert (row.n_chars, row.score, row.spans, row.row) == (
            len(text),
            "mine",
            "mine",
            "mine",
        )


def test_pipeline_handles_empty_corpus(spark, corpus_dir):
    assert corpus_pipeline.run(spark, corpus_dir).select("token_ids").isEmpty()
