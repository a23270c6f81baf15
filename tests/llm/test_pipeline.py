"""Test the corpus pipeline on a synthetic corpus with a test case for each stage."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, words
from tillhouse.llm import bpe

NOTICE = "This made-up notice is long enough to be a repeated line."
CLEAN_DOCS = {doc_id: generate_text(doc_id, 200) for doc_id in range(100, 160)}
DOCS_WITH_DEFECTS = {
    **{doc_id: f"{NOTICE}\n{CLEAN_DOCS[doc_id]}" for doc_id in range(100, 106)},
    **{doc_id: " | ".join(words(doc_id, 200)) for doc_id in range(200, 205)},
    210: "too short",
    211: CLEAN_DOCS[110],
    212: CLEAN_DOCS[111] + " And more.",
    213: f"{generate_text(213, 100)} {generate_text('item', 30)}",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    docs = documents(spark, (CLEAN_DOCS | DOCS_WITH_DEFECTS).items())
    tables = {
        "documents": docs.withColumn("n_chars", F.length("text").cast("long")),
        "labels": docs.select(
            "doc_id", (F.col("doc_id") < 140).cast("int").alias("quality")
        ),
        "benchmark": spark.createDataFrame(
            [(1, generate_text("item", 30))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(
    spark, folder, vocabulary, tmp_path
):
    corpus_pipeline.main([folder, f"{tmp_path}/tokens"])
    rows = bpe.decode(spark.read.parquet(f"{tmp_path}/tokens"), vocabulary).collect()
    assert {row.doc_id: row.decoded.decode() for row in rows} == CLEAN_DOCS | {
        105: DOCS_WITH_DEFECTS[105]
    }
    assert len(rows) == len(CLEAN_DOCS)
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in rows)


@pytest.mark.parametrize(
    "name, lost_ids",
    [
        ("quality_rules", [1, 2, 3, 4, 6, None]),
        ("line_dedup", []),
        ("near_duplicates", [7]),
        ("decontamination", []),
        ("byte_pair_encoding", []),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, folder, vocabulary, name, lost_ids
):
    stage = dict(corpus_pipeline.STAGES)[name]
    colliding_columns = [
        "kept",
        "n_lines",
        "contaminated",
        "token_ids",
        "_id",
        "_copy",
        "_2",
        "a.`b",
    ]
    docs = documents(spark, EDGE_CASE_ROWS).withColumn(
        "n_chars", F.lit(None).cast("long")
    )
    docs = docs.withColumns({column: F.lit("mine") for column in colliding_columns})
    result_df = stage(spark, docs, folder)
    rows = result_df.collect()
    assert Counter([row.doc_id for row in rows] + lost_ids) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    if stage is not corpus_pipeline.encode_tokens:
        assert result_df.dtypes == docs.dtypes
        assert all(
            row[column] == "mine" for row in rows for column in colliding_columns
        )
    if stage is corpus_pipeline.drop_repeated_lines:
        assert all(
            row.n_chars == (None if row.text is None else len(row.text)) for row in rows
        )
    assert stage(spark, docs.limit(0), folder).collect() == []
