"""Test the named queries on the sample tables against SQL, other libraries and held-out labels."""

import hashlib
import html
import re
import zlib

import duckdb
import numpy as np
import pytest
import tiktoken

from tests.llm.support import column_by_doc_id
from tests.support.compare import assert_same_rows
from tillhouse.llm import queries
from tillhouse.llm.definitions import load_sql_definition


@pytest.mark.parametrize(
    "name", ["line_dedup_digests", "near_copy_groups", "language_scores"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.sql(load_sql_definition(name))
        actual = getattr(queries, name)(spark, sample_dir)
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected.fetchall())


def test_token_digests_match_tiktoken(spark, sample_dir, vocabulary):
    ranks = {token.encode("latin-1"): rank for token, rank in vocabulary.ids.items()}
    reference_encoder = tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    expected = []
    for doc_id, text in column_by_doc_id(
        queries.table(spark, sample_dir, "documents"), "text"
    ).items():
        ids = np.array(reference_encoder.encode_ordinary(text), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids.tobytes(), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.token_digests(spark, sample_dir), expected)


def test_page_texts_extracts_article_content(spark, sample_dir):
    expected = []
    for page in queries.table(spark, sample_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "query, verdict, label, least",
    [
        (queries.quality_scores, "predicted", "quality", 0.9),
        (queries.toxicity_scores, "toxic", "toxic", 0.6),
    ],
)
def test_classifiers_meet_min_per_class_recall_on_held_out_data(
    spark, sample_dir, query, verdict, label, least
):
    rows = query(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    true_labels = column_by_doc_id(queries.table(spark, sample_dir, "labels"), label)
    for value in (0, 1):
        predictions = [
            row[verdict]
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == value
        ]
        assert predictions.count(value) >= least * len(predictions) > 0


def test_quality_verdicts_agree_with_labels(spark, sample_dir):
    keep_flags = column_by_doc_id(
        queries.quality_verdicts(spark, sample_dir).where("NOT base_failed"), "kept"
    )
    true_labels = column_by_doc_id(
        queries.table(spark, sample_dir, "labels"), "quality"
    )
    for value in (0, 1):
        predictions = [
            flag
            for doc_id, flag in keep_flags.items()
            if true_labels.get(doc_id) == value
        ]
        assert predictions.count(value) >= 0.95 * len(predictions) > 0


def test_benchmark_leaks_flags_documents_containing_an_item(spark, sample_dir):
    items = [
        " ".join(row.text.split())
        for row in queries.table(spark, sample_dir, "benchmark").collect()
    ]
    texts = column_by_doc_id(queries.table(spark, sample_dir, "documents"), "text")
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in " ".join(text.split()) for item in items)
    }
    flagged_df = queries.benchmark_leaks(spark, sample_dir).where("contaminated")
    assert set(column_by_doc_id(flagged_df, "coverage")) == expected_ids != set()


def test_passage_dedup_removes_duplicate_long_texts(spark, sample_dir):
    def count_duplicates(df) -> int:
        texts = [
            text
            for text in column_by_doc_id(df, "text").values()
            if text.count(". ") > 10
        ]
        return len(texts) - len(set(texts))

    assert count_duplicates(queries.table(spark, sample_dir, "documents")) > 0
    assert count_duplicates(queries.passage_dedup(spark, sample_dir)) == 0
