"""Test every operator on nulls, extreme values, duplicates, name collisions and empty input."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text
from tillhouse.llm import (
    backoff_lm,
    bpe,
    decontamination,
    jaccard_join,
    line_dedup,
    quality_classifier,
    quality_rules,
    sentence_spans,
    toxicity,
)

EXAMPLES = pa.table(
    {
        "text": [generate_text(1), "!! !!", "!! ab ab"],
        "label": [1, 0, 1],
        "weight": [1.0] * 3,
    }
)
BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}
PASSTHROUGH_COLUMNS = [
    "variant",
    "_found",
    "_value",
    "_keep",
    "_our_doc_id",
    "hash",
    "keys",
    "id",
    "a.b",
]


def scored_for_quality(docs):
    network = quality_classifier.fit(
        EXAMPLES, "label", quality_classifier.TrainingConfig(steps=5)
    )
    return quality_classifier.score(docs, network)


def round_trip(docs):
    vocabulary = bpe.Vocabulary(BYTE_VOCABULARY)
    return bpe.decode(bpe.encode(docs, vocabulary), vocabulary)


def flagged_for_leaks(docs):
    items = [
        (None, generate_text("repeated")),
        (1, generate_text("nameless")),
        (2, None),
        (2, ""),
        (2, ""),
    ]
    benchmark_df = docs.sparkSession.createDataFrame(items, "item_id long, text string")
    return decontamination.flag_leaks(docs, benchmark_df)


# (operator, output column, expected values for ids 1 (null text), 5 (long text), 7 and null)
OPERATORS = {
    "quality classifier": (scored_for_quality, "score", None),
    "toxicity": (
        lambda docs: toxicity.score(docs, toxicity.fit(EXAMPLES, ["label"])),
        "p_label",
        None,
    ),
    "quality rules": (
        lambda docs: quality_rules.evaluate_quality(docs, np.zeros(8)),
        "n_words",
        (0, 150_000, 60, 60),
    ),
    "byte pairs": (
        round_trip,
        "decoded",
        [
            text.encode()
            for text in (
                "",
                LONG_TEXT,
                generate_text("repeated"),
                generate_text("nameless"),
            )
        ],
    ),
    "packed byte pairs": (
        lambda docs: bpe.pack_and_decode(docs, bpe.Vocabulary(BYTE_VOCABULARY)),
        "packed_ids",
        [
            np.array(list(text.encode()), "<u4").tobytes()
            for text in (
                "",
                LONG_TEXT,
                generate_text("repeated"),
                generate_text("nameless"),
            )
        ],
    ),
    "language model": (backoff_lm.score, "n_words", (0, 150_000, 60, 60)),
    "lines": (line_dedup.drop_repeated_lines, "n_lines", (1, 1500, 1, 1)),
    "passages": (sentence_spans.drop_repeated_passages, "n_passages", (0, 0, 0, 0)),
    "near copies": (jaccard_join.link_groups, "component_id", (1, 5, 7, None)),
    "leaks": (flagged_for_leaks, "contaminated", (False, False, True, False)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_case_rows(spark, name):
    operator, output_column, expected = OPERATORS[name]
    extra_columns = {
        column: F.lit("mine") for column in [*PASSTHROUGH_COLUMNS, output_column]
    }
    docs = documents(spark, EDGE_CASE_ROWS).withColumns(
        extra_columns | {"lang": F.lit(None).cast("string")}
    )
    result_df = operator(docs)
    rows = result_df.collect()

    assert Counter((row.doc_id, row.text) for row in rows) == Counter(EDGE_CASE_ROWS)
    assert result_df.columns[: len(docs.columns)] == docs.columns
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert all(row[column] == "mine" for row in rows for column in PASSTHROUGH_COLUMNS)
    actual = {(row.doc_id, row.text): row[output_column] for row in rows}
    assert all(
        row[output_column] == pytest.approx(actual[row.doc_id, row.text])
        for row in rows
    )
    if expected is None:
        assert all(0 <= value <= 1 for value in actual.values())
        assert actual[1, None] == pytest.approx(actual[2, ""])
    else:
        assert [actual[EDGE_CASE_ROWS[i]] for i in (0, 4, 6, 10)] == list(expected)

    empty_df = operator(docs.limit(0))
    assert empty_df.dtypes == result_df.dtypes
    assert empty_df.collect() == []
