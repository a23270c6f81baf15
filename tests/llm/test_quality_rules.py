"""The quality rules against plain Python. The texts are made up, the junk too."""

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    column_by_doc_id,
    documents,
    generate_text,
    split_words,
    words,
)
from tests.support.compare import assert_same_rows
from tillhouse.llm import quality_rules


def reference_counts(text: str | None) -> tuple:
    tokens = split_words(text, fold_case=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(windows)
    dup_positions = {
        i + offset
        for i, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(tokens) < 20 or 100 * len(dup_positions) > 30 * len(tokens)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        n_dup_lines,
        len(dup_positions),
        failed,
    )


def ngrams(text: str) -> list[tuple]:
    tokens = re.findall(r"\w+|[^\w\s]+", text)
    return [*zip(tokens), *zip(tokens, tokens[1:])]


def test_counts_match_reference(spark):
    rng = Random(1)
    parts = ["a ", "a ", "a ", "A ", "é#\n", "\n", " \r\n", "<😀> "]
    rows = [
        (i, "".join(rng.choices(parts, k=rng.randint(0, 90)))) for i in range(10, 200)
    ]
    rows += EDGE_CASE_ROWS
    quality_df = quality_rules.evaluate_quality(documents(spark, rows), np.zeros(4))
    assert_same_rows(
        quality_df.select("doc_id", *quality_rules.COUNT_COLUMNS, "base_failed"),
        [(doc_id, *reference_counts(text)) for doc_id, text in rows],
    )


def test_log_ratio_matches_multinomial_reference_and_rejects_junk(spark):
    clean_texts = [generate_text(seed) for seed in range(60)]
    texts = (
        clean_texts
        + [" | ".join(words(-seed, 40)) for seed in range(1, 9)]
        + [generate_text(0, 10)]
    )
    docs = documents(spark, enumerate(texts))
    log_ratios = quality_rules.fit_log_ratios(
        docs.where("doc_id < 30"), docs, buckets=2**22
    )
    quality_df = quality_rules.evaluate_quality(docs, log_ratios)

    target_counts, raw_counts = (
        Counter(ngram for text in corpus for ngram in ngrams(text))
        for corpus in (clean_texts[:30], texts)
    )
    scale = target_counts.total() / raw_counts.total()
    for doc_id, log_ratio in column_by_doc_id(quality_df, "log_ratio").items():
        terms = [
            math.log((target_counts[ngram] + 2) / (raw_counts[ngram] * scale + 2))
            for ngram in ngrams(texts[doc_id])
        ]
        assert log_ratio == pytest.approx(np.mean(terms), abs=0.01)
    assert set(column_by_doc_id(quality_df.where("kept"), "kept")) == set(range(60))


def test_log_ratios_are_zero_when_either_corpus_is_empty(spark):
    docs = documents(spark, [(1, generate_text(1))])
    assert not quality_rules.fit_log_ratios(docs.limit(0), docs).any()
    assert not quality_rules.fit_log_ratios(docs, docs.limit(0)).any()
