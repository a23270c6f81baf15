"""Test Stupid Backoff scoring against a pure Python reference, using synthetic text."""

import math
from collections import Counter
from random import Random

import pytest

from tests.llm.support import documents, split_words
from tests.support.compare import assert_same_rows
from tillhouse.llm import backoff_lm
from tillhouse.llm.count_tables import PartitionLayout

SMALL_BLOCK_LAYOUT = PartitionLayout(block_bytes=200, keys_per_shard=50, passes=2)
MULTI_LANE_LAYOUT = PartitionLayout(
    block_bytes=100, keys_per_shard=200, passes=1, blocks_per_lane=3
)


def texts(seed: int, count: int) -> list[str | None]:
    rng = Random(seed)
    token_lists = [
        rng.choices("a A b c d e É é f g h".split(), k=rng.randint(1, 25))
        for _ in range(count)
    ]
    return [
        None,
        "",
        f"only{seed}",
        *map(" ".join, token_lists),
        " ".join(token_lists[0]),
    ]


def reference_score(
    text: str | None, corpus: list[str | None], order: int
) -> tuple[int, float, int]:
    counts = Counter(
        tuple(tokens[i : i + n])
        for tokens in map(split_words, corpus)
        for n in range(1, order + 1)
        for i in range(len(tokens) - n + 1)
    )
    n_corpus_words = sum(len(split_words(doc)) for doc in corpus)
    tokens = split_words(text)
    log_score = 0.0
    backoffs = 0
    for stop in range(1, len(tokens) + 1):
        ngram = tuple(tokens[max(stop - order, 0) : stop])
        while len(ngram) > 1 and not counts[ngram]:
            ngram, backoffs = ngram[1:], backoffs + 1
        unigram_prob = (counts[ngram] + 1) / (n_corpus_words + 1)
        log_score += math.log(
            counts[ngram] / counts[ngram[:-1]] if len(ngram) > 1 else unigram_prob
        )
    return len(tokens), log_score + backoffs * math.log(0.4), backoffs


@pytest.mark.parametrize(
    "order, layout",
    [
        (3, PartitionLayout()),
        (4, SMALL_BLOCK_LAYOUT),
        (1, SMALL_BLOCK_LAYOUT),
        (3, MULTI_LANE_LAYOUT),
    ],
)
def test_leave_one_out_scores_match_reference(spark, order, layout):
    corpus = texts(1, 40)
    scored_df = backoff_lm.score(
        documents(spark, enumerate(corpus)), order=order, layout=layout
    )
    assert_same_rows(
        scored_df.select("doc_id", "n_words", "log_score", "n_backoffs"),
        [
            (i, *reference_score(text, corpus[:i] + corpus[i + 1 :], order))
            for i, text in enumerate(corpus)
        ],
    )


@pytest.mark.parametrize(
    "corpus, layout",
    [
        (texts(2, 30), SMALL_BLOCK_LAYOUT),
        (texts(2, 30), MULTI_LANE_LAYOUT),
        ([], SMALL_BLOCK_LAYOUT),
    ],
)
def test_scores_with_separate_corpus_match_reference(spark, corpus, layout):
    docs = texts(3, 10)
    corpus_df = documents(spark, enumerate(corpus)).select("text")
    scored_df = backoff_lm.score(
        documents(spark, enumerate(docs)), corpus_df, layout=layout
    )
    assert_same_rows(
        scored_df.select("doc_id", "n_words", "log_score", "n_backoffs"),
        [(i, *reference_score(text, corpus, 3)) for i, text in enumerate(docs)],
    )
