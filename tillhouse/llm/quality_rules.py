"""Quality rules based on simple text statistics and a trusted-to-raw corpus likelihood ratio.

The likelihood ratio compares two multinomials over hashed unigrams and bigrams (Xie et al.,
2023). It is thresholded rather than used for sampling, so every run keeps the same rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.documents import (
    apply_text_kernel,
    sanitize_text,
    with_derived_columns,
)
from tillhouse.llm.tokens import (
    WHITE_SPACE,
    WORDS_AND_PUNCTUATION,
    chunk_texts,
    tokenize,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to be kept. ``min_log_ratio`` is in nats per n-gram."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_log_ratio: float = -0.5


def fit_log_ratios(
    trusted: DataFrame, raw: DataFrame, buckets: int = 2**16, prior: float = 2.0
) -> np.ndarray:
    """Compute the log ratio of ``trusted`` to ``raw`` relative frequency for each n-gram bucket.

    ``prior`` is added to both the trusted count and the count expected from the raw frequency,
    which smooths rare buckets toward 0. If either table has no words, all log ratios are 0. Only
    the per-bucket counts are collected to the driver.
    """
    target = _count_ngrams_by_bucket(trusted, buckets)
    background = _count_ngrams_by_bucket(raw, buckets)
    if not background.any():
        return np.zeros(buckets)
    expected = background * (target.sum() / background.sum())
    return np.log((target + prior) / (expected + prior))


def evaluate_quality(
    docs: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add each document's counts, its ``log_ratio``, and the ``base_failed`` and ``kept`` flags.

    - ``n_words`` and ``word_chars``: words split on ASCII whitespace, and their total code points
    - ``n_symbols``: characters in :data:`SYMBOLS`
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words in any eight-word window that occurs more than once in the text
    - ``log_ratio``: the mean of ``log_ratios`` over the text's n-grams

    ``base_failed`` flags documents with too few words or too many repeated words. The rest are
    kept if their ratio meets the threshold. Null or empty text scores 0 on every metric, so it
    fails the minimum word count.

    Long texts are not truncated, duplicate rows get identical results, and empty input gives empty
    output. Other columns are preserved unless they share a name with an output column.
    """

    def build_columns(metrics: Column) -> dict[str, Column]:
        n_words = metrics["n_words"]
        n_repeat_words = metrics["n_repeat_words"]
        log_ratio = metrics["log_ratio"]
        base_failed = (n_words < rules.min_words) | (
            100 * n_repeat_words > rules.max_repeat_percent * n_words
        )
        flags = {
            "base_failed": base_failed,
            "kept": ~base_failed & (log_ratio >= rules.min_log_ratio),
        }
        return (
            {name: metrics[name] for name in COUNT_COLUMNS}
            | flags
            | {"log_ratio": log_ratio}
        )

    schema = ", ".join(
        [*(f"{name} long" for name in COUNT_COLUMNS), "log_ratio double"]
    )
    return with_derived_columns(
        docs,
        apply_text_kernel(lambda: partial(_compute_text_metrics, log_ratios), schema),
        build_columns,
    )


def _iter_ngram_buckets(
    texts: pa.Array, buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    tokens = tokenize(texts, WORDS_AND_PUNCTUATION)
    hashes = tokens.hashes()
    for n in (1, 2):
        keys, starts = arrays.ngrams(hashes, tokens.offsets, n)
        yield (keys % np.uint64(buckets)).astype(np.int64), np.searchsorted(
            starts, tokens.offsets
        )


def _count_ngrams_by_bucket(docs: DataFrame, buckets: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                for bucket_ids, _ in _iter_ngram_buckets(batch["text"][chunk], buckets):
                    bucket_counts += np.bincount(bucket_ids, minlength=buckets)
        nonempty_buckets = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "n": bucket_counts[nonempty_buckets]}
        )

    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _compute_text_metrics(log_ratios: np.ndarray, texts: pa.Array) -> pa.Array:
    words = tokenize(texts)
    window_hashes, starts = arrays.ngrams(words.hashes(), words.offsets, REPEAT_WINDOW)
    window_hashes += arrays.segment_ids(words.offsets)[starts].astype(np.uint64)
    repeat_starts = starts[arrays.count_occurrences(window_hashes) > 1]
    is_repeated = arrays.range_mask(
        repeat_starts, repeat_starts + REPEAT_WINDOW, len(words.codes)
    )

    log_ratio_sums = np.zeros(len(texts))
    n_ngrams = np.zeros(len(texts))
    for bucket_ids, offsets in _iter_ngram_buckets(texts, len(log_ratios)):
        log_ratio_sums += arrays.segment_sums(log_ratios[bucket_ids], offsets)
        n_ngrams += np.diff(offsets)

    word_chars, n_symbols, n_dup_lines = zip(
        *map(_compute_basic_counts, texts.cast(pa.binary()).to_pylist())
    )
    return arrays.records(
        n_words=np.diff(words.offsets),
        word_chars=pa.array(word_chars),
        n_symbols=pa.array(n_symbols),
        n_dup_lines=pa.array(n_dup_lines),
        n_repeat_words=arrays.segment_sums(is_repeated, words.offsets),
        log_ratio=log_ratio_sums / np.maximum(n_ngrams, 1),
    )


def _compute_basic_counts(text: bytes) -> tuple[int, int, int]:
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    word_chars = len(text.translate(None, WHITE_SPACE + _UTF8_CONTINUATIONS))
    return (
        word_chars,
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
    )
