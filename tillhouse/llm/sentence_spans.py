"""Deduplicate passages across the corpus by hashing sliding spans, keeping the first occurrence.

A span is either a few whole sentences or a *run*: a longer, fixed-size window starting at any word.
Minimizers find every duplicate run without emitting a row per word. A run's *anchor* is its minimum
n-gram hash, so identical runs have the same anchor. Adjacent runs sharing an anchor form a *segment*.
Duplicate segments are removed in full. Any other segment can contain a duplicate run only if a
different segment shares its anchor, and only then are its runs compared individually.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.documents import (
    DOC_KEY,
    select_keyed_text,
    apply_text_kernel,
    sanitize_text,
    join_document_results,
)
from tillhouse.llm.scratch import Materializer, stored, workspace
from tillhouse.llm.tokens import Tokens, tokenize

_SENTENCE_END = "[.!?][[:punct:]]*$"
_CLAUSE_END = "[,;:][[:punct:]]*$"
_SPANS_SCHEMA = "array<struct<span: long, start: int, stop: int, seen_in_text: boolean, anchor: long>>"
_RUNS_SCHEMA = "array<struct<span: long, start: int, stop: int>>"


@dataclass(frozen=True)
class SpanConfig:
    """Settings for splitting text into spans.

    A span starts at every sentence and covers ``sentences`` sentences, extended as needed to reach
    ``min_words`` because a few short sentences can match by chance. Fewer sentences are enough if
    they reach ``ample_words``.

    A sentence ends at a line break, or at a word ending in ``.``, ``!`` or ``?`` plus any trailing
    punctuation. Sentences longer than ``run_on_words`` words are split into clauses, each treated
    as a sentence, so that passages pasted mid-sentence are still detected.

    Any ``passage_words`` consecutive words also form a span, regardless of sentence boundaries.
    """

    sentences: int = 3
    min_words: int = 25
    ample_words: int = 35
    run_on_words: int = 20
    passage_words: int = 51


def repeated_passages(docs: DataFrame, shape: SpanConfig = SpanConfig()) -> DataFrame:
    """Return ``doc_id``, ``variant`` and ``cuts`` for each document that repeats an earlier span.

    Spans are compared by a 64-bit hash of their words, ignoring ASCII case and whitespace.
    Occurrences are ordered by id, then position. Rows sharing an id are not deduplicated against
    each other.

    ``cuts`` holds sorted, disjoint ``(start, stop)`` UTF-8 byte ranges. They cover the duplicate
    spans and their trailing whitespace, but preserve a final line break.
    """
    span_rows = F.inline(
        apply_text_kernel(lambda: partial(_extract_spans, shape), _SPANS_SCHEMA)
    )
    with workspace(docs.sparkSession, "spans") as store:
        spans = store(select_keyed_text(docs).select(*DOC_KEY, span_rows))
        flagged = store(
            _flag_duplicate_spans(spans, store).where(
                F.col("later") | F.col("anchor").isNotNull()
            )
        )
        candidate_ranges = store(
            _compute_cut_ranges(
                _filter_shared_anchors(flagged.where(~F.col("later")), store)
            )
        )
        runs = _flag_duplicate_spans(
            store(
                _extract_runs_in_ranges(
                    select_keyed_text(docs), candidate_ranges, shape
                )
            ),
            store,
        )
        duplicates = flagged.drop("anchor").unionByName(runs).where("later")
        return stored(_compute_cut_ranges(duplicates), "repeated-passages")


def drop_repeated_passages(
    docs: DataFrame, shape: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove :func:`repeated_passages` from ``text``; add ``n_passages`` and ``n_removed_chars``.

    An exact duplicate of an earlier text becomes empty. Null texts, texts shorter than a span and
    rows with a null id are unchanged. Duplicate rows are not deduplicated against each other.

    Long texts are not truncated, duplicate rows get identical results and empty input gives empty
    output. Other columns pass through unless their names collide with an output column.
    """

    def build_columns(result: Column) -> dict[str, Column]:
        deduped_text = _remove_ranges(sanitize_text(), result["cuts"])
        n_removed = F.when(
            result.isNotNull(), F.length(sanitize_text()) - F.length(deduped_text)
        )
        return {
            "text": F.when(result.isNull(), F.col("text")).otherwise(deduped_text),
            "n_passages": F.coalesce(F.array_size(result["cuts"]), F.lit(0)).cast(
                "long"
            ),
            "n_removed_chars": F.coalesce(n_removed, F.lit(0)).cast("long"),
        }

    return join_document_results(docs, repeated_passages(docs, shape), build_columns)


def _flag_duplicate_spans(spans: DataFrame, store: Materializer) -> DataFrame:
    """Add a ``later`` flag marking duplicates of an earlier span. Expects materialized input."""
    span_counts = spans.groupBy("span").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n")
    )
    # Both join sides are materialized, so Spark can split the skewed partition of a frequent span.
    joined = spans.join(
        store(span_counts.where(F.col("n") > 1).drop("n")), "span", "left"
    )
    is_duplicate = F.col("seen_in_text") | (
        F.col("doc_id") > F.coalesce("first_id", "doc_id")
    )
    return joined.withColumn("later", is_duplicate).drop("seen_in_text", "first_id")


def _filter_shared_anchors(segments: DataFrame, store: Materializer) -> DataFrame:
    """Keep segments that share an anchor with a segment containing different words."""
    anchors = segments.groupBy("anchor").agg(
        (F.min("span") < F.max("span")).alias("shared")
    )
    return segments.join(
        store(anchors.where("shared").select("anchor")), "anchor", "left_semi"
    )


def _extract_runs_in_ranges(
    texts: DataFrame, ranges: DataFrame, shape: SpanConfig
) -> DataFrame:
    """Extract every run that lies within its text's ``cuts`` in ``ranges``."""

    def extract_fragments(text_bytes: Column) -> Column:
        def extract_fragment(cut: Column) -> Column:
            text = F.substring(
                text_bytes, cut["start"] + 1, cut["stop"] - cut["start"]
            ).cast("string")
            return F.struct(cut["start"].alias("offset"), text.alias("text"))

        return F.transform("cuts", extract_fragment)

    fragments = F.inline(
        F.transform(F.array(F.col("text").cast("binary")), extract_fragments)[0]
    )
    runs = (
        texts.join(ranges.hint("shuffle_hash"), DOC_KEY)
        .select(*DOC_KEY, fragments)
        .select(
            *DOC_KEY,
            "offset",
            F.inline(
                apply_text_kernel(lambda: partial(_extract_runs, shape), _RUNS_SCHEMA)
            ),
        )
        .withColumns(
            {bound: F.col(bound) + F.col("offset") for bound in ("start", "stop")}
        )
    )
    first_start = F.min("start").over(Window.partitionBy(*DOC_KEY, "span"))
    return runs.withColumn("seen_in_text", F.col("start") > first_start).drop("offset")


def _compute_cut_ranges(spans: DataFrame) -> DataFrame:
    """Merge each text's spans into ``cuts``, an array of sorted, disjoint byte ranges."""
    doc_ranges = spans.groupBy(*DOC_KEY).agg(
        F.collect_set(F.struct("start", "stop")).alias("ranges")
    )
    # Sorting starts and stops independently preserves coverage and eliminates nested ranges.
    sorted_bounds = (
        F.sort_array(F.col("ranges")[bound]).alias(bound) for bound in ("start", "stop")
    )
    sorted_ranges = doc_ranges.select(
        *DOC_KEY, F.arrays_zip(*sorted_bounds).alias("ranges")
    )
    return sorted_ranges.select(*DOC_KEY, _merge_ranges(F.col("ranges")).alias("cuts"))


def _merge_ranges(ranges: Column) -> Column:
    """Merge overlapping or adjacent ranges. Both starts and stops must be in ascending order."""
    opening_ranges = F.filter(
        ranges, lambda x, i: (i == 0) | (x["start"] > F.get(ranges, i - 1)["stop"])
    )
    closing_ranges = F.filter(
        ranges,
        lambda x, i: (i == F.size(ranges) - 1)
        | (x["stop"] < F.get(ranges, i + 1)["start"]),
    )
    return F.zip_with(
        opening_ranges,
        closing_ranges,
        lambda first, last: F.struct(
            first["start"].alias("start"), last["stop"].alias("stop")
        ),
    )


def _remove_ranges(text: Column, cuts: Column) -> Column:
    def concat_remaining(text_bytes: Column) -> Column:
        starts = F.array_prepend(cuts["stop"], 0)
        stops = F.array_append(cuts["start"], F.length(text_bytes))
        fragments = F.zip_with(
            starts,
            stops,
            lambda start, stop: F.substring(text_bytes, start + 1, stop - start).cast(
                "string"
            ),
        )
        return F.array_join(fragments, "")

    # Bind the bytes through a single-element array so the cast runs once instead of once per range.
    return F.transform(F.array(text.cast("binary")), concat_remaining)[0]


def _sentence_offsets(
    words: Tokens, ends_line: np.ndarray, run_on_words: int
) -> np.ndarray:
    is_end = words.matching(_SENTENCE_END) | ends_line
    is_end[words.offsets[words.offsets > 0] - 1] = True
    lengths = np.diff(np.flatnonzero(is_end), prepend=-1)
    is_end |= np.repeat(lengths > run_on_words, lengths) & words.matching(_CLAUSE_END)
    return np.append(0, np.flatnonzero(is_end) + 1)


class _TokenizedBatch:
    """A batch of tokenized texts. Spans are half-open word index ranges ``[starts, stops)``."""

    def __init__(self, texts: pa.Array):
        data, self._bounds = arrays.unpack_column(texts, np.uint8)
        self.words = tokenize(texts, fold_case=True)
        self.rolling = arrays.RollingHash(self.words.hashes())
        line_breaks = np.append(np.flatnonzero(data == ord("\n")), len(data))
        next_break = line_breaks[np.searchsorted(line_breaks, self.words.stops)]
        next_word = np.append(self.words.starts, len(data))[1:]
        self.ends_line = next_break < next_word
        self._stops = np.minimum(next_word, next_break)

    def text_of(self, starts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.words.offsets, starts, "right") - 1

    def run_starts(self, n_words: int) -> np.ndarray:
        offsets = self.words.offsets
        remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])
        return np.flatnonzero(remaining >= n_words)

    def seen_in_text(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        keys = self.rolling.of(starts, stops) + self.text_of(starts).astype(np.uint64)
        seen = np.ones(len(keys), bool)
        seen[np.unique(keys, return_index=True)[1]] = False
        return seen

    def listed(
        self, starts: np.ndarray, stops: np.ndarray, **extra_fields: pa.Array
    ) -> pa.Array:
        """Return a list of spans per text, each with its hash, byte range and any extra fields."""
        text_ids = self.text_of(starts)
        byte_stops = np.minimum(self._stops[stops - 1], self._bounds[text_ids + 1])
        spans = arrays.records(
            span=self.rolling.of(starts, stops).view(np.int64),
            start=(self.words.starts[starts] - self._bounds[text_ids]).astype(np.int32),
            stop=(byte_stops - self._bounds[text_ids]).astype(np.int32),
            **extra_fields,
        )
        counts = np.bincount(text_ids, minlength=len(self._bounds) - 1)
        return arrays.listed(
            spans.take(np.argsort(text_ids, kind="stable")),
            arrays.lengths_to_offsets(counts),
        )


def _find_sentence_spans(
    shape: SpanConfig, batch: _TokenizedBatch
) -> tuple[np.ndarray, np.ndarray]:
    offsets = _sentence_offsets(batch.words, batch.ends_line, shape.run_on_words)
    starts = offsets[:-1]
    min_end_idx, ample_end_idx = (
        np.searchsorted(offsets, starts + n)
        for n in (shape.min_words, shape.ample_words)
    )
    end_idx = np.maximum(
        np.minimum(np.arange(len(starts)) + shape.sentences, ample_end_idx), min_end_idx
    )
    stops = np.append(offsets, offsets[-1] + 1)[np.minimum(end_idx, len(offsets))]
    in_bounds = stops <= batch.words.offsets[batch.text_of(starts) + 1]
    return starts[in_bounds], stops[in_bounds]


def _find_minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of each sliding window's leftmost minimum, comparing the upper 32 bits."""
    low_mask = np.uint64(2**32 - 1)
    minima = (hashes & ~low_mask) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return (minima & low_mask).astype(np.int64)


def _find_anchored_segments(
    shape: SpanConfig, batch: _TokenizedBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's start word, exclusive stop and anchor. Every run belongs to a segment."""
    ngram_size = (shape.passage_words + 1) // 2
    positions = np.arange(len(batch.words.codes) - ngram_size + 1)
    ngram_hashes = batch.rolling.of(positions, positions + ngram_size)
    run_starts = batch.run_starts(shape.passage_words)
    anchors = _find_minimizer_positions(
        ngram_hashes, shape.passage_words - ngram_size + 1
    )[run_starts]
    is_first = np.diff(anchors, prepend=-1) != 0
    is_last = np.diff(anchors, append=-1) != 0
    return (
        run_starts[is_first],
        run_starts[is_last] + shape.passage_words,
        ngram_hashes[anchors[is_first]],
    )


def _extract_spans(shape: SpanConfig, texts: pa.Array) -> pa.Array:
    """Extract each text's sentence spans (with null anchors) and anchored segments."""
    batch = _TokenizedBatch(texts)
    sentence_spans = _find_sentence_spans(shape, batch)
    *segments, anchors = _find_anchored_segments(shape, batch)
    starts, stops = map(np.append, sentence_spans, segments)
    # Check each kind separately: a segment that coincides with a sentence span is not a duplicate.
    seen = np.append(batch.seen_in_text(*sentence_spans), batch.seen_in_text(*segments))
    anchor_chunks = [
        pa.nulls(len(starts) - len(anchors), pa.int64()),
        pa.array(anchors.view(np.int64)),
    ]
    return batch.listed(
        starts,
        stops,
        seen_in_text=pa.array(seen),
        anchor=pa.concat_arrays(anchor_chunks),
    )


def _extract_runs(shape: SpanConfig, texts: pa.Array) -> pa.Array:
    batch = _TokenizedBatch(texts)
    starts = batch.run_starts(shape.passage_words)
    return batch.listed(starts, starts + shape.passage_words)
