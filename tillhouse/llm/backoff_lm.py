"""Language-model scoring with stupid backoff (Brants et al., 2007), using joined count tables."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.count_tables import (
    Block,
    PartitionLayout,
    resolve_key_counts,
    pack_into_blocks,
    look_up_counts,
)
from tillhouse.llm.documents import sanitize_text, variant, join_lookup
from tillhouse.llm.scratch import Materializer, stored, workspace
from tillhouse.llm.tokens import hash_values, tokenize

_BLOCK_SCHEMA = "n_words long, ids binary, variants binary, offsets binary, codes binary, vocabulary binary"
_SCORE_SCHEMA = "id long, variant long, n_words long, log_score double, n_backoffs long"


def score(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    layout: PartitionLayout = PartitionLayout(),
) -> DataFrame:
    """Add ``n_words``, ``log_score``, ``perplexity`` and ``n_backoffs`` to every document.

    Text is split on whitespace and A-Z is lowercased. A word's score is its n-gram count divided by
    its context count. For an unseen n-gram, the first word is dropped and the score is multiplied
    by ``backoff``. A unigram scores (count + 1) / (total words + 1). The first words of a text use
    the available context with no backoff penalty.

    Counts come from all texts in ``corpus``. If it is omitted, leave-one-out counts from ``docs``
    are used, so a row never contributes to its own score, although its duplicates do.

    ``log_score`` is a sum of natural logarithms, and ``perplexity`` is exp(-log_score / n_words).
    A text that is null or has no words gets a score of 0 and a null perplexity.

    Long texts are not truncated, duplicate rows get identical results and empty input stays empty.
    Other columns pass through unless overwritten by an output column.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    join_keys = {
        "id": F.coalesce(F.col("doc_id").cast("long"), F.lit(0)),
        "variant": variant(),
    }
    with workspace(docs.sparkSession, "ngrams") as store:
        blocks_df, n_words = _build_word_blocks(docs, join_keys["id"], store, layout)
        corpus_blocks_df, n_corpus_words = None, n_words
        if corpus is not None:
            corpus_blocks_df, n_corpus_words = _build_word_blocks(
                corpus, F.lit(0).cast("long"), store, layout
            )
        n_keys = order * max(n_words, n_corpus_words)
        counts_df = look_up_counts(
            blocks_df,
            partial(_get_ngram_keys, order=order),
            n_keys,
            store,
            layout,
            corpus_blocks_df,
        )
        leave_one_out = corpus is None

        def score_group(block: pa.Table, key_counts: pa.Table) -> pa.Table:
            return _score_block(
                block, key_counts, order, backoff, n_corpus_words, leave_one_out
            )

        cogrouped = blocks_df.groupBy("block").cogroup(counts_df.groupBy("block"))
        scores_df = stored(
            cogrouped.applyInArrow(score_group, _SCORE_SCHEMA), "language-scores"
        )

    def build_columns(result: Column) -> dict[str, Column]:
        return {
            "n_words": result["n_words"],
            "log_score": result["log_score"],
            "perplexity": F.exp(-F.try_divide(result["log_score"], result["n_words"])),
            "n_backoffs": result["n_backoffs"],
        }

    return join_lookup(
        docs, join_keys, scores_df.dropDuplicates(list(join_keys)), build_columns
    )


def _build_word_blocks(
    docs: DataFrame, id_col: Column, store: Materializer, layout: PartitionLayout
) -> tuple[DataFrame, int]:
    texts_df = docs.select(
        id_col.alias("id"), variant().alias("variant"), sanitize_text().alias("text")
    )
    blocks_df = store(pack_into_blocks(texts_df, _pack, _BLOCK_SCHEMA, layout))
    return blocks_df, blocks_df.agg(F.sum("n_words")).first()[0] or 0


def _pack(docs: Block) -> dict[str, pa.Array]:
    words = tokenize(docs["text"], fold_case=True)
    return {
        "n_words": pa.array([len(words.codes)]),
        "ids": arrays.packed(docs["id"].to_numpy()),
        "variants": arrays.packed(docs["variant"].to_numpy()),
        "offsets": arrays.packed(words.offsets),
        "codes": arrays.packed(words.codes),
        "vocabulary": arrays.packed(hash_values(words.vocabulary)),
    }


def _extract_ngrams(block: Block, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    offsets, _ = arrays.unpack_column(block["offsets"], np.int64)
    codes, _ = arrays.unpack_column(block["codes"], np.int32)
    word_hashes = arrays.unpack_column(block["vocabulary"], np.uint64)[0][codes]
    return [arrays.ngrams(word_hashes, offsets, n) for n in range(1, order + 1)]


def _get_ngram_keys(block: Block, order: int) -> np.ndarray:
    return np.concatenate([keys for keys, _ in _extract_ngrams(block, order)])


def _score_block(
    block: pa.Table,
    key_counts: pa.Table,
    order: int,
    backoff: float,
    n_corpus_words: int,
    leave_one_out: bool,
) -> pa.Table:
    offsets, _ = arrays.unpack_column(block["offsets"], np.int64)
    lengths = np.diff(offsets)
    doc_indices = arrays.segment_ids(offsets)
    ngrams = _extract_ngrams(block, order)
    all_counts = resolve_key_counts(
        np.concatenate([keys for keys, _ in ngrams]), key_counts
    )
    counts_by_order = np.split(
        all_counts, np.cumsum([len(keys) for keys, _ in ngrams[:-1]], dtype=int)
    )

    # Iterate from unigrams upwards, so the longest n-gram seen in the corpus sets each score.
    ratios = np.ones(len(doc_indices))
    backoffs = np.zeros(len(doc_indices), np.int64)
    context_counts = np.zeros(len(doc_indices), np.int64)
    for n, ((keys, starts), counts) in enumerate(zip(ngrams, counts_by_order), start=1):
        if leave_one_out:
            counts = counts - arrays.count_occurrences(
                keys + doc_indices[starts].astype(np.uint64)
            )
        if n == 1:
            ratios = (counts + 1) / (
                n_corpus_words - leave_one_out * lengths[doc_indices] + 1
            )
        else:
            is_seen = counts > 0
            last_positions = starts + n - 1
            backoffs[last_positions] = np.where(
                is_seen, 0, backoffs[last_positions] + 1
            )
            ratios[last_positions[is_seen]] = (
                counts[is_seen] / context_counts[starts[is_seen]]
            )
        context_counts[starts] = counts

    return pa.table(
        {
            "id": arrays.unpack_column(block["ids"], np.int64)[0],
            "variant": arrays.unpack_column(block["variants"], np.int64)[0],
            "n_words": lengths,
            "log_score": arrays.segment_sums(
                np.log(ratios) + backoffs * np.log(backoff), offsets
            ),
            "n_backoffs": arrays.segment_sums(backoffs, offsets),
        }
    )
