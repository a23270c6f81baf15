"""Deduplicate lines shared by many documents, using only built-in Spark functions.

Line hashes are sorted instead of the text. The result is a small bitmap per affected document.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.documents import (
    DOC_KEY,
    select_keyed_text,
    unique_column_name,
    with_derived_columns,
    join_document_results,
)
from tillhouse.llm.scratch import stored, workspace

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_BITS = 64

# Hot lines are detected by sampling and split across partitions to reduce skew, without affecting
# results. This cap bounds both their broadcast size and any other line's share of the rows.
_MAX_HOT_LINES = 100_000
_SAMPLE_FRACTION = 0.01
_HOT_LINE_SAMPLE_THRESHOLD = 5


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Remove duplicate lines by computing :func:`keep_bitmaps` and applying them to ``docs``.

    Long texts are not truncated, duplicate rows get identical results, and empty input gives empty
    output. Other columns are preserved unless they share a name with an output column.
    """
    return apply_bitmaps(docs, keep_bitmaps(docs, min_chars, min_documents))


def keep_bitmaps(
    docs: DataFrame, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``variant`` and a ``keep`` bitmap for each document with lines to drop.

    Lines are split on line feeds and compared by a 128-bit hash after trimming ASCII whitespace
    and lowercasing A-Z. A line of at least ``min_chars`` code points that appears under at least
    ``min_documents`` ids is kept only under the largest id, which retains all its occurrences.
    Duplicate rows therefore count once. Rows with a null id are neither counted nor modified.

    Bit ``i % 64`` of ``keep[i // 64]`` is set if line ``i`` is kept. All-ones words are omitted.
    """
    with workspace(docs.sparkSession, "line-hashes") as store:
        lines = store(_hash_lines(docs, min_chars))
        duplicate_lines = _find_duplicate_lines(
            lines, _find_hot_lines(lines), min_documents
        )
        drop_mask = F.bit_or(F.expr(f"shiftleft(1L, position % {WORD_BITS})"))
        word_index = (F.col("position") / WORD_BITS).cast("int").alias("word")
        bitmap_words = duplicate_lines.groupBy(*DOC_KEY, word_index).agg(
            F.bitwise_not(drop_mask).alias("bits")
        )
        bitmap = F.map_from_entries(
            F.sort_array(F.collect_list(F.struct("word", "bits")))
        )
        return stored(
            bitmap_words.groupBy(*DOC_KEY).agg(bitmap.alias("keep")), "keep-bitmaps"
        )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Replace ``text`` with its kept lines, and add ``n_lines`` (original count) and ``n_dropped``.

    Null or empty text counts as one empty line and is left unchanged. If every line is dropped,
    the text becomes an empty string.
    """
    bitmap_col = unique_column_name(docs, "_keep")
    with_bitmaps = join_document_results(
        docs, bitmaps, lambda result: {bitmap_col: result["keep"]}
    )

    def build_columns(lines: Column) -> dict[str, Column]:
        def filter_lines(bits: Column, word_index: Column) -> Column:
            line_slice = F.slice(lines, word_index * WORD_BITS + 1, WORD_BITS)
            return F.filter(line_slice, lambda _, bit: F.getbit(bits, bit) == 1)

        word_indices = F.sequence(
            F.lit(0), ((F.size(lines) - 1) / WORD_BITS).cast("int")
        )
        bitmap_words = F.transform(
            word_indices,
            lambda index: F.coalesce(F.try_element_at(bitmap_col, index), F.lit(-1)),
        )
        filtered_text = F.array_join(
            F.flatten(F.transform(bitmap_words, filter_lines)), "\n"
        )
        n_dropped = F.aggregate(
            F.map_values(bitmap_col),
            F.lit(0),
            lambda acc, bits: acc + F.bit_count(F.bitwise_not(bits)),
        )
        return {
            "text": F.when(F.col(bitmap_col).isNull(), F.col("text")).otherwise(
                filtered_text
            ),
            "n_lines": F.size(lines).cast("long"),
            "n_dropped": F.coalesce(n_dropped, F.lit(0)).cast("long"),
        }

    return with_derived_columns(
        with_bitmaps, F.split(F.coalesce("text", F.lit("")), "\n"), build_columns
    ).drop(bitmap_col)


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    lines = select_keyed_text(docs).select(
        *DOC_KEY, F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    stripped = F.btrim("line", F.lit(WHITE_SPACE))
    normalized = F.translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    return lines.where(F.length(stripped) >= min_chars).select(
        F.unhex(F.md5(normalized)).alias("hash"), *DOC_KEY, "position"
    )


def _find_hot_lines(lines: DataFrame) -> DataFrame:
    """Return the exact maximum id and distinct id count of lines too frequent for one task."""
    sample_counts = lines.sample(_SAMPLE_FRACTION, seed=0).groupBy("hash").count()
    frequent = sample_counts.where(F.col("count") >= _HOT_LINE_SAMPLE_THRESHOLD)
    hot_hashes = (
        frequent.orderBy(F.desc("count"), "hash").limit(_MAX_HOT_LINES).select("hash")
    )
    return (
        lines.join(F.broadcast(hot_hashes), "hash", "left_semi")
        .groupBy("hash")
        .agg(
            F.max("doc_id").alias("first_id"), F.count_distinct("doc_id").alias("n_ids")
        )
    )


def _find_duplicate_lines(
    lines: DataFrame, hot_lines: DataFrame, min_documents: int
) -> DataFrame:
    """Find the lines to drop in a single pass ordered by hash, descending id and position.

    Only a hot line can span range partitions, and it is split between documents. Its rows carry
    precomputed global aggregates, so they need no data from other partitions.
    """
    sort_order = [F.desc("doc_id"), F.col("position")]
    sorted_lines = (
        lines.join(F.broadcast(hot_lines), "hash", "left")
        .withColumn("part", F.when(F.col("n_ids").isNotNull(), F.bitwise_not("doc_id")))
        .repartitionByRange("hash", "part")
        .sortWithinPartitions("hash", "part", *sort_order)
    )
    window = Window.partitionBy("hash", "part").orderBy(*sort_order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_new_id = ~F.lag("doc_id").over(window).eqNullSafe(F.col("doc_id"))
    first_id = F.coalesce("first_id", F.first("doc_id").over(running_window))
    return (
        sorted_lines.withColumns({"is_new_id": is_new_id, "first_id": first_id})
        .withColumn(
            "n_ids", F.coalesce("n_ids", F.count_if("is_new_id").over(full_window))
        )
        .where(
            (F.col("doc_id") != F.col("first_id")) & (F.col("n_ids") >= min_documents)
        )
    )
