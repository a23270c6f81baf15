"""Detect benchmark contamination in a corpus, including fragmented and reordered items.

Documents and items are joined on *seeds*: word n-grams of the minimum tile length. Candidate pairs
with enough shared seeds are verified with greedy string tiling. Since tiles consist of shared seeds,
each document is first reduced to the words in seeds that pass a Bloom filter built from the
benchmark's seeds. Document text is never shuffled.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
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
from tillhouse.llm.string_tiling import Tile, greedy_tiles
from tillhouse.llm.tokens import WORDS_WITHOUT_PUNCTUATION, tokenize

_NON_ASCII_MARKS = r"[^\x00-\x7f\pL\pM\pN]"
# Cap the Bloom filter at 32 MB. Saturating it only lets more seeds through to the join.
_MAX_FILTER_BITS = 2**28
_FILTER_BITS_PER_SEED = 512
_FILTER_SHIFTS = (0, 32)
# Seeds in more items than this are common phrases, excluded from the join where it is safe to do so.
_COMMON_SEED_ITEM_THRESHOLD = 8


@dataclass(frozen=True)
class OverlapConfig:
    """Leak thresholds: tiles of at least ``min_tile_words`` must cover ``min_percent`` of an item's words."""

    min_tile_words: int = 5
    min_percent: int = 50

    def __post_init__(self):
        if self.min_tile_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "Tiles need a word, and the percentage must be from 1 to 100."
            )


def leaks(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``variant``, ``item_id``, ``coverage`` and ``tiles`` for each leak.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Matching ignores case and punctuation.
    Items are deduplicated by text, keeping the smallest ID. Null items and items shorter than the
    minimum tile length never match. Tiles use word positions and are ordered longest first.
    """
    width = config.min_tile_words
    with workspace(docs.sparkSession, "seeds") as store:
        items = store(_prepare_benchmark_items(benchmark, config))
        bloom = _build_bloom_filter(items)
        excerpt_col = apply_text_kernel(
            lambda: partial(_extract_candidate_excerpts, bloom, width),
            "words array<long>, positions array<int>, seeds array<long>",
        )
        excerpts = (
            select_keyed_text(docs)
            .select(*DOC_KEY, excerpt_col.alias("found"))
            .select(*DOC_KEY, "found.*")
        )
        excerpts = store(excerpts.where(F.size("seeds") > 0).dropDuplicates(DOC_KEY))

        doc_seeds = excerpts.select(
            *DOC_KEY, F.explode(F.array_distinct("seeds")).alias("seed")
        )
        shared_seeds = doc_seeds.join(
            store(_select_probe_seeds(items, width, store)), "seed"
        )
        match_counts = shared_seeds.groupBy(*DOC_KEY, "item", "to_cover").count()
        candidate_pairs = match_counts.where(
            F.col("count") * width >= F.col("to_cover")
        ).join(excerpts, DOC_KEY)
        item_lookup = items.select(
            "item", "item_id", "needed", F.col("words").alias("item_words")
        )
        tiled_pairs = candidate_pairs.join(item_lookup, "item").withColumn(
            "tiles", _match_tiles(width)
        )

        n_covered = F.aggregate(
            "tiles.length", F.lit(0), lambda total, length: total + length
        )
        coverage = (n_covered / F.size("item_words")).alias("coverage")
        leaks_df = tiled_pairs.where(n_covered >= F.col("needed")).select(
            *DOC_KEY, "item_id", coverage, "tiles"
        )
        return stored(leaks_df, "leaks")


def flag_leaks(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add ``contaminated``, ``n_items``, and the highest-coverage leak's ``item_id`` and ``coverage``.

    Ties are broken by the smallest item ID. Documents with no :func:`leaks`, null or empty text,
    or a null ID get a null ``item_id`` and a coverage of 0.

    Long texts are not truncated, duplicate rows get identical results, and empty input produces
    empty output. Existing columns are preserved unless an output column has the same name.
    """
    top_leak = F.min(F.struct((-F.col("coverage")).alias("negated"), "item_id")).alias(
        "worst"
    )
    leak_summary = (
        leaks(docs, benchmark, config)
        .groupBy(DOC_KEY)
        .agg(F.count("*").alias("n"), top_leak)
    )

    def derive_columns(summary: Column) -> dict[str, Column]:
        return {
            "contaminated": summary.isNotNull(),
            "n_items": F.coalesce(summary["n"], F.lit(0)),
            "item_id": summary["worst"]["item_id"],
            "coverage": F.coalesce(-summary["worst"]["negated"], F.lit(0.0)),
        }

    return join_document_results(docs, leak_summary, derive_columns)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_MARKS, " ")
    tokens = tokenize(normalized, WORDS_WITHOUT_PUNCTUATION)
    return tokens.hashes(), tokens.offsets


def _prepare_benchmark_items(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return each distinct ``item`` with its ``words``, ``seeds`` and the word count ``needed`` for a leak."""

    def extract_features(texts: pa.Array) -> pa.Array:
        words, offsets = _hash_words(texts)
        seeds, starts = arrays.ngrams(words, offsets, config.min_tile_words)
        seeds_by_text = arrays.listed(seeds, np.searchsorted(starts, offsets))
        return arrays.records(words=arrays.listed(words, offsets), seeds=seeds_by_text)

    distinct_texts = benchmark.groupBy(sanitize_text().alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    features = apply_text_kernel(
        lambda: extract_features, "words array<long>, seeds array<long>"
    ).alias("found")
    min_covered_words = F.ceil(
        F.size("found.words").cast("long") * config.min_percent / 100
    ).cast("int")
    return (
        distinct_texts.select(F.unhex(F.md5("text")).alias("item"), "item_id", features)
        .select("item", "item_id", "found.*", min_covered_words.alias("needed"))
        .where(F.size("seeds") > 0)
    )


def _select_probe_seeds(items: DataFrame, width: int, store: Materializer) -> DataFrame:
    """Return each ``item``'s ``seed`` join keys and the number of words they must cover (``to_cover``).

    An item's most frequent common seeds are dropped as long as they cannot reach the leak threshold
    on their own. This avoids a join explosion when many items and documents share a preamble.
    """
    seeds = items.select("item", "needed", F.posexplode("seeds").alias("at", "seed"))
    seed_counts = seeds.groupBy("seed").agg(F.count("*").alias("n"))
    common_seeds = store(seed_counts.where(F.col("n") > _COMMON_SEED_ITEM_THRESHOLD))
    seeds_with_counts = seeds.join(common_seeds, "seed", "left").fillna(0, "n")
    sorted_seeds = F.sort_array(F.collect_list(F.struct("at", "seed", "n"))).alias(
        "seeds"
    )
    seeds_by_item = seeds_with_counts.groupBy("item", "needed").agg(sorted_seeds)

    def get_max_seed_count(position: Column) -> Column:
        covering_counts = (
            F.get("seeds", position - offset)["n"] for offset in range(width)
        )
        return F.array_max(F.array(*covering_counts))

    positions = F.sequence(F.lit(0), F.size("seeds") + width - 2)
    ranked = seeds_by_item.withColumn(
        "ranked", F.sort_array(F.transform(positions, get_max_seed_count), asc=False)
    )
    count_cutoff = F.element_at("ranked", F.col("needed"))
    to_cover = F.col("needed") - F.array_position("ranked", count_cutoff) + 1
    items_with_cutoff = ranked.select(
        "item", "seeds", count_cutoff.alias("limit"), to_cover.alias("to_cover")
    )
    probes = items_with_cutoff.select("item", "limit", "to_cover", F.inline("seeds"))
    return probes.where(F.col("n") <= F.col("limit")).select("seed", "item", "to_cover")


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    seeds = items.select(F.explode("seeds").alias("seed"))
    n_bits = min(
        1 << (_FILTER_BITS_PER_SEED * (seeds.count() + 1)).bit_length(),
        _MAX_FILTER_BITS,
    )
    probes = (
        F.shiftright("seed", shift).bitwiseAND(n_bits - 1) for shift in _FILTER_SHIFTS
    )
    bit_indices = seeds.select(F.explode(F.array(*probes)).alias("bit"))
    bits_by_word = bit_indices.groupBy(F.shiftright("bit", 6).alias("word"))
    bitmasks = bits_by_word.agg(
        F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("bits")
    ).toArrow()
    bloom = np.zeros(n_bits // 64, np.int64)
    bloom[bitmasks["word"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bloom


def _extract_candidate_excerpts(
    bloom: np.ndarray, width: int, texts: pa.Array
) -> pa.Array:
    words, offsets = _hash_words(texts)
    seeds, starts = arrays.ngrams(words, offsets, width)
    for shift in _FILTER_SHIFTS:
        bit_indices = (seeds.view(np.int64) >> shift) & (64 * len(bloom) - 1)
        is_set = (bloom[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1
        seeds, starts = seeds[is_set], starts[is_set]
    word_indices = np.flatnonzero(arrays.range_mask(starts, starts + width, len(words)))
    excerpt_offsets = np.searchsorted(word_indices, offsets)
    positions = word_indices - offsets[arrays.segment_ids(excerpt_offsets)]
    return arrays.records(
        words=arrays.listed(words[word_indices], excerpt_offsets),
        positions=arrays.listed(positions.astype(np.int32), excerpt_offsets),
        seeds=arrays.listed(seeds, np.searchsorted(starts, offsets)),
    )


def _match_tiles(width: int) -> Column:
    """Tile ``item_words`` against an excerpt's ``words``, mapping tiles back to document ``positions``."""

    def tile_pair(
        item_words: np.ndarray, words: np.ndarray, positions: np.ndarray
    ) -> list[Tile]:
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        padded_words = np.insert(words, gaps, 0)
        doc_positions = np.insert(positions, gaps, -1)
        tiles = greedy_tiles(
            item_words.view(np.uint64), padded_words.view(np.uint64), width
        )
        return [
            tile._replace(text_start=int(doc_positions[tile.text_start]))
            for tile in tiles
        ]

    @F.arrow_udf("array<struct<item_start: int, text_start: int, length: int>>")
    def tile_batch(
        items: pa.Array, excerpts: pa.Array, positions: pa.Array
    ) -> pa.Array:
        columns = (
            column.to_numpy(zero_copy_only=False)
            for column in (items, excerpts, positions)
        )
        tile_type = pa.struct([(name, pa.int32()) for name in Tile._fields])
        return pa.array(list(map(tile_pair, *columns)), pa.list_(tile_type))

    return tile_batch.asNondeterministic()("item_words", "words", "positions")
