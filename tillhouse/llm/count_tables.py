"""Corpus-wide counts of hashed keys, stored in hash-partitioned tables.

A corpus has several keys per word, too many to store one per row. Instead, documents are packed
into *blocks* and the hash range is split into *shards*. Each row is a sorted *run*: the distinct
keys of one block in one shard, with their counts. Runs are aggregated by shard to build the count
table, joined to that table by shard to look up the totals, and then regrouped by block.

Keys are pre-aggregated within each block, but a hot key present in every block still sends one run
per block to its shard. Above a block-count threshold, blocks are therefore salted into *lanes*, each
of which merges its runs before the lookup. This caps the runs per task at the blocks per lane.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    distinct,
    lengths_to_offsets,
    packed,
    segment_sums,
    unpack_column,
)
from tillhouse.llm.scratch import Materializer
from tillhouse.llm.tokens import chunk_texts
from tillhouse.operators.joins import union_by_name

Block = pa.RecordBatch | pa.Table
KeyExtractor = Callable[[Block], np.ndarray]

# Nearly all counts fit in one byte. The rest are marked with the sentinel 255 and stored separately.
_COUNTS_SCHEMA = "counts binary, large_counts binary"
_LARGE_COUNT_THRESHOLD = 255

_SHARD_KEY = ["shard"]
_LANE_KEY = ["shard", "lane"]


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning settings. These do not affect the results.

    A task processes either one block with ``block_bytes`` of text, or one shard with about
    ``keys_per_shard`` keys from at most roughly ``blocks_per_lane`` blocks. Shards are shuffled in
    ``passes`` rounds so that only a subset of the keys is on disk at a time.
    """

    block_bytes: int = 2**22
    keys_per_shard: int = 2**21
    passes: int = 3
    blocks_per_lane: int = 2**19


def pack_into_blocks(
    docs: DataFrame,
    pack_fn: Callable[[Block], Mapping[str, pa.Array]],
    schema: str,
    layout: PartitionLayout,
) -> DataFrame:
    """Pack every few megabytes of ``text`` into one row with ``pack_fn`` and assign a ``block`` ID.

    Materialize the result before use, because a task retry may produce different block boundaries.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"], layout.block_bytes):
                yield pa.record_batch(dict(pack_fn(batch[chunk])))

    return docs.mapInArrow(pack_batches, schema).withColumn(
        "block", F.monotonically_increasing_id()
    )


def look_up_counts(
    blocks: DataFrame,
    extract_keys: KeyExtractor,
    n_keys: int,
    store: Materializer,
    layout: PartitionLayout,
    corpus: DataFrame | None = None,
) -> DataFrame:
    """Look up how often each block's keys occur in the ``corpus`` blocks (default: all ``blocks``).

    ``n_keys`` is the approximate number of keys across both inputs. Group the result by ``block``
    and decode it with :func:`resolve_key_counts`.
    """
    n_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards_per_pass = max(
        math.ceil(n_keys / layout.keys_per_shard / layout.passes), n_partitions
    )
    n_blocks = max(df.count() for df in (blocks, corpus) if df is not None)
    n_lanes = math.ceil(n_blocks / layout.blocks_per_lane)
    # In a self-lookup every key occurs at least once, so the count table can omit singletons.
    default_count = 1 if corpus is None else 0

    def run_pass(pass_index: int) -> DataFrame:
        shards = range(pass_index * shards_per_pass, (pass_index + 1) * shards_per_pass)
        query_runs = corpus_runs = _build_sorted_runs(
            blocks, extract_keys, shards, shards_per_pass * layout.passes
        )
        if corpus is not None:
            corpus_runs = _build_sorted_runs(
                corpus, extract_keys, shards, shards_per_pass * layout.passes
            )
        if n_lanes > 1:
            return _join_counts_by_lane(query_runs, corpus_runs, default_count, n_lanes)
        return _join_counts(
            query_runs,
            _build_count_table(corpus_runs, _SHARD_KEY, default_count),
            _SHARD_KEY,
            default_count,
            ["block"],
        )

    return union_by_name(
        [store(run_pass(pass_index)) for pass_index in range(layout.passes)]
    )


def resolve_key_counts(keys: np.ndarray, lookup_rows: pa.Table) -> np.ndarray:
    """Return the count for each key in a block, given that block's rows from :func:`look_up_counts`."""
    return _unpack_counts(lookup_rows.sort_by("shard"))[
        np.unique(keys, return_inverse=True)[1]
    ]


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    is_large = counts >= _LARGE_COUNT_THRESHOLD
    return {
        "counts": packed(
            np.minimum(counts, _LARGE_COUNT_THRESHOLD).astype(np.uint8), offsets
        ),
        "large_counts": packed(
            counts[is_large], lengths_to_offsets(segment_sums(is_large, offsets))
        ),
    }


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    counts = unpack_column(rows["counts"], np.uint8)[0].astype(np.int64)
    counts[counts == _LARGE_COUNT_THRESHOLD] = unpack_column(
        rows["large_counts"], np.int64
    )[0]
    return counts


def _assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    shift = np.uint64(32)
    return ((keys >> shift) * np.uint64(n_shards) >> shift).astype(np.int32)


def _build_sorted_runs(
    blocks: DataFrame, extract_keys: KeyExtractor, shards: range, n_shards: int
) -> DataFrame:
    def build_block_runs(block: pa.RecordBatch) -> pa.RecordBatch:
        keys = extract_keys(block)
        shard_ids = _assign_shards(keys, n_shards)
        keys, counts = distinct(
            keys[(shard_ids >= shards.start) & (shard_ids < shards.stop)]
        )
        nonempty_shards, starts = np.unique(
            _assign_shards(keys, n_shards), return_index=True
        )
        offsets = np.append(starts, len(keys))
        return pa.record_batch(
            {
                "shard": nonempty_shards,
                "block": np.full(len(nonempty_shards), block["block"][0].as_py()),
                "keys": packed(keys, offsets),
                **_pack_counts(counts, offsets),
            }
        )

    def explode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield build_block_runs(batch.slice(row_index, 1))

    return blocks.mapInArrow(
        explode_blocks, f"shard int, block long, keys binary, {_COUNTS_SCHEMA}"
    )


def _build_count_table(
    runs: DataFrame, group_cols: list[str], default_count: int = 0
) -> DataFrame:
    """Merge each group of runs into one, keeping keys whose total exceeds ``default_count``."""

    def sum_counts(group: pa.Table) -> pa.Table:
        keys, key_indices = np.unique(
            unpack_column(group["keys"], np.uint64)[0], return_inverse=True
        )
        totals = np.bincount(key_indices, _unpack_counts(group)).astype(np.int64)
        keep_mask = totals > default_count
        counts = _pack_counts(totals[keep_mask], np.array([0, keep_mask.sum()]))
        group_values = {name: group[name][:1] for name in group_cols}
        return pa.table({**group_values, "keys": packed(keys[keep_mask]), **counts})

    return runs.groupBy(group_cols).applyInArrow(
        sum_counts, _schema_with_counts(runs, [*group_cols, "keys"])
    )


def _join_counts(
    runs: DataFrame,
    count_table: DataFrame,
    join_cols: list[str],
    default_count: int,
    keep_cols: list[str],
) -> DataFrame:
    """Return each run's ``join_cols`` and ``keep_cols`` with its key counts from ``count_table``."""

    def join_group(query_runs: pa.Table, count_rows: pa.Table) -> pa.Table:
        keys, offsets = unpack_column(query_runs["keys"], np.uint64)
        table_keys, _ = unpack_column(count_rows["keys"], np.uint64)
        indices = np.searchsorted(table_keys, keys)
        is_match = np.append(table_keys, np.uint64(0))[indices] == keys
        totals = np.append(_unpack_counts(count_rows), default_count)
        counts = _pack_counts(
            np.where(is_match, totals[indices], default_count), offsets
        )
        return pa.table(
            {name: query_runs[name] for name in join_cols + keep_cols} | counts
        )

    cogrouped = runs.groupBy(join_cols).cogroup(count_table.groupBy(join_cols))
    return cogrouped.applyInArrow(
        join_group, _schema_with_counts(runs, join_cols + keep_cols)
    )


def _join_counts_by_lane(
    query_runs: DataFrame, corpus_runs: DataFrame, default_count: int, n_lanes: int
) -> DataFrame:
    """Salt runs into lanes and join each lane to the subset of the count table it needs."""
    lane = F.pmod(F.xxhash64("block"), F.lit(n_lanes))
    query_runs = query_runs.withColumn("lane", lane)
    corpus_runs = corpus_runs.withColumn("lane", lane)
    count_table = _build_count_table(
        _build_count_table(corpus_runs, _LANE_KEY), _SHARD_KEY, default_count
    )
    lane_counts = _join_counts(
        _build_count_table(query_runs, _LANE_KEY),
        count_table,
        _SHARD_KEY,
        default_count,
        ["lane", "keys"],
    )
    return _join_counts(
        query_runs, lane_counts, _LANE_KEY, default_count, ["block"]
    ).drop("lane")


def _schema_with_counts(runs: DataFrame, columns: list[str]) -> str:
    dtypes = dict(runs.dtypes)
    return ", ".join([*(f"{name} {dtypes[name]}" for name in columns), _COUNTS_SCHEMA])
