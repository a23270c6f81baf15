"""Exact Jaccard similarity self-join over word shingles, for grouping near-duplicate documents.

1. Sketch each document and use the rarest parts of its sketches as join keys.
2. Collapse documents with identical shingle sets, so exact duplicates generate no pairs.
3. Assign sets that share keys to a candidate group (``crowd``), split into size-bounded *cells*.
   A group smaller than one cell is merged into the largest group that it shares a key with.
4. Join candidate groups on their keys. Each pair of cells, a *tile*, is verified by one task.
5. Each tile yields link counts and a spanning forest. Merge the forests into connected components.

Document pairs are never materialized as rows, and no task holds more than two cells. A large group
is first compared with one *leader* set to find a *core* whose sets need no pairwise comparison.
When only components are needed, the core contains all sets connected to the leader. When counting
links, it contains the sets close enough to the leader to guarantee a clique, so only the remaining
sets require a quadratic number of tiles.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.count_tables import (
    Block,
    PartitionLayout,
    resolve_key_counts,
    pack_into_blocks,
    look_up_counts,
)
from tillhouse.llm.documents import (
    DOC_KEY,
    select_keyed_text,
    apply_text_kernel,
    unique_column_name,
    variant,
    join_document_results,
)
from tillhouse.llm.parity_sketch import (
    Sketches,
    select_join_keys,
    build_shingle_sets,
    sketch,
)
from tillhouse.llm.scratch import Materializer, stored, workspace
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import union_by_name

_BLOCK_SCHEMA = (
    "n_keys long, keys binary, offsets binary, set_numbers binary, max_distances binary, "
    "docs array<struct<doc_id: long, variant: long, n_shingles: long, set_id: binary>>"
)
_MEMBER_SCHEMA = (
    "doc_id long, variant long, n_shingles long, set_id binary, keys array<long>"
)
_MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Link documents whose ``shingle_words``-grams reach ``min_percent`` Jaccard similarity."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "Shingles need a word, and the percentage must be from 1 to 100."
            )


@dataclass(frozen=True)
class TilingConfig:
    """Partitioning settings for the join. These do not affect results.

    A cell holds about ``cell_sets`` sets or ``cell_shingles`` shingles. A candidate group is
    considered large if it has more than ``large_crowd_cells`` cells.
    """

    cell_sets: int = 512
    cell_shingles: int = 2**19
    large_crowd_cells: int = 8
    layout: PartitionLayout = PartitionLayout(passes=1)


def link_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Add each document's ``n_shingles``, ``component_id`` and ``n_links``.

    ``component_id`` is the smallest id in the connected component. ``n_links`` counts the other
    directly linked documents, including exact duplicates. Duplicate rows count as one document.
    Null texts and texts without words have no links. Rows with a null id get null results.
    Shingles are compared by 64-bit hashes.

    Long texts are not truncated, duplicate rows get identical results, and empty input gives empty
    output. Other columns are preserved unless they share a name with an output column.
    """

    def build_columns(result: Column) -> dict[str, Column]:
        return {
            name: result[name] for name in ("n_shingles", "component_id", "n_links")
        }

    return join_document_results(
        docs,
        _find_duplicate_groups(docs, similarity, tiling, count_links=True),
        build_columns,
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Keep only the row with the smallest id in each component of :func:`link_groups`.

    Ties on id are broken by the lowest text hash. All rows with a null id are kept.
    """
    id_col, variant_col, row_number_col = (
        unique_column_name(docs, name) for name in ("_id", "_variant", "_copy")
    )
    duplicates = (
        _find_duplicate_groups(docs, similarity, tiling, count_links=False)
        .where("NOT is_first")
        .select(DOC_KEY)
    )
    join_key = {id_col: F.col("doc_id").cast("long"), variant_col: variant()}
    representatives = docs.withColumns(join_key).join(
        duplicates.toDF(*join_key).hint("shuffle_hash"), [*join_key], "left_anti"
    )
    scalar_columns = [
        F.col(f"`{name.replace('`', '``')}`")
        for name, dtype in docs.dtypes
        if "<" not in dtype
    ]
    tie_break = F.xxhash64(*(column.cast("string") for column in scalar_columns))
    row_number = F.row_number().over(Window.partitionBy(*join_key).orderBy(tie_break))
    ranked = representatives.withColumn(row_number_col, row_number)
    return ranked.where((F.col(row_number_col) == 1) | F.col(id_col).isNull()).drop(
        row_number_col, *join_key
    )


def _find_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig,
    tiling: TilingConfig,
    count_links: bool,
) -> DataFrame:
    texts = select_keyed_text(docs)
    with workspace(docs.sparkSession, "near-copies") as store:
        members = _build_set_members(texts, similarity, tiling.layout, store)
        has_keys = F.size("keys") > 0
        sets = store(
            members.where(has_keys)
            .groupBy("set_id", "n_shingles")
            .agg(
                F.min(F.struct(*DOC_KEY)).alias("first"),
                F.count("*").alias("copies"),
                F.first("keys").alias("keys"),
            )
        )
        candidate_groups = store(
            _merge_small_groups(
                store(_assign_candidate_groups(sets, store)), tiling, store
            )
        )
        cells, forests = _assign_cells(candidate_groups, tiling, store), []
        large_groups = cells.where(F.col("n_cells") > tiling.large_crowd_cells)
        if not large_groups.isEmpty():
            cells_with_leaders = _replicate_leaders(
                _with_shingles(large_groups, texts, similarity)
            )
            find_cores = (
                partial(_find_clique_links, store=store)
                if count_links
                else _verify_candidates
            )
            forests.append(store(find_cores(cells_with_leaders, similarity)))
            cells = _assign_cells(
                store(_split_core_groups(cells, forests[0])), tiling, store
            )
        tiled = _with_shingles(cells, texts, similarity).join(
            store(_partners(cells, store)), "crowd"
        )
        forests.append(store(_verify_candidates(tiled, similarity)))
        components = store(_assign_components(sets, union_by_name(forests), store))

        first_doc = F.coalesce("first", F.struct(*DOC_KEY))
        groups = members.join(components, "set_id", "left").select(
            *DOC_KEY,
            "n_shingles",
            first_doc["doc_id"].alias("component_id"),
            (first_doc == F.struct(*DOC_KEY)).alias("is_first"),
            *[F.coalesce("n_links", F.lit(0)).alias("n_links")] * count_links,
        )
        return stored(groups, "near-copy-groups")


def _build_set_members(
    texts: DataFrame,
    similarity: SimilarityConfig,
    layout: PartitionLayout,
    keep: Materializer,
) -> DataFrame:
    """Return one row per document with the size, 128-bit id and join keys of its shingle set."""
    with workspace(texts.sparkSession, "sketches") as store:
        blocks = store(
            pack_into_blocks(
                texts, partial(_sketch_block, similarity), _BLOCK_SCHEMA, layout
            )
        )
        n_keys = blocks.agg(F.sum("n_keys")).first()[0] or 0
        counts = look_up_counts(
            blocks.select("block", "keys"), _get_block_keys, n_keys, store, layout
        )
        cogrouped = blocks.groupBy("block").cogroup(counts.groupBy("block"))
        return keep(
            cogrouped.applyInArrow(_select_join_keys, _MEMBER_SCHEMA).dropDuplicates(
                DOC_KEY
            )
        )


def _sketch_block(similarity: SimilarityConfig, docs: Block) -> dict[str, pa.Array]:
    shingles, offsets = build_shingle_sets(docs["text"], similarity.shingle_words)
    sketches = sketch(shingles, offsets, similarity.min_percent)
    doc_metadata = arrays.records(
        doc_id=docs["doc_id"],
        variant=docs["variant"],
        n_shingles=np.diff(offsets),
        set_id=pa.array(map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1]))),
    )
    return {
        "n_keys": pa.array([len(sketches.keys)]),
        **{name: arrays.packed(values) for name, values in sketches._asdict().items()},
        "docs": arrays.listed(doc_metadata, np.array([0, len(doc_metadata)])),
    }


def _get_block_keys(block: Block) -> np.ndarray:
    return arrays.unpack_column(block["keys"], np.uint64)[0]


def _select_join_keys(block: pa.Table, answers: pa.Table) -> pa.Table:
    sketch_fields = (
        arrays.unpack_column(block[name], np.int64)[0] for name in Sketches._fields[1:]
    )
    sketches = Sketches(_get_block_keys(block), *sketch_fields)
    docs = pa.Table.from_struct_array(block["docs"][0].values)
    keys = select_join_keys(
        sketches, resolve_key_counts(sketches.keys, answers), len(docs)
    )
    return docs.append_column("keys", keys)


def _assign_candidate_groups(sets: DataFrame, store: Materializer) -> DataFrame:
    """Return the sets that share a join key, with their shared keys and candidate group.

    The group id, ``crowd``, is the smallest document id that has any of those keys.
    """
    set_keys = sets.select("set_id", "first.doc_id", F.explode("keys").alias("key"))
    key_stats = set_keys.groupBy("key").agg(
        F.min("doc_id").alias("crowd"), F.count("*").alias("n")
    )
    matched = set_keys.join(store(key_stats.where(F.col("n") > 1)), "key").groupBy(
        "set_id"
    )
    groups = matched.agg(
        F.min("crowd").alias("crowd"), F.collect_list("key").alias("keys")
    )
    return sets.drop("keys").join(groups, "set_id").withColumn("is_core", F.lit(False))


def _merge_small_groups(
    sets: DataFrame, tiling: TilingConfig, store: Materializer
) -> DataFrame:
    """Merge each group smaller than one cell into the largest group that shares a key with it.

    A cluster of near-duplicates produces more of these small groups as it grows. Without merging,
    each would become a separate cell to which every set in the cluster is shuffled.
    """
    group_sizes = store(
        sets.groupBy("crowd").agg(F.sum(_cell_load_fraction(tiling)).alias("room"))
    )
    group_keys = sets.select("crowd", F.explode("keys").alias("key")).distinct()
    group_keys = store(group_keys.join(group_sizes, "crowd"))
    largest_by_key = store(
        group_keys.groupBy("key").agg(F.max(F.struct("room", "crowd")).alias("host"))
    )
    merge_candidates = group_keys.where(F.col("room") < 1).join(largest_by_key, "key")
    merge_targets = store(
        merge_candidates.groupBy("crowd").agg(F.max("host")["crowd"].alias("host"))
    )
    merged = sets.join(merge_targets, "crowd", "left").withColumn(
        "crowd", F.coalesce("host", "crowd")
    )
    return merged.drop("host")


def _cell_load_fraction(tiling: TilingConfig) -> Column:
    """Return the fraction of a cell's capacity that a set uses."""
    return F.greatest(
        F.col("n_shingles") / tiling.cell_shingles, F.lit(1 / tiling.cell_sets)
    )


def _assign_cells(
    sets: DataFrame, tiling: TilingConfig, store: Materializer
) -> DataFrame:
    """Add each set's ``cell`` and its group's ``n_cells`` and ``leader`` (most shared keys)."""
    load_fraction = _cell_load_fraction(tiling)
    leader = F.max(F.struct(F.size("keys"), "set_id"))["set_id"].alias("leader")
    group_stats = store(
        sets.groupBy("crowd").agg(F.ceil(F.sum(load_fraction)).alias("n_cells"), leader)
    )
    cell_id = F.xxhash64("crowd", F.pmod(F.xxhash64("set_id"), F.col("n_cells")))
    return store(sets.join(group_stats, "crowd").withColumn("cell", cell_id))


def _explode_cell_ids(group_col: str) -> Column:
    cell_indices = F.sequence(F.lit(0), F.col("n_cells") - 1)
    return F.explode(
        F.transform(cell_indices, lambda index: F.xxhash64(group_col, index))
    )


def _replicate_leaders(shingled: DataFrame) -> DataFrame:
    """Replicate each leader to every cell of its group, and make each cell its own ``partner``."""
    is_leader = F.col("set_id") == F.col("leader")
    leader_replicas = shingled.where(is_leader).withColumn(
        "cell", _explode_cell_ids("crowd")
    )
    return (
        shingled.where(~is_leader)
        .unionByName(leader_replicas)
        .withColumn("partner", F.col("cell"))
    )


def _find_clique_links(
    hosted: DataFrame, similarity: SimilarityConfig, store: Materializer
) -> DataFrame:
    """Return links among sets close to their leader, in the schema of :func:`_verify_candidates`.

    The intersection of two sets is at least the leader's size minus the shingles each is missing,
    and their union is at most the leader's size plus the shingles each adds. They are therefore
    guaranteed to be linked if each uses at most half of the allowed difference.
    """
    min_percent = similarity.min_percent

    def filter_close_sets(cell: pa.Table) -> pa.Table:
        shingles, offsets = arrays.unpack_column(cell["shingles"], np.uint64)
        is_leader = pc.equal(cell["set_id"], cell["leader"])
        leader_shingles, _ = arrays.unpack_column(
            cell["shingles"].filter(is_leader), np.uint64
        )
        n_common = arrays.segment_sums(np.isin(shingles, leader_shingles), offsets)
        n_missing = len(leader_shingles) - n_common
        n_added = np.diff(offsets) - n_common
        is_close = 2 * (100 * n_missing + min_percent * n_added) <= (
            100 - min_percent
        ) * len(leader_shingles)
        return cell.select(["set_id", "leader", "copies"]).filter(is_close)

    cells = hosted.select("cell", "set_id", "leader", "copies", "shingles").groupBy(
        "cell"
    )
    close_sets = cells.applyInArrow(
        filter_close_sets, "set_id binary, leader binary, copies long"
    )
    close_sets = store(close_sets.distinct().withColumnRenamed("leader", "root"))
    totals = store(close_sets.groupBy("root").agg(F.sum("copies").alias("total")))
    n_linked = (F.col("total") - F.col("copies")).alias("n_linked")
    return close_sets.join(totals, "root").select("set_id", "root", n_linked)


def _split_core_groups(cells: DataFrame, links: DataFrame) -> DataFrame:
    """Move the sets whose ``root`` is their leader into a separate *core* group."""
    core_sets = links.select(
        "set_id", F.col("root").alias("leader"), F.lit(True).alias("is_core")
    )
    return (
        cells.drop("is_core")
        .join(core_sets.distinct(), ["set_id", "leader"], "left")
        .fillna({"is_core": False})
        .withColumn("crowd", F.xxhash64("crowd", "is_core"))
        .drop("cell", "n_cells", "leader")
    )


def _partners(cells: DataFrame, store: Materializer) -> DataFrame:
    """Pair each candidate group with every cell of the groups that share a key with it.

    Core groups are not paired with their own cells.
    """
    group_keys = cells.select(
        "crowd", "is_core", "n_cells", F.explode("keys").alias("key")
    )
    group_keys = store(group_keys.distinct())
    other_groups = group_keys.select("key", "n_cells", F.col("crowd").alias("other"))
    pairs = group_keys.drop("n_cells").join(other_groups, "key").drop("key").distinct()
    pairs_to_verify = pairs.where(
        ~F.col("is_core") | (F.col("crowd") != F.col("other"))
    )
    return pairs_to_verify.select("crowd", _explode_cell_ids("other").alias("partner"))


def _with_shingles(
    cells: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def compute_shingles(batch: pa.Array) -> pa.Array:
        return arrays.packed(*build_shingle_sets(batch, similarity.shingle_words))

    representatives = (
        cells.select("*", "first.*").drop("first", "keys").hint("shuffle_hash")
    )
    representative_texts = texts.join(representatives, DOC_KEY).dropDuplicates(DOC_KEY)
    return representative_texts.withColumn(
        "shingles", apply_text_kernel(lambda: compute_shingles, "binary")
    )


def _verify_candidates(tiled: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compare each set with the sets in its ``partner`` cell.

    Each set with a match gets a ``root`` it is connected to and a document count, ``n_linked``.
    """

    def verify(tile: pa.Table) -> pa.Table:
        sorted_tile = tile.sort_by([("leads", "descending"), ("set_id", "ascending")])
        return _verify_tile(sorted_tile, similarity.min_percent)

    tiles = tiled.select(
        *["cell", "partner", "set_id", "copies", "shingles"],
        (F.col("set_id") == F.col("leader")).alias("leads"),
        F.least("cell", "partner").alias("low"),
        F.greatest("cell", "partner").alias("high"),
    ).groupBy("low", "high")
    return tiles.applyInArrow(verify, "set_id binary, root binary, n_linked long")


def _verify_tile(tile: pa.Table, min_percent: int) -> pa.Table:
    shingles, offsets = arrays.unpack_column(tile["shingles"], np.uint64)
    sizes = np.diff(offsets)
    intersection_sizes = _compute_intersection_sizes(shingles, offsets)
    adjacency = 100 * intersection_sizes >= min_percent * (
        sizes[:, None] + sizes - intersection_sizes
    )
    adjacency &= tile["partner"].to_numpy()[:, None] == tile["cell"].to_numpy()
    np.fill_diagonal(adjacency, False)

    roots = np.arange(len(sizes))
    while not np.array_equal(
        roots, min_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)
    ):
        roots = min_roots[min_roots]
    n_linked = adjacency @ tile["copies"].to_numpy()
    set_ids = tile["set_id"]
    links = pa.table(
        {"set_id": set_ids, "root": set_ids.take(roots), "n_linked": n_linked}
    )
    return links.filter(n_linked > 0)


def _compute_intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are valid."""
    n_sets = len(offsets) - 1
    order = np.argsort(shingles)
    _, counts = arrays.distinct(shingles)
    rows = arrays.segment_ids(offsets)[order][np.repeat(counts > 1, counts)]
    column_offsets = arrays.lengths_to_offsets(counts[counts > 1])
    intersection_sizes = np.zeros((n_sets, n_sets), np.int64)
    for start in range(0, len(column_offsets) - 1, _MATRIX_COLUMNS):
        bounds = column_offsets[start : start + _MATRIX_COLUMNS + 1]
        incidence = np.zeros((n_sets, len(bounds) - 1), np.float32)
        incidence[rows[bounds[0] : bounds[-1]], arrays.segment_ids(bounds)] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return intersection_sizes


def _assign_components(
    sets: DataFrame, links: DataFrame, store: Materializer
) -> DataFrame:
    """Return each set with its component's ``first`` document and its per-document ``n_links``."""
    roots = F.collect_set("root").alias("roots")
    n_linked = F.sum("n_linked").alias("n_linked")
    with_roots = sets.drop("keys").join(
        links.groupBy("set_id").agg(roots, n_linked), "set_id", "left"
    )
    with_roots = store(
        with_roots.withColumn("node", F.coalesce(F.array_min("roots"), "set_id"))
    )
    # Only sets with multiple roots connect separate trees, so few edges are left to iterate on.
    edges = with_roots.select(F.col("node").alias("a"), F.explode("roots").alias("b"))
    components = connected_components(edges.where(F.col("a") != F.col("b")))
    assignments = store(
        with_roots.join(components, "node", "left").select(
            "set_id",
            "first",
            F.coalesce("component", "node").alias("component"),
            (F.coalesce("n_linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    first_docs = store(
        assignments.groupBy("component").agg(F.min("first").alias("first"))
    )
    return assignments.drop("first").join(first_docs, "component").drop("component")
