"""Test the similarity join against a brute-force all-pairs comparison, using synthetic text."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, generate_text, split_words, words
from tests.support.compare import assert_same_rows
from tillhouse.llm import arrays, jaccard_join
from tillhouse.llm.count_tables import PartitionLayout
from tillhouse.llm.jaccard_join import (
    SimilarityConfig,
    TilingConfig,
    drop_near_duplicates,
    link_groups,
)
from tillhouse.llm.parity_sketch import select_join_keys, build_shingle_sets, sketch

SMALL_CELL_TILING = TilingConfig(
    cell_sets=6,
    large_crowd_cells=1,
    layout=PartitionLayout(block_bytes=3000, keys_per_shard=200, passes=2),
)


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = split_words(text)
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, 1))
        if tokens
    }


def meets_jaccard_threshold(left: set, right: set, min_percent: int) -> bool:
    return bool(left) and 100 * len(left & right) >= min_percent * len(left | right)


def brute_force_components(
    rows: list[tuple], similarity: SimilarityConfig
) -> list[tuple]:
    sets = {doc_id: shingles(text, similarity.shingle_words) for doc_id, text in rows}
    neighbors = {
        a: [
            b
            for b in sets
            if a != b
            and meets_jaccard_threshold(sets[a], sets[b], similarity.min_percent)
        ]
        for a in sets
    }
    component_ids = {}
    for start in sorted(sets):
        stack = [start]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = start
                stack += neighbors[doc_id]
    return [
        (doc_id, len(sets[doc_id]), component_ids[doc_id], len(neighbors[doc_id]))
        for doc_id in sets
    ]


def make_near_duplicate_rows() -> list[tuple]:
    """Build edited, truncated and exact copies near band boundaries, a chain, and boilerplate."""
    rng = Random(1)
    texts = [None, "", " ", "A b", "a  B", "É", "é"]
    for length in (5, 8, 9, 20, 36, 38, 70, 133, 140, 300):
        original = words(length, length)
        for _ in range(40 if length == 140 else 7):
            copy = original[: length - rng.randint(0, length // 4)]
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = str(rng.random())
            texts += [" ".join(copy)] * rng.choice((1, 1, 3))
    chain = words("chain", 400)
    texts += [" ".join(chain[i : i + 100]) for i in range(0, 300, 8)]
    texts += [
        f"{generate_text('boilerplate')} {generate_text(n, n)}" for n in range(1, 40)
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    "similarity, tiling",
    [
        (SimilarityConfig(), TilingConfig()),
        (SimilarityConfig(), SMALL_CELL_TILING),
        (SimilarityConfig(2, 35), SMALL_CELL_TILING),
    ],
)
def test_components_and_link_counts_match_brute_force(
    spark, without_broadcasts, similarity, tiling
):
    rows = make_near_duplicate_rows()
    groups_df = link_groups(documents(spark, rows), similarity, tiling).drop("text")
    assert_same_rows(groups_df, brute_force_components(rows, similarity))


def test_keeps_one_row_per_component(spark):
    rows = make_near_duplicate_rows()
    component_ids = {
        component
        for _, _, component, _ in brute_force_components(rows, SimilarityConfig())
    }
    same_id_rows = [
        (900, generate_text("tie")),
        (900, generate_text("tie")),
        (900, generate_text("tie") + " more"),
    ]
    null_id_rows = [(None, generate_text("tie"))] * 2
    deduped_df = drop_near_duplicates(
        documents(spark, rows + same_id_rows + null_id_rows), tiling=SMALL_CELL_TILING
    )
    assert deduped_df.columns == ["doc_id", "text"]
    assert_same_rows(
        deduped_df.select("doc_id"),
        [(doc_id,) for doc_id in [*component_ids, 900, None, None]],
    )


@pytest.fixture
def pairings(monkeypatch) -> list[int]:
    """Record the number of (candidate group, cell) pairs generated by each join."""
    original_partners = jaccard_join._partners
    counts = []

    def partners_spy(*args):
        counts.append((pairs_df := original_partners(*args)).count())
        return pairs_df

    monkeypatch.setattr(jaccard_join, "_partners", partners_spy)
    return counts


def test_deduplicates_large_cluster_without_pairing_cells(spark, pairings):
    docs = documents(
        spark, [(i, f"{generate_text('original', 100)} {i}") for i in range(300)]
    )
    assert [
        row.doc_id
        for row in drop_near_duplicates(docs, tiling=SMALL_CELL_TILING).collect()
    ] == [0]
    assert pairings == [0]


def test_counts_links_in_dense_cluster_without_pairing_cells(spark, pairings):
    docs = documents(
        spark, [(i, f"{generate_text('original', 100)} {i % 280}") for i in range(300)]
    )
    groups_df = link_groups(docs, tiling=SMALL_CELL_TILING).select(
        "component_id", "n_links"
    )
    assert_same_rows(groups_df, [(0, 299)] * 300)
    assert pairings == [0]


def test_subgroups_of_sparse_cluster_share_cells(spark, pairings):
    rng, rows = Random(2), []
    for doc_id in range(400):
        copy = words("original", 150)
        for _ in range(rng.randint(1, 6)):
            copy[rng.randrange(len(copy))] = rng.choice(["the", "of", "and"])
        rows.append((doc_id, " ".join(copy)))
    groups_df = link_groups(documents(spark, rows)).drop("text")
    assert_same_rows(groups_df, brute_force_components(rows, SimilarityConfig()))
    assert pairings[0] <= 9


def test_link_counts_match_brute_force_across_similarity_levels(spark):
    original = words("original", 104)
    edits = [
        (n_removed, n_added)
        for n_removed in range(0, 24, 2)
        for n_added in range(0, 30, 3)
    ]
    texts = [
        " ".join(original[n_removed:] + words((n_removed, n_added), n_added))
        for n_removed, n_added in edits
    ]
    rows = list(enumerate(texts + texts[::7]))
    groups_df = link_groups(documents(spark, rows), tiling=SMALL_CELL_TILING).drop(
        "text"
    )
    assert_same_rows(groups_df, brute_force_components(rows, SimilarityConfig()))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sets(st.integers(0, 40)), min_size=2, max_size=6), st.integers(20, 100)
)
def test_similar_sets_always_share_a_join_key(subsets, min_percent):
    sets = [set(range(41)) - subset for subset in subsets] + subsets
    texts = pa.array([" ".join(map(str, members)) for members in sets])
    sketches = sketch(*build_shingle_sets(texts, 1), min_percent)
    keys = select_join_keys(
        sketches, arrays.count_occurrences(sketches.keys), len(sets)
    ).to_pylist()
    for a, b in zip(*np.triu_indices(len(sets), 1)):
        assert set(keys[a]) & set(keys[b]) or not meets_jaccard_threshold(
            sets[a], sets[b], min_percent
        )


@pytest.mark.parametrize(
    "texts",
    [
        [
            f"{generate_text('boilerplate', 50)} {generate_text(seed, 150)}"
            for seed in range(200)
        ],
        [generate_text(seed, 6 + seed % 15) for seed in range(3000)],
    ],
    ids=["shared boilerplate", "short texts"],
)
def test_unrelated_texts_get_no_join_keys(texts):
    sketches = sketch(*build_shingle_sets(pa.array(texts), 5), 80)
    assert (
        len(
            select_join_keys(
                sketches, arrays.count_occurrences(sketches.keys), len(texts)
            ).flatten()
        )
        == 0
    )
