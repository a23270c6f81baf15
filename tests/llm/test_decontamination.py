"""Test greedy string tiling against a brute-force search, using synthetic items and documents."""

from random import Random

import numpy as np
import pytest

from tests.llm.support import documents, generate_text, words
from tests.support.compare import assert_same_rows
from tillhouse.llm import arrays, decontamination
from tillhouse.llm.string_tiling import greedy_tiles


def brute_force_tiles(
    item: list, text: list, min_length: int
) -> list[tuple[int, int, int]]:
    item, text, tiles = list(item), list(text), []
    while True:
        match_lengths = {}
        for i in reversed(range(len(item))):
            for j in range(len(text)):
                if item[i] is not None and item[i] == text[j]:
                    match_lengths[i, j] = match_lengths.get((i + 1, j + 1), 0) + 1
        i, j = min(
            match_lengths,
            key=lambda start: (-match_lengths[start], start),
            default=(0, 0),
        )
        length = match_lengths.get((i, j), 0)
        if length < min_length:
            return tiles
        tiles.append((i, j, length))
        item[i : i + length] = text[j : j + length] = [None] * length


def benchmark(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def test_greedy_tiles_match_brute_force():
    rng = Random(1)
    for _ in range(1500):
        symbols, min_length = range(1, rng.randint(2, 4)), rng.randint(1, 4)
        item, text = (rng.choices(symbols, k=rng.randint(0, 30)) for _ in range(2))
        actual = greedy_tiles(
            arrays.mix_hash(np.array(item)), arrays.mix_hash(np.array(text)), min_length
        )
        assert actual == brute_force_tiles(item, text, min_length)


@pytest.mark.parametrize("filter_bits", [64, 2**28])
def test_finds_all_pairs_meeting_coverage_threshold(
    spark, without_broadcasts, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", filter_bits)
    rng, preamble = Random(2), words("preamble", 12)
    items = [preamble * (i % 2) + words(i, rng.randint(3, 30)) for i in range(30)]
    texts = []
    for i in range(60):
        item = rng.choice(items)
        boundaries = sorted({0, len(item), *rng.choices(range(len(item)), k=3)})
        segments = [
            item[start:stop] for start, stop in zip(boundaries, boundaries[1:])
        ] + [preamble]
        sampled = rng.choices(segments, k=4)
        texts.append(
            [
                word
                for segment in sampled
                for word in words(rng.random(), i % 3) + segment
            ]
        )

    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            tiles = brute_force_tiles(item, text, 5)
            if (coverage := sum(length for *_, length in tiles) / len(item)) >= 0.5:
                expected.append((doc_id, item_id, coverage, tiles))
    docs = documents(spark, enumerate(map(" ".join, texts)))
    leaks_df = decontamination.leaks(
        docs, benchmark(spark, enumerate(map(" ".join, items)))
    )
    assert len(expected) > 30
    assert_same_rows(leaks_df.drop("variant"), expected)


def test_flags_reordered_and_reformatted_items_but_not_repeated_fragments(spark):
    sentences = generate_text("item", 40).split(". ")
    texts = [
        f"{generate_text(1)} {generate_text('item', 40)}",
        " and so ".join(reversed(sentences)),
        "“" + ",\n".join(sentences).upper() + "”",
        " again ".join([sentences[0]] * 9),
        generate_text(2),
    ]
    benchmark_df = benchmark(
        spark,
        [
            (9, generate_text("item", 40)),
            (4, generate_text("item", 40)),
            (5, "too short"),
        ],
    )
    flagged_df = decontamination.flag_leaks(
        documents(spark, enumerate(texts)), benchmark_df
    )
    assert_same_rows(
        flagged_df.drop("text"),
        [(i, True, 1, 4, 1.0) for i in range(3)]
        + [(i, False, 0, None, 0.0) for i in (3, 4)],
    )
