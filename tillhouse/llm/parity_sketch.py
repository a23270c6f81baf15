"""Shingle sets and parity sketches for pruning dissimilar pairs from a similarity join.

A sketch is an array of 64-bit parts. Each shingle's hash selects one part and is XORed into it.
Shingles shared by two sets cancel out, so the Hamming distance between their sketches, counted in
parts, is at most the size of their symmetric difference. If that is at most d, then by the
pigeonhole principle their first d + 1 parts, under any common ordering of values, must overlap.

Only sketches of equal length can be compared. A pair is matched in the size band of its smaller
set, where band b covers sizes in (2**(b - 1), 2**b]. Each set has a sketch for every band that
could contain it or a smaller similar set.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillhouse.llm import arrays
from tillhouse.llm.tokens import tokenize

# Having more than d + 1 parts lets a set skip its most frequent ones: empty parts and boilerplate.
_PARTS_PER_DIFFERENCE = 1.5
# Extra parts make it unlikely that even a short text's shingles fill fewer than d + 1 parts.
_EXTRA_PARTS = 16


class Sketches(NamedTuple):
    """A batch of sketches, with each part hashed together with its band and position into a key."""

    keys: np.ndarray
    offsets: np.ndarray
    set_numbers: np.ndarray
    max_distances: np.ndarray


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, and their offsets.

    A shingle is ``width`` consecutive words with A-Z lowercased, or all words if there are fewer.
    """
    words = tokenize(texts, fold_case=True)
    hashes = words.hashes()
    lengths = np.diff(words.offsets)
    shingles, starts = arrays.ngrams(hashes, words.offsets, width)
    sets = np.split(shingles, np.searchsorted(starts, words.offsets[1:-1]))
    for text_index in np.flatnonzero((lengths > 0) & (lengths < width)):
        word_hashes = hashes[words.offsets[text_index] : words.offsets[text_index + 1]]
        sets[text_index], _ = arrays.ngrams(
            word_hashes, np.array([0, len(word_hashes)]), len(word_hashes)
        )
    offsets = arrays.lengths_to_offsets([len(text_shingles) for text_shingles in sets])
    sorted_shingles = np.concatenate([np.sort(text_shingles) for text_shingles in sets])
    is_new = (sorted_shingles != np.roll(sorted_shingles, 1)) | (
        arrays.segment_positions(offsets) == 0
    )
    return sorted_shingles[is_new], arrays.lengths_to_offsets(
        arrays.segment_sums(is_new, offsets)
    )


def sketch(shingles: np.ndarray, offsets: np.ndarray, min_percent: int) -> Sketches:
    """Build sketches of all non-empty sets for a minimum Jaccard similarity of ``min_percent``."""

    def max_difference(smaller_size: np.ndarray) -> np.ndarray:
        return (100 - min_percent) * smaller_size // min_percent

    def get_band(size: np.ndarray) -> np.ndarray:
        return np.searchsorted(1 << np.arange(62), size)

    all_sizes = np.diff(offsets)
    min_bands = get_band(-(-all_sizes * min_percent // 100))
    max_bands = get_band(all_sizes)
    sketch_offsets = arrays.lengths_to_offsets(
        np.where(all_sizes > 0, max_bands - min_bands + 1, 0)
    )
    set_numbers = arrays.segment_ids(sketch_offsets)
    bands = min_bands[set_numbers] + arrays.segment_positions(sketch_offsets)
    sizes = all_sizes[set_numbers]
    n_parts = (max_difference(1 << bands) * _PARTS_PER_DIFFERENCE).astype(
        np.int64
    ) + _EXTRA_PARTS
    part_offsets = arrays.lengths_to_offsets(n_parts)

    positions_in_set = arrays.segment_positions(arrays.lengths_to_offsets(sizes))
    values = shingles[np.repeat(offsets[set_numbers], sizes) + positions_in_set]
    part_indices = (values >> np.uint64(33)).astype(np.int64) * np.repeat(
        n_parts, sizes
    ) >> 31
    parts = np.zeros(part_offsets[-1], np.uint64)
    np.bitwise_xor.at(
        parts,
        np.repeat(part_offsets[:-1], sizes) + part_indices,
        arrays.mix_hash(values),
    )
    keys = parts + arrays.mix_hash(
        arrays.segment_positions(part_offsets) * 64 + np.repeat(bands, n_parts)
    )
    return Sketches(
        keys, part_offsets, set_numbers, max_difference(np.minimum(sizes, 1 << bands))
    )


def select_join_keys(sketches: Sketches, counts: np.ndarray, n_sets: int) -> pa.Array:
    """Select join keys for each set such that any two similar sets share at least one.

    ``counts`` is the number of sketches in the corpus that contain each key. Each sketch
    contributes its d + 1 rarest keys (prefix filtering), minus any that occur in no other sketch.
    A text unlike all others ends up with no keys.
    """
    sketch_ids = arrays.segment_ids(sketches.offsets)
    remaining_slots = (
        sketches.max_distances + 1 - arrays.segment_sums(counts == 1, sketches.offsets)
    )
    candidates = np.flatnonzero((counts > 1) & (remaining_slots > 0)[sketch_ids])
    candidates = candidates[
        np.lexsort(
            (sketches.keys[candidates], counts[candidates], sketch_ids[candidates])
        )
    ]
    candidate_sketch_ids = sketch_ids[candidates]
    selected = candidates[
        np.arange(len(candidates))
        - np.searchsorted(candidate_sketch_ids, candidate_sketch_ids)
        < remaining_slots[candidate_sketch_ids]
    ]
    offsets = np.searchsorted(
        sketches.set_numbers[sketch_ids[selected]], np.arange(n_sets + 1)
    )
    return arrays.listed(sketches.keys[selected], offsets)
