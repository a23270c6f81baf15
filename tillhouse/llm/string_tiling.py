"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), for one pair of texts."""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import RollingHash, lengths_to_offsets


class Tile(NamedTuple):
    """A match of ``length`` consecutive words, with its start positions in the item and the text."""

    item_start: int
    text_start: int
    length: int


def greedy_tiles(item: np.ndarray, text: np.ndarray, min_length: int) -> list[Tile]:
    """Find non-overlapping matches between two arrays of word hashes, longest first.

    Ties are broken by earliest position in the item, then in the text. The hash window starts at
    the length of the shorter input and is halved down to ``min_length``, so a long match is marked
    before its many shorter substrings would be compared.
    """
    item_seq = _WordSequence(item)
    text_seq = _WordSequence(text)
    tiles = []
    window = min(len(item), len(text))
    while window >= min_length and np.count_nonzero(item_seq.free) >= min_length:
        heap = [
            (-length, item_pos, text_pos)
            for item_pos, text_pos, length in _find_maximal_matches(
                item_seq, text_seq, window
            )
        ]
        heapq.heapify(heap)
        while heap and np.count_nonzero(item_seq.free) >= window:
            neg_length, item_pos, text_pos = heapq.heappop(heap)
            item_slice = slice(item_pos, item_pos - neg_length)
            text_slice = slice(text_pos, text_pos - neg_length)
            unmarked = item_seq.free[item_slice] & text_seq.free[text_slice]
            if unmarked.all():
                item_seq.free[item_slice] = text_seq.free[text_slice] = False
                tiles.append(Tile(item_pos, text_pos, -neg_length))
                continue
            boundaries = np.flatnonzero(
                np.diff(unmarked, prepend=False, append=False)
            ).tolist()
            for start, stop in zip(boundaries[::2], boundaries[1::2]):
                if stop - start >= window:
                    heapq.heappush(
                        heap, (start - stop, item_pos + start, text_pos + start)
                    )
        window = max(window // 2, min_length) if window > min_length else 0
    return tiles


class _WordSequence:
    """A sequence of word hashes with a mask of the positions not yet covered by a tile."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        self.free = np.ones(len(hashes), bool)
        self._rolling = RollingHash(hashes)

    def free_windows(self, length: int) -> Iterator[tuple[int, int]]:
        """Return the start and Karp-Rabin hash of each window that has no marked words."""
        marked_cumsum = lengths_to_offsets(~self.free)
        starts = np.flatnonzero(marked_cumsum[length:] == marked_cumsum[:-length])
        return zip(starts.tolist(), self._rolling.of(starts, starts + length).tolist())


def _find_maximal_matches(
    item_seq: _WordSequence, text_seq: _WordSequence, window: int
) -> Iterator[Tile]:
    starts_by_hash = defaultdict(list)
    for item_pos, window_hash in item_seq.free_windows(window):
        starts_by_hash[window_hash].append(item_pos)
    for text_pos, window_hash in text_seq.free_windows(window):
        for item_pos in starts_by_hash.get(window_hash, ()):
            both_prev_unmarked = (
                item_pos
                and text_pos
                and item_seq.free[item_pos - 1]
                and text_seq.free[text_pos - 1]
            )
            if (
                both_prev_unmarked
                and item_seq.hashes[item_pos - 1] == text_seq.hashes[text_pos - 1]
            ):
                continue
            max_length = min(
                len(item_seq.hashes) - item_pos,
                len(text_seq.hashes) - text_pos,
                2 * window + 1,
            )
            item_slice = slice(item_pos, item_pos + max_length)
            text_slice = slice(text_pos, text_pos + max_length)
            is_equal = item_seq.hashes[item_slice] == text_seq.hashes[text_slice]
            length = int(
                np.append(
                    is_equal & item_seq.free[item_slice] & text_seq.free[text_slice],
                    False,
                ).argmin()
            )
            if length >= window:
                yield Tile(item_pos, text_pos, length)
