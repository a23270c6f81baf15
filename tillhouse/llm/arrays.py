"""NumPy helpers for ragged arrays: many short segments stored contiguously in one flat array.

``offsets`` always starts at 0 and has one more entry than there are segments.
"""

import numpy as np
import pyarrow as pa

# An odd base for polynomial hashes modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_positions(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each element within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    totals = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    return np.unique(values, return_counts=True)


def count_occurrences(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times its value occurs in the array."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]


def range_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to uniform 64-bit hashes using the SplitMix64 finaliser."""
    bits = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(multiplier)
    return bits ^ (bits >> np.uint64(31))


def ngrams(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of every n-gram that does not cross a segment boundary."""
    window_hashes = np.full(max(len(hashes) - n + 1, 0), n, np.uint64)
    for step in range(n):
        window_hashes *= np.uint64(_HASH_BASE)
        window_hashes += hashes[step : step + len(window_hashes)]
    is_valid_start = np.ones(len(hashes), bool)
    for step in range(1, n):
        is_valid_start[offsets[offsets >= step] - step] = False
    starts = np.flatnonzero(is_valid_start)
    return mix_hash(window_hashes[starts]), starts


class RollingHash:
    """Karp-Rabin hashing over an array of hashes, with constant-time range queries."""

    def __init__(self, hashes: np.ndarray):
        def compute_powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(hashes), base, np.uint64))

        self._prefixes = np.append(
            np.uint64(0), np.cumsum(hashes * compute_powers(_HASH_BASE))
        )
        self._shifts_back = compute_powers(pow(_HASH_BASE, -1, 2**64))

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the hash of each half-open range. Ranges must be non-empty."""
        return mix_hash(
            (self._prefixes[stops] - self._prefixes[starts]) * self._shifts_back[starts]
        )


def packed(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Pack each segment into one binary value. Without offsets, all values form one segment."""
    byte_offsets = (
        np.array([0, len(values)] if offsets is None else offsets, np.int64)
        * values.itemsize
    )
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def unpack_column(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a string or :func:`packed` column that has no nulls."""
    binary = column.cast(pa.large_binary())
    if isinstance(binary, pa.ChunkedArray):
        binary = binary.combine_chunks()
    if len(binary) == 0:
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data = binary.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def listed(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build one Arrow list per segment. Hashes become signed to match Spark's integer types."""
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def records(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
