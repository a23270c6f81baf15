"""Vectorized tokenization and hashing of text batches, with no per-token Python loop."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.arrays import lengths_to_offsets, packed, unpack_column

CHUNK_BYTES = 2**21
WHITE_SPACE = b" \t\n\x0b\x0c\r"
PUNCTUATION = string.punctuation.encode()

_GAP, _WORD, _MARK = range(3)


def _build_byte_class_table(punctuation_class: int) -> bytes:
    byte_classes = dict.fromkeys(PUNCTUATION, punctuation_class) | dict.fromkeys(
        WHITE_SPACE, _GAP
    )
    return bytes(byte_classes.get(byte, _WORD) for byte in range(256))


# Tokenization modes: ASCII punctuation is part of a word, a separate token, or a dropped separator.
WORDS = _build_byte_class_table(_WORD)
WORDS_AND_PUNCTUATION = _build_byte_class_table(_MARK)
WORDS_WITHOUT_PUNCTUATION = _build_byte_class_table(_GAP)


@dataclass(frozen=True)
class Tokens:
    """The flattened, dictionary-encoded tokens of a batch of texts.

    ``offsets`` delimits each text's tokens, ``codes`` indexes into the ``vocabulary`` of distinct
    tokens, and ``starts`` and ``stops`` are byte offsets into the concatenated texts.
    """

    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray
    stops: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of each token."""
        return hash_values(self.vocabulary)[self.codes]

    def matching(self, pattern: str) -> np.ndarray:
        """Return a boolean mask of the tokens that contain a match for the regex."""
        matches = pc.match_substring_regex(self.vocabulary, pattern)
        return matches.to_numpy(zero_copy_only=False)[self.codes]


def tokenize(
    texts: pa.Array, byte_classes: bytes = WORDS, fold_case: bool = False
) -> Tokens:
    """Split texts into maximal runs of one byte class, dropping separators.

    ``fold_case`` lowercases ASCII letters only.
    """
    data, text_bounds = unpack_column(texts, np.uint8)
    text_bytes = data.tobytes().lower() if fold_case else data.tobytes()
    class_ids = np.frombuffer(text_bytes.translate(byte_classes), np.uint8)
    is_boundary = np.zeros(len(class_ids) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[text_bounds] = True
    run_bounds = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(class_ids[run_bounds[:-1]] != _GAP)
    encoded = (
        packed(np.frombuffer(text_bytes, np.uint8), run_bounds)
        .take(token_runs)
        .dictionary_encode()
    )
    starts = run_bounds[token_runs]
    stops = run_bounds[token_runs + 1]
    offsets = np.searchsorted(starts, text_bounds)
    return Tokens(
        offsets, encoded.indices.to_numpy(), encoded.dictionary, starts, stops
    )


def hash_values(values: pa.Array) -> np.ndarray:
    """Return the 64-bit hash of each binary value."""
    items = values.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64, len(items))


def chunk_texts(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, up to ``max_bytes`` unless one text exceeds it."""
    return chunk_by_length(pc.binary_length(texts).to_numpy(), max_bytes)


def chunk_by_length(lengths: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with total length up to ``max_size``, unless one item exceeds it."""
    offsets, start = lengths_to_offsets(lengths), 0
    while start < len(lengths):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop
