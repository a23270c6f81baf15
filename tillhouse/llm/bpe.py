"""Linear-time byte-level byte-pair encoding (BPE) and decoding.

A token sequence matches the output of rank-ordered merging if and only if every adjacent pair is
compatible, meaning that encoding their concatenated bytes yields the same two tokens. The encoder
therefore never merges: it greedily takes the longest token compatible with the previous one and
backtracks from dead ends. Each prefix has only one such sequence, so no position fails twice.
"""

import base64
import math
import weakref
from array import array
from collections.abc import Callable, Hashable, Iterator, Mapping
from functools import partial
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.documents import TextKernel, apply_text_kernel, with_derived_columns
from tillhouse.llm.tokens import chunk_by_length

# GPT-2's pre-tokenization pattern. Tokens never cross the boundaries between its pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16, the version that tiktoken uses.
_NEWER_CHARACTERS = (
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd"
    "\ua7e2\ua7f1\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1"
    "\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8"
    "\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2"
    "\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81"
    "\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2"
    "\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff"
    "\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f]"
)

_ID_BATCH_SIZE = 2**18
_MAX_CACHE_BYTES = 80 * 2**20
_CACHE_ENTRY_BYTES = 128


class Vocabulary:
    """A BPE vocabulary: each token's rank, which is also its id, and the merge that produces it.

    Tokens are stored as Latin-1 strings, one character per byte. Every single byte must be a token,
    and a merged token must rank after any merged tokens it is built from.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self.pattern = pattern
        self.ids = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        if not all(chr(byte) in self.ids for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self.halves: dict[int, tuple[int, int]] = {}
        for token, rank in self.ids.items():
            parts = self._parts_before_last_merge(token)
            if len(parts) == 2:
                if any(len(part) > 1 and self.ids[part] > rank for part in parts):
                    raise ValueError(
                        f"Token {rank} ranks before a token that it is made of."
                    )
                self.halves[rank] = (self.ids[parts[0]], self.ids[parts[1]])

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a local ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def _parts_before_last_merge(self, token: str) -> list[str]:
        parts = list(token)
        while len(parts) > 2:
            ranks = [
                self.ids.get(left + right, math.inf)
                for left, right in zip(parts, parts[1:])
            ]
            pos = ranks.index(min(ranks))
            if ranks[pos] == math.inf:
                break
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return parts


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column. Null or empty text yields an empty array.

    Special tokens are encoded as ordinary text. Letters and digits follow Unicode 16; newer ones
    are treated as symbols when splitting. No shuffle is required.

    Long texts are not truncated, duplicate rows get identical results and empty input stays empty.
    Other columns pass through unless overwritten by an output column.
    """
    ids = apply_text_kernel(lambda: Encoder(vocabulary).encode_all, "array<int>")
    return docs.withColumn("token_ids", ids)


def encode_and_verify(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Like :func:`encode`, but also add ``round_trips``: whether the ids decode back to the text.

    Both steps run in one Python worker, which uses less memory than a separate :func:`decode`.
    """

    def make_kernel() -> TextKernel:
        encoder = Encoder(vocabulary)
        decoder = Decoder(vocabulary)

        def verify_round_trip(texts: pa.Array) -> pa.Array:
            ids = encoder.encode_all(texts)
            matches_input = pc.equal(decoder.decode_all(ids), texts.cast(pa.binary()))
            return arrays.records(token_ids=ids, round_trips=matches_input)

        return verify_round_trip

    def build_columns(result: Column) -> dict[str, Column]:
        return {"token_ids": result["token_ids"], "round_trips": result["round_trips"]}

    result_col = apply_text_kernel(
        make_kernel, "token_ids array<int>, round_trips boolean"
    )
    return with_derived_columns(docs, result_col, build_columns)


def pack_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``packed_ids`` and their ``decoded`` bytes, both computed in one Python worker.

    The ids from :func:`encode` are packed as little-endian unsigned 32-bit integers, so a trainer
    can memory-map them. Both columns are empty for null or empty text.
    """

    def make_kernel() -> TextKernel:
        encoder = Encoder(vocabulary)
        decoder = Decoder(vocabulary)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder.encode_all(texts)
            packed_ids = arrays.packed(
                ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
            )
            return arrays.records(
                packed_ids=packed_ids, decoded=decoder.decode_all(ids)
            )

        return encode_and_decode

    def build_columns(result: Column) -> dict[str, Column]:
        return {"packed_ids": result["packed_ids"], "decoded": result["decoded"]}

    return with_derived_columns(
        docs,
        apply_text_kernel(make_kernel, "packed_ids binary, decoded binary"),
        build_columns,
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the ``decoded`` bytes of ``token_ids``, or null if any id is null or unknown.

    The output is binary because a slice of a document's ids can end mid-character.
    """
    decoder = Decoder(vocabulary)

    @F.arrow_udf("binary")
    def decode_udf(token_ids: pa.Array) -> pa.Array:
        chunks = chunk_by_length(
            token_ids.value_lengths().fill_null(0).to_numpy(), _ID_BATCH_SIZE
        )
        return pa.concat_arrays(
            [decoder.decode_all(token_ids[chunk]) for chunk in chunks]
        )

    return df.withColumn("decoded", decode_udf("token_ids"))


class Decoder:
    """A BPE decoder backed by a lookup table from token id to bytes."""

    def __init__(self, vocabulary: Vocabulary):
        id_to_token = {
            rank: token.encode("latin-1") for token, rank in vocabulary.ids.items()
        }
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )

    def decode_all(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = token_ids.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(in_range, ids, None))
        offsets = arrays.lengths_to_offsets(
            token_ids.value_lengths().fill_null(0).to_numpy()
        )
        decoded = pc.binary_join(arrays.listed(tokens, offsets), b"")
        return pc.if_else(token_ids.is_valid(), decoded, None)


class Encoder:
    """A per-task BPE encoder with bounded caches for encoded pieces and token-pair compatibility.

    Lookup tables are lists indexed by token id, with -1 for missing entries. A pair of ids is
    packed into a single integer key.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._ids = vocabulary.ids
        self._pattern = regex.compile(vocabulary.pattern)
        self._size = size = max(self._ids.values()) + 1
        self._lengths, self._shorter, self._lefts, self._rights = (
            [-1] * size for _ in range(4)
        )
        self._merges = {}
        for rank, (left, right) in vocabulary.halves.items():
            self._lefts[rank], self._rights[rank] = left, right
            self._merges[left * size + right] = rank

        # The trie maps every token prefix to the longest token that the prefix starts with.
        self._trie = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, rank in sorted(self._ids.items()):
            self._lengths[rank] = len(token)
            if rank in vocabulary.halves:
                prefix_len = self._trie.longest_prefix(token)
                self._shorter[rank] = self._trie.get(token[:prefix_len])
                for length in range(prefix_len + 1, len(token)):
                    self._trie.add_word(token[:length], self._shorter[rank])
            if rank in vocabulary.halves or len(token) == 1:
                self._trie.add_word(token, rank)
        self._reach = max(self._lengths)

        # Avoid a reference cycle so the worker frees the caches as soon as its task ends.
        weak_self = weakref.proxy(self)
        self._compatible = _BoundedCache(
            partial(Encoder._stay_apart, weak_self), lambda _: 0
        )
        self._packed_ids = _BoundedCache(partial(Encoder._pack, weak_self), len)

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        get_packed_ids = self._packed_ids.__getitem__
        packed_ids = [
            b"".join(map(get_packed_ids, pieces)) for pieces in self._split(texts)
        ]
        return arrays.listed(
            *arrays.unpack_column(pa.array(packed_ids, pa.large_binary()), np.int32)
        )

    def encode_piece(self, piece: str) -> list[int]:
        """Encode one Latin-1 piece. A piece found in the vocabulary maps directly to its id."""
        if piece in self._ids:
            return [self._ids[piece]]
        trie = self._trie
        lengths = self._lengths
        prefix_tokens = self._shorter
        size = self._size
        ids: list[int] = []
        dead_ends: set[int] = set()
        pos, end = 0, len(piece)
        while pos < end:
            lookahead = piece[pos : pos + self._reach]
            token = trie.get(lookahead[: trie.longest_prefix(lookahead)])
            while pos + lengths[token] in dead_ends or (
                pos and not self._compatible[ids[-1] * size + token]
            ):
                while prefix_tokens[token] < 0:
                    dead_ends.add(pos)
                    token = ids.pop()
                    pos -= lengths[token]
                token = prefix_tokens[token]
            ids.append(token)
            pos += lengths[token]
        return ids

    def _split(self, texts: pa.Array) -> Iterator[list[str]]:
        masked_texts = pc.replace_substring_regex(texts, _NEWER_CHARACTERS, "\ufffd")
        for text, masked_text in zip(texts.to_pylist(), masked_texts.to_pylist()):
            if text == masked_text:
                yield self._pattern.findall(text)
            else:
                yield [
                    text[m.start() : m.end()]
                    for m in self._pattern.finditer(masked_text)
                ]

    def _pack(self, piece: str) -> bytes:
        return array("i", self.encode_piece(piece.encode().decode("latin-1"))).tobytes()

    def _stay_apart(self, pair_key: int) -> bool:
        """Return whether two adjacent tokens are compatible.

        Undoes both tokens' merges in reverse order and checks that no merge across their boundary
        would take priority. Ties in rank go to the leftmost merge.
        """
        left_children = self._lefts
        right_children = self._rights
        size = self._size
        left, right = divmod(pair_key, size)
        left_parent_rank = right_parent_rank = size
        while True:
            boundary_rank = self._merges.get(left * size + right, size)
            if boundary_rank < left_parent_rank and boundary_rank <= right_parent_rank:
                return False
            if right_children[left] >= 0 and (left > right or left_children[right] < 0):
                left_parent_rank = left
                left = right_children[left]
            elif left_children[right] >= 0:
                right_parent_rank = right
                right = left_children[right]
            else:
                return True


class _BoundedCache(dict):
    """A memoization cache that is cleared entirely when its estimated size exceeds the limit."""

    def __init__(self, compute_fn: Callable, size_fn: Callable[..., int]):
        self._compute = compute_fn
        self._bytes_for = size_fn
        self._bytes = 0

    def __missing__(self, key: Hashable) -> object:
        if self._bytes > _MAX_CACHE_BYTES:
            self.clear()
            self._bytes = 0
        value = self[key] = self._compute(key)
        self._bytes += _CACHE_ENTRY_BYTES + 2 * self._bytes_for(value)
        return value
