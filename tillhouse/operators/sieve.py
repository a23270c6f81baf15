"""Bloom filters for prefiltering rows against a large key set without shuffling the rows.

A filter is stored as a table of 64-bit words, bounded in size so that it can be broadcast. It has
no false negatives but some false positives, so an exact match must follow. Beyond about twelve
million keys the false positive rate rises, which slows that step but does not affect correctness.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.session import small_tasks
from tillhouse.storage.tables import is_large, materialize

KEYS_PER_WORD = 6
MAX_WORDS = 2**21

_BITS_PER_KEY = 4


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over the ``key`` columns, made up of ``n_words`` 64-bit words."""

    key: Sequence[str]
    words: DataFrame
    n_words: int

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches."""
        key_hash = F.xxhash64(*self.key)
        words = F.broadcast(self.words.toDF("_word", "_bits"))
        joined = rows.withColumn("_word", _word(key_hash, self.n_words)).join(
            words, "_word", "left"
        )
        might_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(
            _bits(key_hash)
        ) == _bits(key_hash)
        candidates = joined.where(might_match)
        unmatched = joined.where(~might_match)
        return candidates.drop(*words.columns), unmatched.drop(*words.columns)


def build_bloom_filter(keys: DataFrame, n_keys: int | None = None) -> BloomFilter:
    """Build a Bloom filter from ``keys``, using all its columns as a composite key.

    Pass the row count as ``n_keys`` to avoid materializing and counting the hashes first.
    """
    return _bloom_filter_from_hashes(
        keys.columns, keys.select(F.xxhash64(*keys.columns).alias("hash")), n_keys
    )


def split_duplicate_candidates(
    rows: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into duplicate candidates and rows known to have a unique key. Nulls are equal.

    Only key hashes are shuffled. A large table is scanned once for the hashes and again for each
    output, so it should be materialized. A small table is not worth filtering, so all its rows
    are returned as candidates.
    """
    if not is_large(rows):
        return rows, rows.limit(0)
    counts = rows.groupBy(F.xxhash64(*key).alias("hash")).count()
    return _bloom_filter_from_hashes(
        key, counts.where(F.col("count") > 1).select("hash")
    ).split(rows)


def _bloom_filter_from_hashes(
    key: Sequence[str], hashes: DataFrame, n_keys: int | None = None
) -> BloomFilter:
    if n_keys is None:
        with small_tasks(hashes.sparkSession):
            hashes = materialize(hashes, "key-hashes")
        n_keys = hashes.count()
    n_words = min(n_keys // KEYS_PER_WORD + 1, MAX_WORDS)
    key_hash = F.col("hash")
    by_word = hashes.groupBy(_word(key_hash, n_words).alias("word"))
    words = materialize(by_word.agg(F.bit_or(_bits(key_hash)).alias("bits")), "sieve")
    return BloomFilter(key, words, n_words)


def _word(key_hash: Column, n_words: int) -> Column:
    return F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % n_words


def _bits(key_hash: Column) -> Column:
    positions = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos) for pos in positions
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
