"""Bloom filter cascade: exact set membership over a known universe, using a few bits per key.

The first level holds the member keys. The second holds the first level's false positives from the
rest of the universe, the third holds the members that are false positives of the second, and so on
until a level has no false positives (Larisch et al., "CRLite", 2017). A key is a member if it
passes an odd number of levels. Keys are identified by a 128-bit :func:`digest`.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.text import combine_hashes
from cardsieve.sources.scratch import materialize, temporary_results

# Baseline bits per key and hash count, giving a false positive rate of about 1 in 120.
_BITS_PER_KEY = 10
_NUM_HASHES = 7


def digest(key: Column) -> Column:
    """Return a struct of two independent 64-bit hashes of the key."""
    return F.struct(
        F.xxhash64(key).alias("high"), F.xxhash64(F.lit(1), key).alias("low")
    )


@dataclass(frozen=True)
class BloomFilter:
    """One cascade level. ``number`` salts the hashes; the bit array is held in 64-bit ``words``."""

    number: int
    hashes: int
    words: np.ndarray

    def bits(self, digests: pa.StructArray) -> list[np.ndarray]:
        """Return the digests' bit positions, as one array per hash function."""
        high, low = (half.to_numpy().view(np.uint64) for half in digests.flatten())
        salts = range(self.number << 8, (self.number << 8) + self.hashes)
        return [
            combine_hashes(combine_hashes(high, salt), low) % (64 * len(self.words))
            for salt in salts
        ]

    def passes(self, digests: pa.StructArray) -> np.ndarray:
        """Return whether the filter might contain each digest."""
        is_set = [self.words[bit >> 6] >> (bit & 63) & 1 for bit in self.bits(digests)]
        return np.all(is_set, axis=0)


@dataclass(frozen=True)
class Cascade:
    """Ordered Bloom filter levels. Keys outside the universe may produce false positives."""

    levels: tuple[BloomFilter, ...]

    def contains(self, digests: pa.StructArray) -> np.ndarray:
        """Return whether each digest belongs to a member key."""
        is_member = np.zeros(len(digests), bool)
        candidates = np.arange(len(digests))
        for level in self.levels:
            candidates = candidates[level.passes(digests.take(candidates))]
            is_member[candidates] ^= True
        return is_member


def build_cascade(members: DataFrame, universe: DataFrame) -> Cascade:
    """Build a cascade over the ``key`` column of ``members``, exact for all keys in ``universe``.

    The universe is scanned twice and never shuffled: only keys that pass the first level are
    processed further. That level is sized to produce no more false positives than it has keys, so
    the whole cascade takes about ``1.44 * log2(universe / members) + 10`` bits per member key:
    under 12 bytes for any universe.
    """
    with temporary_results():
        included = materialize(
            members.select(digest(F.col("key")).alias("digest")).distinct()
        )
        universe = universe.select(digest(F.col("key")).alias("digest"))
        if not (num_keys := included.count()):
            return Cascade(())
        num_hashes = max(_NUM_HASHES, (universe.count() // num_keys).bit_length())
        levels = [_build_bloom_filter(included, num_keys, 0, num_hashes)]
        excluded, included = included, materialize(
            _apply_bloom_filter(universe, levels[0]).distinct().subtract(included)
        )
        while num_keys := included.count():
            levels.append(
                _build_bloom_filter(included, num_keys, len(levels), _NUM_HASHES)
            )
            excluded, included = included, materialize(
                _apply_bloom_filter(excluded, levels[-1])
            )
        return Cascade(tuple(levels))


def _build_bloom_filter(
    df: DataFrame, num_keys: int, level_idx: int, num_hashes: int
) -> BloomFilter:
    num_words = num_keys * _BITS_PER_KEY * num_hashes // (64 * _NUM_HASHES) + 1
    bloom_filter = BloomFilter(level_idx, num_hashes, np.zeros(num_words, np.uint64))

    @F.arrow_udf("array<long>")
    def get_bit_positions(digests: pa.Array) -> pa.Array:
        positions = np.column_stack(bloom_filter.bits(digests)).ravel().view(np.int64)
        return pa.ListArray.from_arrays(
            np.arange(len(digests) + 1) * num_hashes, positions
        )

    set_bits = df.select(F.explode(get_bit_positions("digest")).alias("bit"))
    words = set_bits.groupBy(F.expr("bit >> 6")).agg(
        F.expr("bit_or(1L << int(bit & 63))")
    )
    word_idx, values = (column.to_numpy() for column in words.toArrow())
    bloom_filter.words[word_idx] = values.view(np.uint64)
    return bloom_filter


def _apply_bloom_filter(df: DataFrame, bloom_filter: BloomFilter) -> DataFrame:
    @F.arrow_udf("boolean")
    def might_contain(digests: pa.Array) -> pa.Array:
        return pa.array(bloom_filter.passes(digests))

    return df.filter(might_contain("digest"))
