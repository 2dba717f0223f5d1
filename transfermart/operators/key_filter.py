"""Pre-filter the few rows a join or aggregation needs, without shuffling the rest."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from transfermart.storage.scratch import Scratch

# Caps the broadcast filter at this many rows of two longs, regardless of the number of keys.
FILTER_WORDS = 1 << 20

# Offsets of the 6-bit hash fields that select which bits to set in a word.
_BIT_OFFSETS = (40, 46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter. It has no false negatives; its false positive rate rises as it fills."""

    words: DataFrame

    @classmethod
    def of(cls, hashes: DataFrame, scratch: Scratch) -> Self:
        """Build a filter from `hashes`, whose only column is the ``xxhash64`` of each key."""
        key_hash = col(*hashes.columns)
        by_word = hashes.groupBy(_word_index(key_hash).alias("filter_word"))
        return cls(
            scratch.pin(by_word.agg(bit_or(_bit_mask(key_hash)).alias("filter_bits")))
        )

    def split(self, df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows whose key may be in the filter and definite non-matches."""
        key_hash = xxhash64(*keys)
        probed = df.join(
            broadcast(self.words), _word_index(key_hash) == col("filter_word"), "left"
        )
        unset_bits = bitwise_not(coalesce("filter_bits", lit(0)))
        may_match = _bit_mask(key_hash).bitwiseAND(unset_bits) == 0
        return probed.filter(may_match).select(df.columns), probed.filter(
            ~may_match
        ).select(df.columns)


def _word_index(key_hash: Column) -> Column:
    return pmod(key_hash, FILTER_WORDS)


def _bit_mask(key_hash: Column) -> Column:
    mask = lit(0).cast("long")
    one = lit(1).cast("long")
    for offset in _BIT_OFFSETS:
        bit_index = shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", one, bit_index))
    return mask
