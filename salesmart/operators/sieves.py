"""Bloom filters that isolate the few rows that need a shuffle, so the rest can skip it.

A filter is stored as a table of bounded size, so it can be broadcast for any number of keys. It has no false
negatives, and its false positive rate is about 1% at five million keys and rises beyond that. Candidate rows
therefore still need an exact check, and a saturated filter affects performance but not correctness.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

_WORDS = 1 << 20
_WORD, _BITS = "_sieve_word", "_sieve_bits"


def build_bloom_filter(keys: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter over the values of ``key``, including null."""
    return keys.groupBy(_word_index(key).alias(_WORD)).agg(
        bit_or(_bits(key)).alias(_BITS)
    )


def split_by_bloom_filter(
    df: DataFrame, bloom_filter: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and non-matches. ``key`` must have the type used to build the filter."""
    joined_df = df.join(broadcast(bloom_filter), _word_index(key) == col(_WORD), "left")
    might_contain = col(_BITS).bitwiseAND(_bits(key)).eqNullSafe(_bits(key))
    return joined_df.where(might_contain).drop(_WORD, _BITS), joined_df.where(
        ~might_contain
    ).drop(_WORD, _BITS)


def _word_index(key: str) -> Column:
    return pmod(xxhash64(key), lit(_WORDS))


def _bits(key: str) -> Column:
    bit_positions = (
        shiftright(xxhash64(key), shift).bitwiseAND(63).cast("int")
        for shift in (32, 40, 48)
    )
    mask1, mask2, mask3 = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    return mask1.bitwiseOR(mask2).bitwiseOR(mask3)
