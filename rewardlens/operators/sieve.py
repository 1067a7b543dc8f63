"""Bloom filter for pre-filtering rows against a large key set without shuffling them.

The filter is stored as a table of 64-bit words. Its size is bounded, so it can be broadcast
regardless of the number of keys. There are no false negatives. The false positive rate is about 5%
at ten million keys and rises beyond that, so an exact join must follow. The keys must have the
same type on both sides.
"""

from functools import reduce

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

MOST_WORDS = 2**20
# Offsets of the fields in a key's hash that select its four bit positions.
_BIT_FIELDS = (34, 40, 46, 52)


def flag_candidates(
    rows: DataFrame, key: Column, wanted: DataFrame, flag: str
) -> DataFrame:
    """Add a flag that is false only if the row's key is not in the single column of ``wanted``."""
    word_index, bitmask = _place(col("_wanted"))
    bloom_df = (
        wanted.toDF("_wanted")
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(bitmask).alias("_bits"))
    )
    word_index, bitmask = _place(key)
    joined_df = rows.join(broadcast(bloom_df), word_index == col("_word"), "left")
    might_contain = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return joined_df.withColumn(flag, might_contain).drop("_word", "_bits")


def keep_candidates(rows: DataFrame, key: Column, wanted: DataFrame) -> DataFrame:
    """Return rows whose key is in the single column of ``wanted``, plus any false positives."""
    return (
        flag_candidates(rows, key, wanted, "_passes").filter("_passes").drop("_passes")
    )


def _place(key: Column) -> tuple[Column, Column]:
    """Return the key's word index in the Bloom filter and its bitmask within that word."""
    key_hash = xxhash64(key)
    one = lit(1).cast("bigint")
    positions = [
        shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _BIT_FIELDS
    ]
    masks = [call_function("shiftleft", one, position) for position in positions]
    return pmod(key_hash, MOST_WORDS), reduce(
        lambda acc, mask: acc.bitwiseOR(mask), masks
    )
