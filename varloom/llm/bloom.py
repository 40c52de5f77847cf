"""Bloom filter helpers that prune non-matching rows before a shuffle join.

The filter has at most 2**20 rows regardless of input size, so it can always be broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

BLOOM_WORD_BITS = 20
"""Number of high-order hash bits used to index the Bloom filter's 64-bit words."""

BLOOM_SHIFTS = (0, 6, 12)
"""Offsets of the three low-order 6-bit hash fields that select the bits within a word."""


def build_bloom_filter(df: DataFrame, hash_col: Column) -> DataFrame:
    """Build a Bloom filter over 64-bit hashes and return its non-zero words (`_word`, `_bits`)."""
    word_index, mask = _bloom_word_and_mask(hash_col)
    return df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))


def split_by_keys(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into possible matches of `keys_df` and definite non-matches.

    All columns of `keys_df` are join keys. The false positive rate grows with its row count,
    so an exact join must follow.
    """
    hash_col = xxhash64(*keys_df.columns)
    word_index, mask = _bloom_word_and_mask(hash_col)
    probed = df.join(
        broadcast(build_bloom_filter(keys_df, hash_col)),
        word_index == col("_word"),
        "left",
    )
    might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(might_match).select(df.columns), probed.filter(
        ~might_match
    ).select(df.columns)


def bloom_prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return all rows of `df` whose keys appear in `keys_df`, plus any false positives."""
    return split_by_keys(df, keys_df)[0]


def _bloom_word_and_mask(hash_col: Column) -> tuple[Column, Column]:
    mask = lit(0).cast("long")
    for shift in BLOOM_SHIFTS:
        mask = mask.bitwiseOR(single_bit_mask(shiftright(hash_col, shift)))
    return shiftrightunsigned(hash_col, 64 - BLOOM_WORD_BITS), mask


def single_bit_mask(hash_col: Column) -> Column:
    """Return a bigint mask with one bit set, at the position given by the hash's low six bits."""
    return call_function(
        "shiftleft", lit(1).cast("long"), hash_col.bitwiseAND(63).cast("int")
    )
