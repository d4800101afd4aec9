"""Bitsets for exact distinct counts of integers without shuffling every value.

Grouping by :func:`word` and aggregating with :func:`bits` packs up to 64 consecutive integers into one
row before the shuffle. Row ids and day numbers are mostly contiguous, so few rows remain. Sparse values
cost the same as a plain ``distinct``, whereas Spark's bitmap aggregate would allocate 4 KB for each.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    collect_list,
    getbit,
    lit,
    map_from_entries,
    shiftright,
    struct,
    try_element_at,
)


def word(value: Column) -> Column:
    """Return the index of the 64-bit word that contains ``value``."""
    return shiftright(value.cast("bigint"), 6).alias("word")


def bits(value: Column) -> Column:
    """Aggregate the values in one word into a bitmask column named ``bits``."""
    bit_index = value.bitwiseAND(63).cast("int")
    return bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit_index)).alias(
        "bits"
    )


def members() -> Column:
    """Count the set bits in the ``bits`` column."""
    return bit_count("bits")


def collect_bitset() -> Column:
    """Aggregate ``word`` and ``bits`` rows into a bitset: a map from word index to bitmask."""
    return map_from_entries(collect_list(struct("word", "bits")))


def contains(bitset_col: str, value: Column) -> Column:
    """Check whether ``value`` is in a bitset built by :func:`collect_bitset`; false if either is null."""
    return getbit(
        try_element_at(bitset_col, word(value)), value.bitwiseAND(63).cast("int")
    ).eqNullSafe(1)
