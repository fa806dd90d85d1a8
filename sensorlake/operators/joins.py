"""A skew-tolerant join, and a Bloom filter that drops non-matching rows before its shuffle."""

from collections.abc import Sequence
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

# Maximum number of 64-bit words in a Bloom filter, and the bits each key sets within one word.
BLOOM_FILTER_WORDS = 1 << 21
_BITS_PER_KEY = 4


def null_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a per-key lookup table, treating null keys as equal.

    Adaptive execution splits a skewed partition only if both sides come directly from a shuffle.
    A lookup table aggregated by the join keys would skip its shuffle, leaving a hot key in one task.
    Null-safe keys hash differently, which forces both sides to shuffle. Spark then knows their
    actual sizes: it broadcasts a small lookup table, and otherwise splits the skewed partitions.
    """
    key_aliases = {key: f"{key}_of_fact" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def apply_bloom_filter(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    num_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Keep rows whose keys are in `lookup_df`, plus a few false positives, without shuffling `df`.

    The Bloom filter has one row per non-empty word, so at most `num_words` rows, and can be
    broadcast regardless of the size of `lookup_df`. At ten keys per word, the false positive rate
    is about 1 in 15. Keys must have the same types on both sides.
    """
    key_hash = xxhash64(*keys)
    one = lit(1).cast("bigint")
    bit_positions = (
        pmod(shiftright(key_hash, 58 - 6 * n), lit(64)) for n in range(_BITS_PER_KEY)
    )
    bit_masks = (
        call_function("shiftleft", one, pos.cast("int")) for pos in bit_positions
    )
    word_index = pmod(key_hash, lit(num_words))
    key_mask = reduce(Column.bitwiseOR, bit_masks)
    bloom_df = lookup_df.groupBy(word_index.alias("bloom_word")).agg(
        bit_or(key_mask).alias("bloom_bits")
    )
    might_contain = (word_index == col("bloom_word")) & (
        key_mask.bitwiseAND(col("bloom_bits")) == key_mask
    )
    return df.join(broadcast(bloom_df), might_contain, "left_semi")
