"""A fixed-size Bloom filter for prefiltering the large side of a selective join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# The filter has this many 64-bit words regardless of data size, which bounds its broadcast size.
BLOOM_FILTER_WORDS = 1 << 19


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Keep rows whose keys (including null) occur in ``keys_df``, plus false positives, without shuffling ``df``."""
    return split_by_bloom_filter(df, keys_df, *keys)[0]


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that pass the Bloom filter and those whose keys are definitely not in ``keys_df``."""
    if df.select(*keys).dtypes != keys_df.select(*keys).dtypes:
        # Equal values of different types hash differently.
        return df, df.limit(0)
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), lit(BLOOM_FILTER_WORDS)).alias("_word")
    bitset_df = keys_df.groupBy(word_index).agg(
        bit_or(single_bit_mask(key_hash)).alias("_bits")
    )
    might_contain = (word_index == bitset_df["_word"]) & (
        bitset_df["_bits"].bitwiseAND(single_bit_mask(key_hash)) != 0
    )
    return df.join(broadcast(bitset_df), might_contain, "left_semi"), df.join(
        broadcast(bitset_df), might_contain, "left_anti"
    )


def single_bit_mask(bit_index: Column) -> Column:
    """Return a long with only the bit at ``bit_index`` modulo 64 set."""
    return call_function(
        "shiftleft", lit(1).cast("long"), bit_index.bitwiseAND(63).cast("int")
    )
