"""Detect orphaned foreign keys by probing a Bloom filter instead of joining the parent table.

The filter is a table of 256-bit blocks, and each key sets eight bits in one block (Putze et al.,
"Cache-, Hash- and Space-Efficient Bloom Filters", 2007). It is built with a grouped aggregation and
probed with a join, so it never has to fit on one machine. At three bytes per key, about one missing
value in ten thousand goes undetected as a false positive; an existing value is never reported.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from keywarden.functions.columns import any_of, column

BITS_PER_KEY = 24

# Filters up to this size (a 16 MB bit array) are broadcast.
MAX_BROADCAST_BLOCKS = 500_000

_WORDS = [f"word_{i}" for i in range(4)]
_WORD_BITS = 64


def _block_index(value: Column, num_blocks: int) -> Column:
    return pmod(xxhash64(value), num_blocks).alias("block")


def _bit_masks(value: Column) -> list[Column]:
    """Return one mask per word of the block, with the two bits that the value sets in it."""
    hash_value = xxhash64(value, lit(1))
    one = lit(1).cast("bigint")

    def build_bit_mask(hash_index: int) -> Column:
        bit_offset = (
            shiftrightunsigned(hash_value, 6 * hash_index)
            .bitwiseAND(_WORD_BITS - 1)
            .cast("int")
        )
        return call_function("shiftleft", one, bit_offset)

    return [
        build_bit_mask(2 * i).bitwiseOR(build_bit_mask(2 * i + 1))
        for i in range(len(_WORDS))
    ]


def build_key_filter(
    parent: DataFrame, key: str, bits_per_key: int = BITS_PER_KEY
) -> DataFrame:
    """Build a Bloom filter for a parent column, sized by row count, that can be stored and reused."""
    values_df = parent.select(column(key).alias("value"))
    num_blocks = max(
        1, math.ceil(values_df.count() * bits_per_key / (_WORD_BITS * len(_WORDS)))
    )
    value = col("value")
    return (
        values_df.dropna()
        .groupBy(_block_index(value, num_blocks))
        .agg(
            *(
                bit_or(mask).alias(word)
                for word, mask in zip(_WORDS, _bit_masks(value))
            ),
            lit(num_blocks).cast("bigint").alias("blocks"),
            lit(values_df.schema["value"].dataType.simpleString()).alias("key_type"),
        )
    )


def screen_missing_values(
    child: DataFrame, fk_col: str, bloom_filter: DataFrame
) -> DataFrame:
    """Return non-null ``fk_col`` values definitely absent from the filter, with exact row counts."""
    values_df = child.select(column(fk_col).alias("value")).dropna()
    metadata = bloom_filter.select("blocks", "key_type").first()

    def count_by_value(df: DataFrame) -> DataFrame:
        return df.groupBy("value").agg(count("*").alias("row_count"))

    def find_missing(df: DataFrame, blocks_df: DataFrame) -> DataFrame:
        value = col("value").try_cast(metadata.key_type)
        has_unset_bit = any_of(
            zeroifnull(word).bitwiseAND(mask) != mask
            for word, mask in zip(_WORDS, _bit_masks(value))
        )
        probed_df = df.select("*", _block_index(value, metadata.blocks)).join(
            blocks_df, "block", "left"
        )
        return probed_df.filter(value.isNull() | has_unset_bit)

    blocks_df = bloom_filter.select("block", *_WORDS)
    if metadata is None:
        missing_df = count_by_value(values_df)
    elif metadata.blocks <= MAX_BROADCAST_BLOCKS:
        missing_df = count_by_value(find_missing(values_df, broadcast(blocks_df)))
    else:
        missing_df = find_missing(count_by_value(values_df), blocks_df)
    return missing_df.select(
        lit(fk_col).alias("fk_column"),
        col("value").cast("string").alias("fk_value"),
        "row_count",
    )
