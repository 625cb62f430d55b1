"""A Bloom filter stored as a table, so that both building and probing it are distributed.

It is a blocked filter (Putze, Sanders and Singler, 2007): a row sets eight bits inside one block of
four 64-bit words, and each block is a table row. At 16 bits per expected row, the false positive
rate is about 0.15%. There are no false negatives.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
)

from tidyload.functions.hashing import fingerprint
from tidyload.operators.lookup import (
    HASH_TABLE_BYTES_PER_ROW,
    get_broadcast_limit,
    lookup_join,
)

_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")
_ROWS_PER_BLOCK = 16

# A broadcast stores the block index twice: as the join key and in the row with the words.
_BROADCAST_BYTES_PER_BLOCK = 8 * (2 + len(_WORD_COLUMNS)) + HASH_TABLE_BYTES_PER_ROW


def get_broadcast_capacity(spark: SparkSession) -> int:
    """Return the maximum ``expected_rows`` for which a filter can be probed without a shuffle."""
    return get_broadcast_limit(spark) // _BROADCAST_BYTES_PER_BLOCK * _ROWS_PER_BLOCK


def build_bloom_filter(
    df: DataFrame, columns: Sequence[str], expected_rows: int
) -> DataFrame:
    """Build a Bloom filter over ``columns`` of ``df``, which may contain duplicates.

    ``expected_rows`` is an upper bound on the distinct count.
    """
    n_blocks = max(1, math.ceil(expected_rows / _ROWS_PER_BLOCK))
    words = [bit_or(mask).alias(word) for word, mask in _build_bit_masks().items()]
    blocks_df = _assign_block(df, columns, n_blocks).groupBy("block").agg(*words)
    return blocks_df.withColumn("n_blocks", lit(n_blocks).cast("bigint"))


def probe_bloom_filter(
    df: DataFrame, columns: Sequence[str], bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add the boolean ``output_col``, which is false if a row is definitely not in the filter."""
    first_block = bloom_filter.select("n_blocks").first()
    if first_block is None:
        return df.withColumn(output_col, lit(False))
    probe_df = _assign_block(df, columns, first_block.n_blocks)
    word_matches = [
        col(word).bitwiseAND(mask) == mask for word, mask in _build_bit_masks().items()
    ]
    all_bits_set = reduce(and_, word_matches)
    joined_df = lookup_join(probe_df, bloom_filter.drop("n_blocks"), ["block"])
    return joined_df.select(
        *df.columns, coalesce(all_bits_set, lit(False)).alias(output_col)
    )


def _assign_block(df: DataFrame, columns: Sequence[str], n_blocks: int) -> DataFrame:
    digest = fingerprint(*columns)
    return df.withColumns(
        {"block": pmod(digest["high"], n_blocks), "_bits": digest["low"]}
    )


def _build_bit_masks() -> dict[str, Column]:
    """Build a row's two-bit mask for each word, taking each bit position from six hash bits."""

    def bit_mask(index: int) -> Column:
        position = shiftrightunsigned("_bits", 6 * index).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("bigint"), position)

    return {
        word: bit_mask(2 * i).bitwiseOR(bit_mask(2 * i + 1))
        for i, word in enumerate(_WORD_COLUMNS)
    }
