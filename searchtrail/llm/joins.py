"""Hash-based semi join that selects a few large rows without shuffling the whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
)

from searchtrail.operators.skew import join_split

# Caps the bitmap at 2 ** 19 64-bit words, regardless of the number of join keys.
_BITMAP_WORD_INDEX_BITS = 19


def semi_join_by_hash(df: DataFrame, hash_col: Column, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` whose 64-bit `hash_col` value is in the single-column `keys_df`.

    A broadcast bitmap of bounded size drops most non-matching rows during the scan, and an exact
    semi join removes the rest. The bitmap's false positive rate grows as it fills, but it has no
    false negatives.
    """
    hash_value = col("_hash")
    word_index = shiftrightunsigned(hash_value, 64 - _BITMAP_WORD_INDEX_BITS)
    bit_index = hash_value.bitwiseAND(63).cast("int")
    keys_df = keys_df.toDF("_hash")
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bitmap_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )

    is_bit_set = (word_index == col("_word")) & (bit_get("_bits", bit_index) == 1)
    candidates_df = df.withColumn("_hash", hash_col).join(
        broadcast(bitmap_df), is_bit_set, "left_semi"
    )
    return join_split(candidates_df, keys_df, ["_hash"], "left_semi").drop("_hash")
