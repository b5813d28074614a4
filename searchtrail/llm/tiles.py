"""Tiled pairwise comparison within hash buckets, with bounded work and memory per task."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from searchtrail.operators.skew import join_split

BLOCK_ROWS = 1024


def compare_in_tiles(
    members: DataFrame,
    payload: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: pa.Schema,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compare each pair of members in a bucket once, unless both are `settled`.

    `members` has `bucket, member, weight, settled`, and `payload` holds each `member`'s data. Each
    bucket is hash-partitioned into blocks with a total weight of about `block_rows`. `compare`
    receives two blocks at a time, or the same object twice for a self-comparison. Pairs are never
    materialized as rows, and large buckets are spread across tasks. Payloads are joined only for
    members that take part in a comparison.
    """
    is_settled = col("settled")
    weight = col("weight")
    block = col("block")
    open_blocks = col("open_blocks")
    settled_blocks = col("settled_blocks")
    bucket_sizes = members.groupBy("bucket").agg(
        count("*").alias("size"),
        ceil(F.sum(when(is_settled, 0).otherwise(weight)) / block_rows).alias(
            "open_blocks"
        ),
        ceil(F.sum(when(is_settled, weight).otherwise(0)) / block_rows).alias(
            "settled_blocks"
        ),
    )
    bucket_sizes = bucket_sizes.where((col("size") > 1) & (open_blocks > 0))

    member_hash = xxhash64("member")
    settled_block_id = when(is_settled, open_blocks + pmod(member_hash, settled_blocks))
    num_tiles = open_blocks + when(is_settled, 0).otherwise(settled_blocks)
    tile_assignments = (
        join_split(members, bucket_sizes, ["bucket"])
        .withColumn("block", settled_block_id.otherwise(pmod(member_hash, open_blocks)))
        .withColumn("partner", explode(sequence(lit(0), num_tiles - 1)))
        .select(
            "bucket",
            "member",
            "block",
            least(block, "partner").alias("low"),
            greatest(block, "partner").alias("high"),
        )
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        if tile["low"][0] == tile["high"][0]:
            return compare(tile, tile)
        is_low_block = pc.equal(tile["block"], tile["low"])
        left = tile.filter(is_low_block)
        right = tile.filter(pc.invert(is_low_block))
        return (
            compare(left, right) if len(left) and len(right) else schema.empty_table()
        )

    tiles = tile_assignments.join(payload, "member").groupBy("bucket", "low", "high")
    return tiles.applyInArrow(compare_tile, from_arrow_schema(schema))
