"""Helpers for mitigating data skew caused by a dominant session, document, query or file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def join_split(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split hot keys across tasks.

    Spark splits a skewed join only if both sides read directly from a shuffle and no downstream
    operator relies on their partitioning. Joining events to an aggregate on the same keys, the
    usual case here, does not qualify, so a single task processes the hot key. Adding a hash of the
    keys as an extra join key gives the join its own partitioning, at the cost of one more shuffle
    of the aggregate. A side that Spark measures as small is still broadcast.
    """
    key_hash = xxhash64(*keys)
    left = rows.withColumn("_route", key_hash)
    right = other.withColumn("_route", key_hash)
    return left.join(right, ["_route", *keys], how).drop("_route")


def spread(rows: DataFrame) -> DataFrame:
    """Repartition round-robin before per-row work that costs far more than the shuffle.

    One large file can skew a scan task regardless of total input size, so this applies at any
    scale. The input must be deterministic, since it may be recomputed after a failure.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    )
