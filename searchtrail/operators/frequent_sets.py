"""Frequent itemset mining for documents opened in the same session."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_distinct,
    size,
    sort_array,
)

from searchtrail.operators.archive import get_session_documents
from searchtrail.operators.skew import join_split
from searchtrail.storage.scratch import materialize


def find_frequent_document_sets(
    opens: DataFrame, min_sessions: int = 5, support_divisor: int = 1000
) -> DataFrame:
    """Find sets of two or more documents that are frequently opened in the same session.

    A set must occur in at least `min_sessions` sessions and in `1 / support_divisor` of all
    sessions. Infrequent documents are filtered out before baskets are collected, so basket size is
    bounded by the number of frequent documents: at most `support_divisor` times the mean size.
    """
    visits = materialize(get_session_documents(opens), "visits")
    num_sessions = visits.agg(count_distinct("session_id")).first()[0]
    min_count = max(min_sessions, math.ceil(num_sessions / support_divisor))
    frequent_docs = visits.groupBy("doc_id").count().filter(col("count") >= min_count)
    baskets = (
        join_split(visits, frequent_docs, ["doc_id"], "semi")
        .groupBy("session_id")
        .agg(collect_list("doc_id").alias("items"))
        .filter(size("items") > 1)
    )
    baskets = materialize(baskets.select("items"), "baskets")

    # FP-growth uses ceil(minSupport * basket count). Subtracting 0.5 avoids rounding errors.
    min_support = (min_count - 0.5) / max(baskets.count(), min_count)
    num_partitions = opens.sparkSession.sparkContext.defaultParallelism
    itemsets = (
        FPGrowth(minSupport=min_support, numPartitions=num_partitions)
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.filter((size("items") > 1) & (col("freq") >= min_count)).select(
        array_join(sort_array("items"), " ").alias("doc_ids"),
        size("items").alias("set_size"),
        col("freq").alias("sessions"),
    )
