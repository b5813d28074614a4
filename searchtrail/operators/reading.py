"""Document-to-document transitions within sessions, used as input by the graph jobs and models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from searchtrail.functions.arrays import explode_symmetric_pairs
from searchtrail.operators.ordering import pair_consecutive_rows


def count_document_transitions(opens: DataFrame) -> DataFrame:
    """Count direct transitions (`steps`) from each `doc_id` to a different `next_doc_id`."""
    pairs = pair_consecutive_rows(opens, "session_id", "seq", "doc_id")
    return (
        pairs.select("this.doc_id", col("next.doc_id").alias("next_doc_id"))
        .filter(col("doc_id") != col("next_doc_id"))
        .groupBy("doc_id", "next_doc_id")
        .agg(count("*").alias("steps"))
    )


def build_document_adjacency(opens: DataFrame) -> DataFrame:
    """Build a symmetric (`doc_id`, `next_doc_id`) edge list, summing `steps` over both directions."""
    symmetric_edges = count_document_transitions(opens).select(
        explode_symmetric_pairs("doc_id", "next_doc_id"), "steps"
    )
    return symmetric_edges.groupBy("doc_id", "next_doc_id").agg(
        F.sum("steps").alias("steps")
    )
