"""Shortest paths to a target document in the document transition graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from searchtrail.functions.card_target import TRACKED_DOCUMENT
from searchtrail.graphs.graph import Graph, propagate, split_hub_edges
from searchtrail.operators.reading import count_document_transitions
from searchtrail.operators.skew import join_split
from searchtrail.storage.scratch import Workspace, materialize

_STEPS_PER_PASS = 3


def hops_to_document(opens: DataFrame, target: str = TRACKED_DOCUMENT) -> DataFrame:
    """Return each opened document's shortest-path distance to `target` and its next hop.

    Both are null if no path exists. Path length is unbounded.
    """
    transitions = (
        count_document_transitions(opens).filter(col("doc_id") != target).drop("steps")
    )
    graph = Graph.from_names(opens.select("doc_id"), transitions)
    distances = _compute_distances(
        graph.edges, graph.nodes.filter(col("name") == target).select("node")
    )

    neighbor_distances = distances.join(graph.nodes, "node").toDF("to", "hops", "name")
    nearest = F.min(struct("hops", "name"))
    next_hops = (
        join_split(graph.edges, neighbor_distances, ["to"])
        .groupBy("node")
        .agg(nearest.alias("next"))
    )
    hops = when(col("doc_id") == target, 0).otherwise(col("next.hops") + 1)
    return graph.named(next_hops, "doc_id").select(
        "doc_id", hops.cast("int").alias("hops"), col("next.name").alias("next_doc_id")
    )


def _compute_distances(edges: DataFrame, target_node: DataFrame) -> DataFrame:
    """Compute `hops` for every node that can reach the target by relaxing edges until convergence.

    Each iteration starts from the frontier: nodes whose best distance has not been propagated yet.
    """
    min_hops = F.min(col("hops") + col("length")).alias("hops")
    with Workspace() as workspace:
        reversed_edges = _compress_chains(edges, workspace).toDF("to", "node", "length")
        reversed_edges = split_hub_edges(reversed_edges, {"length": 0})
        distances = target_node.withColumns(
            {"hops": lit(0), "sent": lit(None).cast("long")}
        )
        while not (
            frontier := distances.filter("hops IS DISTINCT FROM sent")
        ).isEmpty():
            for _ in range(_STEPS_PER_PASS):
                distances = distances.unionByName(
                    frontier.withColumn("sent", col("hops"))
                )
                frontier = propagate(reversed_edges, frontier, [min_hops], 1)
            by_node = distances.unionByName(frontier, allowMissingColumns=True).groupBy(
                "node"
            )
            min_distances = by_node.agg(
                F.min("hops").alias("hops"), F.min("sent").alias("sent")
            )
            distances = workspace.store(min_distances, "distances")
        return materialize(distances.drop("sent"), "distances")


def _compress_chains(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return `node, to, length` edges with each node of out-degree 1 linked to its chain's end.

    A bot crawling otherwise unread documents creates a chain thousands of hops long. Pointer
    jumping doubles the distance skipped per iteration, so this takes about a dozen iterations
    instead of thousands.
    """
    out_degrees = edges.groupBy("node").agg(
        count("*").alias("exits"), F.min("to").alias("to")
    )
    unit_length = lit(1).cast("long").alias("length")
    chain_edges = workspace.store(
        out_degrees.filter(col("exits") == 1).select("node", "to", unit_length),
        "forced",
    )
    branch_edges = join_split(edges, chain_edges, ["node"], "anti").select(
        "node", "to", unit_length
    )

    extended_count = None
    while True:
        joined = join_split(
            chain_edges, chain_edges.toDF("to", "beyond", "further"), ["to"], "left"
        )
        joined = workspace.store(joined, "chains")
        chain_edges = joined.select(
            "node",
            coalesce("beyond", "to").alias("to"),
            (col("length") + coalesce("further", lit(0))).alias("length"),
        )
        # Once the count stops falling, the remaining chains end in cycles and cannot reach the target.
        previous_count = extended_count
        extended_count = joined.filter(col("beyond").isNotNull()).count()
        if extended_count in (0, previous_count):
            return chain_edges.union(branch_edges)
