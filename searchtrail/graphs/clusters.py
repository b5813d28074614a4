"""Topic clusters: connected components of the query-document click graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from searchtrail.functions.arrays import explode_symmetric_pairs
from searchtrail.graphs.graph import Graph, propagate, relabel_nodes, split_hub_edges
from searchtrail.operators.query_documents import find_recurring_pairs
from searchtrail.operators.skew import join_split
from searchtrail.storage.scratch import materialize

QUERY, DOCUMENT = "query", "document"

_STEPS_PER_PASS = 5


def query_document_clusters(quick_searches: DataFrame, opens: DataFrame) -> DataFrame:
    """Return each connected query and document with its cluster's minimum query key and size.

    A query is connected to a document if it led to that document in at least two sessions.
    """
    edges = find_recurring_pairs(quick_searches, opens).select(
        _member_struct(QUERY, "query_key"), _member_struct(DOCUMENT, "doc_id")
    )
    edges = materialize(edges, "connections")
    graph = Graph.from_names(edges.select(explode(array(QUERY, DOCUMENT))), edges)

    members = graph.named(connected_components(graph), "name").select(
        "name.*", "component"
    )
    members = materialize(members, "members")
    clusters = members.groupBy("component").agg(
        F.min(when(col("member_kind") == QUERY, col("member"))).alias("cluster_key"),
        count("*").alias("cluster_size"),
    )
    return join_split(members, clusters, ["component"]).drop("component")


def connected_components(graph: Graph) -> DataFrame:
    """Assign a `component` id to each `node`, treating edges as undirected.

    In each pass, every node takes the label with the lowest hash within a few hops, and nodes with
    the same label are contracted. The graph shrinks by a constant factor each time, so the number
    of passes grows with the logarithm of its size rather than with its diameter.
    """
    components = graph.nodes.select("node", col("node").alias("component"))
    edges, passes = graph.edges, 0
    while not edges.isEmpty():
        passes += 1
        endpoints = explode(array("node", "to"))
        nodes = edges.select(endpoints.alias("node")).distinct()
        adjacency = edges.select(explode_symmetric_pairs("node", "to")).union(
            nodes.select("node", "node")
        )
        min_hash_label = min_by("label", xxhash64(lit(passes), "label")).alias("label")
        initial_labels = nodes.withColumn("label", col("node"))
        labels = propagate(
            split_hub_edges(adjacency, {}),
            initial_labels,
            [min_hash_label],
            _STEPS_PER_PASS,
        )
        labels = materialize(labels, "labels")

        components = relabel_nodes(components, labels, "component")
        contracted = relabel_nodes(edges, labels, "node", "to").filter(
            col("node") != col("to")
        )
        edges = materialize(contracted.distinct(), "merged")
    return components


def _member_struct(kind: str, column: str) -> Column:
    return struct(lit(kind).alias("member_kind"), col(column).alias("member")).alias(
        kind
    )
