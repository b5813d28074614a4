"""Community detection in dense graphs using a parallel variant of the Louvain method.

A few hub documents co-occur with all others, so the graph is a single connected component and
plain label propagation collapses it into one community. Modularity only rewards edges beyond
those expected by chance, which keeps hubs from dominating.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from searchtrail.functions.arrays import explode_symmetric_pairs
from searchtrail.graphs.graph import Graph, relabel_nodes
from searchtrail.graphs.parcels import from_packed_blocks, to_packed_blocks
from searchtrail.graphs.sweeps import LouvainSweeper
from searchtrail.operators.archive import get_session_documents
from searchtrail.operators.skew import join_split
from searchtrail.storage.scratch import Workspace, materialize, materialize_if_nonempty

# Approximate number of edges per block of nodes processed together in a sweep.
BLOCK_EDGES = 500_000


def document_communities(opens: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Assign each opened document to a community, named after its highest-degree member.

    A higher `resolution` gives smaller communities. A document that never shares a session with
    another forms a singleton community.
    """
    return detect_item_communities(get_session_documents(opens), resolution).select(
        col("item").alias("doc_id"), "community", "community_size"
    )


def detect_item_communities(
    baskets: DataFrame, resolution: float = 1.0, tolerance: float = 0.01
) -> DataFrame:
    """Compute `item, degree, community, community_size` from distinct (basket, item) rows.

    The graph is bipartite, with both baskets and items as nodes. It connects every pair of items
    that share a basket using only one edge per row, regardless of basket size.
    """
    baskets = materialize(baskets.toDF("basket", "item"), "baskets")
    multi_item_baskets = join_split(
        baskets, baskets.groupBy("basket").count().filter("count > 1"), ["basket"]
    )
    links = multi_item_baskets.select(_node_struct("basket"), _node_struct("item"))
    graph = Graph.from_names(
        baskets.select(_node_struct("item")).union(links.select("basket")), links
    )
    edges = graph.edges.select(
        explode_symmetric_pairs("node", "to"), lit(1).alias("weight")
    )

    items = (
        graph.nodes.filter("name.kind = 'item'")
        .join(_compute_degrees(edges), "node", "left")
        .fillna(0)
    )
    items = items.select(
        col("name.id").alias("item"), "degree", col("node").alias("label")
    )
    # Items are two hops apart in the bipartite graph, so halve the resolution to compensate.
    items = _louvain(edges, items, resolution / 2, tolerance)
    communities = items.groupBy("label").agg(
        F.min(struct(-col("degree"), "item"))["item"].alias("community"),
        F.count("*").alias("community_size"),
    )
    return join_split(items, communities, ["label"]).drop("label")


def _node_struct(kind: str) -> Column:
    return struct(lit(kind).alias("kind"), col(kind).cast("string").alias("id")).alias(
        kind
    )


def _louvain(
    edges: DataFrame, rows: DataFrame, resolution: float, tolerance: float
) -> DataFrame:
    """Replace the node id in each row's `label` with its community id.

    Nodes move to the neighbouring community with the highest modularity gain until a full sweep
    gains less than `tolerance`. Communities are then contracted into the nodes of the next level,
    and this repeats until a whole level gains less than `tolerance`.
    """
    total_weight = edges.agg(F.sum("weight")).first()[0] or 1
    sweeper = LouvainSweeper(
        math.ceil(total_weight / BLOCK_EDGES),
        BLOCK_EDGES // 4,
        resolution / total_weight,
    )
    half_sweeps = count()
    with Workspace() as workspace:
        while True:
            degrees = workspace.store(_compute_degrees(edges), "degrees")
            hubs = materialize_if_nonempty(
                degrees.filter(col("degree") > sweeper.hub_degree), "hubs"
            )
            packed_labels = to_packed_blocks(
                degrees.withColumn("label", col("node")), sweeper.blocks
            )
            gain_history: list[float] = []
            while (
                len(gain_history) < 3
                or gain_history[-1] - gain_history[-3] >= tolerance
            ):
                packed_labels = workspace.store(
                    sweeper.sweep(edges, hubs, packed_labels, next(half_sweeps)),
                    "labels",
                )
                gain_history.append(
                    (packed_labels.agg(F.sum("earlier_gain")).first()[0] or 0)
                    / total_weight
                )
            labels = from_packed_blocks(
                packed_labels, "node", "degree", "label"
            ).filter("label != node")
            rows = relabel_nodes(rows, labels, "label")
            if gain_history[-1] < tolerance:
                return materialize(rows, "communities")
            rows = workspace.store(rows, "members")
            contracted = relabel_nodes(edges, labels, "node", "to").groupBy(
                "node", "to"
            )
            edges = workspace.store(
                contracted.agg(F.sum("weight").alias("weight")), "merged"
            )


def _compute_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.sum("weight").alias("degree"))
