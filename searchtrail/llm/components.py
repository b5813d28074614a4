"""Cluster duplicates into connected components, each identified by its smallest id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from searchtrail.operators.skew import join_split
from searchtrail.storage.scratch import Workspace


def find_connected_components(pairs: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each non-root `node` with the smallest id in its component as `component_id`.

    Every edge points to its smaller endpoint. In each iteration, a node takes its smallest neighbor
    as its parent and reattaches its other outgoing edges to that parent; pointer jumping then
    advances every edge by one node. Chains halve each time, until only stars remain. Adjacency
    lists are never collected, so high-degree nodes are not a bottleneck.
    """
    id_columns = pairs.columns
    node = col("node")
    to = col("to")
    parent = col("parent")
    edges = pairs.select(
        greatest(*id_columns).alias("node"), least(*id_columns).alias("to")
    )
    edges = workspace.store(edges.filter(node != to), "components")
    while True:
        parents = edges.groupBy("node").agg(F.min("to").alias("parent"))
        joined = join_split(edges, parents, ["node"])
        joined = join_split(
            joined, parents.toDF("parent", "grandparent"), ["parent"], "left"
        )
        updated_edges = joined.select(
            when(to == parent, node).otherwise(to).alias("node"),
            coalesce("grandparent", "parent").alias("to"),
            ((to != parent) | col("grandparent").isNotNull()).alias("moved"),
        )
        updated_edges = updated_edges.groupBy("node", "to").agg(
            F.max("moved").alias("moved")
        )
        updated_edges = workspace.store(updated_edges, "components")
        edges = updated_edges.drop("moved")
        if not updated_edges.filter("moved").count():
            return edges.toDF("node", "component_id")


def with_component(df: DataFrame, key: str, components: DataFrame) -> DataFrame:
    """Add `component_id` and a `kept` flag that marks the smallest id in each component.

    A row whose `key` is null has no component and is kept.
    """
    joined = join_split(df, components.toDF(key, "component_id"), [key], "left")
    return joined.select(
        *df.columns,
        coalesce("component_id", key).alias("component_id"),
        col("component_id").isNull().alias("kept"),
    )
