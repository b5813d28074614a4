"""A graph backed by materialized node and edge tables, with shared message-passing helpers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from searchtrail.operators.ordering import with_global_row_number
from searchtrail.operators.skew import join_split
from searchtrail.storage.scratch import materialize, materialize_if_nonempty

# Nodes with an out-degree above this threshold are treated as hubs.
MAX_FANOUT = 20_000

_SIGN_BIT = -(1 << 63)


@dataclass(frozen=True)
class Graph:
    """Directed graph: `nodes` maps `name` to a 1-based `node` id; `edges` link `node` to `to`."""

    nodes: DataFrame
    edges: DataFrame

    @classmethod
    def from_names(cls, names: DataFrame, edges: DataFrame) -> Graph:
        """Assign ids to the distinct `names` and map the first two columns of `edges` to them.

        Ids follow the sort order of the names, so results do not depend on partitioning.
        """
        nodes = with_global_row_number(
            names.toDF("name").distinct(), ["name"], "node"
        ).select("name", "node")
        for name_col, id_col in zip(edges.columns, ("node", "to")):
            edges = join_split(edges, nodes.toDF(name_col, id_col), [name_col]).drop(
                name_col
            )
        return cls(nodes, materialize(edges, "edges"))

    def named(self, values: DataFrame, name: str) -> DataFrame:
        """Left join `values` onto all nodes, replacing node ids with their names."""
        return self.nodes.toDF(name, "node").join(values, "node", "left").drop("node")


def split_hub_edges(
    edges: DataFrame, passthrough_attrs: Mapping[str, float]
) -> DataFrame:
    """Distribute each hub's outgoing edges across relay nodes and materialize the result.

    Hub-to-relay edges take their other column values from `passthrough_attrs`, and relays forward
    the hub's value one step later. This limits each node's fan-out, so `propagate` has no hot join
    keys. Relay nodes have negative ids.
    """
    num_relays = col("relays")
    hubs = edges.groupBy("node").agg(ceil(count("*") / MAX_FANOUT).alias("relays"))
    hubs = materialize_if_nonempty(hubs.filter(num_relays > 1), "hubs")

    def make_relay_id(salt: Column) -> Column:
        return xxhash64("node", salt).bitwiseOR(_SIGN_BIT)

    is_relayed = num_relays.isNotNull() & (col("node") != col("to"))
    source = when(
        is_relayed, make_relay_id(pmod(xxhash64("to"), num_relays))
    ).otherwise(col("node"))
    routed_edges = join_split(edges, hubs, ["node"], "left").withColumn("node", source)
    relay_edges = hubs.withColumn(
        "to", explode(sequence(lit(0), num_relays - 1))
    ).withColumns(
        {
            "to": make_relay_id(col("to")),
            **{name: lit(value) for name, value in passthrough_attrs.items()},
        }
    )
    return materialize(
        routed_edges.unionByName(relay_edges).select(edges.columns), "routed"
    )


def propagate(
    edges: DataFrame, values: DataFrame, agg_exprs: Sequence[Column], steps: int
) -> DataFrame:
    """Repeatedly send node values along edges from `split_hub_edges` and aggregate by destination.

    Each step costs one shuffle: the aggregation leaves the values partitioned by the next join's
    key, and all steps reuse a single shuffle of the edges.
    """
    for _ in range(steps):
        values = (
            edges.join(values, "node").groupBy(col("to").alias("node")).agg(*agg_exprs)
        )
    return values


def relabel_nodes(rows: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Replace the node ids in `columns` with their `label`, keeping ids that have no label."""
    for column in columns:
        mapping = labels.select(col("node").alias(column), col("label").alias("_label"))
        joined = join_split(rows, mapping, [column], "left")
        rows = joined.withColumn(column, coalesce("_label", column)).drop("_label")
    return rows
