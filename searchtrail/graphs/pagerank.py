"""PageRank over the graph of user transitions between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from searchtrail.graphs.graph import Graph, propagate, split_hub_edges
from searchtrail.operators.reading import count_document_transitions
from searchtrail.operators.skew import join_split
from searchtrail.storage.scratch import Workspace, materialize

_STEPS_PER_PASS = 16


class NotConverged(RuntimeError):
    """Raised when the scores do not converge within the maximum number of passes."""


def document_pagerank(
    opens: DataFrame,
    damping: float = 0.85,
    tolerance: float = 5e-8,
    max_passes: int = 100,
) -> DataFrame:
    """Compute each opened document's PageRank score to within a relative `tolerance`.

    Teleportation is uniform over all documents, including from dangling nodes. The scores are
    therefore proportional to the solution of `visits = 1 + damping * (weighted incoming visits)`,
    and no iteration needs a global sum. Multiple iterations are chained between checkpoints.
    """
    graph = Graph.from_names(opens.select("doc_id"), count_document_transitions(opens))
    edges = split_hub_edges(
        _build_transition_edges(graph, damping), {"share": 1.0, "jump": 0.0}
    )
    incoming_visits = F.sum(col("jump") + col("share") * col("visits")).alias("visits")
    # The delta shrinks by roughly this factor on each pass, which bounds the remaining error.
    contraction = damping**_STEPS_PER_PASS

    visits = edges.select("node", lit(1.0).alias("visits")).distinct()
    with Workspace() as workspace:
        for pass_idx in range(max_passes):
            previous_visits = visits.toDF("node", "before")
            visits = propagate(edges, visits, [incoming_visits], _STEPS_PER_PASS)
            visits = workspace.store(visits, f"visits-{pass_idx % 2}")
            documents = visits.join(previous_visits, "node").filter(col("node") > 0)
            relative_delta = F.abs(1 - col("before") / col("visits"))
            max_delta, total_visits = documents.agg(
                F.max(relative_delta), F.sum("visits")
            ).first()
            if (max_delta or 0) * contraction / (1 - contraction) <= tolerance:
                scores = visits.select(
                    "node", (col("visits") / total_visits).alias("score")
                )
                return graph.named(materialize(scores, "pagerank"), "doc_id")
    raise NotConverged(f"PageRank did not reach {tolerance} in {max_passes} passes")


def _build_transition_edges(graph: Graph, damping: float) -> DataFrame:
    """Build edges with damped transition probabilities (`share`) and teleport self-loops (`jump`)."""
    out_weights = graph.edges.groupBy("node").agg(F.sum("steps").alias("leaving"))
    share = damping * col("steps") / col("leaving")
    transitions = join_split(graph.edges, out_weights, ["node"]).select(
        "node", "to", share.alias("share"), lit(0.0).alias("jump")
    )
    return transitions.union(graph.nodes.select("node", "node", lit(0.0), lit(1.0)))
