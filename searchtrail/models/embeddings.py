"""Document embeddings in which documents read in similar contexts have high cosine similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    desc,
    expr,
    lit,
    sqrt,
    transform,
    try_divide,
    zip_with,
)

from searchtrail.graphs.graph import Graph, propagate, split_hub_edges
from searchtrail.operators.reading import build_document_adjacency
from searchtrail.operators.skew import join_split


def document_vectors(
    opens: DataFrame, dimensions: int = 32, steps: int = 3
) -> DataFrame:
    """Compute an L2-normalized embedding `vector` for every opened document.

    Vectors are initialized with random signs, then repeatedly updated to the weighted mean over
    documents opened immediately before or after. The result is a random projection of the endpoint
    distribution of a short random walk (Chen et al., "Fast and Accurate Network Embeddings via Very
    Sparse Random Projection", 2019). The vectors are never collected to the driver, so there is no
    limit on the number of documents.
    """
    graph = Graph.from_names(opens.select("doc_id"), build_document_adjacency(opens))
    edges = graph.edges.select("node", "to", "steps")
    edges = edges.union(graph.nodes.select("node", "node", lit(1)))
    degrees = edges.groupBy("node").agg(F.sum("steps").alias("degree"))
    # Down-weight edges of high-degree documents, which carry little signal about any one neighbour.
    weight = (F.col("steps") / sqrt("degree")).alias("weight")
    weighted_edges = join_split(edges, degrees, ["node"]).select("node", "to", weight)
    split_edges = split_hub_edges(weighted_edges, {"weight": 1.0})

    # Documents seen only once or twice are noisy, so their initial vectors get a smaller magnitude.
    scaled_nodes = graph.nodes.join(degrees, "node").withColumn(
        "size", F.pow("degree", 0.25)
    )
    dim_cols = [f"x{i}" for i in range(dimensions)]
    init_exprs = [
        f"if(xxhash64('{col}', name) < 0, -size, size) AS {col}" for col in dim_cols
    ]
    means = [expr(f"sum(weight * {col}) / sum(weight) AS {col}") for col in dim_cols]
    smoothed = propagate(
        split_edges, scaled_nodes.selectExpr("node", *init_exprs), means, steps
    )

    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))
    unit = transform(
        "vector", lambda x: coalesce(try_divide(x, "length"), x).cast("float")
    )
    vectors = smoothed.select("node", array(*dim_cols).alias("vector")).withColumn(
        "length", norm
    )
    return graph.named(vectors.select("node", unit.alias("vector")), "doc_id")


def most_similar(vectors: DataFrame, doc_id: str, top_n: int = 10) -> DataFrame:
    """Return the `top_n` other documents with the highest cosine `similarity` to `doc_id`."""
    query_row = vectors.filter(F.col("doc_id") == doc_id).first()
    if query_row is None:
        raise KeyError(f"no vector for document {doc_id!r}")
    products = zip_with("vector", lit(query_row["vector"]), lambda a, b: a * b)
    similarity = aggregate(products, lit(0.0), lambda acc, x: acc + x)
    return (
        vectors.filter(F.col("doc_id") != doc_id)
        .select("doc_id", similarity.alias("similarity"))
        .orderBy(desc("similarity"), "doc_id")
        .limit(top_n)
    )
