"""Small synthetic corpora and brute-force reference helpers."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from searchtrail.llm.queries import get_reference_sql
from tests.support import sort_rows, collect_sorted_rows

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row key size score kept member rank place text_2 line lost copies component_id document "
    "strength quality ids spans findings terms bucket value weight _route a.b"
).split()


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *string_columns: str
) -> DataFrame:
    """Build a DataFrame of `doc_id`, `text` and `string_columns`, plus `CONFLICTING_COLUMNS`."""
    schema = pa.schema(
        {"doc_id": pa.int64(), **dict.fromkeys(["text", *string_columns], pa.string())}
    )
    return _make_df_with_extra_columns(spark, rows, schema)


def make_vectors_df(
    spark: SparkSession, rows: Iterable[tuple], element_type=pa.float32()
) -> DataFrame:
    """Build a DataFrame of `vec_id` and `embedding`, plus `CONFLICTING_COLUMNS`."""
    return _make_df_with_extra_columns(
        spark,
        rows,
        pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(element_type)}),
    )


def _make_df_with_extra_columns(
    spark: SparkSession, rows: Iterable[tuple], schema: pa.Schema
) -> DataFrame:
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_cols = [lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .select(extra_cols[0], "*", *extra_cols[1:])
    )


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet")
            .select(columns)
            .to_pydict()
            .values()
        )
    )


def random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def random_text(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(random_words(rng, count, alphabet))


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def assert_query_matches_sql(spark: SparkSession, query, data_dir: str) -> None:
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        cursor = conn.execute(get_reference_sql(query.__name__))
        columns = [column[0] for column in cursor.description]
        expected = cursor.fetchall()
    result = query(spark, data_dir)
    assert result.columns == columns
    assert collect_sorted_rows(result) == sort_rows(expected)
