"""Exact top-k inner-product search with block-max pruning.

Candidates are sorted by id and partitioned into shards, and each shard into small blocks. Each
dimension maps to two terms, one per sign, and each block stores the maximum of every term. The dot
product of a query's weights with those maxima is an upper bound on all scores in the block. Blocks
are scored through their forward indexes in descending order of upper bound, until the next bound
falls below the query's k-th score.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    sequence,
    size,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from searchtrail.llm.batches import as_matrix
from searchtrail.llm.columns import is_finite_vector
from searchtrail.operators.ordering import with_global_row_number, top_n_per_group

# Target number of vector components a task holds in memory per side (queries and candidates).
SHARD_VALUES = 2 << 20

_QUERIES_PER_BATCH = 64
_VALUES_PER_BATCH = 1 << 20
_NO_SCORE = -(2**63) + 1
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Return `vec_id` and integer `terms`, quantizing each component x to floor(scale * x).

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    terms = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return vectors.where(is_finite_vector("embedding")).select(
        "vec_id", terms.alias("terms")
    )


def find_top_k_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    block_rows: int = 8,
    shard_values: int = SHARD_VALUES,
) -> DataFrame:
    """Return each query's top `k` matches by inner product as `query_id, rank, vec_id, score`.

    Both inputs have `vec_id` and integer `terms`, as returned by `quantize_vectors`. Both are
    partitioned into shards of bounded size and every query shard searches every candidate shard,
    so neither input is broadcast or has to be small.

    Ties are broken by the smaller id. A query never matches its own id, and returns fewer than `k`
    rows if there are too few candidates. Short or empty vectors are zero-padded. Rows with a null
    id, vector or term are dropped, as are duplicate rows. Different vectors with the same id are
    separate candidates, but share one ranking as queries. Empty input produces empty output. An
    error is raised if the terms are large enough that a score could overflow 64 bits.
    """
    if min(k, block_rows, shard_values) < 1:
        raise ValueError("k, block_rows and shard_values must be positive")
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    queries, num_query_shards = shard_by_id_range(
        queries, "query_shard", shard_values, at_least=1
    )
    candidates, num_candidate_shards = shard_by_id_range(
        candidates, "shard", shard_values, math.ceil(parallelism / num_query_shards)
    )

    def search_shard_pair(query_shard: pa.Table, candidate_shard: pa.Table) -> pa.Table:
        return _search_shard(query_shard, candidate_shard, k, block_rows)

    def replicate_and_group(df: DataFrame, shard_col: str, num_copies: int):
        shard_ids = sequence(lit(0).cast("long"), lit(num_copies - 1).cast("long"))
        return df.withColumn(shard_col, explode(shard_ids)).groupBy(
            "query_shard", "shard"
        )

    shard_pairs = replicate_and_group(queries, "shard", num_candidate_shards).cogroup(
        replicate_and_group(candidates, "query_shard", num_query_shards)
    )
    hits = shard_pairs.applyInArrow(search_shard_pair, from_arrow_schema(_HITS_SCHEMA))
    top_hits = top_n_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k)
    return top_hits.select("query_id", col("place").alias("rank"), "vec_id", "score")


def shard_by_id_range(
    df: DataFrame, shard_col: str, shard_values: int, at_least: int
) -> tuple[DataFrame, int]:
    """Return the distinct valid rows with their shard id in `shard_col`, and the shard count.

    Shards are contiguous ranges in id order with equal row counts. This keeps neighbouring ids in
    the same block regardless of the shard count, and avoids skew from id gaps or a hot id.
    """
    is_valid = col("vec_id").isNotNull() & forall(
        "terms", lambda term: term.isNotNull()
    )
    typed = df.where(is_valid).select(
        col("vec_id").cast("long"), col("terms").cast("array<long>")
    )
    ordered = with_global_row_number(
        typed.distinct(), ["vec_id", xxhash64("terms")], "number"
    )
    num_rows, num_values = ordered.agg(count("*"), F.sum(size("terms") + 1)).first()
    num_shards = max(at_least, math.ceil((num_values or 0) / shard_values))
    shard_id = floor((col("number") - 1) / max(1, math.ceil(num_rows / num_shards)))
    return ordered.select("vec_id", "terms", shard_id.alias(shard_col)), num_shards


class BlockIndex:
    """Block-partitioned forward index for one shard, with per-block term maxima."""

    def __init__(self, ids: np.ndarray, terms: np.ndarray, block_rows: int) -> None:
        # Pad the last block by repeating the last row; `is_real` masks out the padding.
        order = np.pad(np.argsort(ids), (0, -len(ids) % block_rows), "edge")
        self.is_real = (np.arange(len(order)) < len(ids)).reshape(-1, block_rows)
        self.ids = ids[order].reshape(-1, block_rows)
        self.forward = terms[order].reshape(len(self.ids), block_rows, -1)
        self.maxima = np.hstack([self.forward.max(axis=1), -self.forward.min(axis=1)])
        self.blocks_scored = 0

    def search(
        self, query_ids: np.ndarray, weights: np.ndarray, k: int
    ) -> list[np.ndarray]:
        """Return query ids, candidate ids and scores for the top `k` matches of each query."""
        bounds = (np.maximum(np.hstack([weights, -weights]), 0) @ self.maxima.T).astype(
            np.int64
        )
        order = np.argsort(-bounds, axis=1)
        scores = np.full((len(weights), k), _NO_SCORE)
        ids = np.zeros_like(scores)

        max_blocks = max(1, _VALUES_PER_BATCH // (len(weights) * self.forward[0].size))
        active, offset = np.arange(len(weights)), 0
        while offset < len(self.forward):
            # A block whose bound equals the k-th score may still contain a tie with a smaller id.
            active = active[bounds[active, order[active, offset]] >= scores[active, -1]]
            if not len(active):
                break
            blocks = order[active, offset : offset + min(offset + 1, max_blocks)]
            vectors = self.forward[blocks].reshape(len(active), -1, weights.shape[1])
            new_scores = (vectors @ weights[active, :, None])[..., 0].astype(np.int64)
            new_ids = self.ids[blocks].reshape(new_scores.shape)
            is_not_self = new_ids != query_ids[active, None]
            is_valid = self.is_real[blocks].reshape(new_scores.shape) & is_not_self
            idx = np.nonzero(is_valid & (new_scores >= scores[active, -1:]))
            scores, ids = _merge_top_k(
                scores, ids, active[idx[0]], new_scores[idx], new_ids[idx]
            )
            offset += blocks.shape[1]
            self.blocks_scored += blocks.size

        query_idx, rank = np.nonzero(scores != _NO_SCORE)
        return [query_ids[query_idx], ids[query_idx, rank], scores[query_idx, rank]]


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    query_idx: np.ndarray,
    new_scores: np.ndarray,
    new_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new matches into each query's top k and return the updated scores and ids."""
    num_queries, k = scores.shape
    query_idx = np.append(np.repeat(np.arange(num_queries), k), query_idx)
    scores = np.append(scores, new_scores)
    ids = np.append(ids, new_ids)
    order = np.lexsort((ids, -scores, query_idx))
    top_k = order[
        np.searchsorted(query_idx[order], np.arange(num_queries))[:, None]
        + np.arange(k)
    ]
    return scores[top_k], ids[top_k]


def _search_shard(
    queries: pa.Table, candidates: pa.Table, k: int, block_rows: int
) -> pa.Table:
    if not len(queries) or not len(candidates):
        return _HITS_SCHEMA.empty_table()
    term_columns = (queries["terms"], candidates["terms"])
    dim = max(
        1, *(pc.max(pc.list_value_length(column)).as_py() for column in term_columns)
    )
    weights, terms = (as_matrix(column, dim) for column in term_columns)

    score_bound = np.abs(weights, dtype=float).max(axis=0) @ np.abs(
        terms, dtype=float
    ).max(axis=0)
    if score_bound >= 2**63:
        raise OverflowError("the terms are so large that a score may not fit 64 bits")
    # float32 is fastest, and is exact for integers of up to 24 bits.
    exact_dtype = np.float32 if score_bound < 2**24 else np.int64
    index = BlockIndex(
        candidates["vec_id"].to_numpy(), terms.astype(exact_dtype), block_rows
    )

    query_ids, weights = queries["vec_id"].to_numpy(), weights.astype(exact_dtype)
    batches = (
        slice(i, i + _QUERIES_PER_BATCH)
        for i in range(0, len(queries), _QUERIES_PER_BATCH)
    )
    hits = (index.search(query_ids[batch], weights[batch], k) for batch in batches)
    return pa.concat_tables(pa.table(columns, schema=_HITS_SCHEMA) for columns in hits)
