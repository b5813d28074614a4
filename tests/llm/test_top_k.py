from __future__ import annotations

import math

import numpy as np
import pytest

from searchtrail.llm import queries
from searchtrail.llm.top_k import (
    BlockIndex,
    shard_by_id_range,
    quantize_vectors,
    find_top_k_matches,
)
from tests.llm.corpus import assert_query_matches_sql, make_vectors_df
from tests.support import collect_sorted_rows


def brute_force(rows, query_modulus, k):
    quantized = {
        vec_id: [math.floor(256 * component) for component in vector]
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and None not in vector
        and all(map(math.isfinite, vector))
    }
    matches = []
    for query_id in sorted(
        vec_id for vec_id in quantized if vec_id % query_modulus == 0
    ):
        candidate_ids = (vec_id for vec_id in quantized if vec_id != query_id)
        scored = [
            (-sum(a * b for a, b in zip(quantized[query_id], quantized[i])), i)
            for i in candidate_ids
        ]
        top_k = enumerate(sorted(scored)[:k], 1)
        matches += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return matches


@pytest.mark.parametrize(
    "spread", [0.004, 1, 3000], ids=["many ties", "usual", "beyond 24 bits"]
)
def test_sharded_search_with_edge_case_rows_matches_brute_force(spark, spread):
    matrix = np.random.default_rng(1).normal(0, spread, (400, 6)).astype(np.float32)
    matrix[100:230] = matrix[7]
    edge_cases = [None, [], [0] * 6, [1.5], [None] * 6, [math.nan] * 6, [-math.inf] * 6]
    rows = [
        *enumerate(matrix.tolist(), -14),
        *zip(range(700, 800, 7), edge_cases),
        (None, [9.0] * 6),
    ]
    rows += rows[:3]
    quantized_df = quantize_vectors(make_vectors_df(spark, rows))
    matches_df = find_top_k_matches(
        quantized_df.filter("vec_id % 7 = 0"),
        quantized_df,
        k=5,
        block_rows=4,
        shard_values=300,
    )
    assert collect_sorted_rows(matches_df) == brute_force(rows, 7, 5)


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(0, [1.0]), (1, [-1.0]), (2, [0.5])]]
)
def test_fewer_than_k_candidates(spark, rows):
    quantized_df = quantize_vectors(make_vectors_df(spark, rows))
    assert collect_sorted_rows(
        find_top_k_matches(quantized_df, quantized_df, k=5)
    ) == brute_force(rows, 1, 5)


def test_prunes_most_blocks_when_adjacent_ids_have_similar_vectors():
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.integers(-99, 99, (100, 16)), 40, axis=0) + rng.integers(
        -5, 5, (4000, 16)
    )
    index = BlockIndex(np.arange(4000), vectors, 8)
    query_ids = np.arange(0, 4000, 100)
    _, _, scores = index.search(query_ids, vectors[query_ids], 5)

    exact_scores = vectors[query_ids] @ vectors.T
    exact_scores[np.arange(len(query_ids)), query_ids] = exact_scores.min()
    assert scores.tolist() == np.sort(exact_scores)[:, :-6:-1].ravel().tolist()
    assert index.blocks_scored < 0.05 * len(query_ids) * 500


def test_range_shards_are_balanced_despite_id_gaps_and_skew(spark):
    ids = [*range(100), *[100] * 100, *range(10**15, 10**15 + 100)]
    quantized_df = quantize_vectors(
        make_vectors_df(spark, [(vec_id, [i]) for i, vec_id in enumerate(ids)])
    )
    sharded_df, num_shards = shard_by_id_range(
        quantized_df, "shard", shard_values=60, at_least=1
    )
    assert num_shards == 10
    assert collect_sorted_rows(sharded_df, "shard", "vec_id") == [
        (i // 30, vec_id) for i, vec_id in enumerate(ids)
    ]


def test_query_matches_sql(spark, large_data):
    assert_query_matches_sql(spark, queries.exact_top_k, large_data)
