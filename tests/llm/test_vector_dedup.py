from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from searchtrail.llm import queries
from searchtrail.llm.vector_dedup import HyperplaneLSH, find_near_duplicate_vectors
from tests.llm.corpus import (
    assert_query_matches_sql,
    connected_components,
    make_vectors_df,
)
from tests.support import sort_rows, collect_sorted_rows


def make_vector_at_cosine(rng, vector, cosine):
    """Return a random unit vector with the given cosine similarity to `vector`."""
    vector = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= (orthogonal @ vector) * vector
    return cosine * vector + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def similarity_adjacency_matrix(matrix):
    unit_vectors = matrix.astype(float) / np.linalg.norm(
        matrix.astype(float), axis=1, keepdims=True
    )
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(matrix), dtype=bool)


def test_dense_clusters_duplicates_and_chains_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = list(rng.normal(size=(150, 32)))
    vectors += [
        3 * make_vector_at_cosine(rng, vectors[0], rng.uniform(0.94, 1))
        for _ in range(150)
    ]
    vectors += [vectors[1]] * 40 + [vectors[-1]] * 5 + [rng.normal(size=32)]
    for _ in range(25):
        vectors.append(make_vector_at_cosine(rng, vectors[-1], 0.96))
    matrix = rng.permutation(np.array(vectors, np.float32))

    adjacency = similarity_adjacency_matrix(matrix)
    components = connected_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    result_df = find_near_duplicate_vectors(vectors_df, recall=1 - 1e-8, block_rows=50)
    assert collect_sorted_rows(result_df) == [
        (i, adjacency[i].sum(), components[i], components[i] == i) for i in components
    ]


def test_high_recall_at_threshold_and_no_matches_below_it(spark):
    rng = np.random.default_rng(2)
    originals = rng.normal(size=(1000, 64))
    perturbed = [
        make_vector_at_cosine(rng, vector, (0.9501, 0.9499)[i % 2])
        for i, vector in enumerate(originals)
    ]
    vectors_df = make_vectors_df(
        spark, enumerate(np.vstack([originals, perturbed]).tolist())
    )
    link_counts = np.array(
        collect_sorted_rows(
            find_near_duplicate_vectors(vectors_df), "vec_id", "n_links"
        )
    )[:, 1]
    assert (
        link_counts[0::2].mean() >= 0.99
        and link_counts.max() == 1
        and not link_counts[1::2].any()
    )


def test_edge_case_rows(spark):
    singletons = [
        None,
        None,
        [],
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, None],
        [math.nan, 1],
        [math.nan, 1],
    ]
    singletons += [[math.inf, 1], [math.inf, 1], [1, 2, 0], [-1, -2]]
    rows = [
        *enumerate(singletons),
        (None, [1, 2]),
        (20, [1, 2]),
        (20, [1, 2]),
        (21, [1e200, 2e200]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(len(singletons)), None]]
    expected += [(20, 2, 20, True), (20, 2, 20, True), (21, 2, 20, False)]
    assert collect_sorted_rows(
        find_near_duplicate_vectors(make_vectors_df(spark, rows, pa.float64()))
    ) == sort_rows(expected)


def test_empty_input(spark):
    assert find_near_duplicate_vectors(make_vectors_df(spark, [])).collect() == []


def test_larger_inputs_use_more_hash_bits_at_the_same_recall():
    bit_collision_prob = 1 - math.acos(0.95) / math.pi
    small_lsh, large_lsh = (
        HyperplaneLSH.sized_for(count, 0.95, 0.99) for count in (10**4, 10**9)
    )
    assert small_lsh.bits < large_lsh.bits
    assert all(
        (1 - bit_collision_prob**lsh.bits) ** lsh.tables <= 0.01
        for lsh in (small_lsh, large_lsh)
    )


def test_signatures_distinguish_near_duplicates_from_unrelated_vectors(spark):
    rng = np.random.default_rng(3)
    originals = rng.normal(size=(500, 64))
    vectors = np.vstack(
        [originals, [make_vector_at_cosine(rng, vector, 0.95) for vector in originals]]
    )
    lsh = HyperplaneLSH.sized_for(len(vectors), 0.95, 0.999)
    signature = lsh.hashes("embedding")["signature"].alias("signature")
    signatures_df = make_vectors_df(spark, enumerate(vectors.tolist())).select(
        "vec_id", signature
    )
    signs = lsh.signs(signatures_df.toArrow().sort_by("vec_id"))
    is_close = (signs[:500, None] != signs[500:]).sum(axis=2) <= lsh.max_flips
    assert is_close.diagonal().all() and is_close.sum() <= 505


def test_threshold_of_one_matches_only_identical_directions(spark):
    result_df = find_near_duplicate_vectors(
        make_vectors_df(spark, enumerate([[3, 4], [6, 8], [3, 4.1]])), 1
    )
    assert collect_sorted_rows(result_df, "n_links", "component_id") == [
        (0, 2),
        (1, 0),
        (1, 0),
    ]


def test_query_matches_sql(spark, medium_data):
    assert_query_matches_sql(spark, queries.embedding_near_dedup, medium_data)
