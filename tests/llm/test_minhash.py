from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from searchtrail.llm import queries
from searchtrail.llm.components import find_connected_components
from searchtrail.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from searchtrail.storage.scratch import Workspace
from tests.llm.corpus import (
    assert_query_matches_sql,
    connected_components,
    make_documents_df,
    random_text,
    random_words,
)
from tests.support import sort_rows, collect_sorted_rows


def brute_force(rows, shingle_size, threshold):
    def extract_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(1, len(words) - shingle_size + 1))
        return {tuple(words[start : start + shingle_size]) for start in starts} - {()}

    shingle_sets = [(doc_id, extract_shingles(text)) for doc_id, text in rows]
    sets_with_id = [
        (doc_id, shingles) for doc_id, shingles in shingle_sets if doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, shingles_a), (b, shingles_b) in combinations(sets_with_id, 2)
        if (overlap := len(shingles_a & shingles_b))
        and overlap
        >= Fraction(threshold) * (len(shingles_a) + len(shingles_b) - overlap)
    ]
    roots = connected_components(dict(sets_with_id), edges)
    return sort_rows(
        (doc_id, len(shingles), roots.get(doc_id), roots.get(doc_id) == doc_id)
        for doc_id, shingles in shingle_sets
    )


def test_clusters_near_threshold_and_edge_cases_match_brute_force(spark):
    rng = random.Random(1)
    texts = []
    for length, num_variants in ((150, 120), (40, 30), (900, 12)):
        variants = [random_words(rng, length)]
        for _ in range(num_variants):
            edited = list(rng.choice(variants))
            for _ in range(rng.randint(0, length // 25)):
                edited[rng.randrange(length)] = random_words(rng, 1)[0]
            variants.append(edited)
        texts += map(" ".join, variants)
    footer = random_text(rng, 40)
    window_words = random_words(rng, 400)
    texts += [f"{random_text(rng, rng.randint(1, 12))} {footer}" for _ in range(80)]
    texts += [" ".join(window_words[start : start + 100]) for start in range(0, 300, 7)]
    # A Jaccard similarity of 17/20 exactly meets the threshold; 16/19 falls just below it.
    at_threshold = random_words(rng, 22)
    below_threshold = random_words(rng, 21)
    texts += map(
        " ".join,
        (at_threshold, at_threshold[:19], below_threshold, below_threshold[:18]),
    )
    long_text = random_text(rng, 150_000)
    texts += [
        long_text,
        f"{long_text} end",
        f"{long_text[:300_000]} {random_text(rng, 20_000)}",
    ]
    texts += [
        None,
        None,
        "",
        " \t\n",
        "One",
        "one\x0b",
        "one two",
        "ONE\r\nTWO",
        "É",
        "é",
        "a\xa0b",
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    rows += [
        rows[0],
        rows[0],
        (None, "one"),
        (None, None),
        (900, "one"),
        (900, "one two"),
    ]

    actual = find_near_duplicates(
        make_documents_df(spark, rows), MinHashConfig(3, 0.85), block_rows=40
    )
    assert collect_sorted_rows(actual) == brute_force(rows, 3, "0.85")


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = random_text(random.Random(2), 100)
    rows = [
        (4, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (3, None),
        (5, ""),
        (None, text),
    ]
    docs = make_documents_df(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == sort_rows(rows[2:])


def test_empty_input(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_lsh_config_bounds_false_negative_rate_and_hashing_cost():
    size = MinHashConfig(3, 0.85).collection_size
    assert 2 * (1 - 0.85**3) ** size <= 1e-5 and size**2 > 6 * 2 * size
    with pytest.raises(ValueError):
        MinHashConfig(threshold=0)


def test_connected_components_of_long_paths_and_star_graphs(spark):
    shuffled = random.Random(3).sample(range(1000, 1200), 200)
    edges = [
        *pairwise(range(200)),
        *pairwise(shuffled),
        *((9999, node) for node in range(2000, 2300)),
    ]
    with Workspace() as workspace:
        actual = dict(
            find_connected_components(spark.createDataFrame(edges), workspace).collect()
        )
    expected = connected_components({node for edge in edges for node in edge}, edges)
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_query_matches_reference_sql(spark, medium_data):
    assert_query_matches_sql(spark, queries.minhash_near_dedup, medium_data)
