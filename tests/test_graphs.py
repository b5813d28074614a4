"""Test graph jobs against NumPy and SQL references and synthetic graphs of known structure."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from searchtrail.graphs import graph
from searchtrail.graphs.pagerank import NotConverged, document_pagerank
from searchtrail.plans import learning
from searchtrail.sources.tables import Tables
from tests.support import (
    assert_matches_sql,
    parametrize_queries,
    open_row,
    make_clustered_opens,
    quick,
    make_open_rows,
    collect_sorted_rows,
    fetch_sql_rows,
    write_tables,
)


def reference_pagerank(data_dir: str) -> dict[str, float]:
    """Compute PageRank by power iteration, running well past convergence."""
    docs = [
        doc_id
        for (doc_id,) in fetch_sql_rows(data_dir, "SELECT DISTINCT doc_id FROM visits")
    ]
    doc_index = {doc_id: index for index, doc_id in enumerate(docs)}
    edges = [
        (doc_index[a], doc_index[b])
        for a, b in fetch_sql_rows(data_dir, "FROM reading_steps")
    ]
    source, target = np.array(edges, dtype=int).reshape(-1, 2).T
    out_degree = np.bincount(source, minlength=len(docs))
    scores = uniform = np.ones(len(docs)) / max(len(docs), 1)
    for _ in range(300):
        contributions = 0.85 * np.bincount(
            target, scores[source] / out_degree[source], len(docs)
        )
        scores = contributions + (1 - contributions.sum()) * uniform
    return dict(zip(docs, scores))


@parametrize_queries("document_pagerank")
def test_pagerank_converges(result, any_data):
    scores = dict(collect_sorted_rows(result))
    assert scores == pytest.approx(reference_pagerank(any_data), rel=1e-7, abs=0)


def test_pagerank_without_edges_is_uniform(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, open_events=make_open_rows([["A_1", "A_1"], ["B_1"]])
    )
    assert collect_sorted_rows(learning.document_pagerank(spark, data_dir)) == [
        ("A_1", 0.5),
        ("B_1", 0.5),
    ]


def test_pagerank_raises_when_not_converged(spark, messy_data):
    with pytest.raises(NotConverged):
        document_pagerank(Tables(spark, messy_data).opens, max_passes=1)


def test_max_fanout_does_not_affect_results(spark, messy_data, monkeypatch):
    monkeypatch.setattr(graph, "MAX_FANOUT", 3)
    scores = dict(collect_sorted_rows(learning.document_pagerank(spark, messy_data)))
    assert scores == pytest.approx(reference_pagerank(messy_data), rel=1e-7, abs=0)
    for query in (learning.hops_to_target_document, learning.query_document_clusters):
        assert_matches_sql(query(spark, messy_data), query.__name__, messy_data)


def test_hops_along_a_very_long_chain(spark, tmp_path):
    chain = [f"D_{hops}" for hops in range(5000, 0, -1)] + ["ACC_45616", "after"]
    cycle = ["into", "X_1", "X_2", "X_3", "X_1"]
    data_dir = write_tables(
        tmp_path, open_events=make_open_rows([chain, cycle, ["D_4000", "D_3000"]])
    )
    actual = {
        doc: rest
        for doc, *rest in collect_sorted_rows(
            learning.hops_to_target_document(spark, data_dir)
        )
    }
    assert actual["ACC_45616"] == [0, None]
    assert actual["D_3999"] == [3999, "D_3998"]
    assert actual["D_4000"] == [3001, "D_3000"]
    assert actual["D_5000"] == [4001, "D_4999"]
    assert all(actual[doc] == [None, None] for doc in [*cycle, "after"])


def test_a_very_long_path_is_one_cluster(spark, tmp_path):
    edges = [(i, i + offset) for i in range(1000) for offset in (0, 1)] * 2
    data_dir = write_tables(
        tmp_path,
        quick_events=[
            quick(session_id, 1, f"q{key:04}")
            for session_id, (key, _) in enumerate(edges)
        ],
        open_events=[
            open_row(session_id, 2, f"D_{doc}")
            for session_id, (_, doc) in enumerate(edges)
        ],
    )
    clusters_df = learning.query_document_clusters(spark, data_dir)
    assert (
        collect_sorted_rows(clusters_df, "cluster_key", "cluster_size")
        == [("q0000", 2001)] * 2001
    )


@pytest.mark.parametrize(
    "query",
    [
        learning.document_communities,
        learning.document_vectors,
        learning.next_document_recommendations,
    ],
)
def test_gaps_in_seq_do_not_affect_results(spark, tmp_path, query):
    sessions = [
        ["A_1", "A_2", "A_3", "A_4"],
        ["A_3", "A_1", "B_1"],
        ["B_1", "B_2", "B_3", "B_4"],
    ]
    dense_rows = make_open_rows(sessions)
    sparse_rows = [
        (session_id, 5000 * seq, *rest) for session_id, seq, *rest in dense_rows
    ]
    expected = collect_sorted_rows(
        query(spark, write_tables(tmp_path / "dense", open_events=dense_rows))
    )
    assert (
        collect_sorted_rows(
            query(spark, write_tables(tmp_path / "sparse", open_events=sparse_rows))
        )
        == expected
    )


def test_recovers_planted_communities_despite_a_hub(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, open_events=make_clustered_opens(random.Random(3))
    )
    actual = {
        doc: rest
        for doc, *rest in collect_sorted_rows(
            learning.document_communities(spark, data_dir)
        )
    }
    assert actual.pop("alone") == ["alone", 1]
    del actual["hub"]
    topic_community_counts = Counter(
        (doc.split("_")[0], community) for doc, (community, _) in actual.items()
    )
    largest_groups = dict(topic_community_counts.most_common(6))
    assert len({community for _, community in largest_groups}) == 6
    assert sum(largest_groups.values()) >= 0.9 * len(actual)


@parametrize_queries("document_communities")
def test_communities_cover_every_document_once(result, any_data):
    actual = collect_sorted_rows(result)
    assert [row[:1] for row in actual] == fetch_sql_rows(
        any_data, "SELECT DISTINCT doc_id FROM visits"
    )
    sizes = Counter(community for _, community, _ in actual)
    assert all(
        size == sizes[community] <= len(actual) / 2 for _, community, size in actual
    )
