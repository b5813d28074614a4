"""Test community detection's shuffle volume and that block size does not affect its result."""

from __future__ import annotations

import random

from searchtrail.graphs import communities
from searchtrail.plans import learning
from tests.support import (
    make_clustered_opens,
    make_open_rows,
    collect_sorted_rows,
    run_and_measure_shuffle,
    write_tables,
)


def test_shuffle_bytes_per_open_event_are_bounded(spark, tmp_path):
    rng = random.Random(1)
    sessions = [
        [f"S{i % 50}_{doc}" for doc in rng.sample(range(12), 8)] for i in range(3000)
    ]
    data_dir = write_tables(tmp_path, open_events=make_open_rows(sessions))
    actual, shuffle_bytes = run_and_measure_shuffle(
        spark, learning.document_communities, data_dir
    )
    assert len(actual) == 600
    assert all(
        doc.split("_")[0] == community.split("_")[0] for doc, community, _ in actual
    )
    assert shuffle_bytes / 24_000 < 300


def test_block_size_does_not_affect_result_on_graph_with_hub(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path, open_events=make_clustered_opens(random.Random(3))
    )
    expected = collect_sorted_rows(learning.document_communities(spark, data_dir))
    monkeypatch.setattr(communities, "BLOCK_EDGES", 500)
    assert (
        collect_sorted_rows(learning.document_communities(spark, data_dir)) == expected
    )
