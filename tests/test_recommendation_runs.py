"""Tests for recommendation shuffle volume and skew handling for long sessions."""

from __future__ import annotations

import random

from searchtrail.models import recommendations
from searchtrail.plans import learning
from tests.support import (
    make_clustered_opens,
    make_open_rows,
    collect_sorted_rows,
    run_and_measure_shuffle,
    write_tables,
)


def test_candidates_are_not_shuffled_individually(spark, tmp_path):
    rng = random.Random(1)
    sessions = [[f"D_{doc}" for doc in rng.sample(range(100), 30)] for _ in range(800)]
    data_dir = write_tables(tmp_path, open_events=make_open_rows(sessions))
    rows, shuffle_size = run_and_measure_shuffle(
        spark, learning.next_document_recommendations, data_dir
    )
    assert len(rows) == 8000
    assert shuffle_size / 24_000 < 450


def test_splitting_long_sessions_preserves_results(spark, tmp_path, monkeypatch):
    data_dir = write_tables(
        tmp_path, open_events=make_clustered_opens(random.Random(3))
    )
    expected = collect_sorted_rows(
        learning.next_document_recommendations(spark, data_dir)
    )
    monkeypatch.setattr(recommendations, "LONG_SESSION", 1)
    assert (
        collect_sorted_rows(learning.next_document_recommendations(spark, data_dir))
        == expected
    )
