"""Check that approximate queries match brute-force results within their stated error bounds."""

from __future__ import annotations

import pytest

from searchtrail.plans import archive
from tests.support import (
    parametrize_queries,
    quick,
    collect_sorted_rows,
    fetch_sql_rows,
    write_tables,
)

QUERY_OVERLAPS_SQL = """
    WITH listed AS (SELECT DISTINCT query_key, unnest(result_docs) AS doc_id FROM keyed),
    sized AS (SELECT *, count(*) OVER (PARTITION BY query_key) AS size
              FROM listed QUALIFY size >= 5)
    SELECT a.query_key, b.query_key, count(*) / (a.size + b.size - count(*)) AS overlap
    FROM sized a JOIN sized b USING (doc_id)
    WHERE a.query_key <> b.query_key
    GROUP BY a.query_key, b.query_key, a.size, b.size
    HAVING overlap >= 0.6
"""


@parametrize_queries("approx_document_reach")
def test_document_reach(result, any_data):
    exact = fetch_sql_rows(
        any_data,
        """SELECT doc_id, count(DISTINCT shown_in), count(DISTINCT opened_in)
           FROM (SELECT doc_id, session_id AS shown_in, NULL AS opened_in FROM result_entries
                 UNION ALL SELECT doc_id, NULL, session_id FROM opened)
           GROUP BY ALL""",
    )
    actual = collect_sorted_rows(result)
    assert [row[0] for row in actual] == [row[0] for row in exact]
    for estimates, counts in zip(actual, exact):
        for estimate, count in zip(estimates[1:], counts[1:]):
            assert abs(estimate - count) <= max(0.05 * count, min(count, 1))


@parametrize_queries("rolling_distinct_documents")
def test_rolling_distinct_documents(result, any_data):
    exact = fetch_sql_rows(
        any_data,
        """SELECT d.open_date, count(DISTINCT doc_id) FILTER (d.open_date = o.open_date),
                  count(DISTINCT doc_id) FILTER (d.open_date - o.open_date < 7),
                  count(DISTINCT doc_id)
           FROM (SELECT DISTINCT open_date FROM opened) d
           JOIN opened o ON d.open_date - o.open_date BETWEEN 0 AND 29
           GROUP BY ALL""",
    )
    actual = collect_sorted_rows(result)
    assert [row[0] for row in actual] == [row[0] for row in exact]
    for estimates, counts in zip(actual, exact):
        assert estimates[1:] == pytest.approx(counts[1:], rel=0.05, abs=2)


@parametrize_queries("heavy_hitter_queries")
def test_heavy_hitters(result, any_data):
    exact = dict(
        fetch_sql_rows(any_data, "SELECT query_key, count(*) FROM keyed GROUP BY ALL")
    )
    total = sum(exact.values())
    actual = dict(collect_sorted_rows(result))
    assert {key for key, count in exact.items() if count >= 0.002 * total} <= set(
        actual
    )
    assert all(exact[key] == count >= 0.001 * total for key, count in actual.items())


def test_duplicate_events_do_not_create_a_heavy_hitter(spark, tmp_path):
    rare_searches = [
        quick(session_id, 1, f"query {session_id}") for session_id in range(3000)
    ]
    common_searches = [quick(session_id, 2, "Common") for session_id in range(7)]
    data_dir = write_tables(
        tmp_path,
        quick_events=rare_searches + common_searches + rare_searches[:1] * 9000,
    )
    assert collect_sorted_rows(archive.heavy_hitter_queries(spark, data_dir)) == [
        ("common", 7)
    ]


@parametrize_queries("similar_queries_by_results")
def test_similar_queries(result, any_data):
    exact_overlaps = {
        (key, other): value
        for key, other, value in fetch_sql_rows(any_data, QUERY_OVERLAPS_SQL)
    }
    actual = collect_sorted_rows(result)
    actual_overlaps = {key: overlap for key, _, overlap in actual}
    assert len(actual_overlaps) == len(actual)
    assert all(
        overlap == pytest.approx(exact_overlaps[key, other])
        for key, other, overlap in actual
    )

    max_overlaps = {
        key: value
        for (key, _), value in sorted(exact_overlaps.items(), key=lambda item: item[1])
    }
    within_tolerance = [
        actual_overlaps.get(key, 0) >= value - 0.1
        for key, value in max_overlaps.items()
        if value >= 0.7
    ]
    assert sum(within_tolerance) >= 0.95 * len(within_tolerance)


def test_all_queries_with_identical_results_get_a_match(spark, tmp_path):
    shared_docs = [f"D_{i}" for i in range(8)]
    searches = [
        quick(session_id, 1, f"query {session_id}", shared_docs)
        for session_id in range(3000)
    ]
    too_few_results = [
        quick(session_id, 2, f"short {session_id}", shared_docs[:4])
        for session_id in range(2)
    ]
    data_dir = write_tables(tmp_path, quick_events=searches + too_few_results)
    actual = collect_sorted_rows(archive.similar_queries_by_results(spark, data_dir))
    assert len(actual) == len(searches)
    assert all(key != other and overlap == 1 for key, other, overlap in actual)


@pytest.mark.parametrize("keys", [2000, 20_000])
def test_finds_most_similar_pairs_among_queries_sharing_most_documents(
    spark, tmp_path, keys
):
    def make_result_docs(key):
        counts_by_prefix = {"common": 28, f"twins{key // 2}": 4, f"own{key}": 6}
        return [
            f"{prefix}_{i}"
            for prefix, count in counts_by_prefix.items()
            for i in range(count)
        ]

    searches = [quick(key, 1, str(key), make_result_docs(key)) for key in range(keys)]
    result_df = archive.similar_queries_by_results(
        spark, write_tables(tmp_path, quick_events=searches)
    )
    assert collect_sorted_rows(result_df) == sorted(
        (str(key), str(key ^ 1), 32 / 44) for key in range(keys)
    )
