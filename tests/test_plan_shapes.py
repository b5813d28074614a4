"""Tests for physical plan properties that determine how the queries scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from searchtrail.operators import reports
from searchtrail.operators.nesting import assemble_sessions
from searchtrail.plans import archive, logs
from searchtrail.plans.catalog import QUERIES
from searchtrail.session import scoped_settings
from searchtrail.sources.logs import LogFormat, read_session_logs
from tests import example
from tests.support import (
    log_file_row,
    get_physical_plan,
    write_log_folder,
    write_tables,
)

ARCHIVE_QUERIES = [
    name for name, query in QUERIES.items() if query.__module__ == archive.__name__
]


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Disable automatic broadcast joins to simulate planning for large inputs."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with scoped_settings(spark, settings):
        yield


def test_daily_opens_uses_one_scan_one_repartition_and_one_aggregation_shuffle(
    spark, small_data
):
    plan = get_physical_plan(
        reports.daily_opens(logs.read_session_logs(spark, small_data))
    )
    assert plan.count("FileScan") == plan.count("decode(") == 1
    assert re.findall(r"Exchange (\w+)", plan) == [
        "hashpartitioning",
        "RoundRobinPartitioning",
    ]
    assert re.search(r"Exchange hashpartitioning\(open_date.*\n.*partial_sum", plan)
    assert "ReadSchema: struct<raw_bytes:binary>" in plan


def test_nesting_shuffles_only_to_repartition_sessions(spark, small_data):
    plan = get_physical_plan(
        assemble_sessions(logs.read_session_logs(spark, small_data))
    )
    assert re.findall(r"Exchange (\w+)", plan) == ["RoundRobinPartitioning"]


def test_large_file_is_parsed_by_multiple_tasks(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, log_files=[log_file_row(1, "SESSION_START x" * 800)]
    )
    partition_counts = (
        logs.session_starts(spark, data_dir).groupBy(spark_partition_id()).count()
    )
    assert max(count for _, count in partition_counts.collect()) <= 100


@pytest.mark.parametrize(
    ("name", "most"),
    [("link_quick_opens", 2), ("daily_doc_opens", 5), ("query_scorecard", 15)],
)
def test_shuffle_count_is_within_limit(spark, small_data, name, most):
    assert get_physical_plan(QUERIES[name](spark, small_data)).count("Exchange") <= most


def test_large_files_skip_session_numbering_when_unused(spark, tmp_path):
    folder = write_log_folder(tmp_path, [log_file_row(1, example.LOG)])
    sessions = read_session_logs(
        spark, folder, LogFormat(skip_bom=True), whole_file_bytes=0
    )
    assert "Exchange" not in get_physical_plan(sessions.select("text"))


def test_archive_scans_prune_columns_and_push_down_filters(spark, small_data):
    plan = get_physical_plan(archive.daily_doc_opens(spark, small_data))
    assert not re.search("result_docs|query_text|loaded_at", plan)
    assert re.search(r"PushedFilters: \[.*IsNull\(ts\)", plan)
    assert "GreaterThanOrEqual(seq,4096)" in get_physical_plan(
        archive.event_transitions(spark, small_data)
    )


@pytest.mark.parametrize(
    "name", ["top_documents_per_day", "query_completions", "related_documents"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_data, name):
    assert re.search(
        "WindowGroupLimit.*Partial", get_physical_plan(QUERIES[name](spark, small_data))
    )


@pytest.mark.parametrize("name", ARCHIVE_QUERIES)
def test_avoids_cross_joins_python_udfs_and_full_session_windows(
    spark, small_data, name
):
    plan = get_physical_plan(QUERIES[name](spark, small_data))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan)
    assert not re.search(r"Window .*\], \[session_id#\w+\], \[(seq|ts)#", plan)
