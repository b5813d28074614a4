"""Tests that table, folder and glob sources return the same logs regardless of file size."""

from __future__ import annotations

import gzip

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from searchtrail.operators import reports
from searchtrail.session import scoped_settings
from searchtrail.sources.logs import (
    LogFormat,
    list_log_files,
    read_session_logs,
    split_sessions,
)
from searchtrail.sources.tables import SchemaMismatch, Tables
from tests import example
from tests.messy import make_messy_tables
from tests.support import assert_matches_sql, collect_sorted_rows, write_log_folder

COMPARED_COLUMNS = ("file_id", "folder", "session_seq", "text")
TINY_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "997",
    "spark.sql.files.openCostInBytes": "0",
}


@pytest.fixture(scope="module")
def log_folder(tmp_path_factory):
    return write_log_folder(
        tmp_path_factory.mktemp("logs"), make_messy_tables(seed=1)["log_files"]
    )


@pytest.mark.parametrize("skip_bom", [False, True])
@pytest.mark.parametrize("whole_file_bytes", [0, 1000, 10**6])
def test_size_threshold_does_not_affect_results(
    spark, messy_data, log_folder, whole_file_bytes, skip_bom
):
    log_format = LogFormat(skip_bom=skip_bom)
    expected = collect_sorted_rows(
        split_sessions(Tables(spark, messy_data).log_files, log_format),
        *COMPARED_COLUMNS,
    )
    with scoped_settings(spark, TINY_SPLIT_SETTINGS):
        sessions = read_session_logs(spark, log_folder, log_format, whole_file_bytes)
        assert collect_sorted_rows(sessions, *COMPARED_COLUMNS) == expected


def test_handles_split_boundary_inside_marker(spark, tmp_path):
    (tmp_path / "7").write_text(
        "".join(f"SESSION_START{number}" for number in range(1, 41))
    )
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "17"}):
        actual = collect_sorted_rows(
            read_session_logs(spark, str(tmp_path), whole_file_bytes=0),
            *COMPARED_COLUMNS[2:],
        )
    assert actual == [(number, str(number)) for number in range(1, 41)]


@pytest.mark.parametrize(
    ("glob", "condition"),
    [("front1/*", "folder = 'front1'"), ("*/1*", "file_id LIKE '1%'")],
)
def test_glob_reads_matching_files(spark, messy_data, log_folder, glob, condition):
    files = Tables(spark, messy_data).log_files.filter(condition)
    sessions = read_session_logs(spark, f"{log_folder}/{glob}")
    assert collect_sorted_rows(sessions, *COMPARED_COLUMNS) == collect_sorted_rows(
        split_sessions(files), *COMPARED_COLUMNS
    )


@pytest.mark.parametrize(
    "report",
    [reports.session_count, reports.parse_error_report, reports.card_match_report],
)
def test_reports_from_folder_match_sql(spark, messy_data, log_folder, report):
    assert_matches_sql(
        report(read_session_logs(spark, log_folder)), report.__name__, messy_data
    )


def test_lists_all_files_including_empty_ones(spark, messy_data, log_folder):
    table = Tables(spark, messy_data).log_files
    assert not table.filter("length(raw_bytes) = 0").isEmpty()
    assert collect_sorted_rows(
        list_log_files(spark, log_folder), "file_id"
    ) == collect_sorted_rows(table, "file_id")


@pytest.mark.parametrize("whole_file_bytes", [0, 10**6])
@pytest.mark.parametrize("encoding", ["utf-8", "koi8-r"])
def test_marker_and_encoding_are_configurable(
    spark, tmp_path, encoding, whole_file_bytes
):
    (tmp_path / "a.log").write_bytes("[вход.] раз[вход!][вход.] два".encode(encoding))
    log_format = LogFormat("[вход.]", encoding)
    sessions = read_session_logs(spark, str(tmp_path), log_format, whole_file_bytes)
    assert collect_sorted_rows(sessions, "session_seq", "text") == [
        (1, " раз[вход!]"),
        (2, " два"),
    ]


def test_reads_compressed_files(spark, tmp_path):
    (tmp_path / "day.log.gz").write_bytes(gzip.compress(example.LOG.encode("cp1251")))
    sessions = read_session_logs(spark, str(tmp_path))
    assert (
        collect_sorted_rows(reports.daily_opens(sessions))
        == example.EXPECTED_DAILY_OPENS
    )


def test_decoding_preserves_spark_config(spark, small_data):
    original_conf = spark.conf.getAll
    split_sessions(Tables(spark, small_data).log_files)
    assert spark.conf.getAll == original_conf


def test_schema_validation_reports_all_mismatches(spark, tmp_path):
    pq.write_table(pa.table({"session_id": ["1"]}), tmp_path / "session_heads.parquet")
    with pytest.raises(
        SchemaMismatch, match="id is string, not bigint; start_ts is missing"
    ):
        Tables(spark, str(tmp_path)).read_checked("session_heads")
