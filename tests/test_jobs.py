"""Tests for batch job outputs on disk, including reruns and crash recovery."""

from __future__ import annotations

import csv
import datetime as dt
import gzip

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import concat, lit, raise_error, udf

from searchtrail import cli
from searchtrail.jobs import analysis, archiving, compaction, loads
from searchtrail.jobs.daily_table import DailyOpensTable
from searchtrail.jobs.incremental import SessionStore
from searchtrail.operators import links, parsing, reports
from searchtrail.session import scoped_settings
from searchtrail.sources.logs import (
    DuplicateFileId,
    LogFormat,
    read_session_logs,
    split_sessions,
)
from searchtrail.sources.tables import Tables
from searchtrail.storage.outputs import write_table
from searchtrail.storage.versioned import ChangeId
from tests import example
from tests.messy import make_messy_tables
from tests.support import (
    Crash,
    assert_matches_sql,
    crash,
    log_file_row,
    collect_sorted_rows,
    write_log_folder,
)

TODAY = dt.date(2024, 1, 1)


@pytest.fixture
def sessions(spark, messy_data):
    return split_sessions(Tables(spark, messy_data).log_files)


@pytest.fixture
def example_folder(tmp_path):
    return write_log_folder(tmp_path / "logs", [log_file_row(1, example.LOG)])


def test_analyze_logs_writes_all_reports(spark, messy_data, tmp_path):
    log_dir = write_log_folder(
        tmp_path / "logs", make_messy_tables(seed=1)["log_files"]
    )
    written_reports = analysis.analyze_logs(spark, log_dir, str(tmp_path / "out"))
    assert_matches_sql(
        reports.union_reports(written_reports), "log_analysis_run", messy_data
    )
    assert {path.name for path in (tmp_path / "out").iterdir()} == set(
        written_reports._fields
    )


def test_task_retries_do_not_double_count(sessions, messy_data, tmp_path, monkeypatch):
    failure_marker = tmp_path / "failed"

    def fail_on_first_attempt(file_id):
        if file_id > 100 and TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise OSError("made-up loss of a task")
        return True

    # Disable repartitioning so that the failing task is the one that parses and counts.
    monkeypatch.setattr(parsing, "spread", lambda df: df)
    flaky_df = sessions.filter(udf(fail_on_first_attempt, "boolean")("file_id"))
    written_reports = analysis.analyze_sessions(flaky_df, str(tmp_path))
    assert failure_marker.exists()
    assert_matches_sql(
        reports.union_reports(written_reports), "log_analysis_run", messy_data
    )


def test_report_files_are_sorted_and_overwritten_on_rerun(spark, sessions, tmp_path):
    def read_report_files():
        files = sorted((tmp_path / "daily_opens").glob("*.parquet"))
        return files, [
            tuple(row.values()) for f in files for row in pq.read_table(f).to_pylist()
        ]

    (tmp_path / "notes.txt").write_text("not ours")
    daily_df = reports.daily_opens(sessions)
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        analysis.export_daily_opens(daily_df, str(tmp_path))
    files, rows = read_report_files()
    assert len(files) > 1
    assert rows == [
        (row_number, *row)
        for row_number, row in enumerate(collect_sorted_rows(daily_df), 1)
    ]

    analysis.export_daily_opens(daily_df.limit(0), str(tmp_path))
    assert read_report_files()[1] == []
    assert (tmp_path / "notes.txt").exists()


def test_failed_rerun_preserves_previous_output(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path), "numbers")
    with pytest.raises(Exception, match="made-up failure"):
        failing_df = spark.range(3).filter(raise_error("made-up failure").isNull())
        write_table(failing_df, str(tmp_path), "numbers")
    assert pq.read_table(tmp_path / "numbers").num_rows == 3


def test_reload_overwrites_event_tables(
    spark, sessions, messy_data, small_data, tmp_path
):
    stale_df = split_sessions(Tables(spark, small_data).log_files.limit(3))
    loads.load_event_tables(stale_df.union(sessions), str(tmp_path))
    tables = loads.load_event_tables(sessions, str(tmp_path))
    assert_matches_sql(loads.load_manifest(tables), "load_event_tables", messy_data)
    for name in ("session_starts", "card_params", "search_results", "doc_opens"):
        assert_matches_sql(tables[name].drop("session_date"), name, messy_data)
    assert all(
        (tmp_path / name / "session_date=2021-03-01").is_dir() for name in tables
    )


def test_daily_opens_from_archive_match_raw_logs(sessions, tmp_path):
    tables = archiving.archive_logs(sessions, str(tmp_path))
    actual_df = links.daily_doc_opens(tables.heads, tables.quick, tables.opens)
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        reports.daily_opens(sessions)
    )


def test_quarantine_is_idempotent_and_partitioned_by_error_code(
    sessions, messy_data, tmp_path
):
    loads.quarantine_bad_lines(sessions, str(tmp_path))
    quarantine_df = loads.quarantine_bad_lines(sessions, str(tmp_path))
    assert_matches_sql(quarantine_df, "quarantine_bad_lines", messy_data)
    assert len(list((tmp_path / "quarantine").glob("code=*"))) == 7


class TestIncrementalLoad:
    def test_crash_before_ledger_write_causes_no_data_loss_or_duplicates(
        self, spark, sessions, messy_data, tmp_path, monkeypatch
    ):
        files_df = Tables(spark, messy_data).log_files
        assert (
            SessionStore(spark, str(tmp_path)).load(
                files_df.filter("file_id < 40"), TODAY
            )
            == 40
        )
        with monkeypatch.context() as patch, pytest.raises(Crash):
            patch.setattr(SessionStore, "_record", crash)
            SessionStore(spark, str(tmp_path)).load(
                files_df.filter("file_id < 90"), TODAY
            )

        # On restart, some input files from the failed run are missing and new ones have arrived.
        store = SessionStore(spark, str(tmp_path))
        store.load(files_df.filter("file_id >= 60"), TODAY)
        store.load(files_df, TODAY)
        key_columns = ("file_id", "session_seq")
        assert collect_sorted_rows(
            store.sessions.read(), *key_columns
        ) == collect_sorted_rows(sessions, *key_columns)
        assert collect_sorted_rows(
            store.ledger.read(), "file_id"
        ) == collect_sorted_rows(files_df, "file_id")

    def test_load_without_new_files_writes_nothing(self, spark, messy_data, tmp_path):
        files_df = Tables(spark, messy_data).log_files
        store = SessionStore(spark, str(tmp_path))
        store.load(files_df, TODAY)
        paths_before = set(tmp_path.rglob("*"))
        assert store.load(files_df, TODAY) == 0
        assert set(tmp_path.rglob("*")) == paths_before


def test_batch_merge_is_idempotent_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    def make_counts_df(*rows):
        return spark.createDataFrame(
            list(rows), "open_date date, doc_id string, opens bigint"
        )

    unchanged_day = dt.date(2024, 1, 1)
    updated_day = dt.date(2024, 1, 2)
    target = DailyOpensTable(spark, str(tmp_path))
    target.add(
        make_counts_df((unchanged_day, "A", 1), (updated_day, "A", 2), (None, "A", 3)),
        ChangeId("first"),
    )
    [unchanged_partition] = [
        folder for folder in target.table.folders() if str(unchanged_day) in folder
    ]
    for _ in range(2):
        batch_df = make_counts_df((updated_day, "B", 10), (None, "A", 20))
        DailyOpensTable(spark, str(tmp_path)).add(batch_df, ChangeId("second"))

    assert unchanged_partition in target.table.folders()
    assert collect_sorted_rows(target.outcomes()) == [
        (None, "A", 23, "updated"),
        (unchanged_day, "A", 1, "kept"),
        (updated_day, "A", 2, "kept"),
        (updated_day, "B", 10, "inserted"),
    ]


class TestCompaction:
    def test_round_trip(self, spark, sessions, tmp_path):
        days_df = compaction.compact_logs(sessions, str(tmp_path))
        reloaded_df = read_session_logs(
            spark, str(tmp_path), LogFormat(encoding="utf-8")
        )
        bodies = [
            collect_sorted_rows(parsing.extract_session_bodies(df), "body")
            for df in (sessions, reloaded_df)
        ]
        assert bodies[0] == bodies[1]
        assert len(list(tmp_path.glob("*/session_date=*/*.txt"))) == days_df.count()

    def test_raises_on_round_trip_mismatch(self, sessions, tmp_path):
        # An embedded SESSION_START marker splits the session in two when it is read back.
        embedded_marker_df = sessions.withColumn(
            "text", concat("text", lit(" SESSION_START x"))
        )
        with pytest.raises(compaction.CompactionMismatchError):
            compaction.compact_logs(embedded_marker_df, str(tmp_path))


@pytest.mark.usefixtures("spark")
class TestCommandLine:
    def test_analyze(self, example_folder, tmp_path, capsys):
        cli.main(
            [
                "analyze",
                example_folder,
                str(tmp_path),
                "--field=$134",
                "--spelling=see=см",
            ]
        )
        assert "LAW_10" in capsys.readouterr().out
        [matches_csv] = (tmp_path / "card_matches").glob("*.csv")
        assert list(csv.reader(matches_csv.read_text().splitlines())) == [
            ["field", "variant", "searches"],
            ["$134", "see", "1"],
            ["total", "total", "1"],
        ]

    @pytest.mark.parametrize(
        ("command", "written"),
        [
            (["load"], "manifest"),
            (["archive"], "open_events.parquet"),
            (["nest"], "sessions"),
            (["load-new"], "ledger"),
            (["merge", "monday"], "daily_open_counts"),
            (["quarantine"], "quarantine"),
            (["compact"], "compacted_logs"),
        ],
    )
    def test_jobs(self, example_folder, tmp_path, command, written):
        cli.main([command[0], example_folder, str(tmp_path / "out"), *command[1:]])
        assert list((tmp_path / "out" / written).rglob("part-*"))

    def test_query(self, small_data, tmp_path):
        cli.main(["query", "parse_error_report", small_data, "--output", str(tmp_path)])
        assert pq.read_table(tmp_path / "parse_error_report").num_rows == 9

    def test_query_saves_model_artifacts(self, small_data, tmp_path):
        cli.main(
            [
                "query",
                "query_collection_classifier",
                small_data,
                "--output",
                str(tmp_path),
            ]
        )
        assert pq.read_table(
            tmp_path / "query_collection_classifier_products" / "votes"
        ).num_rows

    def test_loads_duplicate_filenames_and_empty_and_compressed_files(
        self, spark, tmp_path
    ):
        compressed_log = gzip.compress(example.LOG.encode("cp1251"))
        files = [
            log_file_row(7, example.LOG, "front 1"),
            log_file_row(7, example.LOG, "front2"),
        ]
        files += [log_file_row(8, ""), log_file_row("9.gz", compressed_log)]
        log_dir = write_log_folder(tmp_path / "logs", files)
        output_dir = str(tmp_path / "out")
        for command in ("archive", "load-new"):
            with pytest.raises(DuplicateFileId, match="both have the id 7"):
                cli.main([command, log_dir, output_dir])
            cli.main([command, log_dir, output_dir, "--ids-from-path"])

        tables = Tables(spark, output_dir)
        store = SessionStore(spark, output_dir)
        daily_df = links.daily_doc_opens(tables.heads, tables.quick, tables.opens)
        assert collect_sorted_rows(daily_df) == [
            (day, doc, 3 * n) for day, doc, n in example.EXPECTED_DAILY_OPENS
        ]
        num_sessions = example.LOG.count("SESSION_START")
        assert collect_sorted_rows(store.file_summary(), "sessions") == [
            (0,),
            (num_sessions,),
            (num_sessions,),
            (num_sessions,),
        ]
        assert (
            store.load_folder(f"{log_dir}/*/*", TODAY, LogFormat(ids_from_path=True))
            == 0
        )
