"""Tests that streaming results match batch results regardless of order, batching or crashes."""

from __future__ import annotations

import bz2
import datetime as dt
import gzip
import os
import random
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from searchtrail.sources.logs import stream_log_files
from searchtrail.sources.tables import Tables
from searchtrail.storage.files import Folder
from searchtrail.storage.versioned import COMPACTION_INTERVAL
from searchtrail.streaming.event_streams import (
    CardAlerts,
    DocumentWindows,
    OpenLinker,
    SessionSummaries,
)
from searchtrail.streaming.log_streams import DailyOpensStream, ErrorMonitor
from tests import example
from tests.messy import make_messy_tables
from tests.support import (
    NOON,
    Crash,
    make_arrow_table,
    assert_matches_sql,
    log_file_row,
    open_row,
    quick,
    collect_sorted_rows,
    fetch_sql_rows,
    write_log_folder,
)

JOBS = {
    "stream_daily_doc_opens": (DailyOpensStream, ["log_files"]),
    "stream_parse_error_monitor": (ErrorMonitor, ["log_files"]),
    "stream_card_match_alerts": (CardAlerts, ["card_events"]),
    "stream_link_opens": (OpenLinker, ["quick_events", "open_events"]),
    "stream_session_summaries": (
        SessionSummaries,
        ["quick_events", "card_events", "open_events"],
    ),
    "stream_document_windows": (DocumentWindows, ["open_events"]),
}


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def write_input_batch(input_dir: Path, table_name: str, rows) -> None:
    folder = input_dir / f"{table_name}.parquet"
    folder.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        folder / f"{len(list(folder.iterdir()))}.parquet",
    )


def crash_after_first_commit(patch) -> None:
    original_publish = Folder.publish_text
    call_counter = count()

    def publish_then_crash(*args):
        original_publish(*args)
        if next(call_counter) == 0:
            raise Crash

    patch.setattr(Folder, "publish_text", publish_then_crash)


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_batches_with_restarts_match_sql(
    spark, messy_data, tmp_path, monkeypatch, name
):
    job_class, input_tables = JOBS[name]
    rows_by_table = make_messy_tables(seed=1)
    source = Tables(spark, str(tmp_path))
    static_inputs = (
        [Tables(spark, messy_data).watch_terms] if job_class is CardAlerts else []
    )

    def run_batches(*batch_indices):
        for batch_index in batch_indices:
            for table_name in input_tables:
                write_input_batch(
                    tmp_path, table_name, rows_by_table[table_name][batch_index::3]
                )
        job = job_class(spark, str(tmp_path / "job"))
        streams = [
            source.stream(table_name, files_per_batch=1) for table_name in input_tables
        ]
        job.start(*streams, *static_inputs).awaitTermination()
        return job

    run_batches(2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        crash_after_first_commit(patch)
        run_batches(0)
    assert_matches_sql(run_batches(1).read(), name, messy_data)


def test_undated_and_late_opens_are_quarantined(spark, messy_data, tmp_path):
    job = DocumentWindows(spark, str(tmp_path))
    job.start(Tables(spark, messy_data).stream("open_events")).awaitTermination()
    assert collect_sorted_rows(
        job.read_set_aside(), "session_id", "seq", "reason"
    ) == fetch_sql_rows(
        messy_data,
        """SELECT session_id, seq, if(ts IS NULL, 'undated', 'late') FROM opened
           WHERE ts IS NULL OR loaded_at > ts + INTERVAL 24 HOUR""",
    )


def test_eviction_bounds_state_without_dropping_old_rows(spark, tmp_path):
    for day in range(5):
        write_input_batch(
            tmp_path,
            "open_events",
            [open_row(day, 1, "A_1", ts=NOON - dt.timedelta(day))] * 2,
        )
    job = DocumentWindows(spark, str(tmp_path / "job"))
    opens = Tables(spark, str(tmp_path)).stream("open_events", files_per_batch=1)
    query = job.start(opens, forget_after="1 millisecond")
    query.awaitTermination()
    assert collect_sorted_rows(job.read(), "opens") == [(1,)] * 10
    assert (
        sum(
            progress.stateOperators[0].numRowsRemoved
            for progress in query.recentProgress
        )
        == 4
    )


@pytest.mark.parametrize(
    ("name", "table", "rows_per_session"),
    [
        ("stream_link_opens", "links", 1),
        ("stream_session_summaries", "summaries", 1),
        ("stream_document_windows", "windows", 2),
    ],
)
def test_batch_write_size_does_not_grow_with_history(
    spark, tmp_path, name, table, rows_per_session
):
    rng = random.Random(1)
    num_batches = 2 * COMPACTION_INTERVAL + 1
    for _ in range(num_batches):
        session_ids = [rng.getrandbits(64) - 2**63 for _ in range(10)]
        write_input_batch(
            tmp_path,
            "quick_events",
            [quick(session_id, 1, "q") for session_id in session_ids],
        )
        write_input_batch(
            tmp_path,
            "open_events",
            [open_row(session_id, 2, f"D_{session_id}") for session_id in session_ids],
        )
    write_input_batch(tmp_path, "card_events", [])
    job_class, input_tables = JOBS[name]
    job = job_class(spark, str(tmp_path / "job"))
    source = Tables(spark, str(tmp_path))
    job.start(
        *(source.stream(table_name, files_per_batch=1) for table_name in input_tables)
    ).awaitTermination()

    rows_per_batch = 10 * rows_per_session
    rows_written = [
        pq.read_table(folder).num_rows
        for folder in (tmp_path / "job" / table).glob("v*")
    ]
    assert (
        sorted(rows_written)
        == [rows_per_batch] * (num_batches - 2)
        + [rows_per_batch * COMPACTION_INTERVAL] * 2
    )
    assert job.read().count() == rows_per_batch * num_batches
    assert len({Path(file).parent for file in job.read().inputFiles()}) == 3


def test_running_stream_picks_up_new_log_files(spark, tmp_path):
    log_dir = write_log_folder(tmp_path / "logs", [log_file_row(1, example.LOG)])
    job = DailyOpensStream(spark, str(tmp_path / "job"), interval="1 second")
    query = job.start(stream_log_files(spark, log_dir))
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(job.read()) == example.EXPECTED_DAILY_OPENS
        (tmp_path / "landing").write_bytes(example.LOG.encode("cp1251"))
        (tmp_path / "landing").rename(tmp_path / "logs" / "front" / "2")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.read()) == [
        (day, doc, 2 * n) for day, doc, n in example.EXPECTED_DAILY_OPENS
    ]


def test_new_file_with_old_mtime_is_processed(spark, tmp_path):
    log_dir = write_log_folder(tmp_path / "logs", [log_file_row(1, example.LOG)])
    job = DailyOpensStream(spark, str(tmp_path / "job"))
    job.start(stream_log_files(spark, log_dir)).awaitTermination()
    late_file = tmp_path / "logs" / "front" / "2"
    late_file.write_bytes(example.LOG.encode("cp1251"))
    os.utime(late_file, (0, 0))
    job.start(stream_log_files(spark, log_dir)).awaitTermination()
    assert collect_sorted_rows(job.read()) == [
        (day, doc, 2 * n) for day, doc, n in example.EXPECTED_DAILY_OPENS
    ]


def test_compressed_and_uncompressed_files_are_processed_exactly_once(spark, tmp_path):
    log_dir = write_log_folder(tmp_path / "logs", [log_file_row(1, example.LOG)])
    job = DailyOpensStream(spark, str(tmp_path / "job"))
    for filename, codec in (("2.gz", gzip), ("3.bz2", bz2)):
        Path(log_dir, "front", filename).write_bytes(
            codec.compress(example.LOG.encode("cp1251"))
        )
        job.start(stream_log_files(spark, log_dir)).awaitTermination()
    assert collect_sorted_rows(job.read()) == [
        (day, doc, 3 * n) for day, doc, n in example.EXPECTED_DAILY_OPENS
    ]


def test_same_filename_in_different_folders_is_counted_separately(spark, tmp_path):
    for site in ("east", "west"):
        write_log_folder(
            tmp_path / "logs" / site, [log_file_row(7, "SESSION_START never")]
        )
    job = ErrorMonitor(spark, str(tmp_path / "job"))
    job.start(stream_log_files(spark, str(tmp_path / "logs"))).awaitTermination()
    assert collect_sorted_rows(
        job.read(), "file_count", "sessions", "bad_sessions"
    ) == [(2, 2, 2)]
