"""Streaming queries that process all available input and return the stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchtrail.sources.tables import Tables
from searchtrail.storage.scratch import create_scratch_folder
from searchtrail.streaming.event_streams import (
    CardAlerts,
    DocumentWindows,
    OpenLinker,
    SessionSummaries,
)
from searchtrail.streaming.log_streams import DailyOpensStream, ErrorMonitor


def stream_daily_doc_opens(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update daily quick-search open counts as log files arrive."""
    output = output or create_scratch_folder(spark, "daily-stream")
    job = DailyOpensStream(spark, output)
    job.start(Tables(spark, data_dir).stream("log_files")).awaitTermination()
    return job.read()


def stream_parse_error_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count parse errors by server folder and day as files arrive, and flag high-error days."""
    output = output or create_scratch_folder(spark, "error-stream")
    job = ErrorMonitor(spark, output)
    job.start(Tables(spark, data_dir).stream("log_files")).awaitTermination()
    return job.read()


def stream_card_match_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit one alert per incoming card search and matching watch list document."""
    output = output or create_scratch_folder(spark, "alert-stream")
    tables = Tables(spark, data_dir)
    job = CardAlerts(spark, output)
    job.start(tables.stream("card_events"), tables.watch_terms).awaitTermination()
    return job.read()


def stream_link_opens(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Link opens to quick searches, regardless of arrival order."""
    output = output or create_scratch_folder(spark, "link-stream")
    tables = Tables(spark, data_dir)
    job = OpenLinker(spark, output)
    job.start(
        tables.stream("quick_events"), tables.stream("open_events")
    ).awaitTermination()
    return job.read()


def stream_session_summaries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a running summary of each session."""
    output = output or create_scratch_folder(spark, "summary-stream")
    tables = Tables(spark, data_dir)
    streams = map(tables.stream, ("quick_events", "card_events", "open_events"))
    job = SessionSummaries(spark, output)
    job.start(*streams).awaitTermination()
    return job.read()


def stream_document_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count opens per document in sliding one-hour windows, dropping late and undated events."""
    output = output or create_scratch_folder(spark, "window-stream")
    job = DocumentWindows(spark, output)
    job.start(Tables(spark, data_dir).stream("open_events")).awaitTermination()
    return job.read()
