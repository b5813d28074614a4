"""Queries on the raw log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, concat_ws, flatten, map_entries, transform

from searchtrail.jobs import analysis, archiving, compaction, loads
from searchtrail.jobs.daily_table import DailyOpensTable
from searchtrail.jobs.incremental import SessionStore
from searchtrail.operators import (
    event_tables,
    links,
    log_audits,
    nesting,
    parsing,
    reports,
)
from searchtrail.plans.archive import archive_validation
from searchtrail.sources.logs import SESSION_KEY, split_sessions
from searchtrail.sources.tables import Tables
from searchtrail.storage.scratch import create_scratch_folder
from searchtrail.storage.versioned import ChangeId


def read_session_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the decoded text of each session."""
    return _read_landed_sessions(spark, data_dir).select(*SESSION_KEY, "text")


def session_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's trimmed, non-empty lines with line numbers."""
    return parsing.explode_session_lines(read_session_logs(spark, data_dir))


def session_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's start time, or null if its header cannot be parsed."""
    return parsing.session_starts(read_session_logs(spark, data_dir))


def event_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log lines of each quick search, card search and document open."""
    blocks = parsing.event_blocks(read_session_logs(spark, data_dir))
    return blocks.select(*SESSION_KEY, "seq", "kind", "block")


def normalize_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw timestamp, wall-clock time and parse status of each header and event."""
    return event_tables.extract_event_times(_read_log_blocks(spark, data_dir))


def quick_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quick searches with their results as a space-separated string."""
    searches = event_tables.quick_searches(_read_log_blocks(spark, data_dir))
    return searches.withColumn("results", array_join("results", " "))


def card_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return card searches with their parameters and results serialized as strings."""
    param_lines = transform(
        map_entries("params"),
        lambda field: transform(
            field["value"], lambda v: concat_ws(" ", field["key"], v)
        ),
    )
    return event_tables.card_searches(_read_log_blocks(spark, data_dir)).withColumns(
        {
            "params": array_join(flatten(param_lines), "\n"),
            "results": array_join("results", " "),
        }
    )


def card_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per value of each card search field."""
    return event_tables.card_params(_read_log_blocks(spark, data_dir))


def search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per search result, with its position."""
    return event_tables.search_results(_read_log_blocks(spark, data_dir))


def doc_opens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return well-formed opens, filling missing timestamps with the session start time."""
    return event_tables.doc_opens(_read_log_blocks(spark, data_dir))


def session_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions in the logs."""
    return reports.session_count(read_session_logs(spark, data_dir))


def parse_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parse errors by type and in total."""
    return reports.parse_error_report(read_session_logs(spark, data_dir))


def card_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count card searches for the target document by field and spelling."""
    return reports.count_card_matches(read_session_logs(spark, data_dir))


def card_match_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total number of card search matches for the target document."""
    return reports.card_match_total(read_session_logs(spark, data_dir))


def card_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count card searches for the target document by field and spelling, and in total."""
    return reports.card_match_report(read_session_logs(spark, data_dir))


def daily_opens_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export and return sorted counts of quick-search opens by day and document."""
    output = output or create_scratch_folder(spark, "daily-report")
    daily_opens = reports.daily_opens(read_session_logs(spark, data_dir))
    return analysis.export_daily_opens(daily_opens, output)


def log_analysis_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all four reports from a single pass and return their union, one row per metric."""
    output = output or create_scratch_folder(spark, "reports")
    sessions = read_session_logs(spark, data_dir)
    written_reports = analysis.analyze_sessions(sessions, output)
    return reports.union_reports(written_reports)


def assemble_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the nested sessions and return summary counts for each."""
    output = output or create_scratch_folder(spark, "nested")
    sessions = read_session_logs(spark, data_dir)
    nested_sessions = loads.load_nested_sessions(sessions, output)
    return nesting.summarize_sessions(nested_sessions)


def load_event_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the six flat tables and return their row counts by session date."""
    output = output or create_scratch_folder(spark, "tables")
    sessions = read_session_logs(spark, data_dir)
    return loads.load_manifest(loads.load_event_tables(sessions, output))


def archive_log_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the logs to archive tables and validate the result."""
    output = output or create_scratch_folder(spark, "archive")
    archiving.archive_logs(_read_landed_sessions(spark, data_dir), output)
    return archive_validation(spark, output)


def incremental_log_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each log file exactly once, in monthly batches, and return a summary of loaded files."""
    output = output or create_scratch_folder(spark, "session-store")
    store = SessionStore(spark, output)
    store.catch_up_by_month(Tables(spark, data_dir).log_files)
    return store.file_summary().withColumnRenamed("loaded_on", "load_month")


def merge_daily_opens(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the daily table from the archive, merge in the logs and report the changes."""
    output = output or create_scratch_folder(spark, "daily-table")
    tables = Tables(spark, data_dir)
    daily_table = DailyOpensTable(spark, output)
    daily_table.add(
        links.daily_doc_opens(tables.heads, tables.quick, tables.opens),
        ChangeId("archive"),
    )
    daily_table.add(
        reports.daily_opens(read_session_logs(spark, data_dir)), ChangeId("log_files")
    )
    return daily_table.outcomes()


def compact_log_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the logs into a few UTF-8 files per day and return a daily summary."""
    output = output or create_scratch_folder(spark, "compaction")
    sessions = read_session_logs(spark, data_dir)
    return compaction.compact_logs(sessions, output)


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine and return every line that caused a parse error."""
    output = output or create_scratch_folder(spark, "quarantine")
    sessions = read_session_logs(spark, data_dir)
    return loads.quarantine_bad_lines(sessions, output)


def unclosed_card_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find card searches missing their end marker, and the events parsed as part of them."""
    return log_audits.find_unclosed_cards(read_session_logs(spark, data_dir))


def skipped_line_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines that are not part of any event, by line type."""
    return log_audits.count_skipped_lines(_read_landed_sessions(spark, data_dir))


def duplicate_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sessions and pair each with its original."""
    return log_audits.find_duplicate_sessions(_read_landed_sessions(spark, data_dir))


def session_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the end time and duration of each logged session."""
    return log_audits.compute_session_durations(read_session_logs(spark, data_dir))


def _read_landed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_sessions(Tables(spark, data_dir).log_files)


def _read_log_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.extract_log_blocks(read_session_logs(spark, data_dir))
