"""Main batch job: read a folder of raw logs and write the four reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchtrail.functions.card_target import DEFAULT_TARGET, CardTarget
from searchtrail.operators.reports import Reports, build_all_reports, sort_for_report
from searchtrail.sources.logs import DEFAULT_FORMAT, LogFormat, read_session_logs
from searchtrail.storage.outputs import write_table, write_tables


def analyze_logs(
    spark: SparkSession,
    logs_path: str,
    output: str,
    *,
    log_format: LogFormat = DEFAULT_FORMAT,
    target: CardTarget = DEFAULT_TARGET,
    file_format: str = "parquet",
) -> Reports:
    """Analyze the log files at `logs_path` (a folder or glob) and write reports under `output`."""
    sessions = read_session_logs(spark, logs_path, log_format)
    return analyze_sessions(sessions, output, target=target, file_format=file_format)


def analyze_sessions(
    sessions: DataFrame,
    output: str,
    *,
    target: CardTarget = DEFAULT_TARGET,
    file_format: str = "parquet",
) -> Reports:
    """Parse the sessions once, write one folder per report, and return the written reports."""
    reports = build_all_reports(sessions, target)
    with sort_for_report(reports.daily_opens) as sorted_opens:
        tables = reports._replace(daily_opens=sorted_opens)._asdict()
        return Reports(**write_tables(tables, output, file_format=file_format))


def export_daily_opens(
    daily_opens: DataFrame, output: str, file_format: str = "parquet"
) -> DataFrame:
    """Write `output/daily_opens` so that rows are sorted when files are read in name order."""
    with sort_for_report(daily_opens) as sorted_opens:
        return write_table(sorted_opens, output, "daily_opens", file_format=file_format)
