"""Streaming counts over incoming log files.

A session never spans files, so these streams are stateless. Each micro-batch is aggregated
independently and merged into the counts for the affected dates, however old they are.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, trunc
from pyspark.sql.streaming import StreamingQuery

from searchtrail.jobs.daily_table import DailyOpensTable
from searchtrail.operators.parsing import extract_log_blocks, parse_events
from searchtrail.operators.reports import daily_opens
from searchtrail.sources.logs import (
    DEFAULT_FORMAT,
    SESSION_KEY,
    LogFormat,
    split_sessions,
)
from searchtrail.storage.versioned import ChangeId, VersionedTable, merge_by_sum
from searchtrail.streaming.job import StreamJob


class LogStream(StreamJob):
    """Base class for jobs that consume a stream of `log_files` rows."""

    _log_format = DEFAULT_FORMAT

    def start(
        self, log_files: DataFrame, log_format: LogFormat = DEFAULT_FORMAT
    ) -> StreamingQuery:
        """Start the query on a stream from `Tables.stream` or `stream_log_files`."""
        self._log_format = log_format
        return self._start(log_files)


class DailyOpensStream(LogStream):
    """Incrementally updates the table of daily quick-search opens."""

    @cached_property
    def _counts(self) -> DailyOpensTable:
        return DailyOpensTable(self._spark, self._folder)

    def read(self) -> DataFrame:
        """Return the stored counts as `open_date, doc_id, opens`."""
        return self._counts.read()

    def _store(self, batch_df: DataFrame, change_id: ChangeId) -> None:
        self._counts.add(
            daily_opens(split_sessions(batch_df, self._log_format)), change_id
        )


class ErrorMonitor(LogStream):
    """Counts files, sessions and parse errors per server folder and landing date."""

    @cached_property
    def _counts(self) -> VersionedTable:
        return self._table(
            "error_counts",
            "folder string, landed_date date, "
            "file_count bigint, sessions bigint, bad_sessions bigint, errors bigint",
        )

    def read(self, min_bad_sessions: int = 2, rate_denominator: int = 5) -> DataFrame:
        """Return the stored counts with an `alert` flag.

        The flag is set when at least `min_bad_sessions` sessions have parse errors and their share
        of all sessions exceeds `1 / rate_denominator`.
        """
        bad_sessions = col("bad_sessions")
        alert = (bad_sessions >= min_bad_sessions) & (
            bad_sessions * rate_denominator > col("sessions")
        )
        return self._counts.read().withColumn("alert", alert)

    def _store(self, batch_df: DataFrame, change_id: ChangeId) -> None:
        keys = ("folder", "landed_date")
        log_files = batch_df.withColumn("landed_date", col("landed_at").cast("date"))
        error_count = F.sum(size("errors"))
        session_counts = (
            parse_events(
                extract_log_blocks(split_sessions(log_files, self._log_format))
            )
            .groupBy(*keys, *SESSION_KEY)
            .agg(
                error_count.alias("errors"),
                (error_count > 0).cast("int").alias("bad_sessions"),
            )
            .select(*keys, "errors", "bad_sessions", lit(1).alias("sessions"))
        )
        file_counts = log_files.select(*keys, lit(1).alias("file_count"))
        counts = session_counts.unionByName(
            file_counts, allowMissingColumns=True
        ).fillna(0)
        self._counts.merge(
            counts, change_id, trunc("landed_date", "month"), merge_by_sum(*keys)
        )
