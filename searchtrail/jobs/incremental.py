"""Incrementally load new log files into the session table, ingesting each file exactly once."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lit, size, when

from searchtrail.functions.times import truncate_to_month
from searchtrail.operators.nesting import NESTED_COLUMNS, assemble_sessions
from searchtrail.sources.logs import (
    DEFAULT_FORMAT,
    SESSION_KEY,
    LogFormat,
    list_log_files,
    read_session_logs,
    split_sessions,
)
from searchtrail.storage.scratch import materialize
from searchtrail.storage.versioned import ChangeId, VersionedTable

_SESSIONS_SCHEMA = f"file_id bigint, session_seq int, {NESTED_COLUMNS}, run int"
_LEDGER_SCHEMA = "file_id bigint, loaded_on date, run int"


class SessionStore:
    """A table of nested sessions and a ledger of the ingested source files.

    Each run appends its sessions before recording its files in the ledger. If it fails between
    the two writes, the next run detects sessions whose files are missing from the ledger and
    records those files without reloading them.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self.sessions = VersionedTable(spark, f"{folder}/sessions", _SESSIONS_SCHEMA)
        self.ledger = VersionedTable(spark, f"{folder}/ledger", _LEDGER_SCHEMA)

    def load(
        self,
        files: DataFrame,
        loaded_on: dt.date,
        log_format: LogFormat = DEFAULT_FORMAT,
    ) -> int:
        """Load the `log_files` rows that are not yet in the ledger and return their count."""

        def read_sessions(pending_files: DataFrame, since: str) -> DataFrame:
            recent_files = files.filter(
                col("landed_at") >= lit(since).cast("timestamp_ntz")
            )
            return split_sessions(
                recent_files.join(pending_files, "file_id", "semi"), log_format
            )

        return self._load(
            files.select("file_id", "landed_at"), read_sessions, loaded_on
        )

    def load_folder(
        self, path: str, loaded_on: dt.date, log_format: LogFormat = DEFAULT_FORMAT
    ) -> int:
        """Like `load`, but for a folder or glob. Files may be empty, compressed or very large."""

        def read_sessions(pending_files: DataFrame, since: str) -> DataFrame:
            recent_sessions = read_session_logs(
                self._spark, path, log_format, landed_since=since
            )
            return recent_sessions.join(pending_files, "file_id", "semi")

        return self._load(
            list_log_files(self._spark, path, log_format), read_sessions, loaded_on
        )

    def catch_up_by_month(
        self, files: DataFrame, log_format: LogFormat = DEFAULT_FORMAT
    ) -> None:
        """Backfill with one run per `landed_at` month, using its first day as the load date."""
        month = truncate_to_month(col("landed_at"))
        for (month_start,) in sorted(files.select(month).distinct().collect()):
            month_end = add_months(lit(month_start), 1).cast("timestamp_ntz")
            self.load(
                files.filter(col("landed_at") < month_end), month_start, log_format
            )

    def file_summary(self) -> DataFrame:
        """Return session, search and open counts for every file in the ledger."""
        counts = {
            "sessions": lit(1),
            "searches": size("quick_searches.seq") + size("card_searches.seq"),
            "opens": size("doc_opens.seq"),
        }
        totals = [F.sum(count).alias(name) for name, count in counts.items()]
        file_totals = self.sessions.read().groupBy("file_id").agg(*totals)
        summary = self.ledger.read().drop("run").join(file_totals, "file_id", "left")
        return summary.fillna(0, list(counts))

    def _load(
        self,
        listing: DataFrame,
        read_sessions: Callable[[DataFrame, str], DataFrame],
        loaded_on: dt.date,
    ) -> int:
        """Run one incremental load and return the number of files added to the ledger.

        `read_sessions` takes the files to read and a lower bound on their `landed_at`.
        """
        run = self.ledger.version + 1
        # Join only ids against the ledger to avoid shuffling the contents of already loaded files.
        candidate_files = listing.join(self.ledger.read(), "file_id", "anti")
        unrecorded = (
            self.sessions.read().filter(col("run") == run).select("file_id", "run")
        )
        new_files = materialize(
            candidate_files.join(unrecorded.distinct(), "file_id", "full"), "new-files"
        )

        is_pending = col("run").isNull()
        min_landed_at = F.min(when(is_pending, col("landed_at"))).cast("string")
        file_count, since = new_files.agg(F.count("*"), min_landed_at).first()
        if since is not None:
            raw_sessions = read_sessions(new_files.filter(is_pending), since).select(
                *SESSION_KEY, "text"
            )
            nested_sessions = assemble_sessions(raw_sessions).withColumn(
                "run", lit(run)
            )
            self.sessions.append(
                nested_sessions, ChangeId("load", self.sessions.version)
            )
        if file_count:
            self._record(new_files, run, loaded_on)
        return file_count

    def _record(self, files: DataFrame, run: int, loaded_on: dt.date) -> None:
        entries = files.select(
            "file_id", lit(loaded_on).alias("loaded_on"), lit(run).alias("run")
        )
        self.ledger.append(entries, ChangeId("load", run))
