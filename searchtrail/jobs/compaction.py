"""Compact many small log files into a few UTF-8 log files per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    octet_length,
    regexp_extract,
    size,
    split,
    xxhash64,
)

from searchtrail.functions.log_syntax import SESSION_START
from searchtrail.operators.parsing import extract_session_bodies
from searchtrail.storage.outputs import replace_output
from searchtrail.storage.scratch import materialize

COMPACTED = "compacted_logs"


class CompactionMismatchError(RuntimeError):
    """Raised when the sessions read back from the compacted files differ from those written."""


def compact_logs(
    sessions: DataFrame, output: str, marker: str = SESSION_START
) -> DataFrame:
    """Write `output/compacted_logs/session_date=<day>/` and return a daily summary.

    Each session is one record, so it never spans files; a high-volume day gets several files. Only
    padding and blank lines are removed. A checksum computed during the write is compared with
    that of the written files, which avoids a second scan of the source.
    """
    session_date = col("start_ts").cast("date").cast("string")
    records = extract_session_bodies(sessions).select(
        concat(lit(f"{marker} "), "body").alias("value"),
        coalesce(session_date, lit("unknown")).alias("session_date"),
    )
    write_metrics = Observation()
    by_day = records.hint("rebalance", "session_date").observe(
        write_metrics, *_checksum_aggregates(concat("value", lit("\n")))
    )
    replace_output(by_day, output, COMPACTED, "text", partition_by="session_date")

    summary = materialize(
        summarize_compacted(sessions.sparkSession, output, marker), "compacted"
    )
    expected = write_metrics.get
    actual = summary.agg(*(F.sum(name).alias(name) for name in expected)).first()
    if any((actual[name] or 0) != (expected[name] or 0) for name in expected):
        raise CompactionMismatchError(
            f"wrote {expected}, but read back {actual.asDict()}"
        )
    return summary.drop("checksum").withColumn(
        "session_date", col("session_date").try_cast("date")
    )


def summarize_compacted(
    spark: SparkSession, output: str, marker: str = SESSION_START
) -> DataFrame:
    """Read compacted logs and return the checksum and session, line and byte counts per date."""
    records = spark.read.text(
        f"{output}/{COMPACTED}", lineSep=marker, recursiveFileLookup=True
    )
    session_date = regexp_extract(
        "_metadata.file_path", "session_date=([^/]+)/[^/]+$", 1
    )
    text = concat(lit(marker), "value")
    return (
        records.filter(col("value") != "")
        .withColumn("session_date", session_date)
        .groupBy("session_date")
        .agg(
            *_checksum_aggregates(text),
            F.sum(size(split("value", "\n")) - 1).alias("line_count"),
            F.sum(octet_length(text)).alias("utf8_bytes"),
        )
    )


def _checksum_aggregates(text: Column) -> list[Column]:
    """Return aggregates that detect missing, duplicated, modified or wrongly partitioned sessions."""
    checksum = F.sum(xxhash64("session_date", text).cast("decimal(38,0)"))
    return [count("*").alias("sessions"), checksum.alias("checksum")]
