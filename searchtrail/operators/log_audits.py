"""Data quality audits for malformed, lost and skipped log content, and for duplicate sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode_outer,
    greatest,
    inline,
    regexp_extract,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from searchtrail.functions import log_syntax as syntax
from searchtrail.functions.arrays import count_equal
from searchtrail.functions.text import first_line
from searchtrail.functions.times import seconds_between, parse_strict_time
from searchtrail.operators.parsing import (
    event_blocks,
    extract_blocks_with_line_numbers,
    parse_events,
    extract_session_bodies,
)
from searchtrail.operators.skew import join_split
from searchtrail.sources.logs import SESSION_KEY
from searchtrail.storage.scratch import materialize


def find_malformed_lines(sessions: DataFrame) -> DataFrame:
    """Return one row per parse error, with the offending line and whether its event was dropped."""
    errors = parse_events(extract_blocks_with_line_numbers(sessions)).withColumn(
        "code", explode_outer("errors")
    )
    return errors.filter(col("code").isNotNull()).select(
        *SESSION_KEY,
        "line_no",
        "code",
        first_line(col("block")).alias("line"),
        col("code").isin(*syntax.DROP_EVENT_ERROR_CODES).alias("dropped"),
    )


def find_unclosed_cards(sessions: DataFrame) -> DataFrame:
    """Find card searches missing their end line, and count the events lost inside them by kind.

    An unclosed card extends to the next card's end line or to the end of the session. It produces
    no parse error, so only this audit reports the lost events.
    """
    block = col("block")
    keywords = {
        "lost_quick": syntax.QUICK_SEARCH,
        "lost_cards": syntax.CARD_START,
        "lost_opens": syntax.DOC_OPEN,
    }
    lost_counts = {
        name: syntax.count_inner_lines_with_prefix(block, keyword).cast("long")
        for name, keyword in keywords.items()
    }
    return (
        event_blocks(sessions.filter(col("text").contains(syntax.CARD_START)))
        .filter(col("kind") == syntax.CARD)
        .withColumns({"terminated": syntax.is_terminated(block), **lost_counts})
        .filter(~col("terminated") | (greatest(*lost_counts) > 0))
        .select(*SESSION_KEY, "seq", "terminated", *lost_counts)
    )


def count_skipped_lines(sessions: DataFrame) -> DataFrame:
    """Count skipped lines by their leading word, to reveal new event types and format changes."""
    line_kinds = transform(
        syntax.extract_skipped_lines(col("body")),
        lambda line: regexp_extract(line, r"\A[A-Za-z_]*", 0),
    )
    kind_counts = transform(
        array_distinct("kinds"),
        lambda kind: struct(kind, count_equal(col("kinds"), kind)),
    )
    return (
        extract_session_bodies(sessions)
        .select("landed_at", sort_array(line_kinds).alias("kinds"))
        .select("landed_at", inline(kind_counts).alias("line_kind", "n"))
        .groupBy("line_kind")
        .agg(
            F.sum("n").alias("line_count"),
            count("*").alias("sessions"),
            F.min("landed_at").alias("first_landed_at"),
        )
    )


def find_duplicate_sessions(sessions: DataFrame) -> DataFrame:
    """Return sessions whose cleaned lines duplicate an earlier arrival, with the original's key.

    Bodies are compared by SHA-256 digest, so only 32 bytes of content per session are shuffled.
    """
    digests = extract_session_bodies(sessions).select(
        "landed_at", *SESSION_KEY, unhex(sha2("body", 256)).alias("digest")
    )
    digests = materialize(digests, "session-digests")
    arrival_order = struct("landed_at", *SESSION_KEY)
    originals = (
        digests.groupBy("digest")
        .agg(F.min(arrival_order).alias("original"), count("*").alias("deliveries"))
        .filter(col("deliveries") > 1)
    )
    return (
        join_split(digests, originals, ["digest"])
        .filter(arrival_order != col("original"))
        .select(
            *SESSION_KEY,
            col("original.file_id").alias("original_file_id"),
            col("original.session_seq").alias("original_session_seq"),
        )
    )


def compute_session_durations(sessions: DataFrame) -> DataFrame:
    """Compute each session's end time and duration, with a `status` explaining null durations."""
    start, end = col("start_ts"), col("end_ts")
    status = (
        when(start.isNull(), "no_start")
        .when(end.isNull(), "no_end")
        .when(end < start, "reversed")
        .otherwise("ok")
    )
    return (
        extract_session_bodies(sessions)
        .withColumn("end_text", syntax.extract_end_time_text(col("body")))
        .withColumn("end_ts", parse_strict_time(col("end_text")))
        .select(
            *SESSION_KEY,
            start,
            end,
            status.alias("status"),
            when(end >= start, seconds_between(start, end)).alias("duration_s"),
        )
    )
