"""Analytics on archived sessions: bot detection, concurrency and event transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    lit,
    sequence,
    struct,
    unix_date,
)

from searchtrail.functions.log_syntax import OPEN, START
from searchtrail.functions.times import to_epoch_seconds
from searchtrail.operators.archive import union_events, deduplicate_events
from searchtrail.operators.ordering import (
    pair_consecutive_rows,
    histogram_median,
    with_cumulative_counts,
)
from searchtrail.operators.skew import join_split
from searchtrail.storage.scratch import materialize

END = "end"


def robot_sessions(
    quick: DataFrame,
    cards: DataFrame,
    opens: DataFrame,
    min_events: int = 20,
    max_median_gap_s: float = 5,
) -> DataFrame:
    """Find sessions with at least `min_events` timestamped events at a rate too high for a human.

    A pre-filter on raw row counts eliminates nearly all sessions before any sorting.
    """
    events = union_events(quick, cards, opens)
    candidates = events.groupBy("session_id").agg(count("ts").alias("rows"))
    candidates = materialize(
        candidates.filter(col("rows") >= min_events).drop("rows"), "busy-sessions"
    )
    counts_per_second = (
        deduplicate_events(
            join_split(events, candidates, ["session_id"], "semi"), "kind", "ts"
        )
        .groupBy("session_id", to_epoch_seconds(col("ts")).alias("second"))
        .agg(count("ts").alias("dated"), count_if(col("kind") == OPEN).alias("opens"))
    )
    counts_per_second = materialize(counts_per_second, "busy-seconds")
    totals = counts_per_second.groupBy("session_id").agg(
        F.sum("dated").alias("dated_events"), F.sum("opens").alias("opens")
    )
    return (
        totals.join(
            _compute_median_gaps(counts_per_second.filter(col("dated") > 0)),
            "session_id",
        )
        .filter(
            (col("dated_events") >= min_events)
            & (col("median_gap_s") <= max_median_gap_s)
        )
        .select("session_id", "dated_events", "median_gap_s", "opens")
    )


def _compute_median_gaps(counts_per_second: DataFrame) -> DataFrame:
    """Compute each session's median gap between consecutive events from per-second event counts."""
    zero_gaps = counts_per_second.select(
        "session_id", lit(0).alias("gap"), (col("dated") - 1).alias("n")
    )
    nonzero_gaps = pair_consecutive_rows(
        counts_per_second, "session_id", "second"
    ).select("session_id", col("next.second") - col("this.second"), lit(1))
    gaps = zero_gaps.union(nonzero_gaps).dropna()
    histogram = gaps.groupBy("session_id", "gap").agg(F.sum("n").alias("n"))
    cumulative = with_cumulative_counts(histogram, ["session_id"], "gap", "n")
    return cumulative.groupBy("session_id").agg(
        histogram_median("gap").alias("median_gap_s")
    )


def compute_peak_concurrency(
    session_headers: DataFrame, quick: DataFrame, cards: DataFrame, opens: DataFrame
) -> DataFrame:
    """Compute each day's active sessions, peak concurrency and when the peak was first reached.

    A session is active from its earliest to its latest timestamp. Starts and ends are aggregated
    per second, so each daily window partition has at most 86,400 rows regardless of traffic.
    """
    timestamps = union_events(quick, cards, opens).select("session_id", "ts")
    timestamps = timestamps.union(
        session_headers.select("session_id", "start_ts")
    ).dropna()
    intervals = timestamps.groupBy("session_id").agg(
        F.min("ts").alias("since"), F.max("ts").alias("until")
    )
    deltas = intervals.selectExpr(
        "stack(2, since, 1, 0, until, 0, 1) AS (at, starts, ends)"
    )

    day_window = Window.partitionBy("active_date").orderBy("at")
    return (
        deltas.unionByName(_carry_over_at_midnight(intervals))
        .groupBy("at")
        .agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
        .withColumn("active_date", col("at").cast("date"))
        .withColumn(
            "active", F.sum(col("starts") - col("ends")).over(day_window) + col("ends")
        )
        .groupBy("active_date")
        .agg(
            F.sum("starts").alias("sessions"),
            F.max("active").alias("peak"),
            F.min(struct(-col("active"), "at"))["at"].alias("peak_at"),
        )
    )


def _carry_over_at_midnight(intervals: DataFrame) -> DataFrame:
    """Generate synthetic starts at each midnight for the sessions that are still active."""
    start_date = col("first")
    end_date = col("last")
    return (
        intervals.groupBy(col("since").cast("date"), col("until").cast("date"))
        .count()
        .toDF("first", "last", "starts")
        .filter(start_date < end_date)
        .withColumn(
            "day", explode(sequence(unix_date(start_date) + 1, unix_date(end_date)))
        )
        .select(
            date_from_unix_date("day").cast("timestamp_ntz").alias("at"),
            "starts",
            lit(0).alias("ends"),
        )
    )


def count_event_transitions(
    session_headers: DataFrame, quick: DataFrame, cards: DataFrame, opens: DataFrame
) -> DataFrame:
    """Count transitions between event kinds, including each session's `start` and `end` states."""
    events = union_events(quick, cards, opens)
    transitions = pair_consecutive_rows(events, "session_id", "seq", "kind").select(
        col("this.kind").alias("from_kind"), col("next.kind").alias("to_kind")
    )
    start_transitions = (
        events.select("session_id", struct("seq", "kind").alias("event"))
        .unionByName(session_headers.select("session_id"), allowMissingColumns=True)
        .groupBy("session_id")
        .agg(F.min("event").alias("event"))
        .select(lit(START), "event.kind")
    )
    transition_counts = (
        transitions.union(start_transitions)
        .fillna({"to_kind": END})
        .groupBy("from_kind", "to_kind")
        .agg(count("*").alias("moves"))
    )
    outgoing_total = F.sum("moves").over(Window.partitionBy("from_kind"))
    return transition_counts.withColumn("share", col("moves") / outgoing_total)
