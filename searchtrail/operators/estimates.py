"""Metrics computed from small, mergeable summaries such as sketches and histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from searchtrail.functions.log_syntax import CARD, OPEN, QUICK
from searchtrail.functions.times import (
    SECONDS_PER_DAY,
    to_epoch_seconds,
    truncate_to_month,
    seconds_between,
)
from searchtrail.operators.archive import (
    EVENT_KEY,
    LINK_KEY,
    union_events,
    union_searches,
    deduplicate_events,
    get_keyed_searches,
    find_long_sessions,
    with_long_session_flag,
)
from searchtrail.operators.links import with_open_dates
from searchtrail.operators.ordering import (
    chunk_index,
    with_running_aggregates,
    with_cumulative_counts,
)
from searchtrail.storage.scratch import materialize

# 2^14 registers give a standard error of 0.8% in 16 KB. Low cardinalities are nearly exact.
_SKETCH_BITS = 14


def estimate_document_reach(
    quick: DataFrame, cards: DataFrame, opens: DataFrame
) -> DataFrame:
    """Estimate the number of distinct sessions in which each document was shown and opened."""
    shown = union_searches(quick, cards).select(
        explode("result_docs").alias("doc_id"),
        col("session_id").alias("shown_sessions"),
    )
    opened = opens.select("doc_id", col("session_id").alias("opened_sessions"))
    estimates = [
        hll_sketch_estimate(hll_sketch_agg(name, _SKETCH_BITS)).alias(name)
        for name in ("shown_sessions", "opened_sessions")
    ]
    return (
        shown.unionByName(opened, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(*estimates)
    )


def build_daily_document_sketches(headers: DataFrame, opens: DataFrame) -> DataFrame:
    """Build one HyperLogLog `sketch` of the opened documents for each non-null date."""
    # Hash the ids first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("doc_id"), _SKETCH_BITS)
    dated = with_open_dates(opens, headers).filter(col("open_date").isNotNull())
    return dated.groupBy("open_date").agg(sketch.alias("sketch"))


def rolling_distinct_documents(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Merge daily sketches to estimate distinct documents in rolling windows ending on each day."""
    age = col("age")

    def estimate_window(days: int) -> Column:
        merged = hll_union_agg(when(age < days, col("sketch")))
        return hll_sketch_estimate(merged).alias(f"docs_{days}d")

    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(max(window_days) - 1))))
        .groupBy(date_add("open_date", age).alias("open_date"))
        .agg(F.min(age).alias("newest"), *map(estimate_window, window_days))
        .filter(col("newest") == 0)
        .drop("newest")
    )


def compute_first_open_delay_percentiles(
    quick: DataFrame,
    cards: DataFrame,
    opens: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute percentiles of the seconds from a search to its first open, per kind and month.

    Delays are whole seconds, so a per-second histogram is already a small, mergeable summary,
    and percentiles computed from it are exact.
    """
    group_keys = ["kind", "search_month"]
    histogram = (
        _asof_join_next_open(quick, cards, opens)
        .select(
            truncate_to_month(col("ts")).alias("search_month"),
            seconds_between(col("ts"), col("next_open")).alias("delay_s"),
            QUICK,
            CARD,
        )
        .unpivot(["search_month", "delay_s"], [QUICK, CARD], "kind", "searches")
        .filter(col("delay_s").isNotNull() & (col("searches") > 0))
        .groupBy(*group_keys, "delay_s")
        .agg(F.sum("searches").alias("searches"))
    )
    return (
        with_cumulative_counts(histogram, group_keys, "delay_s", "searches")
        .withColumn("pct", explode(lit(list(percentiles))))
        .filter(100 * col("through") >= col("pct") * col("total"))
        .groupBy(*group_keys, "pct")
        .agg(F.max("total").alias("searches"), F.min("delay_s").alias("delay_s"))
    )


def _asof_join_next_open(
    quick: DataFrame, cards: DataFrame, opens: DataFrame
) -> DataFrame:
    """As-of join search counts per link key and second to the first open at or after that time."""
    dated = union_events(quick, cards, opens).filter(col("ts").isNotNull())
    dated = with_long_session_flag(dated, find_long_sessions(dated))
    counts_per_second = (
        deduplicate_events(dated, "kind", "search_id", "ts", "is_long")
        .groupBy(*LINK_KEY, "ts", "is_long")
        .agg(
            *(count_if(col("kind") == kind).alias(kind) for kind in (QUICK, CARD, OPEN))
        )
        .withColumn("backwards", -to_epoch_seconds(col("ts")))
    )
    return with_running_aggregates(
        counts_per_second,
        LINK_KEY,
        chunk=when(col("is_long"), chunk_index(col("backwards"), SECONDS_PER_DAY)),
        order=["backwards"],
        next_open=(F.min, when(col(OPEN) > 0, col("ts"))),
    )


def heavy_hitter_queries(quick: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find every query with at least `min_share` of all searches, and none below half of that.

    The first pass counts searches in a fixed number of hash buckets, each an upper bound for the
    queries in it, and estimates the number of distinct searches. The second pass shuffles and
    exactly counts only queries whose bucket reaches the threshold, skipping the long tail.
    """
    bucket = pmod(xxhash64("query_key"), int(16 / min_share))
    searches = get_keyed_searches(quick).withColumn("counter", bucket)
    approx_total = searches.agg(
        approx_count_distinct(xxhash64(*EVENT_KEY), 0.03)
    ).first()[0]
    # Halfway between the two bounds, which leaves room for eight standard errors in the total.
    threshold = 0.75 * min_share * approx_total
    heavy_buckets = (
        searches.groupBy("counter").count().filter(col("count") >= threshold)
    )
    candidates = searches.join(
        broadcast(materialize(heavy_buckets, "counters")), "counter", "semi"
    )
    return (
        deduplicate_events(candidates, "query_key")
        .groupBy("query_key")
        .agg(count("*").alias("searches"))
        .filter(col("searches") >= threshold)
    )
