"""Search quality metrics by day, result position and query."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_contains,
    array_except,
    array_intersect,
    array_position,
    array_union,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    lag,
    lit,
    max_by,
    nullifzero,
    size,
    struct,
    transform,
)

from searchtrail.functions.log_syntax import NO_ID
from searchtrail.functions.times import truncate_to_month
from searchtrail.operators.archive import (
    EVENT_KEY,
    union_searches,
    deduplicate_events,
    has_zero_results,
    get_keyed_searches,
    explode_results,
    split_results_into_chunks,
    with_open_flag,
)
from searchtrail.operators.ordering import pair_consecutive_rows
from searchtrail.operators.query_documents import open_entropy
from searchtrail.operators.skew import join_split


def compute_daily_funnel(
    quick: DataFrame, cards: DataFrame, opens: DataFrame
) -> DataFrame:
    """Count searches per day and kind at each stage: issued, answered, with results, with an open."""
    is_answered = col("search_id") != NO_ID
    searches = deduplicate_events(
        union_searches(quick, cards),
        "kind",
        "search_id",
        col("ts").cast("date").alias("search_date"),
        (is_answered & (size("result_docs") > 0)).alias("has_results"),
    )
    return (
        with_open_flag(searches, opens)
        .groupBy("search_date", "kind")
        .agg(
            count("*").alias("searches"),
            count_if(is_answered).alias("answered"),
            count_if("has_results").alias("with_results"),
            count_if(col("has_results") & col("has_open")).alias("with_open"),
        )
    )


def compute_position_open_rates(
    quick: DataFrame, cards: DataFrame, opens: DataFrame
) -> DataFrame:
    """Compute the open rate per search kind and result position, with no rank cutoff."""
    return (
        explode_results(union_searches(quick, cards), opens, "kind")
        .groupBy("kind", "position")
        .agg(count("*").alias("shown"), count_if("opened").alias("opened"))
        .withColumn("open_rate", col("opened") / col("shown"))
    )


def query_scorecard(quick: DataFrame, opens: DataFrame) -> DataFrame:
    """Compute usage, abandonment, mean reciprocal rank and entropy of opened documents per query."""
    open_flags = transform("docs", lambda doc: array_contains("opened_docs", doc))
    position = col("skipped") + nullifzero(array_position(open_flags, True))
    query_metrics = (
        split_results_into_chunks(get_keyed_searches(quick), opens, "query_key")
        .withColumn("position", position)
        .groupBy(*EVENT_KEY, "query_key")
        .agg(F.min("position").alias("position"), count("opened_docs").alias("opened"))
        .groupBy("query_key")
        .agg(
            count("*").alias("searches"),
            count_distinct("session_id").alias("sessions"),
            count_if(col("opened") == 0).alias("abandoned"),
            avg(coalesce(1 / col("position"), lit(0))).alias("reciprocal_rank"),
        )
    )
    return query_metrics.join(open_entropy(quick, opens), "query_key", "left")


def find_zero_result_queries(quick: DataFrame, opens: DataFrame) -> DataFrame:
    """Find zero-result queries and count how often no open followed in the session."""
    is_zero_result = has_zero_results().alias("failed")
    searches = deduplicate_events(
        get_keyed_searches(quick), "query_key", "ts", is_zero_result
    )
    last_opens = opens.groupBy("session_id").agg(F.max("seq").alias("last_open"))
    has_later_open = coalesce(col("last_open") > col("seq"), lit(False))
    zero_result_stats = (
        join_split(searches.filter("failed"), last_opens, ["session_id"], "left")
        .groupBy("query_key")
        .agg(
            count("*").alias("found_nothing"),
            count_if(~has_later_open).alias("gave_up"),
            F.max("ts").alias("last_failed_at"),
        )
    )
    search_counts = searches.groupBy("query_key").agg(count("*").alias("searches"))
    return search_counts.join(zero_result_stats, "query_key")


def find_reformulations(quick: DataFrame, opens: DataFrame) -> DataFrame:
    """Count in-session query reformulations and how often only the second query led to an open."""
    searches = with_open_flag(get_keyed_searches(quick), opens)
    search_pairs = pair_consecutive_rows(
        searches, "session_id", "seq", "query_key", "has_open"
    )
    before, after = col("this"), col("next")
    return (
        search_pairs.filter(before["query_key"] != after["query_key"])
        .groupBy(
            before["query_key"].alias("from_key"), after["query_key"].alias("to_key")
        )
        .agg(
            count("*").alias("rewrites"),
            count_distinct("session_id").alias("sessions"),
            count_if(~before["has_open"] & after["has_open"]).alias("rescued"),
        )
    )


def compute_result_list_drift(quick: DataFrame) -> DataFrame:
    """Compare each query's latest non-empty result list of a month with the previous month's."""
    monthly_results = (
        get_keyed_searches(quick)
        .filter(col("ts").isNotNull() & (size("result_docs") > 0))
        .groupBy("query_key", truncate_to_month(col("ts")).alias("search_month"))
        .agg(max_by("result_docs", struct("ts", *EVENT_KEY)).alias("docs"))
    )
    # Each window partition has one row per month, so frequent queries do not cause skew.
    query_window = Window.partitionBy("query_key").orderBy("search_month")
    current = col("docs")
    previous = col("earlier_docs")
    jaccard = size(array_intersect(current, previous)) / size(
        array_union(current, previous)
    )
    return (
        monthly_results.withColumns(
            {
                "earlier_month": lag("search_month").over(query_window),
                "earlier_docs": lag("docs").over(query_window),
            }
        )
        .filter(add_months("earlier_month", 1) == col("search_month"))
        .select(
            "query_key",
            "search_month",
            size(array_except(current, previous)).cast("long").alias("added"),
            size(array_except(previous, current)).cast("long").alias("removed"),
            jaccard.alias("overlap"),
            (get(current, 0) != get(previous, 0)).alias("top_changed"),
        )
    )
