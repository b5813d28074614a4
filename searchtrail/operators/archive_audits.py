"""Data quality checks on the archive, and the impact of its issues on open counts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
)

from searchtrail.functions.log_syntax import CARD, NO_ID, QUICK
from searchtrail.functions.times import is_late_arrival
from searchtrail.operators.archive import (
    EVENT_KEY,
    LINK_KEY,
    union_searches,
    deduplicate_events,
)
from searchtrail.operators.links import with_open_dates
from searchtrail.operators.skew import join_split


def validate_archive(
    headers: DataFrame, tables: Mapping[str, DataFrame], late_after_hours: int = 24
) -> DataFrame:
    """Return one row of data quality metrics per named event table, including empty tables."""
    flagged_headers = headers.withColumn("has_head", lit(True))
    metrics = (
        _validate_event_table(events, flagged_headers, late_after_hours).select(
            lit(name).alias("table_name"), "*"
        )
        for name, events in tables.items()
    )
    return reduce(DataFrame.unionByName, metrics)


def _validate_event_table(
    events: DataFrame, headers: DataFrame, late_after_hours: int
) -> DataFrame:
    ts = col("ts")
    deduplicated = events.groupBy(
        *EVENT_KEY,
        ts,
        is_late_arrival(ts, col("loaded_at"), late_after_hours).alias("late"),
        (col("search_id") == NO_ID).alias("no_id"),
    ).count()
    return join_split(deduplicated, headers, ["session_id"], "left").agg(
        coalesce(F.sum("count"), lit(0)).alias("stored_rows"),
        count("*").alias("event_count"),
        count_if(col("has_head").isNull()).alias("headless"),
        count_if(ts.isNull()).alias("undated"),
        count_if(ts < col("start_ts")).alias("before_start"),
        count_if("late").alias("late"),
        count_if("no_id").alias("no_id"),
    )


def audit_open_links(
    headers: DataFrame, quick: DataFrame, cards: DataFrame, opens: DataFrame
) -> DataFrame:
    """Count each day's opens by the kinds of search they are linked to.

    `off_list` counts linked opens whose document is not in the results of any linked search.
    """
    searches = union_searches(quick, cards)
    search_kinds = searches.groupBy(*LINK_KEY).agg(
        bool_or(col("kind") == QUICK).alias("quick"),
        bool_or(col("kind") == CARD).alias("card"),
    )
    join_keys = [*LINK_KEY, "doc_id"]
    results = searches.select(
        *LINK_KEY, explode("result_docs").alias("doc_id")
    ).distinct()
    # Pre-aggregating opens removes hot keys, so the large results table is shuffled only once.
    # Spark's size estimate ignores the explode; the hint stops it from broadcasting that table.
    open_counts = (
        deduplicate_events(
            with_open_dates(opens, headers), "open_date", "search_id", "doc_id"
        )
        .groupBy(*join_keys, "open_date")
        .count()
        .join(results.withColumn("listed", lit(True)).hint("merge"), join_keys, "left")
    )

    has_quick = col("quick")
    has_card = col("card")
    conditions = {
        "opens": lit(True),
        "quick_only": has_quick & ~has_card,
        "card_only": has_card & ~has_quick,
        "both_kinds": has_quick & has_card,
        "orphans": ~has_quick & ~has_card,
        "off_list": (has_quick | has_card) & ~col("listed"),
    }
    sums = [
        F.sum(condition.cast("int") * col("count")).alias(name)
        for name, condition in conditions.items()
    ]
    audited = join_split(open_counts, search_kinds, LINK_KEY, "left").fillna(False)
    return audited.groupBy("open_date").agg(*sums)


def find_shared_search_ids(
    quick: DataFrame, cards: DataFrame, opens: DataFrame
) -> DataFrame:
    """Find ids shared by several searches in a session, and the resulting overcount of opens."""
    shared_ids = (
        deduplicate_events(union_searches(quick, cards), "kind", "search_id")
        .groupBy(*LINK_KEY)
        .agg(
            count_if(col("kind") == QUICK).alias("quick_searches"),
            count_if(col("kind") == CARD).alias("card_searches"),
        )
        .filter(col("quick_searches") + col("card_searches") > 1)
    )
    open_counts = (
        deduplicate_events(opens, "search_id")
        .groupBy(*LINK_KEY)
        .agg(count("*").alias("opens"))
    )
    extra_searches = greatest(col("quick_searches") - 1, lit(0))
    return (
        shared_ids.join(open_counts, list(LINK_KEY), "left")
        .fillna({"opens": 0})
        .withColumn("extra_counts", col("opens") * extra_searches)
    )
