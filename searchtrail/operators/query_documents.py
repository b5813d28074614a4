"""Link queries to the documents opened from them.

Queries and documents are joined on search id. Most ids have few of either, but a bot that logs
everything under `NO_ID` has many of both, which makes the join quadratic. To limit this fan-out,
each query's widest such id (the one with the most documents) is excluded from the main join. It is
probed only for documents that the query also reached through other ids, and those links are flagged
`held`. Its remaining documents are accounted for through pre-aggregated totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, log2, when

from searchtrail.operators.archive import (
    LINK_KEY,
    deduplicate_events,
    get_keyed_searches,
    find_long_sessions,
)
from searchtrail.operators.ordering import top_n_per_group
from searchtrail.operators.skew import join_split
from searchtrail.storage.scratch import materialize, materialize_if_nonempty

# A search id in a long session is wide (high fan-out) if it has more opened documents than this.
WIDE_ID = 256


def find_recurring_pairs(quick: DataFrame, opens: DataFrame) -> DataFrame:
    """Return the (`query_key`, `doc_id`) pairs that are linked in at least two sessions."""
    searched = get_keyed_searches(quick).select(
        *LINK_KEY, "query_key", lit(1).alias("searches")
    )
    opened = opens.select(*LINK_KEY, "doc_id", lit(1).alias("opens"))
    links, _ = _links(searched.distinct(), opened.distinct(), find_long_sessions(opens))
    return (
        links.groupBy("query_key", "doc_id")
        .agg((F.min("session_id") < F.max("session_id")).alias("recurs"))
        .filter("recurs")
        .drop("recurs")
    )


def open_entropy(quick: DataFrame, opens: DataFrame) -> DataFrame:
    """Compute each query's document entropy, in bits, over its linked (search, open) pairs."""
    searched = deduplicate_events(get_keyed_searches(quick), "search_id", "query_key")
    opened = deduplicate_events(opens, "search_id", "doc_id")
    links, excluded_ids = _links(
        searched.groupBy(*LINK_KEY, "query_key").agg(F.count("*").alias("searches")),
        opened.groupBy(*LINK_KEY, "doc_id").agg(F.count("*").alias("opens")),
        find_long_sessions(opens),
    )
    pairs = col("searches") * col("opens")
    total_pairs = col("every")
    counted_pairs = col("counted")
    excluded_id_totals = excluded_ids.select(
        "query_key",
        "documents",
        pairs.alias("pairs"),
        (col("searches") * col("bits") + pairs * log2("searches")).alias("bits"),
    )
    deltas = (
        links.groupBy("query_key", "doc_id")
        .agg(F.sum(pairs).alias("every"), F.sum(pairs * col("held")).alias("counted"))
        .select(
            "query_key",
            (counted_pairs == 0).cast("int").alias("documents"),
            (total_pairs - counted_pairs).alias("pairs"),
            (_bits(total_pairs) - _bits(counted_pairs)).alias("bits"),
        )
    )
    entropy = log2(F.sum("pairs")) - F.sum("bits") / F.sum("pairs")
    return (
        excluded_id_totals.unionByName(deltas)
        .groupBy("query_key")
        .agg(
            when(F.sum("documents") == 1, 0.0).otherwise(entropy).alias("open_entropy")
        )
    )


def _links(
    searched: DataFrame, opened: DataFrame, long_sessions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the query-document links that must be enumerated, and each query's excluded id."""
    if not long_sessions.isEmpty():
        # The inputs are read more than once only when there are long sessions.
        searched = materialize(searched, "asked")
        opened = materialize(opened, "opened")
    id_stats = (
        join_split(opened, long_sessions, ["session_id"], "semi")
        .groupBy(*LINK_KEY)
        .agg(
            F.count("*").alias("documents"),
            F.sum("opens").alias("opens"),
            F.sum(_bits(col("opens"))).alias("bits"),
        )
    )
    wide_ids = materialize_if_nonempty(
        id_stats.filter(col("documents") > WIDE_ID), "wide-ids"
    )
    order = [desc("documents"), *LINK_KEY]
    widest_ids = top_n_per_group(
        join_split(searched, wide_ids, LINK_KEY), ["query_key"], order, 1
    )
    excluded_ids = materialize_if_nonempty(widest_ids, "held-ids")

    other_searches = join_split(
        searched, excluded_ids, [*LINK_KEY, "query_key"], "anti"
    )
    main_links = join_split(opened, other_searches, LINK_KEY)
    candidates = join_split(
        opened,
        join_split(other_searches, excluded_ids, ["query_key"], "semi"),
        LINK_KEY,
    )
    candidates = candidates.select("query_key", "doc_id").distinct()
    probes = join_split(
        candidates, excluded_ids.select(searched.columns), ["query_key"]
    )
    wide_id_opens = join_split(opened, wide_ids, LINK_KEY, "semi")
    probe_matches = join_split(probes, wide_id_opens, [*LINK_KEY, "doc_id"])
    return (
        main_links.withColumn("held", lit(0)).unionByName(
            probe_matches.withColumn("held", lit(1))
        ),
        excluded_ids,
    )


def _bits(count: Column) -> Column:
    return count * log2(greatest(count, lit(1)))
