"""Impute timestamps for archived opens and link the opens to their searches.

An open is linked to every search in its session with the same search id, compared as a string.
Event order, timestamps and result lists are ignored, and `NO_ID` is treated as a regular id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from searchtrail.functions.log_syntax import OPEN
from searchtrail.operators.archive import (
    EVENT_KEY,
    LINK_KEY,
    union_events,
    deduplicate_events,
    find_long_sessions,
    with_long_session_flag,
)
from searchtrail.operators.ordering import chunk_index, with_running_aggregates
from searchtrail.operators.skew import join_split

JoinFn = Callable[[DataFrame, DataFrame, list[str], str], DataFrame]


def with_open_times(opens: DataFrame, headers: DataFrame) -> DataFrame:
    """Fill missing open timestamps with the session start, if known, and add `ts_imputed`.

    Duplicates are kept. The few rows with a null `ts` are selected at the scan; the rest skip the join.
    """
    with_ts = opens.filter(col("ts").isNotNull())
    missing_ts = opens.filter(col("ts").isNull()).drop("ts")
    start_times = headers.select("session_id", col("start_ts").alias("ts"))
    imputed = join_split(missing_ts, start_times, ["session_id"], "left")
    return with_ts.withColumn("ts_imputed", lit(False)).unionByName(
        imputed.withColumn("ts_imputed", lit(True))
    )


def with_open_dates(opens: DataFrame, headers: DataFrame) -> DataFrame:
    """Add `open_date` from the open's timestamp, falling back to the session start, then null."""
    return with_open_times(opens, headers).withColumn(
        "open_date", col("ts").cast("date")
    )


def impute_open_times(opens: DataFrame, headers: DataFrame) -> DataFrame:
    """Return deduplicated opens with missing timestamps imputed and flagged."""
    return deduplicate_events(
        with_open_times(opens, headers), "ts", "ts_imputed", "search_id", "doc_id"
    )


def link_opens(searches: DataFrame, opens: DataFrame) -> DataFrame:
    """Return each search with its open count and its opened documents in log order.

    For long sessions, the document list is built in parallel chunks. Only the final concatenation
    of the per-chunk strings runs in a single task.
    """

    def collect_sorted(order_col: str, value_col: str) -> Column:
        return sort_array(collect_set(struct(order_col, value_col)))[value_col]

    def link(searches: DataFrame, opens: DataFrame, join_fn: JoinFn) -> DataFrame:
        documents = collect_sorted("seq", "doc_id")
        opens_per_search = (
            opens.groupBy(*LINK_KEY, chunk_index(col("seq")).alias("chunk"))
            .agg(
                size(documents).alias("opens"), array_join(documents, " ").alias("docs")
            )
            .groupBy(*LINK_KEY)
            .agg(
                F.sum("opens").alias("opens"),
                array_join(collect_sorted("chunk", "docs"), " ").alias("opened_docs"),
            )
        )
        return join_fn(
            deduplicate_events(searches, "search_id"),
            opens_per_search,
            [*LINK_KEY],
            "left",
        )

    linked = _link_with_skew_handling(searches, opens, link).fillna(
        {"opens": 0, "opened_docs": ""}
    )
    return linked.select(*EVENT_KEY, "search_id", "opens", "opened_docs")


def quick_search_opens(
    headers: DataFrame, quick: DataFrame, opens: DataFrame
) -> DataFrame:
    """Return one row per linked (quick search, open) pair, with the open date."""

    def link(searches: DataFrame, dated_opens: DataFrame, join_fn: JoinFn) -> DataFrame:
        searches = deduplicate_events(searches, "search_id").withColumnRenamed(
            "seq", "search_seq"
        )
        return join_fn(_deduplicate_opens(dated_opens), searches, [*LINK_KEY], "inner")

    return _link_with_skew_handling(
        quick, with_open_dates(opens, headers), link
    ).select(
        "session_id", "search_seq", col("seq").alias("open_seq"), "open_date", "doc_id"
    )


def daily_doc_opens(
    headers: DataFrame, quick: DataFrame, opens: DataFrame
) -> DataFrame:
    """Count the `quick_search_opens` pairs per day and document.

    To avoid generating the pairs, each open is weighted by the number of searches with its id.
    """

    def link(searches: DataFrame, dated_opens: DataFrame, join_fn: JoinFn) -> DataFrame:
        search_counts = (
            deduplicate_events(searches, "search_id").groupBy(*LINK_KEY).count()
        )
        return join_fn(
            _deduplicate_opens(dated_opens), search_counts, [*LINK_KEY], "inner"
        )

    linked = _link_with_skew_handling(quick, with_open_dates(opens, headers), link)
    return linked.groupBy("open_date", "doc_id").agg(F.sum("count").alias("opens"))


def find_returns_to_earlier_search(
    quick: DataFrame, cards: DataFrame, opens: DataFrame
) -> DataFrame:
    """Find opens made from an earlier search after the user had already searched again.

    Two running aggregates avoid joining opens to all earlier searches: the session's search count,
    and the most recent search with the open's id.
    """
    is_search = col("is_search")
    events = union_events(quick, cards, opens)
    events = with_long_session_flag(events, find_long_sessions(events))
    events = deduplicate_events(events, "kind", "search_id", "doc_id", "is_long")
    chunk = when(col("is_long"), chunk_index(col("seq")))
    # Opens sort first on ties, so a search with the same seq does not count as earlier.
    window_args = {"chunk": chunk, "order": ["seq", "is_search"]}
    with_search_counts = with_running_aggregates(
        events.withColumn("is_search", col("kind") != OPEN),
        ["session_id"],
        **window_args,
        searches=(F.sum, is_search.cast("long")),
    )
    with_source_search = with_running_aggregates(
        with_search_counts,
        LINK_KEY,
        **window_args,
        search_seq=(F.max, when(is_search, col("seq"))),
        searches_then=(F.max, when(is_search, col("searches"))),
    )
    searches_since = col("searches") - col("searches_then")
    return with_source_search.filter(~is_search & (searches_since > 0)).select(
        "session_id",
        col("seq").alias("open_seq"),
        "search_seq",
        "doc_id",
        searches_since.alias("searches_since"),
    )


def _link_with_skew_handling(
    searches: DataFrame,
    opens: DataFrame,
    link_fn: Callable[[DataFrame, DataFrame, JoinFn], DataFrame],
) -> DataFrame:
    """Apply `link_fn` with a plain join for regular sessions and a skew join for long ones.

    Regular sessions are repartitioned once by link key, and deduplication, aggregation and the join
    reuse that shuffle. Only long sessions incur the cost of partial aggregates and `join_split`.
    """
    inputs = (searches, opens)
    long_sessions = find_long_sessions(
        searches.select(*EVENT_KEY).union(opens.select(*EVENT_KEY))
    )
    regular = (
        df.join(long_sessions, "session_id", "anti").repartition(*LINK_KEY)
        for df in inputs
    )
    skewed = (df.join(long_sessions, "session_id", "semi") for df in inputs)
    return link_fn(*regular, type(searches).join).unionByName(
        link_fn(*skewed, join_split)
    )


def _deduplicate_opens(dated_opens: DataFrame) -> DataFrame:
    return deduplicate_events(dated_opens, "search_id", "open_date", "doc_id")
