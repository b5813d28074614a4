"""Shared transformations for operators on the archive of typed events.

The archive contains duplicate events: rows of one table with the same `session_id` and `seq`.
Operators accept the tables as stored and count each event once.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    inline,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from searchtrail.functions.log_syntax import CARD, NO_ID, OPEN, QUICK
from searchtrail.functions.text import query_key
from searchtrail.operators.ordering import CHUNK_WIDTH
from searchtrail.operators.skew import join_split
from searchtrail.storage.scratch import materialize_if_nonempty

EVENT_KEY = ("session_id", "seq")

# Join key linking an open to every matching search. A search id is only meaningful in its session.
LINK_KEY = ("session_id", "search_id")


def deduplicate_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the event key and the given columns, then deduplicate. Only those are shuffled."""
    return events.select(*EVENT_KEY, *columns).distinct()


def union_searches(quick: DataFrame, cards: DataFrame) -> DataFrame:
    """Union quick and card searches, adding a `kind` column."""
    return _union_with_kind({QUICK: quick, CARD: cards})


def union_events(quick: DataFrame, cards: DataFrame, opens: DataFrame) -> DataFrame:
    """Union quick searches, card searches and opens, adding a `kind` column."""
    return _union_with_kind({QUICK: quick, CARD: cards, OPEN: opens})


def get_keyed_searches(quick: DataFrame) -> DataFrame:
    """Drop quick searches with a blank query and add the normalized `query_key`."""
    non_blank = quick.filter(col("query_text").rlike(r"\S"))
    return non_blank.withColumn("query_key", query_key(col("query_text")))


def split_by_date(
    searches: DataFrame, cutoff_date: dt.date
) -> tuple[DataFrame, DataFrame]:
    """Split dated searches into those before `cutoff_date` and those on or after it."""
    cutoff_ts = lit(cutoff_date).cast("timestamp_ntz")
    return searches.filter(col("ts") < cutoff_ts), searches.filter(
        col("ts") >= cutoff_ts
    )


def has_zero_results() -> Column:
    """Return whether a search had no results, excluding searches with a missing result line."""
    return (size("result_docs") == 0) & (col("search_id") != NO_ID)


def with_open_flag(searches: DataFrame, opens: DataFrame) -> DataFrame:
    """Add `has_open`: whether anything was opened from the search."""
    opened = opens.select(*LINK_KEY, lit(True).alias("has_open")).distinct()
    return join_split(searches, opened, LINK_KEY, "left").fillna({"has_open": False})


def find_long_sessions(events: DataFrame) -> DataFrame:
    """Find sessions with a `seq` outside the first chunk. All others fit in a single chunk.

    Parquet statistics on `seq` let this scan skip nearly all of the data.
    """
    out_of_range = events.filter((col("seq") < 0) | (col("seq") >= CHUNK_WIDTH))
    return materialize_if_nonempty(
        out_of_range.select("session_id").distinct(), "long-sessions"
    )


def with_long_session_flag(df: DataFrame, long_sessions: DataFrame) -> DataFrame:
    """Add `is_long`: true for sessions returned by `find_long_sessions`, and null otherwise."""
    return join_split(
        df, long_sessions.withColumn("is_long", lit(True)), ["session_id"], "left"
    )


def explode_results(searches: DataFrame, opens: DataFrame, *columns: str) -> DataFrame:
    """Explode each distinct search's result list into one row per entry.

    Rows have the event key, the given columns, the entry's 1-based `position`, its `doc_id`, and
    `opened`: whether that document was opened from the search.
    """
    was_opened = coalesce(array_contains("opened_docs", col("doc_id")), lit(False))
    return (
        split_results_into_chunks(searches, opens, *columns)
        .select("*", posexplode("docs").alias("at", "doc_id"))
        .withColumns({"position": col("skipped") + col("at") + 1, "opened": was_opened})
        .select(*EVENT_KEY, *columns, "position", "doc_id", "opened")
    )


def split_results_into_chunks(
    searches: DataFrame, opens: DataFrame, *columns: str
) -> DataFrame:
    """Split each distinct search's results into chunks of `docs`, joined to their `opened_docs`.

    `skipped` is the chunk's offset in the result list. Normally the whole list is one chunk, joined
    to the full set of opened documents. In a long session that set would be unbounded, so each
    document gets its own `slot` in the join key, and one empty chunk is added. In both cases, a
    search has an open if and only if `opened_docs` is non-null in at least one of its chunks.
    """
    long_sessions = find_long_sessions(opens)
    is_long = col("is_long")
    default_slot = lit(" ")
    slots = when(is_long, array(default_slot, "doc_id")).otherwise(array(default_slot))
    slot_doc_id = when(is_long.isNull() | (col("slot") == col("doc_id")), col("doc_id"))
    opened = (
        with_long_session_flag(opens, long_sessions)
        .withColumn("slot", explode(slots))
        .groupBy(*LINK_KEY, "slot")
        .agg(collect_set(slot_doc_id).alias("opened_docs"))
    )

    def build_chunk(slot: Column, offset: Column, docs: Column) -> Column:
        return struct(slot.alias("slot"), offset.alias("skipped"), docs.alias("docs"))

    per_doc_chunks = transform(
        "result_docs", lambda doc, index: build_chunk(doc, index, array(doc))
    )
    per_doc_chunks = concat(
        per_doc_chunks,
        array(build_chunk(default_slot, lit(0), F.slice("result_docs", 1, 0))),
    )
    single_chunk = array(build_chunk(default_slot, lit(0), col("result_docs")))
    deduplicated = with_long_session_flag(
        deduplicate_events(searches, "search_id", "result_docs", *columns),
        long_sessions,
    )
    chunks = deduplicated.select(
        "*", inline(when(is_long, per_doc_chunks).otherwise(single_chunk))
    )
    return join_split(chunks, opened, [*LINK_KEY, "slot"], "left")


def get_session_documents(opens: DataFrame) -> DataFrame:
    """Return the distinct documents that each session opened."""
    return opens.select("session_id", "doc_id").distinct()


def _union_with_kind(tables: dict[str, DataFrame]) -> DataFrame:
    labelled = (df.withColumn("kind", lit(kind)) for kind, df in tables.items())
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), labelled)
