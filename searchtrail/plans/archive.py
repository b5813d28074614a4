"""Queries on the archive of typed events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchtrail.operators import (
    archive_audits,
    cards,
    documents,
    estimates,
    frequent_sets,
    links,
    query_help,
    related,
    searches,
    sessions,
    similar_queries,
)
from searchtrail.sources.tables import Tables
from searchtrail.storage.outputs import write_table
from searchtrail.storage.scratch import create_scratch_folder


def impute_open_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all opens, filling missing timestamps with the session start time."""
    tables = Tables(spark, data_dir)
    return links.impute_open_times(tables.opens, tables.heads)


def link_quick_opens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quick search with the documents opened from it."""
    tables = Tables(spark, data_dir)
    return links.link_opens(tables.quick, tables.opens)


def link_card_opens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card search with the documents opened from it."""
    tables = Tables(spark, data_dir)
    return links.link_opens(tables.cards, tables.opens)


def quick_search_opens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join quick searches to their opens, returning one row per pair with the open date."""
    tables = Tables(spark, data_dir)
    return links.quick_search_opens(tables.heads, tables.quick, tables.opens)


def daily_doc_opens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opens from quick search per day and document."""
    tables = Tables(spark, data_dir)
    return links.daily_doc_opens(tables.heads, tables.quick, tables.opens)


def returns_to_earlier_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find opens where the user returned to the results of an earlier search."""
    tables = Tables(spark, data_dir)
    return links.find_returns_to_earlier_search(
        tables.quick, tables.cards, tables.opens
    )


def card_param_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match card searches against the target document, by field and spelling variant."""
    return cards.card_param_matches(Tables(spark, data_dir).cards)


def watchlist_card_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching card searches per watchlist document and spelling variant."""
    tables = Tables(spark, data_dir)
    return cards.count_watchlist_matches(tables.cards, tables.watch_terms)


def card_requested_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each document ID entered in card searches was misspelled and found."""
    return cards.summarize_requested_documents(Tables(spark, data_dir).cards)


def card_field_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize usage and effectiveness for each combination of card fields."""
    tables = Tables(spark, data_dir)
    return cards.summarize_field_usage(tables.cards, tables.opens)


def archive_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the event table schemas and count duplicates, gaps and invalid timestamps."""
    tables = Tables(spark, data_dir)
    table_names = ("quick_events", "card_events", "open_events")
    event_tables = {name: tables.read_checked(name) for name in table_names}
    return archive_audits.validate_archive(
        tables.read_checked("session_heads"), event_tables
    )


def open_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily opens by the kinds of search they are linked to."""
    tables = Tables(spark, data_dir)
    return archive_audits.audit_open_links(
        tables.heads, tables.quick, tables.cards, tables.opens
    )


def shared_search_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find search IDs reused within a session and measure how much they inflate daily counts."""
    tables = Tables(spark, data_dir)
    return archive_audits.find_shared_search_ids(
        tables.quick, tables.cards, tables.opens
    )


def robot_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bot sessions by event count and event rate."""
    tables = Tables(spark, data_dir)
    return sessions.robot_sessions(tables.quick, tables.cards, tables.opens)


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent sessions per day."""
    tables = Tables(spark, data_dir)
    return sessions.compute_peak_concurrency(
        tables.heads, tables.quick, tables.cards, tables.opens
    )


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between quick searches, card searches and opens."""
    tables = Tables(spark, data_dir)
    return sessions.count_event_transitions(
        tables.heads, tables.quick, tables.cards, tables.opens
    )


def top_documents_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten documents by opens from quick search."""
    return documents.top_documents_per_day(daily_doc_opens(spark, data_dir))


def collection_opens_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opens, documents and sessions by month and collection, with subtotals."""
    tables = Tables(spark, data_dir)
    return documents.build_collection_rollup(tables.heads, tables.opens)


def trending_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a document's opens spiked relative to the preceding week."""
    tables = Tables(spark, data_dir)
    return documents.trending_documents(tables.heads, tables.opens)


def document_open_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's open rate over its quick search impressions."""
    tables = Tables(spark, data_dir)
    return documents.compute_open_rates(tables.quick, tables.opens)


def document_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dwell times per document."""
    tables = Tables(spark, data_dir)
    return documents.compute_dwell_times(tables.quick, tables.cards, tables.opens)


def related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's top five related documents by session co-occurrence."""
    return related.related_documents(Tables(spark, data_dir).opens)


def frequent_document_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of documents that are frequently opened together."""
    return frequent_sets.find_frequent_document_sets(Tables(spark, data_dir).opens)


def daily_search_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quick and card searches per day: issued, answered, with results and with an open."""
    tables = Tables(spark, data_dir)
    return searches.compute_daily_funnel(tables.quick, tables.cards, tables.opens)


def position_open_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the open rate at each result position."""
    tables = Tables(spark, data_dir)
    return searches.compute_position_open_rates(
        tables.quick, tables.cards, tables.opens
    )


def query_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usage, abandonment, mean reciprocal rank and entropy of opened documents per query."""
    tables = Tables(spark, data_dir)
    return searches.query_scorecard(tables.quick, tables.opens)


def zero_result_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zero-result queries and count how often no open followed in the session."""
    tables = Tables(spark, data_dir)
    return searches.find_zero_result_queries(tables.quick, tables.opens)


def query_reformulations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count query reformulations and how often each succeeded."""
    tables = Tables(spark, data_dir)
    return searches.find_reformulations(tables.quick, tables.opens)


def result_list_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in each query's result list."""
    return searches.compute_result_list_drift(Tables(spark, data_dir).quick)


def keyboard_layout_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Russian queries typed on a Latin keyboard layout and recover the intended text."""
    return query_help.find_keyboard_layout_queries(Tables(spark, data_dir).quick)


def query_spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a more frequent query one edit away for each zero-result query."""
    return query_help.build_spelling_suggestions(Tables(spark, data_dir).quick)


def query_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most popular queries for each prefix."""
    return query_help.build_completions(Tables(spark, data_dir).quick)


def similar_queries_by_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each query to another that returns nearly the same documents."""
    return similar_queries.find_similar_queries(Tables(spark, data_dir).quick)


def approx_document_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct sessions in which each document was shown and opened."""
    tables = Tables(spark, data_dir)
    return estimates.estimate_document_reach(tables.quick, tables.cards, tables.opens)


def rolling_distinct_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct documents over 1, 7 and 30 days."""
    output = output or create_scratch_folder(spark, "sketches")
    tables = Tables(spark, data_dir)
    sketches = estimates.build_daily_document_sketches(tables.heads, tables.opens)
    stored_sketches = write_table(sketches, output, "daily_document_sketches")
    return estimates.rolling_distinct_documents(stored_sketches)


def approx_first_open_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the time from a search to its first open, by kind and month."""
    tables = Tables(spark, data_dir)
    return estimates.compute_first_open_delay_percentiles(
        tables.quick, tables.cards, tables.opens
    )


def heavy_hitter_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find queries that account for a significant share of all quick searches."""
    return estimates.heavy_hitter_queries(Tables(spark, data_dir).quick)
