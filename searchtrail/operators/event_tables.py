"""Flat, typed event tables derived from the output of `parsing.extract_log_blocks`.

`keys` names the session columns that are carried over to every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode_outer, posexplode

from searchtrail.functions import log_syntax as syntax
from searchtrail.functions.log_syntax import CARD, OPEN, QUICK, START
from searchtrail.operators.parsing import parse_valid_events, parse_events
from searchtrail.sources.logs import SESSION_KEY


def session_starts(blocks: DataFrame, keys: Sequence[str] = SESSION_KEY) -> DataFrame:
    """Return every session with its start time, which is null if the header cannot be parsed."""
    return blocks.filter(col("kind") == START).select(*keys, "start_ts")


def extract_event_times(
    blocks: DataFrame, keys: Sequence[str] = SESSION_KEY
) -> DataFrame:
    """Return the raw time text, timestamp and parse status of every header and complete event."""
    complete_events = parse_events(blocks).filter("complete")
    return complete_events.select(
        *keys, "seq", "kind", "time_text", col("logged_ts").alias("ts"), "ts_status"
    )


def quick_searches(blocks: DataFrame, keys: Sequence[str] = SESSION_KEY) -> DataFrame:
    """Return the quick searches whose query is enclosed in braces, with their result lists."""
    block = col("block")
    return parse_valid_events(blocks, QUICK).select(
        *keys,
        "seq",
        "ts",
        "search_id",
        syntax.query(block).alias("query"),
        syntax.results(block).alias("results"),
    )


def card_searches(blocks: DataFrame, keys: Sequence[str] = SESSION_KEY) -> DataFrame:
    """Return all card searches, with a map from field to values and a `terminated` flag."""
    block = col("block")
    return parse_valid_events(blocks, CARD).select(
        *keys,
        "seq",
        "ts",
        "search_id",
        syntax.group_params_by_field(syntax.card_params(block)).alias("params"),
        syntax.results(block).alias("results"),
        syntax.is_terminated(block).alias("terminated"),
    )


def card_params(blocks: DataFrame, keys: Sequence[str] = SESSION_KEY) -> DataFrame:
    """Return one row per card field value; `value_no` numbers a field's values in log order."""
    return (
        card_searches(blocks, keys)
        .select(*keys, "seq", explode_outer("params").alias("field", "values"))
        .select(*keys, "seq", "field", posexplode("values").alias("value_no", "value"))
        .withColumn("value_no", col("value_no") + 1)
    )


def search_results(blocks: DataFrame, keys: Sequence[str] = SESSION_KEY) -> DataFrame:
    """Return one row per quick or card search result, with its 1-based `position`."""
    exploded_results = posexplode(syntax.results(col("block"))).alias(
        "position", "doc_id"
    )
    return (
        parse_events(blocks.filter(col("kind").isin(QUICK, CARD)))
        .filter("complete")
        .select(*keys, "seq", "kind", "search_id", exploded_results)
        .withColumn("position", col("position") + 1)
    )


def doc_opens(blocks: DataFrame, keys: Sequence[str] = SESSION_KEY) -> DataFrame:
    """Return well-formed opens, linked or not, imputing missing times from the session start."""
    return parse_valid_events(blocks, OPEN).select(
        *keys, "seq", "ts", "ts_imputed", "search_id", "doc_id"
    )
