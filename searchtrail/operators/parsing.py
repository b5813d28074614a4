"""Parse raw session text into lines, blocks and typed events.

`sessions` is a DataFrame with one session per row in `text`; its other columns are passed through.
Errors are stored in regular columns, so task retries cannot double-count them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    col,
    concat,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from searchtrail.functions import log_syntax as syntax
from searchtrail.functions.arrays import bind, count_equal
from searchtrail.functions.log_syntax import CARD, OPEN, QUICK, START
from searchtrail.functions.text import clean_lines, first_line
from searchtrail.functions.times import (
    is_strict_time,
    parse_log_time,
    parse_strict_time,
    time_status,
)
from searchtrail.operators.skew import spread

# Looks up an event field by name, either as a DataFrame column or in a struct inside an array.
FieldGetter = Callable[[str], Column]


def explode_session_lines(sessions: DataFrame) -> DataFrame:
    """Return one row per trimmed, non-empty `line`, with a 1-based `line_no`."""
    lines = posexplode(clean_lines(col("text"))).alias("line_no", "line")
    return (
        sessions.select("*", lines)
        .withColumn("line_no", col("line_no") + 1)
        .drop("text")
    )


def extract_session_bodies(sessions: DataFrame) -> DataFrame:
    """Replace `text` with the cleaned `body` and the session's `start_ts` (null if unparseable)."""
    return (
        spread(sessions)
        .withColumn("body", array_join(clean_lines(col("text")), "\n"))
        .withColumn("header", first_line(col("body")))
        .withColumn("start_ts", parse_strict_time(col("header")))
        .drop("text", "header")
    )


def session_starts(sessions: DataFrame) -> DataFrame:
    """Return one row per session with its `start_ts`, including sessions with malformed headers."""
    return extract_session_bodies(sessions).drop("body")


def extract_log_blocks(sessions: DataFrame) -> DataFrame:
    """Return one row per session header (`seq` 0) and per event, including malformed ones.

    Each row has the session's `start_ts` and its own `seq`, `kind` and `block`.
    """
    blocks = posexplode(header_and_blocks(col("body"))).alias("seq", "block")
    return _with_kind(extract_session_bodies(sessions).select("*", blocks))


def event_blocks(sessions: DataFrame) -> DataFrame:
    """Return the output of `extract_log_blocks` without session headers."""
    return extract_log_blocks(sessions).filter(col("seq") > 0).drop("start_ts")


def extract_blocks_with_line_numbers(sessions: DataFrame) -> DataFrame:
    """Return the output of `extract_log_blocks` with each block's starting `line_no`."""
    body = col("body")
    line_numbers = concat(array(lit(1)), syntax.block_line_numbers(body))
    blocks = arrays_zip(header_and_blocks(body), line_numbers)
    return _explode_blocks(
        extract_session_bodies(sessions),
        blocks.cast("array<struct<block:string,line_no:int>>"),
    )


def extract_blocks_with_link_counts(sessions: DataFrame) -> DataFrame:
    """Return the output of `extract_log_blocks` with a `quick_links` count.

    `quick_links` is the number of valid quick searches that share an open's search id. Links never
    cross sessions, so they are counted within each session's row without a shuffle.
    """

    def is_valid_quick_search(block: Column, seq: Column) -> Column:
        return (syntax.classify_block(seq, block) == QUICK) & syntax.is_complete(
            lit(QUICK), block
        )

    def with_link_count(block: Column, seq: Column) -> Column:
        link_count = bind(
            syntax.extract_open_search_id(block),
            lambda id_: count_equal(col("quick_ids"), id_),
        )
        is_linkable = (syntax.classify_block(seq, block) == OPEN) & (
            size("quick_ids") > 0
        )
        return struct(
            block.alias("block"), when(is_linkable, link_count).alias("quick_links")
        )

    quick_ids = transform(F.filter("blocks", is_valid_quick_search), syntax.search_id)
    session_blocks = (
        extract_session_bodies(sessions)
        .withColumn("blocks", header_and_blocks(col("body")))
        .withColumn("quick_ids", sort_array(quick_ids))
    )
    linked = _explode_blocks(session_blocks, transform("blocks", with_link_count)).drop(
        "blocks", "quick_ids"
    )
    return linked.fillna({"quick_links": 0})


def parse_events(blocks: DataFrame) -> DataFrame:
    """Add the fields derived by `EVENT_STEPS` to every block. Spark prunes any that are unused."""
    for step in EVENT_STEPS:
        blocks = blocks.withColumns(step(col))
    return blocks


def parse_valid_events(blocks: DataFrame, kind: str) -> DataFrame:
    """Apply `parse_events` to blocks of one kind and drop events that fail validation."""
    # Making `kind` a literal lets the optimizer eliminate the expressions for other kinds.
    filtered_blocks = blocks.filter(col("kind") == kind).withColumn("kind", lit(kind))
    return parse_events(filtered_blocks).filter("kept")


def normalize_times(
    rows: DataFrame, time_col: str, lenient: Column | bool = True
) -> DataFrame:
    """Parse a column of log timestamp strings, adding `ts` and `ts_status`.

    Where `lenient` is false, only the strict format used by headers and opens is accepted.
    """
    text = col(time_col)
    parsed = rows.withColumn("ts", parse_log_time(text, lit(lenient)))
    return parsed.withColumn("ts_status", time_status(text, col("ts")))


def header_and_blocks(body: Column) -> Column:
    """Return an array of the session's header line and event blocks, indexed by `seq`."""
    return concat(array(first_line(body)), syntax.extract_event_blocks(body))


def _extract_text_fields(event: FieldGetter) -> dict[str, Column]:
    kind, block = event("kind"), event("block")
    search_id = when(kind == OPEN, syntax.extract_open_search_id(block))
    return {
        "complete": syntax.is_complete(kind, block),
        "time_text": syntax.extract_time_text(kind, block),
        "search_id": search_id.when(kind != START, syntax.search_id(block)),
        "doc_id": when(kind == OPEN, syntax.extract_open_doc_id(block)),
    }


def _parse_logged_time(event: FieldGetter) -> dict[str, Column]:
    kind, text = event("kind"), event("time_text")
    return {
        "logged_ts": parse_log_time(text, lenient=kind.isin(QUICK, CARD)),
        "ts_imputed": (kind == OPEN) & (text == ""),
    }


def _validate_event(event: FieldGetter) -> dict[str, Column]:
    kind, text = event("kind"), event("time_text")
    status = time_status(text, event("logged_ts"))
    # Spark inlines a filter's full expression, so `kept` checks the text, not the parsed timestamp.
    passes_time_check = (kind != OPEN) | is_strict_time(text) | event("ts_imputed")
    return {
        "ts": when(event("ts_imputed"), col("start_ts")).otherwise(event("logged_ts")),
        "ts_status": status,
        "kept": event("complete") & passes_time_check,
        "errors": syntax.error_codes(kind, event("block"), event("complete"), status),
    }


# Each step derives fields from `kind`, `block` and earlier steps, to avoid matching the same text
# twice. Both the flat and the nested tables are built with these steps.
EVENT_STEPS = (_extract_text_fields, _parse_logged_time, _validate_event)


def _explode_blocks(bodies: DataFrame, blocks: Column) -> DataFrame:
    rows = bodies.select("*", posexplode(blocks).alias("seq", "item"))
    return _with_kind(rows.select("*", "item.*").drop("item"))


def _with_kind(blocks: DataFrame) -> DataFrame:
    return blocks.withColumn(
        "kind", syntax.classify_block(col("seq"), col("block"))
    ).drop("body")
