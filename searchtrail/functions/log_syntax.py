"""Column expressions for parsing the session log format.

    SESSION_START <time>
    QS [<time>] {<query>}
    <search id> <document id>...
    CARD_SEARCH_START [<time>]
    $<field> <value>
    CARD_SEARCH_END
    <search id> <document id>...
    DOC_OPEN [<time>] <search id> <document id>
    SESSION_END <time>

A *body* is a session's trimmed, non-empty lines joined by LF. A *block* is the part of a body
that makes up one event. All expressions accept arbitrary text and never fail on malformed lines.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    arrays_zip,
    coalesce,
    concat_ws,
    lit,
    map_from_entries,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from searchtrail.functions.arrays import bind, filter_sorted_by_field
from searchtrail.functions.text import first_line, trim_line

# Log keywords.
SESSION_START = "SESSION_START"
SESSION_END = "SESSION_END"
QUICK_SEARCH = "QS"
CARD_START = "CARD_SEARCH_START"
CARD_END = "CARD_SEARCH_END"
DOC_OPEN = "DOC_OPEN"

# The line after a search lists its results unless it starts with one of these prefixes.
NON_RESULT_PREFIXES = ("QS", "CARD", "DOC", "SESSION")

# Placeholder id for a search whose result line is missing.
NO_ID = "NO_ID"

# Event kinds. A session's first line is its `start` event.
START = "start"
QUICK = "quick"
CARD = "card"
OPEN = "open"

# Parse error codes, in report order. Unterminated cards are kept without an error, so
# CARD_TRUNCATED is always reported as zero; the card audit reports those cards instead.
SESSION_BAD_TIME = "Session_DateParseError"
QUICK_BAD_TIME = "QuickSearch_DateParseError"
QUICK_NO_RESULTS = "QuickSearch_MissingResults"
QUICK_TRUNCATED = "QuickSearch_UnexpectedEOF"
CARD_BAD_TIME = "CardSearch_DateParseError"
CARD_TRUNCATED = "CardSearch_UnexpectedEOF"
OPEN_BAD_TIME = "DocOpen_DateParseError"
OPEN_TRUNCATED = "DocOpen_UnknownFormat"
ERROR_CODES = (
    SESSION_BAD_TIME,
    QUICK_BAD_TIME,
    QUICK_NO_RESULTS,
    QUICK_TRUNCATED,
    CARD_BAD_TIME,
    CARD_TRUNCATED,
    OPEN_BAD_TIME,
    OPEN_TRUNCATED,
)
DROP_EVENT_ERROR_CODES = (QUICK_TRUNCATED, OPEN_BAD_TIME, OPEN_TRUNCATED)

# `(?d)` makes LF the only line terminator. No pattern repeats a group, so a block of any length
# is matched without recursion.
_RESULT_LINE = rf"(?:\n(?!{'|'.join(NON_RESULT_PREFIXES)}).*+)?"
_BLOCK = (
    rf"(?dm)^(?:{DOC_OPEN}.*+"
    rf"|{QUICK_SEARCH}.*+{_RESULT_LINE}"
    rf"|{CARD_START}(?s:.*?)(?:\n{CARD_END}.*+{_RESULT_LINE}|\z))"
)
_BRACED_QUERY = r"(?s)\A[^{]*+\{(.*)\}"
_SECOND_TOKEN = r"\A\S++\s++(\S++)"
_OPEN_TIME_ID_DOC = r"\A\S++\s++(?:(\S++)\s++)?(\S++)\s++(\S++)"
_CARD_FIELD_VALUE = r"(?d)\n(\$\S*+)[^\S\n]++(.++)"


def extract_event_blocks(body: Column) -> Column:
    """Extract a session's event blocks in log order, including malformed ones."""
    return regexp_extract_all(body, lit(_BLOCK), 0)


def block_line_numbers(body: Column) -> Column:
    """Return the starting line number of each block from `extract_event_blocks`.

    Block boundaries depend only on line prefixes, so appending the line number to each line does
    not change how the body is split into blocks.
    """
    lines = transform(
        split(body, "\n"), lambda line, idx: concat_ws(" ", line, idx + 1)
    )
    return transform(
        extract_event_blocks(array_join(lines, "\n")),
        lambda block: substring_index(first_line(block), " ", -1).cast("int"),
    )


def extract_skipped_lines(body: Column) -> Column:
    """Extract the lines outside any block, excluding the session's first line."""
    return regexp_extract_all(regexp_replace(body, _BLOCK, ""), lit(r"(?d)\n(.++)"), 1)


def extract_end_time_text(body: Column) -> Column:
    """Extract the raw timestamp from the last SESSION_END line, or an empty string if absent."""
    end_line = regexp_extract(body, rf"(?dm)\A(?s:.*)^({SESSION_END}(?!\S).*+)", 1)
    return regexp_extract(end_line, _SECOND_TOKEN, 1)


def classify_block(seq: Column, block: Column) -> Column:
    """Classify a block as a session start, document open, quick search or card search."""
    return (
        when(seq == 0, START)
        .when(block.startswith(DOC_OPEN), OPEN)
        .when(block.startswith(QUICK_SEARCH), QUICK)
        .otherwise(CARD)
    )


def is_complete(kind: Column, block: Column) -> Column:
    """Return false for a quick search missing its braces or a document open missing an id."""
    checks = {
        OPEN: block.rlike(_OPEN_TIME_ID_DOC),
        QUICK: first_line(block).rlike(_BRACED_QUERY),
    }
    return _select_by_kind(kind, checks).otherwise(True)


def extract_time_text(kind: Column, block: Column) -> Column:
    """Extract the event's raw timestamp text, or an empty string if absent."""
    before_query = substr(substring_index(block, "{", 1), lit(len(QUICK_SEARCH) + 1))
    text_by_kind = {
        OPEN: regexp_extract(block, _OPEN_TIME_ID_DOC, 1),
        QUICK: trim_line(before_query),
        CARD: regexp_extract(first_line(block), _SECOND_TOKEN, 1),
        START: block,
    }
    return _select_by_kind(kind, text_by_kind)


def query(block: Column) -> Column:
    """Extract a quick search's query: the text between the first `{` and the last `}`."""
    return regexp_extract(first_line(block), _BRACED_QUERY, 1)


def search_id(block: Column) -> Column:
    """Extract the search id (the first token of the result line), or `NO_ID` if absent."""
    return coalesce(
        regexp_extract(_extract_result_line(block), r"\A\S++", 0), lit(NO_ID)
    )


def results(block: Column) -> Column:
    """Extract the document ids returned by a search, in rank order."""
    return regexp_extract_all(
        coalesce(_extract_result_line(block), lit("")), lit(r"\s(\S++)"), 1
    )


def extract_open_search_id(block: Column) -> Column:
    """Extract the originating search id from a document open event."""
    return regexp_extract(block, _OPEN_TIME_ID_DOC, 2)


def extract_open_doc_id(block: Column) -> Column:
    """Extract the document id from a document open event."""
    return regexp_extract(block, _OPEN_TIME_ID_DOC, 3)


def is_terminated(block: Column) -> Column:
    """Check whether a card search has a CARD_SEARCH_END line."""
    return block.contains("\n" + CARD_END)


def count_inner_lines_with_prefix(block: Column, prefix: str) -> Column:
    """Count the block's lines that start with `prefix`, excluding the first line."""
    return regexp_count(block, lit(rf"\n{prefix}"))


def card_params(block: Column) -> Column:
    """Parse a card's non-empty fields into `(field_code, field_value)` structs, in log order."""
    card_text = substring_index(block, "\n" + CARD_END, 1)
    codes = regexp_extract_all(card_text, lit(_CARD_FIELD_VALUE), 1)
    values = regexp_extract_all(card_text, lit(_CARD_FIELD_VALUE), 2)
    return arrays_zip(codes, values).cast(
        "array<struct<field_code:string,field_value:string>>"
    )


def group_params_by_field(params: Column) -> Column:
    """Group `card_params` output into a map sorted by field, with values in log order."""

    def with_index(param: Column, idx: Column) -> Column:
        return struct(
            param["field_code"].alias("field"), idx, param["field_value"].alias("value")
        )

    def to_map_entries(sorted_params: Column) -> Column:
        return transform(
            array_distinct(sorted_params["field"]),
            lambda field: struct(
                field, filter_sorted_by_field(sorted_params, "field", field)["value"]
            ),
        )

    return map_from_entries(
        bind(sort_array(transform(params, with_index)), to_map_entries)
    )


def error_codes(
    kind: Column, block: Column, complete: Column, ts_status: Column
) -> Column:
    """Return an event's parse error codes. Incomplete events get only the truncation error."""
    truncation_error = _select_by_kind(
        kind, {OPEN: OPEN_TRUNCATED, QUICK: QUICK_TRUNCATED}
    )
    time_error = _select_by_kind(
        kind,
        {
            START: SESSION_BAD_TIME,
            QUICK: QUICK_BAD_TIME,
            CARD: CARD_BAD_TIME,
            OPEN: OPEN_BAD_TIME,
        },
    )
    missing_results = (kind == QUICK) & complete & ~block.contains("\n")
    errors = array(
        when(~complete, truncation_error)
        .when(ts_status == "invalid", time_error)
        .otherwise(""),
        when(missing_results, QUICK_NO_RESULTS).otherwise(""),
    )
    return array_remove(errors, "")


def _extract_result_line(block: Column) -> Column:
    has_result_line = when(
        block.startswith(QUICK_SEARCH), block.contains("\n")
    ).otherwise(substring_index(block, "\n", -2).startswith(CARD_END))
    return when(has_result_line, substring_index(block, "\n", -1))


def _select_by_kind(kind: Column, values: Mapping[str, Column | str]) -> Column:
    (first_kind, first_value), *others = values.items()
    case_expr = when(kind == first_kind, first_value)
    for other_kind, value in others:
        case_expr = case_expr.when(kind == other_kind, value)
    return case_expr
