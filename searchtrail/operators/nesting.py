"""Build the nested session table: one row per session, with searches linked to their opens.

Searches with the same id share opens, and copying them per search would make bot session rows grow
quadratically. Instead, each session stores its opens once, and `link_order` holds their indices
grouped by search id. A search references its slice by `first_link` (offset) and `links` (length).
`explode_searches_with_opens` resolves these references.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    flatten,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from searchtrail.functions import log_syntax as syntax
from searchtrail.functions.arrays import count_below, count_equal
from searchtrail.functions.log_syntax import CARD, OPEN, QUICK
from searchtrail.operators.parsing import (
    EVENT_STEPS,
    FieldGetter,
    header_and_blocks,
    extract_session_bodies,
)
from searchtrail.sources.logs import SESSION_KEY

_OPENS_TYPE = "array<struct<seq:int,ts:timestamp_ntz,ts_imputed:boolean,search_id:string,doc_id:string>>"
_SEARCH_FIELDS = "seq:int,ts:timestamp_ntz,search_id:string,results:array<string>,first_link:int,links:int"
NESTED_COLUMNS = (
    "start_ts timestamp_ntz, "
    f"quick_searches array<struct<{_SEARCH_FIELDS},query:string>>, "
    f"card_searches array<struct<{_SEARCH_FIELDS},params:map<string,array<string>>,terminated:boolean>>, "
    f"doc_opens {_OPENS_TYPE}, "
    "link_order array<int>, "
    "errors array<struct<seq:int,code:string>>"
)


def assemble_sessions(sessions: DataFrame) -> DataFrame:
    """Replace each session's `text` with `NESTED_COLUMNS`, keeping all lists in log order.

    A search links to every open in its session with the same id, regardless of event order or
    whether the document was in its results. The session-level `doc_opens` also includes orphaned
    opens. All processing happens within the session's row.
    """
    blocks = transform(header_and_blocks(col("body")), _block_struct)
    parsed = extract_session_bodies(sessions).withColumn("events", blocks)
    for step in EVENT_STEPS:
        parsed = parsed.withColumn("events", _apply_event_step(col("events"), step))

    indexed_opens = transform(
        _filter_valid_events(OPEN),
        lambda event, index: struct(
            event["search_id"].alias("id"), index.alias("place")
        ),
    )
    return (
        parsed.withColumn(
            "open_ids", sort_array(_filter_valid_events(OPEN)["search_id"])
        )
        .withColumns(
            {
                "quick_searches": transform(
                    _filter_valid_events(QUICK), _quick_search_struct
                ),
                "card_searches": transform(
                    _filter_valid_events(CARD), _card_search_struct
                ),
                "doc_opens": transform(_filter_valid_events(OPEN), _open_struct),
                "link_order": sort_array(indexed_opens)["place"],
                "errors": flatten(transform("events", _error_structs)),
            }
        )
        .drop("body", "events", "open_ids")
    )


def explode_searches_with_opens(
    nested: DataFrame,
    searches_col: str = "quick_searches",
    keys: Sequence[str] = SESSION_KEY,
) -> DataFrame:
    """Return one row per search in `searches_col`, with its linked `doc_opens` in log order."""
    open_indices = F.slice("link_order", col("first_link") + 1, col("links"))
    return (
        nested.select(*keys, inline(searches_col), "link_order", "doc_opens")
        .withColumn(
            "doc_opens", transform(open_indices, lambda index: get("doc_opens", index))
        )
        .drop("link_order", "first_link", "links")
    )


def summarize_sessions(
    nested: DataFrame, keys: Sequence[str] = SESSION_KEY
) -> DataFrame:
    """Count each nested session's events, links, orphaned opens and errors."""

    def count_links(searches_col: str) -> Column:
        return aggregate(
            f"{searches_col}.links", lit(0).cast("long"), lambda acc, n: acc + n
        )

    search_ids = sort_array(
        concat("quick_searches.search_id", "card_searches.search_id")
    )
    orphans = F.filter(
        "doc_opens.search_id", lambda id_: count_equal(col("ids"), id_) == 0
    )
    counts = {
        "quick_searches": size("quick_searches.search_id"),
        "card_searches": size("card_searches.search_id"),
        "doc_opens": size("doc_opens.search_id"),
        "quick_links": count_links("quick_searches"),
        "card_links": count_links("card_searches"),
        "orphan_opens": size(orphans),
        "errors": size("errors"),
    }
    return nested.withColumn("ids", search_ids).select(
        *keys,
        "start_ts",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def _block_struct(block: Column, seq: Column) -> Column:
    kind = syntax.classify_block(seq, block)
    return struct(seq.alias("seq"), kind.alias("kind"), block.alias("block"))


def _apply_event_step(
    events: Column, step: Callable[[FieldGetter], dict[str, Column]]
) -> Column:
    def add_fields(event: Column) -> Column:
        for name, value in step(event.getField).items():
            event = event.withField(name, value)
        return event

    return transform(events, add_fields)


def _filter_valid_events(kind: str) -> Column:
    return F.filter("events", lambda event: (event["kind"] == kind) & event["kept"])


def _select_fields(event: Column, *names: str) -> list[Column]:
    return [event[name].alias(name) for name in names]


def _open_struct(event: Column) -> Column:
    return struct(
        *_select_fields(event, "seq", "ts", "ts_imputed", "search_id", "doc_id")
    )


def _search_struct(event: Column, *extra_fields: Column) -> Column:
    return struct(
        *_select_fields(event, "seq", "ts", "search_id"),
        syntax.results(event["block"]).alias("results"),
        count_below(col("open_ids"), event["search_id"]).alias("first_link"),
        count_equal(col("open_ids"), event["search_id"]).alias("links"),
        *extra_fields,
    )


def _quick_search_struct(event: Column) -> Column:
    return _search_struct(event, syntax.query(event["block"]).alias("query"))


def _card_search_struct(event: Column) -> Column:
    block = event["block"]
    params = syntax.group_params_by_field(syntax.card_params(block))
    return _search_struct(
        event, params.alias("params"), syntax.is_terminated(block).alias("terminated")
    )


def _error_structs(event: Column) -> Column:
    return transform(
        event["errors"],
        lambda code: struct(event["seq"].alias("seq"), code.alias("code")),
    )
