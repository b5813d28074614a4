"""The four standard log reports: parse errors, session count, card matches and daily opens."""

from __future__ import annotations

from contextlib import AbstractContextManager
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode_outer,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from searchtrail.functions import log_syntax as syntax
from searchtrail.functions.arrays import bind
from searchtrail.functions.card_target import DEFAULT_TARGET, CardTarget
from searchtrail.functions.log_syntax import CARD, ERROR_CODES, OPEN, START
from searchtrail.operators.ordering import numbered_in_order
from searchtrail.operators.parsing import (
    parse_valid_events,
    extract_blocks_with_link_counts,
    extract_log_blocks,
    parse_events,
)
from searchtrail.storage.scratch import materialize

TOTAL = "total"


class Reports(NamedTuple):
    """The four standard reports for a set of sessions."""

    parse_errors: DataFrame
    session_count: DataFrame
    card_matches: DataFrame
    daily_opens: DataFrame


def session_count(sessions: DataFrame) -> DataFrame:
    """Count sessions, including malformed ones."""
    return sessions.agg(count("*").alias("sessions"))


def parse_error_report(sessions: DataFrame) -> DataFrame:
    """Count parse errors by code, including zero counts and a total row."""
    return _build_error_report(parse_events(extract_log_blocks(sessions)), lit(1))


def count_card_matches(
    sessions: DataFrame, target: CardTarget = DEFAULT_TARGET
) -> DataFrame:
    """Count card searches that match the target, per observed field and spelling variant.

    Sessions that contain none of the variants (nearly all of them) are filtered out before parsing.
    """
    candidates = sessions.filter(_contains_target(col("text"), target))
    return _aggregate_matches(
        extract_log_blocks(candidates), _card_matches(target), lit(1)
    )


def card_match_total(
    sessions: DataFrame, target: CardTarget = DEFAULT_TARGET
) -> DataFrame:
    """Sum `count_card_matches`. A card counts once per matching field and spelling variant."""
    return count_card_matches(sessions, target).agg(
        _sum_or_zero(col("searches")).alias(TOTAL)
    )


def card_match_report(
    sessions: DataFrame, target: CardTarget = DEFAULT_TARGET
) -> DataFrame:
    """Return `count_card_matches` plus a total row, even when the total is zero."""
    return _with_match_total(count_card_matches(sessions, target))


def daily_opens(sessions: DataFrame) -> DataFrame:
    """Count opens from quick search per day and document. Undated opens get a null date.

    An open counts once for each quick search in its session with the same search ID.
    """
    linked_blocks = extract_blocks_with_link_counts(sessions).filter(
        col("quick_links") > 0
    )
    return (
        parse_valid_events(linked_blocks, OPEN)
        .withColumn("open_date", col("ts").cast("date"))
        .groupBy("open_date", "doc_id")
        .agg(F.sum("quick_links").alias("opens"))
    )


def sort_for_report(daily_counts: DataFrame) -> AbstractContextManager[DataFrame]:
    """Sort daily opens by date (nulls first), then by document, and add `row_no`."""
    return numbered_in_order(
        daily_counts, [asc_nulls_first("open_date"), "doc_id"], "row_no"
    )


def build_all_reports(
    sessions: DataFrame, target: CardTarget = DEFAULT_TARGET
) -> Reports:
    """Build all four reports in a single pass over the logs.

    Events are pre-aggregated on the columns the reports need. Every report is derived from the
    materialized aggregate, which is only slightly larger than the daily report.
    """
    events = parse_events(extract_blocks_with_link_counts(sessions))
    events = events.withColumn("counted", (col("quick_links") > 0) & col("kept"))
    aggregated = events.groupBy(
        "kind",
        "errors",
        _card_matches(target).alias("matches"),
        when(col("counted"), col("ts").cast("date")).alias("open_date"),
        when(col("counted"), col("doc_id")).alias("doc_id"),
    ).agg(count("*").alias("events"), F.sum("quick_links").alias("opens"))
    aggregated = materialize(aggregated, "digest")

    weight = col("events")
    return Reports(
        parse_errors=_build_error_report(aggregated, weight),
        session_count=aggregated.filter(col("kind") == START).agg(
            _sum_or_zero(weight).alias("sessions")
        ),
        card_matches=_with_match_total(
            _aggregate_matches(aggregated, col("matches"), weight)
        ),
        daily_opens=aggregated.dropna(subset="doc_id").select(
            "open_date", "doc_id", "opens"
        ),
    )


def union_reports(reports: Reports) -> DataFrame:
    """Union the four reports in long format: `section, item, open_date, figure`."""

    def to_section(df: DataFrame, name: str, item: Column, value_col: str) -> DataFrame:
        open_date = (
            col("open_date") if "open_date" in df.columns else lit(None).cast("date")
        )
        return df.select(
            lit(name).alias("section"),
            item.alias("item"),
            open_date.alias("open_date"),
            col(value_col).alias("figure"),
        )

    match_label = when(col("field") == TOTAL, TOTAL).otherwise(
        concat_ws(" ", "field", "variant")
    )
    return (
        to_section(reports.parse_errors, "errors", col("code"), "errors")
        .union(to_section(reports.session_count, "sessions", lit(TOTAL), "sessions"))
        .union(
            to_section(reports.card_matches, "card_matches", match_label, "searches")
        )
        .union(to_section(reports.daily_opens, "daily_opens", col("doc_id"), "opens"))
    )


def _sum_or_zero(value: Column) -> Column:
    return coalesce(F.sum(value), lit(0))


def _contains_target(text: Column, target: CardTarget) -> Column:
    return reduce(
        or_, (text.contains(spelling) for spelling in target.spellings.values())
    )


def _card_matches(target: CardTarget) -> Column:
    block = col("block")
    is_candidate = (col("kind") == CARD) & _contains_target(block, target)
    return when(is_candidate, bind(syntax.card_params(block), target.matches))


def _build_error_report(events: DataFrame, weight: Column) -> DataFrame:
    errors = events.select(
        explode_outer("errors").alias("code"), weight.alias("weight")
    )
    counts = [
        _sum_or_zero(when(col("code").isin(*codes), col("weight"))).alias(name)
        for name, codes in {
            **{code: [code] for code in ERROR_CODES},
            TOTAL: ERROR_CODES,
        }.items()
    ]
    return errors.dropna().agg(*counts).unpivot([], None, "code", "errors")


def _aggregate_matches(events: DataFrame, matches: Column, weight: Column) -> DataFrame:
    matched = events.select(inline(matches), weight.alias("weight"))
    return matched.groupBy("field", "variant").agg(F.sum("weight").alias("searches"))


def _with_match_total(counts: DataFrame) -> DataFrame:
    """Append a total row. With one count per target field and variant, all fit in a single array."""
    total_row = struct(
        lit(TOTAL).alias("field"),
        lit(TOTAL).alias("variant"),
        _sum_or_zero(col("searches")).alias("searches"),
    )
    rows = sort_array(collect_list(struct("field", "variant", "searches")))
    return counts.agg(array_append(rows, total_row).alias("rows")).select(
        inline("rows")
    )
