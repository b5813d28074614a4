"""Analysis of the field values that users enter in card searches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    bool_and,
    bool_or,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    regexp_extract_all,
    right,
    size,
    sort_array,
)

from searchtrail.functions.card_target import DEFAULT_TARGET, ID_FIELDS, CardTarget
from searchtrail.functions.text import normalize_document_id, is_document_id
from searchtrail.operators.archive import (
    EVENT_KEY,
    deduplicate_events,
    has_zero_results,
    with_open_flag,
)
from searchtrail.operators.skew import join_split

# Length of the suffix used as a spelling's join key. Document ids differ most at the end.
_ANCHOR_LENGTH = 8


def card_param_matches(
    cards: DataFrame, target: CardTarget = DEFAULT_TARGET
) -> DataFrame:
    """Return one row per card, field and spelling that matches the target."""
    return deduplicate_events(cards, inline(target.matches(col("params"))))


def find_spelling_matches(
    cards: DataFrame, spellings: DataFrame, fields: Sequence[str] = ID_FIELDS
) -> DataFrame:
    """Find cards whose field values contain a spelling, adding `field_code` and `spelling`.

    Testing every value against every spelling would be a cross join. Instead, each value is split
    into character n-grams, which are equi-joined to the suffixes of the spellings, and only those
    candidates are tested. `spellings` can be of any size and `cards` can be a stream. The output
    is not deduplicated: a card that is stored twice, or matches in two values, appears twice.
    """
    suffixes = spellings.select("spelling").distinct()
    suffixes = suffixes.withColumn("anchor", right("spelling", lit(_ANCHOR_LENGTH)))
    # Safe to collect: there are at most `_ANCHOR_LENGTH + 1` distinct lengths.
    lengths = sorted(
        row[0] for row in suffixes.select(F.length("anchor")).distinct().collect()
    )
    ngrams = [
        regexp_extract_all("field_value", lit(rf"(?s)(?=(.{{{length}}}))"), 1)
        for length in lengths or [_ANCHOR_LENGTH]
    ]
    candidates = _explode_field_values(cards, fields).withColumn(
        "anchor", explode(array_distinct(concat(*ngrams)))
    )
    return (
        join_split(candidates, suffixes, ["anchor"])
        .filter(col("field_value").contains(col("spelling")))
        .drop("anchor", "field_value")
    )


def count_watchlist_matches(cards: DataFrame, watch_terms: DataFrame) -> DataFrame:
    """Count the cards containing each watchlist spelling per id field, with per-document totals."""
    matches = deduplicate_events(
        find_spelling_matches(cards, watch_terms), "field_code", "spelling"
    )
    columns = {f"cards_{field.lstrip('$')}": field for field in ID_FIELDS}
    counts = matches.groupBy("spelling").agg(
        *(
            count_if(col("field_code") == field).alias(name)
            for name, field in columns.items()
        ),
        count("*").alias("doc_total"),
    )
    return (
        join_split(watch_terms.distinct(), counts, ["spelling"], "left")
        .fillna(0)
        .withColumn("doc_total", F.sum("doc_total").over(Window.partitionBy("doc_id")))
        .select("doc_id", "spelling", *columns, "doc_total")
    )


def summarize_requested_documents(
    cards: DataFrame, fields: Sequence[str] = ID_FIELDS
) -> DataFrame:
    """Count the cards that requested, misspelt and found each document id.

    Ids are normalized for case and script before grouping.
    """
    id_tokens = (
        _explode_field_values(cards, fields)
        .filter(col("field_value").contains("_"))
        .withColumn(
            "typed", explode(regexp_extract_all("field_value", lit(r"[^\s,;]++"), 0))
        )
        .withColumn("doc_id", normalize_document_id(col("typed")))
        .filter(is_document_id(col("doc_id")))
    )
    requests = id_tokens.groupBy(*EVENT_KEY, "doc_id").agg(
        bool_and(col("typed") != col("doc_id")).alias("misspelt"),
        bool_or(array_contains("result_docs", col("doc_id"))).alias("found"),
    )
    return requests.groupBy("doc_id").agg(
        count("*").alias("cards"),
        count_if("misspelt").alias("misspelt_cards"),
        count_if("found").alias("found_cards"),
    )


def summarize_field_usage(cards: DataFrame, opens: DataFrame) -> DataFrame:
    """Count how often each field combination is used, returns no results and leads to an open."""
    field_codes = col("params.field_code")
    card_features = deduplicate_events(
        cards,
        "search_id",
        array_join(sort_array(array_distinct(field_codes)), " ").alias("field_set"),
        (size(array_distinct(field_codes)) < size(field_codes)).alias("multi_valued"),
        has_zero_results().alias("found_nothing"),
    )
    return (
        with_open_flag(card_features, opens)
        .groupBy("field_set")
        .agg(
            count("*").alias("cards"),
            count_if("multi_valued").alias("multi_valued"),
            count_if("found_nothing").alias("found_nothing"),
            count_if("has_open").alias("with_open"),
        )
    )


def _explode_field_values(cards: DataFrame, fields: Sequence[str]) -> DataFrame:
    values = cards.select("*", inline("params")).drop("params")
    return values.filter(col("field_code").isin(*fields))
