"""Query assistance: keyboard layout correction, spelling suggestions and autocomplete."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    least,
    left,
    length,
    lit,
    sequence,
    size,
    struct,
    substr,
    when,
    xxhash64,
)

from searchtrail.functions.text import to_russian_layout
from searchtrail.operators.archive import (
    deduplicate_events,
    has_zero_results,
    get_keyed_searches,
)
from searchtrail.operators.ordering import with_global_row_number, top_n_per_group
from searchtrail.operators.skew import join_split, spread

_SEGMENT_LENGTH = 64
_NO_DELETION = 0


def find_keyboard_layout_queries(quick: DataFrame) -> DataFrame:
    """Find Latin queries that match another logged query when mapped to the Russian layout."""
    key = col("query_key")
    searches = deduplicate_events(get_keyed_searches(quick), key)
    is_latin = key.rlike("[a-z]") & ~key.rlike(r"\p{InCyrillic}")
    is_intended_query = key == col("meant_key")
    # Each window partition has at most two rows: a query and its wrong-layout variant.
    window = Window.partitionBy("meant_key")
    intended_searches = F.max(when(is_intended_query, col("searches"))).over(window)
    return (
        searches.groupBy(key)
        .agg(count("*").alias("searches"))
        .withColumn("meant_key", when(is_latin, to_russian_layout(key)).otherwise(key))
        .select(key, "meant_key", "searches", intended_searches.alias("meant_searches"))
        .filter(~is_intended_query & col("meant_searches").isNotNull())
    )


def build_completions(
    quick: DataFrame, top_n: int = 3, max_prefix_length: int = 10, min_sessions: int = 2
) -> DataFrame:
    """Build the autocomplete table: the top queries for each prefix, ranked by session count."""
    key = col("query_key")
    eligible_queries = (
        get_keyed_searches(quick)
        .groupBy(key)
        .agg(count_distinct("session_id").alias("sessions"))
        .filter(col("sessions") >= min_sessions)
    )
    prefix_lengths = sequence(lit(1), least(length(key), lit(max_prefix_length)))
    candidates = eligible_queries.withColumn("length", explode(prefix_lengths))
    candidates = candidates.withColumn("typed", left(key, "length"))
    completions = top_n_per_group(candidates, ["typed"], [desc("sessions"), key], top_n)
    return completions.select("typed", "place", key, "sessions")


def build_spelling_suggestions(quick: DataFrame) -> DataFrame:
    """For each zero-result query, suggest the most frequent successful query at edit distance 1.

    Two strings are one edit apart if deleting a character from one gives the other, or deleting the
    same position from both gives the same string. Queries are therefore joined on hashes of their
    deletion variants. Each hash keeps only its most frequent query, the only one that could be
    suggested, which avoids an all-pairs join among similar queries.
    """
    query_stats = (
        deduplicate_events(
            get_keyed_searches(quick),
            "query_key",
            has_zero_results().alias("failed"),
            (size("result_docs") > 0).alias("works"),
        )
        .groupBy("query_key")
        .agg(
            count("*").alias("searches"),
            bool_or("failed").alias("failed"),
            bool_or("works").alias("works"),
        )
    )
    query_stats = with_global_row_number(
        query_stats, [desc("searches"), "query_key"], "rank"
    )

    # A query searched only once cannot be more frequent than the query it would correct.
    candidates = (
        _hash_deletion_variants(
            query_stats.filter(col("works") & (col("searches") > 1))
        )
        .groupBy("variant", col("deleted").alias("deleted_from_offer"))
        .agg(F.min("rank").alias("offer"))
    )
    query_deletion = col("deleted")
    candidate_deletion = col("deleted_from_offer")
    best_matches = (
        _hash_deletion_variants(query_stats.filter("failed"))
        .join(candidates, "variant")
        .filter(
            (query_deletion == candidate_deletion)
            | (least(query_deletion, candidate_deletion) == _NO_DELETION)
        )
        .groupBy("rank")
        .agg(F.min("offer").alias("offer"))
    )
    suggestions = query_stats.select(
        col("rank").alias("offer"),
        col("query_key").alias("suggestion"),
        col("searches").alias("suggestion_searches"),
    )
    return (
        join_split(query_stats.join(best_matches, "rank"), suggestions, ["offer"])
        .filter(col("suggestion_searches") > col("searches"))
        .select("query_key", "suggestion", "searches", "suggestion_searches")
    )


def _hash_deletion_variants(queries: DataFrame) -> DataFrame:
    """Compute a 128-bit `variant` hash for each query key and each single-character deletion.

    `deleted` is the deletion's position within its segment. The text around a segment is hashed
    once for all deletions in it, which keeps keys with thousands of characters cheap. Segments are
    aligned to the shortened text, so a segment with a deletion starts out one character longer.
    """
    key, start = col("query_key"), col("start")
    segment_starts = sequence(lit(1), length(key), lit(_SEGMENT_LENGTH))
    width = _SEGMENT_LENGTH + col("loses_one").cast("int")
    segments = (
        spread(queries)
        .select("rank", key, explode(segment_starts).alias("start"))
        .withColumn("loses_one", explode(array(lit(False), lit(True))))
        .select(
            "rank",
            "loses_one",
            substr(key, start, width).alias("segment"),
            _hash128(start, left(key, start - 1), substr(key, start + width)).alias(
                "around"
            ),
        )
    )
    segment = col("segment")
    deleted_pos = col("deleted")
    positions = when(col("loses_one"), sequence(lit(1), length(segment)))
    segment_variant = concat(
        left(segment, deleted_pos - 1), substr(segment, deleted_pos + 1)
    )
    return segments.withColumn(
        "deleted", explode(positions.otherwise(array(lit(_NO_DELETION))))
    ).select(
        "rank", deleted_pos, _hash128(col("around"), segment_variant).alias("variant")
    )


def _hash128(*columns: Column) -> Column:
    return struct(xxhash64(lit(1), *columns), xxhash64(lit(2), *columns))
