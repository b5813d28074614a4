"""Exact top-N related documents, ranked by session co-occurrence.

A regular session yields a bounded number of pairs per document. A bot session would cause a
quadratic blowup, so long sessions use a different algorithm that produces the same counts. It
relies on two observations:

* Documents that appear in exactly the same long sessions are interchangeable within them. They
  form an *equivalence class*, and overlaps are counted between classes.
* Classes that share two sessions still co-occur when each one's longest session is held out. The
  longest session overall is therefore only used for lookups and never expanded into pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from searchtrail.functions.arrays import explode_symmetric_pairs
from searchtrail.operators.archive import get_session_documents
from searchtrail.operators.ordering import top_n_per_group
from searchtrail.operators.skew import join_split, spread
from searchtrail.storage.scratch import materialize

# A session is long if more than this many of its documents were also opened in other sessions.
LONG_SESSION = 256

_MIN_SHARED_SESSIONS = 2
_DOC_PAIR_KEY = ("doc_id", "related_doc_id")
_CLASS_PAIR_KEY = ("class", "related_class")


def related_documents(
    opens: DataFrame, top_n: int = 5, long_session: int = LONG_SESSION
) -> DataFrame:
    """Return each document's top N related documents, ranked by `shared_sessions`.

    A pair must share at least two sessions. `overlap` is the Jaccard similarity of its session sets.
    """
    visits = materialize(get_session_documents(opens), "visits")
    session_counts = visits.groupBy("doc_id").agg(count("*").alias("sessions"))
    session_counts = session_counts.filter(col("sessions") >= _MIN_SHARED_SESSIONS)
    visits = join_split(visits, session_counts, ["doc_id"], "semi")
    session_sizes = (
        visits.groupBy("session_id")
        .agg(count("*").alias("size"))
        .filter(col("size") > 1)
    )
    visits = materialize(
        join_split(visits, session_sizes, ["session_id"]), "sized-visits"
    )

    is_long = col("size") > long_session
    regular_visits = visits.filter(~is_long)
    long_visits = visits.filter(is_long)
    pair_counts = _count_session_cooccurrences(regular_visits).select(
        explode_symmetric_pairs(*_DOC_PAIR_KEY), "shared"
    )
    if not long_visits.isEmpty():
        pair_counts = _add_long_session_counts(
            pair_counts, long_visits, top_n, long_session
        )

    is_related = (col("shared") >= _MIN_SHARED_SESSIONS) & (
        col("doc_id") != col("related_doc_id")
    )
    order = [desc("shared"), "related_doc_id"]
    top_pairs = _join_both_sides(
        top_n_per_group(pair_counts.filter(is_related), ["doc_id"], order, top_n),
        session_counts,
    )
    union_size = col("sessions") + col("related_sessions") - col("shared")
    return top_pairs.select(
        "doc_id",
        "place",
        "related_doc_id",
        col("shared").alias("shared_sessions"),
        (col("shared") / union_size).alias("overlap"),
    )


def _collect_sorted(doc_id: Column) -> Column:
    # Sort for determinism, so that a retried task repartitions exactly the same rows.
    return sort_array(collect_list(doc_id))


def _count_session_cooccurrences(visits: DataFrame) -> DataFrame:
    """Count shared sessions per document pair, with the smaller ID as `doc_id`."""
    baskets = visits.groupBy("session_id").agg(
        _collect_sorted(col("doc_id")).alias("docs")
    )
    following_docs = F.slice("docs", col("at") + 2, size("docs"))
    return (
        spread(baskets)
        .select("docs", posexplode("docs").alias("at", "doc_id"))
        .select("doc_id", explode(following_docs).alias("related_doc_id"))
        .groupBy(*_DOC_PAIR_KEY)
        .agg(count("*").alias("shared"))
    )


def _count_tile_cooccurrences(tiles: DataFrame) -> DataFrame:
    """Count document pairs over the Cartesian product of each tile's `down` and `across` arrays."""
    return (
        spread(tiles)
        .select(explode("down").alias("doc_id"), "across")
        .select("doc_id", explode("across").alias("related_doc_id"))
        .groupBy(*_DOC_PAIR_KEY)
        .agg(count("*").alias("shared"))
    )


def _add_long_session_counts(
    pair_counts: DataFrame, visits: DataFrame, top_n: int, tile_size: int
) -> DataFrame:
    """Add co-occurrences in long sessions to the pair counts from regular sessions.

    A pair seen in regular sessions is incremented by the overlap of its two classes. Any other
    candidate ties with the rest of its class, so only a class's first few documents can rank in
    the top N.
    """
    doc_classes = materialize(_assign_equivalence_classes(visits), "classes")
    known_pairs = materialize(
        _join_both_sides(pair_counts, doc_classes, "left"), "known-pairs"
    )
    required_pairs = known_pairs.select(*_CLASS_PAIR_KEY).dropna()
    representatives = doc_classes.filter(col("doc_id") == col("class"))
    overlaps = _count_class_overlaps(
        join_split(visits, representatives, ["doc_id"], "semi"),
        required_pairs,
        tile_size,
    )
    overlaps = materialize(overlaps, "class-overlaps")

    total = col("shared") + coalesce("overlap", lit(0))
    known_pairs = join_split(known_pairs, overlaps, _CLASS_PAIR_KEY, "left").select(
        *_DOC_PAIR_KEY, total.alias("shared")
    )

    # Keep one extra candidate, since a document may be paired with itself.
    top_class_docs = top_n_per_group(
        doc_classes, ["class"], ["doc_id"], top_n + 1
    ).drop("place")
    related_classes = overlaps.filter(col("overlap") >= _MIN_SHARED_SESSIONS)
    candidates = join_split(
        related_classes, _add_related_prefix(top_class_docs), ["related_class"]
    )
    candidates = top_n_per_group(
        candidates, ["class"], [desc("overlap"), "related_doc_id"], top_n + 1
    )
    candidate_pairs = join_split(doc_classes, candidates, ["class"]).select(
        *_DOC_PAIR_KEY, "overlap"
    )
    return (
        known_pairs.union(candidate_pairs)
        .groupBy(*_DOC_PAIR_KEY)
        .agg(F.max("shared").alias("shared"))
    )


def _assign_equivalence_classes(visits: DataFrame) -> DataFrame:
    """Set `class` to the smallest `doc_id` with the same session set, compared by 128-bit digest."""
    hashes = [bit_xor(xxhash64(lit(seed), "session_id")) for seed in (1, 2)]
    digests = visits.groupBy("doc_id").agg(array(*hashes).alias("digest"))
    representatives = digests.groupBy("digest").agg(F.min("doc_id").alias("class"))
    return join_split(digests, representatives, ["digest"]).drop("digest")


def _count_class_overlaps(
    visits: DataFrame, required_pairs: DataFrame, tile_size: int
) -> DataFrame:
    """Count shared sessions for `required_pairs` and for every class pair sharing at least two.

    `visits` contains only class representatives. Each class's longest session is held out of pair
    generation. The only shared session this can miss is the shorter of a pair's two held-out
    sessions, which is looked up separately.
    """
    longest_session = F.max(struct("size", "session_id"))
    held_out = materialize(
        visits.groupBy("doc_id").agg(longest_session.alias("held")), "held-sessions"
    )
    is_held_out = col("session_id") == col("held.session_id")
    visits_to_pair = materialize(
        join_split(visits, held_out, ["doc_id"]).filter(~is_held_out), "paired-visits"
    )
    pair_counts = (
        _count_tile_cooccurrences(_split_into_tiles(visits_to_pair, tile_size))
        .union(required_pairs.withColumn("shared", lit(0)))
        .groupBy(*_DOC_PAIR_KEY)
        .agg(F.sum("shared").alias("shared"))
    )
    # The shorter held-out session contains the class that held it out, so only check the other one.
    lookup_doc_id = when(col("held") <= col("related_held"), col("related_doc_id"))
    lookups = _join_both_sides(pair_counts, held_out).select(
        col("doc_id").alias("class"),
        col("related_doc_id").alias("related_class"),
        "shared",
        least("held", "related_held")["session_id"].alias("session_id"),
        lookup_doc_id.otherwise(col("doc_id")).alias("doc_id"),
    )
    lookup_results = join_split(lookups, visits, ["session_id", "doc_id"], "left")
    overlap = col("shared") + col("size").isNotNull().cast("int")
    return lookup_results.select(*_CLASS_PAIR_KEY, overlap.alias("overlap"))


def _split_into_tiles(visits: DataFrame, tile_size: int) -> DataFrame:
    """Split each session's pair matrix into tiles about `tile_size` wide for parallel processing."""
    strip_counts = visits.groupBy("session_id").agg(
        ceil(count("*") / tile_size).alias("strips")
    )
    is_row_doc = col("is_down")
    return (
        join_split(visits, strip_counts, ["session_id"])
        .withColumn("own", pmod(xxhash64("doc_id"), "strips"))
        .withColumn("other", explode(sequence(lit(0), col("strips") - 1)))
        .selectExpr(
            "*", "stack(2, own, other, true, other, own, false) AS (y, x, is_down)"
        )
        .groupBy("session_id", "y", "x")
        .agg(
            _collect_sorted(when(is_row_doc, col("doc_id"))).alias("down"),
            _collect_sorted(when(~is_row_doc, col("doc_id"))).alias("across"),
        )
    )


def _join_both_sides(
    pairs: DataFrame, doc_attributes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join attributes to both documents of each pair, prefixing the second's with `related_`."""
    joined = join_split(pairs, doc_attributes, ["doc_id"], how)
    return join_split(
        joined, _add_related_prefix(doc_attributes), ["related_doc_id"], how
    )


def _add_related_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"related_{name}" for name in df.columns))
