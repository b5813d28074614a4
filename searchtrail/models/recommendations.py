"""Recommend the documents that a session is likely to open next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from searchtrail.operators.ordering import (
    chunk_index,
    with_global_row_number,
    with_running_aggregates,
    top_n_per_group,
)
from searchtrail.operators.reading import build_document_adjacency
from searchtrail.operators.skew import join_split
from searchtrail.storage.scratch import materialize

# Added to each document's transition total, so that a single co-occurrence isn't overweighted.
_SHRINKAGE = 4.0

# A document opened this many positions before the latest one gets half the weight.
_RECENCY_WEIGHT = 1.0

# Ranked lists are looked up in pages of this many entries.
_PAGE_SIZE = 64

# Sessions with more documents than this have their candidates scored across multiple tasks.
LONG_SESSION = 256


def get_first_opens(opens: DataFrame) -> DataFrame:
    """Return each session's distinct documents with the `seq` of their first open."""
    return opens.groupBy("session_id", "doc_id").agg(F.min("seq").alias("seq"))


def hold_out_last(
    visits: DataFrame, min_documents: int = 3
) -> tuple[DataFrame, DataFrame]:
    """Split the output of `get_first_opens` into training and holdout sets.

    The last document of each session with at least `min_documents` documents is held out.
    """
    is_held_out = (col("size") >= min_documents) & (col("seq") == col("last_seq"))
    flagged = _with_session_stats(visits).select(
        *visits.columns, is_held_out.alias("hidden")
    )
    flagged = materialize(flagged, "held-out")
    return flagged.filter(~col("hidden")).drop("hidden"), flagged.filter("hidden").drop(
        "hidden"
    )


def recommend_documents(
    visits: DataFrame, sessions: DataFrame, top_n: int = 10
) -> DataFrame:
    """Recommend the `top_n` unopened documents for each session in `sessions`.

    This is an item-to-item model trained on the output of `get_first_opens`. A document's
    candidates are those ever opened adjacent to it, scored by their share of its transitions and
    weighted by how recently the session opened it. Overall popularity is an additional candidate
    source, and each candidate keeps its highest score.
    """
    session_stats = join_split(
        _get_session_stats(visits), sessions, ["session_id"], "semi"
    )
    history = join_split(visits, materialize(session_stats, "progress"), ["session_id"])
    chunk = when(col("size") > LONG_SESSION, chunk_index(col("seq")))
    # Number opens with a null `seq` separately so they don't shift the positions of other opens.
    keys = ["session_id", "unplaced"]
    running_count = (F.sum, lit(1))
    history = history.withColumn("unplaced", isnull("seq"))
    history = materialize(
        with_running_aggregates(history, keys, chunk, ["seq"], turn=running_count),
        "histories",
    )
    popularity = with_global_row_number(
        visits.groupBy("doc_id").count(), [desc("count"), "doc_id"], "rank"
    )
    popularity = popularity.withColumn(
        "popularity", col("count") / max(visits.count(), 1)
    )

    unscored = array(struct("doc_id", lit(None).cast("double").alias("share")))
    opened = history.select("session_id", "size", unscored.alias("proposals"), "seq")
    candidates = _get_adjacent_candidates(
        visits, popularity, history, top_n
    ).unionByName(_get_popular_candidates(popularity, history, top_n))
    return _rank_unopened_documents(
        candidates.unionByName(opened, allowMissingColumns=True), top_n
    )


def _get_session_stats(visits: DataFrame) -> DataFrame:
    return visits.groupBy("session_id").agg(
        count("*").alias("size"), F.max("seq").alias("last_seq")
    )


def _with_session_stats(visits: DataFrame) -> DataFrame:
    return join_split(visits, _get_session_stats(visits), ["session_id"])


def _rank_unopened_documents(candidates: DataFrame, top_n: int) -> DataFrame:
    """Rank the documents in each session's `proposals`, excluding opened ones (non-null `seq`).

    Each candidate array is shuffled as a single row, and only the local top N are shuffled again.
    For long sessions, the arrays are exploded and hash-partitioned by document.
    """
    spark = candidates.sparkSession
    proposals = col("proposals")
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    is_long = col("size") > LONG_SESSION
    singletons = transform(proposals, lambda candidate: array(candidate))
    batches = when(is_long, singletons).otherwise(array(proposals))
    salt = when(
        is_long, pmod(xxhash64(proposals[0]["doc_id"]), num_partitions)
    ).otherwise(0)
    score = col("recency") * col("share")
    scores = (
        candidates.withColumn("proposals", explode(batches))
        .select("session_id", salt.alias("part"), "recency", "seq", proposals)
        .repartition(num_partitions, "session_id", "part")
        .select("session_id", "part", "recency", "seq", inline(proposals))
        .groupBy("session_id", "part", "doc_id")
        .agg(F.max(score).alias("score"), F.min("seq").alias("opened_at"))
        .filter(col("opened_at").isNull())
    )
    order = [desc("score"), "doc_id"]
    local_top_n = top_n_per_group(scores, ["session_id", "part"], order, top_n).drop(
        "place"
    )
    session_top_n = top_n_per_group(local_top_n, ["session_id"], order, top_n)
    return session_top_n.select("session_id", "place", "doc_id")


def _lookup_rank_ranges(ranges: DataFrame, ranked: DataFrame) -> DataFrame:
    """Look up the `ranked` entries from `first` to `last` of each range, as one array per page."""
    candidate = struct("doc_id", "share").alias("proposal")
    entries = sort_array(collect_list(struct("entry", candidate)))
    pages = ranked.groupBy(chunk_index(col("entry") - 1, _PAGE_SIZE).alias("page"))
    pages = pages.agg(entries["proposal"].alias("entries"))

    first = col("first")
    last = col("last")
    page_offset = col("page") * _PAGE_SIZE
    page = explode(
        sequence(chunk_index(first - 1, _PAGE_SIZE), chunk_index(last - 1, _PAGE_SIZE))
    )
    start = greatest(first - page_offset, lit(1))
    end = least(last - page_offset, lit(_PAGE_SIZE))
    bounds = {"start": start.cast("int"), "length": (end - start + 1).cast("int")}
    matched = join_split(
        ranges.withColumn("page", page).withColumns(bounds), pages, ["page"]
    )
    return matched.filter(col("start") <= size("entries")).select(
        "session_id",
        "size",
        "recency",
        F.slice("entries", "start", "length").alias("proposals"),
    )


def _get_adjacent_candidates(
    visits: DataFrame, popularity: DataFrame, history: DataFrame, top_n: int
) -> DataFrame:
    """Return candidates adjacent to each session's documents, pruning those that cannot rank.

    A document's best `size + top_n` candidates include `top_n` that are new to the session and
    outscore the rest. A high-degree document's list is therefore looked up by rank range and never
    joined in full.
    """
    edges = materialize(
        build_document_adjacency(visits).toDF("source", "doc_id", "steps"), "adjacent"
    )
    totals = edges.groupBy("source").agg((F.sum("steps") + _SHRINKAGE).alias("total"))
    share = col("steps") / col("total") + col("popularity")
    edges = join_split(join_split(edges, totals, ["source"]), popularity, ["doc_id"])
    edges = edges.select("source", "doc_id", share.alias("share"))
    ranked = with_global_row_number(edges, ["source", desc("share"), "doc_id"], "entry")
    rank_bounds = ranked.groupBy(col("source").alias("doc_id")).agg(
        F.min("entry").alias("first"), F.max("entry").alias("last")
    )

    last = least("last", col("first") + col("size") + top_n - 1)
    recency = (_RECENCY_WEIGHT / (_RECENCY_WEIGHT + col("size") - col("turn"))).alias(
        "recency"
    )
    ranges = join_split(history, rank_bounds, ["doc_id"])
    ranges = ranges.select("session_id", "size", recency, "first", last.alias("last"))
    return _lookup_rank_ranges(ranges, ranked)


def _get_popular_candidates(
    popularity: DataFrame, history: DataFrame, top_n: int
) -> DataFrame:
    """Return a superset of each session's `top_n` most popular unopened documents.

    Each of those is within `top_n` ranks after either the top of the ranking or a document that
    the session opened, so this holds even for a session that has opened nearly everything.
    """
    rank = col("rank")
    opened_ranks = join_split(history, popularity, ["doc_id"]).filter(
        rank < col("size") + top_n
    )
    start_ranks = history.filter(col("seq") == col("last_seq")).select(
        "session_id", "size", lit(0)
    )
    range_columns = {"recency": lit(1.0), "first": rank + 1, "last": rank + top_n}
    ranges = (
        opened_ranks.select("session_id", "size", rank)
        .union(start_ranks)
        .withColumns(range_columns)
    )
    ranked = popularity.select(
        rank.alias("entry"), "doc_id", col("popularity").alias("share")
    )
    return _lookup_rank_ranges(ranges, ranked)
