"""Synonym candidates: queries that return nearly the same documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from searchtrail.functions.arrays import explode_symmetric_pairs
from searchtrail.operators.archive import get_keyed_searches
from searchtrail.operators.ordering import with_global_row_number
from searchtrail.operators.skew import join_split, spread
from searchtrail.storage.scratch import materialize

_NUM_MINHASHES = 64
_EPSILON = 1e-9

# Narrow LSH bands give about 99% recall at a Jaccard similarity of 0.7. Wide bands select the
# closest matches when a query has many candidates.
_BAND_WIDTHS = (4, 8, 16)


def find_similar_queries(
    quick: DataFrame,
    min_similarity: float = 0.6,
    min_documents: int = 5,
    tolerance: float = 0.1,
) -> DataFrame:
    """Match each query to another with an exact Jaccard similarity of at least `min_similarity`.

    A query whose best similarity is at least `min_similarity + tolerance` is guaranteed a match
    within `tolerance` of it. MinHash LSH finds an initial match by sampling one query per bucket,
    which handles large clusters of similar queries in linear time. Exact prefix filtering on the
    rarest documents then finds any match that is better by `tolerance`. A query's documents are
    never collected into an array.
    """
    results = spread(get_keyed_searches(quick).select("query_key", "result_docs"))
    results = results.select("query_key", explode("result_docs").alias("doc_id"))
    documents = materialize(results.distinct(), "query-documents")

    minhashes = [F.min(F.hash(lit(seed), "code")) for seed in range(_NUM_MINHASHES)]
    signatures = (
        documents.withColumn("code", xxhash64("doc_id"))
        .groupBy("query_key")
        .agg(count("*").alias("size"), array(*minhashes).alias("signature"))
        .filter(col("size") >= min_documents)
    )
    signatures = materialize(
        signatures.withColumn("id", monotonically_increasing_id()), "signatures"
    )
    query_lookup = signatures.select("id", "query_key")
    query_docs = join_split(documents, query_lookup, ["query_key"]).drop("query_key")

    def verify_candidates(candidates: DataFrame) -> DataFrame:
        pairs = _with_jaccard_similarity(candidates, query_docs).filter(
            col("overlap") >= min_similarity
        )
        return pairs.select(explode_symmetric_pairs("id", "other"), "overlap")

    lsh_matches = materialize(
        verify_candidates(_find_lsh_candidates(signatures, min_similarity)),
        "drawn-partners",
    )
    baselines = lsh_matches.select("id", "overlap").union(
        signatures.select("id", lit(min_similarity))
    )
    thresholds = baselines.groupBy("id").agg(
        (F.max("overlap") + tolerance - _EPSILON).alias("goal")
    )
    matches = lsh_matches.union(
        verify_candidates(_find_prefix_filter_candidates(thresholds, query_docs))
    )
    best_matches = (
        join_split(matches, query_lookup.toDF("other", "similar_key"), ["other"])
        .groupBy("id")
        .agg(F.max(struct("overlap", "similar_key")).alias("best"))
    )
    return best_matches.join(query_lookup, "id").select(
        "query_key", "best.similar_key", "best.overlap"
    )


def _find_lsh_candidates(signatures: DataFrame, min_similarity: float) -> DataFrame:
    """Pair each query with a sampled representative from each of its LSH buckets.

    Return the unordered `id, other` pairs whose set sizes allow them to reach `min_similarity`.
    """
    band_hashes = [
        xxhash64(lit(start), F.slice("signature", start, width))
        for width in _BAND_WIDTHS
        for start in range(1, _NUM_MINHASHES + 1, width)
    ]
    hashed_queries = signatures.withColumn("lot", xxhash64("query_key"))
    buckets = hashed_queries.select(
        "id", "size", "lot", explode(array(*band_hashes)).alias("bucket")
    )
    sampling_key = xxhash64("bucket", "lot")
    representatives = (
        buckets.groupBy("bucket")
        .agg(
            min_by("id", sampling_key).alias("other"),
            min_by("size", sampling_key).alias("other_size"),
            count("*").alias("members"),
        )
        .filter(col("members") > 1)
    )
    upper_bound = least("size", "other_size") / greatest("size", "other_size")
    return _canonicalize_pairs(
        join_split(buckets, representatives, ["bucket"]).filter(
            upper_bound >= min_similarity
        )
    )


def _find_prefix_filter_candidates(
    thresholds: DataFrame, query_docs: DataFrame
) -> DataFrame:
    """Return a superset of the unordered pairs that meet either query's similarity threshold.

    With documents sorted by ascending frequency, the intersection of two sets is no larger than
    the shorter suffix starting at their first common document. Queries with the same document, set
    size and suffix length are checked as a group, so a document common to all queries does not
    generate pairs on its own.
    """
    with_frequency = join_split(
        query_docs, query_docs.groupBy("doc_id").count(), ["doc_id"]
    )
    postings = with_global_row_number(
        with_frequency, ["id", "count", "doc_id"], "entry"
    )
    query_stats = postings.groupBy("id").agg(
        count("*").alias("size"), F.max("entry").alias("last")
    )
    suffix_length = (col("last") - col("entry") + 1).alias("left")
    postings = join_split(postings, query_stats, ["id"]).select(
        "id", "doc_id", "size", suffix_length
    )

    other_postings = postings.toDF("other", "doc_id", "other_size", "other_left")
    posting_groups = other_postings.drop("other").distinct()
    threshold = col("goal")
    size = col("size")
    max_shared = least("left", "other_left")
    probes = join_split(postings, thresholds, ["id"]).filter(
        col("left") >= threshold * size
    )
    candidates = join_split(probes, posting_groups, ["doc_id"])
    candidates = candidates.filter(
        max_shared >= threshold * (size + col("other_size") - max_shared)
    )
    return _canonicalize_pairs(
        join_split(candidates, other_postings, posting_groups.columns)
    )


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    return (
        pairs.filter(col("id") != col("other"))
        .select(
            least("id", "other").alias("id"),
            greatest("id", "other").alias("other"),
            (col("size") + col("other_size")).alias("sizes"),
        )
        .distinct()
    )


def _with_jaccard_similarity(pairs: DataFrame, query_docs: DataFrame) -> DataFrame:
    left_docs = join_split(pairs, query_docs, ["id"])
    shared_docs = join_split(
        left_docs,
        query_docs.withColumnRenamed("id", "other"),
        ["other", "doc_id"],
        "semi",
    )
    shared_counts = shared_docs.groupBy("id", "other", "sizes").count()
    return shared_counts.withColumn(
        "overlap", col("count") / (col("sizes") - col("count"))
    )
