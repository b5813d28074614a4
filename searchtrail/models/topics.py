"""Detect the topics of quick-search queries and compute their monthly share.

Queries are too short for mixed-membership topic models. Instead, topics are the communities of
a query-word graph, and each query is assigned to exactly one of them.
Neither the vocabulary nor the number of topics has to be fixed in advance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    lit,
    sort_array,
    struct,
)

from searchtrail.functions.text import extract_words
from searchtrail.functions.times import truncate_to_month
from searchtrail.graphs.communities import detect_item_communities
from searchtrail.operators.archive import deduplicate_events, get_keyed_searches
from searchtrail.operators.ordering import top_n_per_group
from searchtrail.operators.skew import join_split
from searchtrail.storage.scratch import materialize

# Fallback topic for queries without a letter or digit.
NO_WORDS_TOPIC = "(no words)"


def compute_monthly_topics(quick: DataFrame, num_top_words: int = 8) -> DataFrame:
    """Compute each topic's monthly search count and `share`; undated searches get a null month.

    A topic is named after its most central word and described by `top_words`.
    """
    month = truncate_to_month(col("ts")).alias("search_month")
    usage = deduplicate_events(get_keyed_searches(quick), "query_key", month)
    usage = materialize(
        usage.groupBy("query_key", "search_month").count(), "query-months"
    )
    query_keys = usage.select("query_key").distinct()
    topic_words = materialize(learn_topic_words(query_keys), "topic-words")

    monthly = (
        usage.join(assign_topics(query_keys, topic_words), "query_key")
        .groupBy("search_month", "topic")
        .agg(F.sum("count").alias("searches"))
    )
    totals = usage.groupBy(col("search_month").alias("month")).agg(
        F.sum("count").alias("total")
    )
    enriched = join_split(
        monthly, _describe_topics(topic_words, num_top_words), ["topic"], "left"
    )
    return enriched.join(totals, col("search_month").eqNullSafe(col("month"))).select(
        "search_month",
        "topic",
        coalesce("top_words", lit("")).alias("top_words"),
        "searches",
        (col("searches") / col("total")).alias("share"),
    )


def learn_topic_words(query_keys: DataFrame) -> DataFrame:
    """Return every `word` with its `topic` and `degree`, learned from distinct query keys."""
    communities = detect_item_communities(
        query_keys.select("query_key", explode(_words()))
    )
    return communities.select(
        col("item").alias("word"), col("community").alias("topic"), "degree"
    )


def assign_topics(query_keys: DataFrame, topic_words: DataFrame) -> DataFrame:
    """Assign each query key the `topic` with most of its words, breaking ties by total degree."""
    query_words = query_keys.select("query_key", explode_outer(_words()).alias("word"))
    return (
        join_split(query_words, topic_words, ["word"], "left")
        .groupBy("query_key", coalesce("topic", lit(NO_WORDS_TOPIC)).alias("topic"))
        .agg(count("degree").alias("words"), F.sum("degree").alias("degree"))
        .groupBy("query_key")
        .agg(F.max(struct("words", "degree", "topic"))["topic"].alias("topic"))
    )


def _words() -> Column:
    return array_distinct(extract_words(col("query_key")))


def _describe_topics(topic_words: DataFrame, num_top_words: int) -> DataFrame:
    top_words = top_n_per_group(
        topic_words, ["topic"], [desc("degree"), "word"], num_top_words
    )
    sorted_words = sort_array(collect_list(struct("place", "word")))["word"]
    return top_words.groupBy("topic").agg(
        array_join(sorted_words, " ").alias("top_words")
    )
