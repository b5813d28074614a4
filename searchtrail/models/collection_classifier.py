"""Predict from the query text which collection the user will open a document from.

Each query term (every word, plus the full query) votes for collections according to its label
distribution in the training data. The model is stored as a table of votes, so it scales to any
vocabulary size and number of collections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    concat,
    desc,
    explode,
    lit,
    struct,
)

from searchtrail.functions.text import extract_collection, query_key, extract_words
from searchtrail.operators.archive import EVENT_KEY, LINK_KEY, deduplicate_events
from searchtrail.operators.skew import join_split
from searchtrail.storage.outputs import write_table
from searchtrail.storage.scratch import materialize

# Bias term added to every query, so queries with no known words fall back to the majority class.
_ANY_QUERY = "*"


def label_searches(quick_searches: DataFrame, opens: DataFrame) -> DataFrame:
    """Return searches that led to an open, with the first open's collection as label `actual`."""
    first_open = F.min(struct("seq", extract_collection(col("doc_id")).alias("actual")))
    labels = opens.groupBy(*LINK_KEY).agg(first_open["actual"].alias("actual"))
    key = query_key(col("query_text")).alias("query_key")
    return join_split(
        deduplicate_events(quick_searches, "ts", "search_id", key), labels, LINK_KEY
    )


def train(searches: DataFrame, model_dir: str) -> None:
    """Train on the output of `label_searches` and save the model.

    A term votes for every collection it co-occurs with. Its votes are weighted by confidence (how
    frequent the term is) and purity (how concentrated it is in one collection).
    """
    examples = searches.groupBy("query_key", col("actual").alias("collection")).count()
    counts = (
        _with_terms(examples)
        .groupBy("term", "collection")
        .agg(F.sum("count").alias("n"))
    )
    counts = materialize(counts, "term-counts")
    n = col("n").cast("double")
    total = col("seen")
    term_stats = counts.groupBy("term").agg(
        F.sum(n).alias("seen"), F.sum(n * n).alias("squares")
    )
    purity = col("squares") / (total * total)
    confidence = total / (total + 2)
    votes = join_split(counts, term_stats, ["term"]).select(
        "term", "collection", (purity * confidence * n / total).alias("vote")
    )
    write_table(votes, model_dir, "votes")


def predict(searches: DataFrame, model_dir: str) -> DataFrame:
    """Return each labelled search with the saved model's `predicted` collection."""
    votes = searches.sparkSession.read.parquet(f"{model_dir}/votes")
    # Decimal sums are order-independent, which keeps tie-breaking deterministic.
    votes = votes.withColumn("vote", col("vote").cast("decimal(8,7)"))
    # Bias votes apply to every query, so they are added after aggregation. Only the top collection
    # can win on bias alone, so it is the only fallback candidate needed.
    bias_votes = votes.filter(col("term") == _ANY_QUERY)
    fallback = (
        bias_votes.orderBy(desc("vote"), "collection")
        .limit(1)
        .withColumn("vote", lit(0))
    )
    term_votes = votes.filter(col("term") != _ANY_QUERY).unionByName(fallback)
    scores = (
        join_split(
            _with_terms(searches.select("query_key").distinct()), term_votes, ["term"]
        )
        .groupBy("query_key", "collection")
        .agg(F.sum("vote").alias("votes"))
    )
    scores = join_split(scores, bias_votes, ["collection"])
    top_collection = F.min(struct(-col("votes") - col("vote"), "collection"))[
        "collection"
    ]
    query_predictions = scores.groupBy("query_key").agg(
        top_collection.alias("predicted")
    )
    predictions = join_split(searches, query_predictions, ["query_key"], "left")
    return predictions.select(*EVENT_KEY, "actual", "predicted")


def _with_terms(df: DataFrame) -> DataFrame:
    key = col("query_key")
    special_terms = array(concat(lit("="), key), lit(_ANY_QUERY))
    return df.withColumn(
        "term", explode(array_union(extract_words(key), special_terms))
    )
