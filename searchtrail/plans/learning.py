"""Queries that run graph algorithms or train models.

Predictive models are trained on historical data, and predictions are shown alongside later actuals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from searchtrail.graphs import clusters, communities, pagerank, paths
from searchtrail.models import (
    collection_classifier,
    embeddings,
    forecast,
    open_probability,
    recommendations,
    segments,
    topics,
)
from searchtrail.models.click_model import ClickModel
from searchtrail.operators.archive import split_by_date
from searchtrail.sources.tables import Tables
from searchtrail.storage.outputs import write_table
from searchtrail.storage.scratch import materialize, create_scratch_folder

TRAIN_UNTIL = dt.date(2024, 2, 1)
FORECAST_FROM = dt.date(2024, 2, 16)


def document_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's PageRank in the navigation graph."""
    return pagerank.document_pagerank(Tables(spark, data_dir).opens)


def hops_to_target_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest path length from each document to the target document."""
    return paths.hops_to_document(Tables(spark, data_dir).opens)


def query_document_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster queries and their opened documents by subject using connected components."""
    tables = Tables(spark, data_dir)
    return clusters.query_document_clusters(tables.quick, tables.opens)


def document_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a community of documents that are read together."""
    return communities.document_communities(Tables(spark, data_dir).opens)


def position_bias_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return examination probabilities by position and write query-document attractiveness."""
    output = output or create_scratch_folder(spark, "click-model")
    tables = Tables(spark, data_dir)
    model = ClickModel.fit(tables.quick, tables.opens)
    write_table(model.appeals(), output, "appeals")
    return model.positions()


def learned_result_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each query's results by their opens, corrected for position bias."""
    tables = Tables(spark, data_dir)
    return ClickModel.fit(tables.quick, tables.opens).ranking()


def open_probability_model(
    spark: SparkSession,
    data_dir: str,
    train_until: dt.date = TRAIN_UNTIL,
    output: str | None = None,
) -> DataFrame:
    """Train an open probability model on earlier searches and score the results of later ones."""
    tables = Tables(spark, data_dir)
    train_df, test_df = split_by_date(tables.quick, train_until)
    model_dir = output or create_scratch_folder(spark, "open-model")
    open_probability.train(train_df, tables.opens, model_dir)
    return open_probability.score(test_df, tables.opens, model_dir)


def query_collection_classifier(
    spark: SparkSession,
    data_dir: str,
    train_until: dt.date = TRAIN_UNTIL,
    output: str | None = None,
) -> DataFrame:
    """Train a classifier on earlier searches and predict the target collection of later ones."""
    tables = Tables(spark, data_dir)
    labelled = collection_classifier.label_searches(tables.quick, tables.opens)
    train_df, test_df = split_by_date(materialize(labelled, "labelled"), train_until)
    model_dir = output or create_scratch_folder(spark, "collection-model")
    collection_classifier.train(train_df, model_dir)
    return collection_classifier.predict(test_df, model_dir)


def next_document_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the last document of each sufficiently long session and recommend ten candidates."""
    first_opens = recommendations.get_first_opens(Tables(spark, data_dir).opens)
    train_df, holdout_df = recommendations.hold_out_last(first_opens)
    return recommendations.recommend_documents(
        train_df, holdout_df.select("session_id")
    )


def session_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster sessions into five behavioural segments and return each session's segment."""
    tables = Tables(spark, data_dir)
    activity = segments.compute_session_activity(
        tables.quick, tables.cards, tables.opens
    )
    activity = materialize(activity, "activity")
    model_dir = output or create_scratch_folder(spark, "segment-model")
    segments.train(activity, model_dir)
    return segments.assign(activity, model_dir)


def daily_opens_forecast(
    spark: SparkSession, data_dir: str, first_day: dt.date = FORECAST_FROM
) -> DataFrame:
    """Return two weeks of forecast and actual daily opens for each collection."""
    tables = Tables(spark, data_dir)
    daily_opens = forecast.daily_collection_opens(tables.heads, tables.opens)
    return forecast.forecast_opens(daily_opens, first_day)


def document_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document embeddings. Documents read in the same contexts get similar vectors."""
    return embeddings.document_vectors(Tables(spark, data_dir).opens)


def query_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from quick-search queries and compute each topic's monthly share."""
    return topics.compute_monthly_topics(Tables(spark, data_dir).quick)
