"""Segment sessions by k-means clustering on their activity counts."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count_distinct,
    count_if,
    log1p,
    posexplode,
)

from searchtrail.functions.arrays import constant_array
from searchtrail.functions.log_syntax import CARD, OPEN, QUICK
from searchtrail.operators.archive import union_events, deduplicate_events
from searchtrail.storage.outputs import write_table
from searchtrail.storage.scratch import materialize

FEATURE_COLUMNS = ("quick_searches", "card_searches", "opens", "documents")


def compute_session_activity(
    quick: DataFrame, cards: DataFrame, opens: DataFrame
) -> DataFrame:
    """Compute the `FEATURE_COLUMNS` for every session with at least one event."""
    feature_kinds = zip(FEATURE_COLUMNS, (QUICK, CARD, OPEN))
    return (
        deduplicate_events(union_events(quick, cards, opens), "kind", "doc_id")
        .groupBy("session_id")
        .agg(
            *(
                count_if(col("kind") == kind).alias(name)
                for name, kind in feature_kinds
            ),
            count_distinct("doc_id").alias("documents"),
        )
    )


def train(
    activity: DataFrame, model_dir: str, num_segments: int = 5, num_runs: int = 2
) -> None:
    """Fit k-means and save the cluster centres, numbered from least to most active.

    Features are log-transformed. Most sessions share their feature vector with many others, so
    k-means runs on the distinct vectors, weighted by session count. The model with the lowest
    training cost out of `num_runs` runs is kept.
    """
    points = materialize(
        activity.groupBy(*FEATURE_COLUMNS).count().orderBy(*FEATURE_COLUMNS), "points"
    )
    centres = [
        row[0] for row in points.select(_feature_vector()).take(num_segments + 1)
    ]
    if len(centres) > num_segments:
        training_data = points.withColumn(
            "features", array_to_vector(_feature_vector())
        )
        kmeans = KMeans(
            k=num_segments,
            weightCol="count",
            initSteps=num_segments,
            maxIter=100,
            tol=1e-3,
        )
        models = (kmeans.setSeed(seed).fit(training_data) for seed in range(num_runs))
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        centres = [centre.tolist() for centre in best_model.clusterCenters()]
    indexed_centres = posexplode(
        constant_array(sorted(centres, key=sum), "array<double>")
    )
    centres_df = activity.sparkSession.range(1, numPartitions=1).select(indexed_centres)
    write_table(centres_df.toDF("segment", "centre"), model_dir, "centres")


def assign(activity: DataFrame, model_dir: str) -> DataFrame:
    """Add the `segment` whose stored centre is nearest to each session."""
    centres = sorted(
        activity.sparkSession.read.parquet(f"{model_dir}/centres").collect()
    )
    distances = array(*(_squared_distance(centre) for _, centre in centres)).cast(
        "array<double>"
    )
    nearest = array_position(distances, array_min(distances)) - 1
    return activity.withColumn("segment", nearest.cast("int"))


def _feature_vector() -> Column:
    return array(*(log1p(name) for name in FEATURE_COLUMNS))


def _squared_distance(centre: list[float]) -> Column:
    return sum(
        (log1p(name) - coordinate) ** 2
        for name, coordinate in zip(FEATURE_COLUMNS, centre)
    )
