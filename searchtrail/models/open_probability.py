"""Predict the probability that a quick-search result is opened.

The model has two stages. Count tables aggregate opens by position, document and query-document
pair; they are joined rather than loaded into memory, so they can be of any size. A logistic
regression then learns the weights of the features derived from them.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, exp, lit, log, xxhash64

from searchtrail.functions.text import query_key
from searchtrail.operators.archive import EVENT_KEY, explode_results
from searchtrail.operators.skew import join_split
from searchtrail.storage.outputs import write_table, write_tables
from searchtrail.storage.scratch import materialize

FEATURES = ("bias", "position_odds", "depth", "document_lift", "pair_lift")

# Join keys for each count table. Lift is observed opens divided by those expected from position.
_LIFT_KEYS = {"document": ["doc_id"], "pair": ["query_hash", "doc_id"]}

# Pseudo-counts that smooth the lifts and position rates of keys with few observations.
_PRIOR_OPENS = 3.0
_PRIOR_ENTRIES = 4

# Predicted probabilities are bounded to [_EPSILON, 1 - _EPSILON].
_EPSILON = 1e-6


def train(searches: DataFrame, opens: DataFrame, model_dir: str) -> None:
    """Train on all the given quick searches and save the model."""
    counts = (
        _build_result_entries(searches, opens)
        .groupBy("query_hash", "doc_id", "position", "opened")
        .agg(count("*").alias("entries"))
    )
    counts = materialize(counts, "open-cells")
    entries = col("entries")
    opened = col("opened").cast("int")

    # Deep positions have few impressions, so smooth rates with a prior that decreases with depth.
    prior_opens = _PRIOR_ENTRIES * _default_rate()
    rate = (F.sum(entries * opened) + prior_opens) / (F.sum(entries) + _PRIOR_ENTRIES)
    rates = write_table(
        counts.groupBy("position").agg(rate.alias("rate")), model_dir, "position"
    )
    counts = join_split(counts, rates, ["position"])
    tables = {
        name: counts.groupBy(*keys).agg(
            F.sum(entries * opened).alias(f"{name}_opens"),
            F.sum(entries * col("rate")).alias(f"{name}_expected"),
        )
        for name, keys in _LIFT_KEYS.items()
    }
    examples = _with_features(counts, write_tables(tables, model_dir), leave_out=True)
    write_table(_fit_weights(examples), model_dir, "weights")


def score(searches: DataFrame, opens: DataFrame, model_dir: str) -> DataFrame:
    """Return every search result entry with the saved model's open `probability`.

    `opens` only populates the `opened` column for evaluation and does not affect the prediction.
    """
    read_parquet = searches.sparkSession.read.parquet
    tables = {
        name: read_parquet(f"{model_dir}/{name}") for name in ("position", *_LIFT_KEYS)
    }
    weights = read_parquet(f"{model_dir}/weights").first()

    entries = join_split(
        _build_result_entries(searches, opens), tables["position"], ["position"], "left"
    )
    entries = entries.withColumn("rate", coalesce("rate", _default_rate()))
    log_odds = sum(col(name) * weights[name] for name in FEATURES)
    probability = _EPSILON + (1 - 2 * _EPSILON) / (1 + exp(-log_odds))
    return _with_features(entries, tables, leave_out=False).select(
        *EVENT_KEY, "position", "doc_id", "opened", probability.alias("probability")
    )


def _build_result_entries(searches: DataFrame, opens: DataFrame) -> DataFrame:
    hashed = searches.withColumn("query_hash", xxhash64(query_key(col("query_text"))))
    return explode_results(hashed, opens, "query_hash")


def _default_rate() -> Column:
    return 0.5 / (1 + col("position"))


def _with_features(
    df: DataFrame, tables: dict[str, DataFrame], leave_out: bool
) -> DataFrame:
    """Add `FEATURES`. In training, `leave_out` uses leave-one-out counts to avoid label leakage."""
    rate = col("rate")
    own_open, own_rate = (col("opened").cast("int"), rate) if leave_out else (0, 0)
    for name, keys in _LIFT_KEYS.items():
        observed = col(f"{name}_opens") - own_open + _PRIOR_OPENS
        expected = col(f"{name}_expected") - own_rate + _PRIOR_OPENS
        log_lift = coalesce(log(observed / expected), lit(0.0))
        df = join_split(df, tables[name], keys, "left").withColumn(
            f"{name}_lift", log_lift
        )
    position_features = {
        "position_odds": log(rate / (1 - rate)),
        "depth": log("position"),
    }
    return df.withColumns({"bias": lit(1.0), **position_features})


def _fit_weights(examples: DataFrame) -> DataFrame:
    """Aggregate identical examples, fit the regression and return one row of feature weights."""
    label = col("opened").cast("double").alias("label")
    train_df = examples.groupBy(*FEATURES, label).agg(F.sum("entries").alias("weight"))
    train_df = materialize(train_df, "open-examples")
    if train_df.select("label").distinct().count() < 2:
        # Logistic regression needs both classes, so fall back to the position rates.
        weights = [float(name == "position_odds") for name in FEATURES]
    else:
        regression = GeneralizedLinearRegression(
            family="binomial",
            weightCol="weight",
            fitIntercept=False,
            regParam=1e-4,
            tol=1e-3,
        )
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        weights = (
            regression.fit(assembler.transform(train_df))
            .coefficients.toArray()
            .tolist()
        )
    columns = [lit(weight).alias(name) for name, weight in zip(FEATURES, weights)]
    return examples.sparkSession.range(1, numPartitions=1).select(columns)
