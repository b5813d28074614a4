"""Position-based click model (PBM) and result reranking.

A result is opened if the user examines its position and finds the document attractive for the
query. Expectation maximisation (EM) estimates the two probabilities (Chuklin, Markov and de Rijke,
"Click Models for Web Search", 2015).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    floor,
    inline,
    lit,
    log2,
    sort_array,
    struct,
    try_divide,
)

from searchtrail.functions.arrays import constant_array
from searchtrail.operators.archive import get_keyed_searches, explode_results
from searchtrail.operators.ordering import with_running_aggregates
from searchtrail.operators.skew import join_split, spread
from searchtrail.storage.scratch import materialize

_INITIAL_PROBABILITY = 0.5

# Frequent queries have many documents, so ranking is split into this many relevance buckets.
_RELEVANCE_BANDS = 1024


@dataclass(frozen=True)
class ClickModel:
    """A fitted position-based click model.

    `pairs` has one row per query and document, with a `history` of `shown` and `opened` counts per
    `position`. `histories` counts the pairs with each distinct history. `examinations` holds the
    examination probabilities by position: the initial values, then those after each iteration.
    Each history and each list of probabilities is bounded by the length of a single result list.
    """

    pairs: DataFrame
    histories: DataFrame
    examinations: list[list[float]]

    @classmethod
    def fit(
        cls, quick_searches: DataFrame, opens: DataFrame, iterations: int = 10
    ) -> ClickModel:
        """Fit the model on all result impressions.

        A pair's attractiveness depends only on its own history and the examination probabilities,
        so it is computed per row and each iteration shuffles only per-position sums. Most pairs
        share one of a few histories, such as "shown once at position 3", and each distinct history
        is processed once.
        """
        position_stats = struct("position", "shown", "opened")
        pairs = (
            explode_results(get_keyed_searches(quick_searches), opens, "query_key")
            .groupBy("query_key", "doc_id", "position")
            .agg(count("*").alias("shown"), count_if("opened").alias("opened"))
            .groupBy("query_key", "doc_id")
            .agg(sort_array(collect_list(position_stats)).alias("history"))
        )
        pairs = materialize(pairs, "click-pairs")
        histories = materialize(
            spread(pairs.groupBy("history").count()), "click-histories"
        )

        max_position = (
            histories.agg(F.max(array_max("history.position"))).first()[0] or 0
        )
        examinations = [[_INITIAL_PROBABILITY] * max_position]
        for _ in range(iterations):
            examinations.append(_update_examination(histories, examinations))
        return cls(pairs, histories, examinations)

    def positions(self) -> DataFrame:
        """Return each position's impression count and final `examination` probability."""
        return (
            self.pairs.select(inline("history"))
            .groupBy("position")
            .agg(F.sum("shown").alias("shown"))
            .withColumn(
                "examination", _examination_at(self.examinations[-1], col("position"))
            )
        )

    def appeals(self) -> DataFrame:
        """Return the final attractiveness (`appeal`) of each query-document pair."""
        attractiveness = _estimate_attractiveness(self.examinations[:-1])
        return self.pairs.select("query_key", "doc_id", attractiveness.alias("appeal"))

    def ranking(self, prior_weight: float = 4.0) -> DataFrame:
        """Rank all documents shown for each query by estimated relevance.

        `relevance` is opens per expected examination, which corrects for position bias. It is
        smoothed with `prior_weight` pseudo-examinations that favour the logged order, so that
        order is preserved until the observed opens outweigh the prior.
        """
        exam_probs = self.examinations[-1]
        pair_stats = self.pairs.select(
            "query_key",
            "doc_id",
            _sum_over_history(lambda stats: stats["shown"]).cast("long").alias("shown"),
            _sum_over_history(lambda stats: stats["opened"])
            .cast("long")
            .alias("opened"),
            _sum_over_history(lambda stats: stats["shown"] * stats["position"]).alias(
                "depth"
            ),
            _sum_over_history(
                lambda stats: stats["shown"]
                * _examination_at(exam_probs, stats["position"])
            ).alias("looks"),
        ).withColumn("logged_position", col("depth") / col("shown"))
        prior = _INITIAL_PROBABILITY / log2(1 + col("logged_position"))
        relevance = (col("opened") + prior_weight * prior) / (
            col("looks") + prior_weight
        )
        ranked = with_running_aggregates(
            pair_stats.withColumns({"relevance": relevance, "descending": -relevance}),
            ["query_key"],
            chunk=floor(col("descending") * _RELEVANCE_BANDS),
            order=["descending", "doc_id"],
            place=(F.sum, lit(1)),
        )
        return ranked.select(
            "query_key",
            "place",
            "doc_id",
            "relevance",
            "logged_position",
            "shown",
            "opened",
        )


def _update_examination(
    histories: DataFrame, examinations: list[list[float]]
) -> list[float]:
    exam_prob = _examination_at(examinations[-1], col("cell.position"))
    exam_count = _expected_count(col("cell"), exam_prob, col("appeal"))
    updated_prob = F.sum(col("count") * exam_count) / F.sum(
        col("count") * col("cell.shown")
    )
    by_position = (
        histories.withColumn("appeal", _estimate_attractiveness(examinations[:-1]))
        .withColumn("cell", explode("history"))
        .groupBy("cell.position")
        .agg(updated_prob)
    )
    return [prob for _, prob in sorted(by_position.collect())]


def _estimate_attractiveness(examinations: list[list[float]]) -> Column:
    """Estimate a row's attractiveness by applying one EM update per entry in `examinations`."""

    def em_step(attractiveness: Column, exam_probs: Column) -> Column:
        def count_attractive(stats: Column) -> Column:
            return _expected_count(
                stats, attractiveness, element_at(exam_probs, stats["position"])
            )

        return _sum_over_history(count_attractive) / _sum_over_history(
            lambda stats: stats["shown"]
        )

    return aggregate(
        constant_array(examinations, "array<double>"),
        lit(_INITIAL_PROBABILITY),
        em_step,
    )


def _expected_count(stats: Column, prob: Column, other_prob: Column) -> Column:
    """Return the expected number of impressions in which a latent event occurred.

    The event, examination or attraction, has prior probability `prob`. Opened impressions count
    in full, and the rest are weighted by the event's posterior probability given no open.
    """
    posterior = coalesce(
        try_divide(prob * (1 - other_prob), 1 - prob * other_prob), lit(0)
    )
    return stats["opened"] + (stats["shown"] - stats["opened"]) * posterior


def _sum_over_history(value_fn: Callable[[Column], Column]) -> Column:
    """Sum `value_fn` over the per-position entries of a row's `history`."""
    return aggregate("history", lit(0.0), lambda acc, stats: acc + value_fn(stats))


def _examination_at(exam_probs: list[float], position: Column) -> Column:
    return element_at(constant_array(exam_probs, "double"), position)
