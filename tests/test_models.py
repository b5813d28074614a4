"""Model tests using held-out data, simple baselines and synthetic data with known structure."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract

from searchtrail.models import embeddings, forecast, open_probability
from searchtrail.models.click_model import ClickModel
from searchtrail.operators.archive import split_by_date
from searchtrail.plans import learning
from searchtrail.sources.tables import Tables
from tests.support import (
    parametrize_queries,
    open_row,
    make_clustered_opens,
    quick,
    make_open_rows,
    collect_sorted_rows,
    fetch_sql_rows,
    write_tables,
)

FEBRUARY = dt.datetime(2024, 2, 10)


def mean_log_loss(outcomes) -> float:
    return np.mean([-math.log(prob if label else 1 - prob) for label, prob in outcomes])


class TestOpenProbability:
    @parametrize_queries("open_probability_model")
    def test_scores_every_held_out_search_result(self, result, any_data):
        predictions = collect_sorted_rows(result)
        assert [row[:-1] for row in predictions] == fetch_sql_rows(
            any_data,
            """SELECT session_id, seq, position, doc_id, was_opened FROM result_entries
               WHERE kind = 'quick' AND ts >= '2024-02-01'""",
        )
        assert all(0 < row[-1] < 1 for row in predictions)

    @pytest.mark.parametrize(
        ("size", "most"), [("medium_data", 0.95), ("large_data", 0.9)]
    )
    def test_beats_base_rate_without_label_leakage(
        self, spark, request, tmp_path, size, most
    ):
        tables = Tables(spark, request.getfixturevalue(size))
        train_df, test_df = split_by_date(tables.quick, learning.TRAIN_UNTIL)
        open_probability.train(train_df, tables.opens, str(tmp_path))
        predictions = collect_sorted_rows(
            open_probability.score(test_df, tables.opens, str(tmp_path))
        )
        [(base_rate,)] = fetch_sql_rows(
            tables.folder,
            """SELECT avg(was_opened::INT) FROM result_entries
               WHERE kind = 'quick' AND ts < '2024-02-01'""",
        )
        baseline_loss = mean_log_loss((row[-2], base_rate) for row in predictions)
        assert mean_log_loss(row[-2:] for row in predictions) <= most * baseline_loss

        predictions_without_opens = collect_sorted_rows(
            open_probability.score(test_df, tables.opens.limit(0), str(tmp_path))
        )
        assert [row[-1] for row in predictions_without_opens] == [
            row[-1] for row in predictions
        ]

    @pytest.mark.parametrize("trained_on", ["nothing", "only misses", "only opens"])
    def test_handles_empty_or_single_class_training_data(
        self, spark, tmp_path, trained_on
    ):
        train_rows = [] if trained_on == "nothing" else [quick(1, 1, "a", ["A_1"])]
        data_dir = write_tables(
            tmp_path,
            quick_events=[
                *train_rows,
                quick(2, 1, "", ["A_1", "B_1", "B_1"], ts=FEBRUARY),
            ],
            open_events=[open_row(1, 2, "A_1")] if trained_on == "only opens" else [],
        )
        predictions = collect_sorted_rows(
            learning.open_probability_model(spark, data_dir), "probability"
        )
        assert len(predictions) == 3 and all(0 < prob < 1 for (prob,) in predictions)


class TestCollectionClassifier:
    LABELLED = """
        SELECT session_id, s.seq, s.ts, query_text,
               arg_min(split_part(doc_id, '_', 1), o.seq) AS actual
        FROM quick s JOIN opened o USING (session_id, search_id) GROUP BY ALL
    """

    @parametrize_queries("query_collection_classifier")
    def test_predicts_known_labels_from_query_text_only(self, result, any_data):
        predictions = collect_sorted_rows(result)
        test_rows = fetch_sql_rows(
            any_data, f"FROM ({self.LABELLED}) WHERE ts >= '2024-02-01'"
        )
        train_rows = fetch_sql_rows(
            any_data, f"FROM ({self.LABELLED}) WHERE ts < '2024-02-01'"
        )
        assert [row[:3] for row in predictions] == [
            (*row[:2], row[-1]) for row in test_rows
        ]
        assert {row[-1] for row in predictions} <= {row[-1] for row in train_rows}
        texts = [row[3] for row in test_rows]
        assert len({(text, row[-1]) for text, row in zip(texts, predictions)}) == len(
            set(texts)
        )

    def test_beats_majority_class_baseline(self, spark, medium_data):
        predictions = learning.query_collection_classifier(spark, medium_data).collect()
        [(_, majority_count)] = Counter(row.actual for row in predictions).most_common(
            1
        )
        assert sum(
            row.actual == row.predicted for row in predictions
        ) >= majority_count + 0.1 * len(predictions)

    def test_predicts_null_without_training_data(self, spark, tmp_path):
        data_dir = write_tables(
            tmp_path,
            quick_events=[quick(1, 1, "a", ts=FEBRUARY)],
            open_events=[open_row(1, 2, "A_1")],
        )
        assert collect_sorted_rows(
            learning.query_collection_classifier(spark, data_dir)
        ) == [(1, 1, "A", None)]


class TestRecommendations:
    @staticmethod
    def examine(result, data_dir):
        """Return each session's recommended, seen and held-out documents, plus a popularity ranking."""
        seen = dict(
            fetch_sql_rows(
                data_dir,
                """SELECT session_id, list(doc_id ORDER BY seq)
                   FROM (SELECT session_id, doc_id, min(seq) AS seq FROM opened GROUP BY ALL)
                   GROUP BY ALL""",
            )
        )
        held_out = {
            session_id: docs.pop()
            for session_id, docs in seen.items()
            if len(docs) >= 3
        }
        counts = Counter(doc for docs in seen.values() for doc in docs)
        recommended = defaultdict(list)
        for session_id, rank, doc in collect_sorted_rows(result):
            recommended[session_id].append(doc)
            assert rank == len(recommended[session_id])
        return (
            recommended,
            seen,
            held_out,
            sorted(counts, key=lambda doc: (-counts[doc], doc)),
        )

    @parametrize_queries("next_document_recommendations")
    def test_recommends_ten_unseen_documents_from_training_data(self, result, any_data):
        recommended, seen, held_out, docs_by_popularity = self.examine(result, any_data)
        assert set(recommended) == set(held_out)
        train_docs = set(docs_by_popularity)
        for session_id, docs in recommended.items():
            assert (
                len(docs)
                == len(train_docs.intersection(docs).difference(seen[session_id]))
                == 10
            )

    def test_beats_popularity_baseline(self, spark, medium_data):
        result = learning.next_document_recommendations(spark, medium_data)
        recommended, seen, held_out, docs_by_popularity = self.examine(
            result, medium_data
        )
        hits = sum(
            doc in recommended[session_id] for session_id, doc in held_out.items()
        )
        baseline_hits = sum(
            doc
            in islice(
                (
                    candidate
                    for candidate in docs_by_popularity
                    if candidate not in seen[session_id]
                ),
                10,
            )
            for session_id, doc in held_out.items()
        )
        assert hits > 1.1 * baseline_hits

    def test_recommends_remaining_documents_when_few_are_unseen(self, spark, tmp_path):
        seen_docs = [f"A_{i}" for i in range(200)]
        data_dir = write_tables(
            tmp_path,
            open_events=make_open_rows([[*seen_docs, "secret"], ["Z_1", "Z_2"]]),
        )
        result = learning.next_document_recommendations(spark, data_dir)
        recommended, *_ = self.examine(result, data_dir)
        assert recommended == {0: ["Z_1", "Z_2"]}

    def test_handles_uncapped_bot_session_and_keeps_rare_neighbour(
        self, spark, tmp_path
    ):
        bot_session = [f"R_{i}" for i in range(40_000)]
        frequent_neighbours = [f"N_{i}" for i in range(30)]
        pairs = [["hub", doc] for doc in frequent_neighbours] * 2 + [["hub", "rare"]]
        sessions = [[*frequent_neighbours, "hub", "hidden"], bot_session, *pairs]
        data_dir = write_tables(tmp_path, open_events=make_open_rows(sessions))
        recommended, *_ = self.examine(
            learning.next_document_recommendations(spark, data_dir), data_dir
        )
        assert recommended[0][0] == "rare" and len(recommended[1]) == 10


class TestSegments:
    @parametrize_queries("session_segments")
    def test_returns_activity_counts_for_every_session(self, result, any_data):
        rows = collect_sorted_rows(result)
        assert [row[:-1] for row in rows] == fetch_sql_rows(
            any_data,
            """SELECT session_id, count(*) FILTER (kind = 'quick'), count(*) FILTER (kind = 'card'),
                      count(doc_id), count(DISTINCT doc_id)
               FROM all_events GROUP BY ALL""",
        )
        assert len({row[1:] for row in rows}) == len({row[1:-1] for row in rows})

    def test_segments_converge_with_low_inertia(self, spark, medium_data):
        rows = np.array(
            collect_sorted_rows(learning.session_segments(spark, medium_data))
        )
        features = np.log1p(rows[:, 1:-1])
        labels = rows[:, -1]
        assert set(labels) == set(range(5))
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(5)]
        )
        nearest_centroid = (
            ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        )
        assert np.mean(nearest_centroid == labels) >= 0.99
        inertia = ((features - centroids[labels]) ** 2).sum()
        assert inertia <= 0.3 * features.var(axis=0).sum() * len(features)

    @pytest.mark.parametrize(
        "lengths", [[1, 1, 2], [1, 2, 3, 4, 5], [1] * 50 + [60, 61, 62, 63, 900]]
    )
    def test_uses_as_many_segments_as_distinct_points_allow(
        self, spark, tmp_path, lengths
    ):
        data_dir = write_tables(
            tmp_path, open_events=make_open_rows([["A_1"] * n for n in lengths])
        )
        segments = set(
            collect_sorted_rows(learning.session_segments(spark, data_dir), "segment")
        )
        assert len(segments) == min(len(set(lengths)), 5)


class TestForecast:
    @parametrize_queries("daily_opens_forecast")
    def test_covers_every_trained_collection_and_day(self, result, any_data):
        predictions = collect_sorted_rows(result)
        assert [row[:-1] for row in predictions] == fetch_sql_rows(
            any_data,
            """WITH o AS (SELECT split_part(doc_id, '_', 1) AS collection, * FROM opened)
               SELECT collection, open_date, count(seq)
               FROM (SELECT DISTINCT collection,
                            DATE '2024-02-16' + unnest(range(14))::INT AS open_date
                     FROM o WHERE o.open_date < '2024-02-16')
               LEFT JOIN o USING (collection, open_date) GROUP BY ALL""",
        )
        assert all(0 <= row[-1] < math.inf for row in predictions)

    @pytest.mark.parametrize(
        ("size", "most"), [("medium_data", 1.0), ("large_data", 0.7)]
    )
    def test_beats_daily_mean_baseline(self, spark, request, size, most):
        data_dir = request.getfixturevalue(size)
        daily_means = dict(
            fetch_sql_rows(
                data_dir,
                """SELECT split_part(doc_id, '_', 1),
                          count(*) / (SELECT DATE '2024-02-16' - min(open_date) FROM opened)
                   FROM opened WHERE open_date < '2024-02-16' GROUP BY 1""",
            )
        )
        predictions = learning.daily_opens_forecast(spark, data_dir).collect()
        baseline_error = sum(
            abs(row.actual - daily_means[row.collection]) for row in predictions
        )
        assert (
            sum(abs(row.actual - row.forecast) for row in predictions)
            <= most * baseline_error
        )

    def test_reproduces_weekly_seasonality_without_data_leakage(self, spark):
        forecast_start = dt.date(2024, 1, 29)
        days = [forecast_start + dt.timedelta(offset) for offset in range(-28, 14)]
        rows = [
            ("A", day, 10 if day < forecast_start else 999)
            for day in days
            if day.weekday() < 5
        ]
        daily_df = spark.createDataFrame(
            rows, "collection string, open_date date, actual bigint"
        )
        predictions = collect_sorted_rows(
            forecast.forecast_opens(daily_df, forecast_start)
        )
        assert [row[-1] for row in predictions] == pytest.approx(
            ([10] * 5 + [0] * 2) * 2
        )

    def test_uses_history_older_than_one_year_despite_data_gap(self, spark):
        forecast_start = dt.date(2024, 1, 29)
        rows = [
            ("A", forecast_start - dt.timedelta(days_ago), 1000)
            for days_ago in range(113, 500)
        ]
        rows.append(("B", forecast_start - dt.timedelta(450), 500))
        daily_df = spark.createDataFrame(
            rows, "collection string, open_date date, actual bigint"
        )
        predictions = dict(
            collect_sorted_rows(
                forecast.forecast_opens(daily_df, forecast_start),
                "collection",
                "forecast",
            )
        )
        assert (
            predictions["A"] == pytest.approx(1000, rel=0.01) and predictions["B"] > 0
        )


class TestClickModel:
    def test_single_iteration_matches_manual_calculation(self, spark, tmp_path):
        data_dir = write_tables(
            tmp_path,
            quick_events=[quick(1, 1, "a", ["A_1", "B_1"]), quick(2, 1, "A", ["A_1"])],
            open_events=[open_row(1, 2, "A_1")],
        )
        tables = Tables(spark, data_dir)
        model = ClickModel.fit(tables.quick, tables.opens, iterations=1)
        attractiveness = dict(collect_sorted_rows(model.appeals(), "doc_id", "appeal"))
        assert attractiveness == pytest.approx({"A_1": (1 + 1 / 3) / 2, "B_1": 1 / 3})

    def test_ranking_corrects_for_position_bias(self, spark, tmp_path):
        rng = random.Random(5)
        searches = [quick(-1, 1, "never opened", ["C_1", "B_1", "A_1"])]
        opens = []
        for session_id in range(6000):
            query_id = session_id % 20
            docs = [
                f"{'GOOD' if i == query_id % 5 else 'POOR'}_{query_id}{i}"
                for i in range(5)
            ]
            searches.append(quick(session_id, 1, f"query {query_id}", docs))
            for position, doc in enumerate(docs, 1):
                if rng.random() < (0.9 if doc.startswith("GOOD") else 0.3) / position:
                    opens.append(open_row(session_id, 1 + position, doc))
        data_dir = write_tables(tmp_path, quick_events=searches, open_events=opens)
        ranking = [
            row[:3]
            for row in collect_sorted_rows(
                learning.learned_result_ranking(spark, data_dir)
            )
        ]
        assert [row[1:] for row in ranking[:3]] == [(1, "C_1"), (2, "B_1"), (3, "A_1")]
        assert [rank for _, rank, _ in ranking[3:]] == [1, 2, 3, 4, 5] * 20
        assert all(
            doc.startswith("GOOD") == (rank == 1) for _, rank, doc in ranking[3:]
        )


class TestDocumentVectors:
    @parametrize_queries("document_vectors")
    def test_every_document_gets_a_unit_vector(self, result, any_data):
        rows = collect_sorted_rows(result)
        documents = fetch_sql_rows(any_data, "SELECT DISTINCT doc_id FROM visits")
        assert [row[:1] for row in rows] == documents
        assert np.allclose([np.linalg.norm(vector) for _, vector in rows], 1)

    def test_nearest_neighbours_belong_to_same_synthetic_cluster(self, spark, tmp_path):
        data_dir = write_tables(
            tmp_path, open_events=make_clustered_opens(random.Random(3))
        )
        vectors_df = learning.document_vectors(spark, data_dir)
        neighbours = collect_sorted_rows(
            embeddings.most_similar(vectors_df, "S2_0"), "doc_id"
        )
        assert [doc.split("_")[0] for (doc,) in neighbours] == ["S2"] * 10
        with pytest.raises(KeyError):
            embeddings.most_similar(vectors_df, "unknown")

    def test_consecutive_held_out_opens_are_more_similar_than_random_pairs(
        self, spark, large_data
    ):
        train_df = Tables(spark, large_data).opens.filter(col("session_id") % 5 > 0)
        vectors = dict(embeddings.document_vectors(train_df).collect())
        held_out_pairs = fetch_sql_rows(
            large_data,
            """SELECT doc_id, lead(doc_id) OVER (PARTITION BY session_id ORDER BY seq) AS following
               FROM opened WHERE session_id % 5 = 0 QUALIFY doc_id <> following""",
        )
        in_vocab_pairs = [
            (a, b) for a, b in held_out_pairs if a in vectors and b in vectors
        ]
        vector_pairs = np.array([(vectors[a], vectors[b]) for a, b in in_vocab_pairs])
        similarity = (vector_pairs[:, 0] * vector_pairs[:, 1]).sum(axis=1)
        shuffled_similarity = (
            vector_pairs[:, 0]
            * np.random.default_rng(1).permutation(vector_pairs[:, 1])
        ).sum(axis=1)
        assert np.mean(similarity > shuffled_similarity) >= 0.65


class TestTopics:
    @parametrize_queries("query_topics")
    def test_assigns_every_search_to_one_topic(self, result, any_data):
        by_month = result.groupBy("search_month")
        assert collect_sorted_rows(
            by_month.agg(F.sum("searches"), F.round(F.sum("share"), 9))
        ) == fetch_sql_rows(
            any_data,
            "SELECT date_trunc('month', ts)::DATE, count(*), 1 FROM keyed GROUP BY 1",
        )

    def test_recovers_synthetic_topics_and_monthly_shares(self, spark, tmp_path):
        rng = random.Random(2)
        topic_counts = [
            ("tax", 1, 300),
            ("rent", 1, 100),
            ("tax", 2, 100),
            ("rent", 2, 300),
        ]
        searches = [quick(-1, 1, "12.03.2021 № 5", ts=None)]
        for stem, month, count in topic_counts:
            for _ in range(count):
                words = [stem + letter for letter in rng.sample("abcdefghij", 3)]
                day = dt.datetime(2024, month, 5)
                searches.append(
                    quick(len(searches), 1, " ".join([*words, "the"]), ts=day)
                )
        topics_df = learning.query_topics(
            spark, write_tables(tmp_path, quick_events=searches)
        )
        stem = regexp_extract("top_words", "tax|rent", 0)
        assert collect_sorted_rows(
            topics_df.select(F.month("search_month"), stem, "share")
        ) == [
            (None, "", 1.0),
            (1, "rent", 0.25),
            (1, "tax", 0.75),
            (2, "rent", 0.75),
            (2, "tax", 0.25),
        ]
