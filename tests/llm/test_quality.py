from __future__ import annotations

import random
import zlib

import numpy as np
from pyspark.sql.functions import lit

from searchtrail.llm import queries
from searchtrail.llm.quality import drop_low_quality, fit_ranker, score_quality
from tests.llm.corpus import (
    make_documents_df,
    random_text,
    read_table_rows,
    random_words,
)
from tests.support import collect_sorted_rows


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def make_corrupted_text(rng, fraction):
    """Generate a 200-word text, corrupting `fraction` of the words with trailing symbols."""
    return " ".join(
        word + "$$$" * (i < 200 * fraction)
        for i, word in enumerate(random_words(rng, 200))
    )


def test_ranker_recovers_order_from_pairwise_preferences(spark):
    rng = random.Random(1)
    docs_df = make_documents_df(
        spark, [(i, make_corrupted_text(rng, i / 200)) for i in range(200)]
    )
    pairs = [sorted(rng.sample(range(0, 200, 2), 2)) for _ in range(500)] + [
        (0, 999),
        (None, 1),
    ]
    ranker = fit_ranker(
        docs_df, spark.createDataFrame(pairs, "better_id long, worse_id long")
    )
    held_out_df = docs_df.filter("doc_id % 2 = 1").select(
        "doc_id", ranker.strength("text")
    )
    assert np.corrcoef(np.array(held_out_df.collect()).T)[0, 1] < -0.95


def test_drops_requested_fraction_of_documents(spark):
    rng = random.Random(2)
    docs_df = make_documents_df(
        spark, [(i, make_corrupted_text(rng, i / 200)) for i in range(200)]
    )
    labels_df = labels(spark, [(i, int(i < 100)) for i in range(0, 200, 3)])
    filtered_df = drop_low_quality(docs_df, labels_df, reject_share=0.25, max_pairs=25)
    ids = [row.doc_id for row in filtered_df.collect()]
    assert (
        filtered_df.columns == docs_df.columns
        and 146 <= len(ids) <= 154
        and max(ids) < 175
    )


def test_edge_case_rows_and_labels(spark):
    rng = random.Random(3)
    rows = [(i, make_corrupted_text(rng, i % 2)) for i in range(60)]
    text_with_corrupt_tail = f"{random_text(rng, 2000)} {' '.join(make_corrupted_text(rng, 1) for _ in range(500))}"
    rows += [
        rows[0],
        (None, rows[0][1]),
        (61, None),
        (63, ""),
        (65, " \n"),
        (67, text_with_corrupt_tail),
    ]
    label_rows = [(i, 1 - i % 2) for i in range(30)] + [
        (0, 1),
        (1, 1),
        (2, None),
        (None, 0),
        (99, 0),
    ]
    actual = score_quality(
        make_documents_df(spark, rows), labels(spark, label_rows)
    ).collect()
    assert len(actual) == len(rows)
    assert all(
        row.predicted == 1 - (row.doc_id or 0) % 2 and 0 <= row.score <= 1
        for row in actual
    )
    assert len({row.score for row in actual if not row.doc_id}) == 1


def test_empty_labels_or_documents(spark):
    scored_df = score_quality(
        make_documents_df(spark, [(1, "word"), (2, None)]), labels(spark, [])
    )
    assert collect_sorted_rows(scored_df, "doc_id", "predicted") == [(1, 1), (2, 0)]
    assert (
        score_quality(
            make_documents_df(spark, []), labels(spark, [(1, 1), (2, 0)])
        ).collect()
        == []
    )


def test_query_is_accurate_without_leaking_held_out_labels(
    spark, medium_data, tmp_path
):
    true_labels = dict(read_table_rows(medium_data, "labels", "doc_id", "quality"))
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    scored_df = queries.quality_classifier(spark, medium_data)
    rows_by_id = {row.doc_id: row for row in scored_df.collect()}
    assert {
        doc_id for doc_id in true_labels if rows_by_id[doc_id].held_out
    } == held_out_ids
    assert all(row.predicted == (row.score >= 0.7) for row in rows_by_id.values())
    assert (
        np.mean(
            [
                rows_by_id[doc_id].predicted == true_labels[doc_id]
                for doc_id in held_out_ids
            ]
        )
        >= 0.95
    )

    flipped_labels = [
        (doc_id, label ^ (doc_id in held_out_ids))
        for doc_id, label in true_labels.items()
    ]
    labels(spark, flipped_labels).write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = queries.read_table(spark, medium_data, "documents").repartition(5)
    docs_df.withColumn("source", lit("other")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted_rows(
        queries.quality_classifier(spark, str(tmp_path))
    ) == collect_sorted_rows(scored_df)
