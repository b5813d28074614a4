from __future__ import annotations

import random
import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from searchtrail.llm import queries
from searchtrail.llm.language import (
    viterbi_decode,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import make_documents_df, random_text, read_table_rows
from tests.support import collect_sorted_rows

# Three synthetic languages, two of which share a script.
ALPHABETS = {"north": "aeiklmnst", "south": "aeobdgruñ", "east": "абвгдежзи"}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (1, random_text(rng, 2000, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
    ]
    rows += [(2, None, "north"), (3, "123", "digits"), (None, "unlabelled", None)]
    return train_language_model(make_documents_df(spark, rows, "lang"))


def test_viterbi_finds_optimal_label_sequence():
    rng = np.random.default_rng(1)
    offsets = np.append(0, np.cumsum(rng.integers(0, 7, 40)))
    scores = rng.normal(0, 2, (offsets[-1], 3))

    def score_path(offset, labels):
        switches = sum(a != b for a, b in pairwise(labels))
        return (
            sum(scores[i, label] for i, label in enumerate(labels, offset))
            - 1.5 * switches
        )

    for (offset, end), path in zip(
        pairwise(offsets), viterbi_decode(scores, offsets, 1.5)
    ):
        best = max(
            product(range(3), repeat=end - offset),
            key=lambda labels: score_path(offset, labels),
        )
        assert (
            tuple(label for start, stop, label in path for _ in range(start, stop))
            == best
        )


def test_detects_spans_in_mixed_language_text(spark, model):
    rng = random.Random(2)
    word_counts = [("north", 12), ("south", 40), ("east", 1), ("north", 10)]
    segments = [
        (random_text(rng, count, ALPHABETS[lang]), lang) for lang, count in word_counts
    ]
    text = "🙂 " + ". ".join(segment for segment, _ in segments).upper()
    [actual] = identify_languages(
        make_documents_df(spark, [(1, text)]), model
    ).collect()
    assert [
        (text[span.start : span.end].lower(), span.lang) for span in actual.spans
    ] == segments
    assert actual.lang_pred == "south" and 0.5 < actual.score < 0.8


def test_edge_cases(spark, model):
    majority_last_text = "kilts " * 20_000 + "burgo " * 30_000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 🙂 ́!"),
        (4, "漢字"),
        (5, majority_last_text),
        (None, "где"),
    ]
    actual = identify_languages(make_documents_df(spark, [*rows, rows[0]]), model)
    expected = [
        (None, "east", 1),
        (1, "und", 0),
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
    ]
    assert collect_sorted_rows(actual, "doc_id", "lang_pred", "score") == [
        *expected,
        (4, "east", 1),
        (5, "south", 0.6),
    ]
    assert model.languages == sorted(ALPHABETS)


def test_empty_input(spark, model):
    empty_df = make_documents_df(spark, [], "lang")
    assert identify_languages(empty_df, model).collect() == []
    actual = identify_languages(
        make_documents_df(spark, [(1, "word")]), train_language_model(empty_df)
    )
    assert collect_sorted_rows(actual) == [(1, "und", 0, [])]


def test_query_is_accurate_on_held_out_documents(spark, medium_data):
    true_labels = dict(read_table_rows(medium_data, "documents", "doc_id", "lang"))
    predictions = queries.language_id(spark, medium_data).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in true_labels
    }
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.97
    )
