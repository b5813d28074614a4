"""Tests that driver memory usage stays low while the executors do the work."""

from __future__ import annotations

import os
import random
import tracemalloc

from searchtrail.llm import bpe, quality, queries
from tests.llm.corpus import make_documents_df, random_text


def measure_peak_memory_mb(action) -> float:
    action()
    tracemalloc.start()
    try:
        action()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_bpe_automaton_is_built_only_on_executors(spark):
    docs = make_documents_df(spark, [(1, "some words")])
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    assert (
        measure_peak_memory_mb(lambda: bpe.encode_documents(docs, tokenizer_file)) < 35
    )


def test_fit_ranker_does_not_copy_training_sample(spark):
    rng = random.Random(1)
    docs = make_documents_df(
        spark, [(doc_id, random_text(rng, 20)) for doc_id in range(300)]
    )
    pairs = spark.range(quality.MAX_PAIRS)
    pairs = pairs.selectExpr("id % 100 AS better_id", "100 + id DIV 100 AS worse_id")
    assert measure_peak_memory_mb(lambda: quality.fit_ranker(docs, pairs)) < 35
