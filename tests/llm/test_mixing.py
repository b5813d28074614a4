from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from searchtrail.llm import queries
from searchtrail.llm.mixing import MixtureConfig, mix_documents, compute_mixture
from tests.llm.corpus import make_documents_df, read_table_rows
from tests.support import get_physical_plan, collect_sorted_rows


def weights(spark, **weight_by_source):
    return spark.createDataFrame(
        list(weight_by_source.items()), "source string, weight double"
    )


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)
    }
    targets = {}
    remaining_budget = 1.5 * sum(sizes.values())
    while True:
        budget_per_weight = remaining_budget / sum(uncapped_weights.values())
        shares = {
            source: budget_per_weight * weight
            for source, weight in uncapped_weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del uncapped_weights[source]


def test_query_meets_targets_on_typical_and_edge_case_rows(
    spark, medium_data, tmp_path
):
    rows = read_table_rows(medium_data, "documents", "doc_id", "text", "source")
    rows += [(2000 + i, "w " * (i + 1), None) for i in range(200)]
    rows += [
        (3000, None, "empty"),
        (3001, " \n", "empty"),
        (3002, "a\xa0b\x0bc", "Z"),
        rows[0],
    ]
    rows += [(None, "no id", "é"), (3003, "long " * 100_000, "src0")]
    make_documents_df(spark, rows, "source").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = queries.source_mix(spark, str(tmp_path)).collect()

    expected = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in rows
    ]
    assert Counter((row.doc_id, row.size, row.source) for row in actual) == Counter(
        expected
    )
    sizes = defaultdict(int)
    sampled_sizes = defaultdict(int)
    for row in actual:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = reference_targets(sizes)
    for row in actual:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size)
    # The long document far exceeds its source's target, so sampling all others twice is closest.
    assert (
        sampled_sizes.pop("src0") == 2 * (sizes["src0"] - 100_000) < targets.pop("src0")
    )
    assert sampled_sizes == pytest.approx(targets, rel=0.02)


def test_copy_counts_match_mixture_regardless_of_partitioning(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(1, 50), "abc"[i % 3]) for i in range(300)]
    docs = make_documents_df(spark, rows, "source")
    config = MixtureConfig(weights(spark, a=5.0, b=1.0), max_copies=3)
    copies = dict(
        collect_sorted_rows(compute_mixture(docs, config), "doc_id", "copies")
    )
    assert [{copies[i] for i in range(start, 300, 3)} for start in range(3)] == [
        {2, 3},
        {0, 1},
        {0},
    ]

    mixed = mix_documents(docs.repartition(7), config)
    assert mixed.columns == docs.columns and "Python" not in get_physical_plan(mixed)
    assert Counter(row.doc_id for row in mixed.collect()) == +Counter(copies)


def test_inclusion_probability_is_proportional_to_priority(spark):
    docs = make_documents_df(spark, [(i, "word", "a") for i in range(6000)], "source")
    priority = when(col("doc_id") == 0, 100).otherwise(col("doc_id") % 4)
    mixture = compute_mixture(
        docs, MixtureConfig(weights(spark, a=1.0), total=0.375, priority=priority)
    )
    sampled_ids = [
        doc_id
        for doc_id, copies in collect_sorted_rows(mixture, "doc_id", "copies")
        if copies
    ]
    assert len(sampled_ids) == 2250 and sampled_ids[0] == 0
    sampling_rates = {
        level: count / 1500
        for level, count in Counter(i % 4 for i in sampled_ids[1:]).items()
    }
    assert sampling_rates == pytest.approx({1: 0.25, 2: 0.5, 3: 0.75}, abs=0.04)


@pytest.mark.parametrize("large", [[(0, "w " * 9000, "a")], [(0, "w", "a")] * 9000])
def test_skips_oversized_document_and_fills_budget_from_lower_ranks(spark, large):
    # Document 1 is always sampled. Document 0 ranks next but exceeds the remaining 3000-word budget.
    rows = [(1, "w " * 7000, "a"), *large, *((i, "w", "a") for i in range(2, 4002))]
    priority = (
        when(col("doc_id") == 1, 1e8).when(col("doc_id") == 0, 1e7).otherwise(1e-3)
    )
    docs = make_documents_df(spark, rows, "source")
    mixture = compute_mixture(
        docs, MixtureConfig(weights(spark, a=1.0), total=0.5, priority=priority)
    ).collect()
    assert sum(row.size * row.copies for row in mixture) == 10_000
    assert not any(row.copies for row in mixture if row.doc_id == 0)


def test_empty_input(spark):
    docs = make_documents_df(spark, [], "source")
    assert compute_mixture(docs, queries.default_mixture_config(docs)).collect() == []
