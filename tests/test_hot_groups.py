"""Tests that skew-handling operators return the same rows as their naive equivalents."""

from __future__ import annotations

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    col,
    desc,
    explode,
    inline,
    lead,
    levenshtein,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from searchtrail.functions.arrays import (
    constant_array,
    count_equal,
    filter_sorted_by_field,
)
from searchtrail.operators import query_documents
from searchtrail.operators.ordering import (
    chunk_index,
    pair_consecutive_rows,
    with_global_row_number,
    with_running_aggregates,
)
from searchtrail.operators.related import related_documents
from searchtrail.operators.skew import join_split
from searchtrail.plans import archive, learning
from searchtrail.session import scoped_settings
from searchtrail.sources.tables import Tables
from tests.support import (
    assert_matches_sql,
    open_row,
    get_physical_plan,
    quick,
    make_open_rows,
    collect_sorted_rows,
    write_tables,
)

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)
small_row = st.fixed_dictionaries(
    {
        "key": st.integers(0, 1),
        "at": st.integers(-9, 30),
        "value": st.none() | st.integers(0, 3),
    }
)
small_rows = st.lists(small_row, min_size=20)


def make_df(spark, rows):
    values = constant_array(rows, "struct<key:int,at:int,value:int>")
    return spark.range(1).select(inline(values))


@few_examples
@given(rows=small_rows, width=st.integers(1, 8))
def test_pair_consecutive_rows_matches_lead(spark, rows, width):
    df = make_df(spark, rows)
    row = struct("at", "value")
    window = Window.partitionBy("key").orderBy(row)
    expected_df = df.distinct().select("key", row, lead(row).over(window))
    actual = pair_consecutive_rows(df, "key", "at", "value", width=width).collect()
    assert len(actual) == len(set(actual)) and set(actual) == set(expected_df.collect())


@few_examples
@given(rows=small_rows, width=st.integers(1, 8))
def test_running_aggregates_match_window_functions(spark, rows, width):
    df, value = make_df(spark, rows), col("value")
    window = Window.partitionBy("key").orderBy("at")
    expected_df = df.select("*", F.sum(value).over(window), F.min(value).over(window))
    chunk = when(col("key") == 0, chunk_index(col("at"), width))
    actual_df = with_running_aggregates(
        df, ["key"], chunk, ["at"], total=(F.sum, value), least=(F.min, value)
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_global_row_number_is_contiguous_across_partitions(spark):
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual_df = with_global_row_number(spark.range(1000), [desc("id")], "number")
    assert len(actual_df.inputFiles()) > 1
    assert collect_sorted_rows(actual_df) == [
        (number, 1000 - number) for number in range(1, 1001)
    ]


def test_binary_search_matches_linear_scan(spark):
    size = col("id").cast("int")
    items = transform(array_repeat(size, size), lambda n, i: F.hash(n, i) % 9)
    cases_df = spark.range(70).select(sort_array(items).alias("items"))
    cases_df = cases_df.withColumn("structs", arrays_zip("items"))
    cases_df = cases_df.withColumn("x", explode(sequence(lit(-10), lit(10))))
    expected = F.filter("items", lambda item: item == col("x"))
    matches_expected = (count_equal(col("items"), col("x")) == F.size(expected)) & (
        filter_sorted_by_field(col("structs"), "items", col("x"))["items"] == expected
    )
    assert cases_df.filter(matches_expected).count() == 70 * 21


def test_join_split_enables_skew_join_against_aggregate(spark):
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 999) key"
    )
    counts_df = skewed_df.groupBy("key").count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with scoped_settings(spark, skew_join_conf):
        naive_df = skewed_df.join(counts_df, "key")
        split_df = join_split(skewed_df, counts_df, ["key"])
        assert sorted(split_df.collect()) == sorted(naive_df.collect())
    assert "skew=true" in get_physical_plan(split_df)
    assert "skew=true" not in get_physical_plan(naive_df)


@pytest.mark.parametrize("long_session", [1, 4, 12])
def test_related_documents_are_independent_of_long_session_threshold(
    spark, tmp_path, long_session
):
    rng = random.Random(long_session)
    docs = [f"D_{i}" for i in range(150)]
    session_sizes = [2, 3, 3, 4, 6, 9] * 8 + [20, 30, 100, 120, 150]
    data_dir = write_tables(
        tmp_path, open_events=make_open_rows(rng.sample(docs, n) for n in session_sizes)
    )
    actual_df = related_documents(
        Tables(spark, data_dir).opens, long_session=long_session
    )
    assert_matches_sql(actual_df, "related_documents", data_dir)


def test_related_documents_handle_bots_that_open_every_document(spark):
    opens_df = spark.range(150_000).selectExpr(
        "id % 3 AS session_id", "format_string('D_%05d', id div 3) AS doc_id"
    )
    actual_df = (
        related_documents(opens_df)
        .groupBy("related_doc_id", "shared_sessions", "overlap")
        .count()
    )
    assert collect_sorted_rows(actual_df) == [
        (f"D_0000{n}", 3, 1.0, 49_999 if n < 5 else 5) for n in range(6)
    ]


@pytest.mark.parametrize(
    "query", [archive.query_scorecard, learning.query_document_clusters]
)
def test_results_are_independent_of_wide_id_threshold(
    spark, messy_data, monkeypatch, query
):
    monkeypatch.setattr(query_documents, "WIDE_ID", 1)
    assert_matches_sql(query(spark, messy_data), query.__name__, messy_data)


class TestRobotWithOneSearchId:
    """Queries must not materialize the 1.6 billion search-open pairs of a bot with one search ID."""

    SIZE = 40_000

    @pytest.fixture
    def data(self, tmp_path):
        searches = [
            quick(1, seq, f"q{seq}", [f"D_{seq}"], "NO_ID") for seq in range(self.SIZE)
        ]
        opens = [
            open_row(1, self.SIZE + seq, f"D_{seq}", "NO_ID")
            for seq in range(self.SIZE)
        ]
        return write_tables(
            tmp_path,
            quick_events=[*searches, quick(2, 1, "q7")],
            open_events=[*opens, open_row(2, 2, "D_9")],
        )

    def test_daily_opens(self, spark, data):
        counts_df = archive.daily_doc_opens(spark, data).groupBy("opens").count()
        assert collect_sorted_rows(counts_df) == [
            (self.SIZE, self.SIZE - 1),
            (self.SIZE + 1, 1),
        ]

    def test_entropy(self, spark, data):
        entropy_by_query = dict(
            collect_sorted_rows(
                archive.query_scorecard(spark, data), "query_key", "open_entropy"
            )
        )
        num_pairs = self.SIZE + 1
        assert entropy_by_query["q8"] == pytest.approx(math.log2(self.SIZE), rel=1e-12)
        assert entropy_by_query["q7"] == pytest.approx(
            math.log2(num_pairs) - 2 / num_pairs, rel=1e-12
        )

    def test_clusters(self, spark, data):
        clusters_df = learning.query_document_clusters(spark, data)
        assert collect_sorted_rows(clusters_df, "member") == [("D_9",), ("q7",)]


def test_spelling_suggestions_detect_edits_at_every_position_of_long_queries(
    spark, tmp_path
):
    rng, searches = random.Random(4), []
    for length in (1, 2, 63, 64, 65, 128, 129, 200):
        correct_query = "".join(rng.choices("abя😀", k=length))
        typos = [
            correct_query[:pos] + inserted + correct_query[pos + num_deleted :]
            for pos in range(length + 1)
            for inserted, num_deleted in [
                ("x", 0),
                ("x", 1),
                ("", 1),
                ("xx", 1),
                ("", 2),
            ]
        ]
        typos += ["x" + correct_query[1:-1] + "x", correct_query[1:] + "x"]
        searches += [(correct_query, ["A_1"])] * 50 + [(typo, []) for typo in typos]
    rows = [quick(session_id, 1, *search) for session_id, search in enumerate(searches)]
    data_dir = write_tables(tmp_path, quick_events=rows)
    suggestions_df = archive.query_spelling_suggestions(spark, data_dir)
    assert_matches_sql(suggestions_df, "query_spelling_suggestions", data_dir)
    assert collect_sorted_rows(
        suggestions_df.select(levenshtein("query_key", "suggestion")).distinct()
    ) == [(1,)]
