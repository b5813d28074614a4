"""Check that every query expressible in SQL returns the same result as its reference SQL."""

import pytest

from searchtrail.plans.catalog import QUERIES, has_sql
from tests.messy import make_messy_tables
from tests.support import assert_matches_sql, parametrize_queries, write_tables


@parametrize_queries(*filter(has_sql, QUERIES))
def test_query_matches_sql(result, name, any_data):
    assert_matches_sql(result, name, any_data)


@pytest.fixture(scope="module")
def many_messy_logs(tmp_path_factory):
    tables = make_messy_tables(seed=2, files=5000, sessions=0)
    return write_tables(tmp_path_factory.mktemp("many"), **tables)


@pytest.mark.parametrize(
    "name", ["quick_searches", "card_searches", "doc_opens", "quarantine_bad_lines"]
)
def test_rare_sequences_of_malformed_lines(spark, many_messy_logs, name):
    assert_matches_sql(QUERIES[name](spark, many_messy_logs), name, many_messy_logs)
