from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from searchtrail.plans.catalog import QUERIES
from searchtrail.session import start_session
from searchtrail.storage.scratch import CHECKPOINT_SETTING, materialize
from tests.messy import make_messy_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "2m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.showConsoleProgress": "false",
        # A time zone with daylight saving time exposes code that doesn't use wall-clock arithmetic.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Allow one task retry so that tests can inject a failure into the first attempt.
    session = start_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_data(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **make_messy_tables(seed=1))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["medium_data", "messy_data", "empty_data"])
def any_data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def finished_queries(request, spark):
    """Precompute each `result` for the module's selected tests. Small jobs run well in parallel."""

    def run_query(name, data_dir):
        return materialize(QUERIES[name](spark, data_dir), "result")

    cases = dict.fromkeys(
        (
            test.callspec.params["name"],
            request.getfixturevalue(test.callspec.params["any_data"]),
        )
        for test in request.session.items
        if test.module is request.module and "result" in test.fixturenames
    )
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(run_query, *case) for case in cases}


@pytest.fixture
def result(finished_queries, name, any_data):
    """Return the result of the query `name` on `any_data`."""
    return finished_queries[name, any_data].result()
