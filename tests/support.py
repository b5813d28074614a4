"""Test helpers for building input tables and comparing results."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from searchtrail.plans.catalog import get_query_sql, with_shared_ctes
from searchtrail.session import scoped_settings

NOON = dt.datetime(2024, 1, 15, 12)

_TIME = pa.timestamp("us")
_TEXT = pa.string()
_ID = pa.int64()
_RESULT_DOCS_FIELD = ("result_docs", pa.list_(_TEXT))
_PARAM_TYPE = pa.struct([("field_code", _TEXT), ("field_value", _TEXT)])
_EVENT_FIELDS = [
    ("session_id", _ID),
    ("seq", pa.int32()),
    ("ts", _TIME),
    ("search_id", _TEXT),
]
_LOADED_AT_FIELD = ("loaded_at", _TIME)
ARROW_SCHEMAS = {
    "log_files": pa.schema(
        [
            ("file_id", _ID),
            ("folder", _TEXT),
            ("landed_at", _TIME),
            ("raw_bytes", pa.binary()),
        ]
    ),
    "session_heads": pa.schema([("session_id", _ID), ("start_ts", _TIME)]),
    "quick_events": pa.schema(
        [*_EVENT_FIELDS, ("query_text", _TEXT), _RESULT_DOCS_FIELD, _LOADED_AT_FIELD]
    ),
    "card_events": pa.schema(
        [
            *_EVENT_FIELDS,
            ("params", pa.list_(_PARAM_TYPE)),
            _RESULT_DOCS_FIELD,
            _LOADED_AT_FIELD,
        ]
    ),
    "open_events": pa.schema([*_EVENT_FIELDS, ("doc_id", _TEXT), _LOADED_AT_FIELD]),
    "watch_terms": pa.schema([("doc_id", _TEXT), ("spelling", _TEXT)]),
}


def parametrize_queries(*names: str):
    """Parametrize a test over the named queries, whose output the `result` fixture provides."""
    return pytest.mark.parametrize("name", names)


def log_file_row(file_id, text, folder="front", landed_at=NOON):
    return (
        file_id,
        folder,
        landed_at,
        text if isinstance(text, bytes) else text.encode("cp1251"),
    )


def quick(session_id, seq, query, result_docs=(), search_id="1", ts=NOON):
    return session_id, seq, ts, search_id, query, list(result_docs), ts or NOON


def card_row(session_id, seq, params, result_docs=(), search_id="1", ts=NOON):
    return session_id, seq, ts, search_id, list(params), list(result_docs), ts or NOON


def open_row(session_id, seq, doc_id, search_id="1", ts=NOON):
    return session_id, seq, ts, search_id, doc_id, ts or NOON


def make_open_rows(sessions):
    """Build `open_events` rows from sessions given as lists of document IDs."""
    return [
        open_row(session_id, seq, doc_id)
        for session_id, docs in enumerate(sessions)
        for seq, doc_id in enumerate(docs, 1)
    ]


def make_clustered_opens(rng: random.Random):
    """Build `open_events` rows with six topic clusters, a shared hub and an isolated document."""
    sessions = [["alone"]]
    for i in range(600):
        docs = [f"S{i % 6}_{doc}" for doc in rng.sample(range(20), 4)]
        docs.insert(rng.randrange(5), "hub")
        sessions.append(docs)
    return make_open_rows(sessions)


def make_arrow_table(name: str, rows) -> pa.Table:
    schema = ARROW_SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(data_dir: Path, **rows) -> str:
    """Write all six input tables as Parquet, empty if no rows are given, and return the directory."""
    data_dir.mkdir(exist_ok=True)
    for name in ARROW_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.pop(name, [])), data_dir / f"{name}.parquet"
        )
    assert not rows, f"unknown tables: {list(rows)}"
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run `sql` in DuckDB against the tables in `data_dir` and return column names and rows."""
    with duckdb.connect() as conn:
        for name in ARROW_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result = conn.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run `sql`, which may reference the library's shared CTEs, and return the sorted rows."""
    return sort_rows(run_sql(data_dir, with_shared_ctes(sql))[1])


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    return sort_rows(map(tuple, df.select(*columns or "*").collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: [(v is not None, v) for v in row if not isinstance(v, float)],
    )


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that `df` matches the output of the named query's reference SQL."""
    columns, expected = run_sql(data_dir, get_query_sql(query_name))
    assert df.columns == columns
    actual = collect_sorted_rows(df)
    for actual_row, expected_row in zip(actual, sort_rows(expected)):
        if actual_row != expected_row:
            approx_row = (
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == tuple(approx_row)
    assert len(actual) == len(expected)


def write_log_folder(log_dir: Path, log_files) -> str:
    """Write `log_files` rows to disk as files, with one subdirectory per server."""
    for file_id, server, _, raw_bytes in log_files:
        (log_dir / server).mkdir(parents=True, exist_ok=True)
        (log_dir / server / str(file_id)).write_bytes(raw_bytes)
    return str(log_dir)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text (the final adaptive plan if `df` has been collected)."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().partition("== Initial Plan ==")[0]


def run_and_measure_shuffle(spark, query, data_dir: str) -> tuple[list[tuple], int]:
    """Run a query with auto-broadcast disabled and return its rows and shuffle bytes written."""

    def get_shuffle_write_bytes() -> int:
        sc = spark.sparkContext._jsc.sc()
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_shuffle_write_bytes()
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        return (
            collect_sorted_rows(query(spark, data_dir)),
            get_shuffle_write_bytes() - bytes_before,
        )


class Crash(Exception):
    """Raised to simulate a job being killed."""


def crash(*_arguments, **_keywords):
    raise Crash
