"""Registry of named queries, with reference SQL for most of them.

The SQL targets DuckDB and favors clarity over speed. It shares no logic with the Spark jobs, so
it serves as an independent test oracle for them.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from searchtrail.plans import archive, learning, logs, streams

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (logs, archive, learning, streams)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}

_SQL_DIR = resources.files(__package__) / "sql"


def has_sql(name: str) -> bool:
    """Return whether the query has reference SQL. Approximate queries and most models do not."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def get_query_sql(name: str) -> str:
    """Return the query as a single DuckDB statement over views named after the input tables."""
    return with_shared_ctes(_read(name))


def with_shared_ctes(select_sql: str) -> str:
    """Prepend the CTEs for the parsed logs and the deduplicated archive to a DuckDB statement."""
    shared_ctes = f"{_read('log_relations')},\n{_read('archive_relations')}"
    return f"WITH\n{shared_ctes}\nSELECT * FROM (\n{select_sql}\n)"


def _read(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip()
