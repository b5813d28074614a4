"""Writers for tables and reports that are fully refreshed on each run."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from searchtrail.storage.files import Folder

REPORT_FORMATS = ("parquet", "csv", "json")

_WRITE_OPTIONS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def replace_output(
    rows: DataFrame,
    folder: str,
    name: str,
    file_format: str,
    partition_by: str | None = None,
) -> str:
    """Write `rows` to `<folder>/<name>` and return that path.

    A rerun replaces the entire previous output once the new write completes, so it leaves no
    duplicate rows or stale partitions. Nothing is deleted: the previous output is renamed to
    `_<name>-replaced-<id>`, which readers of the folder ignore.
    """
    parent = Folder(rows.sparkSession, folder)
    run_id = uuid.uuid4().hex[:12]
    target = f"_{name}-new-{run_id}" if parent.has(name) else name
    writer = rows.write.options(**_WRITE_OPTIONS.get(file_format, {}))
    writer.save(f"{folder}/{target}", format=file_format, partitionBy=partition_by)
    if target != name:
        parent.rename(name, f"_{name}-replaced-{run_id}")
        parent.rename(target, name)
    return f"{folder}/{name}"


def write_table(
    rows: DataFrame,
    folder: str,
    name: str,
    *,
    partition_by: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Write `rows` with `replace_output` and return a DataFrame that reads the output back."""
    path = replace_output(rows, folder, name, file_format, partition_by)
    reader = rows.sparkSession.read.options(**_WRITE_OPTIONS.get(file_format, {}))
    return reader.load(path, format=file_format, schema=rows.schema).select(
        rows.columns
    )


def write_tables(
    tables: Mapping[str, DataFrame], folder: str, **options: str
) -> dict[str, DataFrame]:
    """Run `write_table` concurrently so that one table's commit overlaps with another's tasks."""
    with ThreadPoolExecutor(len(tables)) as pool:
        futures = {}
        for name, rows in tables.items():
            task = inheritable_thread_target(rows.sparkSession)(write_table)
            futures[name] = pool.submit(task, rows, folder, name, **options)
        return {name: future.result() for name, future in futures.items()}
