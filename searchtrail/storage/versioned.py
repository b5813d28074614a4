"""A Parquet table with atomic, idempotent commits.

Plain Parquet folders cannot be updated safely: a job that fails midway leaves only some partitions
updated. Here each change writes new folders and then commits a small manifest listing the current
folders and the changes applied so far. Readers see the previous snapshot until the manifest
appears, and a restarted job simply retries the change. Assumes a single writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from searchtrail.storage.files import Folder
from searchtrail.storage.scratch import cached

MergeFn = Callable[[DataFrame, DataFrame], DataFrame]
CompactFn = Callable[[DataFrame], DataFrame]

COMPACTION_INTERVAL = 8


class ChangeId(NamedTuple):
    """Idempotency key for a change: its source and its sequence number within that source."""

    source: str
    number: int = 0


class _Version(NamedTuple):
    number: int
    folders: list[str]
    applied: dict[str, int]

    def has(self, change_id: ChangeId) -> bool:
        return self.applied.get(change_id.source, -1) >= change_id.number


class VersionedTable:
    """A versioned table stored at `path`, with columns defined by the DDL string `schema`."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._versions = Folder(spark, f"{path}/_versions")
        stems = (name.removesuffix(".json") for name in self._versions.names())
        self._last_seen = max(map(int, filter(str.isdigit, stems)), default=0)

    @property
    def version(self) -> int:
        """The number of changes committed so far."""
        while self._versions.has(f"{self._last_seen + 1}.json"):
            self._last_seen += 1
        return self._last_seen

    def has(self, change_id: ChangeId) -> bool:
        """Return whether this change has already been committed."""
        return self._current().has(change_id)

    def folders(self) -> list[str]:
        """Return the current snapshot's data folders, relative to the table path."""
        return self._current().folders

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        return self._read(self.folders())

    def append(
        self, df: DataFrame, change_id: ChangeId, compact_fn: CompactFn | None = None
    ) -> None:
        """Append rows, unless this change has already been committed.

        Pass `compact_fn` on every append to a table to enable tiered compaction: each group of
        `COMPACTION_INTERVAL` folders in a tier is rewritten as one by applying it to their rows.
        Folder count and write amplification then grow logarithmically with the number of changes.
        """
        snapshot = self._current()
        if snapshot.has(change_id):
            return
        num_retained = len(snapshot.folders)
        counter = snapshot.number + 1
        while compact_fn and counter % COMPACTION_INTERVAL == 0:
            num_retained = num_retained - (COMPACTION_INTERVAL - 1)
            counter = counter // COMPACTION_INTERVAL
        if num_retained < len(snapshot.folders):
            df = compact_fn(self._read(snapshot.folders[num_retained:]).unionByName(df))
        self._publish(
            snapshot,
            [*snapshot.folders[:num_retained], self._write(snapshot, df)],
            change_id,
        )

    def merge(
        self,
        updates_df: DataFrame,
        change_id: ChangeId,
        partition_expr: Column,
        merge_fn: MergeFn,
    ) -> None:
        """Idempotently rewrite the affected partitions as `merge_fn(existing_df, updates_df)`.

        `partition_expr` must have low cardinality (e.g. a date or bucket number) and be the same
        for every merge into a table. Other partitions are neither read nor written.
        """
        snapshot = self._current()
        if snapshot.has(change_id):
            return
        partition_key = coalesce(partition_expr.cast("string"), lit("unknown"))
        folders = {folder.rpartition("=")[2]: folder for folder in snapshot.folders}
        with cached(updates_df):
            affected_partitions = sorted(
                row[0] for row in updates_df.select(partition_key).distinct().collect()
            )
            existing_df = self._read(
                [folders[key] for key in affected_partitions if key in folders]
            )
            merged_df = (
                merge_fn(existing_df, updates_df)
                .withColumn("part", partition_key)
                .hint("rebalance", "part")
            )
            new_folder = self._write(snapshot, merged_df, partition_by="part")
        folders.update({key: f"{new_folder}/part={key}" for key in affected_partitions})
        self._publish(snapshot, list(folders.values()), change_id)

    def _current(self) -> _Version:
        version = self.version
        if version == 0:
            return _Version(0, [], {})
        return _Version(**json.loads(self._versions.read_text(f"{version}.json")))

    def _read(self, folders: list[str]) -> DataFrame:
        paths = [f"{self._path}/{folder}" for folder in folders]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _write(
        self, snapshot: _Version, df: DataFrame, partition_by: str | None = None
    ) -> str:
        folder = f"v{snapshot.number + 1}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(f"{self._path}/{folder}", partitionBy=partition_by)
        return folder

    def _publish(
        self, snapshot: _Version, folders: list[str], change_id: ChangeId
    ) -> None:
        new_snapshot = _Version(
            snapshot.number + 1,
            folders,
            {**snapshot.applied, change_id.source: change_id.number},
        )
        self._versions.publish_text(
            f"{new_snapshot.number}.json", json.dumps(new_snapshot._asdict())
        )


def merge_by_sum(*keys: str) -> MergeFn:
    """Return a merge function that sums all non-key columns per key. Null keys match each other."""

    def merge(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name) for name in existing_df.columns if name not in keys
        ]
        return existing_df.unionByName(updates_df).groupBy(*keys).agg(*sum_exprs)

    return merge
