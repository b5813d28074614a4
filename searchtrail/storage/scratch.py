"""Storage for intermediate results in the shared folder set by `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from searchtrail.session import is_local, scoped_settings
from searchtrail.storage.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Without this, a cached plan keeps all its shuffle partitions, even empty or skewed ones.
_ADAPTIVE_CACHE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder accessible to all executors. It is deleted on application exit."""
    return _create_temp_folder(spark, label).path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write `rows` to Parquet in a scratch folder and read them back.

    This truncates the lineage, and the result survives executor loss. It also gives Spark size
    statistics, so later joins broadcast the result only if it is actually small.
    """
    return _write_and_reload(rows, _create_temp_folder(rows.sparkSession, label))


def materialize_if_nonempty(rows: DataFrame, label: str) -> DataFrame:
    """Materialize often-empty input. If it is empty, the optimizer prunes downstream work on it."""
    return rows.limit(0) if rows.isEmpty() else materialize(rows, label)


class Workspace:
    """Context manager that stores intermediate results and deletes them on exit."""

    def __init__(self) -> None:
        self._folders: dict[str, TemporaryFolder] = {}

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        while self._folders:
            self._folders.popitem()[1].remove()

    def store(self, rows: DataFrame, label: str) -> DataFrame:
        """Materialize `rows` and delete the previous copy for `label`, so loops keep only one."""
        folder = _create_temp_folder(rows.sparkSession, label)
        materialized_df = _write_and_reload(rows, folder)
        if label in self._folders:
            self._folders[label].remove()
        self._folders[label] = folder
        return materialized_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    with scoped_settings(rows.sparkSession, _ADAPTIVE_CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes a query's shuffle files once its result is stored."""
    return scoped_settings(spark, _SHUFFLE_CLEANUP_SETTINGS)


def _write_and_reload(rows: DataFrame, folder: TemporaryFolder) -> DataFrame:
    path = f"{folder.path}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _create_temp_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    return TemporaryFolder(spark, _get_scratch_root(spark), f"searchtrail-{label}")


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()
