"""Tests for scratch folders and versioned tables."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from searchtrail.storage import scratch
from searchtrail.storage.files import Folder
from searchtrail.storage.versioned import ChangeId, VersionedTable, merge_by_sum
from tests.support import Crash, crash, collect_sorted_rows

SCHEMA = "key int, n bigint"


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), SCHEMA)


@pytest.fixture
def add(spark, table):
    def merge_batch(batch_id, *rows):
        df = spark.createDataFrame(list(rows), SCHEMA)
        table.merge(df, ChangeId("test", batch_id), col("key") % 2, merge_by_sum("key"))

    return merge_batch


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(
        scratch.CHECKPOINT_SETTING, spark.sparkContext.getCheckpointDir()
    )
    materialized_df = scratch.materialize(spark.range(3), "test")
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=context), "test"
        )


def test_new_table_is_empty(table):
    assert table.read().dtypes == [("key", "int"), ("n", "bigint")]
    assert table.read().isEmpty()


def test_append_is_idempotent_per_change_id(spark, table):
    df = spark.createDataFrame([(1, 1)], SCHEMA)
    for change_id in [
        ChangeId("a", 0),
        ChangeId("a", 1),
        ChangeId("a", 0),
        ChangeId("b", 0),
        ChangeId("a", 1),
    ]:
        table.append(df, change_id)
    assert table.read().count() == table.version == 3


def test_reads_have_snapshot_isolation(table, add):
    add(0, (1, 1), (None, 1))
    snapshot_df = table.read()
    add(1, (1, 5), (None, 5), (-3, 5))
    add(2)
    assert collect_sorted_rows(snapshot_df) == [(None, 1), (1, 1)]
    assert collect_sorted_rows(table.read()) == [(None, 6), (-3, 5), (1, 6)]


def test_failed_commit_is_not_visible_and_can_be_retried(table, add, monkeypatch):
    add(0, (1, 1))
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(Folder, "publish_text", crash)
        add(1, (1, 5), (2, 5))
    assert collect_sorted_rows(table.read()) == [(1, 1)]
    add(1, (1, 5), (2, 5))
    assert collect_sorted_rows(table.read()) == [(1, 6), (2, 5)]


def test_concurrent_write_conflict_fails_later_commit(spark, table, add):
    def merge_with_concurrent_write(existing_df, updates_df):
        add(0, (1, 1))
        return merge_by_sum("key")(existing_df, updates_df)

    with pytest.raises(FileExistsError):
        df = spark.createDataFrame([(1, 5)], SCHEMA)
        table.merge(df, ChangeId("other"), col("key") % 2, merge_with_concurrent_write)
    assert collect_sorted_rows(table.read()) == [(1, 1)]
