"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from searchtrail.session import is_local, scoped_settings
from searchtrail.storage.scratch import cached
from searchtrail.storage.versioned import ChangeId, VersionedTable

# State is stored on executor disks with changelog checkpointing, so it can exceed memory.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output tables under `base_dir`.

    Spark replays an interrupted micro-batch with the same batch ID, and a `VersionedTable` applies
    each ID only once, so restarting in the same directory preserves exactly-once semantics.
    With a trigger `interval` such as "1 minute" the job keeps running; without one, it processes
    the available data and stops.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, interval: str | None = None
    ) -> None:
        self._spark = spark
        self._folder = base_dir
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    @abstractmethod
    def _store(self, batch_df: DataFrame, change_id: ChangeId) -> None:
        """Apply one micro-batch to the job's tables."""

    def _table(self, name: str, schema: str) -> VersionedTable:
        return VersionedTable(self._spark, f"{self._folder}/{name}", schema)

    def _start(self, stream_df: DataFrame, *, cache: bool = False) -> StreamingQuery:
        """Start the query. `cache` is required if the job is stateful or rereads its batches."""
        writer = (
            stream_df.writeStream.option(
                "checkpointLocation", f"{self._folder}/_checkpoint"
            )
            .trigger(**self._trigger)
            .foreachBatch(self._handle_cached if cache else self._handle)
        )
        with scoped_settings(self._spark, _stream_settings(self._spark)):
            return writer.start()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        self._store(batch_df, ChangeId("stream", batch_id))

    def _handle_cached(self, batch_df: DataFrame, batch_id: int) -> None:
        # State is committed only if the whole batch is computed, even if it was already written.
        with cached(batch_df):
            if batch_df.count():
                self._handle(batch_df, batch_id)


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return streaming defaults for the settings that the session leaves unset."""
    settings = dict(_ROCKSDB_STATE_SETTINGS)
    if is_local(spark):
        # Each shuffle partition has its own state store, so the default 200 is slow in local mode.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }


def deduplicate_stream(
    stream_df: DataFrame, keys: list[str], forget_after: str | None
) -> DataFrame:
    """Deduplicate a stream on `keys`. Only the keys are kept in state.

    By default, duplicates are detected however late they arrive. If they are known to arrive within
    some duration, such as "14 days", `forget_after` limits state retention to that duration. The
    watermark uses processing time, so no row is ever dropped as late data.
    """
    if forget_after is None:
        return stream_df.dropDuplicates(keys)
    timestamped = stream_df.withColumn("arrival", current_timestamp())
    deduplicated = timestamped.withWatermark(
        "arrival", forget_after
    ).dropDuplicatesWithinWatermark(keys)
    return deduplicated.drop("arrival")
