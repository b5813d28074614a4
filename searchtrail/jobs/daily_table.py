"""Persistent table of daily quick-search opens, updated incrementally from batches of logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from searchtrail.storage.versioned import ChangeId, VersionedTable


class DailyOpensTable:
    """Open counts per `open_date` and `doc_id`, partitioned by day.

    Each row records the table versions in which it was created and last updated.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = VersionedTable(
            spark,
            f"{folder}/daily_open_counts",
            "open_date date, doc_id string, opens bigint, created_in int, changed_in int",
        )

    def add(self, counts: DataFrame, batch_id: ChangeId) -> None:
        """Add a batch's counts idempotently, rewriting only the affected date partitions."""
        self.table.merge(counts, batch_id, col("open_date"), self._summed)

    def read(self) -> DataFrame:
        """Return the current `open_date, doc_id, opens` rows."""
        return self.table.read().select("open_date", "doc_id", "opens")

    def outcomes(self) -> DataFrame:
        """Return the current rows, each marked as inserted, updated or kept by the latest batch."""
        latest_version = self.table.version
        outcome = (
            when(col("created_in") == latest_version, "inserted")
            .when(col("changed_in") == latest_version, "updated")
            .otherwise("kept")
        )
        return self.table.read().select(
            "open_date", "doc_id", "opens", outcome.alias("outcome")
        )

    def _summed(self, existing: DataFrame, counts: DataFrame) -> DataFrame:
        version = lit(self.table.version + 1)
        return (
            existing.unionByName(
                counts.withColumns({"created_in": version, "changed_in": version})
            )
            .groupBy("open_date", "doc_id")
            .agg(
                F.sum("opens").alias("opens"),
                F.min("created_in").alias("created_in"),
                F.max("changed_in").alias("changed_in"),
            )
        )
