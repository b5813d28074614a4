"""The input tables: raw log files, the archive of typed events, and the watch list."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

_EVENT_FIELDS = "session_id bigint, seq int, ts timestamp_ntz, search_id string"

SCHEMAS = {
    "log_files": "file_id bigint, folder string, landed_at timestamp_ntz, raw_bytes binary",
    "session_heads": "session_id bigint, start_ts timestamp_ntz",
    "quick_events": (
        f"{_EVENT_FIELDS}, query_text string, result_docs array<string>, loaded_at timestamp_ntz"
    ),
    "card_events": (
        f"{_EVENT_FIELDS}, params array<struct<field_code:string,field_value:string>>, "
        "result_docs array<string>, loaded_at timestamp_ntz"
    ),
    "open_events": f"{_EVENT_FIELDS}, doc_id string, loaded_at timestamp_ntz",
    "watch_terms": "doc_id string, spelling string",
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


@dataclass(frozen=True)
class Tables:
    """Reader for the tables in a folder, each a Parquet file or folder named `<table>.parquet`."""

    spark: SparkSession
    folder: str

    @property
    def log_files(self) -> DataFrame:
        """One row per raw log file."""
        return self.read("log_files")

    @property
    def heads(self) -> DataFrame:
        """One row per archived session, with its start time."""
        return self.read("session_heads")

    @property
    def quick(self) -> DataFrame:
        """Archived quick searches. Like all archived events, these can include duplicates."""
        return self.read("quick_events")

    @property
    def cards(self) -> DataFrame:
        """Archived card searches."""
        return self.read("card_events")

    @property
    def opens(self) -> DataFrame:
        """Archived document opens."""
        return self.read("open_events")

    @property
    def watch_terms(self) -> DataFrame:
        """Spelling variants of the documents tracked in card searches."""
        return self.read("watch_terms")

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def read_checked(self, name: str) -> DataFrame:
        """Read a table after validating its columns and types against the declared schema."""
        actual_types = dict(self.spark.read.parquet(self._path(name)).dtypes)
        mismatches = [
            f"{field.name} is {actual_types.get(field.name, 'missing')}, not {expected_type}"
            for field in StructType.fromDDL(SCHEMAS[name])
            if actual_types.get(field.name)
            != (expected_type := field.dataType.simpleString())
        ]
        if mismatches:
            raise SchemaMismatch(f"{name}: {'; '.join(mismatches)}")
        return self.read(name)

    def stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Read a table's existing and newly arriving Parquet files as a stream."""
        # Streaming sources require a folder or glob; the braces turn a single file into a glob.
        pattern = f"{self.folder}/{{{name}}}.parquet"
        return create_file_stream_reader(
            self.spark, SCHEMAS[name], files_per_batch
        ).parquet(pattern)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def create_file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    """Create a stream reader that picks up every new file, regardless of modification time.

    By default Spark ignores files more than a week older than the newest one, and late-arriving
    files often keep their modification time when moved or copied into place.
    """
    reader = spark.readStream.schema(schema)
    return reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="365000d")
