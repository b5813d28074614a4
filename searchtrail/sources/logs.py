"""Read raw log files from a table or folder into one row of decoded text per session.

Both readers return `file_id, folder, landed_at, session_seq, text`. Files are split on every
occurrence of the session marker, even mid-line. Fragments containing only padding are dropped,
and `session_seq` numbers the rest from 1 within each file.
"""

from __future__ import annotations

import codecs
import re
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    least,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    size,
    split,
    split_part,
    startswith,
    struct,
    substr,
    when,
    xxhash64,
)

from searchtrail.functions.log_syntax import SESSION_START
from searchtrail.functions.text import has_content
from searchtrail.operators.ordering import with_running_aggregates
from searchtrail.operators.skew import join_split
from searchtrail.session import scoped_settings
from searchtrail.sources.tables import create_file_stream_reader
from searchtrail.storage.files import Folder

SESSION_KEY = ("file_id", "session_seq")

WHOLE_FILE_BYTES = 32 << 20
_COMPRESSED_EXTENSIONS = ("gz", "bz2", "deflate", "lz4", "snappy", "zst")
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_MIN_LISTING_PARALLELISM = 32

# These settings let `decode` accept any JVM charset and replace unmappable bytes, which is
# ten times as fast as mapping characters with `translate`.
_LEGACY_CHARSET_SETTINGS = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}


@dataclass(frozen=True)
class LogFormat:
    """Session marker, encoding and file ID options for log files.

    By default every byte is decoded, so a UTF-8 byte order mark (BOM) in a Windows-1251 log
    appears as a malformed session. Set `skip_bom` to strip it.

    A file's ID is its name if numeric, and otherwise a hash of its path relative to the input
    folder. Set `ids_from_path` to hash all paths when numeric names collide across servers.
    """

    marker: str = SESSION_START
    encoding: str = "windows-1251"
    skip_bom: bool = False
    ids_from_path: bool = False


class DuplicateFileId(ValueError):
    """Raised when two files map to the same ID, which would make their session keys collide."""


DEFAULT_FORMAT = LogFormat()


def split_sessions(
    files: DataFrame, log_format: LogFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Split the whole-file `raw_bytes` column of a batch or streaming DataFrame into sessions."""
    raw_bytes = col("raw_bytes")
    if log_format.skip_bom:
        has_bom = startswith(raw_bytes, lit(codecs.BOM_UTF8))
        raw_bytes = when(
            has_bom, substr(raw_bytes, lit(len(codecs.BOM_UTF8) + 1))
        ).otherwise(raw_bytes)
    fragments = F.filter(split("content", re.escape(log_format.marker)), has_content)
    passthrough_cols = [name for name in files.columns if name != "raw_bytes"]
    return (
        _decode_columns(files, log_format, content=raw_bytes)
        .select(*passthrough_cols, posexplode(fragments).alias("session_seq", "text"))
        .withColumn("session_seq", col("session_seq") + 1)
    )


def read_session_logs(
    spark: SparkSession,
    path: str,
    log_format: LogFormat = DEFAULT_FORMAT,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    landed_since: str | None = None,
) -> DataFrame:
    """Read sessions from all files in a folder (recursively) or matching a glob.

    Small files are read whole, many per task and without a shuffle. Compressed files and those
    larger than `whole_file_bytes` are read session by session, one task per input split, so no
    file has to fit in memory. Files modified before `landed_since` are never opened.
    Raises `DuplicateFileId` before reading any content if two files share an ID.
    """
    file_cols = _file_columns(spark, path, log_format)
    binary_df = _scan(spark, path, "binaryFile")
    _require_unique_ids(binary_df.select(*file_cols, "path"))
    text_df = _scan(
        spark, path, "text", lineSep=log_format.marker, encoding=log_format.encoding
    )
    if landed_since is not None:
        is_recent = _landed_at() >= lit(landed_since).cast("timestamp_ntz")
        binary_df = binary_df.filter(is_recent)
        text_df = text_df.filter(is_recent)

    # The text source would return no rows for a file containing only a BOM.
    size_limit = max(whole_file_bytes, len(codecs.BOM_UTF8))
    can_read_whole = (col("_metadata.file_size") <= size_limit) & ~_is_compressed()
    small_files = binary_df.filter(can_read_whole).select(
        *file_cols, col("content").alias("raw_bytes")
    )
    large_file_sessions = _build_sessions_from_fragments(
        text_df.filter(~can_read_whole), file_cols, log_format
    )
    return split_sessions(small_files, log_format).unionByName(large_file_sessions)


def list_log_files(
    spark: SparkSession, path: str, log_format: LogFormat = DEFAULT_FORMAT
) -> DataFrame:
    """List `file_id, landed_at` for each file `read_session_logs` covers, without reading it.

    Spark scans skip empty files, so these come from the file listing and have a null `landed_at`.
    """
    binary_df = _scan(spark, path, "binaryFile")
    paths = spark.createDataFrame(
        [(uri,) for uri in binary_df.inputFiles()], "path string"
    )
    all_files = paths.withColumn(
        "file_id", _file_id(spark, path, log_format, col("path"))
    )
    _require_unique_ids(all_files)
    nonempty_files = binary_df.select(_file_columns(spark, path, log_format))
    return all_files.join(nonempty_files, "file_id", "left").select(
        "file_id", "landed_at"
    )


def stream_log_files(
    spark: SparkSession,
    path: str,
    files_per_batch: int = 100_000,
    log_format: LogFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Read a folder or glob as a stream of `log_files` rows, one per non-empty file.

    Files must appear atomically. Compressed files are decompressed. A file with 2 GB or more of
    content fails the stream; use `read_session_logs` for those. Future file names cannot be
    checked for collisions, so IDs are always derived from paths.
    """

    def read_stream(file_format: str, schema: str, **options: str | bool) -> DataFrame:
        reader = create_file_stream_reader(spark, schema, files_per_batch)
        return reader.load(
            path, format=file_format, recursiveFileLookup=True, **options
        )

    file_cols = _file_columns(spark, path, replace(log_format, ids_from_path=True))
    uncompressed_files = read_stream("binaryFile", _BINARY_FILE_SCHEMA).filter(
        ~_is_compressed()
    )
    compressed_glob = f"*.{{{','.join(_COMPRESSED_EXTENSIONS)}}}"
    decompressed_files = read_stream(
        "text", "value string", wholetext=True, pathGlobFilter=compressed_glob
    )
    return uncompressed_files.select(
        *file_cols, col("content").alias("raw_bytes")
    ).union(decompressed_files.select(*file_cols, col("value").cast("binary")))


def _scan(
    spark: SparkSession, path: str, file_format: str, **options: str
) -> DataFrame:
    # Spark looks up each glob match individually, by default with one task per file.
    # For a plain `folder/*`, a single directory listing finds the same files.
    path = re.sub(r"\A([^*?\[{]+)/\*\Z", r"\1", path)
    parallelism = max(spark.sparkContext.defaultParallelism, _MIN_LISTING_PARALLELISM)
    with scoped_settings(spark, {_LISTING_PARALLELISM_SETTING: str(parallelism)}):
        return spark.read.load(
            path, format=file_format, recursiveFileLookup=True, **options
        )


def _file_columns(
    spark: SparkSession, root: str, log_format: LogFormat
) -> list[Column]:
    path = col("_metadata.file_path")
    return [
        _file_id(spark, root, log_format, path).alias("file_id"),
        split_part(path, lit("/"), lit(-2)).alias("folder"),
        _landed_at().alias("landed_at"),
    ]


def _file_id(
    spark: SparkSession, root: str, log_format: LogFormat, uri: Column
) -> Column:
    """Derive a file's ID from its path relative to `root` (for a glob, its base folder)."""
    root_depth = Folder(spark, re.sub(r"[^/]*[*?\[{].*", "", root) or ".").depth()
    parts = split(regexp_replace(uri, r"\A[^:/]+:(//[^/]*)?/", ""), "/")
    relative_parts = F.slice(
        parts, least(lit(root_depth + 1), size(parts)), size(parts)
    )
    path_hash = xxhash64(array_join(relative_parts, "/"))
    numeric_id = element_at(parts, -1).try_cast("bigint")
    return path_hash if log_format.ids_from_path else coalesce(numeric_id, path_hash)


def _require_unique_ids(files: DataFrame) -> None:
    paths_by_id = files.groupBy("file_id").agg(
        F.min("path").alias("one"), F.max("path").alias("other")
    )
    if collision := paths_by_id.filter(col("one") != col("other")).first():
        raise DuplicateFileId(
            f"{collision.one} and {collision.other} both have the id {collision.file_id}; "
            "rename one, or take ids from the paths"
        )


def _landed_at() -> Column:
    return col("_metadata.file_modification_time").cast("timestamp_ntz")


def _is_compressed() -> Column:
    return col("_metadata.file_name").rlike(
        rf"\.({'|'.join(_COMPRESSED_EXTENSIONS)})\z"
    )


def _decode_columns(
    df: DataFrame, log_format: LogFormat, **columns: Column
) -> DataFrame:
    # Spark reads both settings at analysis time, not at execution time.
    with scoped_settings(df.sparkSession, _LEGACY_CHARSET_SETTINGS):
        return df.withColumns(
            {
                name: decode(raw_bytes, log_format.encoding)
                for name, raw_bytes in columns.items()
            }
        )


def _build_sessions_from_fragments(
    text_df: DataFrame, file_cols: list[Column], log_format: LogFormat
) -> DataFrame:
    """Build numbered sessions from the fragments the text source reads across input splits."""
    fragments = text_df.select(
        *file_cols,
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split"),
        when(~_is_compressed(), col("_metadata.file_size")).alias("file_bytes"),
        monotonically_increasing_id().alias("scan_order"),
        col("value").cast("binary").alias("raw"),
    )
    fragments = _decode_columns(fragments, log_format, text=col("raw"))
    sessions = with_running_aggregates(
        fragments,
        keys=["path"],
        chunk=col("split"),
        order=["scan_order"],
        session_seq=(F.sum, has_content(col("text")).cast("long")),
        piece_no=(F.sum, lit(1)),
    )
    if not log_format.skip_bom:
        text_with_bom = when(col("piece_no") == 1, concat("mark", "text"))
        bom_files = _find_files_with_bom(fragments, log_format)
        sessions = join_split(sessions, bom_files, ["path"], "left").withColumns(
            {
                "text": coalesce(text_with_bom, "text"),
                "session_seq": col("session_seq") + coalesce("extra_sessions", lit(0)),
            }
        )
    return sessions.filter(has_content(col("text"))).select(
        "file_id", "folder", "landed_at", col("session_seq").cast("int"), "text"
    )


def _find_files_with_bom(fragments: DataFrame, log_format: LogFormat) -> DataFrame:
    """Find files whose BOM the text source stripped, by comparing bytes read with file size."""
    marker_bytes = len(log_format.marker.encode(log_format.encoding))
    first_fragment = F.min(
        struct("split", "scan_order", has_content(col("text")).alias("filled"))
    )
    file_stats = fragments.groupBy("path", "file_bytes").agg(
        F.sum(length("raw") + marker_bytes).alias("read_bytes"),
        (~first_fragment["filled"]).cast("int").alias("extra_sessions"),
    )
    # The last fragment may or may not be followed by a marker.
    bom_files = file_stats.filter(
        ~(col("read_bytes") - col("file_bytes")).isin(0, marker_bytes)
    )
    return _decode_columns(
        bom_files.select("path", "extra_sessions"),
        log_format,
        mark=lit(codecs.BOM_UTF8),
    )
