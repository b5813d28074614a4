"""Lightweight file operations using the Hadoop FileSystem that Spark resolves for a path."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._hadoop_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def depth(self) -> int:
        """Return the number of components in the folder's absolute path."""
        return self._files.makeQualified(self._path).depth()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._files.exists(self._entry(name))

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, src: str, dst: str) -> None:
        """Rename an entry. The destination must not already exist."""
        if self.has(dst) or not self._files.rename(self._entry(src), self._entry(dst)):
            raise FileExistsError(f"cannot rename {src} to {self._entry(dst)}")

    def _entry(self, name: str):
        return self._hadoop_path(self._path, name)


class TemporaryFolder(Folder):
    """A new, uniquely named folder in `parent`, deleted on application exit if it still exists."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)
        self.path: str = self._path.toString()

    def remove(self) -> None:
        """Delete the temporary folder and its contents."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
