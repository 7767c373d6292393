"""Helpers for small marker files on any file system Spark writes to (HDFS, object store, local)."""

import uuid

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed via the session's Hadoop configuration. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._new_path(path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._new_path(self._root, name)

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and host, for non-Hadoop clients."""
        return self._fs.makeQualified(self._root).toUri().toASCIIString().rstrip("/")

    def has(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def names(self, subdir: str = ".") -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        entries = self._fs.listStatus(self._path(subdir)) if self.has(subdir) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def has_data(self, subdir: str) -> bool:
        """Return whether a subdirectory has any non-hidden entries for Spark to read."""
        return bool(self._fs.globStatus(self._path(f"{subdir}/[^_.]*")))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._fs.getContentSummary(self._path(name)).getLength()

    def create(self, name: str, content: str = "") -> None:
        """Write a new file, failing if it already exists."""
        stream = self._fs.create(self._path(name), False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()

    def create_whole(self, name: str, content: str) -> None:
        """Like ``create``, but atomic: readers never see a partially written file."""
        temp_name = f"{name}.{uuid.uuid4().hex}"
        self.create(temp_name, content)
        if self.has(name) or not self._fs.rename(
            self._path(temp_name), self._path(name)
        ):
            raise FileExistsError(name)

    def text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_temporary(self, name: str) -> None:
        """Create a new subdirectory that is deleted when the application exits."""
        if self.has(name):
            raise FileExistsError(name)
        self._fs.mkdirs(self._path(name))
        self._fs.deleteOnExit(self._path(name))
