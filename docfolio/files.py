"""File utilities for any file system accessible from the Spark session."""

import uuid

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory on a Hadoop file system. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _locate(self, name: str):
        return self._hadoop_path(self / name)

    def qualified(self, name: str = ".") -> str:
        """Return the fully qualified URI, which is the same however the directory path was specified."""
        return self._fs.makeQualified(self._locate(name)).toString()

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._locate(name))

    def is_folder(self, name: str) -> bool:
        return self._fs.getFileStatus(self._locate(name)).isDirectory()

    def names(self, name: str = ".") -> list[str]:
        """List a directory's entries in sorted order, excluding those that Spark treats as hidden."""
        entries = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._locate(name))
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern such as ``*/load-*``."""
        depth = pattern.count("/") + 1
        statuses = self._fs.globStatus(self._locate(pattern)) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def size(self, name: str) -> int:
        """Return the total size in bytes of a file or directory tree."""
        return self._fs.getContentSummary(self._locate(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by renaming a temp file. Raises ``FileExistsError`` if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._locate(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(
            self._locate(temp_name), self._locate(name)
        ):
            raise FileExistsError(self / name)
