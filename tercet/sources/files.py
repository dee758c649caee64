"""Directory listing and small text file I/O on any Hadoop-compatible file system."""

import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileStats(NamedTuple):
    """File count and total size in bytes."""

    files: int
    bytes: int


class Folder:
    """A folder on local disk, HDFS or an object store. ``name`` arguments are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(path)
        self._fs = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, name: str) -> bool:
        """Return whether the file or subfolder exists."""
        return self._fs.exists(self._at(name))

    def children(self, name: str = ".") -> list[str]:
        """Return the sorted names of a subfolder's direct children, or an empty list if it doesn't exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )

    def files(self, name: str) -> dict[str, int]:
        """Map relative path to size in bytes, for one file or the non-hidden files directly inside a subfolder."""
        if (path_status := self._fs.getFileStatus(self._at(name))).isFile():
            return {name: path_status.getLen()}
        sizes = {
            status.getPath().getName(): status.getLen()
            for status in self._fs.listStatus(self._at(name))
        }
        return {
            f"{name}/{child}": size
            for child, size in sizes.items()
            if not child.startswith(("_", "."))
        }

    def size(self, name: str) -> FileStats:
        """Return the recursive file count and total size of a subfolder."""
        summary = self._fs.getContentSummary(self._at(name))
        return FileStats(summary.getFileCount(), summary.getLength())

    def remove(self, name: str) -> None:
        """Recursively delete a file or subfolder. Callers should only delete paths they wrote."""
        self._fs.delete(self._at(name), True)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a text file, or raise ``FileExistsError`` if it already exists."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._at(name)):
            raise FileExistsError(f"another writer published {self._at(name)} first")

    def _at(self, name: str):
        return self._hadoop_path(self._root, name)
