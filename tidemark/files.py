"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


class Folder:
    """A local, HDFS or object-store folder. Relative paths are resolved against it."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._path(str(location))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(root)
        self.uri = self._root.toString()

    def resolve(self, path: str) -> str:
        return path if path.startswith("/") or ":/" in path else f"{self.uri}/{path}"

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(self.resolve(path)))

    def make(self, path: str) -> None:
        self._fs.mkdirs(self._path(self.resolve(path)))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted full paths of the entries that match a glob pattern."""
        return [entry.getPath().toString() for entry in self._matches(pattern)]

    def decode(self, file_uri: str) -> str:
        """Convert a percent-encoded file URI reported by Spark to a full path."""
        return self._path(unquote(file_uri)).toString()

    def summary(self, path: str) -> str:
        """Describe a file or folder by its path, file count and total size."""
        content = self._path(self.resolve(path))
        content = content.getFileSystem(self._fs.getConf()).getContentSummary(content)
        return f"{path} ({content.getFileCount()} files, {content.getLength()} bytes)"

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(self.resolve(path)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        target_path = self._path(self.resolve(path))
        temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(target_path.toString())

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._path(self.resolve(pattern))) or []
