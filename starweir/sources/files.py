"""Hadoop FileSystem helpers for file operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid
from bisect import bisect_left

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store. File names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._fs = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same folder on every node."""
        return self._fs.makeQualified(self._root).toUri().toString()

    def contains(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """List the names that match a glob pattern, in ascending order."""
        return [
            status.getPath().getName()
            for status in self._fs.globStatus(self._child(pattern)) or []
        ]

    def first_free_number(self, name_format: str, start: int) -> int:
        """Return the first unused sequence number from `start`, assuming the numbering has no gaps.

        Uses exponential search with existence checks to avoid listing the folder.
        """

        def is_unused(number: int) -> bool:
            return not self.contains(name_format.format(number))

        stride = 1
        while not is_unused(start + stride - 1):
            start, stride = start + stride, 2 * stride
        return start + bisect_left(
            range(start, start + stride - 1), True, key=is_unused
        )

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically by renaming a temp file. Raises `FileExistsError` if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder. Raises `FileExistsError` if the destination already exists."""
        if self.contains(new_name):
            raise FileExistsError(self / new_name)
        if not self._fs.rename(self._child(name), self._child(new_name)):
            raise OSError(f"Could not rename {self / name} to {self / new_name}")

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)


class TempFolder(Folder):
    """A randomly named temporary folder created under `parent`. It is the only kind of folder a run deletes.

    It is deleted when the application exits, unless it is removed earlier.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._root)
        self._fs.deleteOnExit(self._root)

    def remove(self) -> None:
        self._fs.delete(self._root, True)
        self._fs.cancelDeleteOnExit(self._root)
