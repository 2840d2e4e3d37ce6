"""File operations through the Hadoop FileSystem API, supporting any path that Spark can read."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid4().hex[:16]}"


def uri_to_path(uri: str) -> str:
    """Convert a file URI reported by Spark to the path format used by `Files`."""
    return unquote(uri).replace(":///", ":/", 1)


class Files:
    """Handles directory operations and small text files. Table data goes through Spark's readers and writers."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._made: set[str] = set()

    def _resolve(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def absolute(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def data_file_sizes(self, path: str) -> list[int]:
        """Return the size of a file, or of each file in a folder, excluding markers such as _SUCCESS."""
        fs, hadoop_path = self._resolve(path)
        return [
            status.getLen()
            for status in fs.listStatus(hadoop_path)
            if status.getPath().getName()[0] not in "_."
        ]

    def glob(self, pattern: str) -> list[str]:
        fs, hadoop_path = self._resolve(pattern)
        return [
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        ]

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write `text` to a new file, failing if the file already exists."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_if_free(self, source: str, target: str) -> bool:
        """Rename `source` to `target`. Return False without making changes if `target` already exists."""
        fs, hadoop_path = self._resolve(target)
        if fs.exists(hadoop_path):
            return False
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"could not rename {source} to {target}")
        return True

    def note_made(self, path: str) -> None:
        """Track a file or folder as created by this run."""
        self._made.add(self.absolute(path))

    def remove_if_own(self, path: str) -> bool:
        """Delete a file only if this run created it or one of its parent folders."""
        path = self.absolute(path)
        if self._made.isdisjoint(accumulate(path.split("/"), "{}/{}".format)):
            return False
        fs, hadoop_path = self._resolve(path)
        return fs.delete(hadoop_path, False)

    def temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a temporary folder under `parent`. Only that folder is deleted when the application exits."""
        fs, hadoop_path = self._resolve(f"{parent}/{unique_name(prefix)}")
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return hadoop_path.toString()

    @contextmanager
    def work_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a temporary folder under `parent`. Only that folder is deleted when the `with` block exits."""
        fs, hadoop_path = self._resolve(f"{parent}/{unique_name(prefix)}")
        fs.mkdirs(hadoop_path)
        try:
            yield hadoop_path.toString()
        finally:
            fs.delete(hadoop_path, True)
