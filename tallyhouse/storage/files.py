"""File system operations that Spark's readers and writers do not provide."""

import time
import uuid
from collections.abc import Callable, Sequence
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._path(path)
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(root)
        self._prefix = f"{self._root.toString()}/"

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        return [self._relative(status) for status in self._matches(pattern)]

    def last(self, pattern: str) -> str | None:
        """Return the last relative path that matches a glob pattern, or None if none match."""
        statuses = self._matches(pattern)
        return self._relative(statuses[-1]) if statuses else None

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each matching file, keyed by relative path."""
        return {
            self._relative(status): status.getLen() for status in self._matches(pattern)
        }

    def holds(self, path: str) -> bool:
        """Return whether a file or folder exists at a relative path."""
        return self._files.exists(self._path(self._root, path))

    def move(self, src: str, dst: str) -> None:
        """Move a file or folder to a relative path, which must not already exist."""
        target = self._path(self._root, dst)
        self._files.mkdirs(target.getParent())
        if self.holds(dst) or not self._files.rename(
            self._path(self._root, src), target
        ):
            raise FileExistsError(target.toString())

    def remove(self, path: str) -> None:
        """Delete a file or folder recursively."""
        self._files.delete(self._path(self._root, path), True)

    def read_text(self, path: str) -> str:
        """Return the contents of a small UTF-8 file."""
        with closing(self._files.open(self._path(self._root, path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        staging_path = f"{path}.{uuid.uuid4().hex}.draft"
        with closing(
            self._files.create(self._path(self._root, staging_path), False)
        ) as stream:
            stream.write(text.encode())
        self.move(staging_path, path)

    def _matches(self, pattern: str) -> Sequence:
        return self._files.globStatus(self._path(self._root, pattern)) or []

    def _relative(self, status) -> str:
        return status.getPath().toString().removeprefix(self._prefix)


def write_and_replace(
    spark: SparkSession, path: str, write: Callable[[str], str | None]
) -> None:
    """Write a file or folder to a staging location, then move it to ``path`` once complete.

    ``write`` populates the staging folder and may return a glob pattern selecting a single file to
    publish. Existing output is not deleted but moved to a sibling ``_replaced`` folder, which
    readers skip.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    parent = parent or ("" if path.startswith("/") else ".")
    version = f"{name}-{time.time_ns()}"
    folder = Folder(spark, f"{parent}/")
    staging_path = f"_drafts/{version}"
    if pattern := write(f"{parent}/{staging_path}"):
        (staging_path,) = folder.glob(f"{staging_path}/{pattern}")
    if folder.holds(name):
        folder.move(name, f"_replaced/{version}")
    folder.move(staging_path, name)
