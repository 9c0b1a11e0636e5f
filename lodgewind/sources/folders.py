"""Manage small metadata files on the file system that Spark writes data to."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Existing files are never overwritten."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._fs = self._child(".").getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.holds("."):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._child("."))
        )

    def holds_only(self, pattern: str) -> bool:
        """Return True if the path does not exist or every directory entry matches the glob pattern."""
        if not self.holds("."):
            return True
        matches = self._fs.globStatus(self._child(pattern)) or []
        return len(matches) == len(self._fs.listStatus(self._child(".")))

    def parents_of(self, pattern: str) -> list[list[str]]:
        """Return the relative parent path components of each file matching the glob pattern."""
        matches = self._fs.globStatus(self._child(pattern)) or []
        depth = pattern.count("/")
        return sorted(
            entry.getPath().toString().split("/")[-depth - 1 : -1] for entry in matches
        )

    def holds(self, name: str) -> bool:
        """Return whether a file or directory exists at the given relative path."""
        return self._fs.exists(self._child(name))

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._child("."))

    def discard_at_exit(self) -> None:
        """Delete the directory on exit. Use only for scratch directories the application created."""
        self._fs.deleteOnExit(self._child("."))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 text file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a new text file atomically by writing a temporary file and renaming it."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if self.holds(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def _child(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self.path, name)
