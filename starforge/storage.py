"""File system utilities that work on any Hadoop-compatible storage used by Spark."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Location:
    """A path, resolved the way Spark's readers and writers resolve it."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._jvm = spark, spark._jvm
        hadoop_path = self._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()
        self.name = self.uri.rpartition("/")[2]

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def holds_data(self) -> bool:
        """Return whether this directory has any entries that Spark does not treat as hidden."""
        if not self.exists():
            return False
        children = self._fs.listStatus(self._path)
        return any(
            not child.getPath().getName().startswith(("_", ".")) for child in children
        )

    def children(self) -> Iterator["Location"]:
        """Yield this directory's immediate children, most recently modified first."""
        statuses = self._fs.listStatus(self._path) if self.exists() else []
        for status in sorted(
            statuses, key=lambda status: -status.getModificationTime()
        ):
            yield Location(self._spark, status.getPath().toString())

    def size(self) -> tuple[int, int]:
        """Return the number of files under this directory and their total size in bytes."""
        if not self.exists():
            return 0, 0
        summary = self._fs.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def move_to(self, destination: "Location") -> None:
        """Move this file or directory to `destination`, which must not already exist."""
        if destination.exists() or not self._fs.rename(self._path, destination._path):
            raise OSError(f"{self.uri} can't be moved to {destination.uri}")

    def create_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        """Read a small UTF-8 file, or return an empty string if it does not exist."""
        if not self.exists():
            return ""
        stream = self._fs.open(self._path)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()


class ManagedFolder(Location):
    """A newly created, uniquely named directory. The only `Location` that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, new_unique_path(parent, prefix))
        self.create_folder()

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


def new_unique_path(parent: str, prefix: str) -> str:
    """Return a unique path under `parent`."""
    return f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
