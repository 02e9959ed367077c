"""Hadoop FileSystem helpers for any storage Spark can read: local, HDFS or an object store."""

import time
import uuid
from itertools import combinations

from pyspark.sql import SparkSession


class Folder:
    """A handle to a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._new_path(path)
        self._file_system = self._location.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def is_mounted(self) -> bool:
        """Return whether the path uses the ``file:`` scheme (a local disk or a network mount)."""
        return self._file_system.getScheme() == "file"

    def listing_settings(self) -> dict[str, str]:
        """Return file listing settings. Mounted paths are faster to list on the driver than with a Spark job."""
        return (
            {"spark.sql.sources.parallelPartitionDiscovery.threshold": "1024"}
            if self.is_mounted()
            else {}
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def create(self) -> None:
        self._file_system.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._location)
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files under the path, which may be a glob pattern."""
        matches = self._file_system.globStatus(self._location) or []
        return sum(
            self._file_system.getContentSummary(match.getPath()).getLength()
            for match in matches
        )

    def date_in_order(self, names: list[str]) -> None:
        """Set increasing modification times on the files, ending at the current time."""
        for mtime_ms, name in enumerate(names, int(time.time() * 1000) - len(names)):
            self._file_system.setTimes(
                self._new_path(self._location, name), mtime_ms, -1
            )

    def marked_folders(self, pattern: str, marker: str) -> list[str]:
        """Return the names of subdirectories that match the glob pattern and contain the marker file."""
        marker_statuses = (
            self._file_system.globStatus(
                self._new_path(self._location, f"{pattern}/{marker}")
            )
            or []
        )
        return [status.getPath().getParent().getName() for status in marker_statuses]

    def overlaps(self, other: "Folder") -> bool:
        """Return whether the two directories are the same or one contains the other."""
        self_path = self._full_path()
        other_path = other._full_path()
        return self_path.startswith(other_path) or other_path.startswith(self_path)

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._file_system.open(self._new_path(self._location, name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write ``content`` to a small file."""
        stream = self._file_system.create(self._new_path(self._location, name))
        try:
            stream.write(content)
        finally:
            stream.close()

    def add_marker(self, name: str) -> None:
        """Create an empty marker file. Only its name matters, so it cannot be partially written."""
        self._file_system.create(self._new_path(self._location, name)).close()

    def has_marker(self, name: str) -> bool:
        return self._file_system.exists(self._new_path(self._location, name))

    def _full_path(self) -> str:
        return (
            self._file_system.makeQualified(self._location).toString().rstrip("/") + "/"
        )


def validate_no_path_overlap(spark: SparkSession, *paths: str) -> None:
    """Raise ``ValueError`` if any paths overlap, since a job would overwrite its input or read its own output."""
    for first, second in combinations([Folder(spark, path) for path in paths], 2):
        if first.overlaps(second):
            raise ValueError(
                f"The folders {first.path} and {second.path} must not overlap."
            )


class ManagedFolder(Folder):
    """A randomly named directory created on initialization. This is the only kind the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = prefix + uuid.uuid4().hex
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")
        self.create()

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)

    def remove_on_exit(self) -> None:
        self._file_system.deleteOnExit(self._location)
