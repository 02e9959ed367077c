"""A Parquet table with exactly-once writes, keyed by batch ID."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from platescore.sources.files import Folder, ManagedFolder
from platescore.sources.tables import empty_table

_DELTA_KIND = "added"
_MERGED_KIND = "merged"
_SNAPSHOT_KIND = "whole"
_COMMIT_MARKER = "_committed"


class _CommittedPart(NamedTuple):
    """A committed data directory. Parts sort by batch ID, then by how much history they cover.

    The ``kind`` of a compacted part also encodes its compaction level and the first batch ID it covers.
    """

    batch_id: int
    kind: str
    name: str

    @property
    def level(self) -> int:
        return int(self.kind.split(".")[1]) if self.kind.startswith(_MERGED_KIND) else 0

    @property
    def first_batch_id(self) -> int:
        if self.kind.startswith(_MERGED_KIND):
            return int(self.kind.split(".")[2])
        return self.batch_id if self.kind == _DELTA_KIND else -(2**63)


class BatchTable:
    """A table in which each batch writes a new directory that becomes visible once it has a commit marker.

    An interrupted write leaves the previous version readable, and replaying a batch after a restart
    is a no-op. Requires a single writer at a time and increasing batch IDs.
    """

    MAX_PARTS = 16

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._root = Folder(spark, path)
        self._empty = empty_table(spark, schema)
        self._written: dict[_CommittedPart, ManagedFolder] = {}

    def next_batch_id(self) -> int:
        return max((part.batch_id + 1 for part in self._parts()), default=0)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current version, or the one preceding batch ``before``, which must be the latest or a new batch."""
        return self._read(self._in_use(before))

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append the batch and return its committed rows."""
        return self._read(
            self._parts(batch_id, _DELTA_KIND)
            or [self._write(df, batch_id, _DELTA_KIND)]
        )

    def replace(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from it, and return the committed rows.

        The previous version is retained for readers and replayed batches. Older versions are deleted if this
        writer created them.
        """
        if committed_parts := self._parts(batch_id, _SNAPSHOT_KIND):
            return self._read(committed_parts)
        snapshot = self._write(df, batch_id, _SNAPSHOT_KIND)
        self._remove_outdated(batch_id)
        return self._read([snapshot])

    def compact(
        self, merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Compact the latest parts with ``merge_fn`` once a level exceeds ``MAX_PARTS``. Older parts are unchanged.

        Both the part count and write amplification grow logarithmically with the number of batches.
        """
        while (
            len(latest_parts := self._in_use()[-self.MAX_PARTS - 1 :]) > self.MAX_PARTS
        ):
            first, last = latest_parts[0], latest_parts[-1]
            if first.level > last.level:
                return
            kind = f"{_MERGED_KIND}.{last.level + 1:02}.{first.first_batch_id}"
            self._write(merge_fn(self._read(latest_parts)), last.batch_id, kind)
            self._remove_outdated(last.batch_id)

    def _in_use(self, before: int | None = None) -> list[_CommittedPart]:
        """Return the parts not superseded by a later snapshot or compaction."""
        active_parts: list[_CommittedPart] = []
        for part in reversed(self._parts()):
            if before is None or part.batch_id < before:
                active_parts.append(part)
                before = part.first_batch_id
        return active_parts[::-1]

    def _remove_outdated(self, batch_id: int) -> None:
        for part in self._written.keys() - self._in_use(before=batch_id):
            if part.batch_id < batch_id:
                self._written.pop(part).remove()

    def _store(self, df: DataFrame, path: str) -> None:
        df.write.mode("append").parquet(path)

    def _parts(
        self, batch_id: int | str = "*", kind: str = "*"
    ) -> list[_CommittedPart]:
        names = self._root.marked_folders(f"{batch_id}_{kind}_*", _COMMIT_MARKER)
        return sorted(
            _CommittedPart(int(name.split("_")[0]), name.split("_")[1], name)
            for name in names
        )

    def _read(self, parts: Sequence[_CommittedPart]) -> DataFrame:
        paths = [f"{self._root.path}/{part.name}" for part in parts]
        return (
            self._spark.read.schema(self._empty.schema).parquet(*paths)
            if paths
            else self._empty
        )

    def _write(self, df: DataFrame, batch_id: int, kind: str) -> _CommittedPart:
        if any(part.batch_id >= batch_id for part in self._parts(kind=_SNAPSHOT_KIND)):
            raise ValueError(
                f"Batch {batch_id} is older than the table in {self._root.path}."
            )
        folder = ManagedFolder(self._spark, self._root.path, f"{batch_id}_{kind}_")
        self._store(df.select(*self._empty.columns), folder.path)
        folder.add_marker(_COMMIT_MARKER)
        part = _CommittedPart(batch_id, kind, folder.name)
        self._written[part] = folder
        return part
