"""Streaming job lifecycle: start, catch up and stop."""

import hashlib
import time
import uuid
from abc import ABC, abstractmethod
from dataclasses import KW_ONLY, dataclass, fields
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from platescore.session import SKEW_JOIN_SETTINGS, default_settings
from platescore.sources.batch_table import BatchTable
from platescore.sources.files import Folder, validate_no_path_overlap
from platescore.sources.keyed_table import KeyedTable
from platescore.sources.scratch import scratch_scope
from platescore.streaming.feed import StreamSource, RecordedClock, WallClock

# Later than any valid timestamp. Catch up to this time to close every window of a finished stream.
MAX_EPOCH_SECONDS = 300_000_000_000

# Mounted file systems support atomic renames, and Hadoop already maintains checksums on them.
_MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


@dataclass
class StreamJob(ABC):
    """Base class for checkpointed streaming jobs that read from ``watched_dir`` and write under ``result_dir``.

    Run it continuously with :meth:`start`, or on a schedule with :meth:`catch_up`. Both resume from the
    checkpoint. The output is tied to its checkpoint: a new checkpoint requires a new ``result_dir``,
    as does changing any keyword-only setting that is not in ``adjustable``.

    A micro-batch reads up to about ``max_batch_bytes`` from each watched directory. Files more than
    ``max_file_age_days`` older than the newest file are ignored and no longer tracked. Lower it to limit the
    memory used for tracking file names, but only if no file can arrive that late.
    """

    spark: SparkSession
    watched_dir: str
    checkpoint_dir: str
    result_dir: str
    _: KW_ONLY
    max_batch_bytes: int = 32 << 30
    max_file_age_days: int = 36_500

    # Settings that can change between runs because no stored state depends on them.
    adjustable: ClassVar[frozenset[str]] = frozenset(
        [
            "max_batch_bytes",
            "max_file_age_days",
            "max_negative_share",
            "strict",
            "quarantine_dir",
        ]
    )
    # Whether the job closes windows by clock time, so later rows must not be assigned to them.
    keeps_time: ClassVar[bool] = False
    # Columns to select when reading typed reviews.
    review_columns: ClassVar[tuple[str, ...]] = (
        "arrived_at",
        "cuisine",
        "evaluation",
        "points",
    )

    def prepare(self) -> None:
        """Initialize the state needed by the first batch. Called before every run, so it must be idempotent."""

    @abstractmethod
    def plan(self, source: StreamSource) -> DataFrame:
        """Build the job's streaming DataFrame."""

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. The same batch is retried after a failure."""

    @abstractmethod
    def results(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self, poll_seconds: float = 1, max_files: int | None = None
    ) -> StreamingQuery:
        """Run on processing time until stopped. A file's arrival time is when the job first sees it.

        If the job is already running in this session, return the active query.
        """
        trigger_interval = f"{int(poll_seconds * 1000)} milliseconds"
        return self.running() or self._start(
            WallClock(self._clock()), max_files, processingTime=trigger_interval
        )

    def catch_up(self, until: int | None = None, max_files: int | None = None) -> None:
        """Process all available files using their recorded arrival times, then stop.

        The clock advances to ``until`` (epoch seconds, defaults to now). Windows that end by then are
        published, and the rest stay open in the checkpoint. ``max_files`` limits the files per micro-batch.
        """
        if self.running():
            raise RuntimeError(
                f"The job with the checkpoint {self.checkpoint_dir} is running; stop it first."
            )
        start_time = self._clock()
        target_time = int(time.time()) if until is None else until
        # If the backlog may span multiple micro-batches, process it before advancing the clock.
        drain_first = self.keeps_time and (
            max_files or self._was_interrupted() or self._exceeds_one_batch()
        )
        for end_time in [start_time, target_time] if drain_first else [target_time]:
            query = self._start(
                RecordedClock(start_time, end_time), max_files, availableNow=True
            )
            try:
                query.awaitTermination()
            finally:
                query.stop()

    def running(self) -> StreamingQuery | None:
        return next(
            (
                query
                for query in self.spark.streams.active
                if query.name == self._name()
            ),
            None,
        )

    def stop(self) -> None:
        """Stop the job if it is running. An interrupted micro-batch is retried on the next run."""
        if query := self.running():
            query.stop()

    def _reviews(self, source: StreamSource) -> DataFrame:
        return source.table(self.watched_dir, "reviews").select(*self.review_columns)

    def _table(self, name: str, schema: str) -> BatchTable:
        return BatchTable(self.spark, f"{self.result_dir}/{name}", schema)

    def _history(self, name: str, schema: str, *keys: str) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.result_dir}/{name}", schema, keys)

    def _watched_dirs(self) -> list[str]:
        return [self.watched_dir]

    def _exceeds_one_batch(self) -> bool:
        return any(
            Folder(self.spark, path).size() > self.max_batch_bytes
            for path in self._watched_dirs()
        )

    def _output_dirs(self) -> list[str]:
        return [self.result_dir]

    def _name(self) -> str:
        checkpoint_hash = hashlib.sha256(
            self.checkpoint_dir.rstrip("/").encode()
        ).hexdigest()
        return f"{type(self).__name__}_{checkpoint_hash[:16]}"

    def _settings(self) -> dict[str, str]:
        """Return the stream's default Spark settings. Values set on the session take precedence."""
        checkpoint_conf = (
            _MOUNTED_CHECKPOINT_SETTINGS
            if Folder(self.spark, self.checkpoint_dir).is_mounted()
            else {}
        )
        return (
            SKEW_JOIN_SETTINGS
            | checkpoint_conf
            | Folder(self.spark, self.watched_dir).listing_settings()
        )

    def _start(
        self, clock: WallClock | RecordedClock, max_files: int | None, **trigger
    ) -> StreamingQuery:
        validate_no_path_overlap(
            self.spark, self.watched_dir, self.checkpoint_dir, *self._output_dirs()
        )
        self._require_same_settings()
        for output_dir in self._output_dirs():
            self._pair_with_checkpoint(output_dir)
        self.prepare()
        with default_settings(self.spark, self._settings()):
            return (
                self.plan(
                    StreamSource(
                        self.spark,
                        clock,
                        self.max_batch_bytes,
                        self.max_file_age_days,
                        max_files,
                    )
                )
                .writeStream.queryName(self._name())
                .outputMode("append")
                .option("checkpointLocation", self.checkpoint_dir)
                .foreachBatch(partial(self._on_batch, clock))
                .trigger(**trigger)
                .start()
            )

    def _pair_with_checkpoint(self, output_dir: str) -> None:
        """Link ``output_dir`` to the checkpoint with a job ID marker, and fail on a mismatch.

        A new checkpoint restarts batch IDs at 0, which existing output tables would treat as retries.
        """
        checkpoint_markers = Folder(self.spark, f"{self.checkpoint_dir}/_job")
        output_markers = Folder(self.spark, f"{output_dir}/_job")
        if not checkpoint_markers.names():
            checkpoint_markers.add_marker(uuid.uuid4().hex)
        (job_id,) = checkpoint_markers.names()
        if not output_markers.names() and self._latest_in_log("offsets") is None:
            output_markers.add_marker(job_id)
        if not output_markers.has_marker(job_id):
            raise ValueError(
                f"{self.checkpoint_dir} and {output_dir} do not belong together; renew both."
            )

    def _require_same_settings(self) -> None:
        """Validate settings against the checkpoint, as state built with other windows or rules cannot be reused."""
        names = sorted(
            field.name
            for field in fields(self)
            if field.kw_only and field.name not in self.adjustable
        )
        settings = ", ".join(f"{name}={getattr(self, name)!r}" for name in names)
        checkpoint = Folder(self.spark, self.checkpoint_dir)
        if self._latest_in_log("offsets") is None:
            checkpoint.write_bytes("_settings", settings.encode())
        elif (saved_settings := checkpoint.read_text("_settings")) != settings:
            raise ValueError(
                f"{self.checkpoint_dir} was made with other settings: {saved_settings}."
            )

    def _on_batch(
        self, clock: WallClock | RecordedClock, batch: DataFrame, batch_id: int
    ) -> None:
        if self.keeps_time:
            # Alternate between two clock files so the last committed batch's file is never overwritten.
            Folder(self.spark, self.checkpoint_dir).write_bytes(
                f"_clock_{batch_id % 2}", b"%d" % clock.reading()
            )
        # Spark disables adaptive query execution for stateful streams. Restore it for the downstream joins.
        conf = batch.sparkSession.conf
        stream_aqe_setting = conf.get(_AQE_ENABLED_KEY)
        conf.set(_AQE_ENABLED_KEY, self.spark.conf.get(_AQE_ENABLED_KEY))
        try:
            with scratch_scope():
                self.write_batch(batch, batch_id)
        finally:
            conf.set(_AQE_ENABLED_KEY, stream_aqe_setting)

    def _latest_in_log(self, log_name: str) -> int | None:
        names = Folder(self.spark, f"{self.checkpoint_dir}/{log_name}").names()
        return max((int(name) for name in names if name.isdigit()), default=None)

    def _was_interrupted(self) -> bool:
        return self._latest_in_log("offsets") != self._latest_in_log("commits")

    def _clock(self) -> int:
        """Return the clock time saved by the last committed batch, or 0 if there is none."""
        last_batch_id = self._latest_in_log("commits")
        return (
            self._clock_after(last_batch_id)
            if self.keeps_time and last_batch_id is not None
            else 0
        )

    def _clock_after(self, batch_id: int) -> int:
        """Return the clock time after ``batch_id``, which must be the current or previous batch."""
        return (
            int(
                Folder(self.spark, self.checkpoint_dir).read_text(
                    f"_clock_{batch_id % 2}"
                )
            )
            if batch_id >= 0
            else 0
        )
