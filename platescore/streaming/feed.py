"""File stream sources and clocks for a streaming job run."""

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    greatest,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from platescore.functions.times import epoch_seconds, from_epoch_seconds
from platescore.sources.line_files import LINE_READ_OPTIONS, to_line_records
from platescore.sources.tables import SCHEMAS


@dataclass(frozen=True)
class WallClock:
    """Processing-time clock that uses each micro-batch's start as the current time and its rows' arrival time.

    The time is never earlier than ``since``, the previous run's final clock time in epoch seconds.
    """

    since: int

    def now(self) -> Column:
        return greatest(unix_seconds(current_timestamp()), lit(self.since))

    def arrival(self, recorded_time: Column) -> Column:
        return self.now()

    def reading(self) -> int:
        """Return a lower bound on the arrival times in later micro-batches."""
        return max(self.since, int(time.time()))


@dataclass(frozen=True)
class RecordedClock:
    """Clock that advances directly from ``since`` to ``until`` (epoch seconds) and uses recorded arrival times.

    Rows recorded before ``since``, e.g. from a file moved in with an old modification time, were not yet
    available at that time. Their arrival time is clamped to ``since`` so that they fall in an open window.
    """

    since: int
    until: int

    def now(self) -> Column:
        return lit(self.until)

    def arrival(self, recorded_time: Column) -> Column:
        return greatest(recorded_time, lit(self.since))

    def reading(self) -> int:
        return max(self.since, self.until)


@dataclass(frozen=True)
class StreamSource:
    """Open file streams and assign rows an ``arrival`` time in epoch seconds that is never behind the clock.

    A micro-batch reads up to ``max_files`` files per directory if set, and otherwise up to about ``max_bytes``.
    """

    spark: SparkSession
    clock: WallClock | RecordedClock
    max_bytes: int
    max_file_age_days: int
    max_files: int | None = None

    def lines(self, input_dir: str) -> DataFrame:
        """Stream raw lines from existing and new files in ``input_dir``."""
        lines = to_line_records(
            self._reader().options(**LINE_READ_OPTIONS).text(input_dir)
        )
        arrival = self.clock.arrival(col("arrival"))
        arrived_at = when(arrival == col("arrival"), col("arrived_at")).otherwise(
            from_epoch_seconds(arrival)
        )
        return lines.withColumns({"arrival": arrival, "arrived_at": arrived_at})

    def table(self, input_dir: str, table_name: str) -> DataFrame:
        """Stream Parquet files from ``input_dir`` using the schema of ``table_name``."""
        return self._reader().schema(SCHEMAS[table_name]).parquet(input_dir)

    def with_arrival(self, df: DataFrame) -> DataFrame:
        """Add an ``arrival`` column to typed rows, using ``arrived_at`` as the recorded time."""
        return df.withColumn(
            "arrival", self.clock.arrival(epoch_seconds(col("arrived_at")))
        )

    def ticks(self) -> DataFrame:
        """Emit one heartbeat row per micro-batch with the clock's ``time``. Only these rows advance the watermark."""
        heartbeat = (
            self.spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        return heartbeat.select(
            timestamp_seconds(self.clock.now()).alias("time")
        ).withWatermark("time", "0 seconds")

    def _reader(self) -> DataStreamReader:
        limit = (
            {"maxFilesPerTrigger": self.max_files}
            if self.max_files
            else {"maxBytesPerTrigger": self.max_bytes}
        )
        return self.spark.readStream.options(
            maxFileAge=f"{self.max_file_age_days}d", **limit
        )
