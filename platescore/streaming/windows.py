"""Arrival-time windows finalized by a clock-driven watermark."""

import time
from abc import abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import KW_ONLY, dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from platescore.functions.times import from_epoch_seconds
from platescore.operators.summary import filter_scorable, score_aggregates
from platescore.sources.scratch import cached
from platescore.streaming.feed import StreamSource
from platescore.streaming.job import StreamJob

# RocksDB keeps state on disk, so it can exceed executor memory.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class WindowSpec:
    """A window of ``width`` intervals that advances by ``slide`` intervals, each ``interval`` seconds long.

    Windows end at ``origin`` (epoch seconds) plus a multiple of the slide. They overlap if the slide is shorter
    than the width and leave gaps if it is longer. When both are 1, each interval is a tumbling window.
    """

    interval: int
    width: int = 1
    slide: int = 1
    origin: int = 0

    def __post_init__(self):
        for name in ("interval", "width", "slide"):
            value = getattr(self, name)
            if type(value) is not int or value < 1:
                raise ValueError(
                    f"The {name} must be a positive whole number, not {value!r}."
                )

    @property
    def width_seconds(self) -> int:
        return self.width * self.interval

    @property
    def slide_seconds(self) -> int:
        return self.slide * self.interval

    @property
    def span_seconds(self) -> int:
        """The window width plus any preceding gap."""
        return max(self.width_seconds, self.slide_seconds)

    def next_end(self, arrival: Column) -> Column:
        """Return the first window end after ``arrival``, both in epoch seconds."""
        return (
            arrival
            - pmod(arrival - self.origin, lit(self.slide_seconds))
            + self.slide_seconds
        )


THREE_SECOND_BATCHES = WindowSpec(interval=3)
FORTY_SECOND_WINDOWS = WindowSpec(interval=10, width=4, slide=4)


def aggregate_windows(
    df: DataFrame,
    source: StreamSource,
    window_spec: WindowSpec,
    keys: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate a stream by window and ``keys``, adding ``row_count``.

    In append mode, each window is emitted once, in full, when the source's clock passes its end, and its state
    is then evicted. Clock ticks enter the aggregation as rows of nulls, which ``aggregates`` must ignore.
    """
    width = window_spec.width_seconds
    slide = window_spec.slide_seconds
    span = window_spec.span_seconds
    # Spark does not support gaps between windows, so use slide-length windows and drop the rows in the gaps.
    if width < slide:
        df = df.where(col("arrival") >= window_spec.next_end(col("arrival")) - width)
    window = F.window(
        "time",
        f"{span} seconds",
        f"{slide} seconds",
        f"{(window_spec.origin - span) % slide} seconds",
    )
    end = unix_seconds("window.end")
    return (
        source.ticks()
        .unionByName(
            df.withColumn("time", timestamp_seconds("arrival")),
            allowMissingColumns=True,
        )
        .groupBy(window, *keys)
        .agg(count("arrival").alias("row_count"), *aggregates)
        .where(col("row_count") > 0)
        .select(
            from_epoch_seconds(end - width).alias("window_start"),
            from_epoch_seconds(end).alias("window_end"),
            "*",
        )
        .drop("window")
    )


def summarize_windows(
    reviews: DataFrame, source: StreamSource, window_spec: WindowSpec, *keys: str
) -> DataFrame:
    """Compute the totals of a stream's scorable reviews by window and ``keys``."""
    totals = aggregate_windows(
        filter_scorable(reviews), source, window_spec, keys, score_aggregates()
    )
    return totals.withColumnRenamed("row_count", "total_reviews")


@dataclass
class WindowJob(StreamJob):
    """Base class for jobs that process finalized windows. The default plan aggregates typed reviews by cuisine."""

    _: KW_ONLY
    windows: WindowSpec = FORTY_SECOND_WINDOWS

    keeps_time = True

    def plan(self, source: StreamSource) -> DataFrame:
        return summarize_windows(
            source.with_arrival(self._reviews(source)), source, self.windows, "cuisine"
        )

    @abstractmethod
    def publish(self, totals: DataFrame, batch_id: int) -> None:
        """Write the results of one or more windows, all later than those of previous batches."""

    def set_aside(self, rejected_df: DataFrame, batch_id: int) -> None:
        """Quarantine rejected rows, which bypass the plan's aggregation in the ``refused`` struct column."""

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_rejected = (
            col("refused").isNotNull() if "refused" in batch_df.columns else lit(False)
        )
        with cached(batch_df) as cached_df:
            # Every partition must commit its state. A count evaluates them all; an emptiness check may not.
            rejected_count, totals_count = cached_df.select(
                count_if(is_rejected), count_if(~is_rejected)
            ).first()
            if rejected_count:
                self.set_aside(
                    cached_df.where(is_rejected).select("refused.*"), batch_id
                )
            if totals_count:
                self.publish(cached_df.where(~is_rejected).drop("refused"), batch_id)

    def drain(self) -> None:
        """Wait for a running job to ingest pending files and publish their windows, then stop it.

        Files that arrive later or exceed the ``max_files`` limit are left for the next run.
        """
        if query := self.running():
            drain_start = time.time()
            # A batch replayed after a restart has a new start time but keeps its original files and clock tick.
            ingest_progress = _await_progress(
                query,
                lambda progress: _to_epoch_seconds(progress.timestamp) >= drain_start
                and _get_batch_clock_time(progress) >= int(drain_start),
            )
            target_watermark = (
                _get_batch_clock_time(ingest_progress) + self.windows.span_seconds
            )
            _await_progress(
                query,
                lambda progress: _to_epoch_seconds(progress.eventTime["watermark"])
                >= target_watermark,
            )
            query.stop()

    def _settings(self) -> dict[str, str]:
        # Every micro-batch commits every state partition, and the first batch fixes the partition count.
        # Match it to the core count only in local mode, since a cluster may scale from a few cores to thousands.
        context = self.spark.sparkContext
        is_local = context.master.startswith("local")
        partition_settings = (
            {"spark.sql.shuffle.partitions": str(context.defaultParallelism)}
            if is_local
            else {}
        )
        return super()._settings() | _STATE_STORE_SETTINGS | partition_settings


def _to_epoch_seconds(iso_time: str) -> float:
    return datetime.fromisoformat(iso_time).timestamp()


def _get_batch_clock_time(progress: StreamingQueryProgress) -> float:
    return _to_epoch_seconds(
        progress.eventTime.get("max", progress.eventTime["watermark"])
    )


def _await_progress(
    query: StreamingQuery, predicate: Callable[[StreamingQueryProgress], bool]
) -> StreamingQueryProgress:
    while not query.awaitTermination(0.05):
        if (progress := query.lastProgress) and predicate(progress):
            return progress
    raise RuntimeError(f"{query.name} was stopped before its last window closed.")
