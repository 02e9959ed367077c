"""Run an arbitrary DataFrame query on each fixed interval of a file stream."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import KW_ONLY, dataclass, field
from datetime import UTC, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, to_timestamp_ntz, when

from platescore.operators.decoding import (
    BLANK,
    MALFORMED,
    decode_lines,
    fail_on_invalid,
)
from platescore.sources.tables import empty_table, read_partitioned
from platescore.streaming.feed import StreamSource
from platescore.streaming.windows import WindowJob, WindowSpec

_REVIEW_SCHEMA = "cuisine string, evaluation string, points bigint"
_MAX_CONCURRENT_QUERIES = 8


@dataclass
class IntervalQueryStream(WindowJob):
    """Apply ``query`` to each complete tumbling window of ``interval`` seconds, regardless of micro-batch boundaries.

    The query receives ``cuisine``, ``evaluation`` and ``points``, including null points. Its result is written to
    ``batches/batch_start=<time>``; empty intervals produce no partition. Since an arbitrary query cannot be
    computed incrementally, reviews are buffered in a table until their interval closes. Malformed lines are
    quarantined, or fail the job if ``strict`` is set.
    """

    interval: int
    query: Callable[[DataFrame], DataFrame]
    _: KW_ONLY
    strict: bool = False
    windows: WindowSpec = field(init=False)

    def __post_init__(self):
        self.windows = WindowSpec(self.interval)
        self.batches_dir = f"{self.result_dir}/batches"
        self._waiting = self._table("waiting", f"interval_end bigint, {_REVIEW_SCHEMA}")
        self._quarantine = self._table(
            "quarantine", "file_path string, arrived_at timestamp_ntz, raw_line string"
        )

    def plan(self, source: StreamSource) -> DataFrame:
        lines = decode_lines(source.lines(self.watched_dir)).where(
            col("status") != BLANK
        )
        is_malformed = col("status") == MALFORMED
        if self.strict:
            lines = fail_on_invalid(lines, when(is_malformed, MALFORMED))
        rejected = when(
            is_malformed, struct("file_path", "arrived_at", "raw_line")
        ).alias("refused")
        interval_end = self.windows.next_end(col("arrival")).alias("interval_end")
        records = lines.select(
            interval_end, "cuisine", "evaluation", "points", rejected
        )
        # Heartbeat rows trigger a micro-batch even when no new files arrive.
        return records.unionByName(source.ticks(), allowMissingColumns=True)

    def set_aside(self, rejected: DataFrame, batch_id: int) -> None:
        self._quarantine.append(rejected, batch_id)
        self._quarantine.compact()

    def publish(self, reviews: DataFrame, batch_id: int) -> None:
        """Buffer the batch's reviews, and run the query on every interval that closed since the previous batch."""
        is_open = col("interval_end") > self._clock_after(batch_id - 1)
        if not reviews.where(is_open).isEmpty():
            self._waiting.append(_sort_by_interval(reviews, is_open), batch_id)
            self._waiting.compact(lambda df: _sort_by_interval(df, is_open))
        ready_reviews = self._waiting.read().where(
            is_open & (col("interval_end") <= self._clock_after(batch_id))
        )

        @inheritable_thread_target(self.spark)
        def run_query(end: int) -> None:
            start = datetime.fromtimestamp(end - self.interval, UTC)
            result = self.query(
                ready_reviews.where(col("interval_end") == end).drop("interval_end")
            )
            result.write.mode("overwrite").parquet(
                f"{self.batches_dir}/batch_start={start:%Y-%m-%dT%H-%M-%S}"
            )

        with ThreadPoolExecutor(_MAX_CONCURRENT_QUERIES) as pool:
            list(
                pool.map(
                    run_query,
                    sorted(
                        end
                        for (end,) in ready_reviews.select("interval_end")
                        .distinct()
                        .collect()
                    ),
                )
            )

    def results(self) -> DataFrame:
        result_schema = (
            self.query(empty_table(self.spark, _REVIEW_SCHEMA))
            .schema.toNullable()
            .toDDL()
        )
        results = read_partitioned(
            self.spark,
            self.batches_dir,
            "parquet",
            f"batch_start string, {result_schema}",
        )
        return results.withColumn(
            "batch_start", to_timestamp_ntz("batch_start", lit("yyyy-MM-dd'T'HH-mm-ss"))
        )

    def quarantined(self) -> DataFrame:
        return self._quarantine.read()


def _sort_by_interval(reviews: DataFrame, is_open: Column) -> DataFrame:
    """Filter to open intervals and sort by interval, so each query can skip the other intervals' Parquet pages."""
    return reviews.where(is_open).sortWithinPartitions("interval_end")
