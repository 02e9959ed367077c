"""Run an arbitrary DataFrame query on each micro-batch of a file stream."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from platescore.sources.line_files import LINE_SCHEMA
from platescore.sources.tables import empty_table
from platescore.streaming.feed import StreamSource
from platescore.streaming.job import StreamJob


@dataclass
class MicroBatchQueryJob(StreamJob):
    """Apply ``query`` to each micro-batch's raw lines independently, and append the result with a ``batch_id``.

    Empty batches are skipped, so they produce no output even for a global aggregation.
    """

    query: Callable[[DataFrame], DataFrame]

    def __post_init__(self):
        result_schema = (
            self.query(empty_table(self.spark, LINE_SCHEMA)).schema.toNullable().toDDL()
        )
        self._batches = self._table("batches", f"batch_id bigint, {result_schema}")

    def plan(self, source: StreamSource) -> DataFrame:
        return source.lines(self.watched_dir)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            self._batches.append(
                self.query(batch).withColumn("batch_id", lit(batch_id).cast("bigint")),
                batch_id,
            )
            self._batches.compact()

    def results(self) -> DataFrame:
        return self._batches.read()
