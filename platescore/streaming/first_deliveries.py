"""Streaming deduplication that counts each review once, no matter how often or how late it is redelivered."""

from abc import abstractmethod
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, raise_error, when

from platescore.operators.redelivery import deduplicate_reviews
from platescore.sources.keyed_table import KeyedTable
from platescore.sources.scratch import materialize
from platescore.streaming.feed import StreamSource
from platescore.streaming.job import StreamJob

_OUT_OF_ORDER_ERROR = (
    "Files are out of order: review %d was already counted from a later delivery."
)


@dataclass
class DeduplicatingJob(StreamJob):
    """Base class for jobs that deduplicate by ``review_id``, keeping the earliest arrival.

    Files must be delivered in arrival order. If a row is earlier than the one already processed for the same
    review, the job fails before writing any output for that batch.

    ``dropDuplicates`` would keep an arbitrary row within a micro-batch and shuffle every duplicate of a hot key.
    Instead, duplicates are combined before the shuffle, and only the batch's keys are looked up in the state table.
    """

    def plan(self, source: StreamSource) -> DataFrame:
        return self._reviews(source)

    @abstractmethod
    def add_reviews(self, reviews: DataFrame, batch_id: int) -> None:
        """Process reviews not seen in earlier batches, given as a materialized DataFrame of ``review_columns``."""

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        deduped = materialize(
            deduplicate_reviews(
                batch, *(name for name in self.review_columns if name != "review_id")
            )
        )
        seen = self._seen.look_up(deduped, before=batch_id).withColumnRenamed(
            "arrived_at", "counted_at"
        )
        order_error = raise_error(format_string(_OUT_OF_ORDER_ERROR, "review_id"))
        is_new = when(col("arrived_at") < col("counted_at"), order_error).otherwise(
            col("counted_at").isNull()
        )
        new_reviews = materialize(
            deduped.join(seen, "review_id", "left")
            .where(is_new)
            .select(*self.review_columns)
        )
        self.add_reviews(new_reviews, batch_id)
        self._seen.append(new_reviews, batch_id)
        self._seen.compact()

    @cached_property
    def _seen(self) -> KeyedTable:
        return self._history(
            "seen_reviews", "review_id bigint, arrived_at timestamp_ntz", "review_id"
        )
