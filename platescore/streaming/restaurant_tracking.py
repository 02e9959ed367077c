"""Streaming jobs that track per-restaurant metrics over a review stream."""

import math
from dataclasses import KW_ONLY, dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, when

from platescore.operators.decay import (
    DECAYED_TOTALS_SCHEMA,
    compute_decayed_totals,
    merge_fading_totals,
    with_decayed_average,
)
from platescore.operators.lateness import filter_valid_timestamps
from platescore.operators.summary import filter_scorable
from platescore.streaming.feed import StreamSource
from platescore.streaming.job import StreamJob


@dataclass
class DecayedScores(StreamJob):
    """Maintain an exponentially decayed average per restaurant, with a half-life of ``half_life_days``.

    Each micro-batch appends only its own decayed totals. These are merged on read and during compaction.
    """

    _: KW_ONLY
    half_life_days: float = 90

    review_columns = (
        "arrived_at",
        "restaurant_id",
        "reviewed_at",
        "evaluation",
        "points",
    )

    def __post_init__(self):
        self._totals = self._table("fading_totals", DECAYED_TOTALS_SCHEMA)
        self._merge = partial(merge_fading_totals, half_life_days=self.half_life_days)

    def plan(self, source: StreamSource) -> DataFrame:
        return filter_scorable(filter_valid_timestamps(self._reviews(source))).where(
            col("restaurant_id").isNotNull()
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._totals.append(
            compute_decayed_totals(batch_df, self.half_life_days), batch_id
        )
        self._totals.compact(self._merge)

    def results(self) -> DataFrame:
        return with_decayed_average(self._merge(self._totals.read()))


@dataclass
class HeavyHitterRestaurants(StreamJob):
    """Track restaurants with at least ``min_share`` of a stream's reviews, using a fixed number of counters.

    The counters form a mergeable Misra-Gries summary (Agarwal et al., 2012). Regardless of row order and
    batching, it never overcounts, and it undercounts by less than ``max_error`` times the stream length.
    """

    _: KW_ONLY
    min_share: float = 0.002
    max_error: float = 0.0005

    review_columns = ("arrived_at", "restaurant_id")

    def __post_init__(self):
        if not 0 < self.max_error < self.min_share:
            raise ValueError(
                "The error must be above 0 and below the share that is looked for."
            )
        self._counters = self._table(
            "counters",
            "restaurant_id bigint, est_reviews bigint, stream_reviews bigint",
        )

    def plan(self, source: StreamSource) -> DataFrame:
        return (
            self._reviews(source)
            .select("restaurant_id")
            .where(col("restaurant_id").isNotNull())
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        capacity = math.ceil(1 / self.max_error) + 1
        previous_counters = self._counters.read(before=batch_id)
        stream_reviews = batch_df.count() + (
            previous_counters.select(F.max("stream_reviews")).first()[0] or 0
        )
        counts = batch_df.withColumn("est_reviews", lit(1)).unionByName(
            previous_counters.drop("stream_reviews")
        )
        top_counts = (
            counts.groupBy("restaurant_id")
            .agg(F.sum("est_reviews").alias("est_reviews"))
            .orderBy(desc("est_reviews"), "restaurant_id")
            .limit(capacity)
        )
        # At capacity, decrement every counter by the minimum, which is an upper bound on any evicted count.
        global_window = Window.partitionBy()
        decrement = when(
            count("*").over(global_window) == capacity,
            F.min("est_reviews").over(global_window),
        ).otherwise(0)
        updated_columns = {
            "est_reviews": col("est_reviews") - decrement,
            "stream_reviews": lit(stream_reviews).cast("bigint"),
        }
        self._counters.replace(top_counts.withColumns(updated_columns), batch_id)

    def results(self) -> DataFrame:
        """Return all restaurants that reach ``min_share``, and none more than ``max_error`` below it."""
        threshold = (self.min_share - self.max_error) * col("stream_reviews")
        return self._counters.read().where(col("est_reviews") >= threshold)
