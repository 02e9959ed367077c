"""Measure how late reviews arrive relative to the stream's high watermark.

Arrival time is bucketed into fixed *steps*. A step's high watermark is the maximum event time across all
earlier steps. Unlike Spark's watermark, it does not depend on micro-batch boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    make_dt_interval,
    struct,
)

from platescore.functions.times import interval_start
from platescore.sources.scratch import materialize


def filter_valid_timestamps(reviews: DataFrame) -> DataFrame:
    """Keep reviews whose event time is non-null and no later than their arrival time."""
    return reviews.where(col("reviewed_at") <= col("arrived_at"))


def with_arrival_step(reviews: DataFrame, step_seconds: int) -> DataFrame:
    return reviews.withColumn(
        "step_start", interval_start(col("arrived_at"), step_seconds)
    )


def with_high_watermark(steps: DataFrame) -> DataFrame:
    """Add the high watermark, ``newest_before``. Expects one row per step with its max event time in ``newest``."""
    preceding_steps = Window.orderBy("step_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return steps.withColumn("newest_before", F.max("newest").over(preceding_steps))


def profile_lateness(
    reviews: DataFrame, step_seconds: int, allowed_days: Sequence[int]
) -> DataFrame:
    """Count the reviews per step that lag the high watermark by more than each threshold in ``allowed_days``."""
    bucketed = with_arrival_step(filter_valid_timestamps(reviews), step_seconds)
    steps = materialize(
        with_high_watermark(
            bucketed.groupBy("step_start").agg(F.max("reviewed_at").alias("newest"))
        )
    )
    delay = col("newest_before") - col("reviewed_at")
    late_counts = [
        struct(
            lit(days).alias("allowed_days"),
            count_if(delay > make_dt_interval(lit(days))).alias("late_reviews"),
        )
        for days in allowed_days
    ]
    return (
        bucketed.join(steps, "step_start")
        .groupBy("step_start", "newest_before")
        .agg(
            count("*").alias("total_reviews"), array(*late_counts).alias("late_counts")
        )
        .select("*", inline("late_counts"))
        .select(
            "step_start",
            "allowed_days",
            "newest_before",
            "total_reviews",
            "late_reviews",
        )
    )
