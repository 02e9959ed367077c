"""Sessionization to detect bursts of reviews from one reviewer for one restaurant.

A *span* is a sequence of reviews for one reviewer-restaurant pair with no gap above the limit. Adjacent spans
can be merged later, in any order, so a late-arriving review may still extend a burst or connect two bursts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from platescore.functions.times import interval_start
from platescore.operators.summary import (
    TOTAL_COLUMNS,
    TOTALS_SCHEMA,
    roll_up,
    summarize,
)

PAIR_KEYS = ["reviewer_id", "restaurant_id"]
SPAN_SCHEMA = f"""reviewer_id bigint, restaurant_id bigint, first_reviewed_at timestamp_ntz,
    last_reviewed_at timestamp_ntz, {TOTALS_SCHEMA}"""


def _span_bounds(start_col: str, end_col: str) -> list[Column]:
    return [
        F.min(start_col).alias("first_reviewed_at"),
        F.max(end_col).alias("last_reviewed_at"),
    ]


def build_review_spans(reviews: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Build one span per pair and ``max_gap_seconds`` interval, so that bursts are aggregated before the shuffle.

    Reviews with a null reviewer, restaurant or ``reviewed_at`` are dropped. Missing points count as 0.
    """
    valid_reviews = reviews.dropna(subset=[*PAIR_KEYS, "reviewed_at"]).fillna(
        0, "points"
    )
    interval = interval_start(col("reviewed_at"), max_gap_seconds).alias("interval")
    return summarize(
        valid_reviews,
        *PAIR_KEYS,
        interval,
        also=_span_bounds("reviewed_at", "reviewed_at"),
    ).drop("interval")


def merge_spans(spans: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Merge each pair's spans that overlap or are at most ``max_gap_seconds`` apart."""
    pair_window = Window.partitionBy(*PAIR_KEYS).orderBy("first_reviewed_at")
    max_previous_end = F.max("last_reviewed_at").over(
        pair_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = col("first_reviewed_at") - max_previous_end > lit(
        max_gap_seconds
    ).cast("interval second")
    sessionized = spans.withColumn("after_gap", exceeds_gap).withColumn(
        "burst", count_if("after_gap").over(pair_window)
    )
    merged = roll_up(
        sessionized,
        *PAIR_KEYS,
        "burst",
        also=_span_bounds("first_reviewed_at", "last_reviewed_at"),
    )
    return merged.select(
        *PAIR_KEYS, "first_reviewed_at", "last_reviewed_at", *TOTAL_COLUMNS
    )
