"""Per-group review aggregates, the input to every ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from platescore.functions.scoring import (
    average_points,
    is_negative,
    is_unscorable,
    signed_points,
)

TOTAL_COLUMNS = ("total_reviews", "negative_reviews", "score")
TOTALS_SCHEMA = "total_reviews bigint, negative_reviews bigint, score bigint"


def filter_scorable(reviews: DataFrame) -> DataFrame:
    """Drop Positive and Negative reviews that have no points."""
    return reviews.where(~is_unscorable())


def score_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute ``negative_reviews`` and ``score`` from reviews."""
    return [
        count_if(is_negative()).alias("negative_reviews"),
        F.sum(signed_points()).alias("score"),
    ]


def rollup_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll totals up to a coarser grain."""
    return [F.sum(name).alias(name) for name in TOTAL_COLUMNS]


def summarize(
    reviews: DataFrame, *keys: str | Column, also: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate scorable reviews by ``keys``, computing the totals and any extra aggregates in ``also``.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per input partition.
    """
    return (
        filter_scorable(reviews)
        .groupBy(*keys)
        .agg(count("*").alias("total_reviews"), *score_aggregates(), *also)
    )


def roll_up(
    summary: DataFrame, *keys: str | Column, also: Sequence[Column] = ()
) -> DataFrame:
    """Re-aggregate summaries by ``keys``. Equivalent to summarizing the underlying reviews directly."""
    return summary.groupBy(*keys).agg(*rollup_aggregates(), *also)


def apply_summary_deltas(
    summary: DataFrame, removed: DataFrame, added: DataFrame
) -> DataFrame:
    """Subtract the totals in ``removed`` and add those in ``added``, dropping groups left with no reviews."""
    keys = [name for name in summary.columns if name not in TOTAL_COLUMNS]
    retractions = removed.withColumns({name: -col(name) for name in TOTAL_COLUMNS})
    return roll_up(summary.unionByName(retractions).unionByName(added), *keys).where(
        col("total_reviews") > 0
    )


def with_average(summary: DataFrame) -> DataFrame:
    return summary.withColumn("avg_points", average_points())


def to_nested_records(summary: DataFrame, key: str = "cuisine") -> DataFrame:
    """Return each summary row as its key and a nested ``stats`` struct."""
    return with_average(summary).select(
        key, struct(*TOTAL_COLUMNS, "avg_points").alias("stats")
    )
