"""Ranking variants: eligibility diagnostics, threshold sweeps, and rankings per reviewer or mode."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    when,
)

from platescore.functions.scoring import negative_share
from platescore.functions.times import interval_start
from platescore.operators.ranking import (
    RANKING_METRICS,
    has_enough_reviews,
    is_below_negative_limit,
    rank,
    with_mean_reviews,
    with_rank,
)
from platescore.operators.summary import (
    TOTAL_COLUMNS,
    summarize,
    rollup_aggregates,
    with_average,
)


def explain_eligibility(summary: DataFrame, max_negative_share: float) -> DataFrame:
    """Report both eligibility checks for each cuisine, and its shortfall against the review volume threshold."""
    enough_reviews = has_enough_reviews()
    under_limit = is_below_negative_limit(max_negative_share)
    return with_mean_reviews(summary).select(
        "cuisine",
        "total_reviews",
        "negative_reviews",
        negative_share().alias("negative_share"),
        "mean_reviews",
        enough_reviews.alias("enough_reviews"),
        under_limit.alias("under_limit"),
        (enough_reviews & under_limit).alias("kept"),
        greatest(ceil("mean_reviews") - col("total_reviews"), lit(0)).alias(
            "reviews_short"
        ),
    )


def rank_by_thresholds(summary: DataFrame, limit_percents: Sequence[int]) -> DataFrame:
    """Build one ranking per negative share limit. Limits are integer percentages, compared without division."""
    eligible = (
        with_mean_reviews(summary)
        .where(has_enough_reviews())
        .withColumn("limit_percent", explode(lit(list(limit_percents))))
        .where(
            100 * col("negative_reviews") < col("limit_percent") * col("total_reviews")
        )
    )
    return with_rank(with_average(eligible), ["limit_percent"]).select(
        "limit_percent", "cuisine", *RANKING_METRICS
    )


def get_top_cuisines_per_reviewer(
    reviews: DataFrame, max_negative_share: float
) -> DataFrame:
    """Return each reviewer's top-ranked cuisine, including ties. Reviews with a null ``reviewer_id`` are ignored."""
    summary = summarize(
        reviews.where(col("reviewer_id").isNotNull()), "reviewer_id", "cuisine"
    ).withColumn("cuisines_tried", count("*").over(Window.partitionBy("reviewer_id")))
    return (
        rank(summary, ["reviewer_id"], max_negative_share, keep=["cuisines_tried"])
        .where(col("place") == 1)
        .select(
            "reviewer_id", "cuisine", "cuisines_tried", *TOTAL_COLUMNS, "avg_points"
        )
    )


def compare_ranking_modes(
    reviews: DataFrame,
    batch_seconds: int,
    window_seconds: int,
    max_negative_share: float,
) -> DataFrame:
    """Compare each cuisine's overall, per-batch and per-window ranks in a single scan."""
    batch_col = "batch_start"
    window_col = "window_start"
    for scope_col, seconds in (
        (batch_col, batch_seconds),
        (window_col, window_seconds),
    ):
        reviews = reviews.withColumn(
            scope_col, interval_start(col("arrived_at"), seconds)
        )
    base_summary = summarize(reviews, batch_col, window_col, "cuisine")
    grouping_sets = [["cuisine"], [batch_col, "cuisine"], [window_col, "cuisine"]]
    totals = base_summary.groupingSets(
        grouping_sets, batch_col, window_col, "cuisine"
    ).agg(*rollup_aggregates())
    is_batch = col(batch_col).isNotNull()
    is_window = col(window_col).isNotNull()
    place = col("place")
    return (
        rank(totals, [batch_col, window_col], max_negative_share)
        .groupBy("cuisine")
        .agg(
            F.min(when(~is_batch & ~is_window, place)).alias("overall_place"),
            count_if(is_batch).alias("batches_ranked"),
            F.min(when(is_batch, place)).alias("best_batch_place"),
            count_if(is_window).alias("windows_ranked"),
            F.min(when(is_window, place)).alias("best_window_place"),
        )
    )
