"""Rankings that are robust to small samples and outliers, and uncertainty measures for averages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    min_by,
    sqrt,
    stddev_samp,
    struct,
    when,
)

from platescore.functions.scoring import average_points, negative_share, signed_points
from platescore.operators.joins import null_safe_join
from platescore.operators.partitioning import with_running_total
from platescore.operators.ranking import RANKING_METRICS, with_rank
from platescore.operators.summary import summarize, with_average
from platescore.sources.scratch import materialize


def rank_smoothed(summary: DataFrame) -> DataFrame:
    """Rank all cuisines by Bayesian average, using the global average weighted by mean review count as the prior."""
    global_window = Window.partitionBy()
    # Use integer arithmetic until the final division so equal ratios tie, and decimals to avoid bigint overflow.
    cuisine_count = count("*").over(global_window).cast("decimal(18,0)")

    def add_prior(total_col: str) -> Column:
        return (
            col(total_col) * cuisine_count + F.sum(total_col).over(global_window)
        ).cast("double")

    smoothed = with_average(summary).withColumn(
        "smoothed_points", add_prior("score") / add_prior("total_reviews")
    )
    return with_rank(smoothed, by="smoothed_points").select(
        "cuisine", *RANKING_METRICS, "smoothed_points"
    )


def summarize_winsorized(reviews: DataFrame, tail_percent: int = 1) -> DataFrame:
    """Aggregate by cuisine, winsorizing signed points at each cuisine's exact lower and upper percentiles.

    The caps are computed from a histogram to avoid sorting individual reviews.
    """
    if not 0 < tail_percent <= 50:
        raise ValueError(f"The tail must be from 1 to 50 percent, not {tail_percent}.")
    histogram = materialize(
        summarize(reviews, "cuisine", signed_points().alias("value"))
    )
    review_count = F.sum("total_reviews")
    cap_positions = histogram.groupBy("cuisine").agg(
        ceil(review_count * tail_percent / 100).alias("low"),
        ceil(review_count * (100 - tail_percent) / 100).alias("high"),
    )
    bins = with_running_total(
        histogram, "last", col("total_reviews"), ["value"], within=["cuisine"]
    )
    value, last, low, high = map(col, ("value", "last", "low", "high"))
    first = last - col("total_reviews") + 1
    uncapped_count = greatest(least(last, high) - greatest(first, low) + 1, lit(0))
    low_cap = F.min(when(last >= low, value))
    high_cap = F.min(when(last >= high, value))
    return (
        null_safe_join(bins, cap_positions, ["cuisine"])
        .groupBy("cuisine", "low", "high")
        .agg(
            review_count.alias("total_reviews"),
            F.sum("negative_reviews").alias("negative_reviews"),
            (
                low_cap * (low - 1)
                + F.sum(value * uncapped_count)
                + high_cap * (review_count - high)
            ).alias("score"),
            low_cap.alias("low_cap"),
            high_cap.alias("high_cap"),
        )
        .drop("low", "high")
    )


def find_most_influential_restaurants(reviews: DataFrame) -> DataFrame:
    """For each cuisine with two or more restaurants, find the ones that most raise and most lower its average."""
    restaurant_totals = materialize(summarize(reviews, "cuisine", "restaurant_id"))
    cuisine_totals = materialize(
        restaurant_totals.groupBy("cuisine")
        .agg(
            F.sum("total_reviews").alias("all_reviews"),
            F.sum("score").alias("all_score"),
            count("restaurant_id").alias("restaurants"),
        )
        .where(col("restaurants") >= 2)
    )
    leave_one_out_avg = (col("all_score") - col("score")) / (
        col("all_reviews") - col("total_reviews")
    )

    def find_extreme(direction: str, sort_key: Column) -> Column:
        record = struct(
            lit(direction).alias("direction"),
            "restaurant_id",
            col("total_reviews").alias("restaurant_reviews"),
            (col("all_score") / col("all_reviews")).alias("avg_points"),
            leave_one_out_avg.alias("avg_without"),
        )
        return min_by(record, struct(sort_key, "restaurant_id"))

    return (
        null_safe_join(
            restaurant_totals.where(col("restaurant_id").isNotNull()),
            cuisine_totals,
            ["cuisine"],
        )
        .groupBy("cuisine")
        .agg(
            array(
                find_extreme("lifts", leave_one_out_avg),
                find_extreme("drags", -leave_one_out_avg),
            ).alias("extremes")
        )
        .select("cuisine", inline("extremes"))
    )


def compute_confidence_bounds(
    reviews: DataFrame, max_negative_share: float, z: float = 1.96
) -> DataFrame:
    """Compute each cuisine's average and standard error, and the Wilson upper bound of its negative share."""
    summary = summarize(
        reviews, "cuisine", also=[stddev_samp(signed_points()).alias("deviation")]
    )
    n = col("total_reviews").cast("double")
    share = negative_share()
    margin = z * sqrt(share * (1 - share) / n + z**2 / (4 * n * n))
    upper_bound = (share + z**2 / (2 * n) + margin) / (1 + z**2 / n)
    return summary.select(
        "cuisine",
        "total_reviews",
        "negative_reviews",
        average_points().alias("avg_points"),
        (col("deviation") / sqrt(n)).alias("std_error"),
        upper_bound.alias("negative_share_high"),
        (upper_bound < max_negative_share).alias("surely_under_limit"),
    )
