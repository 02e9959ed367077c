"""Restaurant scores with exponential time decay.

A *decayed total* holds a restaurant's weight sum and weighted points as of its latest review. Totals
from different batches can be merged in any order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, when

from platescore.functions.scoring import signed_points
from platescore.functions.times import days_between, from_epoch_seconds

DECAYED_TOTALS_SCHEMA = """restaurant_id bigint, total_reviews bigint, latest_reviewed_at timestamp_ntz,
    weight_sum double, weighted_points double"""

_HALF_LIVES_PER_ERA = 256
_ZERO_TOLERANCE = 1e-9


def compute_decayed_totals(reviews: DataFrame, half_life_days: float) -> DataFrame:
    """Compute decayed totals of scorable, dated reviews in a single aggregation with a map-side combine.

    The latest review is unknown during aggregation, so weights grow from a fixed reference time (forward decay)
    and are normalized afterwards. The reference time advances once per era to prevent overflow, and each era
    gets its own total.
    """
    reviewed_at = col("reviewed_at")
    half_lives = days_between(from_epoch_seconds(lit(0)), reviewed_at) / half_life_days
    return (
        reviews.withColumn("era", floor(half_lives / _HALF_LIVES_PER_ERA))
        .withColumn("weight", F.pow(2.0, half_lives - col("era") * _HALF_LIVES_PER_ERA))
        .groupBy("restaurant_id", "era")
        .agg(
            count("*").alias("total_reviews"),
            F.max(reviewed_at).alias("latest_reviewed_at"),
            (F.sum("weight") / F.max("weight")).alias("weight_sum"),
            (F.sum(col("weight") * signed_points()) / F.max("weight")).alias(
                "weighted_points"
            ),
        )
        .drop("era")
    )


def merge_fading_totals(totals: DataFrame, half_life_days: float) -> DataFrame:
    """Merge decayed totals into one row per restaurant, as of its latest review."""
    latest = F.max("latest_reviewed_at")
    age_days = days_between(
        col("latest_reviewed_at"), latest.over(Window.partitionBy("restaurant_id"))
    )
    return (
        totals.withColumn("fade", F.pow(0.5, age_days / half_life_days))
        .groupBy("restaurant_id")
        .agg(
            F.sum("total_reviews").alias("total_reviews"),
            latest.alias("latest_reviewed_at"),
            *(
                F.sum(col(name) * col("fade")).alias(name)
                for name in ("weight_sum", "weighted_points")
            ),
        )
    )


def with_decayed_average(totals: DataFrame) -> DataFrame:
    """Replace ``weighted_points`` with the weighted mean. Rounding error from points that cancel is reported as 0."""
    mean = col("weighted_points") / col("weight_sum")
    decayed_avg = when(F.abs(mean) > _ZERO_TOLERANCE, mean).otherwise(0.0)
    return totals.withColumn("decayed_avg_points", decayed_avg).drop("weighted_points")
