"""Monthly review volume forecasts by cuisine.

A cuisine's daily review rate is modelled as a level, a linear trend and yearly seasonality. Trend and seasonality
are shrunk toward zero according to the signal-to-noise ratio of the counts, so a rare cuisine gets a flat forecast.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    map_from_entries,
    months_between,
    sequence,
    struct,
    when,
)

from platescore.operators.history import review_month
from platescore.operators.redelivery import deduplicate_reviews

# Expected magnitude of the trend and of each seasonal component, relative to the cuisine's level.
_TYPICAL_VARIATION = 0.12


def forecast_volumes(
    reviews: DataFrame, first_month: date, training_months: int, forecast_months: int
) -> DataFrame:
    """Train on ``training_months`` months starting at ``first_month`` and forecast the next ``forecast_months``.

    Reviews are deduplicated first. ``clears_bar`` flags forecasts at or above the month's mean forecast, and
    ``actual_reviews`` is the review count observed for that month so far.
    """
    if training_months < 12:
        raise ValueError("A yearly wave takes at least twelve months to learn.")
    months = np.datetime64(first_month, "M") + np.arange(
        training_months + forecast_months + 1
    )
    days_in_month = lit(np.diff(months.astype("datetime64[D]")).astype(int).tolist())
    basis = [
        lit(vector.tolist())
        for vector in _build_orthonormal_basis(training_months, forecast_months)
    ]
    start_date = lit(first_month.replace(day=1).isoformat()).cast("date")
    last_month = training_months + forecast_months - 1
    month = col("month")
    is_training = col("month") < training_months

    counts = (
        deduplicate_reviews(reviews, "cuisine", "reviewed_at")
        .groupBy("cuisine", review_month())
        .count()
        .withColumn("month", months_between("review_month", start_date).cast("int"))
        .where(month.between(0, last_month))
    )
    # The basis is orthonormal, so each least-squares coefficient is a dot product. Empty months contribute 0.
    daily_rate = when(is_training, col("count") / days_in_month[month])
    fits = counts.groupBy("cuisine").agg(
        (F.sum(daily_rate) / training_months).alias("level"),
        array(*(F.sum(daily_rate * vector[month]) for vector in basis)).alias(
            "weights"
        ),
        F.sum(when(is_training, col("count"))).alias("training_reviews"),
        map_from_entries(collect_list(struct("month", "count"))).alias("actuals"),
    )

    signal_to_noise = col("training_reviews") * _TYPICAL_VARIATION**2
    deviation = sum(
        col("weights")[index] * vector[month] for index, vector in enumerate(basis)
    )
    forecast = (
        greatest(
            col("level") + deviation * signal_to_noise / (signal_to_noise + 1), lit(0.0)
        )
        * days_in_month[month]
    )
    mean_forecast = avg("forecast_reviews").over(Window.partitionBy(month))
    return (
        fits.where(col("training_reviews") > 0)
        .withColumn("month", explode(sequence(lit(training_months), lit(last_month))))
        .withColumn("forecast_reviews", forecast)
        .select(
            "cuisine",
            add_months(start_date, month).alias("forecast_month"),
            "forecast_reviews",
            (col("forecast_reviews") >= mean_forecast).alias("clears_bar"),
            coalesce(col("actuals")[month], lit(0)).alias("actual_reviews"),
        )
    )


def _build_orthonormal_basis(training_months: int, forecast_months: int) -> np.ndarray:
    """Build monthly trend, sine and cosine vectors that are orthonormal and zero-mean over the training months."""
    month = np.arange(training_months + forecast_months)
    angle = 2 * np.pi * month / 12
    design_matrix = np.column_stack(
        [np.ones(len(month)), month, np.sin(angle), np.cos(angle)]
    )
    r_factor = np.linalg.qr(design_matrix[:training_months], mode="r")
    return (design_matrix @ np.linalg.inv(r_factor)).T[1:]
