"""Points imputation, so that Positive and Negative reviews with missing points can be scored."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    percentile_approx,
    when,
)

from platescore.functions.scoring import has_scoring_label
from platescore.functions.times import is_before
from platescore.operators.redelivery import deduplicate_reviews
from platescore.sources.scratch import materialize

# Ordered from coarsest to finest: each factor is fitted on the residuals of the previous ones.
_FACTORS = ("cuisine", "restaurant_id", "reviewer_id")


def estimate_points(
    reviews: DataFrame, train_before: date, prior_reviews: float = 3
) -> DataFrame:
    """Train on scored reviews before ``train_before`` and estimate points for other Positive and Negative reviews.

    The estimate is the median for the review's evaluation plus cuisine, restaurant and reviewer effects fitted
    within that evaluation. Each effect is shrunk toward zero by ``prior_reviews`` pseudo-observations, and is
    zero for a null or unseen value. Training points are clipped to the 1st and 99th percentiles so that
    placeholder values and typos do not distort the fit.
    """
    deduped = deduplicate_reviews(
        reviews, *_FACTORS, "evaluation", "points", "reviewed_at"
    ).where(has_scoring_label())
    is_training = col("points").isNotNull() & is_before(
        col("reviewed_at"), train_before
    )
    labelled = materialize(
        deduped.withColumn("trains", is_training).drop("reviewed_at")
    )
    quantiles = percentile_approx("points", [0.01, 0.5, 0.99], 100_000).cast(
        "array<double>"
    )
    # Small enough to broadcast: one row for each of the two labels.
    label_quantiles = broadcast(
        materialize(
            labelled.where("trains")
            .groupBy("evaluation")
            .agg(
                *(
                    quantiles[index].alias(name)
                    for index, name in enumerate(("low", "est_points", "high"))
                )
            )
        )
    )
    estimates = labelled.join(label_quantiles, "evaluation", "left").fillna(
        0.0, "est_points"
    )
    residual = least(greatest("points", "low"), "high") - col("est_points")
    for factor in _FACTORS:
        effects = materialize(
            estimates.where("trains")
            .groupBy("evaluation", factor)
            .agg((F.sum(residual) / (count("*") + prior_reviews)).alias("effect"))
            .withColumn("scatter", lit(0).cast("bigint"))
        )
        # Null join keys never match, so salt them to avoid skewing a single task.
        estimates = (
            estimates.withColumn(
                "scatter", when(col(factor).isNull(), col("review_id")).otherwise(0)
            )
            .join(effects, ["evaluation", factor, "scatter"], "left")
            .withColumn("est_points", col("est_points") + coalesce("effect", lit(0.0)))
            .drop("effect", "scatter")
        )
    return estimates.where(~col("trains")).select(
        "review_id", "evaluation", "points", "est_points"
    )
