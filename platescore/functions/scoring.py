"""Per-review scoring rules and metrics derived from group totals."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# The two scoring labels, matched exactly. A review with any other label is counted but scores 0.
POSITIVE = "Positive"
NEGATIVE = "Negative"


def is_positive() -> Column:
    return col("evaluation").eqNullSafe(POSITIVE)


def is_negative() -> Column:
    return col("evaluation").eqNullSafe(NEGATIVE)


def has_scoring_label() -> Column:
    return is_positive() | is_negative()


def is_unscorable() -> Column:
    """Return true if a review has a scoring label but null points, or is Negative and negating its points overflows."""
    return has_scoring_label() & col("points").isNull() | is_negative() & col(
        "points"
    ).eqNullSafe(-(2**63))


def signed_points() -> Column:
    """Return ``points`` for a Positive review, ``-points`` for a Negative review, and 0 otherwise."""
    return (
        when(is_positive(), col("points"))
        .when(is_negative(), -col("points"))
        .otherwise(0)
    )


def average_points() -> Column:
    """Return the unrounded net points per review for an aggregated group."""
    return col("score") / col("total_reviews")


def negative_share() -> Column:
    """Return the fraction (0 to 1) of an aggregated group's reviews that are Negative."""
    return col("negative_reviews") / col("total_reviews")
