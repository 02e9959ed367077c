"""Rank aggregated totals: minimum review count, negative share limit and sort order.

A *scope* is the list of columns that partition the data into separate rankings, such as a month or a window.
Within a scope a group is eligible if it has at least the mean number of reviews and its negative share is
below the limit. The mean is computed over all the scope's groups, before either filter is applied.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, count, desc, row_number

from platescore.functions.scoring import negative_share
from platescore.operators.joins import null_safe_join
from platescore.operators.partitioning import with_running_total
from platescore.operators.summary import TOTAL_COLUMNS, TOTALS_SCHEMA, with_average
from platescore.sources.scratch import materialize

# Limits are fractions, not percentages: every share is under 10, and 0.1 means one review in ten.
NO_NEGATIVE_SHARE_LIMIT = 10.0
TEN_PERCENT_LIMIT = 0.1

RANKING_METRICS = ("place", *TOTAL_COLUMNS, "avg_points")
RANKING_SCHEMA = f"cuisine string, place bigint, {TOTALS_SCHEMA}, avg_points double"


def with_mean_reviews(summary_df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add ``mean_reviews``: the mean review count per group in each scope, including the null group."""
    return summary_df.withColumn(
        "mean_reviews", avg("total_reviews").over(Window.partitionBy(*scope))
    )


def has_enough_reviews() -> Column:
    return col("total_reviews") >= col("mean_reviews")


def is_below_negative_limit(max_negative_share: float) -> Column:
    return negative_share() < max_negative_share


def ranking_sort_order() -> list[Column]:
    """Return the sort order of a published ranking. Ties are broken by cuisine for deterministic output."""
    return [desc("avg_points"), asc_nulls_last("cuisine")]


def with_rank(
    df: DataFrame, scope: Sequence[str] = (), by: str = "avg_points"
) -> DataFrame:
    """Add ``place``: the rank within each scope by descending ``by``. Ties share a rank and leave gaps."""
    return df.withColumn(
        "place",
        F.rank().over(Window.partitionBy(*scope).orderBy(desc(by))).cast("bigint"),
    )


def rank(
    summary_df: DataFrame,
    scope: Sequence[str] = (),
    max_negative_share: float = NO_NEGATIVE_SHARE_LIMIT,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Rank the cuisines of each scope, passing the columns in ``keep`` through.

    A scope has one row per cuisine regardless of review volume, so a single task ranks it. For a key whose
    cardinality grows with the data, use :func:`rank_distributed` or :func:`rank_top_n`.
    """
    eligible_df = with_mean_reviews(summary_df, scope).where(
        has_enough_reviews() & is_below_negative_limit(max_negative_share)
    )
    return with_rank(with_average(eligible_df), scope).select(
        *scope, "cuisine", *RANKING_METRICS, *keep
    )


def get_eligible_groups(
    summary_df: DataFrame, max_negative_share: float = NO_NEGATIVE_SHARE_LIMIT
) -> DataFrame:
    """Return the eligible groups, unranked. Scales to any number of groups, but reads ``summary_df`` twice."""
    mean_reviews = summary_df.select(avg("total_reviews")).scalar()
    return _filter_eligible(
        summary_df.withColumn("mean_reviews", mean_reviews), max_negative_share
    )


def rank_distributed(
    summary_df: DataFrame, key: str, max_negative_share: float = NO_NEGATIVE_SHARE_LIMIT
) -> DataFrame:
    """Compute a global ranking of any number of groups without shuffling them into a single partition."""
    eligible_df = get_eligible_groups(materialize(summary_df), max_negative_share)
    score_counts_df = with_running_total(
        _group_by_average(eligible_df), "as_good", col("tied"), [desc("avg_points")]
    )
    return eligible_df.join(
        _with_rank_from_counts(score_counts_df), "avg_points"
    ).select(key, *RANKING_METRICS)


def rank_top_n(
    summary_df: DataFrame,
    key: str,
    scope: Sequence[str],
    places: int,
    max_negative_share: float = NO_NEGATIVE_SHARE_LIMIT,
) -> DataFrame:
    """Return the top ``places`` ranks per scope, including ties. Scales to any number of groups per scope."""
    summary_df = materialize(summary_df)
    means_df = materialize(
        summary_df.groupBy(*scope).agg(avg("total_reviews").alias("mean_reviews"))
    )
    eligible_df = _filter_eligible(
        null_safe_join(summary_df, means_df, scope), max_negative_share
    )
    score_window = Window.partitionBy(*scope).orderBy(desc("avg_points"))
    # Spark also applies the row_number limit before the shuffle, so a skewed scope shuffles few rows.
    top_scores_df = (
        _group_by_average(eligible_df, scope)
        .withColumn("level", row_number().over(score_window))
        .where(col("level") <= places)
        .withColumn("as_good", F.sum("tied").over(score_window))
    )
    ranked_scores_df = _with_rank_from_counts(top_scores_df).where(
        col("place") <= places
    )
    return null_safe_join(eligible_df, ranked_scores_df, [*scope, "avg_points"]).select(
        *scope, key, *RANKING_METRICS
    )


def _filter_eligible(summary_df: DataFrame, max_negative_share: float) -> DataFrame:
    return with_average(
        summary_df.where(
            has_enough_reviews() & is_below_negative_limit(max_negative_share)
        )
    )


def _group_by_average(eligible_df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Count groups per distinct average, so that any number of tied groups is ranked as a single row."""
    return eligible_df.groupBy(*scope, "avg_points").agg(count("*").alias("tied"))


def _with_rank_from_counts(score_counts_df: DataFrame) -> DataFrame:
    return score_counts_df.withColumn("place", col("as_good") - col("tied") + 1)
