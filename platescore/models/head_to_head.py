"""Bradley-Terry cuisine strengths, fitted from reviewers who reviewed more than one cuisine.

Each pair of cuisines reviewed by the same reviewer is one match, won by the cuisine with the higher average
from that reviewer. Comparing within a reviewer cancels out individual rating bias.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    rank,
    when,
)

from platescore.models.co_occurrence import count_shared_reviewers
from platescore.operators.summary import summarize, with_average
from platescore.sources.scratch import materialize

_ITERATIONS_PER_PLAN = 10


def fit_cuisine_strengths(reviews: DataFrame, iterations: int = 20) -> DataFrame:
    """Return ``matches``, ``wins`` and ``strength`` for each cuisine with at least one match.

    Strengths are initialized to 1 and fitted with Hunter's (2004) MM update. One drawn match against an opponent
    of strength 1 is added to keep them finite. The iterations only use counts aggregated by cuisine pair.
    """
    valid_reviews = reviews.dropna(subset=["reviewer_id", "cuisine"])
    summary = with_average(summarize(valid_reviews, "reviewer_id", "cuisine"))
    avg_ratings = materialize(summary.select("reviewer_id", "cuisine", "avg_points"))
    match_stats = materialize(
        _count_matches_and_wins(avg_ratings).withColumn(
            "number", monotonically_increasing_id()
        )
    )
    opponents = match_stats.select(
        col("cuisine").alias("other"), col("number").alias("opponent")
    )
    pairs = (
        count_shared_reviewers(avg_ratings)
        .join(match_stats, "cuisine")
        .join(opponents, "other")
        .select(
            "number",
            "opponent",
            "shared",
            when(_is_self_pair(), col("wins")).alias("wins"),
        )
        .withColumn("strength", lit(1.0))
    )
    strengths = (
        _update_strengths(pairs, iterations)
        .where(_is_self_pair())
        .select("number", "strength")
    )
    return match_stats.join(strengths, "number").drop("number")


def _is_self_pair() -> Column:
    return col("number") == col("opponent")


def _update_strengths(pairs: DataFrame, iterations: int) -> DataFrame:
    """Iteratively update all strengths, using one shuffle and no joins per iteration.

    Each row's ``strength`` belongs to its ``opponent``, so a cuisine's own strength and wins are read from
    its self-pair. The updated strength is written to all of the cuisine's rows, and the pair keys are then
    swapped to propagate it to the opponents.
    """
    cuisine_window = Window.partitionBy("number")
    own_col = col("own")
    exposure = F.sum(
        when(~_is_self_pair(), col("shared") / (own_col + col("strength")))
    ).over(cuisine_window)
    new_strength = (F.max("wins").over(cuisine_window) + 0.5) / (
        exposure + 1 / (own_col + 1)
    )
    own_strength = F.max(when(_is_self_pair(), col("strength"))).over(cuisine_window)
    swapped_keys = col("opponent").alias("number"), col("number").alias("opponent")
    num_partitions = pairs.sparkSession.sparkContext.defaultParallelism
    for iteration in range(1, iterations + 1):
        pairs = (
            pairs.repartition(num_partitions, "number")
            .withColumn("own", own_strength)
            .select(*swapped_keys, "shared", "wins", new_strength.alias("strength"))
        )
        if iteration % _ITERATIONS_PER_PLAN == 0:
            pairs = materialize(pairs)
    return pairs


def _count_matches_and_wins(avg_ratings: DataFrame) -> DataFrame:
    """Count matches and wins per cuisine from its rank within each reviewer. A draw counts as half a win."""
    reviewer_window = Window.partitionBy("reviewer_id")
    rank_window = reviewer_window.orderBy("avg_points")
    strict_wins = rank().over(rank_window) - 1
    wins_and_draws = count("*").over(rank_window) - 1
    matches = count("*").over(reviewer_window) - 1
    wins = (strict_wins + wins_and_draws) / 2
    return (
        avg_ratings.select("cuisine", matches.alias("matches"), wins.alias("wins"))
        .where(col("matches") > 0)
        .groupBy("cuisine")
        .agg(F.sum("matches").alias("matches"), F.sum("wins").alias("wins"))
    )
