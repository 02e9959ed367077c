"""Queries for ranking uncertainty, robust rankings and approximate aggregates."""

from pyspark.sql import DataFrame, SparkSession

from platescore.operators.estimates import (
    preview_from_sample,
    estimate_ranking_stability,
    estimate_distinct_reviewers,
)
from platescore.operators.ranking import TEN_PERCENT_LIMIT, rank
from platescore.operators.robustness import (
    compute_confidence_bounds,
    find_most_influential_restaurants,
    rank_smoothed,
    summarize_winsorized,
)
from platescore.operators.summary import summarize
from platescore.plans import sql
from platescore.sources.tables import read_table


def smoothed_cuisine_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cuisines with no volume threshold, shrinking low-volume cuisines toward the global average."""
    return rank_smoothed(summarize(read_table(spark, data_dir, "reviews"), "cuisine"))


SMOOTHED_CUISINE_RANKING_SQL = f"""
    SELECT cuisine, rank() OVER (ORDER BY smoothed_points DESC) AS place, * EXCLUDE (cuisine)
    FROM (
        SELECT *, (score * count(*) OVER () + sum(score) OVER ())
            / (total_reviews * count(*) OVER () + sum(total_reviews) OVER ()) AS smoothed_points
        FROM {sql.summarize_reviews("reviews")}
    )
"""


def capped_points_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cuisines with signed points winsorized at each cuisine's 1st and 99th percentiles."""
    summary = summarize_winsorized(read_table(spark, data_dir, "reviews"))
    return rank(
        summary, max_negative_share=TEN_PERCENT_LIMIT, keep=["low_cap", "high_cap"]
    )


CAPPED_POINTS_RANKING_SQL = f"""
    WITH caps AS (
        SELECT [cuisine] AS name, list_sort(list(signed_points))[(count(*) + 99) // 100] AS low_cap,
            list_sort(list(signed_points))[(99 * count(*) + 99) // 100] AS high_cap
        FROM {sql.SCORABLE_REVIEWS} GROUP BY cuisine
    ),
    totals AS (
        SELECT cuisine, count(*) AS total_reviews, {sql.NEGATIVE_REVIEWS} AS negative_reviews,
            sum(least(greatest(signed_points, low_cap), high_cap))::BIGINT AS score,
            score / total_reviews AS avg_points, low_cap, high_cap
        FROM {sql.SCORABLE_REVIEWS} JOIN caps ON name = [cuisine] GROUP BY cuisine, low_cap, high_cap
    )
    SELECT cuisine, rank() OVER (ORDER BY avg_points DESC) AS place, * EXCLUDE (cuisine) FROM totals
    WHERE total_reviews >= (SELECT avg(total_reviews) FROM totals) AND negative_reviews / total_reviews < 0.1
"""


def restaurant_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the restaurants that most raise and most lower each cuisine's average."""
    return find_most_influential_restaurants(read_table(spark, data_dir, "reviews"))


RESTAURANT_INFLUENCE_SQL = f"""
    WITH shares AS (
        SELECT cuisine, restaurant_id, total_reviews, score, sum(total_reviews) OVER of_cuisine AS all_reviews,
            sum(score) OVER of_cuisine AS all_score, count(restaurant_id) OVER of_cuisine AS restaurants
        FROM {sql.summarize_reviews("reviews", "cuisine, restaurant_id")} WINDOW of_cuisine AS (PARTITION BY cuisine)
    )
    SELECT cuisine, direction, restaurant_id, total_reviews AS restaurant_reviews,
        all_score / all_reviews AS avg_points, (all_score - score) / (all_reviews - total_reviews) AS avg_without
    FROM (SELECT *, unnest(['lifts', 'drags']) AS direction, unnest([1, -1]) AS sign FROM shares)
    WHERE restaurants >= 2 AND restaurant_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cuisine, direction ORDER BY sign * avg_without, restaurant_id) = 1
"""


def cuisine_confidence_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cuisine's standard error and whether its negative share is significantly below the limit."""
    return compute_confidence_bounds(
        read_table(spark, data_dir, "reviews"), TEN_PERCENT_LIMIT
    )


CUISINE_CONFIDENCE_BOUNDS_SQL = f"""
    SELECT cuisine, count(*) AS total_reviews, {sql.NEGATIVE_REVIEWS} AS negative_reviews,
        avg(signed_points) AS avg_points, stddev_samp(signed_points) / sqrt(total_reviews) AS std_error,
        (negative_reviews + 1.96 ^ 2 / 2
            + 1.96 * sqrt(negative_reviews * (total_reviews - negative_reviews) / total_reviews + 1.96 ^ 2 / 4))
            / (total_reviews + 1.96 ^ 2) AS negative_share_high,
        negative_share_high < 0.1 AS surely_under_limit
    FROM {sql.SCORABLE_REVIEWS} GROUP BY cuisine
"""


def ranking_stability_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cuisine's probability of being ranked, and of ranking in the top ten, from 200 resamples."""
    return estimate_ranking_stability(
        read_table(spark, data_dir, "reviews"), TEN_PERCENT_LIMIT
    )


def sampled_summary_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate review counts and averages per cuisine from a 10% random sample."""
    return preview_from_sample(read_table(spark, data_dir, "reviews"))


def approx_reviewer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reviewers per cuisine by month, by year and overall."""
    return estimate_distinct_reviewers(read_table(spark, data_dir, "reviews"))
