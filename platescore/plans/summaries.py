"""Unfiltered summaries of the stored reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from platescore.functions.result_lines import parse_result_line
from platescore.operators.directory import compute_subtotals
from platescore.operators.families import summarize_families
from platescore.operators.ranking import TEN_PERCENT_LIMIT
from platescore.operators.ranking_variants import explain_eligibility
from platescore.operators.summary import to_nested_records, summarize, with_average
from platescore.plans import sql
from platescore.sources.result_text import write_ranking
from platescore.sources.scratch import create_scratch_dir
from platescore.sources.tables import read_table


def cuisine_summary_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cuisine with a struct of its review count, negative count, net score and average points."""
    return to_nested_records(
        summarize(read_table(spark, data_dir, "reviews"), "cuisine")
    )


CUISINE_SUMMARY_RECORDS_SQL = f"SELECT cuisine, {sql.STATS_RECORD} AS stats FROM {sql.summarize_reviews('reviews')}"


def cuisine_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each cuisine against the review count and negative share thresholds, and report its review shortfall."""
    return explain_eligibility(
        summarize(read_table(spark, data_dir, "reviews"), "cuisine"), TEN_PERCENT_LIMIT
    )


CUISINE_ELIGIBILITY_SQL = f"""
    SELECT cuisine, total_reviews, negative_reviews, negative_reviews / total_reviews AS negative_share,
        avg(total_reviews) OVER () AS mean_reviews, total_reviews >= mean_reviews AS enough_reviews,
        negative_share < 0.1 AS under_limit, enough_reviews AND under_limit AS kept,
        greatest(ceil(mean_reviews)::BIGINT - total_reviews, 0) AS reviews_short
    FROM {sql.summarize_reviews("reviews")}
"""


def summary_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cuisine summaries as text and return each line with the cuisine parsed from it."""
    result_dir = f"{create_scratch_dir(spark)}/result"
    write_ranking(
        with_average(summarize(read_table(spark, data_dir, "reviews"), "cuisine")),
        result_dir,
    )
    cuisine, *_ = parse_result_line(col("value"))
    return spark.read.text(result_dir).select(
        cuisine, col("value").alias("result_line")
    )


SUMMARY_TEXT_LINES_SQL = f"SELECT cuisine, {sql.RESULT_LINE} AS result_line FROM {sql.summarize_reviews('reviews')}"


def summary_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a reporting cube of counts and scores by cuisine, city and year, with all subtotals."""
    return compute_subtotals(
        read_table(spark, data_dir, "reviews"),
        read_table(spark, data_dir, "restaurants"),
    )


SUMMARY_SUBTOTALS_SQL = f"""
    SELECT grouping(cuisine) = 1 AS all_cuisines, grouping(city) = 1 AS all_cities,
        grouping(review_year) = 1 AS all_years, cuisine, city, review_year, count(*) AS total_reviews,
        {sql.NEGATIVE_REVIEWS} AS negative_reviews, sum({sql.SIGNED_POINTS})::BIGINT AS score,
        score / total_reviews AS avg_points
    FROM (SELECT *, year(reviewed_at)::INT AS review_year FROM {sql.REVIEWS_WITH_LOCATION} WHERE {sql.IS_SCORABLE})
    GROUP BY CUBE (cuisine, city, review_year) HAVING count(*) > 0
"""


def cuisine_family_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up review totals for comparison across the hierarchy of spelling variants, cuisines and families."""
    return summarize_families(
        read_table(spark, data_dir, "reviews"),
        read_table(spark, data_dir, "cuisine_links"),
    )


CUISINE_FAMILY_SUMMARY_SQL = f"""
    WITH RECURSIVE walks(cuisine, family, distance) AS (
        SELECT DISTINCT cuisine, cuisine, 0 FROM reviews
        UNION
        SELECT walks.cuisine, parent_cuisine, distance + 1
        FROM walks JOIN cuisine_links ON cuisine_links.cuisine = family
        WHERE parent_cuisine IS NOT NULL AND distance < (SELECT count(*) FROM cuisine_links)
    )
    SELECT family, count(DISTINCT cuisine) AS member_cuisines, max(distance) AS max_distance,
        count(*) AS total_reviews, {sql.NEGATIVE_REVIEWS} AS negative_reviews,
        sum(signed_points)::BIGINT AS score, score / total_reviews AS avg_points
    FROM {sql.SCORABLE_REVIEWS}
    JOIN (SELECT cuisine, family, min(distance) AS distance FROM walks GROUP BY ALL) USING (cuisine)
    GROUP BY family
"""
