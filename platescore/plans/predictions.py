"""Queries for fitted ratings and for prediction models trained on reviews written before Q4 2024."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from platescore.models.head_to_head import fit_cuisine_strengths
from platescore.models.points_estimate import estimate_points
from platescore.models.reviewer_effects import compute_adjusted_scores
from platescore.models.suggestions import suggest_cuisines
from platescore.models.text_labels import predict_labels_from_text
from platescore.models.volume_forecast import forecast_volumes
from platescore.plans import sql
from platescore.sources.tables import read_table

TRAIN_BEFORE = date(2024, 10, 1)


def reviewer_adjusted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's score adjusted for reviewer bias."""
    return compute_adjusted_scores(read_table(spark, data_dir, "reviews"))


def _effects_sql(step: int) -> str:
    fitted_key, fixed_key = (
        ("restaurant_id", "reviewer_id")
        if step % 2
        else ("reviewer_id", "restaurant_id")
    )
    return f"""effects_{step + 1} AS (
        SELECT {fitted_key}, sum(signed_points - mean - effect) / (count(*) + 5) AS effect
        FROM named JOIN effects_{step} USING ({fixed_key}) GROUP BY ALL
    )"""


REVIEWER_ADJUSTED_SCORES_SQL = f"""
    WITH named AS MATERIALIZED (
        SELECT reviewer_id, restaurant_id, signed_points, avg(signed_points) OVER () AS mean
        FROM {sql.SCORABLE_REVIEWS} WHERE reviewer_id IS NOT NULL AND restaurant_id IS NOT NULL
    ),
    effects_0 AS (SELECT DISTINCT restaurant_id, 0 AS effect FROM named),
    {", ".join(map(_effects_sql, range(20)))}
    SELECT restaurant_id, count(*) AS total_reviews, avg(signed_points) AS avg_points, mean + effect AS adjusted_points
    FROM named JOIN effects_20 USING (restaurant_id) GROUP BY ALL
"""


def cuisine_head_to_head_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Bradley-Terry strengths from pairwise cuisine comparisons among reviewers who reviewed both."""
    return fit_cuisine_strengths(read_table(spark, data_dir, "reviews"))


def _strengths_sql(step: int) -> str:
    return f"""strengths_{step + 1} AS MATERIALIZED (
        SELECT own.cuisine, sum(played)::BIGINT AS matches, sum(won)::DOUBLE AS wins,
            (sum(won) + 0.5) / (sum(played / (own.strength + rival.strength)) + 1 / (own.strength + 1)) AS strength
        FROM pairs JOIN strengths_{step} AS own USING (cuisine) JOIN strengths_{step} AS rival ON rival.cuisine = other
        GROUP BY own.cuisine, own.strength
    )"""


CUISINE_HEAD_TO_HEAD_STRENGTH_SQL = f"""
    WITH tastes AS {sql.summarize_reviews("reviews", "reviewer_id, cuisine")},
    pairs AS MATERIALIZED (
        SELECT own.cuisine, rival.cuisine AS other, count(*) AS played,
            sum((sign(own.avg_points - rival.avg_points) + 1) / 2) AS won
        FROM tastes AS own JOIN tastes AS rival USING (reviewer_id) WHERE own.cuisine <> rival.cuisine GROUP BY ALL
    ),
    strengths_0 AS (SELECT DISTINCT cuisine, 1::DOUBLE AS strength FROM pairs),
    {", ".join(map(_strengths_sql, range(20)))}
    SELECT * FROM strengths_20
"""


def evaluation_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a label from the text of new reviews and of reviews without a valid evaluation."""
    return predict_labels_from_text(
        read_table(spark, data_dir, "reviews"), TRAIN_BEFORE
    )


def missing_points_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate points for Positive and Negative reviews that are new or have missing points."""
    return estimate_points(read_table(spark, data_dir, "reviews"), TRAIN_BEFORE)


def personal_cuisine_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five cuisines that each reviewer has not tried and is likely to review positively."""
    return suggest_cuisines(read_table(spark, data_dir, "reviews"), TRAIN_BEFORE)


def cuisine_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each cuisine's review volume for Q4 2024 and flag whether it meets the volume threshold."""
    reviews_df = read_table(spark, data_dir, "reviews")
    return forecast_volumes(
        reviews_df, date(2023, 1, 1), training_months=21, forecast_months=3
    )
