"""Aggregations that join reviews to the restaurant directory.

The directory grows with the data, and one restaurant may account for a large share of all reviews. Reviews are
always pre-aggregated by restaurant, so the join has no hot keys whichever strategy Spark picks by size.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, grouping, lit, trim, when, year

from platescore.functions.spelling import clean_name, intended_label
from platescore.operators.redelivery import deduplicate_reviews
from platescore.operators.summary import (
    TOTAL_COLUMNS,
    roll_up,
    summarize,
    rollup_aggregates,
    with_average,
)


def look_up(summary: DataFrame, restaurants: DataFrame, *columns: str) -> DataFrame:
    """Left join directory columns on ``restaurant_id``; they are null for a null or unknown id."""
    return summary.join(
        restaurants.select("restaurant_id", *columns), "restaurant_id", "left"
    )


def summarize_districts(reviews: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Compute totals by city, district and cuisine."""
    enriched = look_up(
        summarize(reviews, "restaurant_id", "cuisine"), restaurants, "city", "district"
    )
    return roll_up(enriched, "city", "district", "cuisine")


def compute_subtotals(reviews: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Compute a cube of totals by cuisine, city and year. Grouping flags distinguish subtotals from real nulls."""
    flags = {
        "cuisine": "all_cuisines",
        "city": "all_cities",
        "review_year": "all_years",
    }
    by_restaurant = summarize(
        reviews, "restaurant_id", "cuisine", year("reviewed_at").alias("review_year")
    )
    # The cube expands each row into eight, so pre-aggregate to its finest grain instead of passing raw reviews.
    cube = (
        roll_up(look_up(by_restaurant, restaurants, "city"), *flags)
        .cube(*flags)
        .agg(
            *(
                (grouping(dimension) == 1).alias(flag)
                for dimension, flag in flags.items()
            ),
            *rollup_aggregates()
        )
    )
    return with_average(cube.select(*flags.values(), *flags, *TOTAL_COLUMNS))


def summarize_cleaned(reviews: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Compute totals by cuisine after deduplicating reviews and normalizing cuisine names and labels.

    A missing cuisine falls back to the restaurant's cuisine.
    """
    deduped = deduplicate_reviews(
        reviews, "restaurant_id", "cuisine", "evaluation", "points"
    )
    is_cuisine_missing = coalesce(trim("cuisine"), lit("")) == ""
    by_spelling = summarize(
        deduped.withColumn("evaluation", intended_label(col("evaluation"))),
        when(~is_cuisine_missing, col("cuisine")).alias("spelling"),
        when(is_cuisine_missing, col("restaurant_id")).alias("restaurant_id"),
    )
    # Reviews with a cuisine share a null join key, but are already aggregated to one row per spelling.
    enriched = look_up(by_spelling, restaurants, "cuisine")
    return roll_up(
        enriched.withColumn("cuisine", clean_name(coalesce("spelling", "cuisine"))),
        "cuisine",
    )
