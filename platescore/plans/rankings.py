"""Ranking queries over the ``reviews`` table with alternative keys, groupings and thresholds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from platescore.operators.directory import (
    look_up,
    summarize_cleaned,
    summarize_districts,
)
from platescore.operators.history import (
    summarize_months,
    summarize_trailing_days,
    summarize_weeks,
    compute_weekly_streaks,
    with_monthly_movement,
)
from platescore.operators.ranking import (
    TEN_PERCENT_LIMIT,
    RANKING_METRICS,
    rank,
    rank_distributed,
    rank_top_n,
)
from platescore.operators.ranking_variants import (
    compare_ranking_modes,
    get_top_cuisines_per_reviewer,
    rank_by_thresholds,
)
from platescore.operators.summary import summarize
from platescore.plans import sql
from platescore.sources.tables import read_table

_OF_RESTAURANTS_SQL = "(SELECT * FROM reviews WHERE restaurant_id IS NOT NULL)"


def _read_reviews_with_restaurant_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews").where(
        col("restaurant_id").isNotNull()
    )


def cleaned_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cuisines after deduplicating reviews, normalizing text and looking up missing cuisines."""
    summary_df = summarize_cleaned(
        read_table(spark, data_dir, "reviews"),
        read_table(spark, data_dir, "restaurants"),
    )
    return rank(summary_df, max_negative_share=TEN_PERCENT_LIMIT)


def _normalize_text_sql(text: str) -> str:
    return f"nullif(lower(regexp_replace(trim(nfc_normalize({text}), ' '), ' +', ' ', 'g')), '')"


CLEANED_RANKING_SQL = f"""
    WITH cleaned AS (
        SELECT coalesce({_normalize_text_sql("once.cuisine")}, {_normalize_text_sql("restaurants.cuisine")}) AS cuisine, points,
            CASE {_normalize_text_sql("evaluation")} WHEN 'positive' THEN 'Positive' WHEN 'negative' THEN 'Negative' END
                AS evaluation
        FROM {sql.DEDUPLICATED_REVIEWS} AS once LEFT JOIN restaurants USING (restaurant_id)
    )
    SELECT * FROM {sql.rank_reviews("cleaned")}
"""


def negative_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cuisines under six negative share limits to compare what each one filters out."""
    return rank_by_thresholds(
        summarize(read_table(spark, data_dir, "reviews"), "cuisine"),
        (2, 5, 10, 20, 100, 1000),
    )


NEGATIVE_LIMIT_SWEEP_SQL = " UNION ALL ".join(
    f"SELECT {percent} AS limit_percent, * FROM {sql.rank_reviews('reviews', limit=percent / 100)}"
    for percent in (2, 5, 10, 20, 100, 1000)
)


def restaurant_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a global ranking keyed by restaurant instead of cuisine."""
    summary_df = summarize(
        _read_reviews_with_restaurant_id(spark, data_dir), "restaurant_id"
    )
    return rank_distributed(summary_df, "restaurant_id", TEN_PERCENT_LIMIT)


RESTAURANT_RANKING_SQL = (
    f"SELECT * FROM {sql.rank_reviews(_OF_RESTAURANTS_SQL, key='restaurant_id')}"
)


def top_restaurants_per_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 eligible restaurants per cuisine, with their names."""
    summary_df = summarize(
        _read_reviews_with_restaurant_id(spark, data_dir), "cuisine", "restaurant_id"
    )
    top_df = rank_top_n(
        summary_df,
        "restaurant_id",
        ["cuisine"],
        places=10,
        max_negative_share=TEN_PERCENT_LIMIT,
    )
    enriched_df = look_up(
        top_df, read_table(spark, data_dir, "restaurants"), "restaurant_name"
    )
    return enriched_df.select(
        "cuisine", "restaurant_id", "restaurant_name", *RANKING_METRICS
    )


TOP_RESTAURANTS_PER_CUISINE_SQL = f"""
    SELECT best.cuisine, restaurant_id, restaurant_name, place, total_reviews, negative_reviews, score, avg_points
    FROM {sql.rank_reviews(_OF_RESTAURANTS_SQL, "cuisine", key="restaurant_id")} AS best
    LEFT JOIN restaurants USING (restaurant_id) WHERE place <= 10
"""


def district_cuisine_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cuisines within each city district, using its own mean review count as the volume threshold."""
    summary_df = summarize_districts(
        read_table(spark, data_dir, "reviews"),
        read_table(spark, data_dir, "restaurants"),
    )
    return rank(summary_df, ["city", "district"], TEN_PERCENT_LIMIT)


DISTRICT_CUISINE_RANKING_SQL = (
    f"SELECT * FROM {sql.rank_reviews(sql.REVIEWS_WITH_LOCATION, 'city, district')}"
)


def reviewer_favourite_cuisines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reviewer's top-ranked cuisine, based on their own reviews."""
    return get_top_cuisines_per_reviewer(
        read_table(spark, data_dir, "reviews"), TEN_PERCENT_LIMIT
    )


REVIEWER_FAVOURITE_CUISINES_SQL = f"""
    SELECT reviewer_id, cuisine, cuisines_tried, total_reviews, negative_reviews, score, avg_points
    FROM {sql.rank_reviews("reviews", "reviewer_id")}
    JOIN (SELECT reviewer_id, count(DISTINCT [cuisine]) AS cuisines_tried FROM {sql.SCORABLE_REVIEWS} GROUP BY ALL)
        USING (reviewer_id)
    WHERE place = 1
"""


def monthly_ranking_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cuisines per calendar month and add the month-over-month rank change."""
    monthly_summary_df = summarize_months(read_table(spark, data_dir, "reviews"))
    return with_monthly_movement(
        rank(monthly_summary_df, ["review_month"], TEN_PERCENT_LIMIT)
    )


MONTHLY_RANKING_MOVEMENT_SQL = f"""
    WITH months AS {sql.rank_reviews(sql.assign_periods("reviews"), "review_month")}
    SELECT months.*, earlier.place AS previous_place, earlier.place - months.place AS places_gained
    FROM months LEFT JOIN months AS earlier ON earlier.cuisine IS NOT DISTINCT FROM months.cuisine
        AND earlier.review_month + INTERVAL 1 MONTH = months.review_month
"""


def trailing_28_day_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily rankings over a trailing 28-day event-time window."""
    return rank(
        summarize_trailing_days(read_table(spark, data_dir, "reviews"), 28),
        ["as_of"],
        TEN_PERCENT_LIMIT,
    )


TRAILING_28_DAY_RANKING_SQL = f"""
    WITH periods AS (
        SELECT * FROM (SELECT *, reviewed_at::DATE + unnest(range(28))::INT AS as_of FROM reviews)
        WHERE as_of IN (SELECT reviewed_at::DATE FROM {sql.SCORABLE_REVIEWS})
    )
    SELECT * FROM {sql.rank_reviews("periods", "as_of")}
"""


def weekly_ranking_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cuisine's weeks ranked, weeks ranked first and longest streak of consecutive ranked weeks."""
    return compute_weekly_streaks(
        rank(
            summarize_weeks(read_table(spark, data_dir, "reviews")),
            ["week_start"],
            TEN_PERCENT_LIMIT,
        )
    )


WEEKLY_RANKING_STREAKS_SQL = f"""
    WITH weeks AS (
        SELECT *, lag(week_start) OVER (PARTITION BY cuisine ORDER BY week_start) AS week_before
        FROM {sql.rank_reviews(sql.assign_periods("reviews"), "week_start")}
    ),
    streaks AS (
        SELECT *, max(week_start) FILTER (week_before IS DISTINCT FROM week_start - 7)
            OVER (PARTITION BY cuisine ORDER BY week_start) AS began, (week_start - began) // 7 + 1 AS length
        FROM weeks
    )
    SELECT cuisine, count(*) AS weeks_ranked, count(*) FILTER (place = 1) AS weeks_led,
        max(length) AS longest_streak, first(began ORDER BY length DESC, began) AS streak_start
    FROM streaks GROUP BY cuisine
"""


def ranking_mode_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cuisine's overall, per-batch and per-window ranks on the same reviews."""
    reviews_df = read_table(spark, data_dir, "reviews")
    return compare_ranking_modes(
        reviews_df,
        batch_seconds=3,
        window_seconds=40,
        max_negative_share=TEN_PERCENT_LIMIT,
    )


RANKING_MODE_COMPARISON_SQL = f"""
    SELECT cuisine, min(overall) AS overall_place, count(in_batch) AS batches_ranked,
        min(in_batch) AS best_batch_place, count(in_window) AS windows_ranked, min(in_window) AS best_window_place
    FROM (
        SELECT cuisine, place AS overall FROM {sql.rank_reviews("reviews")}
        UNION ALL BY NAME
        SELECT cuisine, place AS in_batch FROM {sql.rank_reviews(sql.assign_batches("reviews"), "batch_start")}
        UNION ALL BY NAME
        SELECT cuisine, place AS in_window FROM {sql.rank_reviews(sql.assign_windows("reviews"), "window_start")}
    )
    GROUP BY cuisine
"""
