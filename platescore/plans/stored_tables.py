"""Queries that run an export or incremental table update and read back the output."""

from pyspark.sql import DataFrame, SparkSession

from platescore.jobs.monthly_rankings import MonthlyRankings
from platescore.jobs.monthly_summaries import MonthlySummaries
from platescore.jobs.review_export import export_ranked_reviews, read_export
from platescore.jobs.review_store import ReviewStore
from platescore.operators.ranking import TEN_PERCENT_LIMIT
from platescore.plans import sql
from platescore.plans.replay import split_by_arrival_interval
from platescore.sources.scratch import create_scratch_dir
from platescore.sources.tables import read_table


def ranked_cuisine_review_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the reviews of ranked cuisines, with signed points and cuisine rank."""
    export_dir = f"{create_scratch_dir(spark)}/export"
    export_ranked_reviews(
        read_table(spark, data_dir, "reviews"), export_dir, TEN_PERCENT_LIMIT
    )
    return read_export(spark, export_dir)


RANKED_CUISINE_REVIEW_EXPORT_SQL = f"""
    SELECT review_id, counted.cuisine, evaluation, review_text, signed_points, place, avg_points
    FROM {sql.SCORABLE_REVIEWS} AS counted
    JOIN {sql.rank_reviews("reviews")} AS kept ON kept.cuisine IS NOT DISTINCT FROM counted.cuisine
"""


def incremental_summary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly cuisine summaries after incrementally merging reviews in two-minute arrival batches."""
    reviews = read_table(spark, data_dir, "reviews").select(
        *MonthlySummaries.review_columns
    )
    summaries = MonthlySummaries(spark, create_scratch_dir(spark))
    for batch_id, batch_df in split_by_arrival_interval(reviews, seconds=120):
        summaries.merge(batch_df, batch_id)
    return summaries.read()


INCREMENTAL_SUMMARY_MERGE_SQL = f"""
    SELECT date_trunc('month', reviewed_at)::DATE AS review_month, cuisine, count(*) AS total_reviews,
        {sql.NEGATIVE_REVIEWS} AS negative_reviews, sum(signed_points)::BIGINT AS score,
        score / total_reviews AS avg_points, count(DISTINCT {sql.interval_start(120)}) AS loads,
        max(arrived_at) AS last_arrived_at
    FROM {sql.SCORABLE_REVIEWS} GROUP BY 1, 2
"""


def apply_review_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge moderator upserts and deletes into the review store and return the current row for each review."""
    store = ReviewStore(spark, create_scratch_dir(spark))
    store.add_reviews(read_table(spark, data_dir, "reviews"))
    store.merge_edits(read_table(spark, data_dir, "review_edits"))
    return store.read()


APPLY_REVIEW_EDITS_SQL = f"SELECT * FROM {sql.EDITED_REVIEWS}"


def monthly_ranking_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published monthly rankings after backfilling only the months affected by edits."""
    reviews = read_table(spark, data_dir, "reviews")
    rankings = MonthlyRankings(spark, create_scratch_dir(spark), TEN_PERCENT_LIMIT)
    rankings.publish(reviews)
    rankings.backfill(
        reviews, read_table(spark, data_dir, "review_edits"), backfill_no=1
    )
    return rankings.read()


MONTHLY_RANKING_BACKFILL_SQL = f"""
    WITH touched AS (
        SELECT reviewed_at FROM {sql.DEDUPLICATED_REVIEWS} SEMI JOIN {sql.LATEST_EDITS} USING (review_id)
        UNION ALL SELECT reviewed_at FROM {sql.LATEST_EDITS} WHERE edit_kind = 'upsert'
    )
    SELECT *, review_month IN (SELECT review_month FROM {sql.assign_periods("touched")}) AS rewritten
    FROM {sql.rank_reviews(sql.assign_periods(sql.EDITED_REVIEWS), "review_month")}
"""
