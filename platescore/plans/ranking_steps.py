"""Individual ranking steps as standalone queries, for validating metrics or building downstream queries."""

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql.functions import col, count, count_if, row_number

from platescore.functions import scoring
from platescore.functions.result_lines import result_line
from platescore.jobs.folder_ranking import read_review_folder
from platescore.operators.decoding import OK, UNSCORABLE, decode_lines
from platescore.operators.ranking import (
    TEN_PERCENT_LIMIT,
    ranking_sort_order,
    has_enough_reviews,
    is_below_negative_limit,
    rank,
    with_mean_reviews,
)
from platescore.operators.summary import (
    to_nested_records,
    filter_scorable,
    summarize,
    with_average,
)
from platescore.plans import sql
from platescore.plans.replay import read_repartitioned_lines
from platescore.sources.delivery import deliver_lines
from platescore.sources.result_text import read_ranking_lines, write_ranking
from platescore.sources.scratch import create_scratch_dir
from platescore.sources.tables import read_table

_SUMMARY_SQL = sql.summarize_reviews("reviews")


def _load_cuisine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize(read_table(spark, data_dir, "reviews"), "cuisine")


def _group_reviews_by_cuisine(spark: SparkSession, data_dir: str) -> GroupedData:
    """Group all reviews by cuisine, including those excluded from rankings for missing points."""
    return read_table(spark, data_dir, "reviews").groupBy("cuisine")


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read reviews from a directory of JSON Lines files using the batch ranking's reader."""
    input_dir = create_scratch_dir(spark)
    deliver_lines(read_table(spark, data_dir, "review_lines"), input_dir)
    return read_review_folder(spark, input_dir).select(
        "cuisine", "evaluation", "points"
    )


JSON_SCAN_SQL = f"SELECT cuisine, evaluation, points FROM {sql.FOLDER_REVIEWS}"


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse lines that are JSON objects into records with the ranking fields plus ``date`` and ``ticket``."""
    decoded_df = decode_lines(
        read_repartitioned_lines(spark, data_dir),
        fractional=True,
        text_fields=["date", "ticket"],
    )
    json_objects_df = decoded_df.where(col("status").isin(OK, UNSCORABLE))
    return json_objects_df.select(
        "line_id", "cuisine", "evaluation", "points", "date", "ticket"
    )


JSON_DECODE_SQL = f"""
    SELECT line_id, cuisine, evaluation, fractional_points AS points,
        review ->> '$.date' AS date, review ->> '$.ticket' AS ticket
    FROM {sql.DECODED_LINES} WHERE review IS NOT NULL
"""


def signed_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorable review's signed contribution to its cuisine's score."""
    scorable_df = filter_scorable(read_table(spark, data_dir, "reviews"))
    return scorable_df.select(
        "review_id",
        "evaluation",
        "points",
        scoring.signed_points().alias("signed_points"),
    )


SIGNED_POINTS_SQL = (
    f"SELECT review_id, evaluation, points, signed_points FROM {sql.SCORABLE_REVIEWS}"
)


def reviews_per_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per cuisine, regardless of evaluation."""
    return _group_reviews_by_cuisine(spark, data_dir).agg(
        count("*").alias("total_reviews")
    )


REVIEWS_PER_CUISINE_SQL = (
    "SELECT cuisine, count(*) AS total_reviews FROM reviews GROUP BY cuisine"
)


def negative_review_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Negative reviews per cuisine."""
    return _group_reviews_by_cuisine(spark, data_dir).agg(
        count_if(scoring.is_negative()).alias("negative_reviews")
    )


NEGATIVE_REVIEW_COUNT_SQL = f"SELECT cuisine, {sql.NEGATIVE_REVIEWS} AS negative_reviews FROM reviews GROUP BY cuisine"


def net_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cuisine's Positive points minus its Negative points."""
    return _load_cuisine_summary(spark, data_dir).select("cuisine", "score")


NET_SCORE_SQL = f"SELECT cuisine, score FROM {_SUMMARY_SQL}"


def average_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cuisine's net points per review."""
    return with_average(_load_cuisine_summary(spark, data_dir)).select(
        "cuisine", "avg_points"
    )


AVERAGE_POINTS_SQL = f"SELECT cuisine, avg_points FROM {_SUMMARY_SQL}"


def total_review_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all scorable reviews."""
    return summarize(read_table(spark, data_dir, "reviews")).select("total_reviews")


TOTAL_REVIEW_COUNT_SQL = f"SELECT count(*) AS total_reviews FROM {sql.SCORABLE_REVIEWS}"


def distinct_cuisine_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct cuisines. Counting groups includes the null cuisine, which ``COUNT(DISTINCT)`` would skip."""
    return (
        _group_reviews_by_cuisine(spark, data_dir)
        .count()
        .select(count("*").alias("cuisines"))
    )


DISTINCT_CUISINE_COUNT_SQL = "SELECT count(DISTINCT [cuisine]) AS cuisines FROM reviews"


def mean_reviews_per_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cuisine's review count with the mean count used as the volume threshold."""
    return with_mean_reviews(_load_cuisine_summary(spark, data_dir)).select(
        "cuisine", "total_reviews", "mean_reviews"
    )


MEAN_REVIEWS_PER_CUISINE_SQL = f"""
    SELECT cuisine, total_reviews,
        (SELECT count(*) / count(DISTINCT [cuisine]) FROM {sql.SCORABLE_REVIEWS}) AS mean_reviews
    FROM {_SUMMARY_SQL}
"""


def volume_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cuisines with at least the mean review count."""
    return mean_reviews_per_cuisine(spark, data_dir).where(has_enough_reviews())


VOLUME_FILTER_SQL = (
    f"{MEAN_REVIEWS_PER_CUISINE_SQL} WHERE total_reviews >= mean_reviews"
)


def negative_ratio_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cuisines whose share of Negative reviews is strictly below 10%."""
    below_limit_df = _load_cuisine_summary(spark, data_dir).where(
        is_below_negative_limit(TEN_PERCENT_LIMIT)
    )
    return below_limit_df.select(
        "cuisine", scoring.negative_share().alias("negative_share")
    )


NEGATIVE_RATIO_FILTER_SQL = f"""
    SELECT cuisine, negative_reviews / total_reviews AS negative_share FROM {_SUMMARY_SQL} WHERE negative_share < 0.1
"""


def sort_by_avg_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cuisines, unfiltered, in ranking order."""
    position = (
        row_number()
        .over(Window.orderBy(*ranking_sort_order()))
        .cast("bigint")
        .alias("position")
    )
    return (
        with_average(_load_cuisine_summary(spark, data_dir))
        .select(position, "cuisine", "avg_points")
        .orderBy("position")
    )


SORT_BY_AVG_POINTS_SQL = f"""
    SELECT row_number() OVER (ORDER BY avg_points DESC, cuisine NULLS LAST) AS position, cuisine, avg_points
    FROM {_SUMMARY_SQL}
"""


def summary_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cuisine in the JSON feed with a struct of its four summary metrics."""
    decoded_df = decode_lines(read_repartitioned_lines(spark, data_dir))
    return to_nested_records(
        summarize(decoded_df.where(col("status") == OK), "cuisine")
    )


SUMMARY_RECORD_SQL = f"SELECT cuisine, {sql.STATS_RECORD} AS stats FROM {sql.summarize_reviews(sql.STREAMED_REVIEWS)}"


def format_result_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank and formatted output line of each ranked cuisine."""
    return rank(_load_cuisine_summary(spark, data_dir)).select(
        "place", result_line().alias("result_line")
    )


FORMAT_RESULT_LINE_SQL = f"SELECT place, {sql.RESULT_LINE} AS result_line FROM {sql.rank_reviews('reviews', limit=10)}"


def text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ranking of the ``reviews`` table as text and read it back line by line."""
    result_dir = f"{create_scratch_dir(spark)}/result"
    write_ranking(
        rank(
            _load_cuisine_summary(spark, data_dir), max_negative_share=TEN_PERCENT_LIMIT
        ),
        result_dir,
    )
    return read_ranking_lines(spark, result_dir)


TEXT_SINK_SQL = f"""
    SELECT row_number() OVER (ORDER BY avg_points DESC, cuisine NULLS LAST) AS line_no, * EXCLUDE (place)
    FROM {sql.rank_reviews("reviews")}
"""
