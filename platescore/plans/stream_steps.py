"""Queries for each stage of the streaming ranking pipeline: source, micro-batches, windows, sink and recovery."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, median, struct

from platescore.functions.times import interval_start
from platescore.operators.ranking import rank
from platescore.operators.summary import summarize
from platescore.plans import sql
from platescore.plans.replay import (
    create_review_job_folders,
    folders_with_lines,
    job_folders,
    run_to_end,
    run_with_restart,
)
from platescore.sources.result_text import read_window_lines
from platescore.sources.tables import read_table
from platescore.streaming.each_batch import MicroBatchQueryJob
from platescore.streaming.folder_ranking import FolderRankingStream
from platescore.streaming.interval_query import IntervalQueryStream
from platescore.streaming.job import MAX_EPOCH_SECONDS
from platescore.streaming.window_reports import WindowSummaries
from platescore.streaming.windows import (
    FORTY_SECOND_WINDOWS,
    THREE_SECOND_BATCHES,
    WindowSpec,
)

_OVERLAPPING = WindowSpec(interval=10, width=4, slide=2)
_TWO_MINUTES = 120


def file_stream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line streamed from the watched directory, with the arrival time of its source file."""

    def select_raw_lines(lines: DataFrame) -> DataFrame:
        return lines.select("arrived_at", "raw_line")

    with folders_with_lines(spark, data_dir) as folders:
        return run_to_end(MicroBatchQueryJob(spark, *folders, select_raw_lines)).drop(
            "batch_id"
        )


FILE_STREAM_SCAN_SQL = "SELECT arrived_at, raw_line FROM review_lines"


def microbatch_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the batch ranking query to each two-minute arrival interval in a single streaming run."""

    def rank_cuisines(reviews: DataFrame) -> DataFrame:
        return rank(summarize(reviews, "cuisine"))

    with folders_with_lines(spark, data_dir, _TWO_MINUTES) as folders:
        return run_to_end(
            IntervalQueryStream(spark, *folders, _TWO_MINUTES, rank_cuisines)
        )


MICROBATCH_TRANSFORM_SQL = f"""
    WITH batched AS (SELECT *, {sql.interval_start(_TWO_MINUTES)} AS batch_start FROM {sql.STREAMED_REVIEWS})
    SELECT * FROM {sql.rank_reviews("batched", "batch_start", limit=10)}
"""


def interval_query_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the evaluations in each 3-second batch, using a query that is unaware of batch boundaries."""
    aggregations = [
        count("*").alias("total_reviews"),
        count_distinct(struct("cuisine")).alias("cuisines"),
        median("points").alias("median_points"),
    ]
    batch_share = col("total_reviews") / F.sum("total_reviews").over(
        Window.partitionBy()
    )

    def profile_evaluations(reviews: DataFrame) -> DataFrame:
        return (
            reviews.groupBy("evaluation")
            .agg(*aggregations)
            .withColumn("batch_share", batch_share)
        )

    with folders_with_lines(spark, data_dir, THREE_SECOND_BATCHES.interval) as folders:
        return run_to_end(
            IntervalQueryStream(
                spark, *folders, THREE_SECOND_BATCHES.interval, profile_evaluations
            )
        )


INTERVAL_QUERY_STREAM_SQL = f"""
    SELECT batch_start, evaluation, count(*) AS total_reviews, count(DISTINCT [cuisine]) AS cuisines,
        median(points::DOUBLE) AS median_points, count(*) / sum(count(*)) OVER (PARTITION BY batch_start) AS batch_share
    FROM {sql.assign_batches(sql.DECODED_LINES)} WHERE review IS NOT NULL GROUP BY batch_start, evaluation
"""


def _run_ranking_stream(
    spark: SparkSession, data_dir: str, windows: WindowSpec
) -> FolderRankingStream:
    with folders_with_lines(spark, data_dir, windows.interval) as folders:
        job = FolderRankingStream(spark, *folders, windows=windows)
        job.catch_up(until=MAX_EPOCH_SECONDS)
    return job


def skip_empty_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the result lines written for each batch with a file in ``review_files`` (zero if it had no reviews)."""
    rankings = _run_ranking_stream(spark, data_dir, THREE_SECOND_BATCHES).results()
    line_counts = rankings.groupBy(col("window_start").alias("batch_start")).agg(
        count("*").alias("result_lines")
    )
    batch_start = interval_start(
        col("arrived_at"), THREE_SECOND_BATCHES.interval
    ).alias("batch_start")
    batches = read_table(spark, data_dir, "review_files").select(batch_start).distinct()
    return batches.join(line_counts, "batch_start", "left").fillna(0)


SKIP_EMPTY_BATCH_SQL = f"""
    SELECT batch_start, count(place) AS result_lines
    FROM (SELECT DISTINCT batch_start FROM {sql.assign_batches("review_files")})
    LEFT JOIN {sql.rank_reviews(sql.assign_batches(sql.STREAMED_REVIEWS), "batch_start", limit=10)} USING (batch_start)
    GROUP BY batch_start
"""


def stream_text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windowed job's text output, each line with the timestamp from its partition directory name."""
    return read_window_lines(
        spark, _run_ranking_stream(spark, data_dir, FORTY_SECOND_WINDOWS).result_dir
    )


STREAM_TEXT_SINK_SQL = f"""
    SELECT strftime(window_start, '%Y-%m-%dT%H-%M-%S') AS folder_time, {sql.RESULT_LINE} AS result_line
    FROM {sql.rank_reviews(sql.assign_windows(sql.STREAMED_REVIEWS), "window_start", limit=10)}
"""


def windowed_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cuisines over windows with a custom origin and a slide that does not evenly divide the width."""
    return _run_ranking_stream(
        spark, data_dir, WindowSpec(interval=10, width=4, slide=3, origin=10)
    ).results()


WINDOWED_RANKING_SQL = f"""
    WITH windowed AS {sql.assign_windows(sql.STREAMED_REVIEWS, width=40, slide=30, origin=10)}
    SELECT * FROM {sql.rank_reviews("windowed", "window_start, window_end", limit=10)}
"""


def _window_summaries_sql(width: int, slide: int) -> str:
    summaries = sql.summarize_reviews(
        sql.assign_windows("reviews", width, slide), "window_start, window_end, cuisine"
    )
    return f"SELECT * EXCLUDE (avg_points) FROM {summaries}"


def tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed reviews by cuisine over 40-second tumbling windows."""
    return run_to_end(
        WindowSummaries(spark, *create_review_job_folders(spark, data_dir))
    )


TUMBLING_WINDOW_SQL = _window_summaries_sql(width=40, slide=40)


def sliding_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed reviews by cuisine over 40-second windows that slide every 20 seconds."""
    return run_to_end(
        WindowSummaries(
            spark, *create_review_job_folders(spark, data_dir), windows=_OVERLAPPING
        )
    )


SLIDING_WINDOW_SQL = _window_summaries_sql(width=40, slide=20)


def checkpoint_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return window totals from a job that is stopped with four windows open and resumed from its checkpoint."""
    reviews = read_table(spark, data_dir, "reviews").select(
        *WindowSummaries.review_columns
    )
    with job_folders(spark) as folders:
        job = WindowSummaries(
            spark, *folders, windows=WindowSpec(interval=10, width=4, slide=1)
        )
        return run_with_restart(job, {job.watched_dir: reviews})


CHECKPOINT_RESUME_SQL = _window_summaries_sql(width=40, slide=10)
