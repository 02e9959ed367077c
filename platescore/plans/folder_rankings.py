"""Batch, micro-batch and windowed ranking queries over a directory of JSON reviews."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from platescore.jobs.folder_ranking import rank_folder, rank_folder_by_schema
from platescore.operators.ranking import NO_NEGATIVE_SHARE_LIMIT, TEN_PERCENT_LIMIT
from platescore.plans import sql
from platescore.plans.replay import (
    arrived_by,
    create_job_folders,
    folders_with_lines,
    job_folders,
    line_folder,
    approx_median_arrival,
    run_to_end,
    run_with_restart,
    make_timestamped_delivery,
    table_glob_path,
)
from platescore.sources.delivery import deliver_lines
from platescore.sources.result_text import read_ranking, read_ranking_lines
from platescore.sources.scratch import create_scratch_dir, transient_dir
from platescore.sources.tables import read_table
from platescore.streaming.folder_ranking import FolderRankingStream
from platescore.streaming.job import MAX_EPOCH_SECONDS
from platescore.streaming.repairs import RepairableRanking
from platescore.streaming.windows import (
    FORTY_SECOND_WINDOWS,
    THREE_SECOND_BATCHES,
    WindowSpec,
)


def _run_batch_rankings(
    spark: SparkSession, data_dir: str, *limits: float, fractional: bool = False
) -> str:
    """Rank ``review_lines`` once per limit, overwriting the same output directory, and return its path."""
    result_dir = f"{create_scratch_dir(spark)}/result"
    with line_folder(spark, data_dir) as input_dir:
        for limit in limits:
            rank_folder(spark, input_dir, result_dir, limit, fractional=fractional)
    return result_dir


def batch_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cuisines with at least the mean review count by net points per review over the full feed."""
    return read_ranking(
        spark, _run_batch_rankings(spark, data_dir, NO_NEGATIVE_SHARE_LIMIT)
    )


BATCH_RANKING_SQL = f"SELECT * FROM {sql.rank_reviews(sql.FOLDER_REVIEWS, limit=10)}"


def batch_ranking_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output lines after a rerun with a stricter negative share limit overwrites the first run."""
    return read_ranking_lines(
        spark,
        _run_batch_rankings(
            spark, data_dir, NO_NEGATIVE_SHARE_LIMIT, TEN_PERCENT_LIMIT
        ),
    )


BATCH_RANKING_RERUN_SQL = f"""
    SELECT row_number() OVER (ORDER BY avg_points DESC, cuisine NULLS LAST) AS line_no, * EXCLUDE (place)
    FROM {sql.rank_reviews(sql.FOLDER_REVIEWS)}
"""


def fractional_points_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the full feed, including reviews with fractional points such as 7.5."""
    return read_ranking(
        spark,
        _run_batch_rankings(spark, data_dir, TEN_PERCENT_LIMIT, fractional=True),
        fractional=True,
    )


FRACTIONAL_POINTS_RANKING_SQL = f"""
    WITH fractional AS (SELECT cuisine, evaluation, fractional_points AS points FROM {sql.FOLDER_REVIEWS})
    SELECT * FROM {sql.rank_reviews("fractional", score_type="DOUBLE")}
"""


def inferred_schema_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the full feed using schema inference, so fractional and quoted points are scored."""
    result_dir = f"{create_scratch_dir(spark)}/result"
    with line_folder(spark, data_dir) as input_dir:
        schema = rank_folder_by_schema(spark, input_dir, result_dir)
    points_type = (
        schema["points"].dataType.simpleString() if "points" in schema.names else None
    )
    points_type = points_type if points_type in ("bigint", "double") else "string"
    return read_ranking(spark, result_dir, fractional=True).withColumn(
        "points_type", lit(points_type)
    )


INFERRED_SCHEMA_RANKING_SQL = f"""
    WITH spelled AS (SELECT *, review ->> '$.points' AS spelling FROM {sql.FOLDER_REVIEWS}),
    scored AS (
        SELECT cuisine, evaluation,
            CASE WHEN regexp_full_match(spelling, '-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][-+]?[0-9]+)?')
                THEN try_cast(spelling AS DOUBLE) END AS points
        FROM spelled
    )
    SELECT *, (
        SELECT CASE WHEN count(spelling) = 0 THEN 'string' WHEN count(spelling) = count(points) THEN 'bigint'
            WHEN count(spelling) = count(fractional_points) THEN 'double' ELSE 'string' END
        FROM spelled
    ) AS points_type
    FROM {sql.rank_reviews("scored", limit=10, score_type="DOUBLE")}
"""


def _run_ranking_stream(
    spark: SparkSession, data_dir: str, windows: WindowSpec, limit: float
) -> DataFrame:
    with folders_with_lines(spark, data_dir, windows.interval) as folders:
        return run_to_end(
            FolderRankingStream(
                spark, *folders, windows=windows, max_negative_share=limit
            )
        )


def _run_ranking_stream_with_restart(
    spark: SparkSession, data_dir: str, windows: WindowSpec
) -> DataFrame:
    lines_df = read_table(spark, data_dir, "review_lines")
    with job_folders(spark) as folders:
        job = FolderRankingStream(
            spark, *folders, windows=windows, max_negative_share=TEN_PERCENT_LIMIT
        )
        return run_with_restart(
            job,
            {job.watched_dir: lines_df},
            make_timestamped_delivery(windows.interval),
        )


def _to_batch_rankings(rankings_df: DataFrame) -> DataFrame:
    return rankings_df.withColumnRenamed("window_start", "batch_start").drop(
        "window_end"
    )


def _window_rankings_sql(slide: int, limit: float) -> str:
    windowed_sql = sql.assign_windows(sql.STREAMED_REVIEWS, 40, slide)
    return f"SELECT * FROM {sql.rank_reviews(windowed_sql, 'window_start, window_end', limit)}"


def microbatch_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each 3-second micro-batch, using its own mean review count as the volume threshold."""
    return _to_batch_rankings(
        _run_ranking_stream(
            spark, data_dir, THREE_SECOND_BATCHES, NO_NEGATIVE_SHARE_LIMIT
        )
    )


MICROBATCH_RANKING_SQL = f"SELECT * FROM {sql.rank_reviews(sql.assign_batches(sql.STREAMED_REVIEWS), 'batch_start', 10)}"


def tumbling_window_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cuisines in tumbling windows of four 10-second intervals."""
    return _run_ranking_stream(
        spark, data_dir, FORTY_SECOND_WINDOWS, NO_NEGATIVE_SHARE_LIMIT
    )


TUMBLING_WINDOW_RANKING_SQL = _window_rankings_sql(slide=40, limit=10)


def sliding_window_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cuisines in 40-second windows with a 20-second slide, so each review falls in two windows."""
    return _run_ranking_stream(
        spark, data_dir, WindowSpec(interval=10, width=4, slide=2), TEN_PERCENT_LIMIT
    )


SLIDING_WINDOW_RANKING_SQL = _window_rankings_sql(slide=20, limit=0.1)


def gapped_window_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cuisines in 40-second windows with a 60-second slide. Reviews between windows are excluded."""
    return _run_ranking_stream(
        spark, data_dir, WindowSpec(interval=10, width=4, slide=6), TEN_PERCENT_LIMIT
    )


GAPPED_WINDOW_RANKING_SQL = _window_rankings_sql(slide=60, limit=0.1)


def microbatch_ranking_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the micro-batch rankings after stopping the job halfway and restarting from its checkpoint."""
    return _to_batch_rankings(
        _run_ranking_stream_with_restart(spark, data_dir, THREE_SECOND_BATCHES)
    )


MICROBATCH_RANKING_RESTART_SQL = f"SELECT * FROM {sql.rank_reviews(sql.assign_batches(sql.STREAMED_REVIEWS), 'batch_start')}"


def window_ranking_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the window rankings after a mid-window restart. The open window retains its earlier reviews."""
    return _run_ranking_stream_with_restart(spark, data_dir, FORTY_SECOND_WINDOWS)


WINDOW_RANKING_RESTART_SQL = _window_rankings_sql(slide=40, limit=0.1)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the window rankings after replaying repairs of quarantined lines into their original windows."""
    job = RepairableRanking(
        spark, *create_job_folders(spark, table_glob_path(data_dir, "review_lines"))
    )
    job.catch_up(until=MAX_EPOCH_SECONDS)
    job.replay(read_table(spark, data_dir, "line_repairs"))
    return job.results()


_REPAIRED_LINES = "(SELECT *, repaired_line AS raw_line FROM line_repairs WHERE repaired_line IS NOT NULL)"

QUARANTINE_REPLAY_SQL = f"""
    WITH repaired AS (
        SELECT line_id, cuisine, evaluation, points FROM {sql.decode_lines(_REPAIRED_LINES)} WHERE status = 'ok'
        QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY repaired_at DESC, repair_id DESC) = 1
    ),
    refused AS (SELECT line_id, arrived_at FROM {sql.DECODED_LINES} WHERE status IN ('malformed', 'unscorable')),
    counted AS (
        SELECT arrived_at, cuisine, evaluation, points, false AS replayed FROM {sql.STREAMED_REVIEWS}
        UNION ALL SELECT arrived_at, cuisine, evaluation, points, true FROM refused JOIN repaired USING (line_id)
    ),
    windowed AS {sql.assign_windows("counted")}
    SELECT * FROM {sql.rank_reviews("windowed", "window_start", limit=10)}
    JOIN (SELECT window_start, count(*) FILTER (replayed) AS replayed_lines FROM windowed GROUP BY ALL)
        USING (window_start)
"""


def live_clock_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a micro-batch job and a windowed job on wall-clock time, delivering the feed in two parts.

    No data follows the second delivery, so only the clock can close the final windows. Window assignment
    depends on timing. The ``job`` column identifies which job produced each row.
    """
    lines_df = read_table(spark, data_dir, "review_lines")
    in_first_half = arrived_by(approx_median_arrival(lines_df))
    window_specs = {
        "batch": WindowSpec(interval=1),
        "window": WindowSpec(interval=1, width=2, slide=2),
    }
    with transient_dir(spark) as watched_dir, ExitStack() as stack:
        jobs = {
            name: FolderRankingStream(
                spark,
                *create_job_folders(spark, watched_dir),
                windows=windows,
                timed_from_start=True,
            )
            for name, windows in window_specs.items()
        }
        for job in jobs.values():
            stack.callback(job.start().stop)
        for arrival_filter in (in_first_half, ~in_first_half):
            deliver_lines(lines_df.where(arrival_filter), watched_dir)
        for job in jobs.values():
            job.drain()
    batch_df, window_df = (
        job.results().select(lit(name).alias("job"), "*") for name, job in jobs.items()
    )
    return batch_df.unionByName(window_df)
