"""Rankings, reports and alerts updated incrementally as stored reviews are replayed as a stream."""

from pyspark.sql import DataFrame, SparkSession

from platescore.plans import sql
from platescore.plans.replay import (
    create_review_job_folders,
    folders_with_lines,
    job_folders,
    run_to_end,
    run_with_restart,
)
from platescore.sources.delivery import deliver_lines
from platescore.sources.scratch import transient_dir
from platescore.sources.tables import read_table
from platescore.streaming.alerts import (
    NegativeStreakAlerts,
    NegativeSpikeAlerts,
    ReviewBursts,
)
from platescore.streaming.current_ranking import ArchiveAndFeedRanking, EditedRanking
from platescore.streaming.job import StreamJob
from platescore.streaming.period_rankings import (
    CityLeaders,
    DeduplicatedWindowRanking,
    EventTimeWeeklyRanking,
)
from platescore.streaming.restaurant_tracking import (
    HeavyHitterRestaurants,
    DecayedScores,
)
from platescore.streaming.window_reports import (
    Leaderboard,
    PointsQuantiles,
    RankingChanges,
    RunningRanking,
)

_WINDOW_RANKINGS_SQL = sql.rank_reviews(sql.assign_windows("reviews"), "window_start")


def _read_job_reviews(job: StreamJob, data_dir: str) -> DataFrame:
    return read_table(job.spark, data_dir, "reviews").select(*job.review_columns)


def _replay_reviews(
    spark: SparkSession, data_dir: str, job_class: type[StreamJob]
) -> DataFrame:
    with job_folders(spark) as folders:
        job = job_class(spark, *folders)
        return run_with_restart(
            job, {job.watched_dir: _read_job_reviews(job, data_dir)}
        )


def running_ranking_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cumulative ranking snapshot after each 10-second arrival interval."""
    return _replay_reviews(spark, data_dir, RunningRanking)


RUNNING_RANKING_STREAM_SQL = f"""
    WITH snapshots AS (
        SELECT DISTINCT {sql.interval_start(10)} + INTERVAL 10 SECONDS AS as_of FROM {sql.SCORABLE_REVIEWS}
    ),
    covered AS (SELECT as_of, cuisine, evaluation, points FROM snapshots JOIN reviews ON arrived_at < as_of)
    SELECT * FROM {sql.rank_reviews("covered", "as_of")}
"""


def archive_and_feed_ranking_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a ranking from the ``reviews`` table and update it incrementally from the JSON feed."""
    with job_folders(spark) as folders:
        job = ArchiveAndFeedRanking(
            spark, *folders, archive=read_table(spark, data_dir, "reviews")
        )
        return run_with_restart(
            job,
            {job.watched_dir: read_table(spark, data_dir, "review_lines")},
            deliver_lines,
        )


ARCHIVE_AND_FEED_RANKING_STREAM_SQL = f"""
    WITH feed AS (SELECT cuisine, evaluation, points FROM {sql.STREAMED_REVIEWS}),
    together AS (SELECT cuisine, evaluation, points FROM reviews UNION ALL SELECT * FROM feed)
    SELECT *, (SELECT count(*) FROM feed WHERE feed.cuisine IS NOT DISTINCT FROM kept.cuisine) AS streamed_reviews
    FROM {sql.rank_reviews("together")} AS kept
"""


def event_time_ranking_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cuisines per event-time week with 14 days of allowed lateness, setting later arrivals aside."""
    with job_folders(spark) as folders:
        job = EventTimeWeeklyRanking(spark, *folders)
        return run_with_restart(
            job, {job.watched_dir: read_table(spark, data_dir, "reviews")}
        )


EVENT_TIME_RANKING_STREAM_SQL = f"""
    WITH on_time AS (
        SELECT * FROM {sql.assign_periods(sql.with_event_time_progress(sql.SCORABLE_REVIEWS))}
        WHERE newest_before IS NULL OR newest_before < week_start + INTERVAL 21 DAYS
    )
    SELECT * FROM {sql.rank_reviews("on_time", "week_start")}
"""


def deduplicated_window_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return window rankings over deduplicated reviews, keeping the first arrival of each review."""
    return _replay_reviews(spark, data_dir, DeduplicatedWindowRanking)


DEDUPLICATED_WINDOW_RANKING_SQL = f"SELECT * FROM {sql.rank_reviews(sql.assign_windows(sql.DEDUPLICATED_REVIEWS), 'window_start')}"


def city_window_leaders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three cuisines per city and 40-second window."""
    restaurants_df = read_table(spark, data_dir, "restaurants")
    return run_to_end(
        CityLeaders(spark, *create_review_job_folders(spark, data_dir), restaurants_df)
    )


CITY_WINDOW_LEADERS_STREAM_SQL = f"""
    SELECT * FROM {sql.rank_reviews(sql.assign_windows(sql.REVIEWS_WITH_LOCATION), "window_start, city")} WHERE place <= 3
"""


def leaderboard_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving table of each cuisine's latest and best rank after upserting all windows."""
    return _replay_reviews(spark, data_dir, Leaderboard)


LEADERBOARD_UPSERT_STREAM_SQL = f"""
    SELECT cuisine, max(window_start) AS last_window_start, arg_max(place, window_start) AS last_place,
        arg_max(avg_points, window_start) AS last_avg_points, min(place) AS best_place, count(*) AS windows_ranked
    FROM {_WINDOW_RANKINGS_SQL} GROUP BY cuisine
"""


def ranking_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change feed of cuisines that entered, left, rose or fell between consecutive window rankings."""
    return _replay_reviews(spark, data_dir, RankingChanges)


RANKING_CHANGE_STREAM_SQL = f"""
    WITH windows AS (
        SELECT window_start, row_number() OVER (ORDER BY window_start) AS window_no
        FROM {sql.assign_windows(sql.SCORABLE_REVIEWS)} GROUP BY window_start
    ),
    places AS (
        SELECT window_no, [cuisine] AS name, place FROM {_WINDOW_RANKINGS_SQL} JOIN windows USING (window_start)
    ),
    earlier AS (SELECT window_no + 1 AS window_no, name, place AS previous_place FROM places)
    SELECT window_start, name[1] AS cuisine,
        CASE WHEN previous_place IS NULL THEN 'entered' WHEN place IS NULL THEN 'left'
            WHEN place < previous_place THEN 'rose' ELSE 'fell' END AS change_kind,
        place, previous_place
    FROM places FULL JOIN earlier USING (window_no, name) JOIN windows USING (window_no)
    WHERE place IS DISTINCT FROM previous_place
"""


def edited_ranking_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall ranking after streaming all reviews, updates and deletes."""
    with job_folders(spark) as folders, transient_dir(spark) as edits_dir:
        job = EditedRanking(spark, *folders, edits_dir)
        reviews_df = _read_job_reviews(job, data_dir)
        edits_df = read_table(spark, data_dir, "review_edits")
        return run_with_restart(job, {job.watched_dir: reviews_df, edits_dir: edits_df})


EDITED_RANKING_STREAM_SQL = f"SELECT * FROM {sql.rank_reviews(sql.EDITED_REVIEWS)}"


def negative_spike_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect windows in the JSON feed where a cuisine's negative share is at least twice its historical baseline."""
    with folders_with_lines(
        spark, data_dir, NegativeSpikeAlerts.windows.interval
    ) as folders:
        return run_to_end(
            NegativeSpikeAlerts(
                spark, *folders, archive=read_table(spark, data_dir, "reviews")
            )
        )


NEGATIVE_SPIKE_STREAM_SQL = f"""
    WITH baseline AS (SELECT [cuisine] AS name, {sql.NEGATIVE_REVIEWS} / count(*) AS share FROM reviews GROUP BY ALL)
    SELECT window_start, cuisine, count(*) AS total_reviews, {sql.NEGATIVE_REVIEWS} AS negative_reviews,
        coalesce(share, 0) AS baseline_share
    FROM {sql.assign_windows(sql.DECODED_LINES)} LEFT JOIN baseline ON name = [cuisine]
    WHERE review IS NOT NULL GROUP BY window_start, cuisine, share
    HAVING negative_reviews >= 3 AND negative_reviews / total_reviews >= greatest(0.1, 2 * baseline_share)
"""


def negative_run_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per streak when a restaurant reaches three consecutive Negative reviews."""
    return _replay_reviews(spark, data_dir, NegativeStreakAlerts)


NEGATIVE_RUN_STREAM_SQL = f"""
    WITH runs AS (
        SELECT *, sum(CASE WHEN evaluation = 'Negative' THEN 0 ELSE 1 END)
            OVER (PARTITION BY restaurant_id ORDER BY arrived_at, review_id) AS run_no
        FROM {sql.DEDUPLICATED_REVIEWS} WHERE restaurant_id IS NOT NULL
    ),
    thirds AS (
        SELECT *, first(review_id) OVER run AS first_review_id FROM runs WHERE evaluation = 'Negative'
        WINDOW run AS (PARTITION BY restaurant_id, run_no ORDER BY arrived_at, review_id)
        QUALIFY row_number() OVER run = 3
    )
    SELECT restaurant_id, row_number() OVER (PARTITION BY restaurant_id ORDER BY arrived_at, review_id) AS alert_no,
        review_id, first_review_id, arrived_at
    FROM thirds
"""


def review_burst_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of five or more reviews per reviewer and restaurant, using a 30-minute session gap."""
    return _replay_reviews(spark, data_dir, ReviewBursts)


REVIEW_BURST_STREAM_SQL = f"""
    WITH gaps AS (
        SELECT *, lag(reviewed_at) OVER (PARTITION BY reviewer_id, restaurant_id ORDER BY reviewed_at) AS previous
        FROM {sql.DEDUPLICATED_REVIEWS}
        WHERE reviewer_id IS NOT NULL AND restaurant_id IS NOT NULL AND reviewed_at IS NOT NULL
    ),
    bursts AS (
        SELECT *, sum(CASE WHEN reviewed_at > previous + INTERVAL 30 MINUTES THEN 1 ELSE 0 END)
            OVER (PARTITION BY reviewer_id, restaurant_id ORDER BY reviewed_at) AS burst_no
        FROM gaps
    )
    SELECT reviewer_id, restaurant_id, min(reviewed_at) AS first_reviewed_at, max(reviewed_at) AS last_reviewed_at,
        count(*) AS total_reviews, {sql.NEGATIVE_REVIEWS} AS negative_reviews,
        coalesce(sum({sql.SIGNED_POINTS}), 0)::BIGINT AS score
    FROM bursts GROUP BY reviewer_id, restaurant_id, burst_no HAVING count(*) >= 5
"""


def decayed_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's average points, weighted by exponential decay with a 90-day half-life."""
    return _replay_reviews(spark, data_dir, DecayedScores)


DECAYED_SCORE_STREAM_SQL = f"""
    WITH weighted AS (
        SELECT *, epoch(max(reviewed_at) OVER (PARTITION BY restaurant_id) - reviewed_at) / 86400 AS age,
            pow(0.5, age / 90) AS weight
        FROM {sql.SCORABLE_REVIEWS} WHERE restaurant_id IS NOT NULL AND reviewed_at <= arrived_at
    )
    SELECT restaurant_id, count(*) AS total_reviews, max(reviewed_at) AS latest_reviewed_at, sum(weight) AS weight_sum,
        CASE WHEN abs(sum(weight * signed_points) / weight_sum) > 1e-9
            THEN sum(weight * signed_points) / weight_sum ELSE 0 END AS decayed_avg_points
    FROM weighted GROUP BY restaurant_id
"""


def approx_points_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of signed points per cuisine and 40-second window."""
    return run_to_end(
        PointsQuantiles(spark, *create_review_job_folders(spark, data_dir))
    )


def approx_busy_restaurants_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter restaurants (at least 0.2% of reviews) without keeping a counter for every restaurant."""
    return _replay_reviews(spark, data_dir, HeavyHitterRestaurants)
