"""Tests for individual streaming jobs, with reviews delivered in small batches."""

import itertools
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import count

from platescore.sources.delivery import deliver_rows
from platescore.streaming.alerts import ReviewBursts
from platescore.streaming.each_batch import MicroBatchQueryJob
from platescore.streaming.job import MAX_EPOCH_SECONDS, StreamJob
from platescore.streaming.period_rankings import EventTimeWeeklyRanking
from platescore.streaming.restaurant_tracking import (
    HeavyHitterRestaurants,
    DecayedScores,
)
from platescore.streaming.window_reports import RankingChanges
from tests.support import (
    write_file_atomically,
    list_data_files,
    make_reviews_df,
    collect_tuples,
)

BASE_TIME = datetime(2025, 1, 1)
MONDAY = datetime(2024, 1, 1)


def deliver_and_catch_up(
    job: StreamJob, columns: str, rows: list[tuple], until: int = 0
) -> None:
    deliver_rows(make_reviews_df(job.spark, columns, rows).coalesce(1), job.watched_dir)
    job.catch_up(until=until)


def step_start_time(step: int) -> datetime:
    return BASE_TIME + timedelta(seconds=40 * step)


def test_week_is_finalized_one_step_after_watermark_passes_it(spark, folders):
    job = EventTimeWeeklyRanking(spark, *folders)
    columns = "review_id reviewed_at arrived_at"
    close_time = MONDAY + timedelta(days=21)
    deliver_and_catch_up(
        job,
        columns,
        [
            (1, close_time - timedelta(microseconds=1), step_start_time(0)),
            (2, MONDAY, step_start_time(1)),
            (3, close_time, step_start_time(1)),
        ],
    )
    deliver_and_catch_up(job, columns, [(4, MONDAY, step_start_time(1))])
    week_dir = f"{job.result_dir}/rankings/week_start=2024-01-01"
    finalized_files = list_data_files(week_dir)
    deliver_and_catch_up(
        job,
        columns,
        [(5, MONDAY, step_start_time(2)), (6, close_time, step_start_time(2))],
    )
    assert collect_tuples(job.late_reviews().select("review_id")) == [(5,)]
    assert (
        dict(collect_tuples(job.results().select("week_start", "total_reviews")))[
            date(2024, 1, 1)
        ]
        == 2
    )
    assert finalized_files and list_data_files(week_dir) == finalized_files


def test_late_review_merges_two_bursts_but_duplicate_does_not(spark, folders):
    def make_reviews(*ids_and_minutes):
        return [
            (review_id, 1, 1, MONDAY + timedelta(minutes=minutes))
            for review_id, minutes in ids_and_minutes
        ]

    job = ReviewBursts(spark, *folders, min_reviews=2)
    columns = "review_id reviewer_id restaurant_id reviewed_at"
    deliver_and_catch_up(
        job, columns, make_reviews((1, 0), (2, 30), (3, 90), (4, 100), (5, 130.001))
    )
    deliver_and_catch_up(job, columns, make_reviews((1, 60)))
    assert collect_tuples(job.results().select("total_reviews")) == [(2,), (2,)]
    deliver_and_catch_up(job, columns, make_reviews((6, 60)))
    assert collect_tuples(job.results()) == [
        (1, 1, MONDAY, MONDAY + timedelta(minutes=100), 5, 0, 0)
    ]


def test_decay_halves_weights_every_half_life_and_handles_very_old_reviews(
    spark, folders
):
    job = DecayedScores(spark, *folders)
    columns = "restaurant_id evaluation points reviewed_at"
    deliver_and_catch_up(
        job,
        columns,
        [(1, "Positive", 9, MONDAY), (1, "Positive", 1000, datetime(1, 1, 2))],
    )
    deliver_and_catch_up(
        job, columns, [(1, "Negative", 6, MONDAY - timedelta(days=90))]
    )
    assert collect_tuples(job.results()) == [
        (1, 3, MONDAY, pytest.approx(1.5), pytest.approx(4.0))
    ]


def test_all_cuisines_leave_ranking_when_none_qualify_in_window(spark, folders):
    job = RankingChanges(spark, *folders)
    rows = [
        ("Thai", label, 1, step_start_time(step))
        for step, label in ((0, "Positive"), (2, "Negative"), (3, "Positive"))
    ]
    deliver_and_catch_up(
        job, "cuisine evaluation points arrived_at", rows, until=MAX_EPOCH_SECONDS
    )
    changes_df = (
        job.results().orderBy("window_start").select("window_start", "change_kind")
    )
    assert collect_tuples(changes_df) == [
        (step_start_time(0), "entered"),
        (step_start_time(2), "left"),
        (step_start_time(3), "entered"),
    ]


def test_heavy_hitters_are_found_with_bounded_state_when_spread_across_batches_or_arriving_last(
    spark, folders
):
    job = HeavyHitterRestaurants(spark, *folders, min_share=0.1, max_error=0.05)
    infrequent_ids = itertools.count(100)
    exact_counts = Counter()
    for heavy_hitter_ids in ([1] * 25, [1] * 25, [1] * 25, [1] * 25 + [2] * 100):
        batch = heavy_hitter_ids + [next(infrequent_ids) for _ in range(30)] * 6
        exact_counts.update(batch)
        deliver_and_catch_up(
            job, "restaurant_id", [(restaurant_id,) for restaurant_id in [*batch, None]]
        )
        assert all(
            spark.read.parquet(str(file)).count() <= 21
            for file in list_data_files(job.result_dir)
        )
    heavy_hitters = collect_tuples(job.results())
    assert {restaurant_id for restaurant_id, _, _ in heavy_hitters} == {1, 2}
    for restaurant_id, estimate, total in heavy_hitters:
        assert (
            total == exact_counts.total()
            and 0 <= exact_counts[restaurant_id] - estimate <= 0.05 * total
        )


def test_empty_micro_batch_produces_no_output(spark, folders):
    job = MicroBatchQueryJob(
        spark, *folders, lambda lines_df: lines_df.select(count("*").alias("lines"))
    )
    for index, lines in enumerate([["a", "b"], [], ["c"]]):
        write_file_atomically(
            job.watched_dir, f"{index}.json", lines, modified=1000 + index
        )
    job.catch_up(max_files=1)
    assert sorted(collect_tuples(job.results())) == [(0, 2), (2, 1)]
