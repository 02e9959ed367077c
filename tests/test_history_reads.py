"""Tests that the bytes read for a small micro-batch stay bounded as a stream's history grows."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from platescore.sources.delivery import deliver_rows
from platescore.streaming.alerts import NegativeStreakAlerts, ReviewBursts
from platescore.streaming.current_ranking import EditedRanking
from platescore.streaming.job import StreamJob
from platescore.streaming.period_rankings import DeduplicatedWindowRanking

HISTORY_SIZE = 4_000


@pytest.fixture
def session(spark) -> SparkSession:
    """Return a session that writes the same number of files for any history size and tracks bytes read in Hadoop."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    # The default 64 KB read-ahead per seek biases the comparison: a short history's files are too small to fill it.
    session.conf.set("io.file.buffer.size", "512")
    session.conf.set("fs.file.impl.disable.cache", "true")
    return session


def make_sequential_reviews(spark: SparkSession, start: int, stop: int) -> DataFrame:
    """Generate reviews that arrive one millisecond apart, each with a unique restaurant and reviewer."""
    timestamp_expr = "timestamp_ntz '2025-01-01' + make_dt_interval(0, 0, 0, id / 1000)"
    return spark.range(start, stop).selectExpr(
        *(f"id AS {key}" for key in ("review_id", "restaurant_id", "reviewer_id")),
        *(
            f"{timestamp_expr} AS {time_col}"
            for time_col in ("reviewed_at", "arrived_at")
        ),
        "'Thai' AS cuisine",
        "'Negative' AS evaluation",
        "1L AS points",
    )


def bytes_read(spark: SparkSession) -> int:
    return sum(
        stats.getBytesRead()
        for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )


def make_job(spark: SparkSession, job_class: type[StreamJob], root: Path) -> StreamJob:
    for source_name in ("reviews", "edits"):
        (root / source_name).mkdir(parents=True)
    dir_names = [
        "reviews",
        "checkpoint",
        "result",
        *(["edits"] if job_class is EditedRanking else []),
    ]
    return job_class(spark, *(str(root / name) for name in dir_names))


def measure_incremental_bytes_read(job: StreamJob, history_size: int) -> int:
    deliver_rows(make_sequential_reviews(job.spark, 0, history_size), job.watched_dir)
    job.catch_up()
    deliver_rows(
        make_sequential_reviews(job.spark, history_size, history_size + 1),
        job.watched_dir,
    )
    bytes_before = bytes_read(job.spark)
    job.catch_up()
    return bytes_read(job.spark) - bytes_before


@pytest.mark.parametrize(
    "kind",
    [DeduplicatedWindowRanking, NegativeStreakAlerts, ReviewBursts, EditedRanking],
)
def test_incremental_bytes_read_stay_bounded_with_100x_history(
    session, tmp_path, kind, record_property
):
    short_history_bytes, long_history_bytes = (
        measure_incremental_bytes_read(
            make_job(session, kind, tmp_path / str(history_size)), history_size
        )
        for history_size in (HISTORY_SIZE, 100 * HISTORY_SIZE)
    )
    record_property("bytes_read", (short_history_bytes, long_history_bytes))
    assert 0 < long_history_bytes < 3 * short_history_bytes
