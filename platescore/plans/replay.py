"""Replay stored tables through batch and streaming jobs. Output goes to scratch dirs; staged input is temporary."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, percentile_approx

from platescore.functions.times import epoch_seconds, from_epoch_seconds
from platescore.operators.partitioning import ensure_min_partitions
from platescore.sources.delivery import (
    deliver_lines,
    deliver_rows,
    deliver_stamped_lines,
)
from platescore.sources.files import Folder
from platescore.sources.scratch import create_scratch_dir, transient_dir
from platescore.sources.tables import read_table
from platescore.streaming.job import MAX_EPOCH_SECONDS, StreamJob

DeliveryFn = Callable[[DataFrame, str], None]


def create_job_folders(spark: SparkSession, watched_dir: str) -> tuple[str, str, str]:
    """Return ``watched_dir`` with checkpoint and result paths under a new scratch directory."""
    work_dir = create_scratch_dir(spark)
    return watched_dir, f"{work_dir}/checkpoint", f"{work_dir}/result"


@contextmanager
def job_folders(spark: SparkSession) -> Iterator[tuple[str, str, str]]:
    """Yield a job's input, checkpoint and result paths. The input directory starts empty and is deleted on exit."""
    with transient_dir(spark) as watched_dir:
        yield create_job_folders(spark, watched_dir)


@contextmanager
def folders_with_lines(
    spark: SparkSession, data_dir: str, interval: int | None = None
) -> Iterator[tuple[str, str, str]]:
    """Yield :func:`job_folders` with ``review_lines`` staged as files, timestamped by arrival or its ``interval``."""
    with job_folders(spark) as folders:
        deliver_stamped_lines(
            read_table(spark, data_dir, "review_lines"), folders[0], interval
        )
        yield folders


@contextmanager
def line_folder(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Yield a temporary directory containing ``review_lines`` as JSON Lines files."""
    with transient_dir(spark) as input_dir:
        deliver_lines(read_table(spark, data_dir, "review_lines"), input_dir)
        yield input_dir


def read_repartitioned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``review_lines`` with enough partitions to use all cores, even if the compressed data fits in one split."""
    return ensure_min_partitions(read_table(spark, data_dir, "review_lines"), "line_id")


def table_glob_path(data_dir: str, table_name: str) -> str:
    """Return a table's path as a glob pattern, which a streaming file source requires to read a single file."""
    return f"{data_dir}/{{{table_name}}}.parquet"


def create_review_job_folders(
    spark: SparkSession, data_dir: str
) -> tuple[str, str, str]:
    """Return the input, checkpoint and result paths for a job that streams the ``reviews`` table in place."""
    return create_job_folders(spark, table_glob_path(data_dir, "reviews"))


def make_timestamped_delivery(interval: int) -> DeliveryFn:
    return partial(deliver_stamped_lines, interval=interval)


def run_to_end(job: StreamJob) -> DataFrame:
    """Run the job to completion on a bounded input and return its results."""
    job.catch_up(until=MAX_EPOCH_SECONDS)
    return job.results()


def approx_median_arrival(df: DataFrame) -> int:
    """Return the approximate median of the distinct epoch seconds in ``arrived_at``, or 0 if there are none."""
    arrival_seconds_df = df.select(
        epoch_seconds(col("arrived_at")).alias("second")
    ).distinct()
    return arrival_seconds_df.select(percentile_approx("second", 0.5)).first()[0] or 0


def arrived_by(epoch_second: int) -> Column:
    """Return a filter for rows that arrived during or before ``epoch_second``. Supports predicate pushdown."""
    return col("arrived_at") < from_epoch_seconds(lit(epoch_second + 1))


def run_with_restart(
    job: StreamJob, tables: Mapping[str, DataFrame], deliver: DeliveryFn = deliver_rows
) -> DataFrame:
    """Replay ``tables``, keyed by input directory, with a restart halfway, and return the job's results.

    The job stops with a partially filled window still open. The remaining rows are delivered before it restarts.
    """
    restart_time = approx_median_arrival(next(iter(tables.values())))
    before_restart = arrived_by(restart_time)
    for arrival_filter, end_time in (
        (before_restart, restart_time),
        (~before_restart, MAX_EPOCH_SECONDS),
    ):
        for watched_dir, df in tables.items():
            deliver(df.where(arrival_filter), watched_dir)
        job.catch_up(until=end_time)
    return job.results()


def split_by_arrival_interval(
    df: DataFrame, seconds: int
) -> Iterator[tuple[int, DataFrame]]:
    """Partition ``df`` by arrival interval in one pass and yield ``(load_id, DataFrame)`` pairs, oldest first."""
    spark = df.sparkSession
    loads_df = df.withColumn("load", floor(epoch_seconds(col("arrived_at")) / seconds))
    with transient_dir(spark) as staging_dir:
        loads_df.write.mode("append").partitionBy("load").parquet(staging_dir)
        partition_names = (
            name
            for name in Folder(spark, staging_dir).names()
            if name.startswith("load=")
        )
        for load_id in sorted(
            int(name.removeprefix("load=")) for name in partition_names
        ):
            yield load_id, spark.read.schema(df.schema).parquet(
                f"{staging_dir}/load={load_id}"
            )
