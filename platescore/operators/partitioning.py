"""Repartitioning, key salting and running totals for groups too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    lit,
    pmod,
    spark_partition_id,
)

from platescore.operators.joins import null_safe_join
from platescore.sources.scratch import materialize

SLICE_COLUMN = "slice_no"


def ensure_min_partitions(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan up to the default parallelism. A scan with enough partitions is not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def with_salt(
    df: DataFrame, output_col: str, key: str, hash_col: str, max_rows: int
) -> DataFrame:
    """Add a zero-based salt that splits each hot ``key`` into buckets of about ``max_rows``. Other keys get 0."""
    salt_counts = df.groupBy(key).agg(
        ceil(count("*") / max_rows).cast("int").alias("salts")
    )
    hot_keys = materialize(salt_counts.where(col("salts") > 1))
    salt = coalesce(pmod(F.hash(hash_col), "salts"), lit(0))
    return df.join(hot_keys, key, "left").withColumn(output_col, salt).drop("salts")


def range_partition(df: DataFrame, *order_by: str | Column) -> DataFrame:
    """Range-partition by ``order_by`` into evenly sized slices and add the partition ID as ``SLICE_COLUMN``.

    Range boundaries are sampled and vary between runs, so materialize the result before reusing it.
    """
    return df.repartitionByRange(*order_by).withColumn(
        SLICE_COLUMN, spark_partition_id()
    )


def with_running_total(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[str | Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the running total of ``value`` within each group, including the current row.

    A plain window would sort a whole group in one task. Instead, each slice is summed independently and
    offset by the total of the preceding slices. ``order_by`` must be unique within a group.
    """
    return with_running_total_across_slices(
        materialize(range_partition(df, *within, *order_by)),
        output_col,
        value,
        order_by,
        within,
    )


def with_running_total_across_slices(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[str | Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`with_running_total`, for materialized input range-partitioned by ``within`` and ``order_by``."""
    preceding_slices = (
        Window.partitionBy(*within)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a slice's first group can start in an earlier slice, so there is at most one offset row per slice.
    offsets = (
        df.groupBy(*within, SLICE_COLUMN)
        .agg(F.sum(value).alias("slice_total"))
        .select(
            *within,
            SLICE_COLUMN,
            F.sum("slice_total").over(preceding_slices).alias("carried")
        )
        .where(col("carried").isNotNull())
    )
    running_window = (
        Window.partitionBy(*within, SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        null_safe_join(df, broadcast(offsets), [*within, SLICE_COLUMN], "left")
        .withColumn(
            output_col, F.sum(value).over(running_window) + coalesce("carried", lit(0))
        )
        .drop(SLICE_COLUMN, "carried")
    )
