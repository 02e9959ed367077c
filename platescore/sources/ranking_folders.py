"""Parquet rankings partitioned by period, with support for overwriting individual partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from platescore.sources.tables import read_partitioned


def overwrite_ranking_partitions(
    rankings: DataFrame, periods: DataFrame, path: str
) -> None:
    """Overwrite the partitions listed in ``periods``, a single-column DataFrame. Other partitions are unchanged.

    A period with no ranked cuisines gets a placeholder row with a null ``place``, so its stale rows are overwritten.
    """
    (partition_col,) = periods.columns
    (
        periods.distinct()
        .join(rankings, partition_col, "left")
        .repartition(
            periods.sparkSession.sparkContext.defaultParallelism, partition_col
        )
        .sortWithinPartitions(partition_col, "place", asc_nulls_last("cuisine"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def read_rankings(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the rankings for all periods, excluding placeholder rows."""
    return read_partitioned(spark, path, "parquet", schema).where(
        col("place").isNotNull()
    )
