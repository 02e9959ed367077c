"""Read and write rankings as text files, with one line per cuisine in rank order."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    to_timestamp_ntz,
    translate,
)
from pyspark.sql.types import DoubleType

from platescore.functions.result_lines import parse_result_line, result_line
from platescore.operators.ranking import RANKING_METRICS, ranking_sort_order, with_rank
from platescore.sources.tables import read_partitioned

_FOLDER_TIME_FORMAT = "yyyy-MM-dd'T'HH-mm-ss"


def _result_line_column(ranking: DataFrame) -> Column:
    return result_line(
        fractional=ranking.schema["score"].dataType == DoubleType()
    ).alias("value")


def write_ranking(ranking: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the ranking. Reading the files in name order yields the lines in rank order."""
    ranking.orderBy(*ranking_sort_order()).select(
        _result_line_column(ranking)
    ).write.mode("overwrite").text(path)


def read_ranking(spark: SparkSession, path: str, fractional: bool = False) -> DataFrame:
    """Read a ranking written by :func:`write_ranking`."""
    summaries = spark.read.text(path).select(
        *parse_result_line(col("value"), fractional)
    )
    return with_rank(summaries).select("cuisine", *RANKING_METRICS)


def read_ranking_lines(
    spark: SparkSession, path: str, fractional: bool = False
) -> DataFrame:
    """Read the summaries written by :func:`write_ranking`, adding a sequential ``line_no`` across all files."""
    position = struct(
        "_metadata.file_name",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    lines = spark.read.text(path).select("value", position.alias("position"))
    line_no = row_number().over(Window.orderBy("position")).cast("bigint")
    return lines.select(
        line_no.alias("line_no"), *parse_result_line(col("value"), fractional)
    )


def write_window_rankings(rankings: DataFrame, path: str) -> None:
    """Write each window's ranking to ``path/window_start=<time>``.

    Uses dynamic partition overwrite, so only the windows present in ``rankings`` are replaced.
    """
    partition_value = translate(col("window_start").cast("string"), " :", "T-")
    (
        rankings.withColumn("window_start", partition_value)
        .repartition(
            rankings.sparkSession.sparkContext.defaultParallelism, "window_start"
        )
        .sortWithinPartitions("window_start", *ranking_sort_order())
        .select("window_start", _result_line_column(rankings))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("window_start")
        .text(path)
    )


def read_window_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``result_line`` written by :func:`write_window_rankings`, with its partition as ``folder_time``."""
    lines = read_partitioned(spark, path, "text", "window_start string, value string")
    return lines.toDF("folder_time", "result_line")


def read_window_rankings(
    spark: SparkSession, path: str, fractional: bool = False
) -> DataFrame:
    """Read the summaries written by :func:`write_window_rankings`, each with its ``window_start``."""
    window_start = to_timestamp_ntz("folder_time", lit(_FOLDER_TIME_FORMAT)).alias(
        "window_start"
    )
    return read_window_lines(spark, path).select(
        window_start, *parse_result_line(col("result_line"), fractional)
    )
