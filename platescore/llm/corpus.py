"""Helpers for reading training corpus tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from platescore.operators.partitioning import ensure_min_partitions
from platescore.sources.tables import table_path


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``pages`` or ``embeddings`` from ``data_dir``, with enough partitions to use every core."""
    return ensure_min_partitions(spark.read.parquet(table_path(data_dir, table_name)))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid column name collisions. Null text becomes an empty string."""
    return documents.select(
        col("doc_id").cast("bigint"), coalesce("text", lit("")).alias("text")
    )
