"""Export the reviews underlying a ranking for drill-down by cuisine."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, sha2

from platescore.functions.scoring import signed_points
from platescore.operators.joins import null_safe_join
from platescore.operators.ranking import rank
from platescore.operators.summary import filter_scorable, summarize
from platescore.sources.scratch import materialize
from platescore.sources.tables import read_partitioned

_EXPORT_SCHEMA = """review_id bigint, cuisine string, evaluation string, review_text string, signed_points bigint,
    place bigint, avg_points double, cuisine_key string"""


def _cuisine_partition_key(cuisine: Column) -> Column:
    """Hash a cuisine into a partition key. Raw names can be too long, and Spark partitions empty strings as null."""
    return coalesce(sha2(cuisine, 256), lit("none"))


def export_ranked_reviews(
    reviews: DataFrame, export_dir: str, max_negative_share: float
) -> None:
    """Overwrite ``export_dir`` with the scorable reviews of the ranked cuisines, partitioned by cuisine."""
    ranking = rank(summarize(reviews, "cuisine"), max_negative_share=max_negative_share)
    ranked_cuisines = materialize(
        ranking.select(
            "cuisine",
            "place",
            "avg_points",
            _cuisine_partition_key(col("cuisine")).alias("cuisine_key"),
        )
    )
    scored_reviews = filter_scorable(reviews).select(
        "review_id",
        "cuisine",
        "evaluation",
        "review_text",
        signed_points().alias("signed_points"),
    )
    (
        null_safe_join(scored_reviews, ranked_cuisines, ["cuisine"])
        # Rebalance to avoid small files while still splitting skewed cuisines across tasks.
        .hint("rebalance", "cuisine_key")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("cuisine_key")
        .parquet(export_dir)
    )


def read_export(
    spark: SparkSession, export_dir: str, *cuisines: str | None
) -> DataFrame:
    """Read the exported reviews, pruning to the partitions for ``cuisines`` if any are given."""
    export = read_partitioned(spark, export_dir, "parquet", _EXPORT_SCHEMA)
    if cuisines:
        partition_keys = [
            _cuisine_partition_key(lit(name).cast("string")) for name in cuisines
        ]
        export = export.where(col("cuisine_key").isin(partition_keys))
    return export.drop("cuisine_key")
