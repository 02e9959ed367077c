"""Rollups over a cuisine hierarchy that may have arbitrary depth, multiple parents per node, and cycles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from platescore.operators.summary import summarize, rollup_aggregates, with_average
from platescore.sources.scratch import materialize


def find_ancestors(edges: DataFrame) -> DataFrame:
    """Return each ``cuisine``'s ancestors, excluding itself, as ``family`` with the shortest ``distance``.

    Computes the transitive closure by path doubling: each iteration self-joins the known paths, so a chain of
    a thousand edges takes ten iterations.
    """
    paths = _keep_shortest_paths(
        edges.select(
            "cuisine", col("parent_cuisine").alias("family"), lit(1).alias("distance")
        )
    )
    max_distance = 1
    # Any longer shortest path must start with a shortest path of exactly max_distance edges.
    while not (frontier := paths.where(col("distance") == max_distance)).isEmpty():
        suffixes = paths.select(
            col("cuisine").alias("via"),
            "family",
            (col("distance") + max_distance).alias("distance"),
        )
        extended = (
            frontier.select("cuisine", col("family").alias("via"))
            .join(suffixes, "via")
            .drop("via")
        )
        paths = materialize(_keep_shortest_paths(paths.unionByName(extended)))
        max_distance *= 2
    return paths


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    non_self_paths = paths.where(col("cuisine") != col("family"))
    return non_self_paths.groupBy("cuisine", "family").agg(
        F.min("distance").alias("distance")
    )


def summarize_families(reviews: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute totals per hierarchy node, counting each review once for its own cuisine and once per ancestor."""
    cuisine_totals = materialize(
        summarize(reviews.where(col("cuisine").isNotNull()), "cuisine")
    )
    direct_totals = cuisine_totals.withColumns(
        {"family": col("cuisine"), "distance": lit(0)}
    )
    return with_average(
        direct_totals.unionByName(cuisine_totals.join(find_ancestors(edges), "cuisine"))
        .groupBy("family")
        .agg(
            count("*").alias("member_cuisines"),
            F.max("distance").alias("max_distance"),
            *rollup_aggregates(),
        )
    )
