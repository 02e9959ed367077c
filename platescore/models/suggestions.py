"""Suggesting to each reviewer the untried cuisines that they are most likely to praise.

Two cuisines are alike as far as the same people review both (the cosine of their sets of reviewers). A
reviewer's affinity for a cuisine is its likeness to the cuisines of their own reviews, summed, times the
share of its reviews that are Positive.
"""

from collections.abc import Iterator
from datetime import date
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    desc,
    row_number,
    sort_array,
    sqrt,
    struct,
)

from platescore.functions.scoring import is_positive
from platescore.functions.times import is_before
from platescore.models.co_occurrence import count_shared_reviewers
from platescore.operators.redelivery import deduplicate_reviews
from platescore.sources.scratch import materialize
from platescore.sources.tables import empty_table

# The weights are sent to the executors in blocks of at most this many, which is 32 MB.
BLOCK_WEIGHTS = 1 << 22
_PRODUCTS_PER_BATCH = 1 << 18
_CANDIDATE_SCHEMA = "reviewer_id bigint, index int, affinity double"


def suggest_cuisines(
    reviews: DataFrame,
    train_before: date,
    count: int = 5,
    block_weights: int = BLOCK_WEIGHTS,
) -> DataFrame:
    """The ``count`` best untried cuisines of everyone who reviewed before the date; fewer only if no more exist.

    Ties, such as among cuisines that nothing links to the reviewer, go to the one with more Positive reviews.
    """
    once = deduplicate_reviews(
        reviews, "reviewer_id", "cuisine", "evaluation", "reviewed_at"
    )
    tried = materialize(
        once.dropna(subset=["reviewer_id", "cuisine"])
        .where(is_before(col("reviewed_at"), train_before))
        .groupBy("reviewer_id", "cuisine")
        .agg(F.count("*").alias("reviews"), count_if(is_positive()).alias("praised"))
    )
    by_praise = Window.orderBy(F.sum("praised").desc(), "cuisine")
    cuisines = materialize(
        tried.groupBy("cuisine").agg(
            (row_number().over(by_praise) - 1).alias("index"),
            F.count("*").alias("reach"),
            ((F.sum("praised") + 1) / (F.sum("reviews") + 2)).alias("positive_share"),
        )
    )
    weights = _weights(tried, cuisines)
    histories = materialize(
        tried.join(cuisines, "cuisine")
        .groupBy("reviewer_id")
        .agg(sort_array(collect_list(struct("index", "reviews"))).alias("tried"))
    )
    size = cuisines.count()
    width = max(1, block_weights // max(size, 1))
    place = row_number().over(
        Window.partitionBy("reviewer_id").orderBy(desc("affinity"), "index")
    )
    best = empty_table(reviews.sparkSession, f"{_CANDIDATE_SCHEMA}, place int")
    for first in range(0, size, width):
        choices = _top_cuisines_in_block(
            histories, weights, size, range(first, min(first + width, size)), count
        )
        best = materialize(
            best.drop("place")
            .union(choices)
            .withColumn("place", place)
            .where(col("place") <= count)
        )
    return best.join(cuisines, "index").select(
        "reviewer_id", "place", "cuisine", "affinity"
    )


def _weights(tried: DataFrame, cuisines: DataFrame) -> DataFrame:
    """What one review of the cuisine ``source`` adds to the affinity for the cuisine ``index``."""
    sources = cuisines.select("cuisine", "index", "reach").toDF(
        "other", "source", "source_reach"
    )
    likeness = col("shared") / sqrt("reach") / sqrt("source_reach")
    return (
        count_shared_reviewers(tried)
        .join(cuisines, "cuisine")
        .join(sources, "other")
        .select("source", "index", (likeness * col("positive_share")).alias("weight"))
    )


def _top_cuisines_in_block(
    histories: DataFrame, weights: DataFrame, size: int, block: range, count: int
) -> DataFrame:
    """Each reviewer's best untried cuisines among those in ``block``. No affinity depends on the block's width."""
    entries = weights.where(col("index").between(block[0], block[-1])).toArrow()
    matrix = np.zeros((size, len(block)))
    matrix[entries["source"].to_numpy(), entries["index"].to_numpy() - block.start] = (
        entries["weight"].to_numpy()
    )
    # Having tried a cuisine rules it out.
    np.fill_diagonal(matrix[block.start : block.stop], -np.inf)
    shared_matrix = histories.sparkSession.sparkContext.broadcast(matrix)
    sources_at_once = max(1, _PRODUCTS_PER_BATCH // len(block))

    def best_of(reviewers: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sources, review_counts = (
            field.to_numpy() for field in reviewers["tried"].flatten().flatten()
        )
        starts = reviewers["tried"].offsets.to_numpy()[:-1]
        affinities = np.add.reduceat(
            shared_matrix.value[sources] * review_counts[:, None], starts - starts[0]
        )
        for _ in range(count):
            chosen = np.arange(len(reviewers)), affinities.argmax(axis=1)
            index = (chosen[1] + block.start).astype(np.int32)
            affinity = affinities[chosen]
            choices = {
                "reviewer_id": reviewers["reviewer_id"],
                "index": index,
                "affinity": affinity,
            }
            yield pa.record_batch(choices).filter(np.isfinite(affinity))
            affinities[chosen] = -np.inf

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, firsts = np.unique(
                batch["tried"].offsets.to_numpy()[:-1] // sources_at_once,
                return_index=True,
            )
            slices = (
                batch[start:stop] for start, stop in pairwise([*firsts, len(batch)])
            )
            yield pa.concat_batches(
                [choices for reviewers in slices for choices in best_of(reviewers)]
            )

    return histories.mapInArrow(best, _CANDIDATE_SCHEMA)
