"""Cuisine co-occurrence counts: the number of reviewers who tried both cuisines in a pair."""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list

# Maximum number of columns of the reviewer-by-cuisine matrix that a task multiplies at once.
MAX_BLOCK_CUISINES = 1024


def count_shared_reviewers(
    reviewer_cuisines_df: DataFrame, max_block_cuisines: int = MAX_BLOCK_CUISINES
) -> DataFrame:
    """Count the ``shared`` reviewers for each (``cuisine``, ``other``) pair.

    Expects one row per (``reviewer_id``, ``cuisine``). The output includes both orderings of each pair, as well as
    self-pairs. Per-reviewer pairs are never materialized: each task computes the Gram matrix of a block of the
    reviewer-by-cuisine matrix and emits partial counts.
    """

    def count_co_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [batch.column(0)]
            while blocks:
                block = blocks.pop()
                cuisines = block.flatten().dictionary_encode()
                names = cuisines.dictionary
                if len(names) > max_block_cuisines and len(block) > 1:
                    blocks += [block[: len(block) // 2], block[len(block) // 2 :]]
                    continue
                matrix = np.zeros((len(block), len(names)), dtype=np.float32)
                matrix[
                    np.arange(len(block)).repeat(block.value_lengths()),
                    cuisines.indices.to_numpy(),
                ] = 1
                tiles = [
                    slice(start, start + max_block_cuisines)
                    for start in range(0, len(names), max_block_cuisines)
                ]
                for left, right in product(tiles, tiles):
                    counts = matrix[:, left].T @ matrix[:, right]
                    rows, columns = counts.nonzero()
                    pairs = {
                        "cuisine": names[left].take(rows),
                        "other": names[right].take(columns),
                    }
                    yield pa.record_batch(
                        pairs | {"shared": counts[rows, columns].astype(np.int64)}
                    )

    return (
        reviewer_cuisines_df.groupBy("reviewer_id")
        .agg(collect_list("cuisine").alias("cuisines"))
        .select("cuisines")
        .mapInArrow(count_co_occurrences, "cuisine string, other string, shared bigint")
        .groupBy("cuisine", "other")
        .agg(F.sum("shared").alias("shared"))
    )
