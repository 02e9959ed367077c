"""A table holding the current version of each review, with moderator edits merged in."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from platescore.operators.edits import (
    RECORD_SCHEMA,
    condense,
    resolve_current_reviews,
    edit_rejection_reason,
    edits_to_records,
    reviews_to_records,
)
from platescore.sources.batch_table import BatchTable
from platescore.sources.keyed_table import KeyedTable
from platescore.sources.scratch import materialize, scratch_scope
from platescore.sources.tables import SCHEMAS


class ReviewStore:
    """Append-only, merge-on-read store of reviews and their latest edits.

    Each merge writes only new changes. Deletes are stored as tombstones alongside other edits, so a late-arriving
    older edit cannot undo them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._reviews = BatchTable(spark, f"{path}/reviews", RECORD_SCHEMA)
        self._edits = KeyedTable(spark, f"{path}/edits", RECORD_SCHEMA, ["review_id"])
        self._quarantine = BatchTable(
            spark, f"{path}/refused_edits", f"{SCHEMAS['review_edits']}, reason string"
        )

    def add_reviews(self, reviews: DataFrame) -> None:
        """Append reviews. Redelivered reviews are deduplicated, keeping the earliest arrival."""
        self._reviews.append(reviews_to_records(reviews), self._reviews.next_batch_id())
        self._reviews.compact(condense)

    def merge_edits(self, edits: DataFrame) -> None:
        """Apply upserts and deletes, and quarantine all other edits. Merging is idempotent."""
        rejected = (
            edits.withColumn("reason", edit_rejection_reason())
            .where(col("reason").isNotNull())
            .distinct()
        )
        with scratch_scope():
            _append_if_nonempty(
                self._quarantine,
                rejected.join(self._quarantine.read(), "edit_id", "left_anti"),
            )
            latest_edits = materialize(condense(edits_to_records(edits)))
            stored_edits = condense(self._edits.look_up(latest_edits)).select(
                "review_id", col("edit").alias("standing")
            )
            is_newer = col("standing").isNull() | (col("edit") > col("standing"))
            _append_if_nonempty(
                self._edits,
                latest_edits.join(stored_edits, "review_id", "left").where(is_newer),
            )
        self._edits.compact(condense)
        self._quarantine.compact()

    def read(self) -> DataFrame:
        return resolve_current_reviews(
            condense(self._reviews.read(), self._edits.read())
        )

    def refused_edits(self) -> DataFrame:
        return self._quarantine.read()


def _append_if_nonempty(table: BatchTable, df: DataFrame) -> None:
    if not df.isEmpty():
        table.append(df, table.next_batch_id())
