"""Moderator edits to reviews: upserts and deletes.

A review's state is one *record*: its ``original`` delivery and its latest ``edit``, either of
which may be null. Merging records is order-independent and idempotent,
so an edit may be duplicated, arrive out of order, or arrive before its review.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

UPSERT = "upsert"
DELETE = "delete"

_VALUE_COLUMNS = ("cuisine", "evaluation", "points", "reviewed_at")
_VALUES_SCHEMA = (
    "cuisine string, evaluation string, points bigint, reviewed_at timestamp_ntz"
)
_ORIGINAL_TYPE = f"struct<arrived_at timestamp_ntz, {_VALUES_SCHEMA}>"
_EDIT_TYPE = f"struct<edited_at timestamp_ntz, edit_id bigint, edit_kind string, {_VALUES_SCHEMA}>"
RECORD_SCHEMA = f"review_id bigint, original {_ORIGINAL_TYPE}, edit {_EDIT_TYPE}"


def edit_rejection_reason() -> Column:
    """Return the reason an edit cannot be applied, or null if it is valid."""
    is_known_kind = coalesce(col("edit_kind").isin(UPSERT, DELETE), lit(False))
    return when(col("review_id").isNull(), "no_review_id").when(
        ~is_known_kind, "unknown_kind"
    )


def reviews_to_records(reviews: DataFrame) -> DataFrame:
    original = struct("arrived_at", *_VALUE_COLUMNS)
    return reviews.select(
        "review_id",
        original.alias("original"),
        lit(None).cast(_EDIT_TYPE).alias("edit"),
    )


def edits_to_records(edits: DataFrame) -> DataFrame:
    """Convert valid edits to records, dropping the rest."""
    edit = struct("edited_at", "edit_id", "edit_kind", *_VALUE_COLUMNS)
    return edits.where(edit_rejection_reason().isNull()).select(
        "review_id",
        lit(None).cast(_ORIGINAL_TYPE).alias("original"),
        edit.alias("edit"),
    )


def condense(*records: DataFrame) -> DataFrame:
    """Merge to one record per review: the earliest delivery and the latest edit, with ties to the highest edit id."""
    return (
        reduce(DataFrame.unionByName, records)
        .groupBy("review_id")
        .agg(F.min("original").alias("original"), F.max("edit").alias("edit"))
    )


def resolve_current_reviews(records: DataFrame) -> DataFrame:
    """Resolve merged records to the current, non-deleted reviews and their ``origin``: unchanged, updated or inserted."""
    is_unedited = col("edit").isNull()
    values = [
        when(is_unedited, col("original")[name])
        .otherwise(col("edit")[name])
        .alias(name)
        for name in _VALUE_COLUMNS
    ]
    origin = (
        when(is_unedited, "unchanged")
        .when(col("original").isNull(), "inserted")
        .otherwise("updated")
    )
    active_records = records.where(is_unedited | (col("edit.edit_kind") == UPSERT))
    return active_records.select("review_id", *values, origin.alias("origin"))
