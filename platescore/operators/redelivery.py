"""Deduplicate redelivered reviews and detect duplicate files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    conv,
    count,
    lit,
    min_by,
    sha2,
    struct,
    substring,
    xxhash64,
)

from platescore.operators.partitioning import with_running_total
from platescore.sources.scratch import materialize


def deduplicate_reviews(reviews: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by ``review_id``, keeping ``columns`` from the earliest-arriving row."""
    earliest = min_by(struct(*columns), "arrived_at").alias("earliest")
    return reviews.groupBy("review_id").agg(earliest).select("review_id", "earliest.*")


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Return each line-for-line duplicate file with its original, the earliest copy to arrive.

    A cheap, order-independent checksum rules out most files without shuffling their lines. Only the
    remaining candidates are sorted, and no file has to be collected into a single task.
    """
    files = materialize(
        lines.groupBy("file_id").agg(
            count("*").alias("total_lines"),
            F.min("arrived_at").alias("arrived_at"),
            bit_xor(xxhash64("raw_line")).alias("checksum"),
        )
    )
    duplicate_checksums = materialize(
        files.groupBy("total_lines", "checksum").count().where(col("count") > 1)
    )
    candidates = materialize(
        files.join(duplicate_checksums, ["total_lines", "checksum"], "left_semi")
    )
    digests = materialize(
        candidates.join(
            _compute_content_digests(lines.join(candidates, "file_id", "left_semi")),
            "file_id",
        )
    )
    earliest_file_id = F.min(struct("arrived_at", "file_id"))["file_id"]
    originals = materialize(
        digests.groupBy("digest").agg(earliest_file_id.alias("original_file_id"))
    )
    return (
        digests.join(originals, "digest")
        .where(col("file_id") != col("original_file_id"))
        .select("file_id", "original_file_id", "total_lines", "arrived_at")
    )


def _compute_content_digests(lines: DataFrame) -> DataFrame:
    """Compute an order-sensitive 240-bit digest per file by summing the SHA-256 of each (position, line) pair."""
    hashed = lines.select(
        "file_id", "line_no", "line_id", sha2("raw_line", 256).alias("line_hash")
    )
    numbered = with_running_total(
        hashed, "position", lit(1), ["line_no", "line_id"], within=["file_id"]
    )
    positional_hashes = numbered.select(
        "file_id", sha2(concat_ws(":", "position", "line_hash"), 256).alias("hash")
    )
    hash_chunks = [
        conv(substring("hash", start, 15), 16, 10).cast("decimal(28,0)")
        for start in (1, 16, 31, 46)
    ]
    return positional_hashes.groupBy("file_id").agg(
        concat_ws(":", *map(F.sum, hash_chunks)).alias("digest")
    )
