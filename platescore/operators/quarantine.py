"""Quarantine rejected input lines.

Rankings and quarantine output share the same input, and parsing dominates the cost. Batch jobs therefore aggregate
both together, giving each rejected line its own group keyed by ``refused``, and split the result afterwards.
In streaming jobs those groups would accumulate in state, so rejected lines bypass the aggregation instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from platescore.operators.decoding import MALFORMED, UNSCORABLE

QUARANTINE_SCHEMA = "file_path string, raw_line string, reason string, copies bigint"


def default_quarantine_dir(result_dir: str) -> str:
    """Return a sibling of ``result_dir``, so that the result directory contains only rankings."""
    return f"{result_dir.rstrip('/')}_quarantine"


def get_rejected_lines(decoded: DataFrame, *extra_cols: str) -> DataFrame:
    """Return malformed and unscorable lines as a ``refused`` struct of ``extra_cols``, raw line and reason."""
    rejected_line = struct(*extra_cols, "raw_line", col("status").alias("reason"))
    return decoded.where(col("status").isin(MALFORMED, UNSCORABLE)).select(
        rejected_line.alias("refused")
    )


def flag_rejected_lines(decoded: DataFrame, is_rejected: Column) -> DataFrame:
    """Add the ``refused`` grouping key. Rejected lines get a null ``evaluation`` so they are counted but not scored."""
    rejected_line = struct("file_path", "raw_line", col("status").alias("reason"))
    return decoded.withColumns(
        {
            "refused": when(is_rejected, rejected_line),
            "evaluation": when(~is_rejected, col("evaluation")),
        }
    )


def filter_accepted_totals(totals: DataFrame) -> DataFrame:
    return totals.where(col("refused").isNull()).drop("refused")


def count_rejected_lines(totals: DataFrame) -> DataFrame:
    """Return each file's distinct rejected lines verbatim, with the rejection reason and occurrence count."""
    return totals.where(col("refused").isNotNull()).select(
        "refused.file_path",
        "refused.raw_line",
        "refused.reason",
        col("total_reviews").alias("copies"),
    )
