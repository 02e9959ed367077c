"""Batch job that ranks cuisines from a folder of JSON reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from platescore.operators.decoding import (
    BLANK,
    UNSCORABLE,
    decode_by_schema,
    decode_lines,
    fail_on_invalid,
)
from platescore.operators.quarantine import (
    filter_accepted_totals,
    default_quarantine_dir,
    flag_rejected_lines,
    count_rejected_lines,
)
from platescore.operators.ranking import NO_NEGATIVE_SHARE_LIMIT, get_eligible_groups
from platescore.operators.schema_inference import infer_schema
from platescore.operators.summary import summarize
from platescore.sources.files import validate_no_path_overlap
from platescore.sources.line_files import read_lines
from platescore.sources.result_text import write_ranking
from platescore.sources.scratch import materialize, scratch_scope


def read_review_folder(
    spark: SparkSession, input_dir: str, fractional: bool = False
) -> DataFrame:
    """Read and decode the non-blank lines in a folder. Malformed lines become reviews with null fields."""
    return decode_lines(read_lines(spark, input_dir), fractional).where(
        col("status") != BLANK
    )


def rank_folder(
    spark: SparkSession,
    input_dir: str,
    result_dir: str,
    max_negative_share: float = NO_NEGATIVE_SHARE_LIMIT,
    *,
    fractional: bool = False,
    strict: bool = False,
    quarantine_dir: str | None = None,
) -> None:
    """Rank cuisines from all reviews in ``input_dir`` and overwrite ``result_dir`` with the ranking as text.

    Positive and Negative lines without points cannot be scored. They overwrite the Parquet table in
    ``quarantine_dir``, or fail the job if ``strict`` is set. The input is read once, in full, before
    anything is overwritten, so a failure on bad input leaves the previous result intact.
    """
    quarantine_dir = quarantine_dir or default_quarantine_dir(result_dir)
    validate_no_path_overlap(spark, input_dir, result_dir, quarantine_dir)
    _write_results(
        read_review_folder(spark, input_dir, fractional),
        result_dir,
        quarantine_dir,
        max_negative_share,
        strict,
    )


def rank_folder_by_schema(
    spark: SparkSession,
    input_dir: str,
    result_dir: str,
    max_negative_share: float = NO_NEGATIVE_SHARE_LIMIT,
    schema: StructType | None = None,
    *,
    strict: bool = False,
    quarantine_dir: str | None = None,
) -> StructType:
    """Like :func:`rank_folder`, but parse the input with a schema and return the schema used.

    If ``schema`` is omitted, it is inferred from all lines in an extra pass. Fractional and quoted points are
    scored without extra configuration. Scores are written as floating-point numbers.
    """
    quarantine_dir = quarantine_dir or default_quarantine_dir(result_dir)
    validate_no_path_overlap(spark, input_dir, result_dir, quarantine_dir)
    lines = read_lines(spark, input_dir)
    with scratch_scope():
        schema = infer_schema(lines) if schema is None else schema
    reviews = decode_by_schema(lines, schema).where(col("status") != BLANK)
    _write_results(reviews, result_dir, quarantine_dir, max_negative_share, strict)
    return schema


def _write_results(
    reviews: DataFrame,
    result_dir: str,
    quarantine_dir: str,
    max_negative_share: float,
    strict: bool,
) -> None:
    is_unscorable = col("status") == UNSCORABLE
    if strict:
        reviews = fail_on_invalid(reviews, when(is_unscorable, UNSCORABLE))
    with scratch_scope():
        totals = materialize(
            summarize(flag_rejected_lines(reviews, is_unscorable), "cuisine", "refused")
        )
        count_rejected_lines(totals).write.mode("overwrite").parquet(quarantine_dir)
        write_ranking(
            get_eligible_groups(filter_accepted_totals(totals), max_negative_share),
            result_dir,
        )
