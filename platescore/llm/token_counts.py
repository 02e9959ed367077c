"""Compute exact token counts from a histogram of encoded document lengths.

A corpus of T tokens has fewer than sqrt(2T) + 1 distinct lengths, so the histogram is tiny by comparison. Its suffix
sums give totals, quantiles and the token count after truncation to any context limit, without re-encoding.
"""

from collections.abc import Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from platescore.llm.tasks import map_texts
from platescore.llm.vocabulary import ENCODING_BLOCK_BYTES, Tokenizer
from platescore.operators.partitioning import with_running_total
from platescore.sources.scratch import materialize


def compute_length_histogram(
    documents_df: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Return a histogram with one row per distinct encoded length (``n_tokens``) of ``text``.

    ``documents`` counts the documents of exactly that length. ``documents_from`` and ``tokens_from`` are cumulative
    totals for that length and above. ``quantile`` is the fraction of documents at or below that length, and
    ``truncated_tokens`` is the number of tokens remaining if every document is truncated to it.

    Duplicate rows are counted. A null or empty text has length 0, other columns are ignored, and empty input
    returns an empty histogram.
    """
    broadcast_tokenizer = documents_df.sparkSession.sparkContext.broadcast(tokenizer)

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_tokenizer.value.encode(texts).lengths)

    length = map_texts("text", count_tokens, "bigint", ENCODING_BLOCK_BYTES)
    counts_df = (
        documents_df.select(length.alias("n_tokens"))
        .groupBy("n_tokens")
        .agg(count("*").alias("documents"))
    )
    counts_df = materialize(counts_df)

    tokens = col("n_tokens") * col("documents")
    longest_first = [desc("n_tokens")]
    total_docs, total_tokens = (
        lit(total).cast("bigint") for total in compute_totals(counts_df).first()
    )
    cumulative_df = with_running_total(
        counts_df, "documents_from", col("documents"), longest_first
    )
    cumulative_df = with_running_total(
        cumulative_df, "tokens_from", tokens, longest_first
    )
    return cumulative_df.select(
        "n_tokens",
        "documents",
        "documents_from",
        "tokens_from",
        try_divide(
            total_docs - col("documents_from") + col("documents"), total_docs
        ).alias("quantile"),
        (total_tokens - _tokens_over_limit(col("n_tokens"))).alias("truncated_tokens"),
    )


def compute_totals(histogram_df: DataFrame) -> DataFrame:
    """Return a single row with total ``documents`` and ``tokens``, both 0 for an empty corpus."""
    total_tokens = F.sum(col("n_tokens") * col("documents"))
    return histogram_df.agg(
        F.sum("documents").alias("documents"), total_tokens.alias("tokens")
    ).fillna(0)


def compute_quantiles(histogram_df: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """Return the smallest ``n_tokens`` covering each fraction (``share``) of documents, or null for an empty corpus."""
    total_docs = compute_totals(histogram_df).first()["documents"]
    longer_docs = col("documents_from") - col("documents")

    def build_quantile_agg(quantile: float) -> Column:
        max_longer_docs = int(total_docs * (1 - Fraction(str(quantile))))
        min_length = F.min(when(longer_docs <= max_longer_docs, col("n_tokens")))
        return struct(lit(float(quantile)).alias("share"), min_length.alias("n_tokens"))

    return _aggregate_to_rows(
        histogram_df, [build_quantile_agg(quantile) for quantile in quantiles]
    )


def compute_truncated_totals(
    histogram_df: DataFrame, limits: Sequence[int]
) -> DataFrame:
    """Count the remaining tokens (``truncated_tokens``) and ``truncated_documents`` for each ``context_limit``."""

    def build_truncation_agg(limit: int) -> Column:
        is_truncated = col("n_tokens") > limit
        dropped_tokens = zeroifnull(
            F.max(when(is_truncated, _tokens_over_limit(lit(limit))))
        )
        return struct(
            lit(limit).cast("bigint").alias("context_limit"),
            (zeroifnull(F.max("tokens_from")) - dropped_tokens).alias(
                "truncated_tokens"
            ),
            zeroifnull(F.max(when(is_truncated, col("documents_from")))).alias(
                "truncated_documents"
            ),
        )

    return _aggregate_to_rows(
        histogram_df, [build_truncation_agg(limit) for limit in limits]
    )


def _tokens_over_limit(limit: Column) -> Column:
    """Count tokens beyond ``limit`` in documents of this row's length or longer. Assumes ``limit <= n_tokens``."""
    return col("tokens_from") - limit * col("documents_from")


def _aggregate_to_rows(
    histogram_df: DataFrame, agg_exprs: Sequence[Column]
) -> DataFrame:
    return histogram_df.agg(array(*agg_exprs).alias("answers")).select(
        inline("answers")
    )
