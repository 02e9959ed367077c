"""Approximate statistics using sampling, bootstrap resampling and sketches."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from platescore.functions.scoring import average_points, is_negative, signed_points
from platescore.operators.history import review_month
from platescore.operators.joins import null_safe_join
from platescore.operators.ranking import rank
from platescore.operators.summary import (
    TOTAL_COLUMNS,
    TOTALS_SCHEMA,
    roll_up,
    filter_scorable,
    summarize,
)
from platescore.sources.scratch import materialize

# 2^14 buckets give a standard error of 0.8%, so a 5% deviation is about six standard errors.
_SKETCH_BUCKET_BITS = 14


def preview_from_sample(
    reviews: DataFrame, downsample_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate cuisine counts and averages from a Bernoulli sample with fraction 1 / ``downsample_factor``."""
    # Sample directly from the scan, whose row order is deterministic, so a retried task draws the same rows.
    sample = reviews.select("cuisine", "evaluation", "points").sample(
        fraction=1 / downsample_factor, seed=seed
    )
    return summarize(sample, "cuisine").select(
        "cuisine",
        col("total_reviews").alias("sampled_reviews"),
        (col("total_reviews") * downsample_factor).alias("est_total_reviews"),
        average_points().alias("est_avg_points"),
    )


def estimate_ranking_stability(
    reviews: DataFrame,
    max_negative_share: float,
    num_resamples: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Return the shares of Poisson bootstrap resamples in which each cuisine is ranked and is in the top ten.

    Each row has a Poisson(1) weight in a resample, so n rows with the same score have a combined Poisson(n)
    weight. The reviews are therefore scanned once into a histogram, and only the histogram is resampled.
    """
    histogram = materialize(
        filter_scorable(reviews)
        .groupBy(
            "cuisine", signed_points().alias("value"), is_negative().alias("negative")
        )
        .agg(count("*").alias("reviews"))
    )
    rankings = rank(
        _bootstrap_totals(histogram, num_resamples, seed),
        ["resample"],
        max_negative_share,
    )
    shares = rankings.groupBy("cuisine").agg(
        (count("*") / num_resamples).alias("kept_share"),
        (count_if(col("place") <= 10) / num_resamples).alias("top_ten_share"),
    )
    cuisines = histogram.groupBy("cuisine").agg(F.sum("reviews").alias("total_reviews"))
    return null_safe_join(cuisines, shares, ["cuisine"], "left").fillna(
        0.0, ["kept_share", "top_ten_share"]
    )


def _bootstrap_totals(histogram: DataFrame, num_resamples: int, seed: int) -> DataFrame:
    """Compute totals by resample and cuisine. Per-bin seeds make results independent of partitioning and retries."""

    def resample_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for bins in batches:
            codes, cuisines = pd.factorize(bins["cuisine"], use_na_sentinel=False)
            totals = np.zeros(
                (len(cuisines), num_resamples, len(TOTAL_COLUMNS)), dtype=np.int64
            )
            for code, bin_row in zip(codes, bins.itertuples()):
                counts = np.random.default_rng(bin_row.seed).poisson(
                    bin_row.reviews, num_resamples
                )
                totals[code] += np.outer(counts, (1, bin_row.negative, bin_row.value))
            yield pd.DataFrame(
                totals.reshape(-1, len(TOTAL_COLUMNS)), columns=TOTAL_COLUMNS
            ).assign(
                cuisine=cuisines.repeat(num_resamples),
                resample=np.tile(np.arange(num_resamples), len(cuisines)),
            )

    bin_seed = xxhash64(
        lit(seed), col("cuisine").isNull(), "cuisine", "value", "negative"
    )
    partial_totals = histogram.withColumn(
        "seed", shiftrightunsigned(bin_seed, 1)
    ).mapInPandas(resample_batches, f"{TOTALS_SCHEMA}, cuisine string, resample bigint")
    return roll_up(
        partial_totals.where(col("total_reviews") > 0), "resample", "cuisine"
    )


def estimate_distinct_reviewers(reviews: DataFrame) -> DataFrame:
    """Return exact review counts and approximate distinct reviewers per cuisine by month, by year and overall.

    One HyperLogLog sketch is built per cuisine and month. Yearly and overall estimates union the monthly sketches.
    """
    monthly_sketches = reviews.groupBy("cuisine", review_month()).agg(
        count("*").alias("reviews"),
        hll_sketch_agg("reviewer_id", _SKETCH_BUCKET_BITS).alias("sketch"),
    )
    month = col("review_month").cast("string")
    periods = array_compact(
        array(lit("all"), substring(month, 1, 4), substring(month, 1, 7))
    )
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("cuisine", "period")
        .agg(
            F.sum("reviews").alias("total_reviews"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("est_reviewers"),
        )
    )
