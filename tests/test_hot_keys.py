"""Tests that skew handling (range partitioning, salting and blocking) does not change results."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from platescore.models.co_occurrence import count_shared_reviewers
from platescore.models.reviewer_effects import compute_adjusted_scores
from platescore.operators.negative_runs import STATE_SCHEMA, find_negative_runs
from platescore.operators.partitioning import (
    SLICE_COLUMN,
    range_partition,
    with_running_total,
    with_salt,
)
from platescore.plans.catalog import discover_queries, get_reference_sql
from platescore.sources.tables import empty_table, read_table
from tests.odd_tables import START_TIME
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_reviews_df,
    connect_duckdb,
    collect_tuples,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where half the rows have a null key and the rest span 50 keys."""
    return spark.range(4000).select(
        "id", when(col("id") % 2 == 1, col("id") % 100).alias("key")
    )


def test_range_partition_splits_hot_key(rows):
    assert (
        range_partition(rows, "key", "id")
        .groupBy(SLICE_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 800
    )


def test_running_total_matches_window_sum(rows):
    window_sum = F.sum("id").over(Window.partitionBy("key").orderBy(desc("id")))
    actual_df = with_running_total(
        rows, "total", col("id"), [desc("id")], within=["key"]
    )
    assert_same_rows(actual_df, rows.withColumn("total", window_sum))


def test_salting_splits_only_hot_key(rows):
    salted_df = with_salt(rows.fillna(0), "salt", "key", "id", max_rows=200)
    assert (
        salted_df.count() == 4000
        and salted_df.where("key <> 0 AND salt <> 0").isEmpty()
    )
    assert salted_df.groupBy("key", "salt").count().agg(F.max("count")).first()[0] < 300


def test_salting_does_not_change_fitted_effects(spark, odd_dir):
    reviews_df = read_table(spark, odd_dir, "reviews")
    assert_same_rows(
        compute_adjusted_scores(reviews_df, 2, max_pairs_per_salt=3),
        compute_adjusted_scores(reviews_df, 2),
    )


def test_shared_reviewer_counts_match_self_join_with_small_blocks(spark, odd_dir):
    reviewer_cuisines_df = (
        read_table(spark, odd_dir, "reviews")
        .select("reviewer_id", "cuisine")
        .dropna()
        .distinct()
    )
    pairs_df = reviewer_cuisines_df.join(
        reviewer_cuisines_df.withColumnRenamed("cuisine", "other"), "reviewer_id"
    )
    expected_df = pairs_df.groupBy("cuisine", "other").agg(count("*").alias("shared"))
    assert_same_rows(
        count_shared_reviewers(reviewer_cuisines_df, max_block_cuisines=4), expected_df
    )


@pytest.mark.parametrize("name", ["capped_points_ranking", "negative_run_stream"])
def test_range_partitioned_queries_match_reference_sql(spark, odd_dir, name):
    query = discover_queries()[name]
    assert_matches_sql(
        query(spark, odd_dir).toArrow(),
        connect_duckdb(odd_dir),
        get_reference_sql(query),
    )


@pytest.mark.parametrize(
    ("length", "batch_sizes"),
    [(3, [150, 150]), (3, [2, 1, 14]), (1, [20]), (5, [25, 60])],
)
def test_negative_runs_span_partitions_and_batches(spark, length, batch_sizes):
    rng = random.Random(length)
    labels = rng.choices(["Negative", None], [3, 1], k=sum(batch_sizes))
    reviews = [
        (i, 1, label, START_TIME + timedelta(seconds=i // 4))
        for i, label in enumerate(labels)
    ]
    expected, run_length = [], 0
    for review_id, _, label, arrived_at in reviews:
        run_length = run_length + 1 if label else 0
        if run_length == length:
            expected.append(
                (1, len(expected) + 1, review_id, review_id - length + 1, arrived_at)
            )

    actual = []
    state_df = empty_table(spark, STATE_SCHEMA)
    for size in batch_sizes:
        batch_df = make_reviews_df(
            spark, "review_id restaurant_id evaluation arrived_at", reviews[:size]
        )
        del reviews[:size]
        alerts_df, state_df = find_negative_runs(batch_df, state_df, length)
        actual += collect_tuples(alerts_df)
    assert expected and sorted(actual) == expected
