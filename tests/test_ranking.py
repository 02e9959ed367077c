from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat_ws, when

from platescore import rank, summarize
from platescore.operators.ranking import (
    ranking_sort_order,
    rank_distributed,
    rank_top_n,
)
from platescore.sources.tables import read_table
from tests.support import assert_same_rows, make_reviews_df, collect_tuples
from tests.worked_example import REVIEWS

COLUMNS = "cuisine evaluation points"


def test_summary_counts_all_labels_but_scores_only_positive_and_negative(spark):
    assert set(
        collect_tuples(summarize(make_reviews_df(spark, COLUMNS, REVIEWS), "cuisine"))
    ) == {
        ("Nordic", 3, 0, 60),
        ("Thai", 5, 1, 30),
        ("Cuban", 4, 0, 12),
        ("Greek", 4, 0, 12),
        (None, 2, 1, 0),
        ("Diner", 6, 6, -21),
    }


@pytest.mark.parametrize(
    ("limit", "expected"),
    [
        (10, [("Thai", 1), ("Cuban", 2), ("Greek", 2), ("Diner", 4)]),
        (1.0, [("Thai", 1), ("Cuban", 2), ("Greek", 2)]),
        (0.2, [("Cuban", 1), ("Greek", 1)]),
        (0, []),
    ],
)
def test_volume_threshold_is_inclusive_and_negative_limit_is_exclusive(
    spark, limit, expected
):
    ranking_df = rank(
        summarize(make_reviews_df(spark, COLUMNS, REVIEWS), "cuisine"),
        max_negative_share=limit,
    )
    assert (
        collect_tuples(
            ranking_df.orderBy(*ranking_sort_order()).select("cuisine", "place")
        )
        == expected
    )


def compute_expected_ranks(reviews: list[tuple], max_negative_share: float) -> dict:
    groups = defaultdict(list)
    for cuisine, evaluation, points in reviews:
        sign = {"Positive": 1, "Negative": -1}.get(evaluation, 0)
        if points is not None or not sign:
            groups[cuisine].append((sign, sign * (points or 0)))
    total_count = sum(map(len, groups.values()))
    averages = {
        cuisine: sum(value for _, value in rows) / len(rows)
        for cuisine, rows in groups.items()
        if len(rows) * len(groups) >= total_count
        and sum(sign < 0 for sign, _ in rows) / len(rows) < max_negative_share
    }
    return {
        cuisine: 1 + sum(other > avg for other in averages.values())
        for cuisine, avg in averages.items()
    }


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    reviews=st.lists(
        st.tuples(
            st.sampled_from([None, "", "a", "A", "b"]),
            st.sampled_from(["Positive", "Positive", "Negative", "Neutral", None]),
            st.none() | st.integers(-3, 5),
        ),
        max_size=40,
    ),
    limit=st.sampled_from([0.25, 0.5, 1.0, 10.0]),
    partitions=st.integers(1, 4),
)
def test_ranking_matches_python_reference_for_any_partitioning(
    spark, reviews, limit, partitions
):
    summary_df = summarize(
        make_reviews_df(spark, COLUMNS, reviews).repartition(partitions), "cuisine"
    )
    actual_ranks = dict(
        collect_tuples(
            rank(summary_df, max_negative_share=limit).select("cuisine", "place")
        )
    )
    assert actual_ranks == compute_expected_ranks(reviews, limit)


@pytest.fixture
def many_tied_groups(spark, odd_dir):
    """Return summaries of hundreds of small groups with synthetic cuisine keys, across two scopes (one null)."""
    reviews_df = read_table(spark, odd_dir, "reviews")
    key = concat_ws("/", "reviewer_id", "restaurant_id").alias("cuisine")
    return summarize(
        reviews_df, when(col("restaurant_id") > 4, "upper").alias("scope"), key
    )


def test_distributed_ranking_matches_single_partition_ranking(
    many_tied_groups, many_partitions
):
    assert_same_rows(
        rank_distributed(many_tied_groups, "cuisine", 0.4),
        rank(many_tied_groups, max_negative_share=0.4),
    )


@pytest.mark.parametrize("places", [1, 12])
def test_rank_top_n_includes_ties(many_tied_groups, many_partitions, places):
    expected_df = rank(many_tied_groups, ["scope"], 0.4).where(col("place") <= places)
    assert_same_rows(
        rank_top_n(many_tied_groups, "cuisine", ["scope"], places, 0.4), expected_df
    )
