"""Tests that compare sampling and sketch estimates against exact results."""

import math
from collections import Counter

import numpy as np
import pytest

from platescore.plans import certainty, review_streams, sql
from tests.support import assert_same_rows, data_dir, connect_duckdb, collect_tuples


@pytest.fixture(scope="module", params=["sample", "odd"])
def tables(request, odd_dir) -> str:
    return odd_dir if request.param == "odd" else data_dir("sf0.01")


def run_exact_query(input_dir: str, query: str) -> list[tuple]:
    return connect_duckdb(input_dir).sql(query).fetchall()


def test_sampled_preview_is_within_sampling_error(spark, tables):
    preview = {
        cuisine: stats
        for cuisine, *stats in collect_tuples(
            certainty.sampled_summary_preview(spark, tables)
        )
    }
    query = f"""SELECT cuisine, count(*), avg(signed_points), stddev_pop(signed_points)
        FROM {sql.SCORABLE_REVIEWS} GROUP BY ALL HAVING count(*) >= 200"""
    assert (large_groups := run_exact_query(tables, query))
    for cuisine, count, mean, stddev in large_groups:
        sample_size, estimated_count, estimated_mean = preview[cuisine]
        assert estimated_count == 10 * sample_size and abs(
            estimated_count - count
        ) <= 18 * math.sqrt(count)
        assert count < 1000 or abs(estimated_mean - mean) <= 6 * stddev / math.sqrt(
            sample_size
        )


def test_approx_distinct_reviewer_count_is_within_five_percent(spark, tables):
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(certainty.approx_reviewer_reach(spark, tables))
    }
    expected = run_exact_query(
        tables,
        """SELECT cuisine, period, count(*), count(DISTINCT reviewer_id)
        FROM (
            SELECT *, unnest(['all', strftime(reviewed_at, '%Y'), strftime(reviewed_at, '%Y-%m')]) AS period
            FROM reviews
        )
        WHERE period IS NOT NULL GROUP BY ALL""",
    )
    assert len(actual) == len(expected)
    for cuisine, period, review_count, reviewer_count in expected:
        total, estimate = actual[cuisine, period]
        assert total == review_count and abs(estimate - reviewer_count) <= (
            max(2, 0.05 * reviewer_count) if reviewer_count else 0
        )


def test_quantiles_are_observed_values_within_one_percent_rank_error(spark, tables):
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(review_streams.approx_points_quantiles(spark, tables))
    }
    windows_sql = sql.assign_windows(sql.SCORABLE_REVIEWS)
    expected = run_exact_query(
        tables,
        f"SELECT window_start, cuisine, list(signed_points) FROM {windows_sql} GROUP BY ALL",
    )
    assert len(actual) == len(expected)
    for window_start, cuisine, values in expected:
        count, *quantiles = actual[window_start, cuisine]
        assert (
            count == len(values)
            and quantiles == sorted(quantiles)
            and set(quantiles) <= set(values)
        )
        for probability, quantile in zip((0.1, 0.5, 0.9), quantiles):
            assert (
                sum(value < quantile for value in values)
                <= (probability + 0.01) * count
            )
            assert (
                sum(value <= quantile for value in values)
                >= (probability - 0.01) * count
            )


def test_reports_all_heavy_hitter_restaurants_within_error_bound(spark):
    input_dir = data_dir("sf0.1")
    exact_counts = Counter(
        dict(
            run_exact_query(
                input_dir,
                "SELECT restaurant_id, count(restaurant_id) FROM reviews GROUP BY ALL",
            )
        )
    )
    actual = collect_tuples(
        review_streams.approx_busy_restaurants_stream(spark, input_dir)
    )
    total = exact_counts.total()
    assert {row[0] for row in actual} >= {
        restaurant_id
        for restaurant_id, count in exact_counts.items()
        if count >= 0.002 * total
    }
    for restaurant_id, estimate, stream_reviews in actual:
        assert stream_reviews == total and exact_counts[restaurant_id] >= 0.001 * total
        assert abs(estimate - exact_counts[restaurant_id]) <= 0.0005 * total


def test_bootstrap_matches_row_level_resampling(spark, tables):
    rows = run_exact_query(
        tables, f"SELECT cuisine, signed_points, evaluation FROM {sql.SCORABLE_REVIEWS}"
    )
    counts = Counter(cuisine for cuisine, _, _ in rows)
    cuisine_to_index = {cuisine: index for index, cuisine in enumerate(counts)}
    groups, points, is_negative = np.array(
        [
            (cuisine_to_index[name], value, label == "Negative")
            for name, value, label in rows
        ]
    ).T
    rng = np.random.default_rng(1)
    num_resamples = 600
    expected_shares = np.zeros((len(counts), 2))
    for _ in range(num_resamples):
        weights = rng.poisson(size=len(rows))
        totals, negative_counts, scores = (
            np.bincount(groups, weights * factor) for factor in (1, is_negative, points)
        )
        (eligible_indices,) = np.nonzero(
            (totals >= totals[totals > 0].mean()) & (10 * negative_counts < totals)
        )
        averages = scores[eligible_indices] / totals[eligible_indices]
        expected_shares[eligible_indices, 0] += 1 / num_resamples
        expected_shares[eligible_indices, 1] += (
            (averages > averages[:, None]).sum(axis=1) < 10
        ) / num_resamples

    actual = collect_tuples(certainty.ranking_stability_bootstrap(spark, tables))
    assert {cuisine: total for cuisine, total, _, _ in actual} == counts
    for cuisine, _, eligible_share, top_ten_share in actual:
        assert top_ten_share <= eligible_share
        assert [eligible_share, top_ten_share] == pytest.approx(
            expected_shares[cuisine_to_index[cuisine]], abs=0.17
        )


def test_bootstrap_is_independent_of_partitioning(spark, odd_dir):
    no_aqe_session = spark.newSession()
    no_aqe_session.conf.set("spark.sql.adaptive.enabled", "false")
    assert_same_rows(
        *(
            certainty.ranking_stability_bootstrap(session, odd_dir)
            for session in (spark, no_aqe_session)
        )
    )
