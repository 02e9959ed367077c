"""Tests for model accuracy on held-out reviews and for edge-case input."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime
from statistics import fmean, median

import pytest

from platescore.models.points_estimate import estimate_points
from platescore.models.suggestions import suggest_cuisines
from platescore.models.text_labels import predict_labels_from_text
from platescore.models.volume_forecast import forecast_volumes
from platescore.plans import predictions, sql
from platescore.plans.predictions import TRAIN_BEFORE
from platescore.sources.tables import read_table
from tests.support import data_dir, make_reviews_df, connect_duckdb, collect_tuples

EARLY = datetime(2024, 9, 30, 23, 59)
CUT = datetime(2024, 10, 1)
LATE = datetime(2024, 11, 5)
LABELS = ("Positive", "Negative")


def load_deduplicated_reviews(tables_dir: str) -> list[dict]:
    reviews = (
        connect_duckdb(tables_dir)
        .sql(f"SELECT * FROM {sql.DEDUPLICATED_REVIEWS}")
        .to_arrow_table()
        .to_pylist()
    )
    return [
        review | {"early": (review["reviewed_at"] or CUT) < CUT} for review in reviews
    ]


def test_text_classifier_has_high_recall_for_both_labels(spark):
    tables_dir = data_dir("sf0.01")
    predicted_rows = predictions.evaluation_from_text(spark, tables_dir).collect()
    texts = {
        review["review_id"]: review["review_text"]
        for review in load_deduplicated_reviews(tables_dir)
        if review["review_text"]
        and not (review["early"] and review["evaluation"] in LABELS)
    }
    assert sorted(row.review_id for row in predicted_rows) == sorted(texts)
    assert len(
        {(texts[row.review_id], row.negative_score) for row in predicted_rows}
    ) == len(set(texts.values()))
    assert all(
        (row.predicted_evaluation == "Negative") == (row.negative_score >= 0.5)
        for row in predicted_rows
    )
    for label in LABELS:
        assert (
            fmean(
                row.predicted_evaluation == label
                for row in predicted_rows
                if row.evaluation == label
            )
            > 0.8
        )


def test_text_classifier_uses_full_text_and_bigrams(spark):
    training = [
        ("Positive", "good"),
        ("Positive", "not bad"),
        ("Negative", "bad"),
        ("Negative", "not good"),
    ] * 5
    texts = ["not good", "not bad", "not bad " * 1000 + "not good " * 5000, "unheard"]
    rows = [(None, text, EARLY) for text in texts] + [
        (label, text, EARLY) for label, text in training
    ]
    predicted_df = predict_labels_from_text(
        make_reviews_df(spark, "evaluation review_text reviewed_at", rows), TRAIN_BEFORE
    )
    negated_positive, negated_negative, long_text, unseen = (
        row.negative_score for row in sorted(predicted_df.collect())
    )
    assert negated_negative < unseen == 0.5 < negated_positive and long_text == 1.0


def test_points_estimate_outperforms_median_baseline(spark):
    tables_dir = data_dir("sf0.01")
    labelled = [
        review
        for review in load_deduplicated_reviews(tables_dir)
        if review["evaluation"] in LABELS
    ]
    training = [
        review
        for review in labelled
        if review["early"] and review["points"] is not None
    ]
    medians = {
        label: median(row["points"] for row in training if row["evaluation"] == label)
        for label in LABELS
    }
    estimates = predictions.missing_points_estimate(spark, tables_dir).collect()
    assert len(estimates) == len(labelled) - len(training) and all(
        math.isfinite(row.est_points) for row in estimates
    )
    holdout = [row for row in estimates if row.points is not None]
    mae = fmean(abs(row.est_points - row.points) for row in holdout)
    assert mae < 0.7 * fmean(
        abs(medians[row.evaluation] - row.points) for row in holdout
    )


def test_points_estimate_avoids_target_leakage_and_handles_unseen_values(spark):
    rows = [
        ("Positive", 8, EARLY, "Thai"),
        ("Positive", 999, CUT, "Thai"),
        ("Positive", None, EARLY, "New"),
    ]
    reviews_df = make_reviews_df(
        spark,
        "evaluation points reviewed_at cuisine",
        [*rows, ("Negative", None, None, None)],
    )
    assert dict(
        collect_tuples(
            estimate_points(reviews_df, TRAIN_BEFORE).select("review_id", "est_points")
        )
    ) == {1: 8, 2: 8, 3: 0}


def load_reviewer_preferences(tables_dir: str) -> tuple[dict, list, set]:
    """Return training cuisines per reviewer, all training cuisines by positive count, and positive holdout pairs."""
    seen_by_reviewer = defaultdict(set)
    positive_counts = Counter()
    holdout_pairs = set()
    for review in load_deduplicated_reviews(tables_dir):
        reviewer, cuisine, is_positive = (
            review["reviewer_id"],
            review["cuisine"],
            review["evaluation"] == "Positive",
        )
        if None not in (reviewer, cuisine, review["reviewed_at"]):
            if review["early"]:
                seen_by_reviewer[reviewer].add(cuisine)
                positive_counts[cuisine] += is_positive
            elif is_positive:
                holdout_pairs.add((reviewer, cuisine))
    return (
        seen_by_reviewer,
        sorted(
            positive_counts, key=lambda cuisine: (-positive_counts[cuisine], cuisine)
        ),
        holdout_pairs,
    )


def assert_five_untried_each(
    suggestions: list[tuple], seen_by_reviewer: dict, cuisines: list
) -> None:
    suggested = defaultdict(list)
    for reviewer, rank, cuisine, affinity in sorted(suggestions):
        assert rank == len(suggested[reviewer]) + 1 and math.isfinite(affinity)
        assert all(
            affinity <= prev_affinity and cuisine != prev_cuisine
            for prev_cuisine, prev_affinity in suggested[reviewer]
        )
        assert cuisine in cuisines and cuisine not in seen_by_reviewer[reviewer]
        suggested[reviewer].append((cuisine, affinity))
    assert all(
        len(suggested[reviewer]) == min(5, len(cuisines) - len(seen))
        for reviewer, seen in seen_by_reviewer.items()
    )


def test_suggestions_outperform_popularity_baseline(spark):
    tables_dir = data_dir("sf0.01")
    seen_by_reviewer, ranked_cuisines, holdout_pairs = load_reviewer_preferences(
        tables_dir
    )
    suggestions = collect_tuples(
        predictions.personal_cuisine_ranking(spark, tables_dir)
    )
    assert_five_untried_each(suggestions, seen_by_reviewer, ranked_cuisines)
    baseline = {
        (reviewer, cuisine)
        for reviewer, seen in seen_by_reviewer.items()
        for cuisine in [cuisine for cuisine in ranked_cuisines if cuisine not in seen][
            :5
        ]
    }
    assert len(
        {(reviewer, cuisine) for reviewer, _, cuisine, _ in suggestions} & holdout_pairs
    ) > 1.5 * len(baseline & holdout_pairs)


def test_suggestions_are_independent_of_block_size(spark, odd_dir):
    isolated_review_df = make_reviews_df(
        spark,
        "review_id reviewer_id cuisine reviewed_at",
        [(10**6, 10**6, "Unshared", EARLY)],
    )
    reviews_df = read_table(spark, odd_dir, "reviews").unionByName(isolated_review_df)
    expected_df = suggest_cuisines(reviews_df, TRAIN_BEFORE)
    assert sorted(
        collect_tuples(suggest_cuisines(reviews_df, TRAIN_BEFORE, block_weights=140))
    ) == sorted(collect_tuples(expected_df))
    seen_by_reviewer, ranked_cuisines, _ = load_reviewer_preferences(odd_dir)
    assert_five_untried_each(
        collect_tuples(expected_df),
        seen_by_reviewer | {10**6: {"Unshared"}},
        [*ranked_cuisines, "Unshared"],
    )


def test_forecast_outperforms_monthly_average_baseline(spark):
    tables_dir = data_dir("sf0.1")
    counts_sql = f"SELECT cuisine, review_month, count(*) FROM {sql.assign_periods(sql.DEDUPLICATED_REVIEWS)} GROUP BY ALL"
    monthly_counts = Counter()
    training_counts = Counter()
    for cuisine, month, count in connect_duckdb(tables_dir).sql(counts_sql).fetchall():
        monthly_counts[cuisine, month] = count
        if date(2023, 1, 1) <= month < TRAIN_BEFORE:
            training_counts[cuisine] += count
    forecasts = predictions.cuisine_volume_forecast(spark, tables_dir).collect()
    assert Counter(row.cuisine for row in forecasts) == dict.fromkeys(
        training_counts, 3
    )
    assert all(
        row.actual_reviews == monthly_counts[row.cuisine, row.forecast_month]
        for row in forecasts
    )
    total_abs_error = sum(
        abs(row.forecast_reviews - row.actual_reviews) for row in forecasts
    )
    assert total_abs_error < 0.5 * sum(
        abs(training_counts[row.cuisine] / 21 - row.actual_reviews) for row in forecasts
    )


def test_forecast_is_non_negative_and_excludes_forecast_months_from_training(spark):
    daily_rows = [
        ("Steady", datetime.fromordinal(day))
        for day in range(date(2023, 1, 1).toordinal(), CUT.toordinal())
    ]
    other_rows = (
        [(None, datetime(2023, 1, 1))] * 300
        + [("New", LATE), ("Undated", None)]
        + [("Steady", LATE)] * 99
    )
    forecasts_df = forecast_volumes(
        make_reviews_df(spark, "cuisine reviewed_at", daily_rows + other_rows),
        date(2023, 1, 1),
        21,
        2,
    )
    assert collect_tuples(
        forecasts_df.where("cuisine IS NOT NULL").orderBy("forecast_month")
    ) == [
        ("Steady", date(2024, 10, 1), pytest.approx(31), True, 0),
        ("Steady", date(2024, 11, 1), pytest.approx(30), True, 99),
    ]
    inactive_forecasts = [
        row.forecast_reviews
        for row in forecasts_df.where("cuisine IS NULL AND NOT clears_bar").collect()
    ]
    assert len(inactive_forecasts) == 2 and min(inactive_forecasts) == 0
