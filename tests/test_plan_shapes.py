"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from platescore import rank, summarize
from platescore.operators.decoding import OK, decode_lines
from platescore.plans.catalog import discover_queries
from platescore.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def nodes(plan: str) -> list[str]:
    """Return the plan's operator names in bottom-up order, starting from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_ranking_scans_three_columns_once_and_aggregates_before_shuffle(
    spark, odd_dir, plan_of
):
    plan = plan_of(rank(summarize(read_table(spark, odd_dir, "reviews"), "cuisine")))
    assert "ReadSchema: struct<cuisine:string,evaluation:string,points:bigint>" in plan
    assert [name for name in nodes(plan) if name != "Project"][:4] == [
        "Scan",
        "Filter",
        "HashAggregate",
        "Exchange",
    ]
    assert nodes(plan).count("Exchange") == 2 and "Python" not in plan


def test_filter_on_decoded_lines_does_not_reparse_json(spark, odd_dir, plan_of):
    decoded_df = decode_lines(read_table(spark, odd_dir, "review_lines"))
    steps = plan_of(
        summarize(decoded_df.where(decoded_df.status == OK), "cuisine")
    ).split("\n\n")
    parse_step, *normalization_steps = [step for step in steps if "from_json(" in step]
    assert all(
        step.count("from_json(") == step.count("CASE WHEN RLIKE(")
        for step in normalization_steps
    )
    # The other two from_json calls are fallbacks for lines that the first fails to parse.
    assert parse_step.count("from_json(") == 3 and "coalesce(" in parse_step


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("negative_limit_sweep", 2),
        ("reviewer_favourite_cuisines", 2),
        ("monthly_ranking_movement", 3),
        ("trailing_28_day_ranking", 3),
        ("weekly_ranking_streaks", 3),
        ("ranking_mode_comparison", 4),
        ("approx_reviewer_reach", 2),
        ("cuisine_confidence_bounds", 1),
    ],
)
def test_reports_scan_once_without_joins(spark, odd_dir, plan_of, name, shuffles):
    operators = nodes(plan_of(discover_queries()[name](spark, odd_dir)))
    assert operators.count("Scan") == 1 and operators.count("Exchange") <= shuffles
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")


@pytest.mark.parametrize(
    "name", ["district_cuisine_ranking", "summary_subtotals", "cleaned_ranking"]
)
def test_dimension_join_follows_aggregation_and_respects_broadcast_threshold(
    spark, odd_dir, plan_of, name
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    operators = nodes(plan_of(discover_queries()[name](session, odd_dir)))
    assert "BroadcastExchange" not in operators
    assert operators.index("HashAggregate") < operators.index("SortMergeJoin")
