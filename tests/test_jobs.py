"""What the batch jobs leave on disk. The corrupted lines are made up for the tests."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col
from platescore.jobs.monthly_rankings import MonthlyRankings
from platescore.jobs.monthly_summaries import MonthlySummaries
from platescore.jobs.review_export import export_ranked_reviews, read_export
from platescore.jobs.review_store import ReviewStore
from platescore.plans import sql
from platescore.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    list_data_files,
    make_reviews_df,
    connect_duckdb,
    make_table_df,
    collect_tuples,
)

JANUARY, FEBRUARY, MARCH, APRIL = (datetime(2024, month, 15) for month in (1, 2, 3, 4))


def test_export_overwrites_previous_output_and_partitions_by_cuisine(spark, tmp_path):
    export_dir = str(tmp_path / "export")
    names = [None, "", "a/b", "long " * 70]
    export_ranked_reviews(
        make_reviews_df(spark, "cuisine", [("Earlier",)]), export_dir, 0.1
    )
    export_ranked_reviews(
        make_reviews_df(spark, "cuisine", [(name,) for name in names]), export_dir, 0.1
    )
    assert (
        len({file.parent for file in list_data_files(export_dir)})
        == read_export(spark, export_dir).count()
        == len(names)
    )
    for name in names:
        assert collect_tuples(
            read_export(spark, export_dir, name).select("cuisine")
        ) == [(name,)]


def test_merge_is_idempotent_and_failed_merge_leaves_table_unchanged(spark, tmp_path):
    load_df = make_reviews_df(
        spark, "cuisine evaluation points", [(None, "Positive", 4)]
    )
    summaries = MonthlySummaries(spark, str(tmp_path))
    for load_id in (10, 20, 10, 20):
        MonthlySummaries(spark, str(tmp_path)).merge(load_df, load_id)
    with pytest.raises(PySparkException):
        summaries.merge(load_df.withColumn("points", col("points") / 0), 30)
    with pytest.raises(ValueError, match="older"):
        summaries.merge(load_df, 15)
    assert collect_tuples(summaries.read()) == [
        (None, None, 2, 0, 8, 4.0, 2, datetime(2025, 1, 1))
    ]


def test_merge_edits_handles_out_of_order_duplicate_and_early_arriving_edits(
    spark, odd_dir, tmp_path
):
    edits_df = read_table(spark, odd_dir, "review_edits")
    store = ReviewStore(spark, str(tmp_path))
    store.merge_edits(edits_df.where("edit_id >= 60"))
    store.add_reviews(read_table(spark, odd_dir, "reviews"))
    store.merge_edits(edits_df)
    store.merge_edits(edits_df.where("edit_id < 60"))
    connection = connect_duckdb(odd_dir)
    assert_matches_sql(
        store.read().toArrow(), connection, f"SELECT * FROM {sql.EDITED_REVIEWS}"
    )
    rejected_edits_sql = """SELECT DISTINCT * FROM review_edits
        WHERE review_id IS NULL OR coalesce(edit_kind, '') NOT IN ('upsert', 'delete')"""
    assert_matches_sql(
        store.refused_edits().drop("reason").toArrow(), connection, rejected_edits_sql
    )


def test_backfill_rewrites_only_affected_months_and_clears_empty_partitions(
    spark, tmp_path
):
    def make_review_date_edit(edit_id: int, reviewed_at: datetime):
        edit = {
            "edit_id": edit_id,
            "review_id": 0,
            "edit_kind": "upsert",
            "edited_at": APRIL,
        }
        return make_table_df(
            spark,
            "review_edits",
            [edit | {"cuisine": "Moved", "reviewed_at": reviewed_at}],
        )

    def read_published_rows() -> set:
        return set(
            collect_tuples(
                rankings.read().select("review_month", "cuisine", "rewritten")
            )
        )

    reviews_df = make_reviews_df(
        spark, "cuisine reviewed_at", [("Thai", JANUARY), ("Greek", FEBRUARY)]
    )
    rankings = MonthlyRankings(spark, str(tmp_path), 0.1)
    rankings.publish(reviews_df)
    february_files = list_data_files(f"{rankings.rankings_dir}/review_month=2024-02-01")
    unchanged_row = (date(2024, 2, 1), "Greek", False)

    for _ in range(2):
        rankings.backfill(reviews_df, make_review_date_edit(1, MARCH), backfill_no=1)
        assert read_published_rows() == {
            unchanged_row,
            (date(2024, 3, 1), "Moved", True),
        }
    rankings.backfill(reviews_df, make_review_date_edit(2, APRIL), backfill_no=2)
    for invalid_backfill_no in (1, 4):
        with pytest.raises(ValueError, match="out of turn"):
            rankings.backfill(
                reviews_df, make_review_date_edit(1, MARCH), invalid_backfill_no
            )
    assert read_published_rows() == {unchanged_row, (date(2024, 4, 1), "Moved", True)}
    assert february_files and february_files <= list_data_files(rankings.rankings_dir)
