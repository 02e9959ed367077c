"""What the jobs promise about state, arrival, order and repairs. The corrupted lines are made up for the tests."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from platescore.jobs.folder_ranking import rank_folder_by_schema
from platescore.jobs.review_store import ReviewStore
from platescore.plans import ranking_steps
from platescore.sources.batch_table import BatchTable
from platescore.sources.delivery import deliver_rows
from platescore.streaming.each_batch import MicroBatchQueryJob
from platescore.streaming.folder_ranking import FolderRankingStream
from platescore.streaming.interval_query import IntervalQueryStream
from platescore.streaming.period_rankings import DeduplicatedWindowRanking
from platescore.streaming.repairs import RepairableRanking
from platescore.streaming.window_reports import WindowSummaries
from platescore.streaming.windows import WindowSpec
from tests.odd_tables import write_tables
from tests.support import (
    write_file_atomically,
    list_data_files,
    make_review_line,
    make_reviews_df,
    make_table_df,
    read_result_lines,
    collect_tuples,
)

NEW_YEAR = datetime(2025, 1, 1)
NEW_YEAR_SECOND = 1_735_689_600
VALID_LINE = make_review_line("Thai", "Positive", 1)


def timestamp_after(seconds: float) -> datetime:
    return NEW_YEAR + timedelta(seconds=seconds)


def test_invalid_lines_are_excluded_from_state_and_quarantined_once_despite_failure(
    spark, folders
):
    class FailingRankingStream(FolderRankingStream):
        def set_aside(self, rejected_df, batch_id):
            super().set_aside(rejected_df, batch_id)
            raise OSError("failure made up for the test")

    sliding_windows = WindowSpec(10, width=4, slide=2)
    job = FolderRankingStream(spark, *folders, windows=sliding_windows)
    invalid_lines = [f"broken {index}" for index in range(19_999)] + [
        make_review_line("Thai", "Negative", -(2**63))
    ]
    write_file_atomically(
        job.watched_dir,
        "a.json",
        [VALID_LINE, *invalid_lines],
        modified=NEW_YEAR_SECOND,
    )
    with pytest.raises(StreamingQueryException, match="made up"):
        FailingRankingStream(spark, *folders, windows=sliding_windows).catch_up(
            until=NEW_YEAR_SECOND
        )
    job.catch_up(until=NEW_YEAR_SECOND)
    assert collect_tuples(job.quarantined().select(count("*"), F.sum("copies"))) == [
        (20_000, 20_000)
    ]
    # Two open windows, each with one state row for the cuisine and one for the clock ticks.
    assert spark.read.format("statestore").load(job.checkpoint_dir).count() == 4

    for changed_settings in (
        {"windows": WindowSpec(10, width=2, slide=2)},
        {"windows": sliding_windows, "fractional": True},
    ):
        with pytest.raises(ValueError, match="other settings"):
            FolderRankingStream(spark, *folders, **changed_settings).catch_up()
    assert not list_data_files(job.result_dir)


def get_input_folders(df) -> set[str]:
    return {path.rpartition("/")[0] for path in df.inputFiles()}


def test_batch_results_are_compacted_into_one_directory(spark, folders, monkeypatch):
    monkeypatch.setattr(BatchTable, "MAX_PARTS", 2)
    job = MicroBatchQueryJob(
        spark, *folders, lambda lines_df: lines_df.select("raw_line")
    )
    for index, line in enumerate("abc"):
        write_file_atomically(
            job.watched_dir, f"{index}.json", [line], modified=NEW_YEAR_SECOND + index
        )
    job.catch_up(max_files=1)
    assert sorted(collect_tuples(job.results())) == [(0, "a"), (1, "b"), (2, "c")]
    assert len(get_input_folders(job.results())) == 1


def test_window_reports_are_compacted_across_restart(spark, folders, monkeypatch):
    monkeypatch.setattr(BatchTable, "MAX_PARTS", 1)
    for offset_seconds in (0, 40):
        job = WindowSummaries(spark, *folders)
        deliver_rows(
            make_reviews_df(spark, "arrived_at", [(timestamp_after(offset_seconds),)]),
            job.watched_dir,
        )
        job.catch_up(until=NEW_YEAR_SECOND + offset_seconds + 40)
    assert sorted(
        collect_tuples(job.results().select("window_start", "total_reviews"))
    ) == [(timestamp_after(0), 1), (timestamp_after(40), 1)]
    assert len(get_input_folders(job.results())) == 1


def test_counts_include_reviews_without_points(spark, tmp_path):
    rows = [
        {"cuisine": "Thai", "evaluation": "Negative"},
        {"cuisine": "Thai"},
        {"evaluation": "Positive"},
    ]
    tables = write_tables(tmp_path, {"reviews": rows})
    assert dict(collect_tuples(ranking_steps.reviews_per_cuisine(spark, tables))) == {
        "Thai": 2,
        None: 1,
    }
    assert dict(collect_tuples(ranking_steps.negative_review_count(spark, tables))) == {
        "Thai": 1,
        None: 0,
    }
    assert collect_tuples(ranking_steps.distinct_cuisine_count(spark, tables)) == [(2,)]


def test_processes_files_in_order_and_rejects_out_of_order_delivery(
    spark, folders, many_partitions
):
    def deliver_and_process(*seconds_and_points):
        rows = [
            (1, timestamp_after(seconds), "Positive", points)
            for seconds, points in seconds_and_points
        ]
        deliver_rows(
            make_reviews_df(spark, "review_id arrived_at evaluation points", rows),
            job.watched_dir,
        )
        job.catch_up()

    job = DeduplicatedWindowRanking(spark, *folders, max_batch_bytes=1)
    deliver_and_process((90, 99), (10, 5))
    deliver_and_process((10, 5))
    with pytest.raises(StreamingQueryException, match="out of order"):
        deliver_and_process((0, 7))
    assert collect_tuples(job.results().select("window_start", "score")) == [
        (NEW_YEAR, 5)
    ]


def test_merge_edits_preserves_existing_files_and_is_idempotent(spark, tmp_path):
    store = ReviewStore(spark, str(tmp_path))
    store.add_reviews(make_reviews_df(spark, "cuisine", [("Thai",), ("Greek",)]))
    files_before_merge = list_data_files(tmp_path)
    edit = {"edit_id": 1, "review_id": 0, "edit_kind": "delete", "edited_at": NEW_YEAR}
    store.merge_edits(make_table_df(spark, "review_edits", [edit]))
    files_after_merge = list_data_files(tmp_path)
    store.merge_edits(make_table_df(spark, "review_edits", [edit]))
    assert files_before_merge < files_after_merge == list_data_files(tmp_path)
    assert collect_tuples(store.read().select("cuisine")) == [("Greek",)]


def test_ranks_folder_with_inferred_or_explicit_schema(spark, folders):
    input_dir, _, result_dir = folders
    write_file_atomically(
        input_dir,
        "a.json",
        [
            make_review_line("Thai", "Positive", 7.5),
            '{"cuisine": "Thai", "venue": {"id": 3}}',
        ],
    )
    schema = rank_folder_by_schema(spark, input_dir, result_dir)
    assert (
        schema.simpleString()
        == "struct<cuisine:string,evaluation:string,points:double,venue:struct<id:bigint>>"
    )
    assert read_result_lines(result_dir) == ["('Thai', (2, 0, 7.5, 3.75))"]

    write_file_atomically(
        input_dir,
        "b.json",
        [
            make_review_line("Thai", "Negative", points)
            for points in ("1.5", " 2", "two")
        ],
    )
    rank_folder_by_schema(spark, input_dir, result_dir)
    assert read_result_lines(result_dir) == ["('Thai', (3, 1, 6.0, 2.0))"]
    rank_folder_by_schema(
        spark, input_dir, result_dir, schema=StructType.fromDDL("points bigint")
    )
    assert read_result_lines(result_dir) == ["('Thai', (1, 0, 0.0, 0.0))"]
    assert spark.read.parquet(f"{result_dir}_quarantine").count() == 4


def test_replay_republishes_only_repaired_windows_and_is_idempotent(spark, folders):
    job = RepairableRanking(spark, *folders)
    lines = [(0, VALID_LINE), (1, "{cut"), (40, VALID_LINE), (41, "{lost")]
    rows = [
        {
            "line_id": offset_seconds,
            "arrived_at": timestamp_after(offset_seconds),
            "raw_line": line,
        }
        for offset_seconds, line in lines
    ]
    deliver_rows(make_table_df(spark, "review_lines", rows), job.watched_dir)
    job.catch_up()
    unaffected_files = list_data_files(
        f"{job.rankings_dir}/window_start=2025-01-01T00-00-40"
    )
    repaired_lines = [
        (1, VALID_LINE),
        (1, make_review_line("Thai", "Positive", 9)),
        (1, "{botched"),
        (0, VALID_LINE),
        (41, None),
    ]
    rows = [
        {"repair_id": repair_id, "line_id": line_id, "repaired_line": line}
        for repair_id, (line_id, line) in enumerate(repaired_lines)
    ]
    repairs_df = make_table_df(
        spark, "line_repairs", [row | {"repaired_at": NEW_YEAR} for row in rows]
    )
    job.replay(repairs_df)
    files_after_replay = list_data_files(job.result_dir)
    job.replay(repairs_df)
    assert (
        unaffected_files
        and unaffected_files < files_after_replay == list_data_files(job.result_dir)
    )
    assert sorted(collect_tuples(job.results())) == [
        (timestamp_after(0), "Thai", 1, 2, 0, 10, 5.0, 1),
        (timestamp_after(40), "Thai", 1, 1, 0, 1, 1.0, 0),
    ]
    assert collect_tuples(job.quarantined()) == [
        (41, timestamp_after(41), "{lost", "malformed")
    ]


def test_query_receives_complete_intervals_across_restart_and_in_live_mode(
    spark, folders
):
    job = IntervalQueryStream(
        spark,
        *folders,
        3,
        lambda reviews_df: reviews_df.select(count("*").alias("reviews")),
    )
    write_file_atomically(
        job.watched_dir, "a.json", [VALID_LINE], modified=NEW_YEAR_SECOND
    )
    write_file_atomically(
        job.watched_dir, "b.json", [VALID_LINE] * 2, modified=NEW_YEAR_SECOND + 3
    )
    job.catch_up(until=NEW_YEAR_SECOND + 4)
    published_files = list_data_files(job.batches_dir)
    write_file_atomically(
        job.watched_dir, "c.json", [VALID_LINE] * 4, modified=NEW_YEAR_SECOND + 5
    )
    write_file_atomically(
        job.watched_dir, "d.json", ["{cut", ""], modified=NEW_YEAR_SECOND + 9
    )
    job.catch_up(max_files=1)
    assert sorted(collect_tuples(job.results())) == [
        (timestamp_after(0), 1),
        (timestamp_after(3), 6),
    ] and published_files < list_data_files(job.batches_dir)
    assert collect_tuples(job.quarantined().select("raw_line")) == [("{cut",)]
    try:
        job.start()
        write_file_atomically(job.watched_dir, "e.json", [VALID_LINE] * 8)
        job.drain()
    finally:
        job.stop()
    assert [
        review_count for _, review_count in sorted(collect_tuples(job.results()))
    ] == [1, 6, 8]
