"""The ranking of a folder, as a whole and as a stream. The corrupted lines are made up for the tests."""

import time
from datetime import UTC
from pathlib import Path

import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from platescore import cli
from platescore.jobs.folder_ranking import rank_folder
from platescore.plans.folder_rankings import live_clock_ranking
from platescore.streaming.folder_ranking import FolderRankingStream
from platescore.streaming.windows import WindowSpec
from tests.odd_tables import START_TIME, write_tables
from tests.support import (
    write_file_atomically,
    list_data_files,
    make_review_line,
    read_result_lines,
    collect_tuples,
)
from tests.worked_example import BASE_EPOCH_SECONDS, deliver_files

EXPECTED_FULL_RANKING = [
    "('Thai', (5, 1, 30, 6.0))",
    "('Cuban', (4, 0, 12, 3.0))",
    "('Greek', (4, 0, 12, 3.0))",
    "('Diner', (6, 6, -21, -3.5))",
]
FIRST_FOUR_FILES_RANKING = ["Thai", "Cuban", "Greek", "Diner"]
VALID_LINE = make_review_line("Thai", "Positive", 1)
UNSCORABLE_LINE = make_review_line("Thai", "Positive", None)


def read_cuisines_by_window(result_dir: str) -> dict[str, list[str]]:
    """Return each window's cuisines in line order, keyed by the minutes and seconds in its partition name."""
    partition_dirs = Path(result_dir).glob("window_start=*")
    return {
        path.name[-5:]: [line.split("'")[1] for line in read_result_lines(path)]
        for path in partition_dirs
    }


def test_rerun_overwrites_previous_output(spark, folders):
    input_dir, _, result_dir = folders
    deliver_files(input_dir)
    rank_folder(spark, input_dir, result_dir)
    assert read_result_lines(result_dir) == EXPECTED_FULL_RANKING
    rank_folder(spark, input_dir, result_dir, 0.2)
    assert read_result_lines(result_dir) == EXPECTED_FULL_RANKING[1:3]
    rank_folder(spark, input_dir, result_dir, 0)
    assert read_result_lines(result_dir) == []


def test_line_order_is_preserved_across_output_files(spark, folders, many_partitions):
    input_dir, _, result_dir = folders
    deliver_files(input_dir)
    rank_folder(spark, input_dir, result_dir)
    assert (
        read_result_lines(result_dir) == EXPECTED_FULL_RANKING
        and len(list_data_files(result_dir)) > 1
    )


def test_batch_job_counts_malformed_lines_as_null_reviews_and_quarantines_unscorable_lines(
    spark, folders
):
    input_dir, _, result_dir = folders
    write_file_atomically(
        input_dir,
        "a.json",
        ["{oops", "17", "", UNSCORABLE_LINE, UNSCORABLE_LINE, VALID_LINE],
    )
    rank_folder(spark, input_dir, result_dir)
    assert read_result_lines(result_dir) == ["(None, (2, 0, 0, 0.0))"]
    ((path, *fields),) = collect_tuples(spark.read.parquet(f"{result_dir}_quarantine"))
    assert path.endswith("/a.json") and fields == [UNSCORABLE_LINE, "unscorable", 2]


def test_strict_batch_job_reports_invalid_line_and_preserves_previous_output(
    spark, folders
):
    input_dir, _, result_dir = folders
    deliver_files(input_dir)
    rank_folder(spark, input_dir, result_dir, strict=True)
    write_file_atomically(input_dir, "bad.json", [UNSCORABLE_LINE])
    with pytest.raises(PySparkException, match="unscorable.*bad.json"):
        rank_folder(spark, input_dir, result_dir, strict=True)
    assert read_result_lines(result_dir) == EXPECTED_FULL_RANKING


def test_jobs_reject_overlapping_input_and_output_paths(spark, folders, tmp_path):
    input_dir, checkpoint_dir, _ = folders
    deliver_files(input_dir)
    for result_dir in (f"file:{input_dir}/", str(tmp_path), f"{input_dir}/result"):
        with pytest.raises(ValueError, match="overlap"):
            rank_folder(spark, input_dir, result_dir)
        with pytest.raises(ValueError, match="overlap"):
            FolderRankingStream(spark, input_dir, checkpoint_dir, result_dir).catch_up()
    assert len(list(Path(input_dir).iterdir())) == 6


@pytest.mark.parametrize(
    ("windows", "expected"),
    [
        (
            WindowSpec(10),
            {
                "00-00": ["Thai"],
                "00-10": ["Greek"],
                "00-20": ["Cuban", "Diner"],
                "00-40": ["Diner"],
                "00-50": ["Nordic", "Thai", "Cuban", "Diner"],
            },
        ),
        (
            WindowSpec(10, width=4, slide=4),
            {"00-00": FIRST_FOUR_FILES_RANKING, "00-40": ["Thai", "Diner"]},
        ),
        (
            WindowSpec(10, width=4, slide=2),
            {
                "59-40": ["Thai", "Greek"],
                "00-00": FIRST_FOUR_FILES_RANKING,
                "00-20": ["Cuban", "Diner"],
                "00-40": ["Thai", "Diner"],
            },
        ),
        (
            WindowSpec(10, width=1, slide=3, origin=BASE_EPOCH_SECONDS + 20),
            {"00-10": ["Greek"], "00-40": ["Diner"]},
        ),
    ],
    ids=["batches", "tumbling", "sliding", "gapped"],
)
def test_stream_writes_one_partition_per_non_empty_window_and_quarantines_invalid_lines_once(
    spark, folders, windows, expected
):
    job = FolderRankingStream(spark, *folders, windows=windows)
    deliver_files(job.watched_dir)
    write_file_atomically(
        job.watched_dir,
        "bad.json",
        ["{oops", "{oops", "", UNSCORABLE_LINE],
        modified=BASE_EPOCH_SECONDS + 35,
    )
    job.catch_up()
    assert read_cuisines_by_window(job.result_dir) == expected
    quarantined = collect_tuples(job.quarantined().drop("file_path").orderBy("reason"))
    assert quarantined == [
        ("{oops", "malformed", 2),
        (UNSCORABLE_LINE, "unscorable", 1),
    ]
    assert not spark.streams.active


@pytest.mark.parametrize("value", [0, -1, 1.5, 4.0, True, "4"])
@pytest.mark.parametrize("name", ["interval", "width", "slide"])
def test_window_sizes_must_be_positive_integers(name, value):
    with pytest.raises(ValueError, match=name):
        WindowSpec(**{"interval": 10} | {name: value})


@pytest.mark.parametrize(
    ("line", "fault"),
    [
        ("{oops", "malformed"),
        ("", "blank"),
        ("{}", "missing_field"),
        (UNSCORABLE_LINE, "bad_points"),
    ],
)
def test_strict_stream_fails_on_invalid_line(spark, folders, line, fault):
    job = FolderRankingStream(spark, *folders, strict=True)
    write_file_atomically(
        job.watched_dir, "bad.json", [VALID_LINE, line], modified=BASE_EPOCH_SECONDS
    )
    with pytest.raises(StreamingQueryException, match=f"{fault}.*bad.json"):
        job.catch_up()
    assert not spark.streams.active and job.results().isEmpty()


def test_restart_preserves_open_window_without_rereading_input_or_rewriting_output(
    spark, folders
):
    watched_dir, _, result_dir = folders
    windows = WindowSpec(10, width=4, slide=2)
    deliver_files(watched_dir, [0, 1])
    FolderRankingStream(spark, *folders, windows=windows).catch_up(
        until=BASE_EPOCH_SECONDS + 21
    )
    assert read_cuisines_by_window(result_dir) == {"59-40": ["Thai", "Greek"]}
    published_files = list_data_files(result_dir)

    write_file_atomically(
        watched_dir, "0.json", [make_review_line("Read twice", "Positive", 1)] * 50
    )
    deliver_files(watched_dir, [2, 3, 4, 5])
    FolderRankingStream(spark, *folders, windows=windows).catch_up(
        until=int(time.time()) + 100
    )
    assert read_cuisines_by_window(result_dir)["00-00"] == FIRST_FOUR_FILES_RANKING
    assert len(
        read_cuisines_by_window(result_dir)
    ) == 4 and published_files < list_data_files(result_dir)


@pytest.mark.parametrize("failing_batch", [0, 1])
def test_restart_recovers_from_failure_during_read_or_publish(
    spark, folders, failing_batch
):
    class FailingStream(FolderRankingStream):
        def write_batch(self, batch, batch_id):
            super().write_batch(batch, batch_id)
            if batch_id == failing_batch:
                raise OSError("failure made up for the test")

    watched_dir, _, result_dir = folders
    deliver_files(watched_dir, [0, 1, 2, 3, 4])
    with pytest.raises(StreamingQueryException, match="made up"):
        FailingStream(spark, *folders).catch_up(until=BASE_EPOCH_SECONDS + 50)
    deliver_files(watched_dir, [5])
    FolderRankingStream(spark, *folders).catch_up()
    assert read_cuisines_by_window(result_dir) == {
        "00-00": FIRST_FOUR_FILES_RANKING,
        "00-40": ["Thai", "Diner"],
    }


def test_stream_rejects_mismatched_checkpoint_and_result_dirs(spark, folders):
    watched_dir, checkpoint_dir, result_dir = folders
    FolderRankingStream(spark, *folders).catch_up()
    with pytest.raises(ValueError, match="belong together"):
        FolderRankingStream(
            spark, watched_dir, f"{checkpoint_dir}-new", result_dir
        ).catch_up()
    with pytest.raises(ValueError, match="belong together"):
        FolderRankingStream(
            spark, watched_dir, checkpoint_dir, f"{result_dir}-new"
        ).catch_up()


def test_window_results_are_independent_of_micro_batch_size(spark, folders):
    job = FolderRankingStream(spark, *folders)
    deliver_files(job.watched_dir)
    job.catch_up(max_files=2)
    assert read_cuisines_by_window(job.result_dir) == {
        "00-00": FIRST_FOUR_FILES_RANKING,
        "00-40": ["Thai", "Diner"],
    }


def test_late_file_is_assigned_to_open_window(spark, folders):
    job = FolderRankingStream(spark, *folders)
    deliver_files(job.watched_dir, [0, 1, 2])
    job.catch_up(until=BASE_EPOCH_SECONDS + 40)
    write_file_atomically(
        job.watched_dir,
        "old.json",
        [make_review_line("Straggler", "Positive", 1)],
        modified=1000,
    )
    job.catch_up()
    assert read_cuisines_by_window(job.result_dir) == {
        "00-00": FIRST_FOUR_FILES_RANKING,
        "00-40": ["Straggler"],
    }


def test_live_job_aligns_to_start_time_reuses_query_and_closes_windows_by_wall_clock(
    spark, folders
):
    options = {"windows": WindowSpec(1, width=3, slide=3), "timed_from_start": True}
    job = FolderRankingStream(spark, *folders, **options)
    before = int(time.time())
    try:
        query, after = job.start(), int(time.time())
        assert (
            FolderRankingStream(spark, *folders, **options).start().runId == query.runId
        )
        with pytest.raises(RuntimeError, match="running"):
            job.catch_up()
        write_file_atomically(
            job.watched_dir, "only.json", [VALID_LINE], modified=BASE_EPOCH_SECONDS
        )
        job.drain()
        assert not spark.streams.active
    finally:
        job.stop()
    (row,) = job.results().collect()
    window_start = row.window_start.replace(tzinfo=UTC).timestamp()
    assert window_start >= before and any(
        (window_start - job_start) % 3 == 0 for job_start in range(before, after + 1)
    )


def test_both_live_jobs_count_every_review_once(spark, tmp_path):
    lines = [
        {"arrived_at": START_TIME.replace(second=second), "raw_line": VALID_LINE}
        for second in range(40)
    ]
    rankings_df = live_clock_ranking(
        spark, write_tables(tmp_path, {"review_lines": lines})
    )
    assert dict(collect_tuples(rankings_df.groupBy("job").sum("total_reviews"))) == {
        "batch": 40,
        "window": 40,
    }
    assert not spark.streams.active


def test_cli_subcommands(spark, folders, odd_dir, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "open_session", lambda: spark)
    watched_dir, _, result_dir = folders
    deliver_files(watched_dir)
    cli.main(
        ["rank", watched_dir, str(tmp_path / "whole"), "--max-negative-share", "0.2"]
    )
    assert read_result_lines(tmp_path / "whole") == EXPECTED_FULL_RANKING[1:3]
    cli.main(["watch", *folders, "--interval", "10", "--width", "4", "--catch-up"])
    assert read_cuisines_by_window(result_dir) == {
        "00-00": FIRST_FOUR_FILES_RANKING,
        "00-40": ["Thai", "Diner"],
    }
    cli.main(["query", "net_score", odd_dir, "--output-dir", str(tmp_path / "scores")])
    assert spark.read.parquet(str(tmp_path / "scores")).columns == ["cuisine", "score"]
    cli.main(["list"])
    assert "batch_ranking: " in capsys.readouterr().out
