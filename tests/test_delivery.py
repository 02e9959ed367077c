"""Replaying stored lines with their exact arrival. The corrupted lines are made up for the tests."""

from collections import Counter
from datetime import datetime, timedelta

from platescore.plans import stream_steps
from platescore.plans.replay import run_to_end
from platescore.sources.delivery import deliver_stamped_lines
from platescore.sources.line_files import read_lines
from tests.odd_tables import write_tables
from tests.support import (
    write_file_atomically,
    list_data_files,
    make_review_line,
    make_table_df,
    collect_tuples,
)

BASE_TIME = datetime(2025, 1, 1)
DISTINCT_ARRIVAL_ROWS = [
    {
        "arrived_at": BASE_TIME + timedelta(microseconds=100_001 * i),
        "raw_line": make_review_line("Thai", "Positive", i),
    }
    for i in range(200)
]


def test_stream_scan_does_not_write_one_file_per_arrival_time(
    spark, tmp_path, monkeypatch
):
    watched_files = set()

    def record_files_and_run(job):
        watched_files.update(list_data_files(job.watched_dir))
        return run_to_end(job)

    monkeypatch.setattr(stream_steps, "run_to_end", record_files_and_run)
    scanned_df = stream_steps.file_stream_scan(
        spark, write_tables(tmp_path, {"review_lines": DISTINCT_ARRIVAL_ROWS})
    )
    assert sorted(collect_tuples(scanned_df)) == [
        (row["arrived_at"], row["raw_line"]) for row in DISTINCT_ARRIVAL_ROWS
    ]
    assert len(watched_files) == len(
        list((tmp_path / "review_lines.parquet").iterdir())
    )


def test_timestamped_lines_match_plain_file_lines(spark, tmp_path):
    texts = [
        "",
        None,
        "\t",
        "12.5\tlike a stamp\t",
        "🙂 é",
        "windows\r",
        "in\rside",
        "two\nlines\r\n",
    ]
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(1970, 1, 1),
        BASE_TIME.replace(microsecond=1),
    ]
    rows = [
        {"arrived_at": timestamp, "raw_line": text}
        for timestamp in timestamps
        for text in texts
    ]
    deliver_stamped_lines(make_table_df(spark, "review_lines", rows), str(tmp_path))
    write_file_atomically(
        tmp_path, "plain.json", [text or "" for text in texts], modified=60
    )

    lines = [
        "",
        "",
        "\t",
        "12.5\tlike a stamp\t",
        "🙂 é",
        "windows",
        "in\rside",
        "two",
        "lines",
        "",
    ]
    expected = Counter(
        (timestamp, line)
        for timestamp in [*timestamps, datetime(1970, 1, 1, 0, 1)]
        for line in lines
    )
    assert (
        Counter(
            collect_tuples(
                read_lines(spark, str(tmp_path)).select("arrived_at", "raw_line")
            )
        )
        == expected
    )
