"""Stream JSON reviews from a directory and rank each batch or window independently."""

import time
from dataclasses import KW_ONLY, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from platescore.operators.decoding import (
    OK,
    decode_lines,
    fail_on_invalid,
    strict_rejection_reason,
)
from platescore.operators.quarantine import (
    QUARANTINE_SCHEMA,
    default_quarantine_dir,
    get_rejected_lines,
)
from platescore.operators.ranking import (
    NO_NEGATIVE_SHARE_LIMIT,
    RANKING_METRICS,
    rank,
    with_rank,
)
from platescore.sources.batch_table import BatchTable
from platescore.sources.files import Folder
from platescore.sources.result_text import read_window_rankings, write_window_rankings
from platescore.streaming.feed import StreamSource
from platescore.streaming.windows import WindowJob, summarize_windows


@dataclass
class FolderRankingStream(WindowJob):
    """Write one text output directory per non-empty window, ranked against that window's mean.

    Malformed and unscorable lines are quarantined in the micro-batch that reads them, so the state holds
    only totals by window and cuisine. With ``strict``, any line that is not a complete review fails the job instead.
    With ``timed_from_start``, windows are aligned to the job's initial start time rather than the origin of
    ``windows``.
    """

    _: KW_ONLY
    max_negative_share: float = NO_NEGATIVE_SHARE_LIMIT
    fractional: bool = False
    strict: bool = False
    timed_from_start: bool = False
    quarantine_dir: str | None = None

    def __post_init__(self):
        self.quarantine_dir = self.quarantine_dir or default_quarantine_dir(
            self.result_dir
        )
        self._quarantine = BatchTable(
            self.spark, self.quarantine_dir, QUARANTINE_SCHEMA
        )

    def plan(self, source: StreamSource) -> DataFrame:
        windows = (
            replace(self.windows, origin=self._first_start())
            if self.timed_from_start
            else self.windows
        )
        lines = decode_lines(source.lines(self.watched_dir), self.fractional)
        if self.strict:
            return summarize_windows(
                fail_on_invalid(lines, strict_rejection_reason()),
                source,
                windows,
                "cuisine",
            )
        totals = summarize_windows(
            lines.where(col("status") == OK), source, windows, "cuisine"
        )
        return totals.unionByName(
            get_rejected_lines(lines, "file_path"), allowMissingColumns=True
        )

    def set_aside(self, rejected: DataFrame, batch_id: int) -> None:
        self._quarantine.append(
            rejected.groupBy(*rejected.columns).agg(count("*").alias("copies")),
            batch_id,
        )
        self._quarantine.compact()

    def publish(self, totals: DataFrame, batch_id: int) -> None:
        write_window_rankings(
            rank(totals, ["window_start"], self.max_negative_share), self.result_dir
        )

    def results(self) -> DataFrame:
        rankings = with_rank(
            read_window_rankings(self.spark, self.result_dir, self.fractional),
            ["window_start"],
        )
        window_end = col("window_start") + lit(self.windows.width_seconds).cast(
            "interval second"
        )
        return rankings.select(
            "window_start", window_end.alias("window_end"), "cuisine", *RANKING_METRICS
        )

    def quarantined(self) -> DataFrame:
        """Return the rejected lines from all files processed so far."""
        return self._quarantine.read()

    def _output_dirs(self) -> list[str]:
        return [self.result_dir, self.quarantine_dir]

    def _first_start(self) -> int:
        """Return the initial start time, stored in the checkpoint to keep windows aligned across restarts."""
        marker_dir = Folder(self.spark, f"{self.checkpoint_dir}/first_start")
        if not marker_dir.names():
            marker_dir.add_marker(str(int(time.time())))
        return int(marker_dir.names()[0])
