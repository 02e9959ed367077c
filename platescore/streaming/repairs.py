"""Window rankings that support repairing rejected lines and replaying them into their original windows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, max_by, struct

from platescore.functions.times import from_epoch_seconds
from platescore.operators.decoding import OK, decode_lines
from platescore.operators.quarantine import get_rejected_lines
from platescore.operators.ranking import RANKING_METRICS, rank, with_rank
from platescore.operators.summary import TOTALS_SCHEMA, roll_up, summarize
from platescore.sources.files import Folder
from platescore.sources.result_text import read_window_rankings, write_window_rankings
from platescore.sources.scratch import materialize, scratch_scope
from platescore.streaming.feed import StreamSource
from platescore.streaming.windows import WindowJob, summarize_windows


def get_latest_valid_repairs(repairs: DataFrame) -> DataFrame:
    """Return the review from the latest parseable, scorable repair per ``line_id``; highest ``repair_id`` wins ties."""
    decoded = decode_lines(
        repairs.dropna(subset="repaired_line").withColumnRenamed(
            "repaired_line", "raw_line"
        )
    )
    latest_review = max_by(
        struct("cuisine", "evaluation", "points"), struct("repaired_at", "repair_id")
    )
    valid_repairs = decoded.where(col("status") == OK)
    return (
        valid_repairs.groupBy("line_id")
        .agg(latest_review.alias("review"))
        .select("line_id", "review.*")
    )


@dataclass
class RepairableRanking(WindowJob):
    """Rank tumbling windows over a stream of lines keyed by ``line_id``, writing text output under ``rankings``.

    Rejected lines are quarantined. Each window's totals are stored, so :meth:`replay` can add repaired lines to
    a window without rereading its other lines. There is no negative-share limit, so a non-empty window always
    ranks at least one cuisine and its new ranking overwrites the old one.
    """

    def __post_init__(self):
        if self.windows.width != self.windows.slide:
            raise ValueError(
                "A repaired line needs exactly one window, so the width must equal the slide."
            )
        self.rankings_dir = f"{self.result_dir}/rankings"
        totals_schema = f"window_start timestamp_ntz, cuisine string, {TOTALS_SCHEMA}"
        self._totals = self._history("totals", totals_schema, "window_start")
        rejected_schema = "line_id bigint, arrived_at timestamp_ntz, arrival bigint, raw_line string, reason string"
        self._refused = self._history("quarantine", rejected_schema, "line_id")
        self._replaced = self._table(
            "replaced",
            """line_id bigint, window_start timestamp_ntz, cuisine string, evaluation string, points bigint,
            replay_no bigint""",
        )

    def plan(self, source: StreamSource) -> DataFrame:
        lines = decode_lines(
            source.with_arrival(source.table(self.watched_dir, "review_lines"))
        )
        totals = summarize_windows(
            lines.where(col("status") == OK), source, self.windows, "cuisine"
        )
        return totals.unionByName(
            get_rejected_lines(lines, "line_id", "arrived_at", "arrival"),
            allowMissingColumns=True,
        )

    def set_aside(self, rejected: DataFrame, batch_id: int) -> None:
        self._refused.append(rejected, batch_id)
        self._refused.compact()

    def publish(self, totals: DataFrame, batch_id: int) -> None:
        self._write_rankings(self._totals.append(totals, batch_id))
        self._totals.compact()

    def replay(self, repairs: DataFrame) -> None:
        """Replace quarantined lines using :func:`get_latest_valid_repairs`, and republish only the affected windows.

        Each line is replaced at most once, so replaying the same repairs is idempotent. Lines in open windows
        stay quarantined until a later replay. An interrupted replay is completed by the next call.
        """
        if self.running() or self._was_interrupted():
            raise RuntimeError(
                "Let the job finish its batches with catch_up before replaying repairs."
            )
        self._finish_replay()
        replay_no = self._replaced.next_batch_id()
        window_end = self.windows.next_end(col("arrival"))
        with scratch_scope():
            valid_repairs = materialize(get_latest_valid_repairs(repairs))
            pending_lines = self._refused.look_up(valid_repairs).join(
                self._replaced.read(), "line_id", "left_anti"
            )
            repaired = materialize(
                pending_lines.where(window_end <= self._clock())
                .select(
                    "line_id",
                    from_epoch_seconds(window_end - self.windows.width_seconds).alias(
                        "window_start"
                    ),
                )
                .join(valid_repairs, "line_id")
            )
            if not repaired.isEmpty():
                self._replaced.append(
                    repaired.withColumn("replay_no", lit(replay_no).cast("bigint")),
                    replay_no,
                )
        self._finish_replay()

    def quarantined(self) -> DataFrame:
        """Return the original rejected lines that have not been repaired."""
        return (
            self._refused.read()
            .join(self._replaced.read(), "line_id", "left_anti")
            .drop("arrival")
        )

    def results(self) -> DataFrame:
        rankings = with_rank(
            read_window_rankings(self.spark, self.rankings_dir), ["window_start"]
        )
        replayed_counts = (
            self._replaced.read()
            .groupBy("window_start")
            .agg(count("*").alias("replayed_lines"))
        )
        rankings_with_counts = rankings.join(
            replayed_counts, "window_start", "left"
        ).fillna(0, "replayed_lines")
        return rankings_with_counts.select(
            "window_start", "cuisine", *RANKING_METRICS, "replayed_lines"
        )

    def _finish_replay(self) -> None:
        """Republish the windows affected by the latest replay, unless it is already marked complete."""
        replay_no = self._replaced.next_batch_id() - 1
        marker_dir = Folder(self.spark, f"{self.result_dir}/republished")
        if replay_no < 0 or marker_dir.has_marker(str(replay_no)):
            return
        affected_windows = (
            self._replaced.read()
            .where(col("replay_no") == replay_no)
            .select("window_start")
            .distinct()
        )
        repair_totals = summarize(
            self._replaced.read().join(affected_windows, "window_start", "left_semi"),
            "window_start",
            "cuisine",
        )
        self._write_rankings(
            roll_up(
                self._totals.look_up(affected_windows).unionByName(repair_totals),
                "window_start",
                "cuisine",
            )
        )
        marker_dir.add_marker(str(replay_no))
        self._replaced.compact()

    def _write_rankings(self, totals: DataFrame) -> None:
        write_window_rankings(rank(totals, ["window_start"]), self.rankings_dir)
