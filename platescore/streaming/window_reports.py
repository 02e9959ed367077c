"""Reports updated incrementally from each finalized window of a review stream."""

from dataclasses import KW_ONLY, dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    lit,
    max_by,
    percentile_approx,
    row_number,
    when,
)

from platescore.functions.scoring import signed_points
from platescore.operators.history import compute_running_totals
from platescore.operators.joins import null_safe_join
from platescore.operators.ranking import TEN_PERCENT_LIMIT, RANKING_SCHEMA, rank
from platescore.operators.summary import (
    TOTAL_COLUMNS,
    TOTALS_SCHEMA,
    roll_up,
    filter_scorable,
)
from platescore.sources.scratch import materialize
from platescore.streaming.feed import StreamSource
from platescore.streaming.windows import WindowJob, WindowSpec, aggregate_windows


@dataclass
class WindowSummaries(WindowJob):
    """Append unfiltered, unranked per-cuisine totals for each window."""

    def __post_init__(self):
        self._summaries = self._table(
            "summaries",
            f"window_start timestamp_ntz, window_end timestamp_ntz, cuisine string, {TOTALS_SCHEMA}",
        )

    def publish(self, totals: DataFrame, batch_id: int) -> None:
        self._summaries.append(totals, batch_id)
        self._summaries.compact()

    def results(self) -> DataFrame:
        return self._summaries.read()


@dataclass
class RunningRanking(WindowJob):
    """Publish a snapshot of the cumulative ranking after each non-empty interval.

    The state between batches is one row of totals per cuisine, so reviews are never reprocessed.
    """

    _: KW_ONLY
    windows: WindowSpec = WindowSpec(interval=10)
    max_negative_share: float = TEN_PERCENT_LIMIT

    def __post_init__(self):
        if self.windows.width != self.windows.slide:
            raise ValueError(
                "A running total needs windows that neither overlap nor leave gaps."
            )
        self._totals = self._table("totals", f"cuisine string, {TOTALS_SCHEMA}")
        self._snapshots = self._table(
            "snapshots", f"as_of timestamp_ntz, {RANKING_SCHEMA}"
        )

    def publish(self, totals: DataFrame, batch_id: int) -> None:
        previous_totals = self._totals.read(before=batch_id)
        snapshot_number = row_number().over(Window.orderBy("window_end"))
        snapshots = materialize(
            totals.select("window_end")
            .distinct()
            .withColumn("snapshot", snapshot_number)
        )
        initial_totals = previous_totals.withColumn("snapshot", lit(1))
        deltas = totals.join(snapshots, "window_end").unionByName(
            initial_totals, allowMissingColumns=True
        )
        running_totals = compute_running_totals(
            roll_up(deltas, "cuisine", "snapshot"), "snapshot", lit(snapshots.count())
        )
        as_of_totals = running_totals.join(snapshots, "snapshot").withColumnRenamed(
            "window_end", "as_of"
        )
        self._snapshots.append(
            rank(as_of_totals, ["as_of"], self.max_negative_share), batch_id
        )
        self._snapshots.compact()
        self._totals.replace(
            roll_up(
                totals.select("cuisine", *TOTAL_COLUMNS).unionByName(previous_totals),
                "cuisine",
            ),
            batch_id,
        )

    def results(self) -> DataFrame:
        return self._snapshots.read()


@dataclass
class Leaderboard(WindowJob):
    """Maintain a serving table with one row per cuisine, upserted from each window's ranking."""

    _: KW_ONLY
    max_negative_share: float = TEN_PERCENT_LIMIT

    def __post_init__(self):
        self._board = self._table(
            "leaderboard",
            """cuisine string, last_window_start timestamp_ntz, last_place bigint, last_avg_points double,
            best_place bigint, windows_ranked bigint""",
        )

    def publish(self, totals: DataFrame, batch_id: int) -> None:
        updates = rank(totals, ["window_start"], self.max_negative_share).select(
            "cuisine",
            *(
                col(name).alias(f"last_{name}")
                for name in ("window_start", "place", "avg_points")
            ),
            col("place").alias("best_place"),
            lit(1).alias("windows_ranked"),
        )
        leaderboard = (
            updates.unionByName(self._board.read(before=batch_id))
            .groupBy("cuisine")
            .agg(
                F.max("last_window_start").alias("last_window_start"),
                *(
                    max_by(name, "last_window_start").alias(name)
                    for name in ("last_place", "last_avg_points")
                ),
                F.min("best_place").alias("best_place"),
                F.sum("windows_ranked").alias("windows_ranked"),
            )
        )
        self._board.replace(leaderboard, batch_id)

    def results(self) -> DataFrame:
        return self._board.read()


@dataclass
class RankingChanges(WindowJob):
    """Write a change feed of cuisines that entered, left, rose or fell since the previous non-empty window."""

    _: KW_ONLY
    max_negative_share: float = TEN_PERCENT_LIMIT

    def __post_init__(self):
        self._latest = self._table("latest_ranking", "cuisine string, place bigint")
        self._changes = self._table(
            "changes",
            "window_start timestamp_ntz, cuisine string, change_kind string, place bigint, previous_place bigint",
        )

    def publish(self, totals: DataFrame, batch_id: int) -> None:
        rankings = rank(totals, ["window_start"], self.max_negative_share).select(
            "window_start", "cuisine", "place"
        )
        previous_start = lag("window_start").over(Window.orderBy("window_start"))
        window_pairs = (
            totals.select("window_start")
            .distinct()
            .withColumn("previous_start", previous_start)
        )
        # The stored ranking has a null start, so it joins to the batch's first window, whose lag is also null.
        previous_rankings = rankings.unionByName(
            self._latest.read(before=batch_id), allowMissingColumns=True
        ).withColumnsRenamed(
            {"window_start": "previous_start", "place": "previous_place"}
        )
        place = col("place")
        previous_place = col("previous_place")
        change_kind = (
            when(previous_place.isNull(), "entered")
            .when(place.isNull(), "left")
            .when(place < previous_place, "rose")
            .when(place > previous_place, "fell")
        )
        changes = (
            rankings.unionByName(
                null_safe_join(previous_rankings, window_pairs, ["previous_start"]),
                allowMissingColumns=True,
            )
            .groupBy("window_start", "cuisine")
            .agg(
                F.max(place).alias("place"),
                F.max(previous_place).alias("previous_place"),
            )
            .withColumn("change_kind", change_kind)
            .dropna(subset="change_kind")
        )
        self._changes.append(changes, batch_id)
        self._changes.compact()
        latest_start = totals.select(F.max("window_start")).scalar()
        self._latest.replace(
            rankings.where(col("window_start") == latest_start), batch_id
        )

    def results(self) -> DataFrame:
        return self._changes.read()


@dataclass
class PointsQuantiles(WindowJob):
    """Publish the 10th, 50th and 90th percentiles of signed points per cuisine and window.

    They are approximated by a sketch that is merged before the shuffle, with rank error at most 1 / ``accuracy``.
    """

    _: KW_ONLY
    accuracy: int = 1000

    def __post_init__(self):
        self._quantiles = self._table(
            "quantiles",
            "window_start timestamp_ntz, cuisine string, total_reviews bigint, p10 bigint, p50 bigint, p90 bigint",
        )

    def plan(self, source: StreamSource) -> DataFrame:
        reviews = filter_scorable(
            source.with_arrival(self._reviews(source))
        ).withColumn("signed_points", signed_points())
        quantiles = percentile_approx(
            "signed_points", [0.1, 0.5, 0.9], self.accuracy
        ).alias("quantiles")
        return aggregate_windows(
            reviews, source, self.windows, ["cuisine"], [quantiles]
        )

    def publish(self, totals: DataFrame, batch_id: int) -> None:
        quantile_columns = {
            name: col("quantiles")[index]
            for index, name in enumerate(("p10", "p50", "p90"))
        }
        self._quantiles.append(
            totals.withColumnRenamed("row_count", "total_reviews").withColumns(
                quantile_columns
            ),
            batch_id,
        )
        self._quantiles.compact()

    def results(self) -> DataFrame:
        return self._quantiles.read()
