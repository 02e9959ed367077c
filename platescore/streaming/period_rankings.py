"""Per-period rankings that are republished whenever a micro-batch adds data to the period."""

from dataclasses import KW_ONLY, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, desc, lit

from platescore.functions.times import interval_start, week_start
from platescore.operators.directory import look_up
from platescore.operators.history import summarize_weeks
from platescore.operators.lateness import (
    filter_valid_timestamps,
    with_high_watermark,
    with_arrival_step,
)
from platescore.operators.ranking import TEN_PERCENT_LIMIT, RANKING_SCHEMA, rank
from platescore.operators.summary import (
    TOTALS_SCHEMA,
    roll_up,
    filter_scorable,
    summarize,
)
from platescore.sources.keyed_table import KeyedTable
from platescore.sources.ranking_folders import (
    read_rankings,
    overwrite_ranking_partitions,
)
from platescore.sources.tables import SCHEMAS, empty_table
from platescore.streaming.feed import StreamSource
from platescore.streaming.first_deliveries import DeduplicatingJob
from platescore.streaming.job import StreamJob


class _PeriodRankings:
    """Maintain totals by scope and cuisine, and rankings partitioned by period (the first scope column)."""

    def __init__(
        self,
        job: StreamJob,
        scope_schema: str,
        max_negative_share: float,
        places: int | None = None,
    ):
        self._spark = job.spark
        self._scope = empty_table(job.spark, scope_schema).columns
        self._max_negative_share = max_negative_share
        self._places = places
        self._rankings_dir = f"{job.result_dir}/rankings"
        self._rankings_schema = f"{scope_schema}, {RANKING_SCHEMA}"
        totals_schema = f"{scope_schema}, cuisine string, {TOTALS_SCHEMA}"
        self._totals = KeyedTable(
            job.spark, f"{job.result_dir}/totals", totals_schema, self._scope[:1]
        )

    def add(self, summary: DataFrame, batch_id: int) -> None:
        period_col = self._scope[0]
        affected_periods = (
            self._totals.append(summary, batch_id).select(period_col).distinct()
        )
        totals = self._combined(self._totals.look_up(affected_periods))
        rankings = rank(totals, self._scope, self._max_negative_share)
        if self._places:
            rankings = rankings.where(col("place") <= self._places)
        overwrite_ranking_partitions(rankings, affected_periods, self._rankings_dir)
        self._totals.compact(self._combined)

    def read(self) -> DataFrame:
        return read_rankings(self._spark, self._rankings_dir, self._rankings_schema)

    def _combined(self, totals: DataFrame) -> DataFrame:
        return roll_up(totals, *self._scope, "cuisine")


@dataclass
class CityLeaders(StreamJob):
    """Publish the top cuisines per city for each arrival-time window.

    Cities are looked up after each batch is aggregated by restaurant. Joining the stream directly would either
    broadcast a lookup table that grows with the data, or cause skew by sending a hot restaurant's reviews to one task.
    """

    restaurants: DataFrame
    _: KW_ONLY
    places: int = 3
    window_seconds: int = 40
    max_negative_share: float = TEN_PERCENT_LIMIT

    review_columns = ("arrived_at", "restaurant_id", "cuisine", "evaluation", "points")

    def __post_init__(self):
        scope_schema = "window_start timestamp_ntz, city string"
        self._windows = _PeriodRankings(
            self, scope_schema, self.max_negative_share, self.places
        )

    def plan(self, source: StreamSource) -> DataFrame:
        return self._reviews(source).withColumn(
            "window_start", interval_start(col("arrived_at"), self.window_seconds)
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        enriched = look_up(
            summarize(batch, "window_start", "restaurant_id", "cuisine"),
            self.restaurants,
            "city",
        )
        self._windows.add(
            roll_up(enriched, "window_start", "city", "cuisine"), batch_id
        )

    def results(self) -> DataFrame:
        return self._windows.read()


@dataclass
class DeduplicatedWindowRanking(DeduplicatingJob):
    """Rank cuisines per arrival-time window, counting each review only in the window of its first delivery."""

    _: KW_ONLY
    window_seconds: int = 40
    max_negative_share: float = TEN_PERCENT_LIMIT

    review_columns = ("review_id", "arrived_at", "cuisine", "evaluation", "points")

    def __post_init__(self):
        self._windows = _PeriodRankings(
            self, "window_start timestamp_ntz", self.max_negative_share
        )

    def add_reviews(self, reviews: DataFrame, batch_id: int) -> None:
        window_start = interval_start(col("arrived_at"), self.window_seconds).alias(
            "window_start"
        )
        self._windows.add(summarize(reviews, window_start, "cuisine"), batch_id)

    def results(self) -> DataFrame:
        return self._windows.read()


@dataclass
class EventTimeWeeklyRanking(StreamJob):
    """Rank cuisines per event-time week, with an allowed lateness of ``wait_days``.

    A week closes once an earlier arrival step contains a review written at least ``wait_days`` after the week's end.
    Late rows go to a side table, so a closed week's partition is never rewritten. Files must be delivered in
    arrival order.
    """

    _: KW_ONLY
    wait_days: int = 14
    step_seconds: int = 40
    max_negative_share: float = TEN_PERCENT_LIMIT

    def __post_init__(self):
        self._weeks = _PeriodRankings(self, "week_start date", self.max_negative_share)
        self._steps = self._table(
            "steps",
            "step_start timestamp_ntz, newest timestamp_ntz, newest_before timestamp_ntz",
        )
        self._late = self._table("late_reviews", SCHEMAS["reviews"])

    def plan(self, source: StreamSource) -> DataFrame:
        return with_arrival_step(
            filter_scorable(
                filter_valid_timestamps(source.table(self.watched_dir, "reviews"))
            ),
            self.step_seconds,
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Carry over only the latest step, which may continue here, and its prior high watermark as a null step.
        latest_step = (
            self._steps.read(before=batch_id).orderBy(desc("step_start")).limit(1)
        )
        event_times = (
            batch.select("step_start", col("reviewed_at").alias("newest"))
            .unionByName(latest_step.select("step_start", "newest"))
            .unionByName(
                latest_step.select(col("newest_before").alias("newest")),
                allowMissingColumns=True,
            )
        )
        max_time_by_step = event_times.groupBy("step_start").agg(
            F.max("newest").alias("newest")
        )
        steps = self._steps.replace(with_high_watermark(max_time_by_step), batch_id)
        cutoff_date = date_add(week_start(col("reviewed_at")), 7 + self.wait_days)
        is_late = coalesce(col("newest_before").cast("date") >= cutoff_date, lit(False))
        reviews_with_watermark = batch.join(steps, "step_start")
        self._late.append(reviews_with_watermark.where(is_late), batch_id)
        self._late.compact()
        self._weeks.add(
            summarize_weeks(reviews_with_watermark.where(~is_late)), batch_id
        )

    def results(self) -> DataFrame:
        return self._weeks.read()

    def late_reviews(self) -> DataFrame:
        return self._late.read()
