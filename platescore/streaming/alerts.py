"""Streaming review alerts: negative-share spikes by cuisine, negative streaks and review bursts."""

from dataclasses import KW_ONLY, dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    struct,
)

from platescore.functions.scoring import is_negative, negative_share
from platescore.operators.bursts import (
    PAIR_KEYS,
    SPAN_SCHEMA,
    merge_spans,
    build_review_spans,
)
from platescore.operators.decoding import OK, UNSCORABLE, decode_lines
from platescore.operators.joins import null_safe_join
from platescore.operators.negative_runs import (
    ALERT_SCHEMA,
    STATE_SCHEMA,
    find_negative_runs,
)
from platescore.sources.scratch import materialize
from platescore.streaming.feed import StreamSource
from platescore.streaming.first_deliveries import DeduplicatingJob
from platescore.streaming.windows import WindowJob, aggregate_windows


@dataclass
class NegativeSpikeAlerts(WindowJob):
    """Alert when a cuisine's negative share in a window of the JSON stream reaches ``factor`` times its baseline.

    Points are not used, so reviews without them are included. The baseline is computed once from ``archive``
    and stored.
    """

    archive: DataFrame
    _: KW_ONLY
    factor: float = 2.0
    min_negative_reviews: int = 3
    min_share: float = 0.1

    def __post_init__(self):
        self._baseline = self._table(
            "baseline", "cuisine string, baseline_share double"
        )
        self._alerts = self._table(
            "alerts",
            """window_start timestamp_ntz, cuisine string, total_reviews bigint, negative_reviews bigint,
            baseline_share double""",
        )

    def prepare(self) -> None:
        share = count_if(is_negative()) / count("*")
        self._baseline.replace(
            self.archive.groupBy("cuisine").agg(share.alias("baseline_share")), 0
        )

    def plan(self, source: StreamSource) -> DataFrame:
        reviews = decode_lines(source.lines(self.watched_dir)).where(
            col("status").isin(OK, UNSCORABLE)
        )
        negative_count = count_if(is_negative()).alias("negative_reviews")
        return aggregate_windows(
            reviews, source, self.windows, ["cuisine"], [negative_count]
        )

    def publish(self, totals: DataFrame, batch_id: int) -> None:
        spikes = (
            null_safe_join(totals, self._baseline.read(), ["cuisine"], "left")
            .withColumnRenamed("row_count", "total_reviews")
            .fillna(0.0, "baseline_share")
            .where(col("negative_reviews") >= self.min_negative_reviews)
            .where(
                negative_share()
                >= greatest(lit(self.min_share), self.factor * col("baseline_share"))
            )
        )
        self._alerts.append(spikes, batch_id)
        self._alerts.compact()

    def results(self) -> DataFrame:
        return self._alerts.read()


@dataclass
class NegativeStreakAlerts(DeduplicatingJob):
    """Alert once per streak when a restaurant receives ``run_length`` consecutive Negative reviews."""

    _: KW_ONLY
    run_length: int = 3

    review_columns = ("review_id", "arrived_at", "restaurant_id", "evaluation")

    def __post_init__(self):
        self._progress = self._history(
            "progress", f"{STATE_SCHEMA}, batch_id bigint", "restaurant_id"
        )
        self._alerts = self._table("alerts", ALERT_SCHEMA)

    def add_reviews(self, reviews: DataFrame, batch_id: int) -> None:
        reviews = reviews.where(col("restaurant_id").isNotNull())
        first_arrivals = reviews.groupBy("restaurant_id").agg(
            F.min("arrived_at").alias("earliest")
        )
        state = materialize(
            self._newest(self._progress.look_up(first_arrivals, before=batch_id))
        )
        out_of_order = state.join(first_arrivals, "restaurant_id").where(
            col("earliest") < array_max("latest.arrived_at")
        )
        if row := out_of_order.select("restaurant_id").first():
            raise ValueError(
                f"Files are out of order: later reviews of restaurant {row[0]} were already counted."
            )
        alerts, new_state = find_negative_runs(reviews, state, self.run_length)
        self._alerts.append(alerts, batch_id)
        self._alerts.compact()
        self._progress.append(
            new_state.withColumn("batch_id", lit(batch_id).cast("bigint")), batch_id
        )
        self._progress.compact(self._newest)

    def results(self) -> DataFrame:
        return self._alerts.read()

    @staticmethod
    def _newest(states: DataFrame) -> DataFrame:
        latest_state = max_by(struct("alerts", "latest", "batch_id"), "batch_id").alias(
            "newest"
        )
        return (
            states.groupBy("restaurant_id")
            .agg(latest_state)
            .select("restaurant_id", "newest.*")
        )


@dataclass
class ReviewBursts(DeduplicatingJob):
    """Maintain a table of bursts of at least ``min_reviews`` reviews by one reviewer for one restaurant.

    Arbitrarily late reviews can extend or merge bursts, which rules out a watermark and Spark's session windows.
    Each batch recomputes bursts only for the (reviewer, restaurant) pairs it contains.
    """

    _: KW_ONLY
    max_gap_seconds: int = 30 * 60
    min_reviews: int = 5

    review_columns = (
        "review_id",
        "arrived_at",
        "reviewer_id",
        "restaurant_id",
        "reviewed_at",
        "evaluation",
        "points",
    )

    def __post_init__(self):
        self._spans = self._history("spans", SPAN_SCHEMA, *PAIR_KEYS)
        self._bursts = self._table("bursts", f"{SPAN_SCHEMA}, batch_id bigint")

    def add_reviews(self, reviews: DataFrame, batch_id: int) -> None:
        new_spans = self._spans.append(
            build_review_spans(reviews, self.max_gap_seconds), batch_id
        )
        old_spans = self._spans.look_up(new_spans, before=batch_id)
        merged_spans = merge_spans(
            new_spans.unionByName(old_spans), self.max_gap_seconds
        )
        bursts = merged_spans.where(col("total_reviews") >= self.min_reviews)
        self._bursts.append(
            bursts.withColumn("batch_id", lit(batch_id).cast("bigint")), batch_id
        )
        self._bursts.compact(self._newest)
        self._spans.compact(lambda spans: merge_spans(spans, self.max_gap_seconds))

    def results(self) -> DataFrame:
        return self._newest(self._bursts.read()).drop("batch_id")

    @staticmethod
    def _newest(bursts: DataFrame) -> DataFrame:
        """Return the rows from each pair's latest batch. Bursts only grow, so that batch contains all of them."""
        is_latest = col("batch_id") == F.max("batch_id").over(
            Window.partitionBy(*PAIR_KEYS)
        )
        return (
            bursts.withColumn("is_newest", is_latest)
            .where("is_newest")
            .drop("is_newest")
        )
