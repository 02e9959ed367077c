"""Publish monthly rankings and backfill them after reviews are edited."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from platescore.operators.edits import (
    RECORD_SCHEMA,
    condense,
    resolve_current_reviews,
    edits_to_records,
    reviews_to_records,
)
from platescore.operators.history import review_month, summarize_months
from platescore.operators.ranking import RANKING_SCHEMA, rank
from platescore.operators.redelivery import deduplicate_reviews
from platescore.operators.summary import TOTALS_SCHEMA, apply_summary_deltas
from platescore.sources.batch_table import BatchTable
from platescore.sources.ranking_folders import (
    read_rankings,
    overwrite_ranking_partitions,
)
from platescore.sources.scratch import materialize, scratch_scope


class MonthlyRankings:
    """Rankings stored under ``path/rankings``, partitioned by review month.

    The underlying totals are also stored, so a backfill only needs the edited reviews.
    """

    def __init__(self, spark: SparkSession, path: str, max_negative_share: float):
        self.rankings_dir = f"{path}/rankings"
        self._spark = spark
        self._max_negative_share = max_negative_share
        self._totals = BatchTable(
            spark,
            f"{path}/totals",
            f"review_month date, cuisine string, {TOTALS_SCHEMA}",
        )
        self._edits = BatchTable(spark, f"{path}/edits", RECORD_SCHEMA)

    def publish(self, reviews: DataFrame) -> None:
        """Deduplicate the unedited reviews and publish a ranking for every month.

        Rerunning completes an interrupted publish; it does not ingest new reviews.
        """
        if self._totals.next_batch_id() > 1:
            raise RuntimeError(
                f"{self.rankings_dir} has been backfilled; publish anew to another folder."
            )
        deduplicated = deduplicate_reviews(
            reviews, "cuisine", "evaluation", "points", "reviewed_at"
        )
        totals = self._totals.replace(summarize_months(deduplicated), 0)
        self._write(totals, totals.select("review_month"), rewritten=False)

    def backfill(self, reviews: DataFrame, edits: DataFrame, backfill_no: int) -> None:
        """Apply edits to the published ``reviews``, overwriting only the old and new months of each edited review.

        Backfills are numbered sequentially from 1. Rerunning the latest backfill completes it if it was interrupted.
        """
        next_batch_id = self._totals.next_batch_id()
        if backfill_no < 1 or backfill_no not in (next_batch_id - 1, next_batch_id):
            raise ValueError(
                f"Backfill {backfill_no} is out of turn: publish first, and then number them 1, 2, 3."
            )
        with scratch_scope():
            new_edits = self._edits.append(
                condense(edits_to_records(edits)), backfill_no
            )
            history = reviews_to_records(reviews).unionByName(
                self._edits.read(before=backfill_no)
            )
            existing = materialize(
                condense(history.join(new_edits, "review_id", "left_semi"))
            )
            before = resolve_current_reviews(existing)
            after = resolve_current_reviews(condense(existing, new_edits))
            totals = apply_summary_deltas(
                self._totals.read(before=backfill_no),
                summarize_months(before),
                summarize_months(after),
            )
            affected_months = before.unionByName(after).select(review_month()).dropna()
            self._write(
                self._totals.replace(totals, backfill_no),
                affected_months,
                rewritten=True,
            )

    def read(self) -> DataFrame:
        """Read all published rankings. ``rewritten`` flags months that were overwritten by a backfill."""
        return read_rankings(
            self._spark,
            self.rankings_dir,
            f"review_month date, {RANKING_SCHEMA}, rewritten boolean",
        )

    def _write(self, totals: DataFrame, months: DataFrame, rewritten: bool) -> None:
        month_totals = totals.join(months.distinct(), "review_month", "left_semi")
        rankings = rank(
            month_totals, ["review_month"], self._max_negative_share
        ).withColumn("rewritten", lit(rewritten))
        overwrite_ranking_partitions(rankings, months, self.rankings_dir)
