"""Streaming jobs that overwrite a single overall ranking after every micro-batch."""

from dataclasses import KW_ONLY, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from platescore.operators.decoding import OK, decode_lines
from platescore.operators.edits import (
    RECORD_SCHEMA,
    condense,
    resolve_current_reviews,
    edits_to_records,
    reviews_to_records,
)
from platescore.operators.ranking import TEN_PERCENT_LIMIT, RANKING_SCHEMA, rank
from platescore.operators.summary import (
    TOTALS_SCHEMA,
    apply_summary_deltas,
    roll_up,
    summarize,
)
from platescore.sources.scratch import materialize
from platescore.streaming.feed import StreamSource
from platescore.streaming.job import StreamJob

_BOOTSTRAP_BATCH_ID = -1


@dataclass
class ArchiveAndFeedRanking(StreamJob):
    """Bootstrap a ranking from an archive of typed reviews, then update it from a stream of JSON reviews.

    The archive is aggregated once, before the first batch; a restart does not read it again.
    """

    archive: DataFrame
    _: KW_ONLY
    max_negative_share: float = TEN_PERCENT_LIMIT

    def __post_init__(self):
        self._totals = self._table(
            "totals", f"cuisine string, {TOTALS_SCHEMA}, streamed_reviews bigint"
        )
        self._ranking = self._table(
            "ranking", f"{RANKING_SCHEMA}, streamed_reviews bigint"
        )

    def prepare(self) -> None:
        self._add(
            summarize(self.archive, "cuisine").withColumn("streamed_reviews", lit(0)),
            _BOOTSTRAP_BATCH_ID,
        )

    def plan(self, source: StreamSource) -> DataFrame:
        reviews = decode_lines(source.lines(self.watched_dir)).where(
            col("status") == OK
        )
        return reviews.select("cuisine", "evaluation", "points")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._add(
            summarize(batch, "cuisine").withColumn(
                "streamed_reviews", col("total_reviews")
            ),
            batch_id,
        )

    def results(self) -> DataFrame:
        return self._ranking.read()

    def _add(self, summary: DataFrame, batch_id: int) -> None:
        combined = summary.unionByName(self._totals.read(before=batch_id))
        streamed_count = F.sum("streamed_reviews").alias("streamed_reviews")
        totals = self._totals.replace(
            roll_up(combined, "cuisine", also=[streamed_count]), batch_id
        )
        ranking = rank(
            totals,
            max_negative_share=self.max_negative_share,
            keep=["streamed_reviews"],
        )
        self._ranking.replace(ranking, batch_id)


@dataclass
class EditedRanking(StreamJob):
    """Incrementally maintain a ranking as reviews and their edits (in ``edits_dir``) arrive in any order.

    Each batch looks up the previous state of the affected reviews, subtracts their old values from the
    stored totals and adds the new ones.
    """

    edits_dir: str
    _: KW_ONLY
    max_negative_share: float = TEN_PERCENT_LIMIT

    review_columns = (
        "review_id",
        "arrived_at",
        "cuisine",
        "evaluation",
        "points",
        "reviewed_at",
    )

    def __post_init__(self):
        self._records = self._history("records", RECORD_SCHEMA, "review_id")
        self._totals = self._table("totals", f"cuisine string, {TOTALS_SCHEMA}")
        self._ranking = self._table("ranking", RANKING_SCHEMA)

    def plan(self, source: StreamSource) -> DataFrame:
        edits = source.table(self.edits_dir, "review_edits")
        return reviews_to_records(self._reviews(source)).unionByName(
            edits_to_records(edits)
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        updates = self._records.append(condense(batch), batch_id)
        existing_records = materialize(
            condense(self._records.look_up(updates, before=batch_id))
        )
        old_summary = summarize(resolve_current_reviews(existing_records), "cuisine")
        new_summary = summarize(
            resolve_current_reviews(condense(existing_records, updates)), "cuisine"
        )
        totals = self._totals.replace(
            apply_summary_deltas(
                self._totals.read(before=batch_id), old_summary, new_summary
            ),
            batch_id,
        )
        self._ranking.replace(
            rank(totals, max_negative_share=self.max_negative_share), batch_id
        )
        self._records.compact(condense)

    def results(self) -> DataFrame:
        return self._ranking.read()
