"""An incrementally updated table of monthly cuisine summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from platescore.functions.scoring import average_points
from platescore.operators.history import review_month
from platescore.operators.summary import (
    TOTAL_COLUMNS,
    TOTALS_SCHEMA,
    roll_up,
    summarize,
)
from platescore.sources.batch_table import BatchTable
from platescore.sources.files import Folder

_SCHEMA = f"review_month date, cuisine string, {TOTALS_SCHEMA}, loads bigint, last_arrived_at timestamp_ntz"


class MonthlySummaries:
    """Summary table with one row per review month and cuisine. Undated reviews are grouped under a null month."""

    review_columns = ("cuisine", "evaluation", "points", "reviewed_at", "arrived_at")

    def __init__(self, spark: SparkSession, path: str):
        self._table = BatchTable(spark, f"{path}/summaries", _SCHEMA)
        self._merged_loads = Folder(spark, f"{path}/merged_loads")

    def merge(self, reviews: DataFrame, load_id: int) -> None:
        """Merge an incremental load, reading only that load and the stored summaries.

        Load ids must be increasing. Replaying a merged load is a no-op; a new load that
        arrives out of order is rejected.
        """
        if self._merged_loads.has_marker(str(load_id)):
            return
        load_summary = summarize(
            reviews,
            review_month(),
            "cuisine",
            also=[lit(1).alias("loads"), F.max("arrived_at").alias("last_arrived_at")],
        )
        merged = roll_up(
            self._table.read().unionByName(load_summary),
            "review_month",
            "cuisine",
            also=[
                F.sum("loads").alias("loads"),
                F.max("last_arrived_at").alias("last_arrived_at"),
            ],
        )
        self._table.replace(merged, load_id)
        self._merged_loads.add_marker(str(load_id))

    def read(self) -> DataFrame:
        average = average_points().alias("avg_points")
        return self._table.read().select(
            "review_month",
            "cuisine",
            *TOTAL_COLUMNS,
            average,
            "loads",
            "last_arrived_at",
        )
