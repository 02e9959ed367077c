"""Replay stored rows into a watched directory to backfill or test a job."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, concat_ws, floor, lit, replace

from platescore.functions.times import epoch_seconds, exact_epoch_seconds
from platescore.operators.partitioning import ensure_min_partitions
from platescore.sources.files import Folder
from platescore.sources.line_files import (
    ARRIVAL_PARTITION_KEY,
    PER_LINE_TIMESTAMP,
    TIMESTAMP_DELIMITER,
)


def deliver_lines(lines: DataFrame, folder: str) -> None:
    """Append ``raw_line`` values to ``folder`` as JSON Lines files whose arrival time is the write time."""
    lines.select("raw_line").write.mode("append").text(folder)


def deliver_stamped_lines(
    lines: DataFrame, folder: str, interval: int | None = None
) -> None:
    """Append lines prefixed with their exact arrival timestamps, in one file per task regardless of timestamp count.

    If ``interval`` (seconds) is precise enough for the job, pass it to write plain lines partitioned by interval start.
    """
    arrived_at = col("arrived_at")
    if interval:
        arrival_tag = floor(epoch_seconds(arrived_at) / interval) * interval
        partitioned_lines = ensure_min_partitions(
            lines.select(arrival_tag.alias(ARRIVAL_PARTITION_KEY), "raw_line"),
            ARRIVAL_PARTITION_KEY,
        )
        partitioned_lines.write.mode("append").partitionBy(ARRIVAL_PARTITION_KEY).text(
            folder
        )
    else:
        arrival_tag = concat_ws(
            "", exact_epoch_seconds(arrived_at).cast("string"), lit(TIMESTAMP_DELIMITER)
        )
        # An embedded newline starts another line in the file, which also needs the timestamp prefix.
        line = concat_ws(
            "",
            arrival_tag,
            replace("raw_line", lit("\n"), concat(lit("\n"), arrival_tag)),
        )
        deliver_lines(
            lines.select(line.alias("raw_line")),
            f"{folder}/{ARRIVAL_PARTITION_KEY}={PER_LINE_TIMESTAMP}",
        )


def deliver_rows(rows: DataFrame, folder: str) -> None:
    """Append typed rows to a stopped job's input directory as Parquet files to be processed in arrival order."""
    watched_folder = Folder(rows.sparkSession, folder)
    existing_names = set(watched_folder.names())
    rows.repartitionByRange("arrived_at").write.mode("append").parquet(folder)
    watched_folder.date_in_order(
        sorted(
            name
            for name in set(watched_folder.names()) - existing_names
            if name.startswith("part-")
        )
    )
