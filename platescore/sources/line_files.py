"""Read JSON Lines directories as raw text so that malformed lines are preserved verbatim."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    instr,
    left,
    length,
    substr,
    substring_index,
    when,
)

from platescore.functions.times import EPOCH_SECONDS_TYPE, from_epoch_seconds

# Files under ``arrived=<epoch seconds>`` use that value as their arrival time instead of their modification time.
ARRIVAL_PARTITION_KEY = "arrived"
# Files under ``arrived=per_line`` hold multiple arrival times: each line is prefixed with epoch seconds and a tab.
PER_LINE_TIMESTAMP = "per_line"
TIMESTAMP_DELIMITER = "\t"

LINE_SCHEMA = (
    "file_path string, arrival bigint, arrived_at timestamp_ntz, raw_line string"
)
LINE_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def to_line_records(text_df: DataFrame) -> DataFrame:
    """Convert a batch or streaming scan of text files to ``LINE_SCHEMA``.

    ``arrived_at`` is the exact arrival time, and ``arrival`` is that time in whole epoch seconds. Lines may end in
    LF or CRLF; a lone CR is not a line terminator.
    """
    value = col("value")
    path = col("_metadata.file_path")
    prefix = f"/{ARRIVAL_PARTITION_KEY}="
    partition_value = when(
        path.contains(prefix),
        substring_index(substring_index(path, prefix, -1), "/", 1),
    )
    has_line_timestamp = partition_value == PER_LINE_TIMESTAMP
    raw_timestamp = when(
        has_line_timestamp, substring_index(value, TIMESTAMP_DELIMITER, 1)
    ).otherwise(partition_value)
    line = when(
        has_line_timestamp, substr(value, instr(value, TIMESTAMP_DELIMITER) + 1)
    ).otherwise(value)
    arrival_seconds = coalesce(
        raw_timestamp.try_cast(EPOCH_SECONDS_TYPE),
        col("_metadata.file_modification_time").cast(EPOCH_SECONDS_TYPE),
    )
    return text_df.select(
        path.alias("file_path"),
        floor(arrival_seconds).cast("bigint").alias("arrival"),
        from_epoch_seconds(arrival_seconds).alias("arrived_at"),
        when(line.endswith("\r"), left(line, length(line) - 1))
        .otherwise(line)
        .alias("raw_line"),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read all files under ``path`` as line records."""
    return to_line_records(spark.read.options(**LINE_READ_OPTIONS).text(path))
