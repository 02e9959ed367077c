"""Time bucketing for ``timestamp_ntz`` columns.

Timestamps are interpreted as UTC and never converted to a time-zone-aware type, so the session time zone and its
daylight saving gaps cannot shift a review into another bucket.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, trunc, unix_timestamp, window

SECONDS_PER_DAY = 86_400
EPOCH_SECONDS_TYPE = "decimal(18,6)"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_seconds(moment: Column) -> Column:
    """Convert ``moment`` to whole seconds since the Unix epoch, rounding down."""
    truncated_seconds = unix_timestamp(moment)
    was_rounded_up = (moment < expr(_EPOCH)) & (
        moment < from_epoch_seconds(truncated_seconds)
    )
    return truncated_seconds - was_rounded_up.cast("int")


def exact_epoch_seconds(moment: Column) -> Column:
    """Convert ``moment`` to decimal seconds since the Unix epoch, with microsecond precision."""
    return (moment - expr(_EPOCH)).cast(EPOCH_SECONDS_TYPE)


def from_epoch_seconds(seconds: Column) -> Column:
    return expr(_EPOCH) + seconds.cast("interval second")


def interval_start(moment: Column, seconds: int) -> Column:
    """Return the start of the epoch-aligned tumbling window containing ``moment``. Spark allows one per projection."""
    return window(moment, f"{seconds} seconds")["start"]


def days_between(start: Column, end: Column) -> Column:
    """Return the time from ``start`` to ``end`` in fractional days."""
    return (end - start).cast("decimal(18,6)").cast("double") / SECONDS_PER_DAY


def week_start(moment: Column) -> Column:
    """Return the date of the Monday on or before ``moment``."""
    return trunc(moment.cast("date"), "week")


def month_start(moment: Column) -> Column:
    return trunc(moment.cast("date"), "month")


def is_before(moment: Column, cutoff_date: date) -> Column:
    """Return true if ``moment`` is before the start of ``cutoff_date``. A null ``moment`` gives false, not null."""
    return coalesce(
        moment < lit(cutoff_date.isoformat()).cast("timestamp_ntz"), lit(False)
    )
