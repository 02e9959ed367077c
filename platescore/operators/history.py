"""Rankings by calendar period, based on review event time (``reviewed_at``)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    date_sub,
    explode,
    lag,
    lead,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
)

from platescore.functions.times import month_start, week_start
from platescore.operators.summary import TOTAL_COLUMNS, roll_up, summarize


def _filter_dated(reviews: DataFrame) -> DataFrame:
    return reviews.where(col("reviewed_at").isNotNull())


def review_month() -> Column:
    return month_start(col("reviewed_at")).alias("review_month")


def review_week() -> Column:
    return week_start(col("reviewed_at")).alias("week_start")


def summarize_months(reviews: DataFrame) -> DataFrame:
    """Compute totals of dated reviews by ``review_month`` and cuisine."""
    return summarize(_filter_dated(reviews), review_month(), "cuisine")


def summarize_weeks(reviews: DataFrame) -> DataFrame:
    """Compute totals of dated reviews by ``week_start`` and cuisine."""
    return summarize(_filter_dated(reviews), review_week(), "cuisine")


def compute_running_totals(
    deltas: DataFrame, position_col: str, last_position: Column
) -> DataFrame:
    """Compute each cuisine's running totals at every integer position up to ``last_position`` where it has reviews.

    ``deltas`` must have at most one row per cuisine and position. Totals are forward-filled over positions with
    no delta; ``carried`` is true on those rows, and all other columns are forward-filled too.
    """
    cuisine_window = Window.partitionBy("cuisine").orderBy(position_col)
    cumulative_window = cuisine_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        deltas.withColumns(
            {name: F.sum(name).over(cumulative_window) for name in TOTAL_COLUMNS}
        )
        .withColumn(
            "valid_until",
            coalesce(lead(position_col).over(cuisine_window) - 1, last_position),
        )
        .where(col("total_reviews") > 0)
        .withColumnRenamed(position_col, "valid_from")
        .withColumn(position_col, explode(sequence("valid_from", "valid_until")))
        .withColumn("carried", col(position_col) > col("valid_from"))
        .drop("valid_from", "valid_until")
    )


def summarize_trailing_days(reviews: DataFrame, window_days: int) -> DataFrame:
    """Compute rolling totals over the ``window_days`` days ending on each ``as_of`` date that has a review.

    Each day's totals are added once and subtracted once, so the cost does not depend on ``window_days``.
    """
    daily_totals = summarize(
        _filter_dated(reviews),
        unix_date(col("reviewed_at").cast("date")).alias("day"),
        "cuisine",
    )
    enters_window = col("sign") == 1
    signed_totals = daily_totals.withColumn("sign", explode(lit([1, -1]))).withColumns(
        {"day": when(enters_window, col("day")).otherwise(col("day") + window_days)}
        | {name: col(name) * col("sign") for name in TOTAL_COLUMNS}
    )
    deltas = roll_up(
        signed_totals.repartition("cuisine"),
        "cuisine",
        "day",
        also=[bool_or(enters_window).alias("written")],
    )
    date_has_reviews = bool_or(col("written") & ~col("carried")).over(
        Window.partitionBy("as_of")
    )
    return (
        compute_running_totals(deltas, "day", col("day"))
        .withColumn("as_of", date_from_unix_date("day"))
        .withColumn("anything_written", date_has_reviews)
        .where("anything_written")
        .select("as_of", "cuisine", *TOTAL_COLUMNS)
    )


def with_monthly_movement(rankings: DataFrame) -> DataFrame:
    """Add each cuisine's place in the previous calendar month and the places gained; null if it was unranked."""
    cuisine_window = Window.partitionBy("cuisine").orderBy("review_month")
    ranked_last_month = lag("review_month").over(cuisine_window) == add_months(
        "review_month", -1
    )
    return rankings.withColumn(
        "previous_place", when(ranked_last_month, lag("place").over(cuisine_window))
    ).withColumn("places_gained", col("previous_place") - col("place"))


def compute_weekly_streaks(rankings: DataFrame) -> DataFrame:
    """Return each cuisine's weeks ranked, weeks in first place and longest weekly streak (earliest if tied)."""
    # Gaps and islands: subtracting row_number weeks gives the same date for every row in a streak.
    streak_key = date_sub(
        "week_start",
        7 * row_number().over(Window.partitionBy("cuisine").orderBy("week_start")),
    )
    return (
        rankings.withColumn("streak", streak_key)
        .groupBy("cuisine", "streak")
        .agg(
            count("*").alias("weeks"),
            count_if(col("place") == 1).alias("led"),
            F.min("week_start").alias("start"),
        )
        .groupBy("cuisine")
        .agg(
            F.sum("weeks").alias("weeks_ranked"),
            F.sum("led").alias("weeks_led"),
            F.max("weeks").alias("longest_streak"),
            min_by("start", struct(-col("weeks"), "start")).alias("streak_start"),
        )
    )
