"""Detect runs of consecutive Negative reviews per restaurant.

Detecting a run needs only a bounded lookback, so even a heavily skewed restaurant can be split across range
partitions (slices). Only the reviews at slice boundaries need a second pass.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from platescore.functions.scoring import is_negative
from platescore.operators.partitioning import (
    SLICE_COLUMN,
    range_partition,
    with_running_total_across_slices,
)
from platescore.sources.scratch import materialize

ALERT_SCHEMA = """restaurant_id bigint, alert_no bigint, review_id bigint, first_review_id bigint,
    arrived_at timestamp_ntz"""
STATE_SCHEMA = """restaurant_id bigint, alerts bigint,
    latest array<struct<arrived_at timestamp_ntz, review_id bigint, negative boolean>>"""

_ORDER_COLUMNS = ("arrived_at", "review_id")


def find_negative_runs(
    reviews: DataFrame, state: DataFrame, run_length: int
) -> tuple[DataFrame, DataFrame]:
    """Return an alert for each review that brings a run to ``run_length``, and the updated restaurant state.

    ``reviews`` must be deduplicated. ``state`` holds the alert count and the latest ``run_length`` reviews
    for each restaurant in ``reviews`` that was seen in an earlier batch.
    """
    df = reviews.select(
        "restaurant_id", *_ORDER_COLUMNS, is_negative().alias("negative")
    )
    slice_window = Window.partitionBy("restaurant_id", SLICE_COLUMN).orderBy(
        *_ORDER_COLUMNS
    )
    at_head = col("at_head")
    at_tail = col("at_tail")
    is_alert = col("first_review_id").isNotNull()
    # The first pass resolves all but the head rows of each slice, whose lookback crosses the slice boundary.
    candidates = materialize(
        _with_run_start(
            range_partition(df, "restaurant_id", *_ORDER_COLUMNS),
            slice_window,
            run_length,
        )
        .withColumn("at_head", lag("review_id", run_length).over(slice_window).isNull())
        .withColumn(
            "at_tail", lead("review_id", run_length).over(slice_window).isNull()
        )
        .where(at_head | at_tail | is_alert)
    )

    # Recheck head rows against the tail rows of earlier slices and earlier batches (which have a null slice).
    restaurant_window = Window.partitionBy("restaurant_id").orderBy(
        asc_nulls_first(SLICE_COLUMN), *_ORDER_COLUMNS
    )
    boundary_rows = candidates.where(at_head | at_tail).unionByName(
        state.select("restaurant_id", inline("latest")), allowMissingColumns=True
    )
    rechecked = _with_run_start(
        boundary_rows, restaurant_window, run_length
    ).withColumns(
        {
            "first_review_id": when(at_head, col("first_review_id")),
            "is_latest": lead("review_id", run_length).over(restaurant_window).isNull(),
        }
    )
    first_pass_alerts = candidates.where(is_alert & ~at_head)
    results = materialize(
        rechecked.where(is_alert | col("is_latest")).unionByName(
            first_pass_alerts, allowMissingColumns=True
        )
    )

    prior_alert_counts = state.select("restaurant_id", "alerts")
    alerts = (
        with_running_total_across_slices(
            results.where(is_alert),
            "alert_no",
            lit(1),
            _ORDER_COLUMNS,
            within=["restaurant_id"],
        )
        .join(prior_alert_counts, "restaurant_id", "left")
        .withColumn("alert_no", col("alert_no") + coalesce("alerts", lit(0)))
        .select(
            "restaurant_id", "alert_no", "review_id", "first_review_id", "arrived_at"
        )
    )
    new_state = (
        results.unionByName(prior_alert_counts, allowMissingColumns=True)
        .groupBy("restaurant_id")
        .agg(
            (count_if(is_alert) + coalesce(F.max("alerts"), lit(0))).alias("alerts"),
            collect_list(
                when(col("is_latest"), struct(*_ORDER_COLUMNS, "negative"))
            ).alias("latest"),
        )
    )
    return alerts, new_state


def _with_run_start(df: DataFrame, window: WindowSpec, run_length: int) -> DataFrame:
    """Set ``first_review_id`` on rows that are exactly the ``run_length``-th consecutive Negative review."""
    completes_run = col("negative") & ~lag("negative", run_length, False).over(window)
    for offset in range(1, run_length):
        completes_run &= lag("negative", offset, False).over(window)
    return df.withColumn(
        "first_review_id",
        when(completes_run, lag("review_id", run_length - 1).over(window)),
    )
