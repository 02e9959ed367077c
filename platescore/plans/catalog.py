"""Discover named queries and their reference SQL."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from platescore.plans import (
    certainty,
    feed_quality,
    folder_rankings,
    predictions,
    ranking_steps,
    rankings,
    review_streams,
    stored_tables,
    stream_steps,
    summaries,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    folder_rankings,
    feed_quality,
    summaries,
    rankings,
    stored_tables,
    review_streams,
    certainty,
    predictions,
    ranking_steps,
    stream_steps,
)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: value
        for module in QUERY_MODULES
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or ``None`` if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
