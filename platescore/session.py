"""Spark session creation and configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Split skewed join partitions even if doing so introduces an extra shuffle downstream.
SKEW_JOIN_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

SESSION_SETTINGS = SKEW_JOIN_SETTINGS | {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Each streaming query runs in a cloned session. Disabling isolation lets the clones share compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def open_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession for the jobs. The master and cluster sizing come from ``spark-submit``."""
    return (
        SparkSession.builder.appName("platescore")
        .config(map=SESSION_SETTINGS | dict(settings or {}))
        .getOrCreate()
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
