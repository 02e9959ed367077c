"""Scratch storage in the cluster's shared checkpoint directory, so intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from platescore.session import SKEW_JOIN_SETTINGS, default_settings
from platescore.sources.files import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_folders_in_scope: ContextVar[list[ManagedFolder]] = ContextVar("scratch folders")


def get_scratch_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to the system temp directory."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    return tempfile.gettempdir()


def _create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    folder = ManagedFolder(spark, get_scratch_root(spark), "platescore-")
    folder.remove_on_exit()
    return folder


@contextmanager
def transient_dir(spark: SparkSession) -> Iterator[str]:
    """Yield an empty shared directory that is deleted when the context exits."""
    folder = _create_scratch_folder(spark)
    try:
        yield folder.path
    finally:
        folder.remove()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty shared directory, deleted by the enclosing :func:`scratch_scope` or else on application exit."""
    folder = _create_scratch_folder(spark)
    _folders_in_scope.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in this context when it exits. Required for long-running jobs."""
    folders: list[ManagedFolder] = []
    token = _folders_in_scope.set(folders)
    try:
        yield
    finally:
        _folders_in_scope.reset(token)
        for folder in folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    This truncates the lineage. It also prepares the small side of a skewed join: Spark broadcasts a
    materialized table only if its actual size allows, and otherwise splits the skewed partitions, which it
    cannot do when joining directly against the output of an aggregation.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    with default_settings(spark, SKEW_JOIN_SETTINGS):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` on the executors until the context exits. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
