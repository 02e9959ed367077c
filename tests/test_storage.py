from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col

from platescore.session import default_settings
from platescore.sources.batch_table import BatchTable
from platescore.sources.files import Folder
from platescore.sources.keyed_table import KeyedTable
from platescore.sources.scratch import (
    create_scratch_dir,
    scratch_scope,
    get_scratch_root,
)


@pytest.fixture
def table(spark, tmp_path) -> BatchTable:
    return BatchTable(spark, str(tmp_path), "id bigint")


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_append_is_idempotent_per_batch_id(spark, table):
    assert ids(table.read()) == []
    table.append(spark.range(2), 0)
    assert ids(table.append(spark.range(5, 6), 1)) == [5]
    assert ids(table.append(spark.range(90, 99), 1)) == [5]
    assert ids(table.read()) == [0, 1, 5]
    assert ids(table.read(before=1)) == [0, 1]


def test_rejects_batch_older_than_current_version(spark, table):
    table.replace(spark.range(1), 5)
    for write in (table.append, table.replace):
        with pytest.raises(ValueError, match="older"):
            write(spark.range(1), 4)


def test_failed_write_preserves_previous_version(spark, table):
    table.replace(spark.range(2), 0)
    with pytest.raises(PySparkException):
        table.replace(spark.range(8).where(assert_true(col("id") < 7).isNull()), 1)
    assert ids(table.read()) == [0, 1]
    table.replace(spark.range(3), 1)
    assert ids(table.read()) == [0, 1, 2]


def test_writer_removes_only_its_own_outdated_versions(spark, table, tmp_path):
    BatchTable(spark, str(tmp_path), "id bigint").replace(spark.range(1), 0)
    for batch_id in range(1, 5):
        table.replace(table.read().select((col("id") + 1).alias("id")), batch_id)
    assert sorted(version_dir.name[0] for version_dir in tmp_path.glob("[0-9]*")) == [
        "0",
        "3",
        "4",
    ]
    assert (ids(table.read()), ids(table.read(before=4))) == ([4], [3])


def test_compaction_preserves_data_and_allows_latest_batch_retry(
    spark, table, monkeypatch
):
    monkeypatch.setattr(BatchTable, "MAX_PARTS", 2)
    for batch_id in range(9):
        table.append(spark.range(1, 2), batch_id)
        table.compact(lambda df: df.select(F.sum("id").alias("id")))
    assert ids(table.read()) == [9]
    assert ids(table.append(spark.range(1, 2), 8)) == [1]
    assert ids(table.read(before=8)) == [1, 1, 3, 3]


def test_lookup_scan_stays_bounded_as_table_grows(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    for row_count in (10_000, 1_000_000):
        table = KeyedTable(session, str(tmp_path / str(row_count)), "id bigint", ["id"])
        table.append(session.range(row_count, numPartitions=1), 0)
        matched_df = table.look_up(session.range(7, 8))
        assert ids(matched_df) == [7]
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert 0 < scan.metrics().apply("numOutputRows").value() <= 4000
    assert ids(table.look_up(session.range(0, 2_000_000, 5000))) == list(
        range(0, 1_000_000, 5000)
    )


def test_scratch_scope_removes_only_its_own_directories(spark):
    unscoped_dir = create_scratch_dir(spark)
    with scratch_scope():
        scoped_dir = create_scratch_dir(spark)
        assert Folder(spark, scoped_dir).exists()
    assert (
        Folder(spark, unscoped_dir).exists() and not Folder(spark, scoped_dir).exists()
    )


def make_stub_session(master: str, settings: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_scratch_root_requires_shared_directory_on_cluster():
    assert (
        get_scratch_root(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    assert Path(get_scratch_root(make_stub_session("local[2]", {}))).is_dir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_scratch_root(make_stub_session(master, {}))


def test_default_settings_preserve_existing_config_and_revert_on_exit(spark):
    session = spark.newSession()
    session.conf.set("example.chosen", "own")
    with default_settings(
        session, {"example.chosen": "default", "example.open": "default"}
    ):
        assert (
            session.conf.get("example.chosen"),
            session.conf.get("example.open"),
        ) == ("own", "default")
    assert (
        session.conf.get("example.chosen"),
        session.conf.get("example.open", None),
    ) == ("own", None)
