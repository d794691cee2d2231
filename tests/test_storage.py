"""Tests for versioned output tables and the shared scratch directory."""

from contextlib import ExitStack
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gridloom.sources import scratch, versioned
from gridloom.sources.files import HadoopFileSystem
from gridloom.sources.versioned import VersionedTable
from tests.helpers import rows

SCHEMA = "k INT, part STRING, v INT"


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(
        spark, str(tmp_path / "table"), ["part", "k"], partition_by=["part"]
    )


def test_upserts_and_deletes(spark, table):
    table.replace(
        spark.createDataFrame([(1, "a", 1), (2, "a", 2), (3, "b", 3)], SCHEMA)
    )
    snapshot_df = table.read()
    changes = [
        (1, "a", 10, False),
        (2, "a", 0, True),
        (4, "c", 4, False),
        (9, "c", 0, True),
    ]
    table.upsert(spark.createDataFrame(changes, f"{SCHEMA}, deleted BOOLEAN"))
    table.insert_new(spark.createDataFrame([(1, "a", 99), (9, "c", 9)], SCHEMA))
    expected = [(1, "a", 10), (3, "b", 3), (4, "c", 4), (9, "c", 9)]
    assert rows(VersionedTable(spark, table.folder).read()) == expected
    assert rows(snapshot_df, "v") == [(1,), (2,), (3,)]


def test_failed_write_preserves_previous_version(spark, table):
    valid_df = spark.createDataFrame([(k, "a", k) for k in range(20)], SCHEMA)
    failing_df = valid_df.selectExpr(
        "k", "part", "if(k = 19, raise_error('lost'), -v) AS v"
    )
    table.replace(valid_df)
    for write in (table.replace, table.upsert):
        with pytest.raises((PySparkException, Py4JJavaError)):
            write(failing_df)
        assert rows(table.read()) == rows(valid_df)
    table.replace(valid_df.limit(0))
    assert (rows(table.read()), table.read().columns) == ([], ["k", "part", "v"])


def test_upserts_are_compacted_into_snapshot(spark, table, monkeypatch):
    monkeypatch.setattr(versioned, "COMPACTION_INTERVAL", 3)
    for v in range(4):
        table.upsert(spark.createDataFrame([(0, "a", v), (v + 1, "a", v)], SCHEMA))
    assert len(table.current_folders()) == 2
    assert rows(table.read(), "k", "v") == [(0, 3), (1, 0), (2, 1), (3, 2), (4, 3)]


def test_writer_expires_only_its_own_superseded_versions(spark, table, tmp_path):
    other_writer = VersionedTable(spark, table.folder, table.key, table.partition_by)
    for v, write in enumerate(
        [other_writer.replace, table.replace, table.upsert, table.replace]
    ):
        write(spark.createDataFrame([(0, "a", v)], SCHEMA))
    table.expire()
    assert sorted(path.name for path in tmp_path.glob("table/*")) == [
        "version=1",
        "version=4",
    ]
    assert rows(VersionedTable(spark, table.folder).read()) == [(0, "a", 3)]


def test_writer_caches_version_listing(spark, table, monkeypatch):
    table.replace(spark.createDataFrame([(0, "a", 0)], SCHEMA))
    assert table.exists()
    monkeypatch.delattr(HadoopFileSystem, "matching")
    table.upsert(spark.createDataFrame([(0, "a", 1)], SCHEMA))
    assert rows(table.read()) == [(0, "a", 1)]


def test_scope_deletes_its_own_scratch_tables_unless_kept(spark, scratch_dir):
    def list_table_prefixes():
        return sorted(
            path.name.split("-")[0] for path in scratch_dir.glob("gridloom/*")
        )

    scratch.store(spark.range(1), "earlier")
    with scratch.ScratchScope(spark) as outer:
        with scratch.ScratchScope(spark) as inner:
            scratch.store(spark.range(1), "step")
            inner.keep(scratch.store(spark.range(1), "part"))
        assert list_table_prefixes() == ["earlier", "part"]
        result = outer.keep(scratch.store(spark.range(3), "result", top=F.max("id")))
    assert list_table_prefixes() == ["earlier", "result"]
    assert (result.rows.count(), result.n_rows, result.measures) == (3, 3, {"top": 2})


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_scratch_tables_are_written_to_configured_directory(spark):
    configured_dir = spark.conf.get(scratch.SETTING)
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    assert all(configured_dir in path for path in materialized_df.inputFiles())
    assert rows(materialized_df) == [(0,), (1,), (2,)]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_directory_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.SETTING):
        scratch.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_overlapping_writes_restore_session_config(spark, settings):
    settings({scratch.SHUFFLE_CLEANUP: "false"})
    with ExitStack() as first_write:
        first_write.enter_context(scratch._enable_shuffle_cleanup(spark))
        with scratch._enable_shuffle_cleanup(spark):
            first_write.close()
            assert spark.conf.get(scratch.SHUFFLE_CLEANUP) == "true"
    assert spark.conf.get(scratch.SHUFFLE_CLEANUP) == "false"
