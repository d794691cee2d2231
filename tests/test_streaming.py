"""Check that streaming jobs produce the same table regardless of batching, crashes and restarts."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from gridloom import DENOISE, LIFE
from gridloom.plans import streams
from gridloom.plans.sql_parts import ALIVE_CONDITION, DENOISE_CONDITION
from gridloom.sources.tables import read_table, stream_table
from gridloom.sources.versioned import VersionedTable
from gridloom.streaming import edits, readings, runner, service_logs
from tests.helpers import assert_same_table, sort_rows, rows, sql, query_rows

# Per job: start function, input tables (streaming source first), options, output table and
# reference SQL.
JOBS = {
    "cell totals": (
        readings.start_cell_totals,
        ["cell_readings", "grids"],
        {},
        "cells",
        streams.STREAM_RASTERIZE_SQL,
    ),
    "daily maps": (
        readings.start_daily_maps,
        ["cell_readings", "grids"],
        {"rule": DENOISE},
        "maps",
        streams.STREAM_DAILY_DENOISE_SQL,
    ),
    "daily maps that lose cells": (
        readings.start_daily_maps,
        ["cell_readings", "grids"],
        {"rule": LIFE},
        "maps",
        streams.STREAM_DAILY_DENOISE_SQL.replace(DENOISE_CONDITION, ALIVE_CONDITION),
    ),
    "gap alerts": (
        readings.start_gap_alerts,
        ["cell_readings", "grids"],
        {},
        "alerts",
        streams.STREAM_GAP_ALERTS_SQL,
    ),
    "tile activity": (
        readings.start_tile_activity,
        ["cell_readings", "grids"],
        {},
        "activity",
        streams.STREAM_TILE_ACTIVITY_SQL,
    ),
    "neighbor state": (
        edits.start_neighbor_state,
        ["cell_changes", "stored_cells", "grids"],
        {},
        "states",
        streams.STREAM_NEIGHBOR_STATE_SQL,
    ),
    "request outcomes": (
        service_logs.start_request_outcomes,
        ["gateway_logs"],
        {},
        "outcomes",
        streams.STREAM_REQUEST_OUTCOMES_SQL,
    ),
}


def write_feed_files(source_dir, input_dir, table_name, *quarters):
    """Write the given quarters of a shuffled feed to the stream's input directory.

    Each file's modification time is about a year earlier than that of the previous quarter.
    """
    table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    chunk_size = len(table) // 4 + 1
    feed_dir = input_dir / f"{table_name}.parquet"
    feed_dir.mkdir(exist_ok=True)
    for quarter in quarters:
        path = feed_dir / f"part-{quarter}.parquet"
        mtime = 1.7e9 - 3.2e7 * quarter
        pq.write_table(table.slice(quarter * chunk_size, chunk_size), path)
        os.utime(path, (mtime, mtime))


@pytest.mark.usefixtures("small_buckets")
@pytest.mark.parametrize("job", JOBS)
def test_output_matches_reference_sql_after_crash_and_restart(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    start_query, (feed_name, *static_names), options, output_name, reference_sql = JOBS[
        job
    ]
    output_dir = str(tmp_path / "out")
    original_upsert = VersionedTable.upsert

    def run_job():
        stream_df = stream_table(spark, str(tmp_path), feed_name, files_per_batch=1)
        static_dfs = (read_table(spark, awkward_dir, name) for name in static_names)
        start_query(stream_df, *static_dfs, output_dir, **options).awaitTermination()

    def upsert_and_crash(table, changes):
        original_upsert(table, changes)
        raise OSError("stopped before the batch was recorded")

    write_feed_files(awkward_dir, tmp_path, feed_name, 0)
    run_job()
    table = VersionedTable(spark, f"{output_dir}/{output_name}")
    assert rows(table.read())
    write_feed_files(awkward_dir, tmp_path, feed_name, 1, 2, 3)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "upsert", upsert_and_crash)
        run_job()
    run_job()
    expected = sql(awkward_dir, reference_sql)
    assert_same_table(table.read().select(expected.column_names), expected)


def test_deduplication_and_aggregation_use_state_store(spark, sample_dir, tmp_path):
    stream_df = stream_table(spark, sample_dir, "cell_readings")
    query = readings.start_cell_totals(
        stream_df, read_table(spark, sample_dir, "grids"), str(tmp_path)
    )
    query.awaitTermination()
    progress = query.recentProgress[0]
    cells_df = VersionedTable(spark, f"{tmp_path}/cells").read()
    expected = cells_df.selectExpr(
        "sum(n_rows) AS dedupe", "count(*) AS stateStoreSave"
    ).first()
    assert {
        s.operatorName: s.numRowsUpdated for s in progress.stateOperators
    } == expected.asDict()
    assert "watermark" not in progress.eventTime


@pytest.mark.usefixtures("small_buckets")
def test_log_index_deduplicates_documents(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    for quarters in ([0, 1], [2, 3]):
        write_feed_files(awkward_dir, tmp_path, "gateway_logs", *quarters)
        logs_df = stream_table(spark, str(tmp_path), "gateway_logs", files_per_batch=1)
        service_logs.start_log_index(logs_df, output_dir).awaitTermination()
    expected = sort_rows(query_rows(awkward_dir, "SELECT DISTINCT * FROM gateway_logs"))
    assert rows(VersionedTable(spark, f"{output_dir}/documents").read()) == expected


@pytest.mark.usefixtures("no_broadcast")
def test_stream_joins_catalog_without_broadcast_and_restores_session_config(
    spark, awkward_dir
):
    expected = sql(awkward_dir, streams.STREAM_RASTERIZE_SQL)
    assert_same_table(streams.stream_rasterize(spark, awkward_dir), expected)
    assert all(
        spark.conf.get(name, None) is None for name in runner.STATE_STORE_DEFAULTS
    )


def test_missing_source_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        stream_table(spark, str(tmp_path), "gateway_logs")
