"""Test that cell history is the same for regular keys (scanned whole) and hot keys (split into slots)."""

from datetime import datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from gridloom.jobs import history
from gridloom.operators.scans import with_prefix_aggregates
from gridloom.sources.scratch import materialize
from gridloom.sources.tables import SCHEMAS
from gridloom.sources.versioned import VersionedTable
from tests import made_up
from tests.helpers import sort_rows, get_physical_plan, rows, get_shuffle_columns


def timestamp_at_hour(hour):
    return datetime(2025, 3, 1) + timedelta(hours=hour)


@pytest.fixture
def record(spark, tmp_path):
    """Return a function that adds a batch of edits to the history of a 9x9 grid."""

    def record_batch(stored_cells, changes):
        tables = {
            "stored_cells": stored_cells,
            "cell_changes": changes,
            "grids": [(1, "", "", 9, 9, 1)],
        }
        input_dfs = (
            spark.createDataFrame(data, SCHEMAS[name]) for name, data in tables.items()
        )
        return rows(history.record_history(*input_dfs, str(tmp_path)))

    return record_batch


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the final physical plan of each DataFrame passed to `VersionedTable.replace`."""
    plans = []
    original_replace = VersionedTable.replace

    def replace_spy(table, df):
        df.collect()
        plans.append(get_physical_plan(df))
        original_replace(table, df)

    monkeypatch.setattr(VersionedTable, "replace", replace_spy)
    return plans


def test_regular_keys_are_shuffled_once(record, written_plans):
    edits = [(n, 1, 1, 1, "set", n, timestamp_at_hour(5 * n)) for n in range(3)]
    assert len(record([(1, 1, 1, 7), (1, 2, 2, 7)], edits)) == 5
    assert written_plans[-1].count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_hot_key_is_scanned_in_slots(
    record, written_plans, settings, broadcast_threshold
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold})
    edits = [(n, 1, 1, 1, "set", n // 2, timestamp_at_hour(n)) for n in range(6000)]
    end_times = [*(timestamp_at_hour(2 * k) for k in range(1, 3000)), None]
    hot_key_versions = [
        (1, 1, 1, k + 2, k, timestamp_at_hour(2 * k), end)
        for k, end in enumerate(end_times)
    ]
    initial_versions = [
        (1, 1, 1, 1, 7, None, timestamp_at_hour(0)),
        (1, 2, 2, 1, 7, None, None),
    ]
    assert record([(1, 1, 1, 7), (1, 2, 2, 7)], edits) == sort_rows(
        initial_versions + hot_key_versions
    )
    assert "slot#" in written_plans[-1]


@pytest.mark.parametrize("max_quiet_edits", [0, 2, 100])
def test_handles_nulls_and_duplicate_rows(record, monkeypatch, max_quiet_edits):
    monkeypatch.setattr(history, "MAX_QUIET_EDITS", max_quiet_edits)
    stored_cells = [
        (1, 1, 1, 7),
        (1, 1, 1, 7),
        (1, 2, 2, None),
        (1, 3, 3, 0),
        (None, 1, 1, 7),
    ]
    edits = [
        (1, 1, 1, 1, "set", 7, timestamp_at_hour(1)),
        (2, 1, 1, 1, "set", 8, timestamp_at_hour(3)),
        (3, 1, 1, 1, "clear", 8, timestamp_at_hour(3)),
        (4, 1, 1, 1, "set", None, timestamp_at_hour(6)),
        (4, 1, 2, 2, "set", 5, timestamp_at_hour(6)),
        (5, 1, 2, 2, "set", 6, None),
        (6, 1, 3, 3, None, 1, timestamp_at_hour(1)),
        (7, 1, None, 3, "set", 1, timestamp_at_hour(1)),
        (8, 1, 4, 4, "clear", None, timestamp_at_hour(1)),
    ]
    expected = [
        (1, 1, 1, 1, 7, None, timestamp_at_hour(3)),
        (1, 1, 1, 2, 0, timestamp_at_hour(6), None),
        (1, 2, 2, 1, 5, timestamp_at_hour(6), None),
        (1, 3, 3, 1, 0, None, None),
    ]
    assert record(stored_cells, edits * 2) == expected
    assert record(stored_cells, edits) == expected


def test_shuffle_colocates_neighbors_and_carries_one_time_column(spark):
    events_df = spark.range(6400).selectExpr(
        "1L AS grid_id",
        "1L AS i",
        "id + 1 AS j",
        f"bigint({history.BEGINNING}) AS instant",
        "bigint(NULL) AS change_id",
        "cast(NULL AS TIMESTAMP_NTZ) AS changed_at",
        "id AS v",
    )
    versions_df = history._build_cell_versions(materialize(events_df, "events"))
    versions_df = versions_df.withColumn("task", F.spark_partition_id())
    partition_assignments = {
        ((row.j - 1) // 64, row.task) for row in versions_df.collect()
    }
    assert len(partition_assignments) == 100
    assert len({partition_id for _, partition_id in partition_assignments}) == 8
    assert get_shuffle_columns(versions_df) == [["instant", "grid_id", "i", "j", "v"]]


@pytest.mark.parametrize("max_quiet_edits", [0, 100])
def test_timestamps_preserve_microsecond_precision(
    spark, tmp_path, monkeypatch, max_quiet_edits
):
    monkeypatch.setattr(history, "MAX_QUIET_EDITS", max_quiet_edits)
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30, 0, 1)
    timestamps = [
        datetime.min,
        datetime(1969, 12, 31, 23, 59, 59, 7),
        dst_gap_timestamp,
        datetime.max,
    ]
    tables = {
        "stored_cells": [(1, 1, 65, 7)],
        "cell_changes": [
            (n, 1, 1, 65, "set", n, ts) for n, ts in enumerate(timestamps)
        ],
        "grids": [(1, "", "", 1, 65, 1)],
    }
    input_dfs = (
        spark.createDataFrame(made_up.to_arrow_table(name, data), SCHEMAS[name])
        for name, data in tables.items()
    )
    versions_df = history.record_history(*input_dfs, str(tmp_path))
    assert rows(versions_df, "valid_from", "valid_to") == sort_rows(
        pairwise([None, *timestamps, None])
    )
    events_df = VersionedTable(spark, f"{tmp_path}/events").read()
    assert rows(events_df, "change_id", "changed_at") == sort_rows(
        [(None, None), *enumerate(timestamps)]
    )


def test_empty_inputs_produce_empty_history(record):
    assert record([], []) == []


@pytest.mark.parametrize("slot_bits", [None, 1])
def test_prefix_aggregates_match_with_and_without_slots(spark, slot_bits):
    data = [
        (1, 1, None),
        (1, 2, 5),
        (1, 7, 3),
        (1, 8, 9),
        (2, None, 4),
        (2, 1, 1),
        (None, 1, 1),
    ]
    df = spark.createDataFrame(data, "key INT, rank INT, x INT")
    result_df = with_prefix_aggregates(
        df, ["key"], "rank", slot_bits, s=("sum", "x"), m=("min", "x")
    )
    assert rows(result_df, "key", "rank", "s", "m") == [
        (1, 1, 0, None),
        (1, 2, 0, None),
        (1, 7, 5, 5),
        (1, 8, 8, 3),
        (2, 1, 4, 4),
    ]
