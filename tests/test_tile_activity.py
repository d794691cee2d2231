"""Tests that per-window aggregates are correct when consecutive sliding windows share a state row."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from gridloom.sources.tables import read_table, stream_table
from gridloom.sources.versioned import VersionedTable
from gridloom.streaming.readings import start_tile_activity
from tests import made_up
from tests.helpers import sort_rows, rows

EPOCH = datetime(1970, 1, 1)
# Start of the one-hour daylight saving time gap in the session time zone.
NIGHT_TIMESTAMP = datetime(2025, 3, 9, 2)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that streams (id, grid, row, column, value, event time) tuples into the job.

    The function returns all output table rows and the number of aggregation state rows updated.
    """
    catalog_dir = made_up.write_tables(tmp_path, {"grids": [(1, "", "", 70, 70, 1)]})
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "out")

    def run_stream(readings, **options):
        arrow_table = made_up.to_arrow_table(
            "cell_readings",
            [(*fields, 1, ts, NIGHT_TIMESTAMP) for *fields, ts in readings],
        )
        batch_df = spark.createDataFrame(
            arrow_table, read_table(spark, catalog_dir, "cell_readings").schema
        )
        batch_df.coalesce(1).write.mode("append").parquet(
            f"{input_dir}/cell_readings.parquet"
        )
        stream_df = stream_table(spark, input_dir, "cell_readings")
        query = start_tile_activity(
            stream_df, read_table(spark, catalog_dir, "grids"), output_dir, **options
        )
        query.awaitTermination()
        rows_updated = {
            op.operatorName: op.numRowsUpdated
            for op in query.recentProgress[0].stateOperators
        }
        return (
            rows(VersionedTable(spark, f"{output_dir}/activity").read()),
            rows_updated["stateStoreSave"],
        )

    return run_stream


def compute_expected_window_aggregates(readings, side=16, length=3600, slide=900):
    length = timedelta(seconds=length)
    slide = timedelta(seconds=slide)
    groups = defaultdict(list)
    for _, grid_id, i, j, v, event_time in readings:
        window_start = event_time - (event_time - EPOCH) % slide
        while event_time < window_start + length:
            groups[grid_id, (i - 1) // side, (j - 1) // side, window_start].append(
                ((i, j), v or 0)
            )
            window_start -= slide
    return sort_rows(
        (*key, len(group), len(dict(group)), sum(v for _, v in group))
        for key, group in groups.items()
    )


def test_reading_in_four_windows_updates_two_state_rows(deliver):
    readings = [(1, 1, 3, 3, 5, NIGHT_TIMESTAMP + timedelta(minutes=20))]
    assert deliver(readings) == (compute_expected_window_aggregates(readings), 2)


@pytest.mark.parametrize(
    ("side", "length", "slide"),
    [(16, 3600, 900), (16, 3600, 420), (3, 1000, 300), (64, 1800, 900), (8, 0.5, 0.5)],
)
def test_supports_arbitrary_window_length_and_slide(deliver, side, length, slide):
    randint = random.Random(1).randint
    event_times = [
        base_time + timedelta(minutes=randint(-90, 90), microseconds=randint(-1, 1))
        for base_time in (EPOCH, NIGHT_TIMESTAMP) * 300
    ]
    readings = [
        (n, 1, randint(60, 70), randint(60, 70), randint(-9, 9), ts)
        for n, ts in enumerate(event_times)
    ]
    options = {
        "tile_side": side,
        "length": f"{length} seconds",
        "slide": f"{slide} seconds",
    }
    assert deliver(readings, **options)[0] == compute_expected_window_aggregates(
        readings, side, length, slide
    )


def test_handles_empty_input_nulls_duplicate_ids_and_late_data(deliver):
    assert deliver([])[0] == []
    valid_rows = [
        (1, 1, 1, 1, 4, NIGHT_TIMESTAMP),
        (2, 1, 1, 1, None, NIGHT_TIMESTAMP),
        (None, 1, 2, 2, 1, NIGHT_TIMESTAMP),
    ]
    invalid_rows = [
        (3, 1, 1, 1, 4, None),
        (4, None, 1, 1, 4, NIGHT_TIMESTAMP),
        (5, 1, None, 1, 4, NIGHT_TIMESTAMP),
    ]
    assert deliver((valid_rows + invalid_rows) * 2)[
        0
    ] == compute_expected_window_aggregates(valid_rows)
    late_rows = [(6, 1, 1, 1, 7, NIGHT_TIMESTAMP - timedelta(minutes=40))]
    duplicate_id_rows = [(1, 1, 70, 70, 9, EPOCH), (3, 1, 1, 1, 4, NIGHT_TIMESTAMP)]
    assert deliver(valid_rows + late_rows + duplicate_id_rows)[
        0
    ] == compute_expected_window_aggregates(valid_rows + late_rows)


def test_rejects_slide_longer_than_window(deliver):
    with pytest.raises(ValueError, match="must not exceed"):
        deliver([], length="10 minutes")
