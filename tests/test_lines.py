"""Test line and track operators against brute-force segment clipping with exact fractions."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import pairwise, product
from math import dist, inf, nan, sqrt

import pytest

from gridloom import cli
from gridloom.operators import tracks
from gridloom.operators.lines import (
    line_density,
    split_segments_by_cell,
    lines_to_segments,
    line_statistics,
)
from gridloom.sources.tables import JOB_SCHEMAS
from gridloom.sources.versioned import VersionedTable
from tests import made_up
from tests.helpers import (
    make_cells_df,
    sort_rows,
    get_physical_plan,
    random_cells,
    rows,
)

HEIGHT, WIDTH = 7, 9
READING_SCHEMA = (
    "grid_id STRING, sensor_id BIGINT, i BIGINT, j BIGINT, observed_at TIMESTAMP_NTZ"
)


def with_extent(df):
    return df.selectExpr("*", f"{HEIGHT} AS height", f"{WIDTH} AS width")


def create_segments_df(spark, lines):
    """Create segments from the given lines, with sequential line IDs and a null grid ID."""
    data = [(line_id, None, points) for line_id, points in enumerate(lines)]
    return lines_to_segments(
        with_extent(spark.createDataFrame(data, JOB_SCHEMAS["lines"]))
    )


def clip_segment_to_cells(start, end):
    """Yield each cell a segment crosses, with entry and exit as fractions of the segment length."""
    for cell in product(range(1, HEIGHT + 1), range(1, WIDTH + 1)):
        t_enter, t_exit = 0, 1
        for a, b, upper in zip(map(Fraction, start), map(Fraction, end), cell):
            if a != b:
                t_near, t_far = sorted(
                    (boundary - a) / (b - a) for boundary in (upper - 1, upper)
                )
                t_enter = max(t_enter, t_near)
                t_exit = min(t_exit, t_far)
            elif not upper - 1 <= a < upper:
                t_exit = 0
        if t_enter < t_exit:
            yield cell, float(t_enter), float(t_exit)


def lengths_by_cell(points):
    lengths = Counter()
    for start, end in pairwise(points):
        for cell, t_enter, t_exit in clip_segment_to_cells(start, end):
            lengths[cell] += (t_exit - t_enter) * dist(start, end)
    return lengths


def generate_random_lines(n_lines, step, seed):
    """Generate lines that may extend past the grid, with coordinates in multiples of 1 / `step`."""
    randint = random.Random(seed).randint
    sizes = HEIGHT, WIDTH
    return [
        [
            tuple(randint(-2 * step, (size + 2) * step) / step for size in sizes)
            for _ in range(5)
        ]
        for _ in range(n_lines)
    ]


@pytest.mark.parametrize("step", [1, 2, 1 << 20])
def test_split_segments_match_clipping_including_edges_and_corners(spark, step):
    zero_length_lines = [
        [(2.0, 3.0)] * 2,
        [(2.5, 3.75)] * 2,
        [(7.0, 1.0)] * 2,
        [(0.0, 0.0)] * 2,
    ]
    lines = generate_random_lines(150, step, seed=step) + zero_length_lines
    expected = [
        (line_id, segment_index, *cell, t_enter, t_exit)
        for line_id, points in enumerate(lines)
        for segment_index, endpoints in enumerate(pairwise(points))
        for cell, t_enter, t_exit in clip_segment_to_cells(*endpoints)
    ]
    split_df = split_segments_by_cell(
        create_segments_df(spark, lines), ["line_id", "segment"], steps_at_once=3
    )
    assert sorted(rows(split_df.drop("length"))) == sorted(expected)


def test_handles_empty_invalid_and_very_long_lines(spark):
    invalid_points = [None, (None, 1.0), (nan, 1.0), (1.0, inf), (-1e300, 1.0)]
    lines = [
        None,
        [],
        [(1.5, 1.5)],
        *([(0.5, 0.5), point, (3.5, 3.5)] for point in invalid_points),
    ]
    assert rows(split_segments_by_cell(create_segments_df(spark, lines))) == []
    assert rows(line_density(create_segments_df(spark, []))) == []
    long_line_df = split_segments_by_cell(
        create_segments_df(spark, [[(2.5, -(2.0**39)), (2.5, 2.0**39)]])
    )
    assert rows(long_line_df, "i", "j", "length") == [
        (3, j, 1.0) for j in range(1, WIDTH + 1)
    ]


def test_line_density_preserves_lengths_and_totals_with_one_shuffle(spark):
    uniform = random.Random(4).uniform
    lines = [
        [(uniform(0, HEIGHT), uniform(0, WIDTH)) for _ in range(40)] for _ in range(10)
    ]
    density_df = line_density(
        create_segments_df(spark, lines).selectExpr("*", "2 AS fuel"), ["fuel"]
    )
    expected = sum(map(lengths_by_cell, lines), Counter())
    actual = {(i, j): length for i, j, length in rows(density_df, "i", "j", "length")}
    assert actual == pytest.approx(dict(expected))
    assert sum(fuel for (fuel,) in rows(density_df, "fuel")) == pytest.approx(2 * 390)
    assert get_physical_plan(density_df).count(
        "Exchange"
    ) == 1 and "Python" not in get_physical_plan(density_df)


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_line_statistics_weight_cells_by_intersection_length(
    spark, settings, threshold
):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    lines = [*generate_random_lines(30, 4, seed=5), [(-1.0, -1.0), (-1.0, 20.0)]]
    values = {(i, j): i * j - 9 for i, j in random_cells(HEIGHT, WIDTH, 0.3, seed=6)}
    cells_df = make_cells_df(
        spark, {None: (HEIGHT, WIDTH, values), "1": (2, 2, {(1, 1)})}
    )
    actual = sorted(
        rows(
            line_statistics(create_segments_df(spark, lines), cells_df).drop("grid_id")
        )
    )
    for (_, *statistics), points in zip(actual, lines, strict=True):
        lengths = lengths_by_cell(points)
        intersections = [
            (length, values[cell]) for cell, length in lengths.items() if cell in values
        ]
        covered_length = sum(length for length, _ in intersections)
        cell_values = [v for _, v in intersections]
        mean = (
            sum(length * v for length, v in intersections) / covered_length
            if intersections
            else None
        )
        min_max = min(cell_values, default=None), max(cell_values, default=None)
        assert statistics == pytest.approx(
            [lengths.total(), covered_length, mean, *min_max]
        )


@pytest.mark.parametrize("gaps_per_period", [1, 16])
def test_tracks_connect_positions_across_periods_but_not_gaps(
    spark, monkeypatch, gaps_per_period
):
    monkeypatch.setattr(tracks, "GAPS_PER_PERIOD", gaps_per_period)
    # This time range spans a daylight saving transition in the session time zone.
    randint = random.Random(7).randint
    start = datetime(2025, 3, 9, 1, 55)
    observations = [
        (randint(1, 2), randint(1, HEIGHT), randint(1, WIDTH), randint(0, 4000) / 4)
        for _ in range(700)
    ]
    cell_groups = defaultdict(list)
    for sensor_id, i, j, offset_seconds in observations:
        cell_groups[sensor_id, int(offset_seconds)].append((i, j))
    track_points = [
        (
            *key,
            [(min(coords) + max(coords) - 1) / 2 for coords in zip(*cell_groups[key])],
        )
        for key in sorted(cell_groups)
    ]
    expected = [
        (
            None,
            sensor_id,
            HEIGHT,
            WIDTH,
            *position,
            *next_position,
            next_second - second,
        )
        for (sensor_id, second, position), (
            next_sensor_id,
            next_second,
            next_position,
        ) in pairwise(track_points)
        if sensor_id == next_sensor_id and next_second - second <= 5
    ]
    data = [
        (None, *reading, start + timedelta(seconds=offset_seconds))
        for *reading, offset_seconds in observations
    ]
    data += [*data[:50], (None, None, 1, 1, start), (None, 1, 1, 1, None)]
    readings_df = with_extent(spark.createDataFrame(data, READING_SCHEMA))
    assert rows(
        tracks.build_track_segments(readings_df, max_gap_seconds=5)
    ) == sort_rows(expected)


def test_cli_publishes_line_density(spark, tmp_path):
    made_up.write_tables(tmp_path, {"grids": made_up.GRIDS})
    road = [(0.0, 0.0), (1.5, 1.5), (1.5, 2.25)]
    lines_df = spark.createDataFrame(
        [(1, 3, road), (2, 77, road)], JOB_SCHEMAS["lines"]
    )
    lines_df.write.parquet(f"{tmp_path}/lines.parquet")
    cli.main(["burn-lines", "--input", str(tmp_path), "--output", f"{tmp_path}/out"])
    expected = [
        (3, 1, 1, 1, sqrt(2)),
        (3, 2, 2, 2, sqrt(0.5) + 0.5),
        (3, 2, 3, 1, 0.25),
    ]
    actual = rows(VersionedTable(spark, f"{tmp_path}/out/density").read())
    assert actual == [pytest.approx(row) for row in expected]
