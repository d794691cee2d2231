"""Test queries against hand-computed results on small synthetic tables."""

from datetime import datetime, timedelta
from math import sqrt

import pytest
from pytest import approx

from gridloom.plans.index import discover_queries
from tests import made_up
from tests.helpers import parse_ascii_grid, sort_rows, rows

NOON = datetime(2025, 3, 1, 12)
# Game of Life (B3/S23): a cell is born with three neighbors and survives with two or three.
RULES = [(1, "life", [3], [2, 3], 1)]
BAR_PATTERN = parse_ascii_grid("...", "###")


def minutes_after_noon(minutes):
    return NOON + timedelta(minutes=minutes)


def stored(values):
    return [(1, i, j, v) for (i, j), v in values.items()]


def make_single_row_raster(*values):
    return stored({(1, j): v for j, v in enumerate(values, 1) if v is not None})


def readings(cells):
    """Build reading rows with value 2 from (i, j) or (i, j, minute) tuples."""
    timed_cells = [(*cell, 0)[:3] for cell in cells]
    return [
        (n, 1, i, j, 2, 1, minutes_after_noon(minute), NOON)
        for n, (i, j, minute) in enumerate(timed_cells)
    ]


def make_reply_rows(*records):
    texts = (made_up.RECORD_TEMPLATE.format(*record) for record in records)
    return [(str(n), "reply", text, None, n, NOON) for n, text in enumerate(texts)]


def exchanges(*events):
    """Build gateway log rows from (connection ID, event, minute) tuples."""
    return [
        (str(n), event, "mpi,3,4", None, conn_id, minutes_after_noon(minute))
        for n, (conn_id, event, minute) in enumerate(events)
    ]


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a named query on the given tables and a single grid."""

    def run_query(query_name, extent=(9, 9), **tables):
        tables["grids"] = [(1, "only", "flood", *extent, 1)]
        return rows(
            discover_queries()[query_name](
                spark, made_up.write_tables(tmp_path, tables)
            )
        )

    return run_query


def test_focal_statistics(answer):
    assert answer(
        "focal_statistics", stored_cells=make_single_row_raster(1, 3, 8, None, 5)
    ) == [
        (1, 1, 1, 2, 1, 3, 2, 1),
        (1, 1, 2, 3, 1, 8, 4, approx(sqrt(26 / 3))),
        (1, 1, 3, 2, 3, 8, 5.5, 2.5),
        (1, 1, 5, 1, 5, 5, 5, 0),
    ]


def test_hotspot_scores(answer):
    # The mean is 1 and the standard deviation is sqrt(5), so the isolated cell has a
    # z-score of (6 - 1) / sqrt(5).
    cells = make_single_row_raster(0, 0, 0, 0, 0, None, 6)
    assert answer("hotspot_scores", stored_cells=cells) == [
        (1, 1, 7, 1, 6, approx(sqrt(5)))
    ]


def test_spatial_autocorrelation(answer):
    result = answer(
        "spatial_autocorrelation", stored_cells=make_single_row_raster(0, 2, 0, 2)
    )
    assert result == [(1, 4, 3, approx(-1), approx(1.5))]


def test_local_peaks(answer):
    cells = make_single_row_raster(1, 4, 2, 7, 7, 3, 5, None, 9)
    assert answer("local_peaks", stored_cells=cells) == [
        (1, 1, 1, 7, 5, 2),
        (1, 2, 1, 2, 4, 2),
    ]


def test_raster_despike(answer):
    assert answer("raster_despike", raster_rows=[(1, 1, [10, 500, 20, 120])]) == [
        (1, 1, 1, 10, 10, False, 10),
        (1, 1, 2, 500, 20, True, 20),
        (1, 1, 3, 20, 120, False, 20),
        (1, 1, 4, 120, 20, False, 120),
    ]


def test_raster_gradient(answer):
    plane = [(1, i, [3 * i + 4 * j for j in (1, 2, 3)]) for i in (1, 2, 3)]
    corner, *_, center = answer("raster_gradient", raster_rows=plane)[:5]
    assert center == (1, 2, 2, 24, 32, 5)
    assert corner == (1, 1, 1, 13, 15, approx(sqrt(394) / 8))


def test_grid_open_close(answer):
    result = answer(
        "grid_open_close", (1, 9), cell_readings=readings(parse_ascii_grid("..###.#.."))
    )
    masks = [
        {row[1:3] for row in result if row[flag_index]} for flag_index in (4, 5, 6)
    ]
    assert masks == [
        parse_ascii_grid("...#"),
        parse_ascii_grid("..###"),
        parse_ascii_grid("..#####"),
    ]
    assert {row[1:3] for row in result} == parse_ascii_grid(".#######")


def test_grid_change_detection(answer):
    old_cells, new_readings = make_single_row_raster(1, None, None, None, 1), readings(
        parse_ascii_grid(".####")
    )
    assert answer(
        "grid_change_detection", stored_cells=old_cells, cell_readings=new_readings
    ) == [
        (1, 1, 1, "vanished", 0, False),
        (1, 1, 2, "appeared", 1, False),
        (1, 1, 3, "appeared", 2, True),
        (1, 1, 4, "appeared", 1, False),
    ]


def test_grid_pattern_census(answer):
    # In the pattern bitmask, the west neighbor is 8, the center is 16 and the east neighbor is 32.
    result = answer(
        "grid_pattern_census",
        (1, 7),
        cell_readings=readings(parse_ascii_grid(".##..#.")),
    )
    counts = {32: 2, 48: 1, 24: 1, 8: 2, 16: 1}
    assert result == sort_rows(("flood", code, n, 1) for code, n in counts.items())


def test_rule_scorecard(answer):
    # The horizontal bar becomes vertical, so the rule outputs only the middle column.
    labeled_cells = [
        (1, 2, True),
        (2, 2, True),
        (3, 2, False),
        (2, 1, True),
        (2, 2, None),
    ]
    labels = [
        (n, 1, *labeled_cell)
        for n, labeled_cell in enumerate(labeled_cells + [(9, 9, False)] * 3)
    ]
    tables = {
        "cell_readings": readings(BAR_PATTERN),
        "cell_labels": labels,
        "grid_rules": RULES,
    }
    assert answer("rule_scorecard", **tables) == [(1, "flood", 2, 1, 1, 3)]


def test_approx_rule_preview(answer):
    cells = stored(dict.fromkeys(BAR_PATTERN | {(9, 9)}, 1))
    assert answer("approx_rule_preview", stored_cells=cells, grid_rules=RULES) == [
        (1, 4, 3, 2)
    ]


def test_engine_comparison(answer):
    runs = [("MPI", 8, 0, total) for total in (4, 1, 2, 3)]
    runs += [("SPARK", 8, 0, 8), ("MPI", 16, 0, 5)]
    assert answer("engine_comparison", gateway_logs=make_reply_rows(*runs)) == [
        ("mpi", 16, 1, 5000, 5000, None),
        ("mpi", 8, 4, 2000, 4000, 0.25),
        ("spark", 8, 1, 8000, 8000, 4),
    ]


def test_learn_runtime_model(answer):
    logs = make_reply_rows(
        ("MPI", 2, 4, 0), ("MPI", 4, 16, 0), ("MPI", 8, 0, 0), ("SPARK", 8, 1, 0)
    )
    expected = ("mpi", 2, approx(0, abs=1e-9), approx(2), approx(2048**2))
    assert answer("learn_runtime_model", gateway_logs=logs) == [expected]


def test_reply_timings_load_parses_both_banner_formats(answer):
    line = "tam=8; tempos: init=0.001, comp=0.020, tot=0.021"
    banners = [
        "**RESULTADO CORRETO**",
        "**DONE SPARK**",
        "**RESULTADO SPARK**",
        "**RESULTADO**",
    ]
    reply = "".join(f"{banner}\r\n{line}\n" for banner in banners)
    result = answer(
        "reply_timings_load", gateway_logs=[("a", "reply", reply, None, 1, NOON)]
    )
    engines = enumerate(["mpi", "spark", "spark"], 1)
    assert result == [
        ("a", record_number, engine, 8, 1, 20, 21) for record_number, engine in engines
    ]


def test_stream_gap_alerts(answer):
    neighbors = [(1, 1, 1), (1, 2, 2), (1, 3, 3), (3, 1, 4), (3, 3, 6), (3, 3, 5)]
    result = answer(
        "stream_gap_alerts", cell_readings=readings([*neighbors, (2, 2, 9)])
    )
    assert result == [(1, 2, 2, minutes_after_noon(5), minutes_after_noon(9))]


def test_stream_tile_activity(answer):
    duplicated_readings = readings([(1, 1, 0), (1, 1, 14), (9, 9, 45)]) * 2
    windows = {
        -45: (2, 1),
        -30: (2, 1),
        -15: (2, 1),
        0: (3, 2),
        15: (1, 1),
        30: (1, 1),
        45: (1, 1),
    }
    assert answer(
        "stream_tile_activity", cell_readings=duplicated_readings
    ) == sort_rows(
        (1, 0, 0, minutes_after_noon(start), n, n_cells, 2 * n)
        for start, (n, n_cells) in windows.items()
    )


def test_stream_request_outcomes(answer):
    requests = [(1, "request", 1), (2, "request", 1), (3, "request", 1)]
    responses = [
        (1, "reply", 0),
        (1, "reply", 3),
        (2, "reply", 2),
        (2, "error", 1),
        (3, "reply", 4),
    ]
    assert answer(
        "stream_request_outcomes", gateway_logs=exchanges(*requests, *responses)
    ) == [
        ("0", 1, "replied", 120_000),
        ("1", 2, "failed", 0),
        ("2", 3, "timed_out", None),
    ]


def test_service_load_profile(answer):
    logs = exchanges(
        (1, "request", -2), (2, "request", -1), (3, "request", 5), (3, "error", 5)
    )
    assert answer("service_load_profile", gateway_logs=logs) == [
        ("mpi", minutes_after_noon(-60), 2, 2, 120e6, 180e6),
        ("mpi", NOON, 1, 1, 60e6, 60e6),
    ]


def test_max_user_ids_do_not_overflow(answer):
    square = [(user_id, datetime(2024, 1, day)) for user_id in (0, 1) for day in (1, 2)]
    extremes = [
        (made_up.LONG_MAX - offset, datetime(2024, 1, 1)) for offset in (0, 1, 8)
    ]
    events = [
        (n, ts, user_id, "view", 1.0, None)
        for n, (user_id, ts) in enumerate(square + extremes)
    ]
    expected = sort_rows(("view", *cell) for cell in parse_ascii_grid("##", "##"))
    assert answer("event_activity_denoise", events=events) == expected
