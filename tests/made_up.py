"""Small input tables covering edge cases. All data, including log messages, is synthetic."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from gridloom.sources.tables import SCHEMAS
from tests.helpers import random_cells

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<INT>": pa.list_(pa.int32()),
}
INT_MAX, LONG_MAX = 2**31 - 1, 2**63 - 1
# Shortly before the daylight saving time gap in the test session's time zone.
START_TIME = datetime(2025, 3, 9, 1, 30)

# grid_id, grid_name, layer, height, width, rule_id
GRIDS = [
    (1, "tall", "flood", 300, 5, 1),
    (2, "wide", "flood", 4, 1040, 2),
    (3, "odd sides", "Flood ", 19, 21, 3),
    (4, None, None, 16, 16, 4),
    (5, "one position", "tracks", 1, 1, None),
    (6, "one column", None, 9, 1, 99),
    (7, "two rows", "tracks", 2, 30, 5),
    (8, "no rows", "tracks", 0, 8, 1),
    (9, "negative", "grain", 8, -3, 1),
    (10, "never stored", "grain", 10, 10, 6),
    (11, "never read", "canopy", 10, 10, 7),
    (2**40 + 1, "constant", "", 9, 9, 8),
]
RULES = [
    (1, "denoise", [8, 5, 6, 7, 7], [2, 3, 4, 5, 6, 7, 8], 2),
    (2, "many passes", [3], [2, 3], 131),
    (3, "specks only", [], [0], 1),
    (4, "fills at zero", [0, 1], [], 1),
    (5, "null count", [3], [2, None], 1),
    (6, "negative passes", [1], [0, 8], -2),
    (7, None, None, [9], None),
    (8, "erase", [], [], 1),
]
INVALID_POSITIONS = [
    (1, 0, 1),
    (1, 1, 0),
    (1, 301, 1),
    (1, 1, 6),
    (3, -7, 2),
    (3, 2**32 + 2, 2),
    (77, 1, 1),
    (3, LONG_MAX, LONG_MAX),
    (3, -LONG_MAX - 1, 1),
    (8, 1, 1),
    (9, 1, 1),
]
NULL_POSITIONS = [(3, None, 2), (3, 2, None)]

RECORD_TEMPLATE = "**DONE {}**\ntam={}; tempos: init=0.010, comp={:.3f}, tot={:.3f}"
REQUESTS = [
    "mpi,3,5",
    " spark ,\t+03, 10\r\n",
    "MPI,3,5",
    "mpi,5,3",
    "mpi,2,5",
    "spark,3,11",
    "mpi,-3,5",
    "mpi,3",
    "mpi,3,5,",
    ",3,5",
    "mpi,3.0,5",
    "mpi,3,1234567890",
    "mpi,3,999999999",
    "mpi,٣,5",
    "mpi,3 ,5",
    "mpi,\x0b3,5",
    "",
    None,
]
EDGE_CASE_REPLIES = [
    RECORD_TEMPLATE.format("MPI", 8, 0, 0).replace("\n", "\r\n") + "\r\n",
    RECORD_TEMPLATE.format("MPI", 8, 1, 1) + "\r",
    "note\n\n"
    + RECORD_TEMPLATE.format("SPARK", 0, 1, 2)
    + "\n**DONE SPARK**\ntam=16; tempos: in",
    "x"
    + RECORD_TEMPLATE.format("MPI", 8, 1, 1)
    + "\n**DONE MPI**\n"
    + RECORD_TEMPLATE.format("MPI", 4, 0, 0),
    RECORD_TEMPLATE.format("SPARK", 4, 5, 999999999.999)
    + "\n"
    + RECORD_TEMPLATE.format("MPI", 1234567890, 1, 1),
    RECORD_TEMPLATE.format("MPI", 64, 2, 3).replace("DONE MPI", "RESULTADO CORRETO"),
    RECORD_TEMPLATE.format("SPARK", 64, 4, 5).replace("DONE", "RESULTADO"),
    "",
    None,
]


def to_arrow_table(table_name, data):
    fields = (column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema([(column, ARROW_TYPES[sql_type]) for column, sql_type in fields])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in data], schema
    )


def write_tables(output_dir, tables):
    """Write every input table to `output_dir` as Parquet. Tables not in `tables` are empty."""
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _generate_positions(density, seed, without=None):
    return [
        (grid_id, i, j)
        for grid_id, _, _, height, width, _ in GRIDS
        for i, j in sorted(random_cells(height, width, density, seed + grid_id))
        if grid_id != without
    ] + INVALID_POSITIONS


def _add_duplicates(data, rng):
    data = data + rng.sample(data, len(data) // 10) + data[:1] * 20
    rng.shuffle(data)
    return data


def _generate_value(rng):
    return rng.choice([0, -50, INT_MAX, *(rng.randrange(1200) for _ in range(40))])


def _generate_readings(rng):
    positions = (
        _generate_positions(0.5, 100, without=11) + NULL_POSITIONS + [(None, 1, 1)]
    )
    positions += rng.choices(positions, k=1500) + [(3, 8, 8)] * 300
    readings = []
    for reading_id, position in enumerate(positions):
        minutes = rng.randrange(-10, 70) + rng.choice([0, 0, 0, 24 * 60])
        observed_at = START_TIME + timedelta(
            minutes=minutes, microseconds=rng.choice([0, 0, 1])
        )
        fields = [_generate_value(rng), rng.randrange(300), observed_at]
        fields = [None if rng.random() < 0.05 else field for field in fields]
        readings.append(
            (
                reading_id,
                *position,
                *fields,
                START_TIME + timedelta(hours=reading_id % 70),
            )
        )
    return _add_duplicates(readings, rng)


def _generate_changes(rng):
    positions = _generate_positions(0.1, 200) + NULL_POSITIONS
    positions += rng.choices(positions, k=400)
    operations = ["set"] * 8 + ["clear"] * 8 + ["SET", "clear ", "", None]
    changes = [
        (
            change_id,
            *position,
            rng.choice(operations),
            rng.choice([None, _generate_value(rng)]),
            START_TIME + timedelta(minutes=20 * rng.randrange(6)),
        )
        for change_id, position in enumerate(positions)
    ]
    return _add_duplicates(changes, rng)


def _generate_raster_rows(rng):
    def generate_row_values(width):
        length = max(width + rng.choice([0, 0, 0, 0, -2, 3]), 0)
        pool = [None, None, 0, INT_MAX, -INT_MAX - 1, *range(-300, 300, 20)]
        return rng.choice([None, [], *[rng.choices(pool, k=length)] * 30])

    data = [
        (grid_id, i, generate_row_values(width))
        for grid_id, _, _, height, width, _ in [*GRIDS[:9], (77, "", "", 2, 2, 0)]
        for i in range(height + 2)
        if not 100 < i < 112
    ]
    return _add_duplicates(data, rng)


def _generate_boards(rng):
    def generate_cells(side):
        return rng.choices([0, 1, 255, None], [12, 8, 1, 1], k=(side + 2) ** 2)

    boards = [(side, generate_cells(side)) for side in (1, 2, 8, 8, 8, 12, 16, 32, 64)]
    boards += [
        (8, [0] * 100),
        (8, generate_cells(8)[1:]),
        (8, None),
        (None, generate_cells(8)),
        (0, generate_cells(0)),
    ]
    boards += [(-4, generate_cells(0)), (INT_MAX, [1])]
    return [(board_id, *board) for board_id, board in enumerate(boards)]


def _generate_zones(rng):
    def generate_bounds(size):
        return sorted(rng.choices(range(-3, size + 4), k=2))

    zones = [
        (grid_id, *generate_bounds(height), *generate_bounds(width))
        for grid_id, _, _, height, width, _ in GRIDS * 6
    ]
    zones += [
        (grid_id, -LONG_MAX - 1, LONG_MAX, 1, INT_MAX) for grid_id in (1, 2, 2, 8, 77)
    ]
    zones += [(3, None, 5, 1, 5), (3, 1, 5, 1, None), (3, 5, 1, 5, 1)]
    return [(zone_id, *zone) for zone_id, zone in enumerate(zones)]


def _generate_logs(rng):
    def generate_reply():
        engine = rng.choice(["MPI", "SPARK"])
        sides = [8, 16, 32][: rng.randint(1, 3)]
        durations = [side * rng.randint(1, 9) / 100 for side in sides]
        return "\n".join(
            RECORD_TEMPLATE.format(engine, *timing, timing[1] + 1)
            for timing in zip(sides, durations)
        )

    events = [("request", text) for text in REQUESTS * 4]
    events += [
        ("reply", text)
        for text in EDGE_CASE_REPLIES + [generate_reply() for _ in range(40)]
    ]
    events += [("error", "não"), ("connect", "client"), ("Request", "mpi,3,5")] * 10
    logs = [
        (
            f"log-{rng.getrandbits(40)}",
            *event,
            rng.choice(["a", "b", None]),
            rng.randrange(8),
            START_TIME
            + timedelta(
                seconds=1560 + 40 * rng.randrange(14), microseconds=k % 3 * 700
            ),
        )
        for k, event in enumerate(events)
    ]
    return _add_duplicates(logs, rng)


def generate_edge_case_tables():
    """Generate multi-tile and degenerate grids, extreme values, nulls, duplicates, ties and late rows."""
    rng = random.Random(7)
    labeled_positions = _generate_positions(0.3, 300) + _generate_positions(0.1, 400)
    return {
        "grids": GRIDS,
        "grid_rules": RULES,
        "cell_readings": _generate_readings(rng),
        "stored_cells": [
            (grid_id, i, j, 850 if grid_id > 2**40 else _generate_value(rng))
            for grid_id, i, j in _generate_positions(0.5, 500, without=10)
        ],
        "cell_changes": _generate_changes(rng),
        "raster_rows": _generate_raster_rows(rng),
        "dense_boards": _generate_boards(rng),
        "grid_zones": _generate_zones(rng),
        "cell_labels": [
            (label_id, *position, rng.choice([True, True, False, False, None]))
            for label_id, position in enumerate(labeled_positions, -20)
        ],
        "gateway_logs": _generate_logs(rng),
        "events": [
            (
                event_id,
                rng.choice(
                    [None, *[datetime(2023, 12, 30) + timedelta(hours=event_id)] * 20]
                ),
                rng.choice([None, *range(-2, 12)]),
                rng.choice(["view", "view", "View", None, None]),
                1.0,
                "{}",
            )
            for event_id in range(850)
        ],
    }
