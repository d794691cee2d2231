"""Episodes: connected components of readings that are adjacent in space and time.

Time is bucketed into steps as long as the tolerance. A cell's readings within one step are all
linked, so any number of them can be compared as a single *interval* (`spell`). Readings are
partitioned into space-time boxes and grouped there into *local components* (`piece_id`). Only
intervals on a box boundary (`on_seam`), which may have a neighbor in another task, are shuffled
again to merge the local components. A skewed box is split across several tasks, so all of its
readings are treated as boundary readings.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.arguments import validate_int
from gridloom.functions.coordinates import (
    CELL_KEY,
    EXTENT_COLUMNS,
    GRID_KEY,
    floor_div,
    tile_index,
)
from gridloom.functions.times import to_microseconds
from gridloom.operators.blocks import BLOCK_COLUMNS, with_block_coordinates
from gridloom.operators.graphs import connected_components, label_components
from gridloom.operators.groups import members, factorize_rows
from gridloom.operators.joins import hint_broadcast_or_merge
from gridloom.operators.parts import repartition_into_parts
from gridloom.operators.pyramid import BOUNDING_BOX_AGGS
from gridloom.operators.stacks import integers
from gridloom.operators.tiles import replicate_to_tiles, per_tile
from gridloom.sources.scratch import materialize

BOX_SIDE, BOX_STEPS = 64, 32
SPELL = [*CELL_KEY, "step"]
# Half of the 26 (step, row, column) offsets, so that each pair of intervals is compared only once.
ONWARD = [offset for offset in product((-1, 0, 1), repeat=3) if offset > (0, 0, 0)]


def _min_per_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum value for each group id."""
    minimums = np.full(group_ids.max() + 1, values.max())
    np.minimum.at(minimums, group_ids, values)
    return minimums


def _label_connected_intervals(
    box_id: np.ndarray, intervals: list[np.ndarray], side: int, tolerance: int
) -> np.ndarray:
    """Label each interval with the minimum id of its connected component within its box."""
    min_id, i, j, step, start_time, end_time = intervals
    shape = (box_id.max() + 1, BOX_STEPS + 2, side + 3, side + 3)

    def flat_indices(dstep: int, di: int, dj: int) -> np.ndarray:
        coordinates = box_id, step + dstep, i + di, j + dj
        return np.ravel_multi_index(
            [coord % size for coord, size in zip(coordinates, shape)], shape
        )

    position_index = pd.Index(flat_indices(0, 0, 0))
    links = []
    for offset in ONWARD:
        neighbor_idx = position_index.get_indexer(flat_indices(*offset))
        linked_idx = np.flatnonzero(
            (neighbor_idx >= 0) & (start_time[neighbor_idx] - end_time <= tolerance)
        )
        links.append([linked_idx, neighbor_idx[linked_idx]])
    root = label_components(len(box_id), *np.hstack(links))
    return _min_per_group(root, min_id)[root]


def _rebatch_by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `part_id` so that no part spans two batches."""
    buffered = []
    for batch in batches:
        part_id = integers(batch["part_id"])
        if last_part_start := int(np.searchsorted(part_id, part_id[-1])):
            yield pa.concat_batches([*buffered, batch[:last_part_start]])
            buffered = []
        buffered.append(batch[last_part_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _label_parts(batch: pa.RecordBatch, side: int, tolerance: int) -> pa.RecordBatch:
    """Label a batch of complete parts. This is the kernel of `_label_local_components`."""
    column_names = "reading_id", "i", "j", *EXTENT_COLUMNS, "microsecond"
    reading_id, i, j, height, width, micros = (
        integers(batch[name]) for name in column_names
    )
    grid_code = integers(batch["grid_id"].dictionary_encode().indices)
    step = micros // tolerance
    box_id, _ = factorize_rows(
        grid_code, (i - 1) // side, (j - 1) // side, step // BOX_STEPS
    )
    interval_id, first_row = factorize_rows(box_id, step, i, j)
    start_time = _min_per_group(interval_id, micros)
    end_time = -_min_per_group(interval_id, -micros)
    intervals = [
        _min_per_group(interval_id, reading_id),
        i[first_row],
        j[first_row],
        step[first_row],
        start_time,
        end_time,
    ]
    piece_id = _label_connected_intervals(
        box_id[first_row], intervals, side, tolerance
    )[interval_id]

    on_seam = batch["is_split"].to_numpy(zero_copy_only=False)
    on_seam = on_seam | ((step - 1) // BOX_STEPS != (step + 1) // BOX_STEPS)
    for coord, size in ((i, height), (j, width)):
        on_seam |= ((coord - 1) % side == 0) & (coord > 1) | (coord % side == 0) & (
            coord < size
        )
    reaches_seam = np.isin(piece_id, piece_id[on_seam])
    readings = batch.drop_columns(["part_id", "is_split", "microsecond"])
    return pa.record_batch(
        [*readings.columns, piece_id, on_seam, reaches_seam],
        [*readings.column_names, "piece_id", "on_seam", "reaches_seam"],
    )


def _label_local_components(
    readings: DataFrame, side: int, tolerance: int
) -> DataFrame:
    """Add `piece_id`, the minimum `reading_id` that each reading is connected to within its box.

    `on_seam` flags readings on a box boundary, and `reaches_seam` flags those whose local component
    touches one.
    """

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _label_parts(batch, side, tolerance) for batch in _rebatch_by_part(batches)
        )

    micros = to_microseconds("observed_at")
    box_keys = [
        *GRID_KEY,
        tile_index("i", side),
        tile_index("j", side),
        floor_div(micros, str(tolerance * BOX_STEPS)),
    ]
    output_template = readings.selectExpr(
        "*", "0L AS piece_id", "true AS on_seam", "true AS reaches_seam"
    )
    return (
        repartition_into_parts(readings, box_keys, "reading_id")
        .sortWithinPartitions("part_id")
        .selectExpr("*", f"{micros} AS microsecond")
        .mapInArrow(label_batches, output_template.schema.toNullable())
    )


def _find_seam_links(
    boundary_readings: DataFrame, side: int, tolerance: int
) -> DataFrame:
    """Return (`piece_id`, `linked_id`) pairs that connect local components across box boundaries."""

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            box_id, (id_lists, *fields) = members(batch, "spells")
            interval_id = integers(id_lists.value_parent_indices())
            piece_id = integers(id_lists.flatten())
            intervals = [_min_per_group(interval_id, piece_id), *map(integers, fields)]
            linked_id = _label_connected_intervals(box_id, intervals, side, tolerance)[
                interval_id
            ]
            _, unique_idx = factorize_rows(piece_id, linked_id)
            unique_idx = unique_idx[piece_id[unique_idx] != linked_id[unique_idx]]
            yield pa.record_batch(
                {"piece_id": piece_id[unique_idx], "linked_id": linked_id[unique_idx]}
            )

    micros = to_microseconds("observed_at")
    bucketed = boundary_readings.selectExpr(
        "*", f"{floor_div(micros, str(tolerance))} AS step"
    )
    intervals = bucketed.groupBy(*SPELL, *EXTENT_COLUMNS).agg(
        F.expr(
            f"struct(collect_set(piece_id), i, j, step, min({micros}), max({micros})) AS spell"
        )
    )
    first_period, last_period = (
        floor_div(step, str(BOX_STEPS)) for step in ("(step - 1)", "step")
    )
    explode_periods = f"explode(sequence({first_period}, {last_period})) AS period"
    replicated = replicate_to_tiles(intervals, side, reach=1).selectExpr(
        "*", explode_periods
    )
    boxes = per_tile(replicated, [*GRID_KEY, "period"], "collect_list(spell) AS spells")
    return boxes.select("spells").mapInArrow(
        find_links, "piece_id BIGINT, linked_id BIGINT"
    )


def label_episodes(
    readings: DataFrame, tolerance_seconds: int, side: int = BOX_SIDE
) -> DataFrame:
    """Add `episode_id`, the minimum `reading_id` in the episode, to each timestamped reading.

    Two readings are linked if their cells are equal or adjacent and their timestamps differ by at
    most the tolerance. Readings must include their extent columns and lie within that extent.
    """
    validate_int("tolerance_seconds", tolerance_seconds, 1)
    validate_int("the tile side", side, 1)
    tolerance = tolerance_seconds * 10**6
    valid_readings = readings.dropna(subset=[*CELL_KEY, "observed_at"])
    local_components = materialize(
        _label_local_components(valid_readings, side, tolerance), "pieces"
    )

    links = _find_seam_links(
        local_components.where("on_seam"), side, tolerance
    ).selectExpr("piece_id AS i", "0 AS j", "linked_id AS root_i", "0 AS root_j")
    roots = connected_components(links.distinct(), ()).where("i != root_i")
    root_mapping = materialize(roots.selectExpr("i AS piece_id", "root_i"), "renames")
    interior = local_components.where("NOT reaches_seam").withColumnRenamed(
        "piece_id", "episode_id"
    )
    merged = (
        local_components.where("reaches_seam")
        .join(hint_broadcast_or_merge(root_mapping), "piece_id", "left")
        .selectExpr("*", "nvl(root_i, piece_id) AS episode_id")
    )
    columns = [*readings.columns, "episode_id"]
    return interior.select(columns).union(merged.select(columns))


def summarize_episodes(labeled_readings: DataFrame) -> DataFrame:
    """Aggregate `label_episodes` output per episode: time range, counts, total and bounding box.

    Distinct cells are counted with per-block bitmasks, so one shuffled row covers up to 64 cells.
    """
    block_aggs = [
        "min(observed_at) AS started_at",
        "max(observed_at) AS ended_at",
        "count(*) AS n_readings",
        "bit_or(shiftleft(1L, bit)) AS bits",
        "sum(v) AS total_v",
        *BOUNDING_BOX_AGGS,
    ]
    episode_aggs = [
        "min(started_at) AS started_at",
        "max(ended_at) AS ended_at",
        "sum(n_readings) AS n_readings",
        "sum(bit_count(bits)) AS n_cells",
        "nvl(sum(total_v), 0) AS total_v",
        *(
            f"{agg}({agg}_{axis}) AS {agg}_{axis}"
            for axis in "ij"
            for agg in ("min", "max")
        ),
    ]
    block_readings = with_block_coordinates(
        labeled_readings.select("episode_id", *CELL_KEY, "observed_at", "v")
    )
    blocks = block_readings.groupBy("episode_id", *GRID_KEY, *BLOCK_COLUMNS).agg(
        *map(F.expr, block_aggs)
    )
    return blocks.groupBy("episode_id", *GRID_KEY).agg(*map(F.expr, episode_aggs))
