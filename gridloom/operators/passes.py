"""Multi-pass iteration over block tables.

A pass propagates information by one position, so a tile with a halo of k positions can run k passes
locally. Passes are therefore batched into *stages* of up to `leg_passes`, with one shuffle per stage
rather than per pass. A tile that holds its whole grid needs no halo and runs all its passes in the
first stage.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.arguments import validate_int
from gridloom.functions.bits import BLOCK_SIDE
from gridloom.operators.blocks import BLOCK_COLUMNS, grid_columns, join_per_grid
from gridloom.operators.joins import hint_broadcast_or_merge, null_safe_join, union_all
from gridloom.operators.neighbors import filter_once
from gridloom.operators.stacks import shift_planes, pack_bit_planes
from gridloom.operators.tiles import TILE_KEYS, replicate_to_tiles
from gridloom.operators.windows import Columns, WindowStack, map_block_windows
from gridloom.rules import NEIGHBOR_COUNTS, Rule
from gridloom.sources.scratch import materialize, materialize_and_check, store

# Blocks stay bit-packed during the passes, so these tiles can be large: 128 KiB of bits each.
PACKED_TILE_SIDE = 1024
PASSES_PER_STAGE = 128
BLOCK_RESULT_SCHEMA = "block_i BIGINT, block_j BIGINT"

# Applies one pass to a subset of a stack's windows, given their planes and their stack indices.
StepFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _full_adder(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add three bit planes and return the sum and carry planes."""
    partial_sum = a ^ b
    return partial_sum ^ c, a & b | partial_sum & c


def apply_rule_pass(planes: np.ndarray, rule_masks: ArrayLike) -> np.ndarray:
    """Apply one pass to a stack of planes, using a single `Rule.mask` or one per tile."""
    row_sum_bits = _full_adder(
        shift_planes(planes, 0, -1), planes, shift_planes(planes, 0, 1)
    )
    (ones, two_a), (two_b, four_a) = (
        _full_adder(shift_planes(bit, -1, 0), bit, shift_planes(bit, 1, 0))
        for bit in row_sum_bits
    )
    four_b = two_a & two_b
    count_bits = [
        (~bit, bit) for bit in (ones, two_a ^ two_b, four_a ^ four_b, four_a & four_b)
    ]

    masks = np.asarray(rule_masks, np.uint64).reshape(-1, 1, 1)
    combined_mask = int(np.bitwise_or.reduce(masks, axis=None))
    next_planes = np.zeros_like(planes)
    for case in (
        case for case in range(2 * len(NEIGHBOR_COUNTS)) if combined_mask >> case & 1
    ):
        occupied, n = divmod(case, len(NEIGHBOR_COUNTS))
        matches = (planes if occupied else ~planes) & -(masks >> case & 1)
        # The count includes the center as well as its neighbors.
        for bit_index, bit in enumerate(count_bits):
            matches &= bit[(n + occupied) >> bit_index & 1]
        next_planes |= matches
    return next_planes


def _run_window_passes(
    windows: WindowStack, step: StepFunction, passes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run each window's passes and return its final planes and the last pass that changed its tile."""
    final_planes = windows.planes()
    last_change = np.zeros(len(passes), np.int64)
    active = np.flatnonzero(passes > 0)
    passes_done = 0
    planes = final_planes[active]
    inside = pack_bit_planes(windows.inside)[active]
    owned = pack_bit_planes(windows.own)[active]
    while len(active):
        previous = planes
        planes = step(planes, active) & inside
        changed = previous ^ planes
        passes_done = passes_done + 1
        last_change[active[(changed & owned).any(axis=(1, 2))]] = passes_done
        still_active = changed.any(axis=(1, 2)) & (passes[active] > passes_done)
        if not still_active.all():
            final_planes[active[~still_active]] = planes[~still_active]
            active = active[still_active]
            planes = planes[still_active]
            inside = inside[still_active]
            owned = owned[still_active]
    return final_planes, last_change


def _extract_interior_blocks(
    windows: WindowStack, planes: np.ndarray, output_mask: np.ndarray
) -> Columns:
    """Return the window index, coordinates and planes of the non-halo blocks in `output_mask`."""
    window, row, column = indices = np.nonzero(
        output_mask & windows.own[:, ::BLOCK_SIDE, ::BLOCK_SIDE]
    )
    block_i = windows.top[window] // BLOCK_SIDE + row
    block_j = windows.left[window] // BLOCK_SIDE + column
    return window, block_i, block_j, planes[indices].view(np.int64)


def _first_block_mask(windows: WindowStack) -> np.ndarray:
    """Return a mask over a stack of planes that selects each tile's top-left block."""
    n_windows, height, width = windows.shape
    mask = np.zeros((n_windows, height // BLOCK_SIDE, width // BLOCK_SIDE), bool)
    row = (windows.first_i - windows.top) // BLOCK_SIDE
    column = (windows.first_j - windows.left) // BLOCK_SIDE
    mask[np.arange(n_windows), row, column] = True
    return mask


def _choose_tile_side(passes: int) -> int:
    """Choose a tile side just large enough to keep halo overhead low, since empty space also costs time."""
    return min(PACKED_TILE_SIDE, 32 * max(passes, BLOCK_SIDE))


def _fits_one_tile_expr(tile_side: int) -> str:
    return f"(greatest(height, width) <= {tile_side})"


def _run_stage(blocks: DataFrame, tile_side: int, leg_passes: int) -> DataFrame:
    """Run as many of each grid's `passes` as one shuffle allows, and decrement that column.

    A block is flagged `moving` if the stage's last pass changed its tile and more passes remain.
    Such a tile emits a block even if it ends up empty.
    """

    def kernel(windows: WindowStack) -> Columns:
        masks = windows.column("rule_mask")
        stage_passes = windows.column("now")
        planes, last_change = _run_window_passes(
            windows,
            lambda planes, active: apply_rule_pass(planes, masks[active]),
            stage_passes,
        )
        is_changing = (last_change == stage_passes) & (
            windows.column("passes") > stage_passes
        )
        output_mask = (planes != 0) | (
            _first_block_mask(windows) & is_changing[:, None, None]
        )
        window, *block_columns = _extract_interior_blocks(windows, planes, output_mask)
        return window, *block_columns, is_changing[window]

    stage_passes_expr = f"if({_fits_one_tile_expr(tile_side)}, passes, least(passes, {leg_passes})) AS now"
    result_schema = f"{BLOCK_RESULT_SCHEMA}, bits BIGINT, moving BOOLEAN"
    updated = map_block_windows(
        blocks.selectExpr("*", stage_passes_expr),
        kernel,
        result_schema,
        tile_side,
        leg_passes,
    )
    return updated.withColumn("passes", F.expr("passes - now")).drop("now")


def filter_per_grid(
    blocks: DataFrame, tile_side: int | None = None, leg_passes: int = PASSES_PER_STAGE
) -> DataFrame:
    """Filter each grid with the rule and pass count in its `rule_mask` and `passes` columns.

    A grid stops early once a pass leaves it unchanged.
    """
    validate_int("leg_passes", leg_passes, 1)
    tile_side = tile_side or _choose_tile_side(leg_passes)
    keys = grid_columns(blocks)
    finished, pending = [], blocks
    while True:
        stage, has_pending = materialize_and_check(
            _run_stage(pending, tile_side, leg_passes), "leg", "moving"
        )
        if not has_pending:
            return union_all([*finished, stage]).drop("rule_mask", "passes", "moving")
        grid_status = stage.groupBy(*keys).agg(F.expr("bool_or(moving) AS moving"))
        stage = join_per_grid(
            stage.filter("bits != 0").drop("moving"), grid_status, keys
        )
        finished.append(stage.filter("NOT moving"))
        pending = stage.filter("moving").drop("moving")


def filter_passes(
    blocks: DataFrame,
    rule: Rule,
    passes: int,
    tile_side: int | None = None,
    leg_passes: int = PASSES_PER_STAGE,
) -> DataFrame:
    """Return the block table after `passes` passes of `rule`. Lazy if they fit in one stage."""
    validate_int("passes", passes)
    if passes <= 1:
        return filter_once(blocks, rule) if passes else blocks
    tile_side = tile_side or _choose_tile_side(passes)
    blocks_with_rule = blocks.selectExpr(
        "*", f"{rule.mask} AS rule_mask", f"{passes} AS passes"
    )
    if passes > leg_passes:
        return filter_per_grid(blocks_with_rule, tile_side, leg_passes)
    return _run_stage(blocks_with_rule, tile_side, passes).drop(
        "rule_mask", "passes", "moving"
    )


def compute_pass_history(blocks: DataFrame, rule: Rule, passes: int) -> DataFrame:
    """Run one stage and record every state: `history[k]` is a block's plane after k passes."""
    validate_int("passes", passes, 0, PASSES_PER_STAGE)

    def kernel(windows: WindowStack) -> Columns:
        states = [windows.planes()]
        inside = pack_bit_planes(windows.inside)
        for _ in range(passes):
            states.append(apply_rule_pass(states[-1], rule.mask) & inside)
        stacked = np.stack(states, axis=-1)
        *block_columns, history = _extract_interior_blocks(
            windows, stacked, stacked.any(axis=-1)
        )
        return *block_columns, pa.FixedSizeListArray.from_arrays(
            history.ravel(), passes + 1
        )

    result_schema = f"{BLOCK_RESULT_SCHEMA}, history ARRAY<BIGINT>"
    return map_block_windows(
        blocks, kernel, result_schema, _choose_tile_side(passes), passes
    )


def _get_nearby_tiles(
    tiles: DataFrame, keys: Sequence[str], tile_side: int, distance: int
) -> DataFrame:
    """Return the tiles with a position within `distance` of any of `tiles`, without deduplicating."""
    origins = tiles.selectExpr(
        *keys, f"tile_i * {tile_side} AS above", f"tile_j * {tile_side} AS before"
    )
    spans = ((f"{edge} + 1", f"{edge} + {tile_side}") for edge in ("above", "before"))
    return replicate_to_tiles(origins, tile_side, distance, *spans).select(
        *keys, *TILE_KEYS
    )


def _get_latest_blocks(stage_outputs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each tile's blocks from the latest stage that wrote it."""
    latest_stage = F.max("leg").over(Window.partitionBy(*keys, *TILE_KEYS))
    return (
        stage_outputs.withColumn("newest", latest_stage)
        .filter("leg = newest")
        .drop("newest")
    )


def _get_next_stage_inputs(
    stage_outputs: DataFrame,
    changing_blocks: DataFrame,
    keys: Sequence[str],
    tile_side: int,
    halo: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the blocks that the next stage reads and the tiles that it can change."""
    active_tiles = _get_nearby_tiles(
        changing_blocks.select(*keys, *TILE_KEYS).distinct(), keys, tile_side, halo
    ).distinct()
    active_and_nearby = [
        active_tiles.selectExpr("*", "true AS active"),
        _get_nearby_tiles(active_tiles, keys, tile_side, halo),
    ]
    required_tiles = (
        union_all(active_and_nearby)
        .groupBy(*keys, *TILE_KEYS)
        .agg(F.expr("bool_or(active) AS active"))
    )
    required_tiles = hint_broadcast_or_merge(
        materialize(required_tiles, "active-tiles")
    )
    blocks = _get_latest_blocks(
        null_safe_join(stage_outputs, required_tiles, keys, TILE_KEYS), keys
    ).select(*keys, *BLOCK_COLUMNS, "bits")
    return blocks, required_tiles.filter("active").drop("active")


def iterate_until_stable(
    blocks: DataFrame, step: StepFunction, reach: int, tile_side: int, leg_passes: int
) -> DataFrame:
    """Repeat `step`, a pass with neighborhood radius `reach`, until it reaches a fixed point.

    Adds `n_passes`, the number of passes that changed the grid. After the first stage, only the
    tiles that are still changing and those around them are shuffled, recomputed and written.
    """
    validate_int("leg_passes", leg_passes, 1)
    keys = grid_columns(blocks)
    halo = reach * leg_passes

    def kernel(windows: WindowStack) -> Columns:
        fits_one_tile = (
            np.maximum(windows.column("height"), windows.column("width")) <= tile_side
        )
        planes, last_change = _run_window_passes(
            windows, step, np.where(fits_one_tile, np.inf, leg_passes)
        )
        # An empty tile still emits a block, to report its last change and supersede its earlier output.
        window, *block_columns = _extract_interior_blocks(
            windows, planes, (planes != 0) | _first_block_mask(windows)
        )
        return window, *block_columns, last_change[window]

    result_schema = f"{BLOCK_RESULT_SCHEMA}, bits BIGINT, last_change INT"
    tile_key_exprs = [
        f"{block} div {tile_side // BLOCK_SIDE} AS {name}"
        for block, name in zip(BLOCK_COLUMNS, TILE_KEYS)
    ]
    is_changing = F.expr(
        f"last_change = {leg_passes} AND NOT {_fits_one_tile_expr(tile_side)}"
    )
    stage_paths, active_tiles = [], None
    while True:
        updated = map_block_windows(
            blocks, kernel, result_schema, tile_side, halo, only=active_tiles
        )
        updated = updated.selectExpr("*", *tile_key_exprs, f"{len(stage_paths)} AS leg")
        stage = store(updated, "leg", moving=F.count_if(is_changing))
        stage_paths.append(stage.folder)
        stage_outputs = blocks.sparkSession.read.schema(updated.schema).parquet(
            *stage_paths
        )
        if not stage.measures["moving"]:
            break
        blocks, active_tiles = _get_next_stage_inputs(
            stage_outputs, stage.rows.filter(is_changing), keys, tile_side, halo
        )

    n_passes_expr = (
        f"max(if(last_change > 0, leg * {leg_passes} + last_change, 0)) AS n_passes"
    )
    final_blocks = (
        _get_latest_blocks(stage_outputs, keys)
        if len(stage_paths) > 1
        else stage_outputs
    ).filter("bits != 0")
    with_pass_counts = join_per_grid(
        final_blocks, stage_outputs.groupBy(*keys).agg(F.expr(n_passes_expr)), keys
    )
    return with_pass_counts.select(*keys, *BLOCK_COLUMNS, "bits", "n_passes")


def filter_until_stable(
    blocks: DataFrame,
    rule: Rule,
    tile_side: int = PACKED_TILE_SIDE,
    leg_passes: int = PASSES_PER_STAGE,
) -> DataFrame:
    """Apply `rule` until it reaches a fixed point, and return the block table with each grid's `n_passes`."""
    if not rule.settles:
        raise ValueError(
            f"{rule} may oscillate for ever; give it a fixed number of passes"
        )
    return iterate_until_stable(
        blocks,
        lambda planes, _: apply_rule_pass(planes, rule.mask),
        1,
        tile_side,
        leg_passes,
    )
