"""Connected-component labeling per tile, followed by a merge across tiles.

Each tile labels its local components, called *pieces*. It also reads the first row and column of
the following tiles, so a piece that crosses a tile boundary shares *seam* cells with the adjacent
piece. Only seam cells take part in the global merge; a piece without any is a complete region.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions.bits import BLOCK_SIDE
from gridloom.operators.graphs import ROOT, connected_components, label_components
from gridloom.operators.joins import null_safe_join
from gridloom.operators.stacks import build_grouped_list_array, shift
from gridloom.operators.windows import Columns, WindowStack
from gridloom.sources.scratch import materialize_and_check

# A region (or a piece, before merging) is identified by the coordinates of its smallest cell.
REGION_KEY = ("region_i", "region_j")
PIECE_SCHEMA = """
    region_i BIGINT, region_j BIGINT, region_size BIGINT, is_marked BOOLEAN, is_whole BOOLEAN,
    seam ARRAY<STRUCT<i: BIGINT, j: BIGINT>>,
    blocks ARRAY<STRUCT<block_i: BIGINT, block_j: BIGINT, bits: BIGINT>>
"""


def _label_pieces(cells: np.ndarray, corners: bool) -> tuple[np.ndarray, np.ndarray]:
    """Label the pieces of a stack. Return each cell's piece ID and each piece's first cell."""
    run_starts = cells & ~shift(cells, 0, -1)
    run_ids = np.cumsum(run_starts, dtype=np.int32) - 1
    width = cells.shape[2]
    below = shift(cells, 1, 0)
    # One edge per pair of adjacent horizontal runs, keyed by the flat index offset between its ends.
    edge_masks = {width: cells & below & (run_starts | shift(run_starts, 1, 0))}
    for dj in (-1, 1) if corners else ():
        edge_masks[width + dj] = (
            cells & shift(cells, 1, dj) & ~below & ~shift(cells, 0, dj)
        )
    edges = [
        np.flatnonzero(mask) + [[0], [offset]] for offset, mask in edge_masks.items()
    ]
    first_cells = np.flatnonzero(run_starts)
    roots = label_components(
        len(first_cells), *run_ids[np.hstack(edges)].astype(np.int64)
    )
    first_runs, piece_id_by_run = np.unique(roots, return_inverse=True)
    # Positions before the first run have run ID -1, which needs an entry even if there are no runs.
    return np.append(piece_id_by_run, -1)[run_ids], first_cells[first_runs]


def _find_seam_cells(windows: WindowStack, cells: np.ndarray) -> np.ndarray:
    """Return the flat indices of cells on shared tile boundaries.

    Adjacent tiles see the same runs along a boundary, so one cell per run is enough.
    """
    top, left = windows.first_i, windows.first_j
    bottom = top + windows.side
    right = left + windows.side
    # The first row and column of a grid are not shared with another tile.
    seam_rows = windows.box(np.maximum(top, 2), top, left, right)
    seam_rows |= windows.box(bottom, bottom, left, right)
    seam_cols = windows.box(top, bottom, np.maximum(left, 2), left)
    seam_cols |= windows.box(top, bottom, right, right)
    return np.flatnonzero(
        cells & (seam_rows & ~shift(cells, 0, -1) | seam_cols & ~shift(cells, -1, 0))
    )


def _pack_piece_blocks(
    windows: WindowStack, indices: np.ndarray, piece_ids: np.ndarray, n_pieces: int
) -> pa.ListArray:
    """Return a list of bit-packed blocks per piece, given flat cell indices and their piece IDs."""
    _, i, j = windows.position(indices)
    (block_i, row), (block_j, column) = divmod(i - 1, BLOCK_SIDE), divmod(
        j - 1, BLOCK_SIDE
    )
    block_origins = indices - row * windows.shape[2] - column
    _, first, group_ids = np.unique(
        block_origins * n_pieces + piece_ids, return_index=True, return_inverse=True
    )
    planes = np.zeros(len(first), np.int64)
    np.add.at(planes, group_ids, 1 << (BLOCK_SIDE * row + column))
    fields = {"block_i": block_i[first], "block_j": block_j[first], "bits": planes}
    return build_grouped_list_array(piece_ids[first], n_pieces, **fields)


def find_pieces(
    windows: WindowStack,
    cells: np.ndarray,
    corners: bool,
    marked: np.ndarray | bool = False,
    keep_marked: bool = True,
) -> Columns:
    """Find the pieces in a cell mask and return them as kernel output matching `PIECE_SCHEMA`.

    Uses 8-connectivity if `corners` is true, otherwise 4-connectivity. `is_marked` is true for a
    piece that contains a marked cell. If `keep_marked` is false, such pieces list only their seam
    cells and have no blocks.
    """
    top, left = windows.first_i, windows.first_j
    cells = cells & windows.box(top, top + windows.side, left, left + windows.side)
    piece_ids, first_cells = _label_pieces(cells, corners)
    n_pieces = len(first_cells)
    is_marked = (
        np.bincount(piece_ids[np.flatnonzero(cells & marked)], minlength=n_pieces) > 0
    )
    seam_cells = _find_seam_cells(windows, cells)
    owned_cells = np.flatnonzero(cells & windows.own)
    if not keep_marked:
        owned_cells = owned_cells[~is_marked[piece_ids[owned_cells]]]
    _, seam_i, seam_j = windows.position(seam_cells)
    return (
        *windows.position(first_cells),
        np.bincount(piece_ids[owned_cells], minlength=n_pieces),
        is_marked,
        np.bincount(piece_ids[seam_cells], minlength=n_pieces) == 0,
        build_grouped_list_array(piece_ids[seam_cells], n_pieces, i=seam_i, j=seam_j),
        _pack_piece_blocks(windows, owned_cells, piece_ids[owned_cells], n_pieces),
    )


def merge_pieces(pieces: DataFrame, by: Sequence[str]) -> DataFrame:
    """Assign each piece the key, size and `is_marked` flag of the region it belongs to."""
    pieces, needs_merge = materialize_and_check(pieces, "pieces", "NOT is_whole")
    if not needs_merge:
        return pieces
    seam_pieces = pieces.filter("NOT is_whole")
    edges = seam_pieces.selectExpr(
        *by, "inline(seam)", "region_i AS root_i", "region_j AS root_j"
    )
    roots = connected_components(edges, by).toDF(*by, *REGION_KEY, *ROOT)
    totals = (
        null_safe_join(seam_pieces, roots, by, REGION_KEY)
        .groupBy(*by, *ROOT)
        .agg(
            F.expr("sum(region_size) AS region_size"),
            F.expr("bool_or(is_marked) AS is_marked"),
        )
    )
    # Keep the block arrays out of the join on the root, where a large region is a hot key.
    region_attrs = null_safe_join(roots, totals, by, ROOT)
    merged = null_safe_join(
        seam_pieces.drop("region_size", "is_marked"), region_attrs, by, REGION_KEY
    ).drop(*REGION_KEY)
    return pieces.filter("is_whole").unionByName(
        merged.withColumnsRenamed(dict(zip(ROOT, REGION_KEY)))
    )
