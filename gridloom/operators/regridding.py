"""Conservative (sum-preserving) regridding of rasters under an affine transform.

Each source pixel maps to a parallelogram, and its value is distributed over the target positions by
overlap area. Each target tile collects the source strips that map into it, so pixels are shuffled
once, inside arrays, and each result is computed locally within its tile.
"""

from collections.abc import Sequence
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.affine import AffineMap
from gridloom.arguments import validate_int
from gridloom.functions.coordinates import GRID_KEY
from gridloom.operators.groups import explode_indices, map_groups, members
from gridloom.operators.rasters import deduplicate_rows
from gridloom.operators.stacks import integers
from gridloom.operators.strips import build_row_strips
from gridloom.operators.tiles import TILE_KEYS, TILE_SIDE, per_tile
from gridloom.operators.windows import Columns

PAIRS_PER_TILE = 1 << 18
MAX_LOOKUP_TABLE_SIZE = 1 << 16


def _linear_combination(
    coefficients: Sequence[int], *terms: np.ndarray | int
) -> np.ndarray:
    """Compute a sum of products that is exact if it fits in 64 bits, even if the products overflow."""
    wrapped = np.array(
        [coefficient % (1 << 64) for coefficient in coefficients], np.uint64
    ).view(np.int64)
    return sum(coefficient * term for coefficient, term in zip(wrapped[:, None], terms))


class Footprint:
    """The parallelogram a source pixel maps to, in fixed point with `unit` steps per target position.

    It is spanned by the vectors `down` and `across` from the pixel's transformed top-left corner.
    Its bounding box extends from `low` to `high` on each axis.
    """

    def __init__(self, mapping: AffineMap) -> None:
        self.unit, numerators = mapping.lattice()
        self.axes = numerators[:3], numerators[3:]
        self.down, self.across, _ = zip(*self.axes)
        self.low = [min(a, 0) + min(b, 0) for a, b, _ in self.axes]
        self.high = [max(a, 0) + max(b, 0) for a, b, _ in self.axes]
        self.cross = self.down[0] * self.across[1] - self.down[1] * self.across[0]
        self.area = abs(self.cross) / self.unit**2
        sizes = [high - low + self.unit for low, high in zip(self.low, self.high)]
        self.n_nearby = sizes[0] * sizes[1] / self.unit**2
        self._table = None
        if sizes[0] * sizes[1] <= MAX_LOOKUP_TABLE_SIZE:
            top, left = np.array(self.high)[:, None] - np.indices(sizes).reshape(2, -1)
            self._table = self.overlaps(top, left).reshape(sizes)

    def overlaps(self, top: np.ndarray, left: np.ndarray) -> np.ndarray:
        """Return the overlap area with the target positions at the given offsets.

        Every position must intersect the bounding box. The area is 0 if and only if the shapes are
        disjoint or merely touch, which floating-point areas alone cannot determine.
        """
        if self._table is not None:
            return self._table[self.high[0] - top, self.high[1] - left]
        return np.maximum(self._areas(top, left), 1e-300) * self._cuts_into(top, left)

    def _cuts_into(self, top: np.ndarray, left: np.ndarray) -> np.ndarray:
        """Separating axis test: true if no side of the parallelogram separates it from the position."""
        intersects = np.ones(len(top), bool)
        for a, b in [(self.across[1], -self.across[0]), (-self.down[1], self.down[0])]:
            for y, x, cross in [(a, b, self.cross), (-a, -b, -self.cross)]:
                margin = self.unit * (max(y, 0) + max(x, 0)) - min(cross, 0)
                approx = float(y) * top + float(x) * left + float(margin)
                exact = _linear_combination([y, x, margin], top, left, 1)
                intersects &= np.where(np.abs(approx) < 2.0**60, exact > 0, approx > 0)
        return intersects

    def _areas(self, top: np.ndarray, left: np.ndarray) -> np.ndarray:
        """Integrate x dy around the parallelogram, with x and y clamped to the target position."""
        y_bounds, (west, east) = (
            [(offset + n) / self.unit for n in (0, self.unit)] for offset in (top, left)
        )
        down, across = np.array([self.down, self.across]) / self.unit
        area, y, x = 0.0, 0.0, 0.0
        for dy, dx in (down, across, -down, -across):
            if dy:
                y_start = np.clip(y, *y_bounds)
                y_end = np.clip(y + dy, *y_bounds)
                x_endpoints = x + (y_start - y) * dx / dy, x + (y_end - y) * dx / dy
                low = np.minimum(*x_endpoints)
                high = np.maximum(*x_endpoints)
                a = np.clip(west, low, high)
                b = np.clip(east, low, high)
                integral = (a - low) * west + (b - a) * (a + b) / 2 + (high - b) * east
                mean_x = np.divide(
                    integral, high - low, np.clip(low, west, east), where=high > low
                )
                area += (y_end - y_start) * mean_x
            y, x = y + dy, x + dx
        return np.abs(area)


def _apportion_pixels(
    tiles: pa.RecordBatch, footprint: Footprint, side: int
) -> Columns:
    """Compute the pixel count, area-weighted total and coverage of each position in the target tiles."""
    tile_idx, (i, first_j, arrays) = members(tiles, "strips")
    strip_idx, offsets = explode_indices(integers(arrays.value_lengths()))
    elements, unit = arrays.flatten(), footprint.unit
    valid = elements.is_valid().to_numpy(zero_copy_only=False)
    strip_idx = strip_idx[valid]
    values = elements.drop_null().to_numpy()
    tile_idx, y, x = (
        tile_idx[strip_idx],
        integers(i)[strip_idx] - 1,
        integers(first_j)[strip_idx] - 1 + offsets[valid],
    )
    origins = np.array(
        [integers(tiles.column(name)) * side - side // 2 for name in TILE_KEYS]
    )
    corners = np.array(
        [
            _linear_combination([*axis, -unit], y, x, 1, origin[tile_idx])
            for axis, origin in zip(footprint.axes, origins)
        ]
    )
    bbox_starts = np.maximum((corners + np.c_[footprint.low]) // unit, 0)
    bbox_sizes = np.maximum(
        np.minimum(-((-corners - np.c_[footprint.high]) // unit), side) - bbox_starts, 0
    )
    pixel_idx, offsets = explode_indices(bbox_sizes[0] * bbox_sizes[1])
    targets = bbox_starts[:, pixel_idx] + np.divmod(offsets, bbox_sizes[1][pixel_idx])
    areas = footprint.overlaps(*(targets * unit - corners[:, pixel_idx]))
    shape = (len(tiles), side, side)
    overlap_idx = np.flatnonzero(areas)
    pixel_idx = pixel_idx[overlap_idx]
    areas = areas[overlap_idx]
    flat_idx = np.ravel_multi_index(
        (tile_idx[pixel_idx], *targets[:, overlap_idx]), shape
    )
    flat_idx, target_idx, n_pixels = np.unique(
        flat_idx, return_inverse=True, return_counts=True
    )
    tile_idx, *local_coords = np.unravel_index(flat_idx, shape)
    totals = np.bincount(target_idx, areas * values[pixel_idx]) / footprint.area
    return (
        tile_idx,
        *(origins[:, tile_idx] + local_coords + 1),
        n_pixels,
        totals,
        np.bincount(target_idx, areas),
    )


def _assign_to_target_tiles(
    strips: DataFrame, footprint: Footprint, side: int
) -> DataFrame:
    """Replicate each strip to the tiles its transformed bounding box intersects, within a tolerance.

    Tile 0 is centered on the origin, so small grids fall within it under any rotation.
    """
    for tile_col, axis in zip(TILE_KEYS, footprint.axes):
        down, across, translation = (
            f"{numerator / footprint.unit:.17e}D" for numerator in axis
        )
        terms = [f"{down} * (i - 1)", f"{across} * (first_j - 1)", translation]
        tolerance = (
            f"1e-12D * ({side} + {' + '.join(f'abs({term})' for term in terms)})"
        )
        first_tile, last_tile = (
            f"floor(({' + '.join(terms)} + {bound_fn}({down}, 0) + {bound_fn}({across} * size(vals), 0)"
            f" {sign} {tolerance} + {side // 2}) / {side})"
            for bound_fn, sign in [("least", "-"), ("greatest", "+")]
        )
        strips = strips.selectExpr(
            "*", f"explode(sequence({first_tile}, {last_tile})) AS {tile_col}"
        )
    return strips


def regrid(
    rows: DataFrame,
    mapping: AffineMap,
    by: Sequence[str] = GRID_KEY,
    pairs_per_tile: int = PAIRS_PER_TILE,
) -> DataFrame:
    """Regrid a raster onto an unbounded target grid, returning each position a pixel overlaps.

    Position (i, j) is the square between the points (i - 1, j - 1) and (i, j). `n_pixels` counts
    the overlapping pixels, `total_v` is the position's share of their values, `mean_v` is their
    area-weighted mean, and `coverage` is the fraction of the position they cover. Tiles are sized
    for about `pairs_per_tile` (pixel, position) pairs, regardless of the transform's scale.
    """
    validate_int("pairs_per_tile", pairs_per_tile, 1)
    footprint = Footprint(mapping)
    positions_per_tile = pairs_per_tile * footprint.area / footprint.n_nearby
    side = min(max(int(sqrt(positions_per_tile)), 1), TILE_SIDE)
    strip_width = side * footprint.unit // (4 * max(map(abs, footprint.across)))
    strips = build_row_strips(
        deduplicate_rows(rows, by), by, 0, min(max(strip_width, 1), TILE_SIDE)
    )
    # If a single position exceeds the per-tile budget, salt the key and aggregate in two stages.
    n_salt_buckets = min(ceil(1 / positions_per_tile), 1 << 62)
    salted_strips = _assign_to_target_tiles(
        strips.drop("tile_j"), footprint, side
    ).selectExpr("*", f"pmod(xxhash64(i, first_j), {n_salt_buckets}L) AS part")
    tiles = per_tile(
        salted_strips, [*by, "part"], "collect_list(struct(i, first_j, vals)) AS strips"
    )
    sums = map_groups(
        tiles,
        by,
        lambda batch: _apportion_pixels(batch, footprint, side),
        "i BIGINT, j BIGINT, n_pixels BIGINT, total_v DOUBLE, coverage DOUBLE",
        f"aggregate(strips, 0, (n, strip) -> n + size(strip.vals)) * {footprint.n_nearby:e}D",
    )
    if n_salt_buckets > 1:
        sum_aggs = (
            F.sum(name).alias(name) for name in ("n_pixels", "total_v", "coverage")
        )
        sums = sums.groupBy(*by, "i", "j").agg(*sum_aggs)
    mean = (F.col("total_v") / F.col("coverage") * footprint.area).alias("mean_v")
    return sums.select(*by, "i", "j", "n_pixels", "total_v", mean, "coverage")
