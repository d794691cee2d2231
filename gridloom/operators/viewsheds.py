"""Exact raster viewsheds at any range, without tracing individual lines of sight.

Relative to an observer, a pixel lies in one of four quadrants, `ahead` steps along the quadrant's
axis and `aside` steps across it. Its line of sight has the *bearing* aside / ahead. The pixel can
occlude longer lines of sight that pass within half a step of it. A target's visibility depends on
its *horizon*: the steepest of the nearer pixels on its line of sight.

Quadrants are partitioned into rings by distance, and rings into sectors by bearing, each with a
bounded number of pixels. Besides its own pixels, a sector only needs the skyline pixels of each
nearer ring.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.arguments import validate_int
from gridloom.functions.coordinates import EXTENT_COLUMNS, GRID_KEY
from gridloom.operators.groups import explode_indices, map_groups, factorize_rows
from gridloom.operators.joins import join_lookup, null_safe_join, stripe_salt
from gridloom.operators.rasters import deduplicate_rows
from gridloom.operators.stacks import integers
from gridloom.operators.tiles import per_tile
from gridloom.operators.windows import Columns
from gridloom.sources.scratch import materialize, store

# Heights are stored in hundredths, relative to the observer's eye level.
HEIGHT_UNITS = 100
OBSERVER = ("observer_i", "observer_j")
# Distance in steps from the observer to the edge of the grid's pixels, per quadrant.
REACHES = ("north", "south", "west", "east")
PIXEL = np.dtype(
    [("ahead", "i4"), ("aside", "i4"), ("height", "i8"), ("is_target", "?")]
)
BUNDLE = "quadrant INT, tile_i BIGINT, tile_j BIGINT, pixels BINARY"


@dataclass(frozen=True)
class SectorConfig:
    """Partitioning into rings `ring_steps` wide, each split into sectors of about `n_pixels`."""

    n_pixels: int = 1 << 16
    ring_steps: int = 1 << 12

    def __post_init__(self) -> None:
        validate_int("n_pixels", self.n_pixels, 1)
        validate_int("ring_steps", self.ring_steps, 1, self.n_pixels)

    def _bundles(
        self, rows: pa.RecordBatch, place: np.ndarray, pixels: np.ndarray
    ) -> Columns:
        """Serialize pixels per overlapped sector. `place` holds their row, quadrant and ring."""
        row_idx, quadrant, ring = place
        reaches = np.array([integers(rows[name]) for name in REACHES])
        reach = reaches[quadrant, row_idx]
        cross_quadrant = ~quadrant & 2
        ring_steps = self.ring_steps
        area = (
            2
            * np.minimum(reach, (ring + 1) * ring_steps)
            * np.minimum(reach, ring_steps)
        )
        n_sectors = area // self.n_pixels + 1
        ring_start = ring * ring_steps + 1
        ahead, aside = (pixels[name].astype(np.int64) for name in ("ahead", "aside"))

        def sector_index(aside: np.ndarray, ahead: np.ndarray) -> np.ndarray:
            return np.clip((aside + ahead) * n_sectors // (2 * ahead), 0, n_sectors - 1)

        min_aside = -reaches[cross_quadrant, row_idx]
        max_aside = reaches[cross_quadrant + 1, row_idx]
        first_sector = np.maximum(
            sector_index(2 * aside - 1, 2 * ahead), sector_index(min_aside, ring_start)
        )
        last_sector = np.minimum(
            sector_index(2 * aside + 1, 2 * ahead), sector_index(max_aside, ring_start)
        )
        pixel_idx, sector_offset = explode_indices(
            np.maximum(last_sector - first_sector + 1, 0)
        )
        pixels, sector_keys = pixels.take(pixel_idx), [
            quadrant[pixel_idx],
            ring[pixel_idx],
            first_sector[pixel_idx] + sector_offset,
        ]
        pixels["is_target"] &= sector_keys[-1] == sector_index(aside, ahead)[pixel_idx]
        bundle_ids, representative_idx = factorize_rows(
            integers(rows["view"])[row_idx[pixel_idx]], *sector_keys
        )
        bundles = np.split(
            pixels.take(np.argsort(bundle_ids)), np.cumsum(np.bincount(bundle_ids))
        )[:-1]
        return (
            row_idx[pixel_idx[representative_idx]],
            *(key[representative_idx] for key in sector_keys),
            list(map(bytes, bundles)),
        )

    def own_bundles(self, rows: pa.RecordBatch) -> Columns:
        """Bundle the pixels of raster rows. A diagonal pixel occludes in both of its quadrants."""
        elements = rows["vals"].flatten()
        is_valid = elements.is_valid().to_numpy(zero_copy_only=False)
        row_idx, column_idx = (
            indices[is_valid]
            for indices in explode_indices(integers(rows["vals"].value_lengths()))
        )
        i, observer_i, observer_j, eye_level = (
            integers(rows[name])[row_idx] for name in ("i", *OBSERVER, "eye")
        )
        heights = (
            np.rint(elements.drop_null().to_numpy() * float(HEIGHT_UNITS)) - eye_level
        )
        offsets = np.array([i - observer_i, column_idx + 1 - observer_j])
        axis, pixel_idx = np.nonzero(
            np.abs(offsets) >= np.maximum(np.abs(offsets[::-1]), 1)
        )
        signed_ahead = offsets[axis, pixel_idx]
        aside = offsets[1 - axis, pixel_idx]
        ahead = np.abs(signed_ahead)
        fields = [
            ahead,
            aside,
            heights[pixel_idx],
            (axis == 0) | (ahead > np.abs(aside)),
        ]
        place = np.array(
            [
                row_idx[pixel_idx],
                2 * axis + (signed_ahead > 0),
                (ahead - 1) // self.ring_steps,
            ]
        )
        return self._bundles(rows, place, np.asarray(np.rec.fromarrays(fields, PIXEL)))

    def carried_bundles(self, skylines: pa.RecordBatch) -> Columns:
        """Bundle skyline pixels as occluders for the outer `ring` that each is assigned to."""
        names = ("quadrant", "ring", "ahead", "aside", "height")
        quadrant, ring, *fields = (integers(skylines[name]) for name in names)
        pixels = np.asarray(np.rec.fromarrays([*fields, np.zeros_like(ring)], PIXEL))
        return self._bundles(
            skylines, np.array([np.arange(len(ring)), quadrant, ring]), pixels
        )


class _SightLines:
    """The pixels of a batch of sectors, sorted by ascending slope from the observer."""

    def __init__(self, sectors: pa.RecordBatch) -> None:
        bundles = sectors["bundles"].flatten().to_pylist()
        sector_idx = integers(sectors["bundles"].value_parent_indices())
        pixels = np.frombuffer(b"".join(bundles), PIXEL)
        quotient, remainder = np.divmod(pixels["height"], pixels["ahead"])
        order = np.lexsort((remainder / pixels["ahead"], quotient))
        self.sector = np.repeat(
            sector_idx, [len(data) // PIXEL.itemsize for data in bundles]
        )[order]
        columns = (pixels[name].astype(np.int64)[order] for name in PIXEL.names)
        self.ahead, self.aside, self.height, self.is_target = columns

    def _ranked(self, targets: np.ndarray) -> list[np.ndarray]:
        """Rank each pixel's start and exclusive end bearing, and each target's center bearing."""
        bearings = [(self.aside + shift) / self.ahead for shift in (-0.5, 0.5, 0)]
        _, rank = np.unique(
            np.concatenate([*bearings[:2], bearings[2][targets]]), False, True
        )
        rank += np.concatenate([self.sector, self.sector, self.sector[targets]]) * len(
            rank
        )
        return np.split(rank, [len(self.sector), 2 * len(self.sector)])

    @staticmethod
    def _levels(
        first: np.ndarray, end: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Split ranges into segment tree nodes, yielding (nodes, range indices) from leaves up."""
        range_idx = np.arange(len(first))
        while len(active := np.flatnonzero(first < end)):
            first = first[active]
            end = end[active]
            range_idx = range_idx[active]
            left = np.flatnonzero(first & 1 == 1)
            right = np.flatnonzero(end & 1 == 1)
            yield np.append(first[left], end[right] - 1), np.append(
                range_idx[left], range_idx[right]
            )
            first, end = (first + 1) >> 1, end >> 1

    def horizons(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the targets and the steepest nearer pixel on each one's line of sight, or -1.

        The targets are the leaves of a segment tree. Each node holds the running maximum slope of
        its pixels, ordered by distance.
        """
        first, end, bearing = self._ranked(targets := np.flatnonzero(self.is_target))
        targets = targets[np.argsort(bearing)]
        distance_order = np.argsort(self.ahead)
        n_nearer = np.searchsorted(self.ahead[distance_order], self.ahead[targets])
        ancestors = np.arange(len(targets))
        steepest = np.full(len(targets), -1)
        for node, pixel_idx in self._levels(
            *np.sort(bearing).searchsorted([first, end])[:, distance_order]
        ):
            entries = np.sort(node << 32 | pixel_idx)
            pixel_idx = entries & 0xFFFFFFFF
            running_max = np.maximum.accumulate(
                np.append(-1, entries - pixel_idx + distance_order[pixel_idx])
            )
            level_max = running_max[
                np.searchsorted(entries, ancestors << 32 | n_nearer)
            ] - (ancestors << 32)
            ancestors = ancestors >> 1
            steepest = np.maximum(steepest, level_max)
        return targets, steepest

    def skyline(self) -> np.ndarray:
        """Return the pixels that are the steepest in their sector for at least one bearing."""
        edges, ranges = np.unique(self._ranked(np.arange(0))[:2], return_inverse=True)
        leaves = np.arange(len(edges))
        steepest = np.full(len(edges), -1)
        for level, (node, pixel_idx) in enumerate(self._levels(*ranges.reshape(2, -1))):
            node_max = np.full((len(edges) >> level) + 1, -1)
            np.maximum.at(node_max, node, pixel_idx)
            steepest = np.maximum(steepest, node_max[leaves >> level])
        return np.flatnonzero(np.bincount(steepest + 1)[1:])


def _compute_required_rises(sectors: pa.RecordBatch) -> Columns:
    lines = _SightLines(sectors)
    targets, horizon = lines.horizons()
    ahead = lines.ahead[targets]
    horizon_distance = lines.ahead[horizon]
    quotient, remainder = np.divmod(lines.height[horizon], horizon_distance)
    height_deficit = (
        ahead * quotient
        - (-ahead * remainder) // horizon_distance
        - lines.height[targets]
    )
    rises = np.maximum(-(-height_deficit // HEIGHT_UNITS), 0) * (horizon >= 0)
    return lines.sector[targets], ahead, lines.aside[targets], rises


def _compute_horizons(sectors: pa.RecordBatch) -> Columns:
    skyline_idx = (lines := _SightLines(sectors)).skyline()
    return [
        column[skyline_idx]
        for column in (lines.sector, lines.ahead, lines.aside, lines.height)
    ]


def _resolve_viewpoints(
    rows: DataFrame, observers: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return observers on non-null pixels, with their `eye` level, `REACHES` and a `view` ID."""
    tallest_observers = observers.groupBy(*by, "i", "j").agg(
        F.max("eye_height").alias("eye_height")
    )
    bbox_exprs = (
        "min(i) AS top",
        "max(i) AS bottom",
        "least(max(size(vals)), width) AS length",
    )
    boxes = rows.groupBy(*by, *EXTENT_COLUMNS).agg(*map(F.expr, bbox_exprs))
    elevation_expr = "if(j BETWEEN 1 AND width, get(vals, int(j - 1)), NULL)"
    eye_expr = f"bigint(round({elevation_expr} * {HEIGHT_UNITS}L + eye_height * {HEIGHT_UNITS}L)) AS eye"
    valid_observers = (
        null_safe_join(tallest_observers, rows, by, ["i"])
        .selectExpr("*", eye_expr)
        .filter("eye IS NOT NULL")
    )
    distances = ("i", "j", "i - top", "bottom - i", "j - 1", "length - j")
    return null_safe_join(valid_observers, boxes, by, EXTENT_COLUMNS).selectExpr(
        *by,
        *EXTENT_COLUMNS,
        "eye",
        "monotonically_increasing_id() AS view",
        *(
            f"bigint({value}) AS {name}"
            for value, name in zip(distances, OBSERVER + REACHES)
        ),
    )


def find_highest_pixels(rows: DataFrame, by: Sequence[str] = GRID_KEY) -> DataFrame:
    """Return the position `i`, `j` of each grid's highest pixel, taking the first on ties."""
    clipped = rows.selectExpr(
        *by, "i", "slice(vals, 1, int(least(width, size(vals)))) AS vals"
    )
    row_maxima = clipped.selectExpr("*", "array_max(vals) AS top").filter(
        "top IS NOT NULL"
    )
    argmax_expr = "min(struct(0L - top, i, array_position(vals, top) AS j)) AS best"
    return (
        row_maxima.groupBy(*by).agg(F.expr(argmax_expr)).select(*by, "best.i", "best.j")
    )


def compute_viewshed(
    rows: DataFrame,
    observers: DataFrame,
    by: Sequence[str] = GRID_KEY,
    sectors: SectorConfig = SectorConfig(),
) -> DataFrame:
    """Compute `is_visible` and the required `rise` for each observer and pixel of a grid.

    `observers` has any number of positions `i`, `j` per grid, each with an `eye_height` above its
    pixel. Only the tallest observer per pixel is kept, and those not on a pixel produce no rows.
    Each step of a line of sight samples the nearest position, rounding ties up. A pixel there
    blocks the line if it is strictly higher; missing data never does. `rise` is the smallest
    integer height to add to the target to make it visible. Bearings are exact up to 2^25 steps.
    """
    rows = materialize(deduplicate_rows(rows.filter("size(vals) > 0"), by), "rows")
    viewpoints = store(
        _resolve_viewpoints(rows, observers, by),
        "eyes",
        reach=F.max(F.greatest(*REACHES)),
    )
    view_keys = [*by, *OBSERVER, *REACHES, "view"]

    def map_sectors(
        bundles: DataFrame, kernel: Callable, value_column: str
    ) -> DataFrame:
        keys = [*view_keys, "quadrant"]
        count_expr = f"sum(length(pixels)) div {PIXEL.itemsize} AS n"
        grouped = per_tile(bundles, keys, "collect_list(pixels) AS bundles", count_expr)
        return map_groups(
            grouped, keys, kernel, f"ahead LONG, aside LONG, {value_column} LONG", "n"
        )

    observer_rows = join_lookup(
        rows, viewpoints.rows, by, EXTENT_COLUMNS, stripe_salt(j="1")
    )
    observer_rows = observer_rows.withColumn(
        "vals", F.expr("slice(vals, 1, int(observer_j + east))")
    )
    bundles = map_groups(
        observer_rows, view_keys, sectors.own_bundles, BUNDLE, "size(vals)"
    )
    if (viewpoints.measures["reach"] or 0) > (ring_steps := sectors.ring_steps):
        bundles = materialize(bundles, "bundles")
        last_ring = f"(array({', '.join(REACHES)})[quadrant] - 1) div {ring_steps}"
        skylines = map_sectors(
            bundles.filter(f"tile_i < {last_ring}"), _compute_horizons, "height"
        )
        outer_rings_expr = (
            f"explode(sequence((ahead - 1) div {ring_steps} + 1, {last_ring})) AS ring"
        )
        occluders = skylines.distinct().selectExpr("*", outer_rings_expr)
        n_covered_sectors = f"2 + (ring + 1) * {ring_steps}L * {ring_steps} div {sectors.n_pixels} div ahead"
        occluders = map_groups(
            occluders, view_keys, sectors.carried_bundles, BUNDLE, n_covered_sectors
        )
        bundles = bundles.union(occluders)
    signed_ahead = "if(quadrant % 2 = 0, -ahead, ahead)"
    targets = map_sectors(bundles, _compute_required_rises, "rise").selectExpr(
        *by,
        *OBSERVER,
        f"observer_i + if(quadrant < 2, {signed_ahead}, aside) AS i",
        f"observer_j + if(quadrant < 2, aside, {signed_ahead}) AS j",
        "rise = 0 AS is_visible",
        "rise",
    )
    return targets.union(
        viewpoints.rows.selectExpr(*by, *OBSERVER, *OBSERVER, "true", "0L")
    )


def compute_cumulative_viewshed(
    viewsheds: DataFrame, by: Sequence[str] = GRID_KEY
) -> DataFrame:
    """Count the observers that see each pixel, and find the minimum `rise` across observers."""
    return viewsheds.groupBy(*by, "i", "j").agg(
        F.count_if("is_visible").alias("n_observers"), F.min("rise").alias("rise")
    )
