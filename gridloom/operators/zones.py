"""Zonal statistics of cells over many overlapping rectangles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions.coordinates import EXTENT_COLUMNS, GRID_KEY
from gridloom.operators.boxes import (
    FANOUT_BITS,
    PARENT_COLUMNS,
    build_box_levels,
    merged,
)
from gridloom.operators.catalog import with_catalog_extent
from gridloom.operators.joins import union_all
from gridloom.sources.scratch import materialize

ZONE_COLUMNS = ("zone_id", "grid_id", "min_i", "max_i", "min_j", "max_j")
ZONAL_AGGREGATES = {
    "n_cells": ("sum", "1L"),
    "total_v": ("sum", "bigint(v)"),
    "min_v": ("min", "bigint(v)"),
    "max_v": ("max", "bigint(v)"),
}
INTERSECTS_CONDITION = (
    "top <= max_i AND bottom >= min_i AND west <= max_j AND east >= min_j"
)
CONTAINS_CONDITION = (
    "top >= min_i AND bottom <= max_i AND west >= min_j AND east <= max_j"
)
# A zone's search starts at the lowest level where it overlaps at most this many parent boxes.
MAX_ENTRY_PARENTS = 256
MAX_LEVELS = 8


def _parent_span(axis: str, level: int) -> tuple[str, str]:
    """Return SQL for the first and last parent box that a zone overlaps on an axis at a level."""
    shift = FANOUT_BITS * (level + 1)
    return (
        f"shiftright(min_{axis} - 1, {shift})",
        f"shiftright(max_{axis} - 1, {shift})",
    )


def _parent_count(level: int) -> str:
    spans = (_parent_span(axis, level) for axis in "ij")
    return " * ".join(f"({last} - {first} + 1)" for first, last in spans)


def _clip_zones(zones: DataFrame, grids: DataFrame) -> DataFrame:
    """Clip zones to the grid extent, drop empty ones, and add `area` and the starting `level`."""
    exceeds_limit_exprs = (
        f"int({_parent_count(level)} > {MAX_ENTRY_PARENTS})"
        for level in range(MAX_LEVELS)
    )
    return (
        with_catalog_extent(zones, grids, "zone_id")
        .dropna(subset=[*ZONE_COLUMNS, *EXTENT_COLUMNS])
        .selectExpr(
            "zone_id",
            "grid_id",
            "greatest(min_i, 1) AS min_i",
            "least(max_i, height) AS max_i",
            "greatest(min_j, 1) AS min_j",
            "least(max_j, width) AS max_j",
        )
        .filter("min_i <= max_i AND min_j <= max_j")
        .selectExpr(
            "*",
            "(max_i - min_i + 1) * (max_j - min_j + 1) AS area",
            f"{' + '.join(exceeds_limit_exprs)} AS level",
        )
    )


def _explode_zones_at_level(zones: DataFrame, level: int) -> DataFrame:
    """Explode the zones that start at `level` into one row per overlapping parent box."""
    probes = zones.filter(f"level = {level}").selectExpr(*ZONE_COLUMNS)
    for axis in "ij":
        first, last = _parent_span(axis, level)
        probes = probes.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS parent_{axis}"
        )
    return probes


def _aggregate_covered_boxes(intersecting_boxes: DataFrame) -> DataFrame:
    """Merge each zone's fully covered boxes into one row; emit partly covered ones as parents."""
    parent_exprs = (
        f"if({CONTAINS_CONDITION}, NULL, box_{axis}) AS parent_{axis}" for axis in "ij"
    )
    return intersecting_boxes.groupBy(*ZONE_COLUMNS, *map(F.expr, parent_exprs)).agg(
        *merged(ZONAL_AGGREGATES)
    )


def zonal_statistics(zones: DataFrame, cells: DataFrame, grids: DataFrame) -> DataFrame:
    """Compute each zone's `area` within its grid and the count, sum, min and max of its cells.

    Fully covered boxes use their precomputed aggregates and only boundary boxes are expanded, so
    a large zone's cost is proportional to its perimeter. Zones of up to about 256 x 256 positions
    are joined to their cells directly. A zone is never joined to distant cells of its grid.
    """
    clipped = materialize(_clip_zones(zones, grids), "zones")
    top_level = clipped.selectExpr("nvl(max(level), 0)").first()[0]
    partial_results = [
        zones.selectExpr("zone_id"),
        clipped.selectExpr("zone_id", "area"),
    ]
    levels = build_box_levels(cells, GRID_KEY, top_level + 1, ZONAL_AGGREGATES)
    boundary_probes = []
    for level in range(top_level, -1, -1):
        # Force a sort-merge join: Spark would estimate the probes from the zones and broadcast them.
        probes = union_all(
            [_explode_zones_at_level(clipped, level), *boundary_probes]
        ).hint("merge")
        matches = probes.join(levels[level], [*GRID_KEY, *PARENT_COLUMNS]).filter(
            INTERSECTS_CONDITION
        )
        if level > 0:
            matches = materialize(_aggregate_covered_boxes(matches), "boxes-in-zones")
            boundary_probes = [
                matches.filter("parent_i IS NOT NULL").drop(*ZONAL_AGGREGATES)
            ]
            matches = matches.filter("parent_i IS NULL")
        partial_results.append(matches.selectExpr("zone_id", *ZONAL_AGGREGATES))
    sum_exprs = (
        f"nvl(sum({name}), 0) AS {name}" for name in ("area", "n_cells", "total_v")
    )
    agg_exprs = [*sum_exprs, "min(min_v) AS min_v", "max(max_v) AS max_v"]
    return union_all(partial_results).groupBy("zone_id").agg(*map(F.expr, agg_exprs))
