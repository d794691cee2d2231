"""Topographic prominence: the minimum descent needed to reach higher ground from a summit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridloom.functions.coordinates import GRID_KEY
from gridloom.operators.merge_trees import find_saddles, build_summit_graph
from gridloom.operators.rasters import build_raster_tiles
from gridloom.operators.tiles import TILE_SIDE


def peak_prominence(
    rows: DataFrame, by: Sequence[str] = GRID_KEY, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Return one row per summit with its topographic prominence. Values must be integers.

    A summit is a set of `n_pixels` connected pixels with equal `v` and no higher neighbor; `i`, `j`
    is its first pixel. `saddle_v` is the highest level that a path to a higher pixel can stay at or
    above, and `prominence` is the summit's height above that level. Paths do not cross missing
    data. If no higher pixel is reachable, `saddle_v` is null and prominence is measured from the
    lowest reachable pixel.
    """
    tiles = build_raster_tiles(rows, by, tile_side, halo=1)
    nodes = find_saddles(
        tiles,
        lambda windows: build_summit_graph(windows, *windows.values())[0],
        by,
        tile_side,
    )
    summits = nodes.filter("n_pixels > 0 AND NOT saddle_v <=> v")
    return summits.selectExpr(
        "* EXCEPT (lowest)", "v - nvl(saddle_v, lowest) AS prominence"
    )
