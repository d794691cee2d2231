"""Nearest-neighbor and bilinear resampling of rasters under an affine transform.

`regrid` distributes additive quantities. Non-additive values such as classes and elevations should
instead be sampled at the center of each target position. Each pixel enumerates the target centers
that map back into it using integer arithmetic, so a center on a boundary belongs to exactly one
pixel. The pixel's 3x3 window holds every value needed for interpolation, so target positions are
exploded into rows only after the last shuffle and everything runs in the JVM.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridloom.affine import AffineMap
from gridloom.functions.coordinates import (
    GRID_KEY,
    WINDOW_OFFSETS,
    floor_div,
    offset_column_name,
)
from gridloom.operators.rasters import build_pixel_windows
from gridloom.operators.tiles import TILE_SIDE


def _map_target_centers(pixels: DataFrame, mapping: AffineMap) -> DataFrame:
    """Return one row per pixel and target position (`to_i`, `to_j`) whose center maps back into it.

    `down` and `across` are that point's offsets from the pixel's top-left corner, in [0, 1).
    """
    unit, (yy, yx, y0, xy, xx, x0) = mapping.lattice()
    max_extent = max(abs(yy) + abs(yx), abs(xy) + abs(xx), unit)
    fits_64_bits = max_extent < 1 << 28 and max(abs(y0), abs(x0)) < 1 << 59

    def int_literal(number: int) -> str:
        return f"cast('{number}' AS {'BIGINT' if fits_64_bits else 'DECIMAL(38, 0)'})"

    # Double all coordinates so that the centers are integers.
    step = int_literal(2 * unit)
    for axis, (a, b, translation) in {"i": (yy, yx, y0), "j": (xy, xx, x0)}.items():
        corner = f"{int_literal(2 * a)} * (i - 1) + {int_literal(2 * b)} * (j - 1) + {int_literal(2 * translation + unit)}"
        low, high = 2 * (min(a, 0) + min(b, 0) + unit) - 1, 2 * (max(a, 0) + max(b, 0))
        first, last = (
            floor_div(f"({corner} + {int_literal(bound)})", step)
            for bound in (low, high)
        )
        pixels = (
            pixels.filter(f"{first} <= {last}")
            .selectExpr("*", f"explode(sequence({first}, {last})) AS to_{axis}")
            .selectExpr("*", f"to_{axis} * {step} - ({corner}) AS offset_{axis}")
        )
    determinant = yy * xx - yx * xy
    sign = 1 if determinant > 0 else -1
    denominator = int_literal(2 * abs(determinant))
    for name, (a, b) in {"down": (xx, -yx), "across": (-xy, yy)}.items():
        numerator = (
            f"{int_literal(sign * a)} * offset_i + {int_literal(sign * b)} * offset_j"
        )
        pixels = pixels.filter(f"0 <= {numerator} AND {numerator} < {denominator}")
        pixels = pixels.selectExpr(
            "*", f"double({numerator}) / double({denominator}) AS {name}"
        )
    return pixels


def resample(
    rows: DataFrame,
    mapping: AffineMap,
    by: Sequence[str] = GRID_KEY,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Sample a raster at each position of an unbounded target grid whose center maps into a pixel.

    `nearest_v` is that pixel's value; a point on a boundary belongs to the pixel with the higher
    index. `bilinear_v` is interpolated from the four nearest pixel centers. Weights are renormalized
    over the non-null pixels, so edges and gaps neither shift nor bias values toward zero.
    """
    weighted_values, weights = [], []
    for di, dj in WINDOW_OFFSETS:
        axis_weights = (
            f"greatest(1 - abs({fraction} - {offset + 0.5}D), 0)"
            for fraction, offset in (("down", di), ("across", dj))
        )
        weight = " * ".join(axis_weights)
        value = offset_column_name("v", di, dj)
        weighted_values.append(f"if({weight} > 0, {weight} * nvl({value}, 0), 0)")
        weights.append(f"nvl2({value}, {weight}, 0)")
    return _map_target_centers(
        build_pixel_windows(rows, by, tile_side), mapping
    ).selectExpr(
        *by,
        "to_i AS i",
        "to_j AS j",
        "v AS nearest_v",
        f"({' + '.join(weighted_values)}) / ({' + '.join(weights)}) AS bilinear_v",
    )
