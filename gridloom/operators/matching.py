"""Template matching on rasters by normalized cross-correlation, invariant to offset and scale.

The correlation is derived from six window sums, computed by FFT at a cost independent of the
template size. All six cover valid pixels only, so edges and missing data introduce no bias
(Padfield, 2012). The sums are exact integers, so constant regions can be distinguished from nearly
constant ones, and an outlier does not affect the rest of its tile.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame

from gridloom.functions.coordinates import GRID_KEY
from gridloom.operators import convolution
from gridloom.operators.rasters import build_raster_tiles
from gridloom.operators.windows import Columns, WindowStack, map_windows

# Chosen so that squared values and a template's sum of squares both fit in 64 bits.
VALUE_BITS, TEMPLATE_BITS = 31, 20


class WideSums(NamedTuple):
    """Sums that may overflow int64: the low 64 bits (`wrapped`) and float estimates (`rough`)."""

    wrapped: np.ndarray
    rough: np.ndarray


def _quantize(matrices: np.ndarray, bits: int) -> np.ndarray:
    """Scale each matrix by a power of two and round to integers of magnitude at most 2^`bits`.

    Integer matrices that are already in range are not scaled.
    """
    values = matrices.astype(float)
    max_abs = np.abs(values).max(axis=(-2, -1), keepdims=True)
    shift = bits - np.frexp(max_abs)[1]
    if matrices.dtype.kind != "f":
        shift[max_abs <= 2.0**bits] = 0
    return np.rint(np.ldexp(values, shift)).astype(np.int64)


def _compute_wide_sums(
    stack: np.ndarray, weights: np.ndarray, mask: np.ndarray, side: int
) -> WideSums:
    """Compute weighted sums at the `mask` positions, splitting into digits to avoid overflow."""
    bits = max(62 - int(np.abs(weights).sum()).bit_length(), 1)
    wrapped = np.zeros(mask.sum(), np.int64)
    approx = np.zeros(mask.sum())
    for shift, digits in convolution.split_signed_digits(stack.astype(np.int64), bits):
        partial_sums = convolution.compute_weighted_sums(digits, weights, side)[mask]
        wrapped += partial_sums << shift
        approx += partial_sums * 2.0**shift
    return WideSums(wrapped, approx)


def _comoment(
    n: WideSums, sum_ab: WideSums, sum_a: WideSums, sum_b: WideSums
) -> np.ndarray:
    """Compute n * sum_ab - sum_a * sum_b, using the exact low bits when the terms nearly cancel."""
    wrapped, approx = (
        count * ab - a * b for count, ab, a, b in zip(n, sum_ab, sum_a, sum_b)
    )
    return np.where(np.abs(approx) < 2.0**62, wrapped, approx)


def match_template(
    rows: DataFrame,
    template: ArrayLike,
    footprint: ArrayLike | None = None,
    by: Sequence[str] = GRID_KEY,
    tile_side: int | None = None,
) -> DataFrame:
    """Compute each pixel's `correlation` with a template centered on it, over `n_pixels` pixels.

    `footprint` masks the template entries to use; by default all are used. The correlation is 1
    where the raster matches the template up to offset and scale, and -1 where it matches the
    negated template. It is null where either is constant over the valid pixels. Non-finite values
    are treated as missing. Floats and very large integers are quantized to `VALUE_BITS` bits
    relative to the largest magnitude in their tile, or to `TEMPLATE_BITS` bits in the template.
    """
    template = convolution.validate_weights(template)
    mask = (
        np.ones(template.shape, bool)
        if footprint is None
        else np.asarray(footprint, bool)
    )
    if mask.shape != template.shape:
        raise ValueError(
            f"the footprint must have the shape {template.shape}, got {mask.shape}"
        )
    int_template = _quantize(template * mask, TEMPLATE_BITS)
    int_mask = mask.astype(np.int64)
    halo = max(template.shape) // 2
    side = tile_side or convolution.fft_tile_side(halo)

    def kernel(windows: WindowStack) -> Columns:
        values, valid = convolution.get_finite_values(windows)
        image = _quantize(values, VALUE_BITS)
        output_mask = valid & windows.own

        def window_sum(stack: np.ndarray, weights: np.ndarray) -> WideSums:
            return _compute_wide_sums(stack, weights, output_mask, side + 2 * halo)

        n = window_sum(valid, int_mask)
        image_sum = window_sum(image, int_mask)
        template_sum = window_sum(valid, int_template)
        covariance = _comoment(
            n, window_sum(image, int_template), image_sum, template_sum
        )
        variance_product = _comoment(
            n, window_sum(image**2, int_mask), image_sum, image_sum
        )
        variance_product *= _comoment(
            n, window_sum(valid, int_template**2), template_sum, template_sum
        )
        correlation = np.clip(
            covariance / np.sqrt(np.maximum(variance_product, 1)), -1, 1
        )
        position = windows.position(np.flatnonzero(output_mask))
        return *position, n.wrapped, pa.array(correlation, mask=variance_product == 0)

    schema = "i BIGINT, j BIGINT, n_pixels BIGINT, correlation DOUBLE"
    return map_windows(
        build_raster_tiles(rows, by, side, halo), by, kernel, schema, side, halo
    )
