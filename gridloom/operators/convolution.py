"""Weighted window sums with large kernels of any shape, using overlap-save FFT convolution.

Each tile is transformed with a halo as wide as the kernel radius. Wraparound from the circular
convolution affects only the halo, which is discarded. The cost per position is therefore roughly
independent of kernel size.

`weights` is a matrix with odd dimensions, centered on the output position: the entry di rows and dj
columns from the center multiplies the value at (i + di, j + dj). Integer sums are exact.
"""

from collections.abc import Iterator, Sequence
from math import log2

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, IntegralType

from gridloom.arguments import validate_int
from gridloom.functions.coordinates import GRID_KEY
from gridloom.operators.rasters import build_raster_tiles
from gridloom.operators.strips import STRIP_WIDTH, build_cell_strips
from gridloom.operators.tiles import replicate_along_axis
from gridloom.operators.windows import Columns, WindowStack, gather_strips, map_windows

MIN_WINDOW_SIDE = 512
MAX_RADIUS = 1024
# If the product of two vectors' Euclidean norms is below 2^43, the error of their double-precision
# convolution is less than 0.5 (Percival, 2003).
EXACT_BITS = 43


def dome_kernel(radius: int) -> np.ndarray:
    """Build a circular integer kernel whose weights decrease quadratically to 1 at `radius`."""
    validate_int("radius", radius, 0, MAX_RADIUS)
    squared_offsets = np.arange(-radius, radius + 1) ** 2
    return np.maximum(radius**2 + 1 - squared_offsets[:, None] - squared_offsets, 0)


def validate_weights(weights: ArrayLike) -> np.ndarray:
    """Validate that the weights are a finite matrix with odd dimensions, and return an array."""
    weights = np.asarray(weights)
    if weights.ndim != 2 or not all(side % 2 for side in weights.shape):
        raise ValueError(
            f"weights must be a matrix with odd sides, got the shape {weights.shape}"
        )
    validate_int("the radius of the weights", max(weights.shape) // 2, 0, MAX_RADIUS)
    if not np.isfinite(weights).all():
        raise ValueError("weights must be finite")
    return weights


def _cast_weights(weights: ArrayLike, value_type: DataType) -> tuple[np.ndarray, str]:
    """Cast the weights to the result type, and return them with its SQL type name."""
    weights = validate_weights(weights)
    if weights.dtype.kind == "f" or not isinstance(value_type, IntegralType):
        return weights.astype(float), "DOUBLE"
    return weights.astype(np.int64), "BIGINT"


def fft_tile_side(halo: int) -> int:
    """Return a tile side that fills at least half of a power-of-two window, halo included."""
    return max(MIN_WINDOW_SIDE, 1 << (4 * halo - 1).bit_length()) - 2 * halo


def _next_fast_length(length: int) -> int:
    """Round `length` up to 1, 3, 5 or 9 times a power of two."""
    return min(
        factor << ((length - 1) // factor).bit_length() for factor in (1, 3, 5, 9)
    )


def split_signed_digits(
    values: np.ndarray, digit_bits: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Split integers into signed digits of `digit_bits` bits, yielding (shift, digits) pairs."""
    signs = np.sign(values)
    magnitudes = np.abs(values)
    for shift in range(0, int(magnitudes.max()).bit_length(), digit_bits):
        yield shift, signs * (magnitudes >> shift & (1 << digit_bits) - 1)


def compute_weighted_sums(
    stack: np.ndarray, weights: np.ndarray, window_side: int
) -> np.ndarray:
    """Compute the weighted sums for a stack of windows. Results in the halos are not valid."""
    # Crop the kernel for small grids: weights beyond the grid never overlap a value, so they need
    # no FFT padding.
    radii = [
        min(side // 2, size - 1) for side, size in zip(weights.shape, stack.shape[1:])
    ]
    fft_shape = [
        _next_fast_length(min(n + r, window_side))
        for n, r in zip(stack.shape[1:], radii)
    ]
    di, dj = np.ix_(*(np.arange(-radius, radius + 1) for radius in radii))
    wrapped_kernel = np.zeros(fft_shape, weights.dtype)
    wrapped_kernel[-di, -dj] = weights[
        weights.shape[0] // 2 + di, weights.shape[1] // 2 + dj
    ]

    def inverse_fft(spectra: np.ndarray) -> np.ndarray:
        return np.fft.irfft2(spectra, fft_shape)[:, : stack.shape[1], : stack.shape[2]]

    if weights.dtype.kind == "f":
        return inverse_fft(
            np.fft.rfft2(stack, fft_shape) * np.fft.rfft2(wrapped_kernel)
        )
    if float(np.abs(stack).max()) * np.abs(wrapped_kernel).sum(dtype=float) >= 2.0**63:
        raise OverflowError(
            "these sums may not fit into 64 bits; pass the weights as floats"
        )
    bit_budget = int(EXACT_BITS - log2(wrapped_kernel.size * di.size * dj.size) / 2)
    weight_bits = min(
        bit_budget // 2, max(int(np.abs(wrapped_kernel).max()).bit_length(), 1)
    )
    kernel_spectra = [
        (shift, np.fft.rfft2(digits))
        for shift, digits in split_signed_digits(wrapped_kernel, weight_bits)
    ]
    sums = np.zeros(stack.shape, np.int64)
    for value_shift, digits in split_signed_digits(
        stack.astype(np.int64), bit_budget - weight_bits
    ):
        spectra = np.fft.rfft2(digits, fft_shape)
        for weight_shift, kernel_spectrum in kernel_spectra:
            sums += (
                np.rint(inverse_fft(spectra * kernel_spectrum)).astype(np.int64)
                << value_shift + weight_shift
            )
    return sums


def get_finite_values(windows: WindowStack) -> tuple[np.ndarray, np.ndarray]:
    """Like `WindowStack.values`, but mask NaN and infinity, which would corrupt the tile's FFT."""
    values, is_valid = windows.values()
    is_valid &= np.isfinite(values)
    return np.where(is_valid, values, 0), is_valid


def convolve_raster(
    raster: DataFrame,
    weights: ArrayLike,
    by: Sequence[str] = GRID_KEY,
    tile_side: int | None = None,
) -> DataFrame:
    """Return each pixel with the `weighted_sum` and `total_weight` of the pixels in its window.

    Their ratio is a weighted mean that is not biased by edges or missing data. Non-finite values
    are treated as missing.
    """
    weights, sql_type = _cast_weights(
        weights, raster.schema["vals"].dataType.elementType
    )
    halo = max(weights.shape) // 2
    side = tile_side or fft_tile_side(halo)

    def convolve_windows(windows: WindowStack) -> Columns:
        values, is_valid = get_finite_values(windows)
        output_mask = is_valid & windows.own
        sums = (
            compute_weighted_sums(stack, weights, side + 2 * halo)
            for stack in (values, is_valid)
        )
        return *windows.position(np.flatnonzero(output_mask)), *(
            s[output_mask] for s in (values, *sums)
        )

    schema = f"i BIGINT, j BIGINT, v {sql_type}, weighted_sum {sql_type}, total_weight {sql_type}"
    return map_windows(
        build_raster_tiles(raster, by, side, halo),
        by,
        convolve_windows,
        schema,
        side,
        halo,
    )


def convolve_cells(
    cells: DataFrame,
    weights: ArrayLike,
    by: Sequence[str] = GRID_KEY,
    tile_side: int | None = None,
) -> DataFrame:
    """Compute the `weighted_sum` of `v` at each position where a nonzero weight overlaps a cell.

    Rows at the same position are summed. Tiles with no cells in range are skipped.
    """
    strips = build_cell_strips(cells, by, halo=0).drop("tile_j")
    weights, sql_type = _cast_weights(
        weights, strips.schema["vals"].dataType.elementType
    )
    radius = max(weights.shape) // 2
    halo = radius + -radius % STRIP_WIDTH
    if (side := tile_side or fft_tile_side(halo)) % STRIP_WIDTH:
        raise ValueError(f"the tile side must be a multiple of {STRIP_WIDTH}")

    def convolve_windows(windows: WindowStack) -> Columns:
        values, is_valid = get_finite_values(windows)
        cell_counts = compute_weighted_sums(
            is_valid, (weights != 0).astype(np.int64), side + 2 * halo
        )
        sums = compute_weighted_sums(values, weights, side + 2 * halo)
        output_mask = windows.own & (cell_counts > 0)
        return *windows.position(np.flatnonzero(output_mask)), sums[output_mask]

    replicated = replicate_along_axis(strips, "j", side, halo, ("first_j", "first_j"))
    schema = f"i BIGINT, j BIGINT, weighted_sum {sql_type}"
    return map_windows(
        gather_strips(replicated, by, side, halo),
        by,
        convolve_windows,
        schema,
        side,
        halo,
    )
