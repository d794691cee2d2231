"""Partition grids into row bands (contiguous row ranges) for storage or dense kernel execution."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from gridloom.arguments import validate_int
from gridloom.functions.coordinates import EXTENT_COLUMNS, GRID_KEY, band_index
from gridloom.operators.ranks import contains_quantile_expr, compute_value_ranks
from gridloom.operators.strips import STRIP_WIDTH, build_cell_strips
from gridloom.operators.tiles import TILE_SIDE, replicate_along_axis
from gridloom.operators.windows import Columns, WindowStack, gather_strips, map_windows
from gridloom.sources.scratch import writing_with
from gridloom.sources.versioned import VersionedTable

MAX_OPEN_FILES_CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 16


def assign_bands(cells: DataFrame, n_bands: int) -> DataFrame:
    """Add a `band` column with the 0-based index of each cell's row band."""
    return cells.selectExpr("*", f"{band_index('i', n_bands)} AS band")


def with_halo(cells: DataFrame, n_bands: int) -> DataFrame:
    """Assign each cell its `band` and replicate it, as `is_halo`, to the bands of adjacent rows."""
    above = band_index("greatest(i - 1, 1)", n_bands)
    below = band_index("least(i + 1, height)", n_bands)
    replicated = cells.selectExpr("*", f"explode(sequence({above}, {below})) AS band")
    return replicated.selectExpr("*", f"band != {band_index('i', n_bands)} AS is_halo")


def write_bands(cells: DataFrame, folder: str, n_bands: int) -> None:
    """Overwrite the table with the given cells, stored as Parquet partitioned by band.

    Each task streams its cells to one open file per band instead of buffering and sorting them.
    Once `MAX_OPEN_FILES` files are open, Spark falls back to sorting the remaining rows.
    """
    spark = cells.sparkSession
    banded = assign_bands(cells, n_bands).drop(*EXTENT_COLUMNS)
    with writing_with(spark, MAX_OPEN_FILES_CONF_KEY, str(MAX_OPEN_FILES)):
        VersionedTable(spark, folder, partition_by=["band"]).replace(banded)


def read_bands(spark: SparkSession, folder: str, *bands: int) -> DataFrame:
    """Read the cells of the given bands (all by default), using partition pruning."""
    cells = VersionedTable(spark, folder).read()
    return cells.filter(F.col("band").isin(*bands)) if bands else cells


def _iter_band_slices(
    windows: WindowStack, n_bands: int
) -> Iterator[tuple[int, slice, slice]]:
    """Yield (window index, row slice, column slice) for each intersection of a band and a tile."""
    origins = (windows.top, windows.left, windows.first_i, windows.first_j)
    tiles = np.column_stack([*origins, *map(windows.column, EXTENT_COLUMNS)]).tolist()
    for window, (top, left, first_i, first_j, height, width) in enumerate(tiles):
        end_i = min(first_i + windows.side, height + 1)
        end_j = min(first_j + windows.side, width + 1)
        band_starts = (1 + band * (height // n_bands) for band in range(n_bands))
        boundaries = [
            first_i,
            *(start for start in band_starts if first_i < start < end_i),
            end_i,
        ]
        for start, end in pairwise(boundaries):
            yield window, slice(start - top, end - top), slice(
                first_j - left, end_j - left
            )


def _validate_kernel_locality(
    kernel: Callable[[np.ndarray], np.ndarray], dtype: type
) -> None:
    """Raise ValueError if the kernel's output at a position depends on more than its 3x3 window.

    Compares results on random arrays larger than a tile with those on subarrays as small as 3x3.
    """
    rng = np.random.default_rng(0)
    for low, high in ((0, 1), (-1000, 1000)):
        padded = rng.integers(low, high, (TILE_SIDE + 9, TILE_SIDE + 5), endpoint=True)
        expected = np.asarray(kernel(padded.astype(dtype)))
        sizes = [(1, 1)] * 16 + rng.integers(2, TILE_SIDE // 2, (4, 2)).tolist()
        for (height, width), (i, j) in zip(
            sizes, rng.integers(TILE_SIDE // 2, size=(20, 2))
        ):
            actual = kernel(padded[i : i + height + 2, j : j + width + 2].astype(dtype))
            if not np.allclose(
                actual, expected[i : i + height, j : j + width], equal_nan=True
            ):
                raise ValueError(
                    "the kernel's result must depend on each 3x3 window alone"
                )


def map_bands(
    cells: DataFrame,
    n_bands: int,
    kernel: Callable[[np.ndarray], np.ndarray],
    by: Sequence[str] = GRID_KEY,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Run a dense 3x3 kernel over every row band and return its non-zero results as cells.

    The kernel takes a (rows + 2, columns + 2) array, int64 or float64 to match `v` and with 0 for
    missing cells, and returns results for the (rows, columns) interior. It must map all-zero input
    to zeros. A band spanning multiple tiles is processed tile by tile, so it need not fit in
    memory. Kernels whose output would be affected by this split are rejected for any grid size.
    """
    validate_int("bands", n_bands, 1)
    if tile_side % STRIP_WIDTH:
        raise ValueError(f"the tile side must be a multiple of {STRIP_WIDTH}")
    is_integral = isinstance(cells.schema["v"].dataType, IntegralType)
    input_type = np.int64 if is_integral else np.float64
    probe_result = np.asarray(kernel(np.zeros((4, 5), input_type)))
    if probe_result.shape != (2, 3) or probe_result.any():
        raise ValueError(
            "the kernel must return the interior of its argument, and 0 for zeros"
        )
    _validate_kernel_locality(kernel, input_type)
    dtype, sql_type = (
        (np.float64, "DOUBLE")
        if probe_result.dtype.kind == "f"
        else (np.int64, "BIGINT")
    )

    def apply_kernel(windows: WindowStack) -> Columns:
        padded = np.pad(windows.values()[0], ((0, 0), (1, 1), (1, 1)))
        results = np.zeros(windows.shape, dtype)
        for window, rows, columns in _iter_band_slices(windows, n_bands):
            block = padded[
                window, rows.start : rows.stop + 2, columns.start : columns.stop + 2
            ]
            results[window, rows, columns] = kernel(block.copy())
        nonzero_indices = np.flatnonzero(results)
        return *windows.position(nonzero_indices), results.ravel()[nonzero_indices]

    numeric_cells = cells if is_integral else cells.withColumn("v", F.expr("double(v)"))
    # Halo cells are replicated to neighboring tiles as whole strips.
    strips = build_cell_strips(numeric_cells, by, halo=0).drop("tile_j")
    replicated = replicate_along_axis(
        strips, "j", tile_side, STRIP_WIDTH, span=("first_j", "first_j")
    )
    tiles = gather_strips(replicated, by, tile_side, halo=1)
    schema = f"i BIGINT, j BIGINT, v {sql_type}"
    return map_windows(
        tiles, [*by, *EXTENT_COLUMNS], apply_kernel, schema, tile_side, halo=STRIP_WIDTH
    )


def compute_balanced_bands(
    cells: DataFrame, n_bands: int, by: Sequence[str] = GRID_KEY
) -> DataFrame:
    """Split each grid into row ranges `first_i..last_i` with cell counts as even as rows allow.

    Each band except the last ends at the row where the cumulative cell count reaches its quantile.
    """
    validate_int("bands", n_bands, 1)
    band_window = Window.partitionBy(*by).orderBy("band")
    return (
        compute_value_ranks(cells, [*by, "height"], "i")
        .selectExpr("*", f"explode(sequence(0, {n_bands - 1})) AS band")
        .filter(contains_quantile_expr("(band + 1)", n_bands))
        .withColumn("rows_above", F.lag("i", default=0).over(band_window))
        .withColumn("cells_above", F.lag("up_to", default=0).over(band_window))
        .selectExpr(
            *by,
            "band",
            "rows_above + 1 AS first_i",
            f"if(band = {n_bands - 1}, height, i) AS last_i",
            "up_to - cells_above AS n_cells",
            "total AS grid_cells",
        )
    )
