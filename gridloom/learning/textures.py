"""K-means clustering of 8x8 grid blocks by texture, from speckled to solid."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridloom.arguments import validate_int
from gridloom.functions import bits
from gridloom.operators.blocks import BLOCK_COLUMNS, grid_columns, with_neighbor_planes
from gridloom.operators.neighbors import HAS_NEIGHBOR_EXPR, count_neighbors
from gridloom.sources.scratch import materialize
from gridloom.sources.versioned import VersionedTable

FEATURES = ("density", "cohesion", "speck_share")
RESTARTS = 8


def block_textures(blocks: DataFrame) -> DataFrame:
    """Compute texture features for each non-empty block.

    `density` is the occupied fraction of the block, `cohesion` is the mean fraction of occupied
    neighbors per cell, and `speck_share` is the fraction of cells that are isolated.
    """
    neighbor_terms = (
        f"{1 << k} * bit_count(bits & {plane})"
        for k, plane in enumerate(bits.COUNT_BIT_PLANES)
    )
    return count_neighbors(with_neighbor_planes(blocks).where("bits != 0")).selectExpr(
        *grid_columns(blocks),
        *BLOCK_COLUMNS,
        "bit_count(bits) / 64 AS density",
        f"({' + '.join(neighbor_terms)}) / bit_count(bits) / 8 AS cohesion",
        f"bit_count(bits & ~{HAS_NEIGHBOR_EXPR}) / bit_count(bits) AS speck_share",
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def _init_centroids(
    points: np.ndarray, weights: np.ndarray, n_clusters: int, seed: int
) -> np.ndarray:
    """Choose well-separated initial centroids with weighted k-means++ seeding."""
    rng = np.random.default_rng(seed)
    sampling_weights = weights
    indices = []
    for _ in range(n_clusters):
        indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(points, points[indices]).min(
            axis=1
        )
    return points[indices]


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> tuple[float, list]:
    """Run Lloyd's algorithm until the weighted sum of squared distances stops decreasing."""
    cost = np.inf
    while True:
        distances = _squared_distances(points, centroids)
        labels = distances.argmin(axis=1)
        min_distances = distances.min(axis=1)
        if min_distances @ weights >= cost:
            return cost, sorted(centroids.tolist())
        cost = min_distances @ weights
        for k in range(len(centroids)):
            members = labels == k if (labels == k).any() else [min_distances.argmax()]
            centroids[k] = np.average(points[members], axis=0, weights=weights[members])


def fit_centroids(textures: DataFrame, clusters: int) -> list[list[float]]:
    """Fit k-means to the texture features and return the centroids sorted by density.

    The features are ratios of small counts: a block has at most 64 cells, 512 neighbor links and
    16 isolated cells. Spark can therefore aggregate any number of blocks into a histogram of
    bounded size, which is sufficient for the fit.
    """
    validate_int("clusters", clusters, 1)
    histogram = (
        textures.groupBy(*FEATURES)
        .count()
        .toArrow()
        .to_pandas()
        .sort_values([*FEATURES])
    )
    points = histogram[[*FEATURES]].to_numpy()
    weights = histogram["count"].to_numpy()
    if len(points) <= clusters:
        return points.tolist()
    initializations = (
        _init_centroids(points, weights, clusters, seed) for seed in range(RESTARTS)
    )
    return min(_run_lloyd(points, weights, centroids) for centroids in initializations)[
        1
    ]


def classify_textures(blocks: DataFrame, clusters: int, output: str) -> DataFrame:
    """Return each non-empty block's features and `texture` cluster; write centroids to `means`."""
    spark = blocks.sparkSession
    textures = materialize(block_textures(blocks), "textures")
    centroids = fit_centroids(textures, clusters)
    columns = dict(zip(FEATURES, np.reshape(centroids, (-1, len(FEATURES))).T))
    centroid_table = pa.table(
        {"texture": np.arange(len(centroids), dtype=np.int32), **columns}
    )
    VersionedTable(spark, f"{output}/means").replace(
        spark.createDataFrame(centroid_table)
    )

    distances_sql = ", ".join(
        " + ".join(
            f"pow({name} - {value}D, 2)" for name, value in zip(FEATURES, centroid)
        )
        for centroid in centroids
    )
    return textures.selectExpr(
        "*", f"array({distances_sql or '0D'}) AS distances"
    ).selectExpr(
        *textures.columns,
        "int(array_position(distances, array_min(distances)) - 1) AS texture",
    )
