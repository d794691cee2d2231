"""PCA whitening: project embeddings onto their principal components and scale to unit variance.

Covariance is computed in two passes, summing the vectors and then the outer products of the
centered vectors, so a large common offset causes no loss of precision. Tasks shuffle only the lower
triangle of their partial sums, in packed blocks that Spark adds element-wise. Only the covariance
matrix is collected to the driver, where `eigen` finds its leading components, and only those are
broadcast.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from gridloom.arguments import validate_int
from gridloom.llm import ragged
from gridloom.llm.eigen import EPSILON, leading_eigenpairs
from gridloom.llm.frames import add_columns, limit_arrow_batches, quoted
from gridloom.sources.scratch import ScratchScope, materialize

# The covariance matrix takes 128 MB at this dimensionality.
MAX_DIMENSIONS = 4096
# Larger entries could overflow the sums of squares.
MAX_ENTRY = 1e140
# With smaller batches, accumulating each matrix product would cost more than computing it.
VECTORS_AT_ONCE = 1024
# Spark's code generation only supports aggregates of up to about 100 columns.
SUMS_PER_BLOCK = 64
FIGURES = ("n_vectors", "total_variance", "identity_error")


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model: the `mean` of `n_vectors` vectors, their principal `components`
    (one per row) and the corresponding `variances`. `identity_error` is the maximum absolute
    deviation of the whitened covariance from the identity matrix. For integer vectors, such as
    quantized embeddings, `totals` holds the exact sum of each dimension.
    """

    n_vectors: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float
    totals: tuple[int, ...] = ()

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-empty, has no nulls or NaNs, and is bounded by `MAX_ENTRY`."""
    in_range = (F.array_min(vector) > -MAX_ENTRY) & (F.array_max(vector) < MAX_ENTRY)
    # Null check: for an absent value, array_contains returns null if the array contains a null.
    return F.coalesce(in_range & ~F.array_contains(vector, MAX_ENTRY), F.lit(False))


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), width)


def _sum_over_vectors(
    vectors: DataFrame, width: int, total: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply `total` to each batch of vectors (one per matrix row) and sum the partial results.

    If `total` returns a matrix, it is assumed symmetric and only its lower triangle is returned.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coalesced = ragged.coalesce_batches(batches, VECTORS_AT_ONCE)
        partials = (
            total(_to_matrix(batch["vector"], width).astype(float))
            for batch in coalesced
        )
        if (sums := next(partials, None)) is None:
            return
        for partial in partials:
            sums += partial
        if sums.ndim == 2:
            sums = sums[np.tri(len(sums), dtype=bool)]
        block_starts = np.arange(0, len(sums), SUMS_PER_BLOCK)
        blocks = ragged.list_array(np.append(block_starts, len(sums)), sums)
        yield from pa.table({"first": block_starts, "sums": blocks}).to_batches(1 << 11)

    blocks = vectors.mapInArrow(
        sum_partition, "first BIGINT, sums ARRAY<DOUBLE>"
    ).repartition("first")
    sum_exprs = (F.sum(F.get("sums", index)) for index in range(SUMS_PER_BLOCK))
    table = blocks.groupBy("first").agg(F.array(*sum_exprs).alias("sums")).toArrow()
    return (
        table.sort_by("first")["sums"].combine_chunks().flatten().drop_null().to_numpy()
    )


def _exact_totals(vectors: DataFrame) -> tuple[int, ...]:
    entries = vectors.select(F.posexplode("vector").alias("dimension", "entry"))
    totals = entries.groupBy("dimension").agg(
        F.sum(F.col("entry").cast("decimal(38, 0)"))
    )
    return tuple(int(total) for _, total in sorted(totals.collect()))


def _compute_covariance(
    vectors: DataFrame, mean: np.ndarray, projection: np.ndarray | None = None
) -> np.ndarray:
    """Compute the population covariance of the vectors, after applying `projection` if given."""

    def compute_gram_matrix(rows: np.ndarray) -> np.ndarray:
        centered = rows - mean if projection is None else (rows - mean) @ projection
        # A column of ones yields the vector count and the residual mean left by rounding error.
        augmented = np.column_stack([np.ones(len(rows)), centered])
        return augmented.T @ augmented

    size = 1 + (len(mean) if projection is None else projection.shape[1])
    sums = _sum_over_vectors(vectors, len(mean), compute_gram_matrix)
    moments = np.empty((size, size))
    lower_mask = np.tri(size, dtype=bool)
    moments[lower_mask] = moments.T[lower_mask] = sums / sums[0]
    return moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])


def fit_whitening(
    rows: DataFrame, n_components: int, column: str = "embedding", distinct: bool = True
) -> Whitening:
    """Fit up to `n_components` principal components to the vectors in `column`.

    With `distinct`, vectors are deduplicated first so that duplicates do not bias the components.
    Vectors that fail `is_valid_vector` are excluded, as are those whose length differs from the
    most common one (ties go to the longest). A length above `MAX_DIMENSIONS` raises an error.
    Zero-variance directions cannot be scaled and are dropped, so fewer than two vectors yield no
    components. Components with equal variance form an arbitrary orthonormal basis of their
    eigenspace. Other columns are ignored.
    """
    validate_int("n_components", n_components, 1)
    limit_arrow_batches(rows.sparkSession)
    raw_vectors = rows.select(quoted(column).alias("vector"))
    is_integral = isinstance(
        raw_vectors.schema["vector"].dataType.elementType, IntegralType
    )
    vectors = raw_vectors.select(
        F.col("vector").cast(f"array<{'bigint' if is_integral else 'double'}>")
    )
    vectors = vectors.filter(is_valid_vector(F.col("vector").cast("array<double>")))
    with ScratchScope(rows.sparkSession):
        if distinct:
            vectors = materialize(vectors.distinct(), "vectors")
        width_counts = vectors.groupBy(F.size("vector").alias("width")).count()
        n_vectors, width = width_counts.select(
            F.max(F.struct("count", "width"))
        ).first()[0] or (0, 0)
        if not n_vectors:
            return Whitening(0, np.empty(0), np.empty((0, 0)), np.empty(0), 0.0, 0.0)
        validate_int("the length of the vectors", width, 1, MAX_DIMENSIONS)
        vectors = vectors.filter(F.size("vector") == width)
        totals = _exact_totals(vectors) if is_integral else ()
        sums = totals or _sum_over_vectors(
            vectors, width, lambda matrix: matrix.sum(axis=0)
        )
        mean = np.array([total / n_vectors for total in sums])
        covariance = _compute_covariance(vectors, mean)
        variances, components = leading_eigenpairs(covariance, n_components)
        tolerance = width * (
            EPSILON * variances[0] + (EPSILON * np.abs(mean).max()) ** 2
        )
        variances, components = (
            variances[variances > tolerance],
            components[variances > tolerance],
        )
        whitened_cov = _compute_covariance(
            vectors, mean, components.T / np.sqrt(variances)
        )
    error = float(np.abs(whitened_cov - np.eye(len(variances))).max(initial=0))
    return Whitening(
        n_vectors, mean, components, variances, covariance.trace(), error, totals
    )


def save_whitening(spark: SparkSession, model: Whitening, folder: str) -> None:
    """Save a model to a new folder so later vectors and queries get the same projection."""
    vector_type = pa.list_(pa.float64())
    components = {
        "number": np.arange(len(model.variances)),
        "variance": model.variances,
        "direction": pa.array(list(model.components), vector_type),
    }
    summary = {name: [getattr(model, name)] for name in FIGURES}
    summary["mean"] = pa.array([model.mean], vector_type)
    summary["totals"] = pa.array([model.totals], pa.list_(pa.decimal128(38)))
    for name, columns in {"components": components, "summary": summary}.items():
        spark.createDataFrame(pa.table(columns)).write.parquet(f"{folder}/{name}")


def load_whitening(spark: SparkSession, folder: str) -> Whitening:
    """Load a model written by `save_whitening`. The round trip is bit-exact."""
    summary = spark.read.parquet(f"{folder}/summary").first()
    table = spark.read.parquet(f"{folder}/components").toArrow().sort_by("number")
    return Whitening(
        mean=np.array(summary["mean"]),
        components=_to_matrix(
            table["direction"].combine_chunks(), len(summary["mean"])
        ),
        variances=table["variance"].to_numpy(),
        totals=tuple(map(int, summary["totals"])),
        **{name: summary[name] for name in FIGURES},
    )


def scaled_squared_distance(vector: Column, model: Whitening) -> Column:
    """Return an integer vector's squared distance from the mean, times `n_vectors` squared.

    The result is an exact integer, so outlier rankings are deterministic across machines and
    partitionings. It is null on 64-bit overflow, if the vector contains nulls or has the wrong
    length, or if the model has no `totals`.
    """
    if not model.totals:
        return F.lit(None).cast("bigint")
    # Center on the rounded mean first, so overflow only occurs if the result itself is too large.
    n = model.n_vectors
    rounded_mean = [(2 * total + n) // (2 * n) for total in model.totals]
    remainders = [
        total - n * center for total, center in zip(model.totals, rounded_mean)
    ]
    centered = F.zip_with(
        vector, F.lit(np.array(rounded_mean, np.int64)), F.try_subtract
    )
    scaled = F.transform(centered, lambda entry: F.try_multiply(entry, F.lit(n)))
    deviations = F.zip_with(
        scaled, F.lit(np.array(remainders, np.int64)), F.try_subtract
    )
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        deviations, zero, lambda total, x: F.try_add(total, F.try_multiply(x, x))
    )


def whiten(rows: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """Add a `whitened` column with the vector in `column` projected onto the model's components.

    All rows, including duplicates, and all columns are preserved, except that an existing
    `whitened` column is replaced. The result is null for vectors that fail `is_valid_vector` or
    whose length does not match the model.
    """
    mean = model.mean
    projection = model.components.T / np.sqrt(model.variances)

    def project(vectors: pa.Array) -> list[pa.Array]:
        coordinates = (_to_matrix(vectors.drop_null(), len(mean)) - mean) @ projection
        lengths = (
            vectors.is_valid().to_numpy(zero_copy_only=False) * projection.shape[1]
        )
        offsets = pa.array(ragged.lengths_to_offsets(lengths), pa.int32())
        return [
            pa.ListArray.from_arrays(
                offsets, coordinates.ravel(), mask=vectors.is_null()
            )
        ]

    vector = quoted(column).cast("array<double>")
    valid_vector = F.when(
        is_valid_vector(vector) & (F.size(vector) == len(mean)), vector
    )
    return add_columns(rows, valid_vector, "whitened ARRAY<DOUBLE>", project)
