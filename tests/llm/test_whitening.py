import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from gridloom.llm import whitening
from gridloom.llm.eigen import leading_eigenpairs, tridiagonalize
from gridloom.llm.whitening import fit_whitening, whiten
from tests.llm.made_up import make_df, with_conflicting_columns

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def make_matrix_with_eigenvalues(eigenvalues, seed=1):
    basis, _ = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((len(eigenvalues),) * 2)
    )
    return basis * eigenvalues @ basis.T


def create_embeddings_df(spark, vectors):
    return make_df(spark, list(enumerate(vectors)), SCHEMA)


def whitened(df, model):
    return [row.whitened for row in whiten(df, model).orderBy("vec_id").collect()]


MATRICES = {
    "one entry": np.array([[3.0]]),
    "two by two": np.array([[2.0, -1.0], [-1.0, 2.0]]),
    "zero": np.zeros((5, 5)),
    "identity": np.eye(30),
    "diagonal with ties": np.diag([1.0, 5, 5, 0, 5, 1]),
    "rank one": np.ones((20, 20)),
    "turned identity": make_matrix_with_eigenvalues(np.ones(64)),
    "repeated values": make_matrix_with_eigenvalues(np.repeat([9.0, 4, 1, 0], 10)),
    "values a rounding error apart": make_matrix_with_eigenvalues(
        1 + np.arange(40) * 4e-16
    ),
    "close values": make_matrix_with_eigenvalues(1 + np.arange(40) * 1e-11),
    "falling steeply": make_matrix_with_eigenvalues(0.2 ** np.arange(30)),
    "tiny": make_matrix_with_eigenvalues(np.arange(20) * 1e-200),
    "huge": make_matrix_with_eigenvalues(np.arange(20) * 1e200),
    "close pairs": np.diag(np.abs(np.arange(-10.0, 11)))
    + np.eye(21, k=1)
    + np.eye(21, k=-1),
    "wide": np.cov(np.random.default_rng(2).standard_normal((300, 900))),
}


@pytest.mark.parametrize("matrix", MATRICES.values(), ids=MATRICES)
def test_eigenpairs_are_accurate_to_double_precision(matrix):
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, 24)
    expected = np.linalg.eigvalsh(matrix)[::-1][:24]
    tolerance = 1e-13 * (expected[0] or 1)
    assert_allclose(eigenvalues, expected, rtol=0, atol=tolerance)
    assert_allclose(
        eigenvectors @ matrix,
        eigenvalues[:, None] * eigenvectors,
        rtol=0,
        atol=tolerance,
    )
    assert_allclose(
        eigenvectors @ eigenvectors.T, np.eye(len(eigenvalues)), rtol=0, atol=1e-12
    )


def test_sturm_counts():
    tridiagonal, _ = tridiagonalize(make_matrix_with_eigenvalues(np.arange(12.0)))
    assert list(tridiagonal.count_below(np.arange(13) - 0.5)) == list(range(13))


@pytest.mark.parametrize("distinct", [True, False])
@pytest.mark.parametrize("offset", [0, 1e9])
def test_whitening_matches_numpy_reference(spark, distinct, offset):
    vectors = np.random.default_rng(3).standard_normal((300, 12))
    vectors = vectors @ make_matrix_with_eigenvalues(np.arange(1.0, 13)) + offset
    with_duplicates = np.concatenate([vectors, np.repeat(vectors[:1], 150, axis=0)])
    train_vectors = (vectors if distinct else with_duplicates) - offset
    eigenvalues, basis = np.linalg.eigh(np.cov(train_vectors.T, bias=True))
    expected = (with_duplicates - offset - train_vectors.mean(axis=0)) @ (
        basis / np.sqrt(eigenvalues)
    )[:, :-6:-1]

    df = create_embeddings_df(spark, with_duplicates.tolist())
    model = fit_whitening(df, 5, distinct=distinct)
    actual = np.array(whitened(df, model))
    assert model.n_vectors == len(train_vectors) and model.identity_error < 1e-12
    assert_allclose(
        model.explained, eigenvalues[:-6:-1] / eigenvalues.sum(), rtol=1e-12
    )
    assert_allclose(
        actual * np.sign(actual[1] * expected[1]), expected, rtol=0, atol=1e-6
    )


def test_handles_invalid_vectors_duplicates_and_null_ids(spark):
    valid_vectors = [
        [1.0, 1.0, 7.0],
        [1.0, -1.0, 7.0],
        [-1.0, 1.0, 7.0],
        [-1.0, -1.0, 7.0],
    ]
    invalid_vectors = [None, [], [1.0], [0.5] * 50_000, [None] * 3]
    invalid_vectors += [
        [1.0, entry, 2.0] for entry in (None, np.nan, np.inf, -np.inf, 1e300)
    ]
    data = [
        *enumerate(valid_vectors + invalid_vectors),
        (0, valid_vectors[0]),
        (None, valid_vectors[0]),
    ]
    df = with_conflicting_columns(make_df(spark, data, SCHEMA), "vector", "whitened")
    model = fit_whitening(df, 16)
    assert model.n_vectors == 4
    assert_allclose(model.explained, [0.5, 0.5])
    assert whiten(df, model).columns == [
        "vec_id",
        "embedding",
        "a.b",
        "vector",
        "whitened",
    ]
    null_id_vector, duplicate, *others = whitened(df, model)
    assert null_id_vector == pytest.approx(duplicate) == others[0] and others[4:] == [
        None
    ] * len(invalid_vectors)
    assert_allclose(np.cov(np.array(others[:4]).T, bias=True), np.eye(2), atol=1e-12)


@pytest.mark.parametrize("distinct", [True, False])
@pytest.mark.parametrize(
    "vectors, expected", [([], []), ([None], [None]), ([[0.1, 0.7]] * 7, [[]] * 7)]
)
def test_zero_variance_yields_no_components(spark, vectors, expected, distinct):
    df = create_embeddings_df(spark, vectors)
    model = fit_whitening(df, 4, distinct=distinct)
    assert len(model.explained) == 0 and model.identity_error == 0
    assert whitened(df, model) == expected


def test_rejects_too_many_dimensions(spark, monkeypatch):
    monkeypatch.setattr(whitening, "MAX_DIMENSIONS", 2)
    with pytest.raises(ValueError, match="at most 2"):
        fit_whitening(create_embeddings_df(spark, [[1.0, 2.0, 3.0]]), 1)


@pytest.mark.parametrize("n_vectors", [0, 1, 50])
def test_reloaded_model_transforms_new_vectors_identically(spark, tmp_path, n_vectors):
    vectors = np.random.default_rng(2).standard_normal((60, 6)).tolist()
    model = fit_whitening(create_embeddings_df(spark, vectors[:n_vectors]), 4)
    whitening.save_whitening(spark, model, model_path := str(tmp_path / "model"))
    loaded_model = whitening.load_whitening(spark, model_path)
    holdout_df = create_embeddings_df(spark, vectors[50:])
    np.testing.assert_equal(vars(loaded_model), vars(model))
    assert whitened(holdout_df, loaded_model) == whitened(holdout_df, model)


def test_aggregates_across_batches_blocks_and_empty_partitions(
    spark, settings, monkeypatch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr(whitening, "VECTORS_AT_ONCE", 20)
    vectors = np.random.default_rng(5).standard_normal((500, 150))
    df = create_embeddings_df(spark, vectors.tolist()).repartition(
        8, F.col("vec_id") % 3
    )
    model = fit_whitening(df, 10, distinct=False)
    expected = np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[:-11:-1]
    assert_allclose(model.variances, expected, rtol=1e-12)
    assert_allclose(model.mean, vectors.mean(axis=0), rtol=0, atol=1e-14)


@pytest.mark.parametrize("kind, offset", [("TINYINT", -20), ("BIGINT", 1 << 62)])
def test_integer_vectors_have_exact_totals_and_deviations(
    spark, tmp_path, kind, offset
):
    train_vectors = (
        np.random.default_rng(6).integers(-100, 100, (60, 5)) + offset
    ).tolist()
    invalid_vectors = [None, [], train_vectors[0][:4], [*train_vectors[0][:4], None]]
    data = list(enumerate([*train_vectors, train_vectors[0], *invalid_vectors]))
    df = make_df(spark, data, f"vec_id BIGINT, embedding ARRAY<{kind}>")
    whitening.save_whitening(
        spark, fit_whitening(df, 3), model_path := str(tmp_path / "model")
    )
    model = whitening.load_whitening(spark, model_path)
    assert model.n_vectors == 60 and model.totals == tuple(
        map(sum, zip(*train_vectors))
    )

    expected = [
        sum((60 * x - s) ** 2 for x, s in zip(vector, model.totals))
        for vector in train_vectors
    ]
    deviation = whitening.scaled_squared_distance(F.col("embedding"), model)
    actual = [value for _, value in sorted(df.select("vec_id", deviation).collect())]
    assert actual == [*expected, expected[0], *[None] * len(invalid_vectors)]
    outlier_df = make_df(spark, [([1 << 40] * 5,)], "embedding ARRAY<BIGINT>")
    assert outlier_df.select(deviation).first()[0] is None
