import math

import numpy as np
import pytest

from gridloom.llm import embedding_dedup
from gridloom.llm.embedding_dedup import SignHash, near_duplicate_vectors
from gridloom.llm.inputs import read_table
from gridloom.llm.queries import near_duplicate_embeddings
from tests.helpers import sort_rows, rows
from tests.llm import brute_force
from tests.llm.made_up import make_df, with_conflicting_columns

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def brute_force_dedup(data):
    ids, vectors, labels = map(np.array, zip(*data))
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & (labels == labels[:, None])
        & (ids != ids[:, None])
    )
    roots = brute_force.components(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    degrees = zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    return sort_rows((n, degree, roots[n], roots[n] == n) for n, degree in degrees)


def test_link_counts_and_components_match_brute_force(spark, either_plan):
    rng = np.random.default_rng(1)
    centers = np.repeat(rng.normal(size=(34, 24)), [150, 40, 10, 10] + [2] * 30, axis=0)
    vectors = centers + rng.normal(scale=0.27, size=centers.shape)
    vectors = np.concatenate([vectors, vectors[[0] * 100 + [1, 1, 200]]])
    ids = rng.permutation(len(vectors))
    labels = rng.random(len(vectors)) < 0.2
    data = list(zip(ids.tolist(), vectors.tolist(), labels.astype(int).tolist()))
    result_df = near_duplicate_vectors(
        make_df(spark, data, SCHEMA), miss_rate=1e-7, block_size=16
    )
    assert rows(result_df) == brute_force_dedup(data)


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = brute_force_dedup(rows(read_table(spark, sample_dir, "embeddings")))
    assert rows(near_duplicate_embeddings(spark, sample_dir)) == expected


@pytest.mark.parametrize("miss_rate", [1e-4, 0.1])
@pytest.mark.parametrize("n_vectors", [100, 10**7, 10**10])
def test_miss_rate_at_threshold_is_independent_of_dataset_size(n_vectors, miss_rate):
    bases = np.linalg.qr(np.random.default_rng(1).normal(size=(2_000, 64, 2)))[0]
    left, right = bases[..., 0], bases @ [0.93, math.sqrt(1 - 0.93**2)]
    lsh = SignHash.sized_for(n_vectors, 0.93, miss_rate, seed=0)
    left, right = lsh.sketches(left), lsh.sketches(right)
    collisions = [lsh.codes(left, n) == lsh.codes(right, n) for n in range(lsh.tables)]
    observed_miss_rate = (
        1 - (np.any(collisions, axis=0) & lsh.are_close(left, right)).mean()
    )
    assert observed_miss_rate == pytest.approx(miss_rate, rel=0.4, abs=0.001)


def test_shuffles_only_vectors_with_candidates_and_each_pair_once(spark, monkeypatch):
    rng = np.random.default_rng(2)
    candidate_tables = []
    vectors = rng.normal(size=(3_000, 128))
    vectors[:20] = vectors[20:40] + rng.normal(scale=0.1, size=(20, 128))
    original_with_candidates = embedding_dedup._with_candidates

    def with_candidates_spy(*args):
        candidate_tables.append(original_with_candidates(*args))
        return candidate_tables[-1]

    monkeypatch.setattr(embedding_dedup, "_with_candidates", with_candidates_spy)
    data = [(n, vector, 1) for n, vector in enumerate(vectors.tolist())]
    assert rows(
        near_duplicate_vectors(make_df(spark, data, SCHEMA))
    ) == brute_force_dedup(data)
    assert [table.n_rows for table in candidate_tables] == [40]


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    data = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    data += [(12, [1.0, 2.0], None), (13, [1.0, 2.0], None), (14, [1.0, 2.0, 0.0], 1)]
    data += [
        (20, [1e300, 2e300], 1),
        (21, [1e-300, 2e-300], 1),
        (None, [1.0, 2.0], 1),
    ] * 2
    df = with_conflicting_columns(
        make_df(spark, data, SCHEMA), "node", "weight", "n_links"
    )
    expected = [(n, 0, n, True) for n in range(15)] + [
        (20, 1, 20, True),
        (21, 1, 20, False),
    ]
    assert rows(near_duplicate_vectors(df)) == sort_rows(expected)


def test_empty_input(spark):
    assert rows(near_duplicate_vectors(make_df(spark, [], SCHEMA))) == []
