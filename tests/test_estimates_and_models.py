"""Test estimates against their error bounds and models against simple baselines."""

from collections import defaultdict

import numpy as np

from gridloom import Rule
from gridloom.learning import cell_classifier
from gridloom.learning.cleaning_rule import learn_rules
from gridloom.learning.textures import FEATURES, classify_textures
from gridloom.operators.ranks import compute_value_ranks
from gridloom.plans import estimates, inputs, learning
from gridloom.sources.versioned import VersionedTable
from tests.helpers import (
    assert_same_table,
    make_blocks_df,
    sort_rows,
    rows,
    sql,
    query_rows,
)


def assert_close_counts(df, exact_rows, rel_tol):
    """Assert that keys match and counts (the last column) are within `rel_tol` or 2; zeros must be exact."""
    estimated = {tuple(key): count for *key, count in rows(df)}
    assert df.count() == len(exact_rows)
    for *key, count in exact_rows:
        assert abs(estimated[tuple(key)] - count) <= (
            max(2, rel_tol * count) if count else 0
        )


def test_approx_coverage_is_within_tolerance(spark, data_dir):
    exact_rows = query_rows(data_dir, estimates.EXACT_COVERAGE_SQL)
    assert_close_counts(estimates.approx_coverage(spark, data_dir), exact_rows, 0.05)


def test_approx_nearby_sensors_is_within_tolerance(spark, data_dir):
    exact_rows = query_rows(data_dir, estimates.EXACT_NEARBY_SENSORS_SQL)
    assert_close_counts(
        estimates.approx_nearby_sensors(spark, data_dir), exact_rows, 0.1
    )


def test_approx_focal_quantiles_are_within_rank_error(spark, data_dir):
    exact_rows = query_rows(data_dir, estimates.FOCAL_SUMS_BY_LAYER_SQL)
    sums = {layer: np.array(totals) for layer, totals in exact_rows}
    result = rows(estimates.approx_focal_quantiles(spark, data_dir))
    assert len(result) == 6 * len(sums)
    for layer, pct, n_cells, estimate in result:
        assert n_cells == len(sums[layer])
        assert estimate in sums[layer]
        assert 100 * np.mean(sums[layer] < estimate) <= pct + 0.5
        assert 100 * np.mean(sums[layer] <= estimate) >= pct - 0.5


def test_ranks_accumulate_across_chunks(spark):
    values = [-9, -9, -1, 0, 3, 4, 4, 4, 2**40]
    df = spark.createDataFrame(
        [(None, x) for x in values] + [("b", 4)], "g STRING, x BIGINT"
    )
    expected = [
        (None, x, sum(y < x for y in values), sum(y <= x for y in values), 9)
        for x in set(values)
    ]
    assert rows(compute_value_ranks(df, ["g"], "x", 2)) == sort_rows(
        [*expected, ("b", 4, 0, 1, 1)]
    )


def test_classifier_is_competitive_with_baseline_on_held_out_labels(spark, data_dir):
    scored_df = learning.learn_cell_classifier(spark, data_dir)
    assert_same_table(
        scored_df.drop("p_real"), sql(data_dir, learning.CANDIDATE_POSITIONS_SQL)
    )
    probabilities = {
        tuple(position): p_real for *position, _, p_real in rows(scored_df)
    }
    assert all(0 <= p_real <= 1 for p_real in probabilities.values())

    labels = query_rows(data_dir, learning.CANDIDATE_LABELS_SQL)
    training, held_out = defaultdict(list), []
    for is_held_out, is_real, case, *position in labels:
        if is_held_out:
            held_out.append((is_real, case, probabilities[tuple(position)]))
        else:
            training[case].append(is_real)
    baseline_error = sum(
        (label - np.mean(training[case] or 0.5)) ** 2 for label, case, _ in held_out
    )
    assert (
        sum((label - p_real) ** 2 for label, _, p_real in held_out)
        <= 1.2 * baseline_error
    )


def test_held_out_labels_affect_error_but_not_model(spark, sample_dir, tmp_path):
    labels_df = inputs.labels(spark, sample_dir).selectExpr(
        "*", "label_id % 5 = 0 AS held_out"
    )
    flipped_df = labels_df.selectExpr(
        "* EXCEPT (is_real)", "is_real != held_out AS is_real"
    )
    blocks_df = inputs.load_observed_blocks(spark, sample_dir, ["layer"])
    original_path = str(tmp_path / "honest")
    flipped_path = str(tmp_path / "misled")
    ((count, error),) = rows(cell_classifier.train(labels_df, blocks_df, original_path))
    ((_, flipped_error),) = rows(
        cell_classifier.train(flipped_df, blocks_df, flipped_path)
    )
    assert count == labels_df.where("held_out AND is_real IS NOT NULL").count()
    assert error < 0.15 < 0.5 < flipped_error
    original_scores, flipped_scores = (
        rows(cell_classifier.score(blocks_df, path))
        for path in (original_path, flipped_path)
    )
    assert original_scores == flipped_scores


def test_learned_rules_are_written_as_valid_rules(spark, awkward_dir, tmp_path):
    labels_df = inputs.labels(spark, awkward_dir)
    blocks_df = inputs.load_observed_blocks(spark, awkward_dir)
    cases_df = learn_rules(labels_df, blocks_df, str(tmp_path))
    rule_rows = rows(VersionedTable(spark, str(tmp_path / "rules")).read())
    rules = {layer: Rule(fill, keep) for layer, fill, keep in rule_rows}
    for layer, occupied, n, ends_occupied in rows(cases_df.drop("n_labels", "n_real")):
        assert ends_occupied == (
            n in (rules[layer].keep if occupied else rules[layer].fill)
        )


def test_texture_clusters_are_at_least_as_compact_as_density_quartiles(spark, data_dir):
    tiles_df = learning.learn_tile_textures(spark, data_dir)
    assert_same_table(
        tiles_df.drop("texture"), sql(data_dir, learning.TILE_FEATURES_SQL)
    )
    tiles_pdf = tiles_df.toPandas().sort_values(
        ["density", "grid_id", "tile_i", "tile_j"]
    )
    if tiles_pdf.empty:
        return

    def compute_inertia(groups):
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    points = tiles_pdf[list(FEATURES)].to_numpy()
    texture = tiles_pdf["texture"].to_numpy()
    assert set(texture) == {0, 1, 2, 3}
    clusters = [points[texture == k] for k in range(4)]
    distances = [
        ((points - cluster.mean(axis=0)) ** 2).sum(axis=1) for cluster in clusters
    ]
    assert np.mean(np.argmin(distances, axis=0) == texture) >= 0.95
    assert compute_inertia(clusters) <= compute_inertia(np.array_split(points, 4))


def test_saves_centroids_with_fewer_distinct_textures_than_clusters(spark, tmp_path):
    blocks_df = make_blocks_df(
        spark, {"a": (8, 40, {(1, 1), (1, 11), (1, 21), (2, 21)})}
    )
    assert rows(classify_textures(blocks_df, 4, str(tmp_path)), "texture") == [
        (0,),
        (0,),
        (1,),
    ]
    centroids_df = VersionedTable(spark, str(tmp_path / "means")).read()
    assert rows(centroids_df) == [(0, 1 / 64, 0, 1), (1, 2 / 64, 1 / 8, 0)]
