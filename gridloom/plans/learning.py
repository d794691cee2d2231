"""Queries that evaluate and learn cleaning rules, kernels and classifiers."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.functions.coordinates import EXTENT_COLUMNS
from gridloom.learning import cell_classifier
from gridloom.learning.cleaning_rule import learn_rules
from gridloom.learning.regression import fit_focal_weights
from gridloom.learning.textures import classify_textures
from gridloom.operators.rulebook import count_labels_by_case, score_rules
from gridloom.plans import inputs
from gridloom.plans.sql_parts import (
    IN_BOUNDS_CONDITION,
    SEEN_CTE,
    VALID_RULES_CTE,
    RULE_CONDITION,
    states_sql,
)
from gridloom.sources.scratch import materialize, new_scratch_path
from gridloom.sources.tables import read_table

LABELED_CTE = f"""{SEEN_CTE},
labeled AS (
    SELECT layer, is_real, coalesce(occupied, false) AS occupied, coalesce(n, 0) AS n
    FROM cell_labels JOIN grids USING (grid_id)
    LEFT JOIN {states_sql("seen")} USING (grid_id, height, width, i, j)
    WHERE {IN_BOUNDS_CONDITION} AND is_real IS NOT NULL)"""


def rule_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a confusion matrix for one pass of each rule against the labels, to select a rule per layer."""
    labels = inputs.labels(spark, data_dir)
    blocks = inputs.load_observed_blocks(spark, data_dir)
    rules = read_table(spark, data_dir, "grid_rules")
    return score_rules(
        rules, count_labels_by_case(labels, blocks, per=["layer"]), per=["layer"]
    )


RULE_SCORECARD_SQL = f"""
WITH {LABELED_CTE}, {VALID_RULES_CTE}
SELECT rule_id, layer,
       count(*) FILTER (yielded AND is_real) AS tp,
       count(*) FILTER (yielded AND NOT is_real) AS fp,
       count(*) FILTER (NOT yielded AND is_real) AS fn,
       count(*) FILTER (NOT yielded AND NOT is_real) AS tn
FROM (SELECT *, {RULE_CONDITION} AS yielded FROM labeled, valid_rules) GROUP BY ALL
"""


def learn_cleaning_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn each layer's fill/keep rule from the majority label for each (occupancy, neighbor count) case."""
    labels = inputs.labels(spark, data_dir)
    blocks = inputs.load_observed_blocks(spark, data_dir)
    return learn_rules(labels, blocks, new_scratch_path(spark, "learned-rules"))


LEARN_CLEANING_RULE_SQL = f"""
WITH {LABELED_CTE},
cases AS (
    SELECT * FROM (SELECT DISTINCT layer FROM labeled),
                  (VALUES (true), (false)) a(occupied), range(9) b(n))
SELECT c.*, count(is_real) AS n_labels, count(*) FILTER (is_real) AS n_real,
       CASE WHEN c.n = 0 AND NOT c.occupied THEN false
            WHEN 2 * n_real = n_labels THEN c.occupied
            ELSE 2 * n_real > n_labels END AS ends_occupied
FROM cases c
LEFT JOIN labeled l
       ON l.layer IS NOT DISTINCT FROM c.layer AND l.occupied = c.occupied AND l.n = c.n
GROUP BY 1, 2, 3
"""


def learn_cell_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the labels and predict the probability that each candidate position is real.

    Every fifth label is held out of training to measure the model's error.
    """
    labels = inputs.labels(spark, data_dir).selectExpr(
        "*", "label_id % 5 = 0 AS held_out"
    )
    blocks = materialize(
        inputs.load_observed_blocks(spark, data_dir, ["layer"]), "blocks"
    )
    model_path = new_scratch_path(spark, "classifier")
    cell_classifier.train(labels, blocks, model_path)
    return cell_classifier.score(blocks, model_path)


CANDIDATE_POSITIONS_SQL = (
    f"WITH {SEEN_CTE} SELECT grid_id, i, j, occupied FROM {states_sql('seen')}"
)
CANDIDATE_LABELS_SQL = f"""
WITH {SEEN_CTE}
SELECT label_id % 5 = 0 AS held_out, is_real, 9 * occupied::INT + n AS case_no, grid_id, i, j
FROM cell_labels JOIN {states_sql("seen")} USING (grid_id, i, j) WHERE is_real IS NOT NULL
"""


def learn_tile_textures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the occupied 8x8 tiles into four texture classes, from speckled (0) to solid (3)."""
    tiles = classify_textures(
        inputs.load_observed_blocks(spark, data_dir),
        4,
        new_scratch_path(spark, "textures"),
    )
    return tiles.drop(*EXTENT_COLUMNS).withColumnsRenamed(
        {"block_i": "tile_i", "block_j": "tile_j"}
    )


TILE_FEATURES_SQL = f"""
WITH {SEEN_CTE}
SELECT grid_id, (i - 1) // 8 AS tile_i, (j - 1) // 8 AS tile_j, count(*) / 64 AS density,
       avg(n) / 8 AS cohesion, avg((n = 0)::INT) AS speck_share
FROM {states_sql("seen")} WHERE occupied GROUP BY ALL
"""


def learn_focal_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the 3x3 kernel that best predicts a pixel from its neighbors across all rasters."""
    return fit_focal_weights(inputs.raster_rows(spark, data_dir))
