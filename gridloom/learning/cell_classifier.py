"""Estimate the probability that a position is truly occupied, given the surrounding readings.

A position's *profile* encodes its occupancy, its neighbor count and the binned cell count of the
16-position outer ring. The model is a hierarchy of smoothed positive-label rates: per occupancy
and count, then per profile, then per profile and layer. Each level shrinks toward the previous one,
more strongly the fewer labels it has. Training is therefore a single aggregation regardless of the
number of labels, and scoring is two lookup joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions import bits
from gridloom.functions.coordinates import GRID_KEY
from gridloom.operators.blocks import (
    BLOCK_COLUMNS,
    explode_positions,
    with_block_coordinates,
    with_neighbor_planes,
)
from gridloom.operators.joins import hash_salt, join_lookup
from gridloom.operators.neighbors import HAS_NEIGHBOR_EXPR, count_neighbors
from gridloom.operators.patterns import OUTER_RING_OFFSETS
from gridloom.sources.scratch import materialize
from gridloom.sources.versioned import VersionedTable

# The outer ring's cell count (0 to 16) is bucketed into six bins of width three.
RING_STEP, RING_GRADES = 3, 6
# Pseudo-count: the prior from the coarser level has the weight of this many labels.
PRIOR_WEIGHT = 20
SMOOTHED_PROBABILITY = f"""(nvl(n_real, 0) + {PRIOR_WEIGHT} * nvl(prior, 0.5D))
               / (nvl(n_labels, 0) + {PRIOR_WEIGHT})"""

RING_PLANES = [f"ring_{k}" for k in range(len(OUTER_RING_OFFSETS))]
PROFILE = f"""int({RING_GRADES} * (9 * {bits.value_at("bits")} + {bits.neighbor_count_at()})
                  + ({" + ".join(map(bits.value_at, RING_PLANES))}) div {RING_STEP})"""


def _add_neighborhood_features(blocks: DataFrame) -> DataFrame:
    ring_exprs = (
        f"{bits.shift_plane(*offset)} AS {name}"
        for offset, name in zip(OUTER_RING_OFFSETS, RING_PLANES)
    )
    return count_neighbors(with_neighbor_planes(blocks, reach=2)).selectExpr(
        "*", *ring_exprs
    )


def _count_labels(labels: DataFrame, blocks: DataFrame) -> DataFrame:
    """Count non-null and positive labels by `held_out`, layer and profile."""
    return (
        with_block_coordinates(labels.filter("is_real IS NOT NULL"))
        .groupBy("held_out", "layer", *GRID_KEY, *BLOCK_COLUMNS, "bit")
        .agg(F.expr("count(*) AS n_labels"), F.expr("count_if(is_real) AS n_real"))
        .join(
            _add_neighborhood_features(blocks.drop("layer")),
            [*GRID_KEY, *BLOCK_COLUMNS],
            "left",
        )
        .groupBy("held_out", "layer", F.expr(f"nvl({PROFILE}, 0) AS profile"))
        .agg(F.expr("sum(n_labels) AS n_labels"), F.expr("sum(n_real) AS n_real"))
    )


def _estimate_priors(label_counts: DataFrame) -> DataFrame:
    """Estimate a prior, pooled over layers, for each profile of a labeled (occupancy, count)."""
    return (
        label_counts.withColumnRenamed("profile", "seen")
        .selectExpr("*", f"seen - seen % {RING_GRADES} AS first")
        .selectExpr(
            "*", f"explode(sequence(first, first + {RING_GRADES - 1})) AS profile"
        )
        .groupBy("first", "profile")
        .agg(
            F.expr("sum(if(profile = seen, n_labels, 0)) AS n_labels"),
            F.expr("sum(if(profile = seen, n_real, 0)) AS n_real"),
            F.expr("(sum(n_real) + 0.5D) / (sum(n_labels) + 1) AS prior"),
        )
        .selectExpr("profile", f"{SMOOTHED_PROBABILITY} AS prior")
    )


def _add_probability(df: DataFrame, model: str, row_id: str) -> DataFrame:
    """Add the predicted probability `p_real` to rows with a `layer` and a `profile`."""
    priors, layer_counts = (
        VersionedTable(df.sparkSession, f"{model}/{name}").read()
        for name in ("priors", "layers")
    )
    df = join_lookup(df, priors, (), ["profile"], hash_salt(row_id), "left")
    df = join_lookup(
        df, layer_counts, ["layer"], ["profile"], hash_salt(row_id), "left"
    )
    return df.selectExpr(
        "* EXCEPT (prior, n_labels, n_real)", f"{SMOOTHED_PROBABILITY} AS p_real"
    )


def train(labels: DataFrame, blocks: DataFrame, model: str) -> DataFrame:
    """Fit the model on the labels that are not `held_out` and save it to the path `model`.

    `labels` must include the grid's `layer`. Returns the `evaluation` table, which is saved with
    the model and holds the number of held-out labels and the mean squared error on them.
    """
    spark = labels.sparkSession
    label_counts = materialize(_count_labels(labels, blocks), "tally")
    training = label_counts.filter("NOT held_out").drop("held_out")
    VersionedTable(spark, f"{model}/layers").replace(training)
    VersionedTable(spark, f"{model}/priors").replace(_estimate_priors(training))

    held_out = label_counts.filter("held_out").withColumnsRenamed(
        {"n_labels": "n", "n_real": "hits"}
    )
    squared_error = "hits * pow(1 - p_real, 2) + (n - hits) * pow(p_real, 2)"
    evaluation = VersionedTable(spark, f"{model}/evaluation")
    evaluation.replace(
        _add_probability(held_out, model, "layer").selectExpr(
            "nvl(sum(n), 0) AS n_held_out",
            f"sum({squared_error}) / sum(n) AS mean_squared_error",
        )
    )
    return evaluation.read()


def score(blocks: DataFrame, model: str) -> DataFrame:
    """Predict `p_real` for occupied positions and their neighbors. `blocks` must have `layer`."""
    candidates = explode_positions(
        _add_neighborhood_features(blocks),
        f"bits | {HAS_NEIGHBOR_EXPR} & {bits.inside()}",
    )
    features = candidates.selectExpr(
        *GRID_KEY,
        "i",
        "j",
        f"{bits.is_set('bits')} AS occupied",
        "layer",
        f"{PROFILE} AS profile",
    )
    return _add_probability(features, model, "i, j").drop("layer", "profile")
