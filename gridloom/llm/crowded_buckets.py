"""Exact methods that reduce comparisons when many texts are similar but not near duplicates.

Pages generated from one template are typical: they hash to the same buckets and differ only a little.
"""

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.llm import ragged
from gridloom.llm.frames import join_skewed
from gridloom.sources.scratch import Stored, materialize, store


class SimilarityIndex:
    """An inverted index for comparing one shingle set with all the others at once.

    Each set is delta-encoded against the shingles that most sets contain: its *traits* are the
    minority shingles it has and the majority shingles it lacks. Two sets have the same symmetric
    difference as their traits, so widely shared shingles add no comparison cost.
    """

    def __init__(self, shingle_sets: pa.ListArray) -> None:
        self._sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
        shingle_ids = pd.factorize(shingle_sets.flatten().to_numpy())[0]
        set_ids = ragged.parent_indices(ragged.lengths_to_offsets(self._sizes))
        is_majority = 2 * np.bincount(shingle_ids) > len(shingle_sets)
        majority_ids = np.flatnonzero(is_majority)
        in_majority = is_majority[shingle_ids]
        is_missing = np.ones((len(shingle_sets), len(majority_ids)), bool)
        is_missing[
            set_ids[in_majority], (np.cumsum(is_majority) - 1)[shingle_ids[in_majority]]
        ] = False
        missing_rows, missing_cols = np.nonzero(is_missing)
        set_ids = np.concatenate([set_ids[~in_majority], missing_rows])
        trait_ids = np.concatenate(
            [shingle_ids[~in_majority], majority_ids[missing_cols]]
        )
        self._n_traits = np.bincount(set_ids, None, len(shingle_sets))
        self._n_holders = np.bincount(trait_ids)
        self._traits = np.split(
            trait_ids[np.argsort(set_ids, kind="stable")], np.cumsum(self._n_traits)
        )
        self._holders, self._starts = set_ids[
            np.argsort(trait_ids)
        ], ragged.lengths_to_offsets(self._n_holders)

    def similar_to(self, set_id: int, threshold: Fraction) -> np.ndarray:
        """Return a mask of the sets whose Jaccard similarity to set `set_id` is at least `threshold`."""
        traits = self._traits[set_id]
        postings = self._holders[
            ragged.concat_ranges(self._starts[traits], self._n_holders[traits])
        ]
        diff_sizes = (
            len(traits)
            + self._n_traits
            - 2 * np.bincount(postings, None, len(self._sizes))
        )
        size_sums, (numerator, denominator) = (
            self._sizes[set_id] + self._sizes,
            threshold.as_integer_ratio(),
        )
        return (size_sums - diff_sizes) * denominator >= (
            size_sums + diff_sizes
        ) * numerator


def _prefix_shingles(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix in rarest-first order, excluding shingles unique to that set.

    Prefix filtering (Xiao et al., 2008): two similar sets share a shingle that is in the larger
    set's prefix and is flagged `is_early` in the smaller set's prefix.
    """
    numerator, denominator = threshold.as_integer_ratio()
    doc_shingles = shingle_sets.selectExpr(
        "doc_id", "n_shingles", "explode(shingles) AS shingle"
    )
    shared_shingles = store(
        doc_shingles.groupBy("shingle").count().where("count > 1"), "shared-shingles"
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("count"), "shingle")
    return (
        join_skewed(doc_shingles, shared_shingles, "shingle", "doc_id")
        .withColumn("n_left", F.row_number().over(frequency_window).cast("bigint"))
        .where(f"n_left * {denominator} >= n_shingles * {numerator}")
        .withColumn(
            "is_early",
            F.expr(
                f"n_left * {denominator + numerator} >= n_shingles * {2 * numerator}"
            ),
        )
        .select("doc_id", "shingle", "is_early")
    )


def split_by_rare_shingles(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> tuple[DataFrame, Stored]:
    """Split pivot groups into blocks keyed by rare shingles, where that reduces the pairs to compare.

    `members` has columns `pivot`, `doc_id`, `n_shingles` and `is_stray`. Returns the block
    assignments (block key `circle`, `doc_id`, `n_shingles`, `is_probe`) and the pivots of the
    groups that were split. An outlier (`is_stray`) and any similar member of its group share at
    least one block, one as a probe and the other as a non-probe.
    """
    member_sets = materialize(
        shingle_sets.join(members.hint("merge"), "doc_id", "left_semi"), "crowded-sets"
    )
    # Blocks of kind 1 pair `is_early` outliers with all members; kind 2 covers the remaining pairs.
    roles_expr = """stack(4,
        1, true, is_stray AND is_early, 1, false, true,
        2, true, is_stray, 2, false, is_early AND NOT is_stray
    ) AS (kind, is_probe, applies)"""
    assignments = (
        members.join(_prefix_shingles(member_sets, threshold).hint("merge"), "doc_id")
        .selectExpr("*", roles_expr)
        .where("applies")
        .withColumn("circle", F.xxhash64("pivot", "shingle", "kind"))
        .select("pivot", "circle", "doc_id", "n_shingles", "is_probe")
    )
    assignments = materialize(assignments, "places")
    blocks = assignments.groupBy("pivot", "circle").agg(
        F.expr("double(count_if(is_probe)) * count_if(NOT is_probe) AS n_pairs"),
        F.expr("bit_xor(xxhash64(doc_id, is_probe)) AS company"),
        F.expr("min(doc_id) < max(doc_id) AS has_two"),
    )
    # Shingles of the same phrase produce identical blocks, so deduplicate by membership hash.
    grouped_blocks = blocks.where("n_pairs > 0 AND has_two").groupBy(
        "pivot", "company", "n_pairs"
    )
    blocks = materialize(grouped_blocks.agg(F.min("circle").alias("circle")), "circles")
    saved_pairs = members.groupBy("pivot").agg(
        F.expr("-1D * count_if(is_stray) * count(*) AS n_pairs")
    )
    net_pairs = (
        saved_pairs.union(blocks.select("pivot", "n_pairs"))
        .groupBy("pivot")
        .sum("n_pairs")
    )
    split_pivots = store(
        net_pairs.where(F.col("sum(n_pairs)") < 0).select("pivot"), "split-families"
    )
    selected_blocks = store(
        join_skewed(blocks, split_pivots, "pivot", "circle").select("circle"), "circles"
    )
    return (
        join_skewed(assignments.drop("pivot"), selected_blocks, "circle", "doc_id"),
        split_pivots,
    )
