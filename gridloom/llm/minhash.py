"""Near-duplicate detection with MinHash LSH, verified on the full shingle sets.

1. Compute a signature per document, and collapse identical shingle sets to one representative.
2. Put representatives that agree on a whole band of the signature in the same bucket.
3. Prune candidates with too many shingles that no other candidate has. This exact bound empties
   the buckets that are large only because of boilerplate.
4. Choose each bucket's most central member as its pivot. All documents that share a bucket with a
   pivot form its group and are compared with it, so a cluster of near duplicates takes about one
   comparison per document.
5. Compare documents that do not match their pivot with the rest of the group, in tiles of bounded
   size. In an oversized group, compare them only with members that share one of their rarest
   shingles. No bucket needs to be capped, and tasks emit only links that merge components.
6. Compute connected components from the links with large-star and small-star steps.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.arguments import validate_int, validate_fraction
from gridloom.llm import ragged
from gridloom.llm.components import connected_components
from gridloom.llm.crowded_buckets import SimilarityIndex, split_by_rare_shingles
from gridloom.llm.frames import (
    add_columns,
    join_salted,
    join_skewed,
    deduplicate_by_id,
    with_join_hint,
    select_texts_by_id,
    exclude_doc_ids,
)
from gridloom.llm.words import WordSpans, split_on_whitespace
from gridloom.sources.scratch import ScratchScope, Stored, store

# Each MinHash value is truncated to 16 bits so that a band of four packs into one BIGINT.
MINIMA_PER_BAND = 4
SIGNATURE_MISS_RATE = 1e-6
# A document's load is its shingle count plus a fixed overhead for its signature and row.
ROW_LOAD = 64
SMALL_BLOCK_LOAD = 1 << 14
MAX_SMALL_BLOCKS = 16
LARGE_BLOCK_LOAD = 1 << 20
# `crowded_buckets` pays off from this many unmatched blocks per pivot group and probes per tile.
CROWDED_BLOCKS, CROWDED_PROBES = 8, 8


@dataclass(frozen=True)
class MinHash:
    """Similarity and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability (1 - s^4)^bands. With the defaults,
    this false negative rate is five in a million at the threshold and falls steeply above it.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    bands: int = 32
    seed: int = 0

    def __post_init__(self) -> None:
        validate_int("shingle_words", self.shingle_words, 1)
        validate_int("bands", self.bands, 1, 250)
        validate_fraction("threshold", self.threshold)

    def shingles(self, words: WordSpans) -> list[np.ndarray]:
        """Return the 64-bit hashes of each text's shingles, in text order."""
        hashes = words.hashes()
        n_words = np.diff(words.offsets)
        counts = np.maximum(n_words - self.shingle_words + 1, n_words > 0)
        starts = ragged.concat_ranges(words.offsets[:-1], counts)
        text_lengths = np.repeat(n_words, counts)
        shingles = np.zeros(len(starts), np.uint64)
        for offset in range(self.shingle_words):
            word_hashes = hashes.take(starts + offset, mode="clip") * (
                offset < text_lengths
            )
            shingles = ragged.mix64(shingles + word_hashes)
        shingles = shingles.view(np.int64)
        return [shingles[a:b] for a, b in pairwise(ragged.lengths_to_offsets(counts))]

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct `shingles` of each text."""
        return list(map(ragged.distinct, self.shingles(split_on_whitespace(texts))))

    def signatures(self, sets: list[np.ndarray]) -> pa.ListArray:
        """Compute MinHash signatures with multiply-add hashes, packed as one integer per band.

        An empty set has no bands.
        """
        sizes = np.array([len(shingles) for shingles in sets])
        shingles = np.concatenate(sets).view(np.uint64)
        starts = ragged.lengths_to_offsets(sizes)[:-1][sizes > 0]
        shape = (self.bands * MINIMA_PER_BAND, 2)
        hash_params = np.random.default_rng(self.seed).integers(
            1 << 64, size=shape, dtype=np.uint64
        )
        minima = np.empty((len(starts), len(hash_params)), np.uint64)
        hashed = np.empty_like(shingles)
        for i, (multiplier, increment) in enumerate(hash_params):
            np.multiply(shingles, multiplier | np.uint64(1), out=hashed)
            hashed += increment
            minima[:, i] = np.minimum.reduceat(hashed, starts)
        bands = ragged.mix64(minima).astype(np.uint16).ravel().view(np.int64)
        return ragged.list_array(
            ragged.lengths_to_offsets((sizes > 0) * self.bands), bands
        )

    def exact_threshold(self) -> Fraction:
        """Return the threshold as a fraction, so that rounding errors cannot affect a match."""
        return Fraction(self.threshold).limit_denominator()

    def min_agreement(self) -> int:
        """Return the minimum number of MinHash values that a candidate pair must agree on.

        A pair at the threshold falls short with probability at most `SIGNATURE_MISS_RATE`.
        """
        n = self.bands * MINIMA_PER_BAND
        p = self.threshold
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(probability <= SIGNATURE_MISS_RATE for probability in cdf)


def _digest_sets(sets: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets]
    )


def _to_list_array(sets: list[np.ndarray]) -> pa.Array:
    offsets = ragged.lengths_to_offsets([len(shingles) for shingles in sets])
    return ragged.list_array(offsets, np.concatenate(sets))


def _compute_signatures(
    texts: DataFrame, method: MinHash, whole_sets: bool
) -> DataFrame:
    """Compute each document's `n_shingles` and `signature`.

    Also returns its `shingles` if `whole_sets` is true, and their `digest` otherwise.
    """
    column_name, column_type, convert = (
        ("shingles", "ARRAY<BIGINT>", _to_list_array)
        if whole_sets
        else ("digest", "BINARY", _digest_sets)
    )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ragged.slice_batches(batches, "text", 1 << 18):
            sets = method.shingle_sets(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "signature": method.signatures(sets),
                    column_name: convert(sets),
                }
            )

    schema = f"doc_id BIGINT, n_shingles BIGINT, signature ARRAY<BIGINT>, {column_name} {column_type}"
    return texts.select("doc_id", "text").mapInArrow(sketch_batches, schema)


def are_similar(ours: np.ndarray, theirs: np.ndarray, threshold: Fraction) -> bool:
    """Return whether the Jaccard similarity of two sorted sets is at least `threshold`."""
    intersection = int(
        np.count_nonzero(ours.take(ours.searchsorted(theirs), mode="clip") == theirs)
    )
    union = len(ours) + len(theirs) - intersection
    return intersection * threshold.denominator >= union * threshold.numerator


def _tile_links(
    tile: pa.RecordBatch, min_agreement: int, threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of the links between a tile's probe and non-probe rows."""
    ids = tile["doc_id"].to_numpy()
    is_probe = tile["is_probe"].to_numpy(zero_copy_only=False)
    minima = (
        tile["signature"].flatten().to_numpy().view(np.uint16).reshape(len(tile), -1)
    )
    sets = tile["shingles"].to_numpy(zero_copy_only=False)
    targets = np.flatnonzero(~is_probe)
    component_ids = ids.copy()
    index = (
        SimilarityIndex(tile["shingles"]) if is_probe.sum() >= CROWDED_PROBES else None
    )
    for probe in np.flatnonzero(is_probe):
        candidates = targets[component_ids[targets] != component_ids[probe]]
        if index and len(candidates):
            candidates = candidates[index.similar_to(probe, threshold)[candidates]]
        for target in candidates[
            (minima[candidates] == minima[probe]).sum(axis=1) >= min_agreement
        ]:
            if component_ids[target] != component_ids[probe] and are_similar(
                sets[probe], sets[target], threshold
            ):
                component_ids[component_ids == component_ids[target]] = component_ids[
                    probe
                ]
                yield ids[probe], ids[target]


def _verified_links(places: DataFrame, sets: DataFrame, method: MinHash) -> Stored:
    """Return the verified links from probe `a` to target `b` within each tile.

    `places` holds the tile assignments, with columns `tile`, `doc_id` and `is_probe`.
    """
    min_agreement = method.min_agreement()
    threshold = method.exact_threshold()

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ragged.rebatch_by_key(
            ragged.slice_batches(batches, "shingles"), "tile"
        ):
            links = [
                link
                for start, end in pairwise(ragged.run_offsets(batch["tile"].to_numpy()))
                for link in _tile_links(batch[start:end], min_agreement, threshold)
            ]
            a, b = np.array(links, np.int64).reshape(-1, 2).T
            yield pa.record_batch({"a": a, "b": b})

    tiles = join_salted(places, sets, "doc_id", "tile").repartition("tile")
    links = tiles.sortWithinPartitions("tile", "doc_id").mapInArrow(
        verify_tiles, "a BIGINT, b BIGINT"
    )
    return store(links, "links")


def _n_blocks(load: Column) -> Column:
    """Return the block count for a load: a few small blocks for balance, more if memory requires."""
    balanced_count = F.least(F.ceil(load / SMALL_BLOCK_LOAD), F.lit(MAX_SMALL_BLOCKS))
    return F.greatest(balanced_count, F.ceil(load / LARGE_BLOCK_LOAD))


def _bucket_members(representatives: DataFrame) -> DataFrame:
    """Return one row per document and shared `bucket`, with the bucket's total load (`crowd`)."""
    entries = representatives.selectExpr(
        "doc_id",
        f"n_shingles + {ROW_LOAD} AS load",
        "posexplode(signature) AS (band, minima)",
    ).selectExpr("doc_id", "load", "xxhash64(band, minima) AS bucket")
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("n"), F.sum("load").alias("crowd")
    )
    shared = store(buckets.filter("n > 1").drop("n"), "buckets")
    return store(
        join_skewed(entries, shared, "bucket", "doc_id").drop("load"), "members"
    ).rows


def _filter_linkable_docs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the documents that could have a link, with their maximum match size (`max_partner`).

    A link requires an overlap of t / (1 + t) times the sum of both set sizes, and only shingles
    shared with another candidate can contribute to it.
    """
    shingle_counts = (
        sets.selectExpr("doc_id", "explode(shingles) AS shingle")
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"))
    )
    unique_shingles = shingle_counts.filter("n = 1").selectExpr(
        "doc_id", "0L AS n_shingles", "-1L AS shared"
    )
    totals = (
        sets.selectExpr("doc_id", "n_shingles", "n_shingles AS shared")
        .union(unique_shingles)
        .groupBy("doc_id")
        .agg(F.sum("n_shingles").alias("n_shingles"), F.sum("shared").alias("shared"))
    )
    numerator, denominator = threshold.as_integer_ratio()
    return totals.filter(
        f"shared * {denominator} >= n_shingles * {numerator}"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        f"shared * {denominator + numerator} div {numerator} - n_shingles AS max_partner",
    )


def _group_by_pivot(members: DataFrame, linkable: Stored) -> DataFrame:
    """Return one row per document and `pivot` it shares a bucket with, plus the pivot's `reach`.

    A document's `reach` is the total load of all its buckets. Each bucket's pivot is the member
    with the largest `reach`.
    """
    members = members.join(with_join_hint(linkable), "doc_id")
    best = F.max(F.struct("reach", F.col("doc_id").alias("pivot"))).alias("best")
    pivots = store(
        members.groupBy("bucket").agg(best).select("bucket", "best.*"), "pivots"
    )
    pivot_groups = join_skewed(members.drop("reach"), pivots, "bucket", "doc_id")
    pivot_groups = pivot_groups.filter("doc_id != pivot").drop("bucket", "crowd")
    return store(pivot_groups.distinct(), "families").rows


def _pivot_tiles(pivot_groups: DataFrame) -> DataFrame:
    """Build tiles that pair each pivot with one block of its group."""
    block = F.pmod(F.xxhash64("doc_id"), _n_blocks(F.col("reach")))
    tiled = pivot_groups.withColumn("tile", F.xxhash64("pivot", block))
    pivots = tiled.selectExpr("tile", "pivot AS doc_id", "true AS is_probe").distinct()
    return pivots.union(tiled.selectExpr("tile", "doc_id", "false"))


def _assign_tiles(places: DataFrame, group_key: str) -> DataFrame:
    """Hash each group's probes into `n_down` blocks and its other rows into `n_across` blocks.

    Each pair of a probe block and a non-probe block forms one tile.
    """
    other_block = "explode(sequence(0L, if(is_probe, n_across, n_down) - 1)) AS other"
    own_block = "pmod(xxhash64(doc_id), if(is_probe, n_down, n_across))"
    tile = f"xxhash64({group_key}, if(is_probe, {own_block}, other), if(is_probe, other, {own_block})) AS tile"
    return places.selectExpr("*", other_block).selectExpr(tile, "doc_id", "is_probe")


def _shingle_group_tiles(shingle_groups: DataFrame) -> DataFrame:
    load = F.col("n_shingles") + ROW_LOAD
    is_probe = F.col("is_probe")
    plans = shingle_groups.groupBy("circle").agg(
        F.ceil(F.sum(F.when(is_probe, load)) / LARGE_BLOCK_LOAD).alias("n_down"),
        F.ceil(F.sum(F.when(~is_probe, load)) / LARGE_BLOCK_LOAD).alias("n_across"),
    )
    return _assign_tiles(
        join_skewed(shingle_groups, store(plans, "circle-plans"), "circle", "doc_id"),
        "circle",
    )


def _unmatched_tiles(
    pivot_groups: DataFrame, pivot_links: Stored, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Build tiles that pair a block of a group's unmatched documents with a block of candidates.

    Documents whose set size rules out any link with the other side are excluded.
    """
    matched = with_join_hint(pivot_links).selectExpr(
        "a AS pivot", "b AS doc_id", "true AS matched"
    )
    load = F.col("n_shingles") + ROW_LOAD
    is_unmatched = F.isnull("matched")
    pivot_groups = pivot_groups.join(matched, ["pivot", "doc_id"], "left").withColumn(
        "is_stray", is_unmatched
    )
    plans = pivot_groups.groupBy("pivot").agg(
        F.count("*").alias("n"),
        F.min("n_shingles").alias("smallest"),
        F.max(F.when(is_unmatched, F.col("max_partner"))).alias("largest"),
        _n_blocks(F.sum(F.when(is_unmatched, load))).alias("n_down"),
        _n_blocks(F.sum(load)).alias("n_across"),
    )
    plans = plans.filter("n > 1 AND smallest <= largest")
    tiles = []
    is_oversized = F.col("n_down") >= CROWDED_BLOCKS
    pending_groups = store(plans, "unsettled", n_crowded=F.count_if(is_oversized))
    members = join_skewed(pivot_groups, pending_groups, "pivot", "doc_id")
    if pending_groups.measures["n_crowded"]:
        shingle_groups, split_pivots = split_by_rare_shingles(
            members.filter(is_oversized), sets, threshold
        )
        members = join_skewed(members, split_pivots, "pivot", "doc_id", "left_anti")
        tiles.append(_shingle_group_tiles(shingle_groups))
    roles = "stack(2, true, is_stray AND max_partner >= smallest, false, n_shingles <= largest)"
    assignments = members.selectExpr("*", f"{roles} AS (is_probe, applies)").filter(
        "applies"
    )
    return reduce(DataFrame.union, tiles, _assign_tiles(assignments, "pivot"))


def _find_links(
    texts: DataFrame, representatives: DataFrame, method: MinHash
) -> DataFrame:
    members = _bucket_members(representatives)
    total_loads = with_join_hint(
        store(members.groupBy("doc_id").agg(F.sum("crowd").alias("reach")), "reach")
    )
    candidates = texts.join(total_loads, "doc_id", "left_semi")
    sets = store(_compute_signatures(candidates, method, whole_sets=True), "sets").rows
    linkable = store(
        _filter_linkable_docs(sets, method.exact_threshold()).join(
            total_loads, "doc_id"
        ),
        "viable",
    )
    pivot_groups = _group_by_pivot(members, linkable)
    pivot_links = _verified_links(_pivot_tiles(pivot_groups), sets, method)
    unmatched_tiles = _unmatched_tiles(
        pivot_groups, pivot_links, sets, method.exact_threshold()
    )
    unmatched_links = _verified_links(unmatched_tiles, sets, method)
    return pivot_links.rows.union(unmatched_links.rows)


def with_shingles(docs: DataFrame, method: MinHash, **text_columns: str) -> DataFrame:
    """Add a shingle set column for each `output_column="text_column"` keyword argument.

    All columns are computed in one map, since each extra map in a task needs another Python worker.
    """

    def compute_shingles(rows: pa.ListArray) -> list[pa.Array]:
        columns = (pc.list_element(rows, i) for i in range(len(text_columns)))
        return [_to_list_array(method.shingle_sets(column)) for column in columns]

    schema = ", ".join(f"{name} ARRAY<BIGINT>" for name in text_columns)
    return add_columns(docs, F.array(*text_columns.values()), schema, compute_shingles)


def near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Cluster documents (`doc_id`, `text`) whose shingle sets meet the similarity threshold.

    Returns one row per id: `doc_id`, `n_shingles`, `component_id` (the smallest id in its connected
    component) and `kept` (whether `doc_id` equals `component_id`).

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with too few words forms a
    single shingle. A null or blank text has no shingles and matches nothing. Long texts are never
    truncated. Rows with a null id are dropped, the greatest text is used for duplicate ids, and
    other columns are ignored. Empty input produces empty output.
    """
    texts = select_texts_by_id(docs)
    with ScratchScope(docs.sparkSession) as scope:
        sketches = store(
            _compute_signatures(texts, method, whole_sets=False), "signatures"
        ).rows
        digest_groups = (
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("node"), F.count("*").alias("n"))
        )
        duplicate_sets = store(digest_groups.filter("n > 1").drop("n"), "copies")
        sketches = join_skewed(sketches, duplicate_sets, "digest", "doc_id", "left")
        sketches = sketches.withColumn("node", F.coalesce("node", "doc_id"))
        components = connected_components(
            _find_links(texts, sketches.filter("node = doc_id"), method)
        )
        clusters = join_skewed(
            sketches, components, "node", "doc_id", "left"
        ).selectExpr("doc_id", "n_shingles", "nvl(component, node) AS component_id")
        clusters = scope.keep(store(clusters, "near-duplicates")).rows
    return clusters.selectExpr("*", "doc_id = component_id AS kept")


def drop_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Return the rows that `near_duplicates` marks as `kept`, with all their input columns."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    return exclude_doc_ids(docs, near_duplicates(docs, method).filter("NOT kept"))
