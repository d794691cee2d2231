"""Find near-duplicate vectors with random-hyperplane LSH, verified by exact cosine similarity.

Exact duplicates are first collapsed into one vector weighted by their count. A vector's sketch is
its sign bits against a pool of hyperplanes, and each hash table uses a subset of those bits as the
bucket key. Each bucket is self-joined in tiles of bounded size, so a skewed bucket is spread across
tasks instead of being capped. Only the compact sketches are replicated to every table; a full
vector is shuffled only to the tiles where it has a candidate. Pairs never leave a task: each tile
returns link counts and a spanning forest, from which the connected components are built.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.arguments import validate_int
from gridloom.llm import ragged
from gridloom.llm.components import connected_components
from gridloom.llm.frames import (
    add_columns,
    join_skewed,
    deduplicate_by_id,
    shuffle_partitions,
    with_join_hint,
)
from gridloom.operators.graphs import label_components
from gridloom.sources.scratch import ScratchScope, Stored, store

MIN_BITS, VECTORS_PER_BUCKET = 8, 128
POOL_PLANES_PER_BIT = 24
# Fraction of the false-negative budget allocated to filtering pairs by sketch Hamming distance.
SCREENING_SHARE = 0.1
IS_USABLE = """label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"""


def _binomial_pmf(trials: int, p: float) -> np.ndarray:
    """Return the probability of each number of successes from 0 to `trials`."""
    k = np.arange(trials)
    log_ratios = np.log((trials - k) / (k + 1) * p / (1 - p))
    return np.exp(np.cumsum([trials * math.log1p(-p), *log_ratios]))


@dataclass(frozen=True)
class SignHash:
    """LSH with `tables` hash tables, each sampling `bits` from a pool of `planes` random hyperplanes.

    Two vectors are candidates if they share a bucket and the Hamming distance between their
    sketches is at most `max_distance`.
    """

    bits: int
    tables: int
    planes: int
    max_distance: int
    seed: int

    @classmethod
    def sized_for(
        cls, n_vectors: int, threshold: float, miss_rate: float, seed: int
    ) -> "SignHash":
        """Choose enough bits to keep buckets small and enough tables to meet `miss_rate` at `threshold`."""
        bits = max(MIN_BITS, (n_vectors // VECTORS_PER_BUCKET).bit_length())
        planes = 64 * math.ceil(bits * POOL_PLANES_PER_BIT / 64)
        distance_pmf = _binomial_pmf(planes, math.acos(threshold) / math.pi)
        tail_probs = np.cumsum(distance_pmf[::-1])[::-1]
        distances = np.flatnonzero(tail_probs > SCREENING_SHARE * miss_rate)
        bit_match_probs = [
            np.maximum(1 - distances / (planes - n_drawn), 0) for n_drawn in range(bits)
        ]
        table_miss_probs = 1 - np.prod(bit_match_probs, axis=0)
        miss_budget = (1 - SCREENING_SHARE) * miss_rate
        tables = next(
            n
            for n in count(1)
            if distance_pmf[distances] @ table_miss_probs**n <= miss_budget
        )
        return cls(bits, tables, planes, int(distances[-1]), seed)

    @cached_property
    def masks(self) -> np.ndarray:
        """One bitmask per table, selecting the sketch bits that it uses."""
        is_used = np.tile(np.arange(self.planes) < self.bits, (self.tables, 1))
        is_used = np.random.default_rng([self.seed, 1]).permuted(is_used, axis=1)
        return np.packbits(is_used, axis=1).view(np.uint64)

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's sign bits, packed into 64-bit words.

        Vectors and hyperplanes are quantized to integers, so the signs are exact and deterministic
        across tasks.
        """
        shape = (vectors.shape[1], self.planes)
        planes = np.rint(
            np.random.default_rng(self.seed).normal(scale=1 << 10, size=shape)
        )
        return np.packbits(np.rint(vectors * (1 << 20)) @ planes > 0, axis=1).view(
            np.uint64
        )

    def codes(self, sketches: np.ndarray, table: int) -> np.ndarray:
        """Hash the bits of each sketch that `table` uses."""
        word_salts = np.arange(sketches.shape[1], dtype=np.uint64) * ragged.GOLDEN_GAMMA
        return (
            ragged.mix64((sketches & self.masks[table]) + word_salts)
            .sum(axis=1)
            .view(np.int64)
        )

    def are_close(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return whether the Hamming distance along the last axis is at most `max_distance`."""
        distance = np.uint16(0)
        for word in range(first.shape[-1]):
            distance = distance + np.bitwise_count(first[..., word] ^ second[..., word])
        return distance <= self.max_distance


def _scaled_matrices(
    embeddings: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and vectors grouped by length, each scaled below 1 by a power of two."""
    lengths = embeddings.value_lengths().to_numpy()
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        vectors = (
            embeddings.take(indices)
            .flatten()
            .to_numpy()
            .astype(float)
            .reshape(-1, length)
        )
        yield indices, np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )


def _assign_buckets(vectors: DataFrame, hashing: SignHash) -> DataFrame:
    """Return one row per vector and hash `table`, with the vector's `sketch` and `bucket`."""

    def hash_vectors(embeddings: pa.ListArray) -> list[pa.Array]:
        sketches = np.empty((len(embeddings), hashing.planes // 64), np.uint64)
        for indices, matrix in _scaled_matrices(embeddings):
            sketches[indices] = hashing.sketches(matrix)
        codes = np.column_stack(
            [hashing.codes(sketches, table) for table in range(hashing.tables)]
        )
        row_offsets = np.arange(len(embeddings) + 1)
        packed = ragged.binary_array(
            sketches.ravel().view(np.uint8), row_offsets * (hashing.planes // 8)
        )
        return [
            packed.cast(pa.binary()),
            ragged.list_array(row_offsets * hashing.tables, codes.ravel()),
        ]

    hash_schema = "sketch BINARY, codes ARRAY<BIGINT>"
    hashed = add_columns(
        vectors, F.col("embedding"), hash_schema, hash_vectors
    ).selectExpr("node", "xxhash64(label, size(embedding)) AS space", "sketch", "codes")
    entries = store(hashed, "sketches").rows.selectExpr(
        "*", "posexplode(codes) AS (table, code)"
    )
    return entries.selectExpr(
        "node", "sketch", "table", "xxhash64(space, table, code) AS bucket"
    )


def _assign_tiles(entries: DataFrame, block_size: int) -> DataFrame:
    """Split oversized buckets into blocks and assign a `tile` to each pair of blocks in a bucket.

    `side` is -1 or 1 for the two blocks of a tile, or 0 when a block is paired with itself.
    """
    block_counts = entries.groupBy("bucket").agg(
        F.ceil(F.count("*") / block_size).alias("n_blocks")
    )
    oversized_buckets = store(block_counts.filter("n_blocks > 1"), "crowded-buckets")
    tile_expr = "xxhash64(bucket, least(block, other), greatest(block, other)) AS tile"
    side_expr = "int(signum(block - other)) AS side"
    return (
        join_skewed(entries, oversized_buckets, "bucket", "node", "left")
        .fillna({"n_blocks": 1})
        .selectExpr("*", "pmod(xxhash64(node), n_blocks) AS block")
        .selectExpr("*", "explode(sequence(0L, n_blocks - 1)) AS other")
        .selectExpr("node", "sketch", "table", side_expr, tile_expr)
    )


def _partition_by_tile(rows: DataFrame) -> DataFrame:
    """Repartition and sort by tile. Cost scales with pairs, not rows, so all partitions are used."""
    partitioned = rows.repartition(shuffle_partitions(rows), "tile")
    return partitioned.sortWithinPartitions("tile", "node")


def _iter_candidate_pairs(
    rows: pa.RecordBatch, sketches: np.ndarray, hashing: SignHash
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each tile that has candidate pairs, with the tile-relative indices of those pairs.

    Each pair is emitted once, by a single tile of the first table in which it shares a bucket.
    """
    table = rows["table"].to_numpy()
    side = rows["side"].to_numpy()
    for start, end in pairwise(ragged.run_offsets(rows["tile"].to_numpy())):
        if end - start < 2:
            continue
        tile = slice(start, end)
        tile_sketches = sketches[tile]
        left = np.flatnonzero(side[tile] <= 0)
        right = np.flatnonzero(side[tile] >= 0)
        is_candidate = hashing.are_close(
            tile_sketches[left, None], tile_sketches[None, right]
        )
        if side[start] == 0:
            is_candidate &= left[:, None] < right
        for earlier_table in range(table[start]):
            if not is_candidate.any():
                break
            codes = hashing.codes(tile_sketches, earlier_table)
            is_candidate &= codes[left, None] != codes[right]
        a, b = np.nonzero(is_candidate)
        if len(a):
            yield tile, left[a], right[b]


def _with_candidates(entries: DataFrame, hashing: SignHash) -> Stored:
    """Keep the entries that have a candidate in their tile, and drop the `sketch` column."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ragged.rebatch_by_key(batches, "tile"):
            sketches = (
                ragged.flatten_bytes(batch["sketch"])[0]
                .view(np.uint64)
                .reshape(len(batch), -1)
            )
            has_candidate = np.zeros(len(batch), bool)
            for tile, a, b in _iter_candidate_pairs(batch, sketches, hashing):
                has_candidate[tile][a] = has_candidate[tile][b] = True
            yield batch.drop_columns("sketch").filter(has_candidate)

    candidates = _partition_by_tile(entries).mapInArrow(
        filter_batches, "node BIGINT, table INT, side INT, tile BIGINT"
    )
    return store(candidates, "candidates")


def _verify_candidates(
    rows: pa.RecordBatch, vectors: np.ndarray, hashing: SignHash, threshold: float
) -> pa.RecordBatch:
    """Verify pairs by exact cosine and return each linked row's link count and `root` in its tile."""
    node = rows["node"].to_numpy()
    weight = rows["weight"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    n_links = np.zeros(len(rows), np.int64)
    root = node.copy()
    for tile, a, b in _iter_candidate_pairs(rows, hashing.sketches(vectors), hashing):
        dot_products = vectors[tile] @ vectors[tile].T
        is_linked = dot_products[a, b] / (norms[tile][a] * norms[tile][b]) >= threshold
        a, b = a[is_linked], b[is_linked]
        np.add.at(n_links[tile], a, weight[tile][b])
        np.add.at(n_links[tile], b, weight[tile][a])
        root[tile] = node[tile][label_components(len(dot_products), a, b)]
    return pa.record_batch({"node": node, "n_links": n_links, "root": root}).filter(
        n_links > 0
    )


def _find_links(
    vectors: DataFrame, hashing: SignHash, threshold: float, block_size: int
) -> Stored:
    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ragged.rebatch_by_key(
            ragged.slice_batches(batches, "embedding"), "tile"
        ):
            for indices, matrix in _scaled_matrices(batch["embedding"]):
                yield _verify_candidates(
                    batch.take(indices), matrix, hashing, threshold
                )

    candidates = _with_candidates(
        _assign_tiles(_assign_buckets(vectors, hashing), block_size), hashing
    )
    tiles = _partition_by_tile(
        vectors.select("node", "weight", "embedding").join(
            with_join_hint(candidates), "node"
        )
    )
    tile_links = tiles.mapInArrow(
        verify_batches, "node BIGINT, n_links BIGINT, root BIGINT"
    )
    return store(
        tile_links.groupBy("node", "root").agg(F.sum("n_links").alias("n_links")),
        "links",
    )


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    miss_rate: float = 1e-4,
    block_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Cluster vectors (`vec_id`, `embedding`, `label`) by cosine similarity within each label.

    Pairs below `threshold` are never linked. A pair exactly at the threshold is missed with
    probability `miss_rate` regardless of table size, and more similar pairs far less often. Returns
    one row per id: `vec_id`, `n_links` (number of directly linked vectors), `component_id` (the
    smallest id in its connected component) and `kept` (whether `vec_id` equals `component_id`).

    A vector is never linked if its label is null, or if it is null, empty, all zeros or has a null
    or non-finite element. Vectors of different lengths are never linked. Rows with a null id are
    dropped, duplicate ids keep the greatest vector, and other columns are ignored. Empty input
    gives an empty result.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1):
        raise ValueError("threshold and miss_rate must lie between 0 and 1")
    validate_int("block_size", block_size, 1)
    rows = embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding", "label")
    digest_expr = f"if({IS_USABLE}, unhex(sha1(to_json(struct(label, embedding)))), NULL) AS digest"
    rows = deduplicate_by_id(rows, "vec_id", "embedding").selectExpr("*", digest_expr)
    with ScratchScope(embeddings.sparkSession) as scope:
        rows = store(rows, "vectors").rows
        digest_groups = rows.filter("digest IS NOT NULL").groupBy("digest")
        digest_groups = digest_groups.agg(
            F.min("vec_id").alias("node"), F.count("*").alias("weight")
        )
        exact_duplicates = store(digest_groups.filter("weight > 1"), "copies")
        rows = join_skewed(rows, exact_duplicates, "digest", "vec_id", "left")
        rows = rows.withColumn("node", F.coalesce("node", "vec_id")).fillna(
            {"weight": 1}
        )
        distinct_vectors = rows.filter("node = vec_id AND digest IS NOT NULL").drop(
            "vec_id", "digest"
        )
        max_label_size = (
            distinct_vectors.groupBy("label").count().agg(F.max("count")).first()[0]
            or 0
        )
        hashing = SignHash.sized_for(max_label_size, threshold, miss_rate, seed)

        links = _find_links(distinct_vectors, hashing, threshold, block_size)
        link_counts = links.view(
            links.rows.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        )
        components = connected_components(
            links.rows.selectExpr("node AS a", "root AS b")
        )
        for table in (link_counts, components):
            rows = join_skewed(rows, table, "node", "vec_id", "left")
        clusters = rows.selectExpr(
            "vec_id",
            "weight - 1 + nvl(n_links, 0) AS n_links",
            "nvl(component, node) AS component_id",
        )
        clusters = scope.keep(store(clusters, "near-duplicate-vectors")).rows
    return clusters.selectExpr("*", "vec_id = component_id AS kept")
