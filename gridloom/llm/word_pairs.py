"""Count all bigrams (pairs of adjacent tokens) in a corpus, balanced across shards.

Each token is identified by its key, a 62-bit hash. To reduce shuffle size, tokens are encoded as
codes: a frequent token's code is its frequency rank, and a rare token's code is its key.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.llm import packing, ragged
from gridloom.llm.frames import share, shuffle_partitions
from gridloom.llm.words import split_on_whitespace
from gridloom.sources.scratch import ScratchScope, Stored, store

# End-of-text token and lower bound for all keys. Also the context of each text's first word.
END = 1 << 62
TOKENS_PER_SHARD = 1 << 20
SHARDS_PER_PARTITION = 4
SLICE_BYTES = 1 << 21
# Block kinds, in the order they are read within a shard.
WORD_STATISTICS, PAIR_COUNTS, OCCURRENCES, DOCUMENT_SUMS = range(4)


def tokenize(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the `doc_id` and key of every token, in slices that never split a text."""
    for batch in ragged.slice_batches(batches, "text", SLICE_BYTES):
        words = split_on_whitespace(batch["text"])
        keys = (words.hashes() >> np.uint64(2)).view(np.int64) | END
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(words.offsets) + 1)
        yield doc_ids, np.insert(keys, words.offsets[1:], END)


def hash_pairs(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return a non-negative hash of each (context, word) pair."""
    return (
        ragged.mix64(ragged.mix64(contexts) + words.view(np.uint64)) >> np.uint64(1)
    ).view(np.int64)


@dataclass(frozen=True)
class ShardLayout:
    """The `frequent` tokens (count of at least `min_count`) and the pair-to-shard assignment."""

    frequent: pd.Index
    min_count: int
    n_shards: int

    def codes(self, keys: np.ndarray) -> np.ndarray:
        """Encode token keys as codes."""
        ranks = self.frequent.get_indexer(keys)
        return np.where(ranks < 0, keys, ranks)

    def keys(self, codes: np.ndarray) -> np.ndarray:
        """Decode codes back to token keys."""
        keys, is_rank = codes.copy(), codes < END
        keys[is_rank] = self.frequent.to_numpy()[codes[is_rank]]
        return keys

    def shards(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Shard each pair by its word if rare, else by its context if rare, else by the pair hash.

        This spreads frequent tokens over all shards to avoid skew and confines rare ones to a few.
        """
        fallback_keys = np.where(contexts >= END, contexts, hash_pairs(contexts, words))
        return np.where(words >= END, words, fallback_keys) % self.n_shards

    def collect(
        self, words: DataFrame, columns: list[str], max_value: int
    ) -> np.ndarray:
        """Collect `columns` (integers, 0 to `max_value`) of frequent words as a matrix by rank."""
        matrix = np.zeros(
            (len(self.frequent), len(columns)), np.min_scalar_type(-max_value - 1)
        )
        collected = (
            words.where(F.col("n") >= self.min_count)
            .selectExpr("word", *columns)
            .toArrow()
        )
        for batch in collected.to_batches():
            keys, *values = (column.to_numpy() for column in batch.columns)
            matrix[self.codes(keys)] = np.column_stack(values)
        return matrix


def by_shard(blocks: DataFrame) -> DataFrame:
    """Repartition blocks by shard and sort each partition by shard and block kind."""
    return blocks.repartition("shard").sortWithinPartitions("shard", "kind")


def collect_most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """Collect at most `limit` rows with the largest `n`, avoiding a single-partition sort."""
    bucketed = counts.withColumn("level", F.floor(16 * F.log2("n")))
    min_level, cumulative_rows = math.inf, 0
    for level, n_rows in sorted(
        bucketed.groupBy("level").count().collect(), reverse=True
    ):
        if (cumulative_rows := cumulative_rows + n_rows) <= limit:
            min_level = level
    return bucketed.where(F.col("level") >= min_level).drop("level").toArrow()


def plan_shard_layout(texts: DataFrame, max_frequent: int) -> ShardLayout:
    """Count the tokens in `texts` to determine the frequent tokens and the number of shards."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, keys in tokenize(batches):
            indices, words = pd.factorize(keys)
            yield pa.record_batch({"word": words, "n": np.bincount(indices)})

    counts = texts.mapInArrow(count_tokens, "word BIGINT, n BIGINT").groupBy("word")
    with ScratchScope(texts.sparkSession):
        vocabulary = store(
            counts.agg(F.sum("n").alias("n")), "vocabulary", total=F.sum("n")
        )
        frequent = collect_most_frequent(vocabulary.rows.where("n > 1"), max_frequent)
    ranked_keys = frequent.sort_by([("n", "descending"), ("word", "ascending")])[
        "word"
    ].to_numpy()
    min_count = int(frequent["n"].to_numpy().min(initial=np.iinfo(np.int64).max))
    shards_for_size = math.ceil((vocabulary.measures["total"] or 0) / TOKENS_PER_SHARD)
    shards_for_balance = SHARDS_PER_PARTITION * shuffle_partitions(texts)
    return ShardLayout(
        pd.Index(ranked_keys), min_count, max(shards_for_size, shards_for_balance)
    )


def _sum_pair_counts(rows: np.ndarray) -> np.ndarray:
    """Aggregate (context, word, count) rows into one row per pair, sorted by context."""
    context_ranks = pd.factorize(rows[:, 0], sort=True)[0]
    pair_ids = context_ranks * len(rows) + pd.factorize(rows[:, 1])[0]
    order = np.argsort(pair_ids)
    group_starts = ragged.run_offsets(pair_ids[order])[:-1]
    totals = rows.take(order[group_starts], axis=0)
    totals[:, 2] = np.add.reduceat(rows[order, 2], group_starts)
    return totals


def count_pairs(texts: DataFrame, layout: ShardLayout) -> Stored:
    """Count pairs and store one block of (context code, word code, count) rows per shard.

    Counts are pre-aggregated map-side, so a frequent pair is shuffled once per slice of texts.
    """
    load_layout = share(texts.sparkSession, layout)

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        layout = load_layout()
        for _, keys in tokenize(batches):
            words = layout.codes(keys)
            rows = _sum_pair_counts(
                np.column_stack([np.roll(words, 1), words, np.ones_like(words)])
            )
            yield packing.pack(PAIR_COUNTS, layout.shards(rows[:, 0], rows[:, 1]), rows)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, chunks in groupby(
            packing.unpack(batches), lambda chunk: chunk.shard
        ):
            totals = np.zeros((0, 3), np.int64)
            for chunk in chunks:
                totals = _sum_pair_counts(np.concatenate([totals, chunk.rows]))
            yield packing.pack(PAIR_COUNTS, np.full(len(totals), shard), totals)

    blocks = by_shard(texts.mapInArrow(emit_partial_counts, packing.BLOCK_SCHEMA))
    return store(blocks.mapInArrow(merge_counts, packing.BLOCK_SCHEMA), "pairs")


def compute_word_stats(pairs: DataFrame, layout: ShardLayout) -> DataFrame:
    """Return each `word` with its count `n` and distinct `followers` and `predecessors` counts."""
    load_layout = share(pairs.sparkSession, layout)

    def aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layout = load_layout()
        for _, _, rows in packing.unpack(batches):
            indices, codes = pd.factorize(rows[:, :2].ravel())
            contexts, words = indices.reshape(-1, 2).T
            yield pa.record_batch(
                {
                    "word": layout.keys(codes),
                    "n": np.bincount(words, rows[:, 2], len(codes)).astype(np.int64),
                    "followers": np.bincount(contexts, minlength=len(codes)),
                    "predecessors": np.bincount(words, minlength=len(codes)),
                }
            )

    partials = pairs.mapInArrow(
        aggregate, "word BIGINT, n BIGINT, followers BIGINT, predecessors BIGINT"
    )
    return partials.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in partials.columns[1:])
    )
