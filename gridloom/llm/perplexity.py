"""Score documents with a sharded Pitman-Yor model that need not fit on a single machine.

Hot token pairs, the most frequent ones in the training data or in the scored texts, are scored once
and then looked up map-side. Every other pair is shuffled to the shard that stores its count. Each
shard streams over its input and shuffles partial sums back to each document's shard.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.llm import packing
from gridloom.llm.frames import (
    limit_arrow_batches,
    share,
    with_join_hint,
    select_texts_by_id,
)
from gridloom.llm.pitman_yor import (
    PAIR_BATCH_SIZE,
    TOTAL_COLUMNS,
    GibbsChain,
    LanguageModel,
    Totals,
)
from gridloom.llm.ragged import mix64, lengths_to_offsets, run_offsets
from gridloom.llm.word_pairs import (
    DOCUMENT_SUMS,
    END,
    OCCURRENCES,
    PAIR_COUNTS,
    WORD_STATISTICS,
    by_shard,
    collect_most_frequent,
    hash_pairs,
    tokenize,
)
from gridloom.sources.scratch import Stored, store

# Scores are shuffled as fixed-point integers in this log10 unit, so sums are order-independent.
SCORE_UNIT = -(2.0**-32)
MAX_HELD_SUMS, SCORED_BYTES = 1 << 19, 1 << 20
# Skew detection: sample one pair per TOKENS_PER_DRAW tokens; FLOOD_DRAWS hits make a pair hot.
FLOOD_DRAWS, TOKENS_PER_DRAW = 32, 1024
SUMS = {
    "doc_id": "BIGINT",
    "n_tokens": "BIGINT",
    "n_known": "BIGINT",
    "unigram_score": "DOUBLE",
    "score": "DOUBLE",
}


def _word_stat_columns(model: LanguageModel) -> list[str]:
    """Return the column expressions for a word's count and its two table counts per Gibbs state."""
    states = range(len(model.all_tables))
    return [
        "n",
        *(f"{kind}_tables[{state}]" for kind in TOTAL_COLUMNS for state in states),
    ]


def _document_shards(doc_ids: np.ndarray, n_shards: int) -> np.ndarray:
    return (mix64(doc_ids) % np.uint64(n_shards)).view(np.int64)


def _sum_by_document(doc_ids: np.ndarray, *terms: np.ndarray) -> np.ndarray:
    """Return one row per document with its id and the sum of each term."""
    group_ids, unique_ids = pd.factorize(doc_ids)
    return np.column_stack(
        [unique_ids, *(np.bincount(group_ids, t).astype(np.int64) for t in terms)]
    )


def _sum_by_run(doc_ids: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Return one `SUMS` row per run of consecutive tokens from the same document."""
    offsets = run_offsets(doc_ids)
    sums = (np.diff(lengths_to_offsets(term)[offsets]) for term in terms)
    return np.column_stack([doc_ids[offsets[:-1]], np.diff(offsets), *sums])


def _index_pairs(pairs: np.ndarray, terms: np.ndarray) -> tuple[pd.Index, np.ndarray]:
    """Return an index of pair hashes and the matching terms. On a collision, keep the first pair."""
    index = pd.Index(hash_pairs(pairs[:, 0], pairs[:, 1]))
    return (
        (index, terms)
        if index.is_unique
        else (index.unique(), terms[:, ~index.duplicated()])
    )


class _Predictor:
    """The bounded-size part of a model, shared with every shard: frequent words and totals."""

    def __init__(self, model: LanguageModel) -> None:
        self._chain = GibbsChain(model.settings)
        self._all_tables = model.all_tables
        self._layout = model.layout
        self._n_tokens = model.n_tokens
        self._n_words = model.n_words
        self._frequent = model.layout.collect(
            model.words, _word_stat_columns(model), model.n_tokens
        )
        self.no_words = np.zeros((0, 1 + self._frequent.shape[1]), np.int64)

    def terms(self, pairs: np.ndarray, rare_stats: np.ndarray) -> np.ndarray:
        """Return each (context, word, count) row's contribution to the last three `SUMS` columns."""
        if len(pairs) > PAIR_BATCH_SIZE:
            return np.hstack(
                [self.terms(half, rare_stats) for half in np.array_split(pairs, 2)]
            )
        indices, codes = pd.factorize(pairs[:, :2].T.ravel())
        (context, word), statistics = indices.reshape(2, -1), self._statistics(
            codes, rare_stats
        )
        weights = self._weights(pairs[:, 2], context, word, statistics)
        counts = statistics[1][word]
        unigram = (counts + 1) / (self._n_tokens + self._n_words + 1)
        scores = (
            np.log10([unigram, self._predict(weights, context, word, statistics)])
            / SCORE_UNIT
        )
        return np.array([counts > 0, *np.rint(scores)], np.int64)

    def _statistics(
        self, codes: np.ndarray, rare_stats: np.ndarray
    ) -> list[np.ndarray]:
        """Return the tokens' keys and statistics. Out-of-vocabulary tokens get zero statistics."""
        rows = np.zeros((len(codes), self._frequent.shape[1]), np.int64)
        rows[codes < END] = self._frequent.take(codes[codes < END], axis=0)
        positions = pd.Index(codes).get_indexer(rare_stats[:, 0])
        rows[positions[positions >= 0]] = rare_stats[positions >= 0, 1:]
        return [self._layout.keys(codes), *np.ascontiguousarray(rows.T)]

    def _weights(
        self,
        counts: np.ndarray,
        context: np.ndarray,
        word: np.ndarray,
        statistics: list,
    ) -> np.ndarray:
        """Return each pair's count minus the discount for its tables, averaged over the samples."""
        prior, (keys, _, *totals) = self._chain.settings, statistics
        context_tables = totals[: prior.samples + 1]
        word_tables = totals[prior.samples + 1 :]
        repeated = np.flatnonzero(counts > 1)
        tables = np.minimum(counts, 1.0)
        v, w = context[repeated], word[repeated]
        samples = [
            self._chain.reseat(
                prior.burn_in + state,
                counts[repeated],
                Totals(keys[v], context_tables[state][v]),
                Totals(keys[w], word_tables[state][w]),
                self._all_tables[state],
            )
            for state in range(prior.samples)
        ]
        tables[repeated] = np.mean(samples, axis=0)
        return counts - prior.discount * tables

    def _predict(
        self,
        weights: np.ndarray,
        context: np.ndarray,
        word: np.ndarray,
        statistics: list,
    ) -> np.ndarray:
        """Return the probability of each word given its context, averaged over the samples."""
        prior, (_, word_counts, *totals) = self._chain.settings, statistics
        context_tables = totals[: prior.samples + 1]
        word_tables = totals[prior.samples + 1 :]
        # The parent distribution's mass for new words is split evenly over n_words + 1 unseen words.
        unseen_mass = prior.parent_strength + prior.parent_discount * self._n_words
        unseen_mass /= self._n_words + 1
        backoff = np.zeros(len(weights))
        for state in range(1, prior.samples + 1):
            parent_prob = np.where(
                word_counts > 0, word_tables[state] - prior.parent_discount, unseen_mass
            )
            parent_prob /= prior.parent_strength + self._all_tables[state]
            backoff += (prior.strength + prior.discount * context_tables[state])[
                context
            ] * parent_prob[word]
        return (weights + backoff / prior.samples) / (prior.strength + word_counts)[
            context
        ]


def _build_occurrence_blocks(
    texts: DataFrame, model: LanguageModel, hot_scores: np.ndarray
) -> DataFrame:
    """Pack per-document sums for the pairs in `hot_scores`, and the occurrences of all others."""
    load_shared = share(texts.sparkSession, (model.layout, hot_scores))

    def pack_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layout, hot_scores = load_shared()
        index, terms = _index_pairs(hot_scores, hot_scores[:, 2:].T.copy())
        for doc_ids, keys in tokenize(batches):
            words = layout.codes(keys)
            positions = index.get_indexer(hash_pairs(np.roll(words, 1), words))
            hits = np.flatnonzero(positions >= 0)
            misses = np.flatnonzero(positions < 0)
            sums = _sum_by_run(doc_ids[hits], terms.take(positions[hits], axis=1))
            yield packing.pack(
                DOCUMENT_SUMS, _document_shards(sums[:, 0], layout.n_shards), sums
            )
            pair = words[misses - 1], words[misses]
            occurrences = np.column_stack([doc_ids[misses], *pair])
            yield packing.pack(OCCURRENCES, layout.shards(*pair), occurrences)

    return texts.mapInArrow(pack_occurrences, packing.BLOCK_SCHEMA)


def _find_lookups_and_hot_pairs(
    texts: DataFrame, model: LanguageModel
) -> tuple[Stored, pa.Table]:
    """Return the (`word`, `shard`) lookups that `texts` requires, and its sampled hot pairs.

    When both words of a pair are rare, the second word's shard must look up the context word.
    """
    load_layout = share(texts.sparkSession, model.layout)
    tokens_per_sample = TOKENS_PER_DRAW
    columns = ["word", "other", "n"]

    def scan_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layout = load_layout()
        rng = np.random.default_rng(0)
        for _, keys in tokenize(batches):
            is_rare = layout.codes(keys) >= END
            both_rare = np.flatnonzero(is_rare & np.roll(is_rare, 1))
            yield pa.record_batch(
                [keys[both_rare - 1], keys[both_rare] % layout.n_shards, 0 * both_rare],
                columns,
            )
            sampled = rng.integers(len(keys), size=len(keys) // tokens_per_sample)
            yield pa.record_batch(
                [keys[sampled - 1], keys[sampled], np.ones_like(sampled)], columns
            )

    scanned = texts.mapInArrow(
        scan_pairs, ", ".join(f"{name} BIGINT" for name in columns)
    )
    scanned = store(
        scanned.groupBy("word", "other").agg(F.sum("n").alias("n")), "needs"
    )
    hot_pairs = collect_most_frequent(
        scanned.rows.where(F.col("n") >= FLOOD_DRAWS), model.settings.hot_pairs
    )
    return (
        scanned.view(scanned.rows.where("n = 0").selectExpr("word", "other AS shard")),
        hot_pairs,
    )


def _build_word_blocks(model: LanguageModel, lookups: Stored) -> DataFrame:
    """Pack each rare word's statistics for its own shard and for every shard that looks it up."""
    load_layout = share(model.words.sparkSession, model.layout)

    def pack_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layout = load_layout()
        for batch in filter(len, batches):
            rows = batch["statistics"].flatten().to_numpy().reshape(len(batch), -1)
            is_rare = layout.codes(rows[:, 0]) >= END
            yield packing.pack(
                WORD_STATISTICS, batch["shard"].to_numpy()[is_rare], rows[is_rare]
            )

    sharded_words = model.words.withColumn(
        "shard", F.col("word") % model.layout.n_shards
    )
    words = sharded_words.unionByName(model.words.join(with_join_hint(lookups), "word"))
    statistics_expr = (
        f"array(word, {', '.join(_word_stat_columns(model))}) AS statistics"
    )
    return words.selectExpr("shard", statistics_expr).mapInArrow(
        pack_statistics, packing.BLOCK_SCHEMA
    )


def _score_shard(
    chunks: Iterator[packing.Chunk], predictor: _Predictor
) -> Iterator[np.ndarray]:
    """Yield `SUMS` rows for one shard's chunks. Pairs stored on the shard are scored only once."""
    rare_stats = predictor.no_words
    index = pd.Index([], np.int64)
    terms = np.zeros((3, 1), np.int64)
    for kind, group in groupby(chunks, lambda chunk: chunk.kind):
        row_batches = (chunk.rows for chunk in group)
        if kind == WORD_STATISTICS:
            rare_stats = np.concatenate(list(row_batches))
        elif kind == PAIR_COUNTS:
            pairs = np.concatenate(list(row_batches))
            index, terms = _index_pairs(pairs, predictor.terms(pairs, rare_stats))
        elif kind == OCCURRENCES:
            for rows in row_batches:
                positions = index.get_indexer(hash_pairs(rows[:, 1], rows[:, 2]))
                row_terms = terms.take(positions, axis=1)
                unseen = np.flatnonzero(positions < 0)
                row_terms[:, unseen] = predictor.terms(
                    np.pad(rows[unseen, 1:], ((0, 0), (0, 1))), rare_stats
                )
                yield _sum_by_run(rows[:, 0], row_terms)
        else:
            yield from row_batches


def _score_blocks(blocks: DataFrame, predictor: _Predictor, n_shards: int) -> DataFrame:
    """Score the occurrences in `blocks` and pack the partial sums by document shard."""
    load_predictor = share(blocks.sparkSession, predictor)

    def pack_sums(sums: list[np.ndarray]) -> pa.RecordBatch:
        rows = _sum_by_document(*np.concatenate(sums).T)
        rows = rows.take(np.argsort(rows[:, 0]), axis=0)
        return packing.pack(DOCUMENT_SUMS, _document_shards(rows[:, 0], n_shards), rows)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predictor, sums = load_predictor(), []
        for _, chunks in groupby(
            packing.unpack(batches, SCORED_BYTES), lambda chunk: chunk.shard
        ):
            for rows in _score_shard(chunks, predictor):
                sums.append(rows)
                if sum(map(len, sums)) > MAX_HELD_SUMS:
                    yield pack_sums(sums)
                    sums = []
        if sums:
            yield pack_sums(sums)

    return by_shard(blocks).mapInArrow(score_partition, packing.BLOCK_SCHEMA)


def _score_hot_pairs(
    model: LanguageModel,
    predictor: _Predictor,
    sampled_pairs: pa.Table,
    model_blocks: DataFrame,
) -> np.ndarray:
    """Return a row of context code, word code and score terms for each hot pair.

    Sampled pairs that cannot be scored on the driver go to their shards as one-token documents.
    """

    def encode_pairs(pairs: pa.Table) -> np.ndarray:
        return np.column_stack(
            [model.layout.codes(keys.to_numpy()) for keys in pairs.columns[:2]]
        )

    local_pairs = np.column_stack(
        [encode_pairs(model.hot_pairs), model.hot_pairs["n"].to_numpy()]
    )
    local_pairs, remote_pairs = local_pairs[
        local_pairs[:, :2].max(axis=1) < END
    ], encode_pairs(sampled_pairs)
    scored = [
        np.hstack(
            [local_pairs[:, :2], predictor.terms(local_pairs, predictor.no_words).T]
        )
    ]
    remote_pairs = remote_pairs[
        ~np.isin(
            hash_pairs(*remote_pairs.T),
            hash_pairs(local_pairs[:, 0], local_pairs[:, 1]),
        )
    ]
    if len(remote_pairs):
        occurrences = np.column_stack([np.arange(len(remote_pairs)), remote_pairs])
        query_batch = packing.pack(
            OCCURRENCES, model.layout.shards(*remote_pairs.T), occurrences
        )
        query_blocks = model_blocks.sparkSession.createDataFrame(
            pa.Table.from_batches([query_batch])
        )
        matching_blocks = model_blocks.join(
            F.broadcast(query_blocks.select("shard")), "shard", "left_semi"
        )
        results = (
            _score_blocks(query_blocks.union(matching_blocks), predictor, 1)
            .toArrow()
            .to_batches()
        )
        scored += [
            np.hstack([remote_pairs[s[:, 0]], s[:, 2:]])
            for _, _, s in packing.unpack(results)
        ]
    return np.concatenate(scored)


def _document_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, chunks in groupby(packing.unpack(batches), lambda chunk: chunk.shard):
        totals = np.zeros((0, len(SUMS)), np.int64)
        for chunk in chunks:
            totals = _sum_by_document(*np.concatenate([totals, chunk.rows]).T)
        yield pa.record_batch([*totals.T[:3], *(totals.T[3:] * SCORE_UNIT)], list(SUMS))


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each full text in `docs` (`doc_id`, `text`), which need not be the training data.

    Returns one row per `doc_id` with these columns:

    - `n_tokens`: the number of tokens, including the end token.
    - `n_known`: the number of those tokens that were seen in training.
    - `unigram_score`: a baseline log10 probability from token counts with add-one smoothing.
    - `score`: the log10 probability of the text, with each token's probability averaged over the
      Gibbs samples.
    - `perplexity`: the per-token perplexity.

    A null or empty text is scored as just the end token. Rows with a null id are dropped, duplicate
    ids are resolved by taking the maximum text, and other columns are ignored. Empty input produces
    empty output, and a model trained on no data gives every text a score of 0.
    """
    limit_arrow_batches(docs.sparkSession)
    texts = select_texts_by_id(docs)
    predictor = _Predictor(model)
    lookups, sampled_pairs = _find_lookups_and_hot_pairs(texts, model)
    model_blocks = _build_word_blocks(model, lookups).union(model.pairs)
    hot_scores = _score_hot_pairs(model, predictor, sampled_pairs, model_blocks)
    blocks = _build_occurrence_blocks(texts, model, hot_scores).union(model_blocks)
    partial_sums = by_shard(_score_blocks(blocks, predictor, model.layout.n_shards))
    totals = partial_sums.mapInArrow(
        _document_totals, ", ".join(map(" ".join, SUMS.items()))
    )
    return totals.selectExpr("*", "pow(10, -score / n_tokens) AS perplexity")
