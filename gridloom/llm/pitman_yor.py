"""A hierarchical Pitman-Yor bigram language model, fitted to a full corpus by Gibbs sampling.

In Chinese restaurant process terms, each context token has a restaurant that models the next token.
Every table in it contributes one customer to a shared parent restaurant. The parent has an open
vocabulary, so it has one table per word. Prediction depends only on the table count of each word
pair. Each sweep resamples all table counts in parallel from the per-word totals (see `seating`),
and Spark aggregates the new totals.

The model is not pruned: all words and pairs are persisted in the shared scratch directory.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.arguments import validate_int
from gridloom.llm import seating, word_pairs
from gridloom.llm.frames import (
    join_skewed,
    limit_arrow_batches,
    share,
    with_join_hint,
    select_texts_by_id,
)
from gridloom.llm.packing import unpack
from gridloom.llm.ragged import coalesce_batches
from gridloom.llm.word_pairs import END, hash_pairs
from gridloom.sources.scratch import ScratchScope, Stored, store

# Per-token table counts: `own` in its own restaurant, `serving` for it across all restaurants.
TOTAL_COLUMNS = ["own", "serving"]
DISH_COLUMNS = ["context", "word", "n", *TOTAL_COLUMNS]
PAIR_BATCH_SIZE = 1 << 17


@dataclass(frozen=True)
class PitmanYorConfig:
    """Priors for the context and parent restaurants, and the length of the Gibbs chain.

    `frequent_words` and `hot_pairs` limit the size of broadcasts and do not affect scores. Pairs
    with a count above `exact_customers` are resampled using a close approximation. Set it above
    all counts for exact sampling, whose run time is quadratic in the largest count.
    """

    discount: float = 0.8
    strength: float = 1.0
    parent_discount: float = 0.7
    parent_strength: float = 1.0
    burn_in: int = 3
    samples: int = 3
    seed: int = 0
    frequent_words: int = 1 << 19
    hot_pairs: int = 1 << 15
    exact_customers: int = seating.MAX_EXACT_CUSTOMERS

    def __post_init__(self) -> None:
        validate_int("burn_in", self.burn_in, 1)
        validate_int("samples", self.samples, 1)
        validate_int("exact_customers", self.exact_customers, 1)
        if not (0 < self.discount < 1 and 0 < self.parent_discount < 1):
            raise ValueError("discounts must lie between 0 and 1")
        if min(self.strength, self.parent_strength) <= 0:
            raise ValueError("strengths must be positive")


class Totals(NamedTuple):
    """Token keys and their table counts (either the `own` or the `serving` totals)."""

    keys: np.ndarray
    tables: np.ndarray


class GibbsChain:
    """Gibbs transition kernel. Each pair's sample is deterministic and reproducible on any task."""

    def __init__(self, settings: PitmanYorConfig) -> None:
        self.settings = settings
        self._sampler = seating.TableSampler(
            settings.discount, settings.exact_customers
        )

    def reseat(
        self,
        sweep: int,
        counts: np.ndarray,
        contexts: Totals,
        words: Totals,
        total_tables: int,
    ) -> np.ndarray:
        """Resample each pair's table count, given the totals from before this sweep."""
        prior = self.settings

        def derive_keys(base_keys: np.ndarray, stream_id: int) -> np.ndarray:
            return seating.derive_subkeys(
                seating.derive_subkeys(base_keys, prior.seed), 3 * sweep + stream_id
            )

        shapes = prior.strength / prior.discount + contexts.tables
        context_rates = prior.discount * seating.sample_gamma(
            shapes, derive_keys(contexts.keys, 0)
        )
        # Parent probabilities are Dirichlet. The normalizing gamma sum is approximated by its mean.
        parent_probs = seating.sample_gamma(
            words.tables - prior.parent_discount, derive_keys(words.keys, 1)
        )
        parent_probs /= prior.parent_strength + total_tables
        pair_keys = hash_pairs(contexts.keys, words.keys)
        return self._sampler.draw(
            counts, context_rates * parent_probs, derive_keys(pair_keys, 2)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model, holding the chain state at the end of burn-in and after each later sweep.

    `words` contains each `word`'s count `n` and its per-state `own_tables` and `serving_tables`.
    `all_tables` is the total table count per state. `pairs` contains the blocks returned by
    `word_pairs.count_pairs`. Per-pair table counts are not stored, because `GibbsChain` can
    recompute them.
    """

    settings: PitmanYorConfig
    layout: word_pairs.ShardLayout
    words: DataFrame
    pairs: DataFrame
    hot_pairs: pa.Table
    all_tables: list[int]
    n_tokens: int
    n_words: int


def _join_totals(
    pairs: DataFrame, totals: Stored, own_col: str, serving_col: str
) -> DataFrame:
    """Left join each pair to its context's `own_col` and its word's `serving_col`."""
    context_totals = totals.view(
        totals.rows.select(F.col("word").alias("context"), own_col)
    )
    pairs = join_skewed(pairs, context_totals, "context", "word", "left")
    word_totals = totals.view(totals.rows.select("word", serving_col))
    return join_skewed(pairs, word_totals, "word", "context", "left")


def _build_dishes(
    pairs: DataFrame, words: Stored, layout: word_pairs.ShardLayout
) -> DataFrame:
    """Return the `context` and `word` keys, count `n` and initial totals of each repeated pair.

    A pair that occurs once always has one table, so it is excluded from the sweeps. Totals for
    frequent words are broadcast, so only pairs containing a rare word need a join.
    """
    load_shared = share(
        pairs.sparkSession,
        (layout, layout.collect(words.rows, TOTAL_COLUMNS, words.n_rows)),
    )

    def select_repeated_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        layout, frequent_totals = load_shared()
        for _, _, rows in unpack(batches):
            contexts, words, counts = rows[rows[:, 2] > 1].T
            totals = np.zeros((2, len(counts)), np.int64)
            is_frequent = np.maximum(contexts, words) < END
            totals[:, is_frequent] = (
                frequent_totals[contexts[is_frequent], 0],
                frequent_totals[words[is_frequent], 1],
            )
            columns = [layout.keys(contexts), layout.keys(words), counts, *totals]
            yield pa.record_batch(columns, DISH_COLUMNS)

    schema = ", ".join(f"{name} BIGINT" for name in DISH_COLUMNS)
    repeated_pairs = store(
        pairs.mapInArrow(select_repeated_pairs, schema), "repeated-pairs"
    ).rows
    repeated_words = words.view(words.rows.filter("n > 1"))
    rare_pairs = _join_totals(
        repeated_pairs.filter("own = 0").drop(*TOTAL_COLUMNS),
        repeated_words,
        *TOTAL_COLUMNS,
    )
    return repeated_pairs.filter("own > 0").unionByName(
        store(rare_pairs, "rare-pairs").rows
    )


def _run_gibbs_sweep(
    dishes: DataFrame, chain: GibbsChain, sweep: int, total_tables: int
) -> Stored:
    """Resample all repeated pairs and sum their extra tables (beyond each pair's first) by word."""

    def resample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, PAIR_BATCH_SIZE):
            context, word, counts, own, serving = (
                column.to_numpy() for column in batch.columns
            )
            totals = Totals(context, own), Totals(word, serving)
            extra_tables = chain.reseat(sweep, counts, *totals, total_tables) - 1
            yield pa.record_batch(
                {"context": context, "word": word, "more": extra_tables}
            ).filter(extra_tables > 0)

    extra_totals = (
        dishes.select(DISH_COLUMNS)
        .mapInArrow(resample_batches, "context BIGINT, word BIGINT, more BIGINT")
        .selectExpr(
            "stack(2, context, more, 0L, word, 0L, more) AS (word, own, serving)"
        )
        .groupBy("word")
        .agg(F.sum("own").alias("more_own"), F.sum("serving").alias("more_serving"))
    )
    return store(extra_totals, "seating", more=F.coalesce(F.sum("more_own"), F.lit(0)))


def _run_chain(
    dishes: DataFrame, n_pairs: int, settings: PitmanYorConfig
) -> list[Stored]:
    """Return the state after each sweep, starting from one table per pair as in Kneser-Ney."""
    chain = GibbsChain(settings)
    states = [_run_gibbs_sweep(dishes, chain, 0, n_pairs)]
    for sweep in range(1, settings.burn_in + settings.samples):
        totals = {
            name: F.expr(f"{name} + nvl(more_{name}, 0)") for name in TOTAL_COLUMNS
        }
        updated_dishes = _join_totals(
            dishes, states[-1], "more_own", "more_serving"
        ).withColumns(totals)
        states.append(
            _run_gibbs_sweep(
                updated_dishes, chain, sweep, n_pairs + states[-1].measures["more"]
            )
        )
    return states


def _word_states(words: DataFrame, states: list[Stored]) -> DataFrame:
    for i, state in enumerate(states):
        extra_totals = with_join_hint(state).toDF("word", f"own{i}", f"serving{i}")
        words = words.join(extra_totals, "word", "left")

    def build_tables_expr(name: str) -> str:
        sums = ", ".join(f"{name} + nvl({name}{i}, 0)" for i in range(len(states)))
        return f"array({sums}) AS {name}_tables"

    return words.selectExpr(
        "word", "n", build_tables_expr("own"), build_tables_expr("serving")
    )


def fit_language_model(
    docs: DataFrame, settings: PitmanYorConfig = PitmanYorConfig()
) -> LanguageModel:
    """Fit the model to the full text of every document in `docs` (`doc_id`, `text`).

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Null text
    is treated as empty. Rows with a null id are dropped, duplicate ids are resolved by keeping the
    maximum text, and other columns are ignored. Empty input produces a model with an empty
    vocabulary.
    """
    limit_arrow_batches(docs.sparkSession)
    texts = select_texts_by_id(docs)
    layout = word_pairs.plan_shard_layout(texts, settings.frequent_words)
    with ScratchScope(docs.sparkSession) as scope:
        pairs = scope.keep(word_pairs.count_pairs(texts, layout)).rows
        totals = word_pairs.compute_word_stats(pairs, layout).toDF(
            "word", "n", *TOTAL_COLUMNS
        )
        words = store(totals, "words", n_tokens=F.sum("n"), n_pairs=F.sum("own"))
        n_tokens, n_pairs = (
            words.measures[name] or 0 for name in ("n_tokens", "n_pairs")
        )
        dishes = _build_dishes(pairs, words, layout)
        states = _run_chain(dishes, n_pairs, settings)[settings.burn_in - 1 :]
        return LanguageModel(
            settings,
            layout,
            scope.keep(store(_word_states(words.rows, states), "word-states")).rows,
            pairs,
            word_pairs.collect_most_frequent(
                dishes.drop(*TOTAL_COLUMNS), settings.hot_pairs
            ),
            [n_pairs + state.measures["more"] for state in states],
            n_tokens,
            words.n_rows,
        )
