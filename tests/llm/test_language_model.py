import math
import random
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pytest

from gridloom.llm import perplexity, seating
from gridloom.llm.inputs import read_table
from gridloom.llm.perplexity import score_texts
from gridloom.llm.pitman_yor import PitmanYorConfig, fit_language_model
from gridloom.llm.queries import language_model_scores
from tests.helpers import rows
from tests.llm import brute_force
from tests.llm.made_up import documents, with_conflicting_columns

KEYS = np.arange(40_000)
SHORT_CHAIN_SETTINGS = PitmanYorConfig(burn_in=1, samples=2)
VOCABULARY = list("abcdefghijkl")


def seatings(customers):
    """Return the table sizes of every Chinese restaurant process seating of `customers`."""
    if customers == 0:
        return [[]]
    return [
        [*tables[:i], sum(tables[i : i + 1]) + 1, *tables[i + 1 :]]
        for tables in seatings(customers - 1)
        for i in range(len(tables) + 1)
    ]


def test_gibbs_chain_converges_to_seating_posterior():
    discount = 0.6
    strength = 1.5
    customers = (5, 3)
    parent_probs = (0.3, 0.1)
    posterior = np.zeros((6, 4))
    for first, second in product(*map(seatings, customers)):
        new_table_weight = math.prod(
            strength + discount * n for n in range(len(first + second))
        )
        join_weight = math.prod(
            n - discount for size in first + second for n in range(1, size)
        )
        parent_weight = parent_probs[0] ** len(first) * parent_probs[1] ** len(second)
        posterior[len(first), len(second)] += (
            new_table_weight * join_weight * parent_weight
        )

    sampler = seating.TableSampler(discount)
    tables = np.ones((2, len(KEYS)), int)
    for sweep in range(12):
        shapes = strength / discount + tables.sum(axis=0)
        rates = discount * seating.sample_gamma(
            shapes, seating.derive_subkeys(KEYS, 3 * sweep)
        )
        for dish in (0, 1):
            counts = np.full(len(KEYS), customers[dish])
            keys = seating.derive_subkeys(KEYS, 3 * sweep + 1 + dish)
            tables[dish] = sampler.draw(counts, rates * parent_probs[dish], keys)
    empirical = np.zeros_like(posterior)
    np.add.at(empirical, tuple(tables), 1 / len(KEYS))
    np.testing.assert_allclose(empirical, posterior / posterior.sum(), atol=0.01)


@pytest.mark.parametrize("rate", [0.01, 1, 15, 40, 300, 5_000])
@pytest.mark.parametrize("exact_customers, error", [(256, 0.1), (10**9, 0.02)])
def test_table_sampler_matches_exact_distribution_for_large_counts(
    rate, exact_customers, error
):
    tables = np.arange(1, 1001)
    weights = seating.log_stirling_numbers(0.8, 1000)[1000, 1:] + np.log(rate) * tables
    weights = np.exp(weights - weights.max())
    mean = np.average(tables, weights=weights)
    std = np.average((tables - mean) ** 2, weights=weights) ** 0.5
    sampler = seating.TableSampler(0.8, exact_customers)
    samples = sampler.draw(np.full(len(KEYS), 1000), np.full(len(KEYS), rate), KEYS)
    assert samples.mean() == pytest.approx(mean, abs=error * std)
    assert samples.std() == pytest.approx(std, rel=error)


def make_small_corpus(spark):
    rng = np.random.default_rng(1)
    lengths = rng.integers(0, 12, 80)
    texts = [
        " ".join(VOCABULARY[n % 12] for n in rng.zipf(1.6, size)) for size in lengths
    ]
    return documents(spark, [*texts, " ".join(VOCABULARY)])


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(make_small_corpus(spark), SHORT_CHAIN_SETTINGS)


def test_conditional_probabilities_sum_to_one(spark, model):
    # Texts of up to two words give P(w | v) g(w) / g(v), where g is the end-of-text probability.
    tokens = [*VOCABULARY, "unseen"]
    texts = ["", *tokens, *map(" ".join, product(tokens, repeat=2))]
    scores = rows(score_texts(documents(spark, texts), model), "doc_id", "score")
    probs = {texts[doc_id]: 10**score for doc_id, score in scores}
    multiplicity = np.array([1] * len(VOCABULARY) + [model.n_words + 1])
    initial = np.array([probs[word] for word in tokens]) * multiplicity
    transitions = (
        np.array([[probs[f"{v} {w}"] / probs[v] for w in tokens] for v in tokens])
        * multiplicity
    )
    total_prob = probs[""] + initial @ np.linalg.inv(
        np.eye(len(tokens)) - transitions
    ).sum(axis=1)
    assert total_prob == pytest.approx(1, abs=1e-9)
    assert len(set(model.all_tables)) > 1


def test_scores_are_independent_of_broadcast_limits(spark, model, as_at_scale):
    docs = make_small_corpus(spark).union(documents(spark, {-1: "new words a l k new"}))
    small_broadcast_config = replace(
        SHORT_CHAIN_SETTINGS, frequent_words=3, hot_pairs=2
    )
    sharded_model = fit_language_model(make_small_corpus(spark), small_broadcast_config)
    expected, actual = (
        sorted(rows(score_texts(docs, fitted))) for fitted in (model, sharded_model)
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-12)


def reference_gibbs_scores(texts, prior, sweeps):
    """Score each text with a naive Gibbs sampler over explicit tables, averaging after burn-in."""
    rng = random.Random(1)
    bigrams = [list(pairwise([None, *text.split(), None])) for text in texts]
    customers = [bigram for doc_bigrams in bigrams for bigram in doc_bigrams]
    n_words = len({word for _, word in customers})
    tables = defaultdict(list)
    assignments = {}
    context_counts = Counter()
    context_tables = Counter()
    word_tables = Counter()
    prob_sums = Counter()

    def get_seating_weights(context, word):
        new_word_weight = (prior.parent_strength + prior.parent_discount * n_words) / (
            n_words + 1
        )
        parent_prob = (
            word_tables[word] - prior.parent_discount
            if word_tables[word]
            else new_word_weight
        )
        parent_prob /= prior.parent_strength + word_tables.total()
        join_weights = [len(table) - prior.discount for table in tables[context, word]]
        return [
            *join_weights,
            (prior.strength + prior.discount * context_tables[context]) * parent_prob,
        ]

    for sweep in range(-20, sweeps):
        for customer, (context, word) in enumerate(customers):
            dish_tables = tables[context, word]
            if customer in assignments:
                assignments[customer].remove(customer)
                if not assignments[customer]:
                    dish_tables.remove(assignments[customer])
                    context_tables[context], word_tables[word] = (
                        context_tables[context] - 1,
                        word_tables[word] - 1,
                    )
            context_counts[context] += customer not in assignments
            (assignments[customer],) = rng.choices(
                [*dish_tables, set()], get_seating_weights(context, word)
            )
            if not assignments[customer]:
                dish_tables.append(assignments[customer])
                context_tables[context], word_tables[word] = (
                    context_tables[context] + 1,
                    word_tables[word] + 1,
                )
            assignments[customer].add(customer)
        for bigram in set(customers) if sweep >= 0 else ():
            prob_sums[bigram] += sum(get_seating_weights(*bigram)) / (
                prior.strength + context_counts[bigram[0]]
            )
    return [
        sum(math.log10(prob_sums[bigram] / sweeps) for bigram in doc_bigrams)
        for doc_bigrams in bigrams
    ]


def test_scores_match_reference_gibbs_sampler(spark):
    docs = make_small_corpus(spark)
    prior = PitmanYorConfig(burn_in=6, samples=24)
    texts = [text for _, text in sorted(rows(docs))]
    scored = sorted(
        rows(score_texts(docs, fit_language_model(docs, prior)), "doc_id", "score")
    )
    expected = reference_gibbs_scores(texts, prior, sweeps=300)
    assert [score for _, score in scored] == pytest.approx(expected, rel=0.04)
    assert sum(score for _, score in scored) == pytest.approx(sum(expected), rel=0.004)


def test_bigrams_hot_only_at_scoring_time_do_not_skew_shards(spark, model, monkeypatch):
    max_shard_sizes = []
    by_shard = perplexity.by_shard

    def spy_by_shard(blocks):
        sizes = (
            blocks.selectExpr("shard", "length(block) AS n").groupBy("shard").sum("n")
        )
        max_shard_sizes.append(max(size for _, size in rows(sizes)))
        return by_shard(blocks)

    docs = documents(spark, [f"a b {'spam eggs l ' * 5000}{n}" for n in range(30)])
    with monkeypatch.context() as patch:
        patch.setattr(perplexity, "by_shard", spy_by_shard)
        actual = rows(score_texts(docs, model))
    monkeypatch.setattr(perplexity, "FLOOD_DRAWS", 10**9)
    assert max(max_shard_sizes) < 2000 and actual == rows(score_texts(docs, model))


def test_handles_edge_case_rows(spark, model):
    data = [
        (1, None),
        (2, " "),
        (None, "a"),
        (3, "B c"),
        (3, "B c"),
        (4, "a"),
        (4, "b\tC"),
    ]
    data += [(-(2**63), "b " * 700_000), (2**63 - 1, "x")]
    docs = with_conflicting_columns(documents(spark, data), "score", "word", "shard")
    result = {doc_id: metrics for doc_id, *metrics in rows(score_texts(docs, model))}
    expected_counts = {1: [1, 1], 2: [1, 1], 3: [3, 3], 4: [3, 3]}
    expected_counts |= {-(2**63): [700_001] * 2, 2**63 - 1: [2, 1]}
    assert {
        doc_id: metrics[:2] for doc_id, metrics in result.items()
    } == expected_counts
    assert result[1] == result[2] and result[3] == pytest.approx(result[4])


def test_handles_empty_input(spark):
    empty_model = fit_language_model(
        documents(spark, []), replace(SHORT_CHAIN_SETTINGS, samples=1)
    )
    assert rows(score_texts(documents(spark, ["a b"]), empty_model)) == [
        (0, 3, 0, 0, 0, 1)
    ]
    assert rows(score_texts(documents(spark, []), empty_model)) == []


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, sample_dir
):
    texts = rows(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    tokens = {
        doc_id: [*brute_force.tokenize_ascii(text), None] for doc_id, text in texts
    }
    held_out = {doc_id for doc_id in tokens if crc32(b"%d" % doc_id) % 7 == 2}
    counts = Counter(
        token for doc_id in tokens.keys() - held_out for token in tokens[doc_id]
    )
    total = counts.total()
    result = language_model_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(tokens)
    for row in result:
        train_counts = [counts[token] for token in tokens[row.doc_id]]
        assert row[1:5] == (
            row.doc_id in held_out,
            len(train_counts),
            np.count_nonzero(train_counts),
            total,
        )
        baseline = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in train_counts
        )
        assert row.base_score == pytest.approx(baseline) and row.score < 0
    assert np.mean([row.score > row.base_score for row in result if row.held_out]) > 0.9
