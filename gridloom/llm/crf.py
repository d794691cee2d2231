"""A binary linear-chain conditional random field (CRF), vectorized over many sequences.

Any CRF with tags 0 and 1 can be parameterized as follows: the score of a tag sequence is the sum of
the scores of the tokens tagged 1, plus a `coupling` weight for each adjacent pair tagged 1. A
token's score is a bias plus the weights of its features.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd

# Scores are clipped to this magnitude so that products of odds cannot overflow.
MAX_SCORE = 40.0
# Resilient propagation (Rprop): initial and maximum step size, and increase and decrease factors.
FIRST_STEP = 0.1
MAX_STEP = 1.0
GROWTH = 1.2
SHRINKAGE = 0.5


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return all iterates of `x = (a[k] * x + b[k]) / (c[k] * x + 1)`, starting from x = 1.

    These maps are closed under composition, so a prefix scan takes O(log n) vectorized steps.
    """
    values = np.ones(len(a) + 1)
    if len(a) > 1:
        even = slice(0, len(a) - 1, 2)
        odd = slice(1, None, 2)
        scale = 1 / (c[odd] * b[even] + 1)
        values[2::2] = _solve_recurrence(
            (a[odd] * a[even] + b[odd] * c[even]) * scale,
            (a[odd] * b[even] + b[odd]) * scale,
            (c[odd] * a[even] + c[even]) * scale,
        )
    previous = values[:-1:2]
    values[1::2] = (a[::2] * previous + b[::2]) / (c[::2] * previous + 1)
    return values[1:]


def _forward_messages(odds: np.ndarray, edge_potentials: np.ndarray) -> np.ndarray:
    """Return each token's forward message: the factor by which preceding tokens scale its odds."""
    messages = _solve_recurrence(
        odds[:-1] * edge_potentials, np.ones(len(edge_potentials)), odds[:-1]
    )
    return np.concatenate([[1.0], messages])[: len(odds)]


def forward_backward(
    scores: np.ndarray, coupling: float, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probabilities that each token, and each adjacent pair, is tagged 1.

    Sequence s is `scores[offsets[s]:offsets[s + 1]]`. Tokens are not coupled across sequences.
    """
    has_previous = np.ones(len(scores) + 1, bool)
    has_previous[offsets] = False
    edge_potentials = np.where(has_previous[1:-1], np.exp(coupling), 1.0)
    odds = np.exp(np.clip(scores, -MAX_SCORE, MAX_SCORE))
    forward_odds = odds * _forward_messages(odds, edge_potentials)
    posterior_odds = (
        forward_odds * _forward_messages(odds[::-1], edge_potentials[::-1])[::-1]
    )
    marginals = posterior_odds / (1 + posterior_odds)
    odds_given_next = forward_odds[:-1] * edge_potentials
    return marginals, has_previous[1:-1] * marginals[1:] * odds_given_next / (
        1 + odds_given_next
    )


@dataclass(frozen=True)
class TokenSequences:
    """A batch of token sequences. Token k has feature keys `features[kinds[k]]`, one per template."""

    features: np.ndarray
    kinds: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class ChainModel:
    """A trained CRF with one weight per feature key. Keys unseen in training have zero weight."""

    keys: pd.Index
    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, tokens: TokenSequences) -> np.ndarray:
        """Return the probability that each token is tagged 1, given its whole sequence."""
        indices = self.keys.get_indexer(tokens.features.ravel())
        weights = np.zeros(len(indices))
        weights[indices >= 0] = self.weights[indices[indices >= 0]]
        scores = self.bias + weights.reshape(tokens.features.shape).sum(axis=1)
        return forward_backward(scores[tokens.kinds], self.coupling, tokens.offsets)[0]


def fit(
    tokens: TokenSequences,
    tags: np.ndarray,
    sample_weights: np.ndarray,
    penalties: np.ndarray,
    n_iterations: int,
) -> ChainModel:
    """Fit a CRF by maximizing the likelihood of `tags`, with an L2 penalty per feature template.

    `sample_weights` holds, for each token, the number of sequences that its sequence represents.
    If no tag is 1, the model never predicts 1.
    """
    if not tags.any():
        return ChainModel(pd.Index([], np.int64), np.zeros(0), -MAX_SCORE, 0.0)
    feature_ids, keys = pd.factorize(tokens.features.ravel())
    n_kinds, n_templates = tokens.features.shape
    # The parameter vector holds the feature weights, then the bias, then the coupling.
    penalty = np.concatenate([np.zeros(len(keys)), [0.0, 1.0]])
    penalty[feature_ids] = np.tile(penalties, n_kinds)
    has_previous = np.ones(len(tags) + 1, bool)
    has_previous[tokens.offsets] = False
    tag_pairs = tags[:-1] * tags[1:] * has_previous[1:-1]

    def compute_gradient(theta: np.ndarray) -> np.ndarray:
        scores = theta[-2] + theta[feature_ids].reshape(n_kinds, n_templates).sum(
            axis=1
        )
        marginals, pair_marginals = forward_backward(
            scores[tokens.kinds], theta[-1], tokens.offsets
        )
        kind_grad = np.bincount(
            tokens.kinds, (tags - marginals) * sample_weights, n_kinds
        )
        feature_grad = np.bincount(feature_ids, np.repeat(kind_grad, n_templates))
        coupling_grad = ((tag_pairs - pair_marginals) * sample_weights[1:]).sum()
        return (
            np.concatenate([feature_grad, [kind_grad.sum(), coupling_grad]])
            - penalty * theta
        )

    parameters = np.zeros(len(penalty))
    prev_direction = np.zeros(len(penalty))
    parameters[-2] = np.log(np.average(tags, weights=sample_weights))
    step_sizes = np.full(len(penalty), FIRST_STEP)
    for _ in range(n_iterations):
        direction = np.sign(compute_gradient(parameters))
        sign_agreement = direction * prev_direction
        factor = np.select(
            [sign_agreement > 0, sign_agreement < 0], [GROWTH, SHRINKAGE], 1
        )
        step_sizes = np.minimum(step_sizes * factor, MAX_STEP)
        prev_direction = np.where(sign_agreement < 0, 0, direction)
        parameters += step_sizes * prev_direction
    return ChainModel(pd.Index(keys), parameters[:-2], *parameters[-2:])
