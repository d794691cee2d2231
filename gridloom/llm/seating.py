"""Vectorized Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process.

In a restaurant with discount d and strength s, a seating with T tables has weight
d^T Gamma(s/d + T), which is an integral over an auxiliary variable u ~ Gamma(s/d + T). Given u and
the parent probability p of each dish, the dishes are independent: a dish's c customers occupy t
tables with probability proportional to S(c, t) (d u p)^t, where S is the generalized Stirling
number (Teh, "A Bayesian Interpretation of Interpolated Kneser-Ney", 2006). All dishes can therefore
be resampled in parallel.

Every sample is a deterministic function of a key, so results are unaffected by task retries or by
how rows are partitioned.
"""

from itertools import pairwise

import numpy as np

from gridloom.llm.ragged import mix64, run_offsets

MAX_EXACT_CUSTOMERS = 256
MAX_POISSON_MEAN = 24
POISSON_TERMS = 64
NEWTON_STEPS = 16
NUDGE = 1.01


def derive_subkeys(keys: np.ndarray, stream_id: int) -> np.ndarray:
    """Derive keys for a random stream that is independent of those with other stream ids."""
    return mix64(keys.view(np.uint64) ^ mix64(np.array([stream_id], np.int64)))


def sample_uniform(keys: np.ndarray) -> np.ndarray:
    """Draw two independent Uniform(0, 1) samples per key, with shape `(2, len(keys))`."""
    return (mix64(keys).view(np.uint32).reshape(-1, 2).T + 0.5) * 2.0**-32


def sample_normal(keys: np.ndarray) -> np.ndarray:
    """Draw one standard normal sample per key using the Box-Muller transform."""
    u_radius, u_angle = sample_uniform(keys)
    return np.sqrt(-2 * np.log(u_radius)) * np.cos(
        2 * np.pi * u_angle, dtype=np.float32
    )


def sample_gamma(shapes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Draw one Gamma(shape, 1) sample per key using the Marsaglia-Tsang method."""
    scale = shapes + 2 / 3
    normal = sample_normal(keys)
    log_u_accept, log_u_boost = np.log(sample_uniform(~keys))
    root = np.maximum(1 + normal / np.sqrt(9 * scale), 1e-30)
    cube = root * root * root
    samples = np.maximum(scale * cube * np.exp(log_u_boost / shapes), 1e-100)
    rejected = np.flatnonzero(
        log_u_accept >= normal * normal / 2 + scale * (1 - cube + np.log(cube))
    )
    if len(rejected):
        samples[rejected] = sample_gamma(
            shapes[rejected], derive_subkeys(keys[rejected], 0)
        )
    return samples


def _next_stirling_row(log_weights: np.ndarray, discount: float) -> np.ndarray:
    """Compute the log Stirling row for c + 1 customers from the row for c (1 to c tables)."""
    n_customers = len(log_weights)
    log_existing_table = log_weights + np.log(
        n_customers - discount * np.arange(1, n_customers + 1)
    )
    return np.logaddexp(
        np.append(log_existing_table, -np.inf), np.append(-np.inf, log_weights)
    )


def log_stirling_numbers(discount: float, max_customers: int) -> np.ndarray:
    """Return log S(c, t) at [c, t]: the log total weight of seating c customers at t tables."""
    log_stirling = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_stirling[1, 1] = 0
    for c in range(1, max_customers):
        log_stirling[c + 1, 1 : c + 2] = _next_stirling_row(
            log_stirling[c, 1 : c + 1], discount
        )
    return log_stirling


def _sample_categorical(
    log_terms: np.ndarray, log_rates: np.ndarray, uniforms: np.ndarray
) -> np.ndarray:
    """For each rate, draw k with probability proportional to exp(log_terms[k]) * rate^k."""
    log_weights = np.outer(np.arange(len(log_terms)), log_rates) + log_terms[:, None]
    cum_weights = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
    return (cum_weights < uniforms * cum_weights[-1]).sum(axis=0)


class TableSampler:
    """Samples per-dish table counts for restaurants that share a discount.

    Dishes with more than `exact_customers` customers are sampled from a saddle-point approximation
    of their distribution.
    """

    def __init__(
        self, discount: float, exact_customers: int = MAX_EXACT_CUSTOMERS
    ) -> None:
        self._discount = discount
        self._exact_customers = exact_customers
        self._log_stirling = log_stirling_numbers(
            discount, min(exact_customers, MAX_EXACT_CUSTOMERS)
        )

    def draw(
        self, customers: np.ndarray, rates: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Sample each dish's table count, given its customer count and its rate `d u p`."""
        tables = np.minimum(customers, 1)
        sizes = np.minimum(customers, self._exact_customers + 1)
        order = np.argsort(
            sizes.astype(np.min_scalar_type(sizes.max(initial=0))), kind="stable"
        )
        last_row = self._log_stirling[-1, 1:]
        log_rates = np.log(rates)
        uniforms = sample_uniform(keys)[0]
        for start, end in pairwise(run_offsets(sizes[order])):
            group = order[start:end]
            if (size := sizes[group[0]]) > self._exact_customers:
                tables[group] += self._further_tables(
                    customers[group], rates[group], keys[group]
                )
            elif size > 1:
                while len(last_row) < size:
                    last_row = _next_stirling_row(last_row, self._discount)
                log_terms = (
                    last_row
                    if size == len(last_row)
                    else self._log_stirling[size, 1 : size + 1]
                )
                tables[group] += _sample_categorical(
                    log_terms, log_rates[group], uniforms[group]
                )
        return tables

    def _saddle_point(
        self, customers: np.ndarray, rates: np.ndarray
    ) -> list[np.ndarray]:
        """Exponentially tilt unconstrained seatings so their mean customer count is `customers`.

        Returns the mean table count, the covariance of the table and customer counts, and the
        variance of the customer count under the tilted distribution.
        """
        d, tilt = self._discount, np.zeros(len(customers))
        for _ in range(NEWTON_STEPS):
            damped_rates = rates * (1 + tilt) ** -d
            slope = 1 - d + damped_rates * (1 - d * tilt / (1 + tilt))
            tilt += (customers - 1 - (1 - d + damped_rates) * tilt) / slope
        mean = -rates / d * np.expm1(-d * np.log1p(tilt))
        return [mean, damped_rates * tilt, tilt * (1 + tilt) * slope]

    def _further_tables(
        self, customers: np.ndarray, rates: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Sample the number of tables beyond the first: Poisson for small means, else normal."""
        mean, covariance, customer_var = self._saddle_point(customers, rates)
        variance = np.maximum(mean - covariance**2 / customer_var, 0)
        # Next-order term: the customer variance's sensitivity to the rate, by finite difference.
        perturbed_var = self._saddle_point(customers, rates * NUDGE)[2]
        mean = np.maximum(
            mean - np.log(perturbed_var / customer_var) / (2 * np.log(NUDGE)), mean
        )
        extra_tables = np.rint(mean + np.sqrt(variance) * sample_normal(keys)).astype(
            np.int64
        )
        is_small = mean < MAX_POISSON_MEAN
        log_factorials = np.log(np.maximum(np.arange(POISSON_TERMS), 1)).cumsum()
        extra_tables[is_small] = _sample_categorical(
            -log_factorials, np.log(mean[is_small]), sample_uniform(keys[is_small])[0]
        )
        return np.clip(extra_tables, 0, customers - 1)
