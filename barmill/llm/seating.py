"""Gibbs sampling of per-dish table counts in a Pitman-Yor Chinese restaurant process.

Predictive probabilities depend on a seating arrangement only through its table counts. The total
weight of all arrangements of ``c`` customers at ``t`` tables is ``S(c, t) * w ** t``, where ``S``
is a generalised Stirling number and ``w`` is the weight of a new table. Sampling ``t`` from this
distribution resamples all customers of a dish at once. See Teh, "A Bayesian interpretation of
interpolated Kneser-Ney" (2006).
"""

import numpy as np

from barmill.llm.ragged import lengths_to_offsets, concat_ranges, slices_by_weight

_TABULATED_CUSTOMERS = 512
# The variance is at most the mean, so this many standard deviations around the mode cover
# virtually all of the probability mass.
_SEARCH_STD_DEVS = 6
_MIN_SEARCH_RADIUS = 16
_OUTCOMES_PER_BATCH = 1 << 18


class TableCountSampler:
    """Samples table counts for a fixed discount parameter."""

    def __init__(self, discount: float) -> None:
        size = _TABULATED_CUSTOMERS + 1
        log_stirling = np.zeros(1)
        self._exact = np.zeros((size, size))
        for n_customers in range(1, size - 1):
            log_join_weights = log_stirling + np.log(
                n_customers - discount * np.arange(1, n_customers + 1)
            )
            log_stirling = np.logaddexp(
                np.append(log_join_weights, -np.inf), np.append(-np.inf, log_stirling)
            )
            self._exact[n_customers + 1, 1 : n_customers + 1] = np.diff(log_stirling)
        # S(c, t) is c! / t! times a coefficient of f(x) ** t. Beyond the lookup table, approximate
        # its ratios from f at the saddle point x, which depends only on t / c.
        log_one_minus_x = -np.logaddexp(0, np.linspace(-14, 40 / (1 - discount), 8000))
        f = -np.expm1(discount * log_one_minus_x) / discount
        x = -np.expm1(log_one_minus_x)
        table_ratio = f / x * np.exp((1 - discount) * log_one_minus_x)
        self._saddle = np.log(table_ratio / (1 - table_ratio))[::-1], np.log(f)[::-1]

    def log_ratio(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Return ``log(S(c, t + 1) / S(c, t))`` for ``0 < t < c``."""
        max_tabulated = _TABULATED_CUSTOMERS
        ratios = self._exact[
            np.minimum(customers, max_tabulated), np.minimum(tables, max_tabulated)
        ]
        untabulated = np.flatnonzero(customers > max_tabulated)
        odds = tables[untabulated] / (customers[untabulated] - tables[untabulated])
        ratios[untabulated] = np.interp(np.log(odds), *self._saddle) - np.log(
            tables[untabulated]
        )
        return ratios

    def draw(
        self,
        customers: np.ndarray,
        weights: np.ndarray | float,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Sample a table count for each dish. Every dish must have at least one customer."""
        log_weights = np.broadcast_to(np.log(weights), customers.shape)
        modes = self._modes(customers, log_weights)
        radius = (_SEARCH_STD_DEVS * np.sqrt(modes)).astype(
            np.int64
        ) + _MIN_SEARCH_RADIUS
        tables = np.maximum(1, modes - radius)
        n_outcomes = np.minimum(customers, modes + radius) - tables + 1
        to_sample = np.flatnonzero(n_outcomes > 1)
        for batch in slices_by_weight(n_outcomes[to_sample], _OUTCOMES_PER_BATCH):
            dishes = to_sample[batch]
            sizes = n_outcomes[dishes]
            previous_tables = np.maximum(concat_ranges(tables[dishes] - 1, sizes), 1)
            log_ratios = self.log_ratio(
                np.repeat(customers[dishes], sizes), previous_tables
            )
            logits = np.cumsum(log_ratios + np.repeat(log_weights[dishes], sizes))
            tables[dishes] += _sample_categorical(logits, sizes, rng)
        return tables

    def _modes(self, customers: np.ndarray, log_weights: np.ndarray) -> np.ndarray:
        """Find the most likely table count of each dish by binary search.

        Returns 1 for dishes whose possible counts all lie within the minimum search radius.
        """
        low = np.ones_like(customers)
        high = np.where(customers > _MIN_SEARCH_RADIUS, customers, 1)
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            increasing = (
                self.log_ratio(customers[active], middle) + log_weights[active] > 0
            )
            low[active[increasing]], high[active[~increasing]] = (
                middle[increasing] + 1,
                middle[~increasing],
            )
            active = active[low[active] < high[active]]
        return low


def _sample_categorical(
    logits: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample one index from each list, with probability proportional to ``exp(logits)``."""
    offsets = lengths_to_offsets(sizes)
    weights = np.exp(
        logits - np.repeat(np.maximum.reduceat(logits, offsets[:-1]), sizes)
    )
    cumulative = np.append(0, np.cumsum(weights))
    targets = rng.uniform(cumulative[offsets[:-1]], cumulative[offsets[1:]])
    return np.minimum(
        np.searchsorted(cumulative, targets, "right") - 1 - offsets[:-1], sizes - 1
    )
