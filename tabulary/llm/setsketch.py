"""SetSketch construction and joint estimation of Jaccard similarity.

See Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog" (2021). Each register stores
the truncated logarithm of the minimum exponential sample drawn for it by any element of the set.
The sketch of a union is the element-wise maximum of the sketches, and the probability that two
sets have the same value in a register approximates their Jaccard similarity.
"""

import numpy as np

from tabulary.llm.arrays import GOLDEN_GAMMA, Ragged, mix64

# With this base and rate, two-byte registers cover sets of up to 10**18 elements.
BASE = 1.001
RATE = 20.0
REGISTER_DTYPE = np.dtype("<u2")

_ELEMENTS_PER_BATCH = 1 << 18
_POINTS_PER_BATCH = 1 << 15


def build_sketches(sets: Ragged, num_registers: int) -> np.ndarray:
    """Build one row of registers per set of 64-bit elements. Empty sets get all zeros."""
    registers = np.zeros((len(sets), num_registers), REGISTER_DTYPE)
    set_ids = sets.owners
    for start in range(0, len(set_ids), _ELEMENTS_PER_BATCH):
        batch = slice(start, start + _ELEMENTS_PER_BATCH)
        minima = _register_minima(
            sets.values[batch], set_ids[batch], len(sets), num_registers
        )
        levels = np.floor(1 - np.log(minima) / np.log(BASE))
        registers = merge_sketches(
            registers,
            levels.clip(0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE),
        )
    return registers


def merge_sketches(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(first, second)


def _register_minima(
    elements: np.ndarray, set_ids: np.ndarray, num_sets: int, num_registers: int
) -> np.ndarray:
    """Compute the minimum sampled point for each register of each set.

    Each element generates ascending, exponentially spaced points assigned to random registers.
    It stops once its points exceed every register minimum of its set, so with `m` registers a set
    needs about `len(set) + m * log(m)` points instead of `len(set) * m`.
    """
    minima = np.full((num_sets, num_registers), np.inf)
    last_points = np.zeros(len(elements))
    num_drawn = 0
    while len(elements):
        stride = min(num_registers, 1 + _POINTS_PER_BATCH // len(elements))
        counters = np.arange(num_drawn + 1, num_drawn + stride + 1, dtype=np.uint64)
        random_bits = mix64(elements + counters[:, None] * GOLDEN_GAMMA)
        uniform = ((random_bits >> np.uint64(24)).view(np.int64) + 0.5) / (1 << 40)
        register_ids = (
            (random_bits & np.uint64((1 << 24) - 1)).view(np.int64) * num_registers
        ) >> 24
        points = np.log(uniform) / -(RATE * num_registers)
        points[0] += last_points
        for i in range(1, stride):
            points[i] += points[i - 1]
        np.minimum.at(
            minima.ravel(),
            (set_ids * num_registers + register_ids).ravel(),
            points.ravel(),
        )
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = points[-1][active]
        num_drawn += stride
    return minima


class SketchComparison:
    """Estimates Jaccard similarity from pairs of sketches and their exact set cardinalities."""

    def __init__(self, first, first_sizes, second, second_sizes):
        self._registers = second.shape[-1]
        self._above = np.count_nonzero(first > second, axis=-1)
        self._below = np.count_nonzero(first < second, axis=-1)
        self._equal = self._registers - self._above - self._below
        self._u = first_sizes / (first_sizes + second_sizes)
        self._v = 1 - self._u

    def log_likelihood(self, jaccard: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of `jaccard` given the greater/smaller/equal register counts."""
        p_above = _greater_register_probability(self._u - self._v * jaccard)
        p_below = _greater_register_probability(self._v - self._u * jaccard)
        outcomes = (
            (self._above, p_above),
            (self._below, p_below),
            (self._equal, 1 - p_above - p_below),
        )
        return sum(count * np.log(np.maximum(prob, 1e-300)) for count, prob in outcomes)

    def estimate(self) -> np.ndarray:
        """Return the maximum-likelihood similarity, using the closed form for a base close to 1."""
        u, v = self._u, self._v
        u_term = u * u * (self._equal + self._below)
        v_term = v * v * (self._equal + self._above)
        root = np.sqrt(
            (u_term - v_term) ** 2 + 4 * self._above * self._below * (u * v) ** 2
        )
        return (u_term + v_term - root) / (2 * self._registers * u * v)

    def may_reach(
        self, threshold: float, min_likelihood_ratio: float = 1e-7
    ) -> np.ndarray:
        """Return False where a likelihood-ratio test rules out a similarity >= `threshold`."""
        estimate = self.estimate()
        log_ratio = self.log_likelihood(threshold) - self.log_likelihood(estimate)
        return (estimate >= threshold) | (log_ratio >= np.log(min_likelihood_ratio))


def _greater_register_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that set A's register exceeds set B's, given |A - B| / |A union B|."""
    return -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / np.log(BASE)
