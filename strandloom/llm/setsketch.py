"""SetSketch (Ertl 2021): a compact sketch that is mergeable like HyperLogLog and locality-sensitive like MinHash.

Each element draws one exponential value per register. A register stores its minimum as a truncated
logarithm in base ``BASE``, which fits in 16 bits. The sketch of a union is the element-wise maximum of the input
sketches, and two sets match in a register with probability at least their Jaccard similarity.
"""

import numpy as np

from strandloom.llm.arrays import GOLDEN_GAMMA, mixed, row_indices, uniform

N_REGISTERS = 128
BASE = 1.001
RATE = 20.0

_MAX_REGISTER_VALUE = np.iinfo(np.uint16).max
_SEARCH_STEPS = 24


def sketch(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute one row of registers per set from the sets' concatenated element hashes.

    Each element generates ascending values from exponential spacings and assigns each to a random register.
    It stops once they exceed all of its set's minima, so most elements of a large set need only one draw.
    """
    minima = np.full((len(sizes), N_REGISTERS), np.inf)
    set_ids = row_indices(sizes)
    last_points = np.zeros(len(hashes))
    n_drawn = 0
    while len(hashes):
        batch_size = min(max(n_drawn, 1), 16)
        bits = mixed(
            hashes
            + np.arange(n_drawn + 1, n_drawn + batch_size + 1, dtype=np.uint64)[:, None]
            * GOLDEN_GAMMA
        )
        points = last_points - np.cumsum(np.log(uniform(bits)), axis=0)
        register_indices = set_ids * N_REGISTERS + (bits % np.uint64(N_REGISTERS)).view(
            np.int64
        )
        np.minimum.at(minima.reshape(-1), register_indices.ravel(), points.ravel())
        is_active = points[-1] < minima.max(axis=1)[set_ids]
        hashes = hashes[is_active]
        set_ids = set_ids[is_active]
        last_points = points[-1][is_active]
        n_drawn = n_drawn + batch_size
    registers = np.floor(1 - np.log(minima / (N_REGISTERS * RATE)) / np.log(BASE))
    return registers.clip(0, _MAX_REGISTER_VALUE).astype("<u2")


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge two sets' sketches into the sketch of their union."""
    return np.maximum(a, b)


class JointLikelihood:
    """Likelihood of each pair's Jaccard similarity, given the set sizes and register comparison counts."""

    def __init__(
        self, a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray
    ):
        self._higher, self._lower, self._equal = (
            np.count_nonzero(mask, axis=1) for mask in (a > b, a < b, a == b)
        )
        self._share = sizes_a / (sizes_a + sizes_b)
        self._ceiling = np.minimum(sizes_a, sizes_b) / np.maximum(sizes_a, sizes_b)

    def log_at(self, similarity: np.ndarray | float) -> np.ndarray:
        def compute_p_higher(size_fraction: np.ndarray) -> np.ndarray:
            exclusive_fraction = np.maximum(
                size_fraction - (1 - size_fraction) * similarity, 0
            )
            return -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / np.log(BASE)

        p_higher = compute_p_higher(self._share)
        p_lower = compute_p_higher(1 - self._share)
        outcomes = (
            (self._higher, p_higher),
            (self._lower, p_lower),
            (self._equal, 1 - p_higher - p_lower),
        )
        return sum(
            count * np.log(np.maximum(probability, 1e-300))
            for count, probability in outcomes
        )

    def estimate(self) -> np.ndarray:
        """Return the maximum-likelihood similarities. Ternary search works because the log-likelihood is concave."""
        low = np.zeros_like(self._ceiling)
        high = self._ceiling
        for _ in range(_SEARCH_STEPS):
            left = (2 * low + high) / 3
            right = (low + 2 * high) / 3
            is_increasing = self.log_at(left) < self.log_at(right)
            low = np.where(is_increasing, left, low)
            high = np.where(is_increasing, high, right)
        return (low + high) / 2

    def allows(self, min_similarity: float, margin: float) -> np.ndarray:
        """Check whether any similarity >= ``min_similarity`` is within ``margin`` nats of the maximum log-likelihood."""
        mle = self.estimate()
        return self.log_at(mle) - self.log_at(np.maximum(mle, min_similarity)) <= margin
