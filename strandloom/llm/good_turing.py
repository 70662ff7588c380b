"""Good-Turing discounts for Katz backoff, stored as fixed-point integers so that their sums are exact."""

from collections.abc import Sequence

import numpy as np

# Counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED = 5

# The mass of one undiscounted occurrence.
UNIT = 1024


def kept_masses(count_of_counts: Sequence[int]) -> list[int]:
    """Return an n-gram's discounted mass for each count from 0 to ``MAX_DISCOUNTED``.

    ``count_of_counts[r]`` is the number of n-grams seen r times. A count is not discounted if the formula
    gives no discount ratio between 0 and 1, as happens in tiny or heavily duplicated corpora.
    """
    n_singletons = count_of_counts[1]
    cutoff_correction = (MAX_DISCOUNTED + 1) * count_of_counts[MAX_DISCOUNTED + 1]
    masses = [0]
    for count in range(1, MAX_DISCOUNTED + 1):
        discount_ratio = 1.0
        if n_singletons > cutoff_correction and count_of_counts[count]:
            turing_ratio = (
                (count + 1)
                * count_of_counts[count + 1]
                / (count * count_of_counts[count])
            )
            discount_ratio = (turing_ratio * n_singletons - cutoff_correction) / (
                n_singletons - cutoff_correction
            )
        masses.append(
            max(round(count * UNIT * discount_ratio), 1)
            if 0 < discount_ratio < 1
            else count * UNIT
        )
    return masses


def discounted_mass(counts: np.ndarray, masses: Sequence[int]) -> np.ndarray:
    """Return the discounted mass of n-grams with the given counts."""
    return np.where(
        counts > MAX_DISCOUNTED, counts * UNIT, np.take(masses, counts, mode="clip")
    )


def total_and_backoff_mass(
    context_count: np.ndarray | int, total_discount: np.ndarray | int
) -> tuple:
    """Return a context's total mass and the backoff mass reserved for unseen words.

    If nothing was discounted, a pseudocount of one is added so that no word has zero probability.
    """
    pseudocount_mass = (total_discount == 0) * UNIT
    return context_count * UNIT + pseudocount_mass, total_discount + pseudocount_mass
